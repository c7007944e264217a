"""Item sketches kept current over the item stream.

The sketches are the batch ones of :mod:`approxframe.operators.sketches`,
applied to a streaming DataFrame: building a sketch is a plain aggregation
(``max`` of ranks per register, ``sum`` of weights per cell, ``bit_or`` of
masks per word), so Spark's stateful streaming aggregation keeps one state
row per register, cell or word. State is bounded by the sketch shape, not by
the stream, and is saved in the query checkpoint. Each micro-batch rewrites
the current sketch table, which equals the batch sketch of everything read so
far whatever the micro-batch boundaries, because max, sum and bit-or do not
depend on order or grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from approxframe.operators import sketches
from approxframe.streaming.runner import read_current, replace_table, run_available

HLL_SCHEMA = "bucket INT, rank INT, m INT, seed INT"
CMS_SCHEMA = "row_index INT, bucket INT, total BIGINT, depth INT, width INT, seed INT"
BLOOM_SCHEMA = "word INT, bits BIGINT, m INT, k INT, seed INT"


def keep_current(spark: SparkSession, sketch_stream: DataFrame, table_dir: str, checkpoint_dir: str,
                 schema: str, stop_after_batches: int | None = None) -> DataFrame:
    """Run a streaming sketch aggregation; return the current sketch table."""
    run_available(sketch_stream, lambda batch, batch_id: replace_table(batch, table_dir, batch_id), checkpoint_dir,
                  output_mode="complete", stop_after_batches=stop_after_batches)
    return read_current(spark, table_dir, schema)


def _by_schema(stream: DataFrame, by: str | None, schema: str) -> str:
    if by is None:
        return schema
    return f"{by} {stream.schema[by].dataType.simpleString()}, {schema}"


def distinct_registers(spark: SparkSession, hits: DataFrame, store_dir: str, item: str = "item",
                       by: str | None = "source", m: int = 1024, seed: int = 42,
                       stop_after_batches: int | None = None) -> DataFrame:
    """Per ``by`` group, the distinct-count registers of all items streamed so far."""
    base = store_dir.rstrip("/")
    regs = sketches.hll_registers(hits, item, by=by, m=m, seed=seed)
    return keep_current(spark, regs, f"{base}/registers", f"{base}/_checkpoint",
                        _by_schema(hits, by, HLL_SCHEMA), stop_after_batches)


def distinct_estimates(spark: SparkSession, hits: DataFrame, store_dir: str, item: str = "item",
                       by: str | None = "source", m: int = 1024, seed: int = 42,
                       stop_after_batches: int | None = None) -> DataFrame:
    """Per ``by`` group, the distinct-item estimate from the current registers."""
    regs = distinct_registers(spark, hits, store_dir, item, by, m, seed, stop_after_batches)
    return sketches.hll_estimate(regs, by=by)


def frequency_sketch(spark: SparkSession, hits: DataFrame, store_dir: str, item: str = "item",
                     weight: str | None = "weight", depth: int = 5, width: int = 2048, seed: int = 42,
                     stop_after_batches: int | None = None) -> DataFrame:
    """The weighted frequency sketch of all items streamed so far."""
    base = store_dir.rstrip("/")
    cells = sketches.cms_build(hits, item, weight, depth=depth, width=width, seed=seed)
    return keep_current(spark, cells, f"{base}/cells", f"{base}/_checkpoint", CMS_SCHEMA, stop_after_batches)


def membership_filter(spark: SparkSession, hits: DataFrame, store_dir: str, item: str = "item",
                      m: int = 10_000, k: int = 3, seed: int = 42,
                      stop_after_batches: int | None = None) -> DataFrame:
    """The membership filter of all items streamed so far; bits are only ever set."""
    base = store_dir.rstrip("/")
    words = sketches.bloom_build(hits, item, m=m, k=k, seed=seed)
    return keep_current(spark, words, f"{base}/words", f"{base}/_checkpoint", BLOOM_SCHEMA, stop_after_batches)
