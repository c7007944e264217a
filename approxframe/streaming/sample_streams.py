"""Samples and sampled estimates kept current over the measurement stream.

* ``group_estimates``: the keyed Bernoulli sample is a row filter, so the
  per-group estimates are a plain streaming aggregation (weighted sums and
  counts per group). Spark keeps one state row per group in the checkpoint;
  each micro-batch rewrites the current estimates table.
* ``stratum_samples``: per stratum, the ``size`` rows first by (u(key), key)
  among all rows seen, and the number seen. That set obeys a merge rule: the
  first ``size`` of (old sample + new rows) are the first ``size`` of
  everything. Each micro-batch therefore reads the sample kept after the
  previous batch (at most ``size`` rows per stratum), adds the batch's rows,
  and keeps the first ``size`` per stratum with the distributed search of
  :func:`approxframe.operators.sampling.smallest_per_stratum`, so a hot
  stratum in a large batch is never ranked in one task. The sample after
  batch ``b`` is stored, tagged with ``batch_id = b``, in slot ``b mod 2`` of
  a state table: batch ``b`` reads the newest version older than itself
  (slot ``(b - 1) mod 2``) and overwrites only its own slot. A batch replayed
  after a failure therefore reads the same earlier version and rewrites its
  own, so restarts neither lose nor double-count rows, and the state never
  holds more than two versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from approxframe.functions.estimators import WEIGHT
from approxframe.operators import sampling
from approxframe.operators.joins import null_safe_on
from approxframe.plans.estimates import sampled_category_estimates
from approxframe.streaming.runner import latest_version, read_current, replace_table, run_available, write_version

SEEN = "seen"


def group_estimates(spark: SparkSession, readings: DataFrame, store_dir: str, rate: float = 0.2,
                    stop_after_batches: int | None = None) -> DataFrame:
    """Per category: count, total and mean estimated from the keyed sample of all rows so far."""
    base = store_dir.rstrip("/")
    est = sampled_category_estimates(readings, rate)
    schema = "category STRING, row_count_est DOUBLE, value_sum_est DOUBLE, value_avg_est DOUBLE"
    run_available(est, lambda batch, batch_id: replace_table(batch, f"{base}/estimates", batch_id), f"{base}/_checkpoint",
                  output_mode="complete", stop_after_batches=stop_after_batches)
    return read_current(spark, f"{base}/estimates", schema)


def _merge_batch(spark: SparkSession, state_path: str, batch: DataFrame, batch_id: int, by: str, key: str,
                 size: int, seed: int) -> None:
    cols = batch.columns
    previous = latest_version(spark, state_path, batch_id)
    candidates = batch if previous is None else previous.select(*cols).unionByName(batch)
    kept = sampling.smallest_per_stratum(candidates, by, key, seed, size=size)
    seen = F.col("_size")
    if previous is not None:
        # Earlier rows outside the sample are no candidates any more, but were seen.
        passed = previous.groupBy(F.col(by).alias(by)).agg((F.max(SEEN) - F.count(F.lit(1))).alias("_passed"))
        kept = kept.join(passed, null_safe_on(kept, passed, [by]), "left").drop(passed[by])
        seen = seen + F.coalesce("_passed", F.lit(0))
    version = kept.select(*cols, seen.cast("long").alias(SEEN))
    write_version(version, state_path, batch_id)


def stratum_samples(spark: SparkSession, readings: DataFrame, store_dir: str, by: str = "category",
                    key: str = "reading_id", size: int = 100, seed: int = 42,
                    stop_after_batches: int | None = None) -> DataFrame:
    """Per stratum: the uniform sample of ``size`` rows (all when fewer) of every row
    streamed so far, with ``seen`` (rows seen) and ``_weight`` = seen / kept."""
    if int(size) < 1:
        raise ValueError(f"sample size must be at least 1, got {size}")
    base = store_dir.rstrip("/")
    state_path = f"{base}/samples"
    cols = readings.columns
    run_available(readings, lambda batch, bid: _merge_batch(spark, state_path, batch, bid, by, key, int(size), seed),
                  f"{base}/_checkpoint", stop_after_batches=stop_after_batches)
    current = latest_version(spark, state_path, 1 << 62)
    if current is None:
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in readings.schema.fields)
        return spark.createDataFrame([], f"{fields}, {SEEN} BIGINT, {WEIGHT} DOUBLE")
    weight = F.col(SEEN).cast("double") / F.least(F.col(SEEN), F.lit(int(size))).cast("double")
    return current.select(*cols, SEEN, weight.alias(WEIGHT))
