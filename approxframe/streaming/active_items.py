"""Distinct items of the last 24 hours per source, kept current over the item stream.

The state has a distinct-count sketch per source and hour for the last day, so its size per source is fixed. Each
micro-batch merges its hits into these, answers every full hour that the stream has passed, and drops hours that no
later answer needs. State and answers are stored by micro-batch: one replayed after a failure reads the same earlier state and
replaces its own answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from approxframe.streaming.runner import BATCH_ID, exists, latest_version, run_available, write_batch_partition, write_version

HOUR = 3_600_000_000
HOURS = 24
#: Sketches have 2 ** 12 registers: a standard error under 2%.
LG_REGISTERS = 12


def _merge_batch(spark: SparkSession, base: str, batch: DataFrame, batch_id: int) -> None:
    time = F.unix_micros("seen_at")
    # An hour's answer covers hits from its start 24 hours before up to its end, so a hit on the hour counts for one hour more.
    last = F.floor(time / HOUR).cast("long") + HOURS
    first = F.ceil(time / HOUR).cast("long")
    new = (batch.where("item is not null").groupBy("source", first.alias("first"), last.alias("last"))
           .agg(F.hll_sketch_agg("item", LG_REGISTERS).alias("sketch")))
    # One row without hours remembers how far the stream has come.
    reached = batch.agg(F.max(time).alias("reached"))
    previous, since = latest_version(spark, f"{base}/hours", batch_id), 0
    if previous is not None:
        since = previous.agg(F.max("reached")).first()[0] or 0
        new, reached = new.unionByName(previous.where("sketch is not null").drop("reached")), reached.union(previous.select("reached"))
    until = reached.agg(F.max("reached")).first()[0]
    if until is None:
        return
    merged = new.groupBy("source", "first", "last").agg(F.hll_union_agg("sketch").alias("sketch")).checkpoint()
    # The hour reached exactly is answered again, since more hits of that moment may follow.
    hours = F.sequence(F.greatest("first", F.lit(-(-since // HOUR))), F.least("last", F.lit(until // HOUR)))
    is_asked = (F.col("last") >= -(-since // HOUR)) & (F.col("first") <= until // HOUR)
    answers = (merged.where(is_asked).select("source", "sketch", F.explode(hours).alias("hour")).groupBy("source", "hour")
               .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("active_est")))
    write_batch_partition(answers.select("source", F.timestamp_micros(F.col("hour") * HOUR).alias("hour"), "active_est"),
                          f"{base}/answers", batch_id)
    kept = merged.where(F.col("last") >= until // HOUR).withColumn("reached", F.lit(until))
    marker = spark.range(1).select(F.lit(until).alias("reached"))
    write_version(kept.unionByName(marker, allowMissingColumns=True), f"{base}/hours", batch_id)


def active_items(spark: SparkSession, hits: DataFrame, store_dir: str, stop_after_batches: int | None = None) -> DataFrame:
    """``(source, hour, active_est)`` for every full UTC hour passed with an item in the 24 hours up to it.

    ``hits`` is a stream in the order of ``seen_at``. Null items are skipped, a null source is one of its own.
    """
    base = store_dir.rstrip("/")
    run_available(hits, lambda batch, batch_id: _merge_batch(spark, base, batch, batch_id), f"{base}/_checkpoint",
                  stop_after_batches=stop_after_batches)
    if not exists(spark, f"{base}/answers"):
        return spark.createDataFrame([], "source string, hour timestamp, active_est double")
    return (spark.read.parquet(f"{base}/answers").groupBy("source", "hour")
            .agg(F.max_by("active_est", BATCH_ID).alias("active_est")))
