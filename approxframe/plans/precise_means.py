"""Means to a wanted precision, from no larger a sample of each group than that needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from approxframe.functions.hashing import fast_uniform
from approxframe.functions.numbers import measure
from approxframe.session import ensure_checkpoint_dir
from approxframe.sources.tables import read_table

#: Half of a 95% confidence interval in standard errors.
SPAN_95 = 1.96
#: A group's first sample, and how much more than the estimated need the next one takes.
PILOT, MARGIN = 800, 1.2


def means_within_error(df: DataFrame, value: str, by: str, key: str, error: float = 0.01, seed: int = 42) -> DataFrame:
    """Per group: ``number_count``, ``rows_used``, ``avg_est`` and ``half_width`` of its 95% confidence interval.

    Groups are sampled in rounds. A first small sample tells how much a group's numbers spread, and so how many
    are needed for a half width of at most ``error`` times the mean; the next sample has as many and holds the first. Groups that are
    precise enough stop, and later rounds read only rows that a remaining group may need. A group that needs nearly all its rows
    is taken whole: its mean is exact and its half width 0. Rows without a number don't count; a group without numbers has nulls.
    """
    ensure_checkpoint_dir(df.sparkSession)
    numbers = df.select(F.col(by).alias("group"), measure(df, value).alias("x"), fast_uniform(key, seed).alias("u"))
    size = F.col("number_count")
    state = numbers.groupBy("group").agg(F.count("x").alias("number_count")).select(
        "group", "number_count", F.least(F.lit(1.0), PILOT / F.greatest(size, F.lit(1))).alias("rate"),
        F.lit(0).cast("long").alias("rows_used"), F.lit(None).cast("double").alias("avg_est"),
        F.lit(None).cast("double").alias("half_width"), (size == 0).alias("done")).checkpoint()
    while (widest := state.where("not done").agg(F.max("rate")).first()[0]) is not None:
        asked = state.where("not done").select(F.col("group").alias("asked"), "rate")
        sample = (numbers.where((F.col("u") < widest) & F.col("x").isNotNull())
                  .join(asked, F.col("group").eqNullSafe(F.col("asked"))).where(F.col("u") < F.col("rate"))
                  .groupBy("asked").agg(F.count("x").alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("spread")))
        joined = state.join(sample, F.col("group").eqNullSafe(F.col("asked")) & ~F.col("done"), "left")
        n = F.coalesce("n", F.lit(0))
        whole = F.col("rate") >= 1
        half = F.when(whole, 0.0).otherwise(SPAN_95 * F.col("spread") / F.sqrt(n) * F.sqrt(1 - n / size))
        precise = whole | ((n >= PILOT // 4) & (half <= error * F.abs("mean")))
        # As many rows as an endless group would need, and how many of a group of this size do as well.
        endless = F.pow(SPAN_95 * F.col("spread") / (error * F.abs("mean")), 2)
        share = F.coalesce(F.try_divide(MARGIN * endless, size + endless), F.lit(1.0))
        rate = F.when(share > 0.9, 1.0).otherwise(F.greatest(share, 1.1 * F.col("rate")))
        fresh = ~F.col("done")
        state = joined.select(
            "group", "number_count", F.when(fresh & ~precise, F.least(rate, F.lit(1.0))).otherwise(F.col("rate")).alias("rate"),
            F.when(fresh, n).otherwise(F.col("rows_used")).alias("rows_used"),
            F.when(fresh, F.col("mean")).otherwise(F.col("avg_est")).alias("avg_est"),
            F.when(fresh, half).otherwise(F.col("half_width")).alias("half_width"),
            (F.col("done") | F.coalesce(precise, F.lit(False))).alias("done")).checkpoint()
    return state.select(F.col("group").alias(by), "number_count", "rows_used", "avg_est", "half_width")


def category_means_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mean of every category to within 1%. Outer spaces and case don't tell categories apart."""
    clean = F.translate(F.btrim("category", F.lit(" \t\r\n")), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    readings = read_table(spark, tables_dir, "readings").select("reading_id", "value", clean.alias("category"))
    return means_within_error(readings, "value", "category", "reading_id")
