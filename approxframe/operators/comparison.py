"""Setting the estimates of weighted samples beside the exact answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from approxframe.functions.estimators import WEIGHT, est_avg, est_sum, relative_error
from approxframe.functions.numbers import measure

#: Relative errors below this are rounding and count as 0.
LEAST_ERROR = 1e-9


def _error(estimate: str, exact: str) -> Column:
    error = relative_error(F.col(estimate), F.col(exact))
    return F.when(error < LEAST_ERROR, F.lit(0.0)).otherwise(error)


def _totals(df: DataFrame, measures: list[str], keys: list[str], side: str, weight: str | None) -> DataFrame:
    """Per group: its row count, and sum and mean of every measure, null where it has no number."""
    values = [F.struct(est_sum(measure(df, m), weight, empty=None).alias("sum"),
                       est_avg(measure(df, m), weight, empty=None).alias("avg")).alias(f"{side}_{i}")
              for i, m in enumerate(measures)]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"{side}_rows"), *values)


def compare_samples(df: DataFrame, samples: dict[str, DataFrame], measures: list[str], by=None) -> DataFrame:
    """One row per sample, group of ``df`` and measure, with exact and estimated sum and mean.

    ``samples`` maps names to weighted samples of ``df``. Columns are ``sampler``, the ``by`` columns, ``measure``,
    ``kept`` (the group's sampled rows), and ``exact``, ``est`` and relative ``err`` of ``sum`` and ``avg``. A sum or
    mean without any number is null. A null group is a group of its own. The exact side is computed
    once for all samples, and only per-group totals meet.
    """
    keys = [by] if isinstance(by, str) else list(by or [])
    names = F.array(*[F.lit(name) for name in samples])
    totals = _totals(df, measures, keys, "exact", None).withColumn("sampler", F.explode(names))
    for name, sample in samples.items():
        estimates = _totals(sample, measures, keys, "est", WEIGHT).withColumn("sampler", F.lit(name))
        totals = totals.unionByName(estimates, allowMissingColumns=True)
    sides = [f"{side}_{i}" for side in ("exact", "est") for i in range(len(measures))]
    groups = totals.groupBy("sampler", *keys).agg(
        F.max("exact_rows").alias("exact_rows"), F.coalesce(F.max("est_rows"), F.lit(0)).alias("kept"),
        *[F.max(side).alias(side) for side in sides]).where("exact_rows > 0 or kept > 0")
    each = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"exact_{i}").alias("exact"), F.col(f"est_{i}").alias("est"))
        for i, m in enumerate(measures)])).alias("m")
    flat = groups.select("sampler", *keys, "kept", each).select(
        "sampler", *keys, "m.measure", "kept", F.col("m.exact.sum").alias("sum_exact"), F.col("m.est.sum").alias("sum_est"),
        F.col("m.exact.avg").alias("avg_exact"), F.col("m.est.avg").alias("avg_est"))
    return flat.select("sampler", *keys, "measure", "kept", "sum_exact", "sum_est", _error("sum_est", "sum_exact").alias("sum_err"),
                       "avg_exact", "avg_est", _error("avg_est", "avg_exact").alias("avg_err"))


def compare(df: DataFrame, sample: DataFrame, measures: list[str], by=None) -> DataFrame:
    """:func:`compare_samples` for a single weighted sample, without the ``sampler`` column."""
    return compare_samples(df, {"sample": sample}, measures, by).drop("sampler")
