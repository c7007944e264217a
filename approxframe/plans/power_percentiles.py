"""Percentiles of power per zone over the last week, from small summaries of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from approxframe.functions.numbers import measure
from approxframe.operators.quantiles import merged_quantiles, quantile_summary
from approxframe.operators.timeutil import utc_day
from approxframe.plans.daily import replace_days, stored_days
from approxframe.session import work_dir
from approxframe.sources.tables import read_table

RANKS = {"p50": 0.50, "p95": 0.95, "p99": 0.99}


def power_percentiles(spark: SparkSession, reports: DataFrame, store_dir: str, days: int = 7) -> DataFrame:
    """Per zone and day with a number: median, 95th and 99th percentile of the ``days`` days that end with it.

    The days in ``reports`` are summarised and replace what was stored for them, so days may arrive in any order and again. The answer
    comes from the stored summaries alone, and a reported value's rank is within 0.5% of the one asked for. Repeated reports count
    each time; a null zone is one of its own.
    """
    dated = reports.select(utc_day("reported_at").alias("day"), "zone", measure(reports, "power").alias("power"))
    path = f"{store_dir.rstrip('/')}/power_daily"
    replace_days(quantile_summary(dated, "power", ["day", "zone"]), dated, path)
    reach = stored_days(spark, path).select(
        "zone", "number_count", "points", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("age"),
        F.date_add(F.col("day").cast("date"), F.col("age")).alias("day"))
    found = merged_quantiles(reach, ["zone", "day"], RANKS, F.min("age").alias("latest"))
    return found.where("latest = 0").select("zone", "day", *RANKS)


def power_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return power_percentiles(spark, read_table(spark, tables_dir, "meter_reports"), work_dir(spark, "power-percentiles"))
