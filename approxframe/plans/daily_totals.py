"""Totals per day and category that stay current while readings arrive, late ones included.

Each delivered batch, the readings loaded on one day, leaves its share of the totals in a small table. A batch delivered
again replaces its share, also the least and greatest values, which could not be subtracted from a total. Only the totals of days
that the old or the new share touches are then added up again, from shares, so no reading is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from approxframe.functions.numbers import leading_number, number_sql
from approxframe.operators.timeutil import utc_day
from approxframe.plans.daily import replace_days, stored_days
from approxframe.session import work_dir
from approxframe.sources.tables import read_table
from approxframe.streaming.runner import exists


def batch_shares(readings: DataFrame) -> DataFrame:
    """What each batch adds to the totals: one row per load ``day``, day of recording and category.

    Readings with one id are copies and count once.
    """
    columns = ["reading_id", "category", "value", "recorded_at", "ingested_at"]
    rows = readings.select(*columns).distinct().withColumn("x", leading_number("value"))
    return rows.groupBy(utc_day("ingested_at").alias("day"), utc_day("recorded_at").alias("recorded_day"), "category").agg(
        F.count("*").alias("reading_count"), F.count("x").alias("value_count"), F.sum("x").alias("value_sum"),
        F.min("x").alias("value_min"), F.max("x").alias("value_max"), F.max("ingested_at").alias("last_ingested_at"))


def add_batches(spark: SparkSession, readings: DataFrame, store_dir: str) -> DataFrame:
    """Take whole batches into the stored totals and return these: one row per day of recording and category.

    ``readings`` may hold one batch or many, in any order, also some that were delivered before. A null day or category is one of its
    own; sums and extremes without any number are 0.
    """
    base = store_dir.rstrip("/")
    shares, totals = f"{base}/batch_shares", f"{base}/daily_totals"
    batches = readings.select(utc_day("ingested_at").alias("day")).distinct()
    new = batch_shares(readings).checkpoint()
    touched = new.select("recorded_day")
    if exists(spark, shares):
        touched = touched.union(stored_days(spark, shares).join(batches, "day", "left_semi").select("recorded_day"))
    touched = touched.distinct().withColumnRenamed("recorded_day", "day").checkpoint()
    replace_days(new, batches, shares)
    stored = stored_days(spark, shares).drop("day").withColumnRenamed("recorded_day", "day")
    again = stored.join(touched.withColumnRenamed("day", "touched"), F.col("day").eqNullSafe(F.col("touched")), "left_semi")
    summed = again.groupBy("day", "category").agg(
        F.sum("reading_count").alias("reading_count"), F.sum("value_count").alias("value_count"),
        *[F.coalesce(total(c), F.lit(0.0)).alias(c) for c, total in
          (("value_sum", F.sum), ("value_min", F.min), ("value_max", F.max))], F.max("last_ingested_at").alias("last_ingested_at"))
    replace_days(summed, touched, totals)
    rows = stored_days(spark, totals)
    return rows.select(F.col("day").cast("date").alias("day"), *[c for c in rows.columns if c != "day"])


def daily_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return add_batches(spark, read_table(spark, tables_dir, "readings"), work_dir(spark, "daily-totals"))


DAILY_TOTALS_SQL = f"""
SELECT recorded_at::DATE AS day, category, count(*) AS reading_count, count(x) AS value_count, coalesce(sum(x), 0.0) AS value_sum,
       coalesce(min(x), 0.0) AS value_min, coalesce(max(x), 0.0) AS value_max, max(ingested_at) AS last_ingested_at
FROM (SELECT *, {number_sql('value')} AS x FROM (SELECT DISTINCT * FROM readings)) GROUP BY ALL"""
