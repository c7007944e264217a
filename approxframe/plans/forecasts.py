"""Answers about joins, overlaps, recent items and heavy counters, given from small stored summaries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from approxframe.functions.hashing import uniform_sql
from approxframe.operators import join_size, overlap, recent_items, sampling
from approxframe.operators.timeutil import utc_day
from approxframe.plans.daily import replace_days, stored_days
from approxframe.session import work_dir
from approxframe.sources.tables import read_table
from approxframe.streaming.runner import latest_version, write_next_version

#: Join columns as (table, column), and joins between them.
JOIN_COLUMNS = {"customers": ("customer", "c_custkey"), "orders' customers": ("orders", "o_custkey"), "orders": ("orders", "o_orderkey"),
                "lines' orders": ("lineitem", "l_orderkey"), "probes": ("probes", "item"), "hits": ("item_hits", "item")}
JOINS = {"customer-orders": ("customers", "orders' customers"), "orders-lineitem": ("orders", "lines' orders"),
         "probes-hits": ("probes", "hits"), "hits-hits": ("hits", "hits")}


def join_sizes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows each of the usual joins will give. One summary per join column is stored, then only these are read."""
    path = f"{work_dir(spark, 'join-sizes')}/summaries"
    built = [join_size.signed_counts(read_table(spark, tables_dir, table), column).withColumn("name", F.lit(name))
             for name, (table, column) in JOIN_COLUMNS.items()]
    reduce(DataFrame.unionByName, built).write.partitionBy("name").parquet(path)
    stored = spark.read.parquet(path)

    def summary(name: str) -> DataFrame:
        return stored.where(F.col("name") == name).drop("name")

    sizes = [join_size.join_size(summary(a), summary(b)).select(F.lit(join).alias("join_name"), "rows_est")
             for join, (a, b) in JOINS.items()]
    return reduce(DataFrame.unionByName, sizes)


def common_items(spark: SparkSession, hits: DataFrame, store_dir: str) -> DataFrame:
    """How many items every two sources have in common, and how many only one has.

    The hits are merged into one stored summary per source; earlier hits are not read again, and repeated ones change nothing.
    """
    path = f"{store_dir.rstrip('/')}/source_items"
    new, stored = overlap.least_hashes(hits, "item", "source"), latest_version(spark, path, 1 << 62)
    write_next_version(spark, new if stored is None else overlap.merge_least_hashes(stored, new, by="source"), path)
    return overlap.overlaps(latest_version(spark, path, 1 << 62), "source").withColumnsRenamed({"a": "source_a", "b": "source_b"})


def common_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common_items(spark, read_table(spark, tables_dir, "item_hits"), work_dir(spark, "common-items"))


def add_item_days(spark: SparkSession, hits: DataFrame, store_dir: str) -> str:
    """Store a filter for each day of the hits, replacing what these days had. Returns the filters' folder."""
    path = f"{store_dir.rstrip('/')}/day_filters"
    dated = hits.select(utc_day("seen_at").alias("day"), "item")
    replace_days(recent_items.day_filters(dated, "item"), dated, path)
    return path


def forget_item_days(spark: SparkSession, path: str, before) -> None:
    """Empty the filters of all days before a date."""
    expired = stored_days(spark, path).select(F.col("day").cast("date").alias("day")).where(F.col("day") < F.lit(before)).distinct().checkpoint()
    replace_days(stored_days(spark, path).limit(0).withColumn("day", F.col("day").cast("date")), expired, path)


def seen_lately(spark: SparkSession, probes: DataFrame, path: str, days: int = 7) -> DataFrame:
    """Every probe with whether its item was seen on one of the ``days`` days up to the day it asks on."""
    filters = stored_days(spark, path).withColumn("day", F.col("day").cast("date"))
    asked = probes.select("probe_id", "item", "asked_at", utc_day("asked_at").alias("asked_on"))
    return recent_items.seen_within(asked, "item", "asked_on", filters, days).drop("asked_on")


def seen_lately_job(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Probes of a whole period. Days that no probe can ask about any more are forgotten first."""
    probes = read_table(spark, tables_dir, "probes")
    path = add_item_days(spark, read_table(spark, tables_dir, "item_hits"), work_dir(spark, "recent-items"))
    oldest = probes.select(F.date_sub(F.min(utc_day("asked_at")), days - 1)).first()[0]
    if oldest is not None:
        forget_item_days(spark, path, oldest)
    return seen_lately(spark, probes, path, days)


def counter_totals(spark: SparkSession, events: DataFrame, store_dir: str, size: int = 2000, seed: int = 42) -> DataFrame:
    """Each counter's total weight, estimated from ``size`` stored events among which heavy ones are likelier.

    Retried deliveries count once. A counter without a stored event is absent.
    """
    path = f"{store_dir.rstrip('/')}/heavy_events"
    distinct = events.select("event_id", "stream_key", "weight").distinct()
    sampling.priority(distinct, size, "weight", "event_id", seed, total="stands_for").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).groupBy("stream_key").agg(F.count("*").alias("kept"), F.sum("stands_for").alias("weight_est"))


def counter_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counter_totals(spark, read_table(spark, tables_dir, "tally_events"), work_dir(spark, "counter-totals"))


COUNTER_TOTALS_SQL = f"""
WITH r AS (SELECT event_id, stream_key, weight, weight / ({uniform_sql('event_id')} + 1 / 4503599627370496.0) AS rank
           FROM (SELECT DISTINCT event_id, stream_key, weight FROM tally_events) WHERE weight > 0),
p AS (SELECT *, row_number() OVER (ORDER BY rank DESC, event_id) AS place FROM r),
t AS (SELECT coalesce(max(rank), 0) AS cut FROM p WHERE place > 2000)
SELECT stream_key, count(*) AS kept, sum(greatest(weight, cut))::DOUBLE AS weight_est FROM p, t WHERE place <= 2000 GROUP BY stream_key"""
