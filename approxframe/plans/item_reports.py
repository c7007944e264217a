"""Reports on the item stream that are answered from small stored summaries per source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from approxframe.operators import sketches
from approxframe.operators.frequent_items import frequent_items, heavy_items
from approxframe.operators.timeutil import utc_day
from approxframe.plans.daily import replace_days, stored_days
from approxframe.session import work_dir
from approxframe.sources.tables import read_table

#: Bits per distinct item and hashes of a source's membership filter: about 1% false positives.
FILTER_BITS, FILTER_HASHES = 10, 5
#: Daily distinct-count sketches have 2 ** 12 registers: a standard error under 2%.
ACTIVITY_LG_REGISTERS = 12


def item_activity(spark: SparkSession, hits: DataFrame, store_dir: str) -> DataFrame:
    """Per source and day with an item: new items, and distinct items of the last 1, 7 and 30 days.

    New items are counted exactly, from the stored distinct items of each day, so days may arrive one by one, in any order. The
    distinct counts are estimates that merge one stored sketch per day and source. A day delivered again replaces its items and
    sketches.
    """
    items = hits.select(utc_day("seen_at").cast("date").alias("day"), "source", "item").where("item is not null")
    daily = sketches.native_distinct_sketch(items, "item", by=["day", "source"], lg_config_k=ACTIVITY_LG_REGISTERS)
    path, items_path = f"{store_dir.rstrip('/')}/activity_daily", f"{store_dir.rstrip('/')}/items_daily"
    delivered = hits.select(utc_day("seen_at").cast("date").alias("day"))
    replace_days(daily, delivered, path)
    replace_days(items.distinct(), delivered, items_path)
    reach = stored_days(spark, path).select(
        "source", F.col("day").cast("date").alias("seen"), "sketch", F.explode(F.sequence(F.lit(0), F.lit(29))).alias("age"))

    def active(days: int):
        merged = F.hll_union_agg(F.when(F.col("age") < days, F.col("sketch")))
        return F.hll_sketch_estimate(merged).cast("double").alias(f"active_{days}d")

    activity = (reach.groupBy("source", F.date_add("seen", F.col("age")).alias("day"))
                .agg(F.min("age").alias("latest"), active(1), active(7), active(30)).where("latest = 0"))
    first = stored_days(spark, items_path).groupBy("source", "item").agg(F.min(F.col("day").cast("date")).alias("day"))
    new = first.groupBy(F.col("source").alias("s"), F.col("day").alias("d")).agg(F.count("*").alias("new_items"))
    joined = activity.join(new, F.col("source").eqNullSafe(F.col("s")) & (F.col("day") == F.col("d")), "left")
    return joined.select("source", "day", F.coalesce("new_items", F.lit(0)).alias("new_items"),
                         "active_1d", "active_7d", "active_30d")


def item_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_activity(spark, read_table(spark, tables_dir, "item_hits"), work_dir(spark, "item-activity"))


def item_sources(spark: SparkSession, hits: DataFrame, probes: DataFrame, store_dir: str) -> DataFrame:
    """Each distinct probed item with every source that may have seen it and its estimated weight there.

    A membership filter and a frequency sketch per source are stored, and items are looked up in these alone. Filters
    are sized for the source with the most distinct items. Another run on the same store replaces them.
    """
    per_source = hits.groupBy("source").agg(F.approx_count_distinct("item").alias("n"))
    bits = 1 << (FILTER_BITS * (per_source.agg(F.max("n")).first()[0] or 1) + 1000).bit_length()
    shape = {"m": bits, "k": FILTER_HASHES}
    filters, counts = f"{store_dir}/filters", f"{store_dir}/frequencies"
    sketches.bloom_build(hits, "item", by="source", **shape).write.mode("overwrite").parquet(filters)
    sketches.cms_build(hits, "item", weight="weight", by="source").write.mode("overwrite").parquet(counts)
    found = sketches.bloom_groups(probes, "item", spark.read.parquet(filters), by="source", **shape)
    return sketches.cms_lookup(found, "item", spark.read.parquet(counts), by="source").select("item", "source", "freq_est")


def item_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_sources(spark, read_table(spark, tables_dir, "item_hits"), read_table(spark, tables_dir, "probes"),
                        work_dir(spark, "item-sources"))


def item_heavy_hitters(spark: SparkSession, hits: DataFrame, store_dir: str, share: float = 0.0045) -> DataFrame:
    """Each source's most frequent items over all stored days, by signed weight.

    The hits' days are summarised, 2,000 items each at most, and replace what was stored for those days. The answer
    comes from the stored summaries alone: every item with 0.5% of a source's absolute weight, and none under 0.4%.
    """
    dated = hits.select(utc_day("seen_at").alias("day"), "source", "item", "weight")
    path = f"{store_dir.rstrip('/')}/frequent_daily"
    replace_days(frequent_items(dated, "item", "weight", ["day", "source"]), dated, path)
    return heavy_items(stored_days(spark, path), ["source"], share)


def item_heavy_hitters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_heavy_hitters(spark, read_table(spark, tables_dir, "item_hits"), work_dir(spark, "heavy-hitters"))
