"""Sketch jobs over the ``item_hits`` stream table and its ``probes``.

Items are exact UTF-8 text: case, trailing spaces and Unicode form (composed
or decomposed) make different items. Sketches use seed 42 and the shapes of
the original library: 1,024 HyperLogLog registers, a 5 x 2,048 Count-Min
table, a 10,000-bit Bloom filter with three hashes.

Stored sketches (daily distinct-count registers, daily frequency and
membership tables) are written as Parquet partitioned by day under a folder
given by the caller. A day's partition is replaced on a rerun (dynamic
partition overwrite), so delivering a day again never counts it twice; merged
tables are recomputed from the daily partitions, which are small (bounded by
days x sketch size).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from approxframe.functions.hashing import hash_sql
from approxframe.operators import sketches
from approxframe.operators.timeutil import micros, utc_day
from approxframe.plans.daily import replace_days, stored_days
from approxframe.session import work_dir
from approxframe.sources.tables import read_table

SEED = 42
HLL_M = 1024
CMS_DEPTH, CMS_WIDTH = 5, 2048
BLOOM_M, BLOOM_K = 10_000, 3


def _hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "item_hits")


# ---------------------------------------------------------------- distinct counts

def source_registers(hits: DataFrame) -> DataFrame:
    """Per source: the 1,024-register distinct-count sketch of its items."""
    return sketches.hll_registers(hits.select("source", "item"), "item", by="source", m=HLL_M, seed=SEED)


def source_distinct_estimates(hits: DataFrame) -> DataFrame:
    """Per source with an item: estimated number of distinct items."""
    return sketches.hll_estimate(source_registers(hits), by="source")


def merged_period_registers(hits: DataFrame, split_at: dt.datetime) -> DataFrame:
    """Sketch the hits before and after ``split_at`` separately, then merge the two
    register tables; equals the sketch of all hits."""
    cut = F.timestamp_micros(F.lit(micros(split_at)))
    early = source_registers(hits.where(F.col("seen_at") < cut))
    late = source_registers(hits.where(F.col("seen_at") >= cut))
    return sketches.hll_merge(early, late, by="source")


def daily_distinct_estimates(spark: SparkSession, hits: DataFrame, store_dir: str) -> DataFrame:
    """Per (day, source) distinct-item estimates, and per source for the whole period.

    One sketch per day and source is stored (partitioned by day); the period
    estimate merges the stored daily sketches, so no day is rescanned.
    """
    day_hits = hits.select(utc_day("seen_at").alias("day"), "source", "item")
    daily = sketches.native_distinct_sketch(day_hits, "item", by=["day", "source"], lg_config_k=HLL_M.bit_length() - 1)
    path = f"{store_dir.rstrip('/')}/hll_daily"
    replace_days(daily, day_hits, path)
    stored = stored_days(spark, path).withColumn("day", F.col("day").cast("date"))
    per_day = sketches.native_distinct_estimate(stored, by=["day", "source"])
    period = sketches.native_distinct_estimate(sketches.native_distinct_merge(stored, by="source"), by="source")
    return per_day.select("day", "source", "distinct_est").unionByName(
        period.select(F.lit(None).cast("date").alias("day"), "source", "distinct_est"))


def distinct_accuracy_over_seeds(hits: DataFrame, seeds=range(1, 21)) -> DataFrame:
    """Per source and hash seed: the exact number of distinct items beside the
    1,024-register estimate under that seed, and its relative error.

    One scan: each hit is expanded once per seed and the registers of every
    (source, seed) are built by one partially aggregated maximum; the exact
    counts are a two-level hash aggregation. Both per-source results are small
    and are joined null-safely on the source.
    """
    seeds = [int(x) for x in seeds]
    items = hits.select("source", "item").where(F.col("item").isNotNull())
    per_seed = items.select("source", "item", F.explode(F.array(*[F.lit(x) for x in seeds])).alias("hash_seed"))
    regs = sketches.hll_registers(per_seed, "item", by=["source", "hash_seed"], m=HLL_M, seed=F.col("hash_seed"))
    est = sketches.hll_estimate(regs, by=["source", "hash_seed"]).withColumnRenamed("source", "_src")
    exact = items.distinct().groupBy("source").agg(F.count(F.lit(1)).alias("distinct_exact"))
    joined = exact.join(est, exact["source"].eqNullSafe(est["_src"]))
    err = F.abs(F.col("distinct_est") - F.col("distinct_exact")) / F.col("distinct_exact")
    return joined.select("source", F.col("hash_seed").cast("int").alias("seed"), "distinct_exact",
                         "distinct_est", err.alias("rel_error"))


def distinct_accuracy_over_seeds_job(spark, base_dir):
    return distinct_accuracy_over_seeds(_hits(spark, base_dir))


def source_registers_job(spark, base_dir):
    return source_registers(_hits(spark, base_dir))


def source_distinct_estimates_job(spark, base_dir):
    return source_distinct_estimates(_hits(spark, base_dir))


def merged_period_registers_job(spark, base_dir):
    split = dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc)
    return merged_period_registers(_hits(spark, base_dir), split)


def daily_distinct_estimates_job(spark, base_dir):
    return daily_distinct_estimates(spark, _hits(spark, base_dir), work_dir(spark, "hll-daily"))


_H0 = hash_sql("item", SEED, 0)
SOURCE_REGISTERS_SQL = f"""
WITH h AS (SELECT source, {_H0} AS h FROM item_hits WHERE item IS NOT NULL),
r AS (SELECT source, (h >> 50)::INTEGER AS bucket, h & 1125899906842623 AS w FROM h)
SELECT source, bucket, max(CASE WHEN w = 0 THEN 51 ELSE 51 - length(bin(w)) END)::INTEGER AS rank,
       1024 AS m, 42 AS seed
FROM r GROUP BY source, bucket"""
SOURCE_DISTINCT_ESTIMATES_SQL = f"""
WITH g AS (SELECT source, count(*) AS present, sum(pow(2.0, -rank)) AS z FROM ({SOURCE_REGISTERS_SQL}) GROUP BY source),
e AS (SELECT source, 1024.0 - present AS empty,
             (0.7213 / (1.0 + 1.079 / 1024.0)) * 1024.0 * 1024.0 / (z + 1024.0 - present) AS raw FROM g)
SELECT source, CASE WHEN raw <= 2.5 * 1024.0 AND empty > 0 THEN 1024.0 * ln(1024.0 / empty) ELSE raw END
       AS distinct_est FROM e"""


def _estimates_sql(registers: str, keys: str) -> str:
    return f"""
WITH g AS (SELECT {keys}, count(*) AS present, sum(pow(2.0, -rank)) AS z FROM ({registers}) GROUP BY {keys}),
e AS (SELECT {keys}, 1024.0 - present AS empty,
             (0.7213 / (1.0 + 1.079 / 1024.0)) * 1024.0 * 1024.0 / (z + 1024.0 - present) AS raw FROM g)
SELECT {keys}, CASE WHEN raw <= 2.5 * 1024.0 AND empty > 0 THEN 1024.0 * ln(1024.0 / empty) ELSE raw END
       AS distinct_est FROM e"""


# ---------------------------------------------------------------- frequencies

def item_frequency_sketch(hits: DataFrame) -> DataFrame:
    """The 5 x 2,048 weighted Count-Min table of all hits."""
    return sketches.cms_build(hits.select("item", "weight"), "item", "weight",
                              depth=CMS_DEPTH, width=CMS_WIDTH, seed=SEED)


def probe_frequencies(hits: DataFrame, probes: DataFrame) -> DataFrame:
    """Estimated weighted frequency of every distinct probed item."""
    return sketches.cms_lookup(probes, "item", item_frequency_sketch(hits),
                               depth=CMS_DEPTH, width=CMS_WIDTH, seed=SEED)


def frequency_overcount(hits: DataFrame) -> DataFrame:
    """Per distinct item: exact weighted frequency, sketch estimate and over-count."""
    exact = hits.where(F.col("item").isNotNull()).groupBy("item").agg(
        F.coalesce(F.sum("weight"), F.lit(0)).cast("long").alias("exact_freq"))
    est = sketches.cms_lookup(exact, "item", item_frequency_sketch(hits),
                              depth=CMS_DEPTH, width=CMS_WIDTH, seed=SEED)
    return (exact.join(est, "item")
            .select("item", "exact_freq", "freq_est", (F.col("freq_est") - F.col("exact_freq")).alias("over")))


def item_frequency_sketch_job(spark, base_dir):
    return item_frequency_sketch(_hits(spark, base_dir))


def probe_frequencies_job(spark, base_dir):
    return probe_frequencies(_hits(spark, base_dir), read_table(spark, base_dir, "probes"))


def frequency_overcount_job(spark, base_dir):
    return frequency_overcount(_hits(spark, base_dir))


def _cms_cells_sql(src: str) -> str:
    parts = " UNION ALL ".join(
        f"SELECT {i} AS row_index, ({hash_sql('item', SEED, i)} % 2048)::INTEGER AS bucket, weight FROM {src}"
        f" WHERE item IS NOT NULL" for i in range(CMS_DEPTH))
    return f"""SELECT row_index::INTEGER AS row_index, bucket, sum(weight)::BIGINT AS total
FROM ({parts}) GROUP BY row_index, bucket"""


ITEM_FREQUENCY_SKETCH_SQL = f"""
SELECT row_index, bucket, total, 5 AS depth, 2048 AS width, 42 AS seed FROM ({_cms_cells_sql('item_hits')})"""


def _cms_estimate_sql(items: str) -> str:
    probes = " UNION ALL ".join(
        f"SELECT item, {i} AS row_index, ({hash_sql('item', SEED, i)} % 2048)::INTEGER AS bucket FROM {items}"
        for i in range(CMS_DEPTH))
    return f"""SELECT p.item, min(coalesce(c.total, 0))::BIGINT AS freq_est
FROM ({probes}) p LEFT JOIN ({_cms_cells_sql('item_hits')}) c
  ON p.row_index = c.row_index AND p.bucket = c.bucket GROUP BY p.item"""


PROBE_FREQUENCIES_SQL = _cms_estimate_sql("(SELECT DISTINCT item FROM probes WHERE item IS NOT NULL)")
FREQUENCY_OVERCOUNT_SQL = f"""
WITH e AS (SELECT item, sum(weight)::BIGINT AS exact_freq FROM item_hits WHERE item IS NOT NULL GROUP BY item),
s AS ({_cms_estimate_sql('(SELECT item FROM e)')})
SELECT e.item, exact_freq, freq_est, freq_est - exact_freq AS over FROM e JOIN s USING (item)"""


# ---------------------------------------------------------------- membership

def item_membership_filter(hits: DataFrame) -> DataFrame:
    """The 10,000-bit, three-hash Bloom filter of all items seen."""
    return sketches.bloom_build(hits.select("item"), "item", m=BLOOM_M, k=BLOOM_K, seed=SEED)


def probe_membership(hits: DataFrame, probes: DataFrame) -> DataFrame:
    """Per probe row: might its item have been seen? No false negatives."""
    flt = item_membership_filter(hits)
    return sketches.bloom_lookup(probes.select("probe_id", "item"), "item", flt,
                                 m=BLOOM_M, k=BLOOM_K, seed=SEED).select("probe_id", "item", "might_contain")


def membership_fill(hits: DataFrame) -> DataFrame:
    """Set bits, fill and predicted false-positive rate of the item filter."""
    return sketches.bloom_fill(item_membership_filter(hits), m=BLOOM_M, k=BLOOM_K)


def membership_false_positives(hits: DataFrame, probes: DataFrame) -> DataFrame:
    """Measured against predicted false positives of the item filter.

    The probe items known never to occur in the stream are the distinct
    non-null probe texts with no exact match among the hit items (an anti
    join, so the stream's items are not collected anywhere). Each is looked
    up in the filter; the share flagged is the measured false-positive rate,
    set beside the predicted fill^k. One row.
    """
    flt = item_membership_filter(hits)
    seen = hits.select("item").where(F.col("item").isNotNull()).distinct()
    unseen = (probes.select("item").where(F.col("item").isNotNull()).distinct()
              .join(seen, "item", "left_anti"))
    flagged = sketches.bloom_lookup(unseen, "item", flt, m=BLOOM_M, k=BLOOM_K, seed=SEED)
    measured = flagged.agg(F.count(F.lit(1)).alias("unseen_items"),
                           F.count(F.when(F.col("might_contain"), F.lit(1))).alias("false_positives"))
    fill = sketches.bloom_fill(flt, m=BLOOM_M, k=BLOOM_K).first()
    return measured.select(
        "unseen_items", "false_positives",
        F.coalesce(F.try_divide(F.col("false_positives").cast("double"), F.col("unseen_items")),
                   F.lit(0.0)).alias("measured_fpr"),
        F.lit(float(fill["fpr_est"])).alias("predicted_fpr"),
        F.lit(int(fill["set_bits"])).cast("long").alias("set_bits"))


def membership_false_positives_job(spark, base_dir):
    return membership_false_positives(_hits(spark, base_dir), read_table(spark, base_dir, "probes"))


def item_membership_filter_job(spark, base_dir):
    return item_membership_filter(_hits(spark, base_dir))


def probe_membership_job(spark, base_dir):
    return probe_membership(_hits(spark, base_dir), read_table(spark, base_dir, "probes"))


def membership_fill_job(spark, base_dir):
    return membership_fill(_hits(spark, base_dir))


_POS = " UNION ALL ".join(
    f"SELECT {hash_sql('item', SEED, i)} % 10000 AS p FROM item_hits WHERE item IS NOT NULL" for i in range(BLOOM_K))
ITEM_MEMBERSHIP_FILTER_SQL = f"""
SELECT (p // 32)::INTEGER AS word, sum(1::BIGINT << (p % 32)::INTEGER)::BIGINT AS bits,
       10000 AS m, 3 AS k, 42 AS seed
FROM (SELECT DISTINCT p FROM ({_POS})) GROUP BY p // 32"""
MEMBERSHIP_FILL_SQL = f"""
SELECT count(*)::BIGINT AS set_bits, count(*) / 10000.0 AS fill, pow(count(*) / 10000.0, 3) AS fpr_est
FROM (SELECT DISTINCT p FROM ({_POS}))"""
PROBE_MEMBERSHIP_SQL = f"""
WITH bits AS (SELECT DISTINCT p FROM ({_POS}))
SELECT probe_id, item,
       CASE WHEN item IS NULL THEN NULL ELSE
         ({hash_sql('item', SEED, 0)} % 10000) IN (SELECT p FROM bits)
         AND ({hash_sql('item', SEED, 1)} % 10000) IN (SELECT p FROM bits)
         AND ({hash_sql('item', SEED, 2)} % 10000) IN (SELECT p FROM bits) END AS might_contain
FROM probes"""


# ---------------------------------------------------------------- daily upsert

def upsert_daily_sketches(spark: SparkSession, hits: DataFrame, store_dir: str) -> DataFrame:
    """Merge the days present in ``hits`` into stored frequency and membership tables.

    Per-day sketches are written partitioned by day with dynamic partition
    overwrite: a day delivered again replaces its own partition. The merged
    tables are rebuilt from all daily partitions (cells add, words OR), and a
    ledger records which days are merged. Returns the merged frequency table.
    """
    base = store_dir.rstrip("/")
    day_hits = hits.select(utc_day("seen_at").alias("day"), "item", "weight")
    daily_cms = sketches.cms_build(day_hits, "item", "weight", by="day", depth=CMS_DEPTH, width=CMS_WIDTH, seed=SEED)
    daily_bloom = sketches.bloom_build(day_hits, "item", by="day", m=BLOOM_M, k=BLOOM_K, seed=SEED)
    ledger = day_hits.groupBy("day").agg(F.count(F.lit(1)).alias("hits"),
                                         F.current_timestamp().alias("merged_at"))
    # A day's sketch has a fixed upper size (cells, words), so each day is written by one task.
    for df, name in ((daily_cms, "cms_daily"), (daily_bloom, "bloom_daily"), (ledger, "merged_days")):
        replace_days(df, day_hits, f"{base}/{name}")
    stored_cms = stored_days(spark, f"{base}/cms_daily").drop("day")
    stored_bloom = stored_days(spark, f"{base}/bloom_daily").drop("day")
    sketches.cms_merge(stored_cms).write.mode("overwrite").parquet(f"{base}/cms")
    sketches.bloom_merge(stored_bloom).write.mode("overwrite").parquet(f"{base}/bloom")
    return spark.read.parquet(f"{base}/cms")


def daily_sketch_upsert_job(spark, base_dir):
    """Merge every day of item_hits, then deliver the first day again: the stored
    frequency table is unchanged by the rerun and equals the one-shot sketch."""
    hits = _hits(spark, base_dir)
    store = work_dir(spark, "item-sketches")
    upsert_daily_sketches(spark, hits, store)
    first_day = hits.select(F.min(utc_day("seen_at"))).first()[0]
    if first_day is not None:
        upsert_daily_sketches(spark, hits.where(utc_day("seen_at") == F.lit(first_day)), store)
    return spark.read.parquet(f"{store.rstrip('/')}/cms").select(
        "row_index", "bucket", "total", "depth", "width", "seed")


_SEEDED_REGISTERS_SQL = """
WITH h AS (SELECT source, t.seed::INTEGER AS seed,
                  ('0x' || substr(md5(t.seed::VARCHAR || ':0:' || item), 1, 15))::BIGINT AS h
           FROM item_hits JOIN range(1, 21) t(seed) ON TRUE WHERE item IS NOT NULL),
r AS (SELECT source, seed, (h >> 50)::INTEGER AS bucket, h & 1125899906842623 AS w FROM h)
SELECT source, seed, bucket, max(CASE WHEN w = 0 THEN 51 ELSE 51 - length(bin(w)) END)::INTEGER AS rank
FROM r GROUP BY source, seed, bucket"""
DISTINCT_ACCURACY_OVER_SEEDS_SQL = f"""
WITH s AS ({_estimates_sql(_SEEDED_REGISTERS_SQL, "source, seed")}),
x AS (SELECT source, count(DISTINCT item) AS distinct_exact FROM item_hits WHERE item IS NOT NULL GROUP BY source)
SELECT x.source, s.seed, x.distinct_exact, s.distinct_est,
       abs(s.distinct_est - x.distinct_exact) / x.distinct_exact AS rel_error
FROM x JOIN s ON x.source IS NOT DISTINCT FROM s.source"""

MEMBERSHIP_FALSE_POSITIVES_SQL = f"""
WITH bits AS (SELECT DISTINCT p FROM ({_POS})),
u AS (SELECT DISTINCT item FROM probes WHERE item IS NOT NULL
      AND item NOT IN (SELECT item FROM item_hits WHERE item IS NOT NULL)),
f AS (SELECT ({hash_sql('item', SEED, 0)} % 10000) IN (SELECT p FROM bits)
             AND ({hash_sql('item', SEED, 1)} % 10000) IN (SELECT p FROM bits)
             AND ({hash_sql('item', SEED, 2)} % 10000) IN (SELECT p FROM bits) AS flag FROM u)
SELECT count(*) AS unseen_items, count(*) FILTER (WHERE flag) AS false_positives,
       coalesce(count(*) FILTER (WHERE flag) / count(*), 0.0) AS measured_fpr,
       pow((SELECT count(*) FROM bits) / 10000.0, 3) AS predicted_fpr,
       (SELECT count(*) FROM bits)::BIGINT AS set_bits
FROM f"""
