"""Exact aggregates over the ``readings`` measurement table.

The measure ``value`` is text; its number is read by
:func:`approxframe.functions.numbers.leading_number`. COUNT counts rows,
including rows without a number, and each aggregate skips only its own
unreadable cells. Group keys are kept exactly as stored.

Every job is a single scan feeding one hash aggregation with partial
aggregation before the shuffle, so a hot key (one site holds about a tenth of
the rows; a category up to a third) is combined map-side. Only the columns a
job needs are read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from approxframe.functions.estimators import est_avg, est_max, est_min, est_sum, exact_count, relative_error
from approxframe.functions.hashing import hash_sql
from approxframe.functions.numbers import (
    NUMBER_PREFIX, SPACE, has_trailing_text, leading_number, number_class, number_sql,
)
from approxframe.operators import sketches
from approxframe.operators.aggregates import aggregate, measure_summary, select_aggregates
from approxframe.sources.tables import read_table

_V = number_sql("value")


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "readings")


# ---------------------------------------------------------------- single aggregates

def count_rows(readings: DataFrame) -> DataFrame:
    """COUNT(*): every row, repeats and rows with nulls included; 0 on empty input."""
    return aggregate(readings.select("reading_id"), {"row_count": exact_count()})


def count_value_column(readings: DataFrame) -> DataFrame:
    """COUNT(value) with the original meaning: the number of rows, not of non-null cells."""
    return aggregate(readings.select("value"), {"value_count": exact_count()})


def value_total(readings: DataFrame) -> DataFrame:
    x = leading_number("value")
    return aggregate(readings, {"value_sum": est_sum(x, None)})


def value_mean(readings: DataFrame) -> DataFrame:
    x = leading_number("value")
    return aggregate(readings, {"value_avg": est_avg(x, None)})


def value_minimum(readings: DataFrame) -> DataFrame:
    x = leading_number("value")
    return aggregate(readings, {"value_min": est_min(x)})


def value_maximum(readings: DataFrame) -> DataFrame:
    x = leading_number("value")
    return aggregate(readings, {"value_max": est_max(x)})


def value_summary(readings: DataFrame) -> DataFrame:
    """COUNT, SUM, AVG, MIN and MAX in one pass; exactly one row even on empty input."""
    return measure_summary(readings.select("value"), "value")


def count_rows_job(spark, base_dir):
    return count_rows(_readings(spark, base_dir))


def count_value_column_job(spark, base_dir):
    return count_value_column(_readings(spark, base_dir))


def value_total_job(spark, base_dir):
    return value_total(_readings(spark, base_dir))


def value_mean_job(spark, base_dir):
    return value_mean(_readings(spark, base_dir))


def value_minimum_job(spark, base_dir):
    return value_minimum(_readings(spark, base_dir))


def value_maximum_job(spark, base_dir):
    return value_maximum(_readings(spark, base_dir))


def value_summary_job(spark, base_dir):
    return value_summary(_readings(spark, base_dir))


COUNT_ROWS_SQL = "SELECT count(*) AS row_count FROM readings"
COUNT_VALUE_COLUMN_SQL = "SELECT count(*) AS value_count FROM readings"
VALUE_TOTAL_SQL = f"SELECT coalesce(sum({_V}), 0.0) AS value_sum FROM readings"
VALUE_MEAN_SQL = f"SELECT coalesce(avg({_V}), 0.0) AS value_avg FROM readings"
VALUE_MINIMUM_SQL = f"SELECT coalesce(min({_V}), 0.0) AS value_min FROM readings"
VALUE_MAXIMUM_SQL = f"SELECT coalesce(max({_V}), 0.0) AS value_max FROM readings"
VALUE_SUMMARY_SQL = f"""
SELECT count(*) AS row_count, coalesce(sum({_V}), 0.0) AS value_sum, coalesce(avg({_V}), 0.0) AS value_avg,
       coalesce(min({_V}), 0.0) AS value_min, coalesce(max({_V}), 0.0) AS value_max
FROM readings"""


# ---------------------------------------------------------------- several text measures

def text_measures_summary(readings: DataFrame) -> DataFrame:
    """Aggregate two text measures (value and site); an unreadable cell is skipped
    only by the aggregates of its own column, never dropped from the others."""
    v = leading_number("value")
    s = leading_number("site")
    return aggregate(readings.select("value", "site"), {
        "row_count": exact_count(),
        "value_sum": est_sum(v, None),
        "value_avg": est_avg(v, None),
        "value_n": F.count(v),
        "site_n": F.count(s),
        "site_sum": est_sum(s, None),
    })


def text_measures_summary_job(spark, base_dir):
    return text_measures_summary(_readings(spark, base_dir))


TEXT_MEASURES_SUMMARY_SQL = f"""
SELECT count(*) AS row_count, coalesce(sum({_V}), 0.0) AS value_sum, coalesce(avg({_V}), 0.0) AS value_avg,
       count({_V}) AS value_n, count({number_sql('site')}) AS site_n,
       coalesce(sum({number_sql('site')}), 0.0) AS site_sum
FROM readings"""


# ---------------------------------------------------------------- grouped

def category_summary(readings: DataFrame) -> DataFrame:
    """Per category as stored: row count and SUM/AVG/MIN/MAX of the measure."""
    return measure_summary(readings.select("category", "value"), "value", by="category")


def site_category_summary(readings: DataFrame) -> DataFrame:
    """Per (site, category) pair: row count, SUM and AVG of the measure."""
    return measure_summary(readings.select("site", "category", "value"), "value",
                           by=["site", "category"], outputs=("count", "sum", "avg"))


def category_site_pairs(readings: DataFrame) -> DataFrame:
    """The distinct (category, site) pairs, null being a value of its own."""
    return readings.select("category", "site").distinct()


def category_summary_job(spark, base_dir):
    return category_summary(_readings(spark, base_dir))


def site_category_summary_job(spark, base_dir):
    return site_category_summary(_readings(spark, base_dir))


def category_site_pairs_job(spark, base_dir):
    return category_site_pairs(_readings(spark, base_dir))


CATEGORY_SUMMARY_SQL = f"""
SELECT category, count(*) AS row_count, coalesce(sum({_V}), 0.0) AS value_sum,
       coalesce(avg({_V}), 0.0) AS value_avg, coalesce(min({_V}), 0.0) AS value_min,
       coalesce(max({_V}), 0.0) AS value_max
FROM readings GROUP BY category"""
SITE_CATEGORY_SUMMARY_SQL = f"""
SELECT site, category, count(*) AS row_count, coalesce(sum({_V}), 0.0) AS value_sum,
       coalesce(avg({_V}), 0.0) AS value_avg
FROM readings GROUP BY site, category"""
CATEGORY_SITE_PAIRS_SQL = "SELECT DISTINCT category, site FROM readings"


# ---------------------------------------------------------------- hot site

def site_summary(readings: DataFrame) -> DataFrame:
    """Per site: rows, measure total, share of all rows, first and last reading time.

    One site holds about a tenth of the rows; partial aggregation combines it
    map-side. The share's denominator is a scalar subquery counting the
    table's rows, which reads no column, so no join is needed.
    """
    x = leading_number("value")
    per_site = readings.groupBy("site").agg(
        exact_count().alias("row_count"),
        est_sum(x, None).alias("value_sum"),
        F.min("recorded_at").alias("first_recorded"),
        F.max("recorded_at").alias("last_recorded"))
    total = readings.agg(exact_count()).scalar()
    return per_site.select("site", "row_count", "value_sum", (F.col("row_count") / total).alias("share"),
                           "first_recorded", "last_recorded")


def site_summary_job(spark, base_dir):
    return site_summary(_readings(spark, base_dir))


SITE_SUMMARY_SQL = f"""
SELECT site, count(*) AS row_count, coalesce(sum({_V}), 0.0) AS value_sum,
       count(*) / (SELECT count(*) FROM readings) AS share,
       min(recorded_at) AS first_recorded, max(recorded_at) AS last_recorded
FROM readings GROUP BY site"""


# ---------------------------------------------------------------- validation profile

def measure_profile(readings: DataFrame) -> DataFrame:
    """Per category: how many measure cells are null, empty, unreadable, out of
    range or readable, and how many readable cells carry trailing text."""
    cls = number_class("value")
    df = readings.select("category", cls.alias("_cls"), has_trailing_text("value").alias("_partial"))

    def n(kind):
        return F.count(F.when(F.col("_cls") == kind, F.lit(1)))

    return df.groupBy("category").agg(
        exact_count().alias("rows"),
        n("null").alias("null_cells"),
        n("empty").alias("empty_cells"),
        n("unreadable").alias("unreadable"),
        n("out_of_range").alias("out_of_range"),
        n("readable").alias("readable"),
        F.count(F.when((F.col("_cls") == "readable") & F.col("_partial"), F.lit(1))).alias("partial"))


def measure_profile_job(spark, base_dir):
    return measure_profile(_readings(spark, base_dir))


_PREFIX = f"^({SPACE}*{NUMBER_PREFIX})"
_BLANK = f"^{SPACE}*$"
MEASURE_PROFILE_SQL = f"""
WITH c AS (SELECT category, value, TRY_CAST(regexp_extract(value, '{_PREFIX}', 1) AS DOUBLE) AS x,
                  regexp_extract(value, '{_PREFIX}', 1) AS m FROM readings),
k AS (SELECT category,
             CASE WHEN value IS NULL THEN 'null' WHEN regexp_matches(value, '{_BLANK}') THEN 'empty'
                  WHEN x IS NULL THEN 'unreadable' WHEN isinf(x) THEN 'out_of_range' ELSE 'readable' END AS cls,
             length(m) > 0 AND NOT regexp_matches(substr(value, length(m) + 1), '{_BLANK}') AS partial FROM c)
SELECT category, count(*) AS rows, count(*) FILTER (WHERE cls = 'null') AS null_cells,
       count(*) FILTER (WHERE cls = 'empty') AS empty_cells, count(*) FILTER (WHERE cls = 'unreadable') AS unreadable,
       count(*) FILTER (WHERE cls = 'out_of_range') AS out_of_range,
       count(*) FILTER (WHERE cls = 'readable') AS readable,
       count(*) FILTER (WHERE cls = 'readable' AND partial) AS partial
FROM k GROUP BY category"""


# ---------------------------------------------------------------- output names and order

def category_aliases(readings: DataFrame) -> DataFrame:
    """SELECT SUM(value) AS total, category, AVG(value), COUNT(*) AS rows, MAX(value) ... GROUP BY category:
    outputs in the requested order, aliased aggregates by alias, the others by their upper-cased form."""
    return select_aggregates(readings.select("category", "value"),
                             [("SUM", "value", "total"), "category", ("AVG", "value"), ("COUNT", "*", "rows"),
                              ("MAX", "value")], by="category")


def category_aliases_job(spark, base_dir):
    return category_aliases(_readings(spark, base_dir))


CATEGORY_ALIASES_SQL = f"""
SELECT coalesce(sum({_V}), 0.0) AS total, category, coalesce(avg({_V}), 0.0) AS "AVG(VALUE)",
       count(*) AS rows, coalesce(max({_V}), 0.0) AS "MAX(VALUE)"
FROM readings GROUP BY category"""


# ---------------------------------------------------------------- distinct sites

def category_distinct_sites(readings: DataFrame, m: int = 1024, seed: int = 42) -> DataFrame:
    """Per category with a reporting site: distinct sites counted exactly and
    estimated from an ``m``-register distinct-count sketch, with the relative error.

    The exact count is a two-level hash aggregation ((category, site), then
    category), the sketch a per-(category, register) maximum; both combine
    map-side. The two per-category results are joined null-safely.
    """
    df = readings.select("category", "site").where(F.col("site").isNotNull())
    exact = df.distinct().groupBy("category").agg(exact_count().alias("sites_exact"))
    est = sketches.hll_estimate(sketches.hll_registers(df, "site", by="category", m=m, seed=seed), by="category")
    est = est.withColumnRenamed("category", "_cat")
    joined = exact.join(est, exact["category"].eqNullSafe(est["_cat"]))
    return joined.select("category", "sites_exact", F.col("distinct_est").alias("sites_est"),
                         relative_error(F.col("distinct_est"), F.col("sites_exact").cast("double")).alias("rel_error"))


def category_distinct_sites_job(spark, base_dir):
    return category_distinct_sites(_readings(spark, base_dir))


_SITE_REGISTERS_SQL = f"""
WITH h AS (SELECT category, {hash_sql("site", 42, 0)} AS h FROM readings WHERE site IS NOT NULL),
r AS (SELECT category, (h >> 50)::INTEGER AS bucket, h & 1125899906842623 AS w FROM h)
SELECT category, bucket, max(CASE WHEN w = 0 THEN 51 ELSE 51 - length(bin(w)) END)::INTEGER AS rank
FROM r GROUP BY category, bucket"""
CATEGORY_DISTINCT_SITES_SQL = f"""
WITH g AS (SELECT category, count(*) AS present, sum(pow(2.0, -rank)) AS z FROM ({_SITE_REGISTERS_SQL})
           GROUP BY category),
e AS (SELECT category, 1024.0 - present AS empty,
             (0.7213 / (1.0 + 1.079 / 1024.0)) * 1024.0 * 1024.0 / (z + 1024.0 - present) AS raw FROM g),
s AS (SELECT category, CASE WHEN raw <= 2.5 * 1024.0 AND empty > 0 THEN 1024.0 * ln(1024.0 / empty) ELSE raw END
             AS est FROM e),
x AS (SELECT category, count(DISTINCT site) AS sites_exact FROM readings WHERE site IS NOT NULL GROUP BY category)
SELECT x.category, x.sites_exact, s.est AS sites_est, abs(s.est - x.sites_exact) / x.sites_exact AS rel_error
FROM x JOIN s ON x.category IS NOT DISTINCT FROM s.category"""
