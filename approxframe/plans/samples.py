"""Weighted samples of the ``readings`` table.

Each job returns the kept rows with every input column unchanged plus
``_weight``. Random choices use u(reading_id) with seed 42 (see
:mod:`approxframe.functions.hashing`), so repeated rows (exact copies sharing
a reading_id) are kept or dropped together and the sample does not depend on
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from approxframe.functions.hashing import uniform_sql
from approxframe.operators import sampling
from approxframe.sources.tables import read_table

SEED = 42
_COLS = "reading_id, category, value, site, recorded_at, ingested_at"


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "readings")


def bernoulli_sample(readings: DataFrame, rate: float = 0.1) -> DataFrame:
    return sampling.bernoulli(readings, rate, key="reading_id", seed=SEED)


def systematic_sample(readings: DataFrame, step: int = 7) -> DataFrame:
    return sampling.systematic(readings, step, order_by="reading_id")


def reservoir_sample(readings: DataFrame, size: int = 1000) -> DataFrame:
    return sampling.reservoir(readings, size, key="reading_id", seed=SEED)


def category_fixed_sample(readings: DataFrame, size: int = 100) -> DataFrame:
    return sampling.stratified(readings, "category", key="reading_id", size=size, seed=SEED)


def category_rate_sample(readings: DataFrame, rate: float = 0.1) -> DataFrame:
    return sampling.stratified(readings, "category", key="reading_id", rate=rate, seed=SEED)


def site_rate_sample(readings: DataFrame, rate: float = 0.01) -> DataFrame:
    """Stratified by site: the hot site (about a tenth of the rows) is searched by
    histogram like every other stratum, and every small site keeps a row."""
    return sampling.stratified(readings, "site", key="reading_id", rate=rate, seed=SEED)


def category_sample_rates(readings: DataFrame, rate: float = 0.1) -> DataFrame:
    """Realised rate of the category-stratified sample, per stratum and overall."""
    s = category_rate_sample(readings.select("reading_id", "category"), rate)
    return sampling.sampling_rate(s, by="category").select("scope", "category", "kept", "represented", "rate")


def resample(readings: DataFrame, first_rate: float = 0.2, second_rate: float = 0.5,
             second_seed: int = 7) -> DataFrame:
    """A Bernoulli sample of a Bernoulli sample; the weights multiply."""
    first = sampling.bernoulli(readings, first_rate, key="reading_id", seed=SEED)
    return sampling.bernoulli(first, second_rate, key="reading_id", seed=second_seed)


def bernoulli_sample_job(spark, base_dir):
    return bernoulli_sample(_readings(spark, base_dir))


def systematic_sample_job(spark, base_dir):
    return systematic_sample(_readings(spark, base_dir))


def reservoir_sample_job(spark, base_dir):
    return reservoir_sample(_readings(spark, base_dir))


def category_fixed_sample_job(spark, base_dir):
    return category_fixed_sample(_readings(spark, base_dir))


def category_rate_sample_job(spark, base_dir):
    return category_rate_sample(_readings(spark, base_dir))


def site_rate_sample_job(spark, base_dir):
    return site_rate_sample(_readings(spark, base_dir))


def category_sample_rates_job(spark, base_dir):
    return category_sample_rates(_readings(spark, base_dir))


def resample_job(spark, base_dir):
    return resample(_readings(spark, base_dir))


BERNOULLI_SAMPLE_SQL = f"SELECT {_COLS}, 10.0 AS _weight FROM readings WHERE {uniform_sql('reading_id')} < 0.1"
SYSTEMATIC_SAMPLE_SQL = f"""
SELECT {_COLS}, 7.0 AS _weight FROM (
  SELECT *, row_number() OVER (ORDER BY reading_id) AS pos FROM readings) WHERE pos % 7 = 0"""
RESERVOIR_SAMPLE_SQL = f"""
SELECT {_COLS}, n::DOUBLE / least(1000, n) AS _weight FROM (
  SELECT *, row_number() OVER (ORDER BY {uniform_sql('reading_id')}, reading_id) AS rn,
         count(*) OVER () AS n FROM readings) WHERE rn <= 1000"""


def _stratified_sql(stratum: str, keep: str) -> str:
    return f"""
SELECT {_COLS}, n::DOUBLE / ({keep}) AS _weight FROM (
  SELECT *, row_number() OVER (PARTITION BY {stratum} ORDER BY {uniform_sql('reading_id')}, reading_id) AS rn,
         count(*) OVER (PARTITION BY {stratum}) AS n FROM readings) WHERE rn <= ({keep})"""


CATEGORY_FIXED_SAMPLE_SQL = _stratified_sql("category", "least(100, n)")
CATEGORY_RATE_SAMPLE_SQL = _stratified_sql("category", "ceil(n * 0.1::DECIMAL(20,1))")
SITE_RATE_SAMPLE_SQL = _stratified_sql("site", "ceil(n * 0.01::DECIMAL(20,2))")
CATEGORY_SAMPLE_RATES_SQL = f"""
WITH s AS ({CATEGORY_RATE_SAMPLE_SQL})
SELECT 'stratum' AS scope, category, count(*) AS kept, sum(_weight) AS represented,
       count(*) / sum(_weight) AS rate FROM s GROUP BY category
UNION ALL
SELECT 'all', NULL, count(*), coalesce(sum(_weight), 0.0),
       coalesce(count(*) / sum(_weight), 0.0) FROM s"""
RESAMPLE_SQL = f"""
SELECT {_COLS}, 10.0 AS _weight FROM readings
WHERE {uniform_sql('reading_id', 42)} < 0.2 AND {uniform_sql('reading_id', 7)} < 0.5"""
