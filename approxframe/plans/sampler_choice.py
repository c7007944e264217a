"""All samplers side by side on ``meter_reports``, to choose one for a report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from approxframe.functions.hashing import uniform_sql
from approxframe.functions.numbers import number_sql
from approxframe.operators import sampling
from approxframe.operators.comparison import compare_samples
from approxframe.sources.tables import read_table


def compare_samplers(reports: DataFrame) -> DataFrame:
    """Per sampler, zone and measure: estimated sum and mean beside the exact ones."""
    rows = reports.select("report_id", "zone", "power", "pressure")
    samples = {
        "sample_bernoulli": sampling.bernoulli(rows, 0.1, key="report_id"),
        "sample_systematic": sampling.systematic(rows, 7, order_by="report_id"),
        "sample_reservoir": sampling.reservoir(rows, 1000, key="report_id"),
        "sample_stratified_fixed": sampling.stratified(rows, "zone", key="report_id", size=100),
        "sample_stratified_rate": sampling.stratified(rows, "zone", key="report_id", rate=0.1),
    }
    return compare_samples(rows, samples, ["power", "pressure"], by="zone")


def compare_samplers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare_samplers(read_table(spark, tables_dir, "meter_reports"))


COMPARE_SAMPLERS_SQL = f"""
WITH ranked AS (
  SELECT zone, power, pressure, {uniform_sql('report_id')} AS u, count(*) OVER () AS n, count(*) OVER (PARTITION BY zone) AS nz,
         row_number() OVER (ORDER BY report_id) AS place,
         row_number() OVER (ORDER BY {uniform_sql('report_id')}, report_id) AS draw,
         row_number() OVER (PARTITION BY zone ORDER BY {uniform_sql('report_id')}, report_id) AS zone_draw
  FROM meter_reports),
sampled AS (
  SELECT 'sample_bernoulli' AS sampler, zone, power, pressure, 10.0::DOUBLE AS w FROM ranked WHERE u < 0.1
  UNION ALL SELECT 'sample_systematic', zone, power, pressure, 7.0 FROM ranked WHERE place % 7 = 0
  UNION ALL SELECT 'sample_reservoir', zone, power, pressure, n::DOUBLE / least(1000, n) FROM ranked WHERE draw <= 1000
  UNION ALL SELECT 'sample_stratified_fixed', zone, power, pressure, nz::DOUBLE / least(100, nz) FROM ranked
    WHERE zone_draw <= 100
  UNION ALL SELECT 'sample_stratified_rate', zone, power, pressure, nz::DOUBLE / ceil(nz * 0.1::DECIMAL(20,1)) FROM ranked
    WHERE zone_draw <= ceil(nz * 0.1::DECIMAL(20,1))),
exact AS (
  SELECT zone, measure, sum(x) AS sum_exact, avg(x) AS avg_exact FROM (
    SELECT zone, 'power' AS measure, {number_sql('power')} AS x FROM meter_reports
    UNION ALL SELECT zone, 'pressure', {number_sql('pressure')} FROM meter_reports) GROUP BY ALL),
estimated AS (
  SELECT sampler, zone, measure, count(*) AS kept, sum(x * w) AS sum_est,
         sum(x * w) / sum(w) FILTER (x IS NOT NULL) AS avg_est FROM (
    SELECT sampler, zone, 'power' AS measure, {number_sql('power')} AS x, w FROM sampled
    UNION ALL SELECT sampler, zone, 'pressure', {number_sql('pressure')}, w FROM sampled) GROUP BY ALL),
names AS (SELECT unnest(['sample_bernoulli', 'sample_systematic', 'sample_reservoir', 'sample_stratified_fixed',
                         'sample_stratified_rate']) AS sampler),
both_sides AS (
  SELECT n.sampler, e.zone, e.measure, coalesce(kept, 0) AS kept, sum_exact, sum_est, avg_exact, avg_est,
         abs(sum_est - sum_exact) / nullif(abs(sum_exact), 0) AS s, abs(avg_est - avg_exact) / nullif(abs(avg_exact), 0) AS a
  FROM names n CROSS JOIN exact e LEFT JOIN estimated t
    ON t.sampler = n.sampler AND t.zone IS NOT DISTINCT FROM e.zone AND t.measure = e.measure)
SELECT sampler, zone, measure, kept, sum_exact, sum_est, CASE WHEN s < 1e-9 THEN 0 ELSE s END AS sum_err,
       avg_exact, avg_est, CASE WHEN a < 1e-9 THEN 0 ELSE a END AS avg_err FROM both_sides"""
