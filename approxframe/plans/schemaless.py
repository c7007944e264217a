"""Jobs over ``kv_rows``: schemaless rows keyed by cell name.

The original loader's row model is a map per row, where a row without a key
simply lacks it. Here the map stays a column and cells are read with a
null-returning lookup, so the rows keep their shape at any scale and the
aggregation is an ordinary partial/final hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from approxframe.functions.numbers import number_sql
from approxframe.operators.aggregates import measure_summary
from approxframe.sources.kv import map_rows_to_table
from approxframe.sources.tables import read_table


def _kv(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "kv_rows")


def kv_table(kv_rows: DataFrame, names=("category", "value", "site")) -> DataFrame:
    """One row per input row: row_id plus the cell under each requested name."""
    return map_rows_to_table(kv_rows, names, keep=("row_id",))


def kv_category_totals(kv_rows: DataFrame) -> DataFrame:
    """Per category cell (rows without one form one null group): row count and value total."""
    t = map_rows_to_table(kv_rows, ("category", "value"))
    return measure_summary(t, "value", by="category", outputs=("count", "sum"))


def kv_category_summary(kv_rows: DataFrame) -> DataFrame:
    """Per category cell: rows, rows with a number, and SUM/AVG/MIN/MAX of the value cell."""
    t = map_rows_to_table(kv_rows, ("category", "value"))
    return measure_summary(t, "value", by="category", outputs=("count", "n", "sum", "avg", "min", "max"))


def kv_table_job(spark, base_dir):
    return kv_table(_kv(spark, base_dir))


def kv_category_totals_job(spark, base_dir):
    return kv_category_totals(_kv(spark, base_dir))


def kv_category_summary_job(spark, base_dir):
    return kv_category_summary(_kv(spark, base_dir))


_KV = "(SELECT row_id, cells['category'] AS category, cells['value'] AS value, cells['site'] AS site FROM kv_rows)"
_X = number_sql("value")
KV_TABLE_SQL = f"SELECT row_id, category, value, site FROM {_KV}"
KV_CATEGORY_TOTALS_SQL = f"""
SELECT category, count(*) AS row_count, coalesce(sum({_X}), 0.0) AS value_sum FROM {_KV} GROUP BY category"""
KV_CATEGORY_SUMMARY_SQL = f"""
SELECT category, count(*) AS row_count, count({_X}) AS value_count, coalesce(sum({_X}), 0.0) AS value_sum,
       coalesce(avg({_X}), 0.0) AS value_avg, coalesce(min({_X}), 0.0) AS value_min,
       coalesce(max({_X}), 0.0) AS value_max
FROM {_KV} GROUP BY category"""
