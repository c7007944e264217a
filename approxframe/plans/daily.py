"""Tables with one partition per day, where a day delivered again replaces its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ROW = "is_row"


def replace_days(rows: DataFrame, delivered: DataFrame, path: str, *order: str) -> None:
    """Write ``rows`` to their ``day`` partitions, replacing every day in ``delivered``.

    Overwriting touches only partitions that get a row, so each delivered day also gets a marker row: a day
    that no longer yields anything is emptied, not left as it was.
    """
    days = delivered.select("day").distinct().withColumn(_ROW, F.lit(False))
    marked = rows.withColumn(_ROW, F.lit(True)).unionByName(days, allowMissingColumns=True)
    dealt = marked.repartitionByRange("day", *order) if order else marked.repartition("day")
    (dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def stored_days(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a table written by :func:`replace_days`."""
    return spark.read.parquet(path).where(_ROW).drop(_ROW)
