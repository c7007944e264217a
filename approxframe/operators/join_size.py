"""Forecasting how many rows a join gives, from a signed count sketch of each join column.

Every key adds +1 or -1, by its hash, to one cell in each of a few rows of cells. Cells of two columns that met the same keys
grow alike, and keys that only share a cell cancel out on average, so the sum of products of
both columns' cells estimates the number of matching pairs. The middle one of the rows' sums is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def signed_counts(df: DataFrame, key: str, depth: int = 5, width: int = 16_384, seed: int = 42) -> DataFrame:
    """``(row_index, cell, total)``: at most ``depth * width`` numbers, whatever the table's size.

    Keys are compared by their text, so an integer matches the same integer of another type. Null keys are skipped.
    """
    hashed = F.xxhash64(F.lit(seed) + F.col("row_index"), F.col("key"))
    keys = df.where(F.col(key).isNotNull()).select(
        F.col(key).cast("string").alias("key"), F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row_index"))
    sign = F.lit(1) - 2 * F.shiftrightunsigned(hashed, 63)
    return (keys.select("row_index", F.pmod(hashed, F.lit(width)).cast("int").alias("cell"), sign.alias("sign"))
            .groupBy("row_index", "cell").agg(F.sum("sign").alias("total")))


def join_size(left: DataFrame, right: DataFrame, depth: int = 5) -> DataFrame:
    """One row with ``rows_est``, the estimated number of pairs of rows with equal keys.

    Its standard error is at most sqrt(2 / width) of the root of both self-joins' sizes multiplied.
    """
    met = left.join(right.withColumnRenamed("total", "other"), ["row_index", "cell"])
    product = F.col("total").cast("double") * F.col("other")
    sums = [F.coalesce(F.sum(F.when(F.col("row_index") == i, product)), F.lit(0.0)) for i in range(depth)]
    return met.agg(F.greatest(F.array_sort(F.array(*sums))[depth // 2], F.lit(0.0)).alias("rows_est"))
