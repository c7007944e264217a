"""How much sets of items overlap, from a small sample of hashes per set.

A summary keeps the least hashes of a set's distinct items. Under the lower of two summaries' cuts both hold every hash of
their sets, so intersections and differences can be counted there and scaled up. Summaries merge by taking the
least hashes of both, and items that come again change nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from approxframe.functions.hashing import H_BITS, seeded_hash
from approxframe.operators.top import top_rows


def least_hashes(df: DataFrame, item: str, by: str, size: int = 8192, seed: int = 42) -> DataFrame:
    """``(by, hash)``: the ``size`` least hashes of each group's distinct items; null items are skipped."""
    hashes = df.where(F.col(item).isNotNull()).select(by, seeded_hash(item, seed).alias("hash")).distinct()
    return top_rows(hashes, size, [by], [F.col("hash")], spread="hash")


def merge_least_hashes(*summaries: DataFrame, by: str, size: int = 8192) -> DataFrame:
    """The summary of the sets' unions. All parts must have been built with this size and one seed."""
    return top_rows(reduce(DataFrame.unionByName, summaries).distinct(), size, [by], [F.col("hash")], spread="hash")


def overlaps(summary: DataFrame, by: str, size: int = 8192) -> DataFrame:
    """``(a, b, common_est, only_a_est, only_b_est)`` for every two groups, ``a`` first in order and null before all.

    One row per group, a list of at most ``size`` hashes, is joined with those after it, since the result has every pair. The
    standard error is at most 1 / sqrt(``size``) of both sets together.
    """
    whole = 1 << H_BITS
    sets = summary.groupBy(by).agg(F.array_sort(F.collect_list("hash")).alias("hashes"))
    sets = sets.withColumn("cut", F.when(F.size("hashes") < size, F.lit(whole)).otherwise(F.element_at("hashes", -1)))
    a = sets.select(F.col(by).alias("a"), F.col("hashes").alias("a_hashes"), F.col("cut").alias("a_cut"))
    b = sets.select(F.col(by).alias("b"), F.col("hashes").alias("b_hashes"), F.col("cut").alias("b_cut"))
    pairs = a.join(b, (F.col("a") < F.col("b")) | (F.col("a").isNull() & F.col("b").isNotNull()))
    pairs = pairs.withColumn("cut", F.least("a_cut", "b_cut"))

    def under(hashes) -> Column:
        return F.size(F.filter(hashes, lambda h: h < F.col("cut")))

    both, scale = under(F.array_intersect("a_hashes", "b_hashes")), F.lit(float(whole)) / F.col("cut")
    return pairs.select("a", "b", (both * scale).alias("common_est"), ((under("a_hashes") - both) * scale).alias("only_a_est"),
                        ((under("b_hashes") - both) * scale).alias("only_b_est"))
