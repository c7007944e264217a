"""Quantile summaries that can be stored and merged.

A summary has a group's numbers at evenly spaced ranks, and how many numbers there were. Its size is fixed, and so is its error,
as a share of the numbers: half a step between ranks, and as much again for finding the ranks. Merging adds no error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Numbers in a summary: ranks are found to within 0.1% of a group's numbers.
POINTS = 1000


def quantile_summary(df: DataFrame, value: str, by: list[str], points: int = POINTS) -> DataFrame:
    """One row per group with a number: ``number_count`` and ``points``, the numbers at evenly spaced ranks.

    Nulls don't count. Tasks summarise their own rows first, so a group of any size moves little data.
    """
    ranks = F.array(*[F.lit((i + 0.5) / points) for i in range(points)])
    return df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count("*").alias("number_count"), F.percentile_approx(value, ranks, 2 * points).alias("points"))


def merged_quantiles(summaries: DataFrame, by: list[str], ranks: dict[str, float], *others: Column) -> DataFrame:
    """Per group of summaries of one size, the quantiles named in ``ranks`` over all their numbers, and ``others``.

    Each point stands for an equal part of its summary's numbers.
    """
    dealt = summaries.withColumn("point", F.explode("points"))
    found = dealt.groupBy(*by).agg(
        F.percentile("point", F.array(*map(F.lit, ranks.values())), F.col("number_count")).alias("found"), *others)
    return found.withColumns({name: F.col("found")[i] for i, name in enumerate(ranks)}).drop("found")
