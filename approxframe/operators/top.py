"""The first rows of every group, without sorting a large group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rows(df: DataFrame, n: int, by: list[str], order: list[Column], spread: str, rank: str | None = None,
             pieces: int = 64) -> DataFrame:
    """The first ``n`` rows of each group of ``by`` in the given order, with their rank if a name is given.

    Each group is first cut into pieces by a hash of the column ``spread``. Only the first rows of every piece are ranked
    together, at most ``n * pieces`` of them, so the order should be total for the same rows to stay in every run.
    """
    piece, place = "_piece", "_place"
    cut = df.withColumn(piece, F.pmod(F.xxhash64(spread), F.lit(pieces)))
    within = cut.withColumn(place, F.row_number().over(Window.partitionBy(*by, piece).orderBy(*order)))
    first = within.where(F.col(place) <= n).drop(piece, place)
    ranked = first.withColumn(rank or place, F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    kept = ranked.where(F.col(rank or place) <= n)
    return kept if rank else kept.drop(place)
