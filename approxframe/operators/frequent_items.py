"""Mergeable summaries of frequent items with signed weights.

A summary is a small table ``(by..., item, weight)``: the items whose weights are greatest by amount, and one row with a
null item that holds the sum of all absolute weights. With ``size`` items kept, an item left out weighs less than
that sum / size, since the kept ones weigh more. Adding up summaries of parts, such as days, therefore estimates every
item's weight to within that share of the whole, whatever the number or order of parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from approxframe.operators.joins import null_safe_on
from approxframe.operators.top import top_rows


def frequent_items(df: DataFrame, item: str, weight: str, by: list[str], size: int = 2000) -> DataFrame:
    """One summary per group of ``by``. Null items are skipped and null weights count as 0.

    Weights are exact in a summary: rows are added up per item before the greatest are taken.
    """
    amount = F.coalesce(F.col(weight).cast("long"), F.lit(0))
    totals = (df.where(F.col(item).isNotNull()).groupBy(*by, F.col(item).alias("item"))
              .agg(F.sum(amount).alias("weight"), F.sum(F.abs(amount)).alias("amount")))
    named = top_rows(totals, size, by, [F.desc(F.abs("weight")), F.col("item")], spread="item").select(*by, "item", "weight")
    whole = totals.groupBy(*by).agg(F.sum("amount").alias("weight")).withColumn("item", F.lit(None).cast("string"))
    return named.unionByName(whole)


def heavy_items(summaries: DataFrame, by: list[str], share: float) -> DataFrame:
    """``(by..., item, weight_est)``: items whose summed weight is at least ``share`` of all absolute weight.

    Summaries of one group are merged here. An estimate is off by the whole / size at most, so a share of 0.45%
    with 2,000 items per summary gives every item of 0.5% and none under 0.4%.
    """
    merged = summaries.groupBy(*by, "item").agg(F.sum("weight").cast("double").alias("weight_est"))
    whole = merged.where("item is null").select(*by, F.col("weight_est").alias("whole"))
    named = merged.where("item is not null")
    heavy = named.join(whole, null_safe_on(named, whole, by)).where(F.col("weight_est") >= F.lit(share) * F.col("whole"))
    return heavy.select(*[named[c] for c in by], "item", "weight_est")
