"""Periods in which the weighted count of a trailing window is above a limit.

An event counts from its own time until the window's length later, both moments included, so the count changes
only at these two ends. Counts are summed in blocks of time as long as the window. What leaves in a block entered in the
block before, so the changes of a block also tell its opening count, and the changes of one key, however many, are
ordered block by block. Only what a block says about its breaches, a row or a few, is ordered over all time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from approxframe.operators.timeutil import MICROS_PER_SECOND, floor_div


def limit_breaches(events: DataFrame, ts: str, key: str, weight: str, seconds: int, limit: int) -> DataFrame:
    """Each longest unbroken period with a count over ``limit``: ``(key, breach_start, breach_end, peak)``.

    The count at any moment t is the weight of the key's events in [t - seconds, t]. Time is continuous: periods with any gap
    between them stay apart. Events without a time or a positive weight are skipped; a null key is a key
    of its own. ``limit`` must not be negative.
    """
    if limit < 0:
        raise ValueError(f"the limit must not be negative, not {limit}")
    length = seconds * MICROS_PER_SECOND
    # Half microseconds: an event enters at its time and leaves just after the last moment it counts.
    enters = 2 * F.unix_micros(ts)
    ends = F.array(F.struct(enters.alias("tick"), F.col(weight).alias("change")),
                   F.struct((enters + 2 * length + 1).alias("tick"), (-F.col(weight)).alias("change")))
    changes = (events.where(F.col(ts).isNotNull() & (F.col(weight) > 0)).select(F.col(key).alias("k"), F.explode(ends).alias("e"))
               .select("k", "e.tick", "e.change").withColumn("block", floor_div(F.col("tick"), 2 * length)))

    # By ranges of ticks, so that changes at one moment count together.
    ticks = Window.partitionBy("k", "block").orderBy("tick")
    in_block, earlier = ticks.rangeBetween(Window.unboundedPreceding, 0), ticks.rangeBetween(Window.unboundedPreceding, -1)
    opening = F.sum(F.greatest(-F.col("change"), F.lit(0))).over(ticks.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    counts = changes.withColumns({"count": opening + F.sum("change").over(in_block),
                                  "before": opening + F.coalesce(F.sum("change").over(earlier), F.lit(0))})

    above, was_above = F.col("count") > limit, F.col("before") > limit
    starts = F.when(above & ~was_above, F.col("tick"))
    pieces = (counts.where(above | was_above).withColumn("part", F.count(starts).over(in_block))
              .groupBy("k", "block", "part")
              .agg(F.min(starts).alias("start"), F.max(F.when(~above, F.col("tick"))).alias("end"),
                   F.max(F.when(above, F.col("count"))).alias("peak")))
    in_order = Window.partitionBy("k").orderBy("block", "part").rowsBetween(Window.unboundedPreceding, 0)
    periods = (pieces.withColumn("period", F.count("start").over(in_order)).groupBy("k", "period")
               .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.max("peak").alias("peak")))
    return periods.select(F.col("k").alias(key), F.timestamp_micros(floor_div(F.col("start"), 2)).alias("breach_start"),
                          F.timestamp_micros(floor_div(F.col("end"), 2)).alias("breach_end"), "peak")
