"""Was an item seen in the last days? Membership filters that are sized by day and forgotten by day.

Each day has a filter of its own, with a 64-bit word for every two distinct items of the day. An item sets five bits of
one word. An item seen in a period is never missed; one that was not seen is taken for seen in about 0.05% of lookups
per day. Adding a day reads only that day's rows, and forgetting one leaves the others as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Distinct items per word, and bits that an item sets in it.
ITEMS_PER_WORD, BITS = 2, 5


def _word(item: Column, words: Column) -> Column:
    return F.pmod(F.xxhash64(item), words)


def _bits(item: Column) -> Column:
    chosen = F.xxhash64(F.lit(BITS), item)
    out = F.lit(0).cast("long")
    for i in range(BITS):
        place = F.shiftrightunsigned(chosen, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        out = out.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return out


def day_filters(df: DataFrame, item: str, day: str = "day") -> DataFrame:
    """``(day, words, word, bits)``: a filter per day that fits its distinct items. Null items are skipped."""
    items = df.where(F.col(item).isNotNull()).select(F.col(day).alias("day"), F.col(item).alias("item")).distinct()
    sizes = items.groupBy("day").agg(F.ceil(F.count("*") / ITEMS_PER_WORD).alias("words"))
    placed = items.join(sizes, "day").select("day", "words", _word(F.col("item"), F.col("words")).alias("word"),
                                             _bits(F.col("item")).alias("mask"))
    return placed.groupBy("day", "words", "word").agg(F.bit_or("mask").alias("bits"))


def seen_within(df: DataFrame, item: str, day: str, filters: DataFrame, days: int, column: str = "seen_lately") -> DataFrame:
    """Add whether ``filters`` may have seen each row's item on one of the ``days`` days that end with its ``day``.

    A null item gives null. Every distinct item and day is looked up once.
    """
    asked = df.where(F.col(item).isNotNull()).select(F.col(item).alias("asked_item"), F.col(day).alias("asked_day")).distinct()
    looked = asked.withColumn("day", F.explode(F.sequence(F.date_sub("asked_day", days - 1), F.col("asked_day"))))
    sized = looked.join(filters.select("day", "words").distinct(), "day")
    placed = sized.select("asked_item", "asked_day", "day", _word(F.col("asked_item"), F.col("words")).alias("word"),
                          _bits(F.col("asked_item")).alias("mask"))
    found = (placed.join(filters, ["day", "word"]).where(F.col("bits").bitwiseAND(F.col("mask")) == F.col("mask"))
             .select("asked_item", "asked_day", F.lit(True).alias("is_found")).distinct())
    joined = df.join(found, (F.col(item) == F.col("asked_item")) & (F.col(day) == F.col("asked_day")), "left")
    flag = F.when(F.col(item).isNotNull(), F.coalesce("is_found", F.lit(False)))
    return joined.withColumn(column, flag).drop("asked_item", "asked_day", "is_found")
