"""A generated measurement table with the shape of the original benchmark input.

``synthetic_table(spark, rows)`` gives ``rows`` rows of (id, category, value):
category uniform over A to E, value a uniform integer from 50 to 500 inclusive,
written as text like a delivered CSV cell. Both columns come from seeded
hashes of the row id, so the table is the same on every run and cluster, and
``spark.range`` spreads its generation over all tasks without any input.
It is meant for benchmarks at a chosen scale, not as data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from approxframe.functions.hashing import seeded_hash_mod

# The original generator's categories and value range.
CATEGORIES = ["A", "B", "C", "D", "E"]
VALUE_MIN, VALUE_MAX = 50, 500


def synthetic_table(spark: SparkSession, rows: int, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``rows`` generated rows: id, category (A to E), value (text of an integer in 50..500)."""
    if int(rows) < 0:
        raise ValueError(f"rows must not be negative, got {rows}")
    ids = spark.range(0, int(rows), numPartitions=partitions) if partitions else spark.range(0, int(rows))
    pick = seeded_hash_mod(F.col("id"), len(CATEGORIES), seed, 1)
    category = F.element_at(F.array(*[F.lit(c) for c in CATEGORIES]), (pick + 1).cast("int"))
    value = F.lit(VALUE_MIN) + seeded_hash_mod(F.col("id"), VALUE_MAX - VALUE_MIN + 1, seed, 2)
    return ids.select("id", category.alias("category"), value.cast("string").alias("value"))
