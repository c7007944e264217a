"""Rows without a key, stored loads after a crash or a new delivery, and sketches of another shape.

All rows are made up for the tests.
"""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F
from approxframe.operators import sampling, sketches
from approxframe.plans import item_sketches


@pytest.fixture(scope="module")
def part_keyed(spark):
    return spark.range(1000).selectExpr("if(id % 4 = 0, null, id) key", "id % 2 half", "id")


@pytest.mark.parametrize("sampler, rows", [
    (lambda df: sampling.reservoir(df, 100, "key"), 100),
    (lambda df: sampling.bernoulli(df, 1.0, "key"), 1000),
    (lambda df: sampling.bernoulli(df, 1.0, "key", hash="xxhash64"), 1000),
    (lambda df: sampling.systematic(df, 1, "key"), 1000),
    (lambda df: sampling.systematic(df, 10, "key"), 100),
    (lambda df: sampling.stratified(df, "half", "key", rate=0.9), 900),
    (lambda df: sampling.stratified(df, "half", "key", size=50), 100),
])
def test_samplers_keep_rows_without_a_key(part_keyed, sampler, rows):
    kept = sampler(part_keyed).agg(F.count("*"), F.sum("_weight"), F.countDistinct("id")).first()
    assert kept[0] == kept[2] == rows and kept[1] == pytest.approx(1000)


def test_rows_without_a_key_are_sampled_one_by_one(part_keyed):
    kept = sampling.bernoulli(part_keyed.where("key is null"), 0.5, "key").count()
    assert 80 < kept < 170


def land(spark, folder, name, lines):
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(f"{folder}/{name}")


@pytest.mark.parametrize("tables", ["odd", "sf0.001", "sf0.01"])
def test_daily_distinct_counts_are_within_a_tenth(spark, data_root, tables):
    hits = spark.read.parquet(f"{data_root}/{tables}/item_hits.parquet")
    days = hits.where("item is not null").selectExpr("to_date(seen_at) day", "source", "item")
    exact = days.groupBy("day", "source").agg(F.countDistinct("item").alias("n")).unionByName(
        days.groupBy("source").agg(F.countDistinct("item").alias("n")).selectExpr("null day", "source", "n"))
    true = {(r.day, r.source): r.n for r in exact.collect()}
    found = {(r.day, r.source): r.distinct_est for r in item_sketches.daily_distinct_estimates_job(spark, f"{data_root}/{tables}").collect()}
    assert found.keys() == true.keys() and all(abs(found[k] - n) <= 0.1 * n for k, n in true.items())


def test_lookups_refuse_a_sketch_of_another_shape(spark):
    items = spark.range(100).selectExpr("cast(id as string) item", "id % 2 half")
    with pytest.raises(Exception, match="was not built with"):
        sketches.cms_lookup(items, "item", sketches.cms_build(items, "item", seed=7)).collect()
    bloom = sketches.bloom_build(items, "item", m=20_000)
    with pytest.raises(Exception, match="was not built with"):
        sketches.bloom_lookup(items, "item", bloom).collect()
    with pytest.raises(Exception, match="was not built with"):
        sketches.bloom_fill(bloom).collect()


def test_lookups_per_group(spark):
    items = spark.range(100).selectExpr("cast(id as string) item", "id % 2 half")
    counts = sketches.cms_lookup(items.withColumn("half", 1 - F.col("half")).union(items), "item",
                                 sketches.cms_build(items, "item", by="half"), by="half")
    assert counts.groupBy("half").agg(F.sum("freq_est")).count() == 2 and counts.agg(F.sum("freq_est")).first()[0] < 120
    bloom = sketches.bloom_build(items, "item", by="half")
    assert sketches.bloom_lookup(items, "item", bloom, by="half").where("might_contain").count() == 100
    assert sketches.bloom_lookup(items.withColumn("half", 1 - F.col("half")), "item", bloom, by="half").where("might_contain").count() < 20
    assert sketches.bloom_fill(bloom, by="half").count() == 2


def test_positions_over_many_blocks(spark):
    df = spark.range(30_000).selectExpr("id * 7 key")
    kept = sampling.systematic(df, 10, "key", block_keys=10)
    assert sorted(r.key for r in kept.collect()) == [(i - 1) * 7 for i in range(10, 30_001, 10)]


def _uses(df, expression):
    return df._jdf.queryExecution().optimizedPlan().toString().count(expression)
