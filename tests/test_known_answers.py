"""Small tables with known answers: the original engine's own cases, worked
examples of the semantics, and the corner cases the design decides."""

import pytest
from pyspark.sql import functions as F

from approxframe.functions.estimators import est_avg, est_count, est_max, est_min, est_sum, exact_count
from approxframe.functions.numbers import leading_number
from approxframe.operators import sampling
from approxframe.operators.aggregates import aggregate, measure_summary, with_approximate_flag
from approxframe.sources.kv import map_rows_to_table

FIVE = [("A", "100"), ("B", "200"), ("A", "150"), ("B", "250"), ("C", "300")]


@pytest.fixture(scope="module")
def five(spark):
    return spark.createDataFrame(FIVE, "category string, value string")


def test_count_of_a_column_counts_rows_and_is_exact(five):
    out = with_approximate_flag(aggregate(five, {"COUNT(VALUE)": exact_count()}), False).first()
    assert out["COUNT(VALUE)"] == 5
    assert out["is_approximate"] is False


def test_sum(five):
    assert aggregate(five, {"s": est_sum(leading_number("value"), None)}).first()["s"] == 1000.0


def test_avg_by_group(five):
    got = {r.category: r.value_avg for r in measure_summary(five, "value", by="category", outputs=("avg",))
           .collect()}
    assert got == {"A": 125.0, "B": 225.0, "C": 300.0}


def test_min_and_max_are_numeric(five, spark):
    out = aggregate(five, {"mn": est_min(leading_number("value")), "mx": est_max(leading_number("value"))}).first()
    assert (out.mn, out.mx) == (100.0, 300.0)
    # numeric, never lexical: '50' is below '100'
    more = five.unionByName(spark.createDataFrame([("D", "50")], five.schema))
    assert aggregate(more, {"mn": est_min(leading_number("value"))}).first().mn == 50.0


def test_reservoir_of_100_from_1000(spark):
    df = spark.range(1, 1001).withColumnRenamed("id", "k")
    s = sampling.reservoir(df, 100, key="k")
    assert s.count() == 100
    assert s.agg(F.sum("_weight")).first()[0] == pytest.approx(1000.0)


@pytest.mark.parametrize("key", ["k", None])
def test_ten_percent_of_1000_is_near_100(spark, key):
    df = spark.range(1, 1001).withColumnRenamed("id", "k")
    n = sampling.bernoulli(df, 0.1, key=key, seed=3).count()
    assert 51 <= n <= 149


def test_fast_hash_sample_is_reproducible_and_near_rate(spark):
    df = spark.range(1, 20001).withColumnRenamed("id", "k")
    a = {r.k for r in sampling.bernoulli(df.repartition(7), 0.1, key="k", hash="xxhash64").collect()}
    b = {r.k for r in sampling.bernoulli(df.repartition(2), 0.1, key="k", hash="xxhash64").collect()}
    assert a == b
    assert 1800 <= len(a) <= 2200
    with pytest.raises(ValueError):
        sampling.bernoulli(df, 0.1, key="k", hash="crc")


def test_systematic_every_third_of_ten(spark):
    rows = [("A", "100"), ("B", "250"), ("A", "120"), ("C", "50"), ("B", "280"),
            ("A", "90"), ("C", "75"), ("A", "110"), ("B", "220"), ("C", "65")]
    df = spark.createDataFrame([(i + 1, c, v) for i, (c, v) in enumerate(rows)], "k long, category string, value string")
    s = sampling.systematic(df, 3, "k")
    x = leading_number("value")
    out = aggregate(s, {"n": est_count("_weight"), "s": est_sum(x, "_weight")}).first()
    assert (out.n, out.s) == (9.0, 1290.0)


def test_dirty_cells_are_skipped_per_aggregate(spark):
    # unreadable cells made up for the test
    df = spark.createDataFrame([("10",), ("12abc",), ("abc",), ("",), (None,)], "value string")
    out = measure_summary(df, "value", outputs=("count", "sum", "avg", "n")).first()
    assert (out.row_count, out.value_sum, out.value_avg, out.value_count) == (5, 22.0, 11.0, 2)


def test_empty_input_global_one_row_grouped_none(spark):
    empty = spark.createDataFrame([], "category string, value string")
    out = measure_summary(empty, "value").collect()
    assert [tuple(r) for r in out] == [(0, 0.0, 0.0, 0.0, 0.0)]
    assert measure_summary(empty, "value", by="category").count() == 0
    weighted = sampling.bernoulli(empty.withColumn("k", F.lit(1)), 0.1, key="k")
    assert aggregate(weighted, {"c": est_count("_weight"), "a": est_avg(leading_number("value"))}).first() == (0.0, 0.0)


def test_null_group_is_apart_from_empty_and_null_text(spark):
    df = spark.createDataFrame([(None, "1"), ("", "2"), ("NULL", "3"), (None, "4")], "category string, value string")
    got = {r.category: r.row_count for r in measure_summary(df, "value", by="category").collect()}
    assert got == {None: 2, "": 1, "NULL": 1}


def test_composite_keys_never_merge(spark):
    # pairs whose texts would collide if joined with a separator
    df = spark.createDataFrame([("a|b", "c", "1"), ("a", "b|c", "2")], "k1 string, k2 string, value string")
    assert measure_summary(df, "value", by=["k1", "k2"]).count() == 2


def test_duplicate_output_names_are_rejected(five):
    x = leading_number("value")
    with pytest.raises(ValueError):
        aggregate(five, [("s", est_sum(x, None)), ("s", est_sum(x, None))])


def test_missing_map_key_reads_as_null(spark):
    df = spark.createDataFrame(
        [(1, {"category": "A", "value": "1"}), (2, {"Category": "B", "value": "2"}), (3, {}),
         (4, {"category ": "C", "category": None})],
        "row_id long, cells map<string,string>")
    got = {r.row_id: (r.category, r.value) for r in map_rows_to_table(df, ["category", "value"], keep=("row_id",))
           .collect()}
    assert got == {1: ("A", "1"), 2: (None, "2"), 3: (None, None), 4: (None, None)}


def test_output_names_and_order(five):
    from approxframe.operators.aggregates import select_aggregates
    out = select_aggregates(five, [("SUM", "value", "total"), "category", ("AVG", "value"), ("count", "value")],
                            by="category")
    assert out.columns == ["total", "category", "AVG(VALUE)", "COUNT(VALUE)"]
    assert {r.category: r.total for r in out.collect()} == {"A": 250.0, "B": 450.0, "C": 300.0}
    with pytest.raises(ValueError):
        select_aggregates(five, ["value", ("SUM", "value")], by="category")
    with pytest.raises(ValueError):
        select_aggregates(five, [("SUM", "value", "x"), ("AVG", "value", "x")])
    with pytest.raises(ValueError):
        select_aggregates(five, [("MEDIAN", "value")])


def test_synthetic_table_shape_and_reproducibility(spark):
    from approxframe.sources.synthetic import synthetic_table
    df = synthetic_table(spark, 20000)
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.min(F.col("value").cast("int")).alias("lo"),
                   F.max(F.col("value").cast("int")).alias("hi"), F.countDistinct("id").alias("ids")).first()
    assert (stats.n, stats.lo, stats.hi, stats.ids) == (20000, 50, 500, 20000)
    per = {r.category: r["count"] for r in df.groupBy("category").count().collect()}
    assert set(per) == {"A", "B", "C", "D", "E"}
    assert all(abs(c - 4000) < 300 for c in per.values())
    again = synthetic_table(spark, 20000, partitions=3)
    assert df.exceptAll(again).count() == 0
