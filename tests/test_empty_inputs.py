"""Every operator on an empty input: no error, no rows where none are due, one row for global aggregates."""

import datetime as dt

from pyspark.sql import functions as F

from approxframe.operators import sampling, sketches, windows
from approxframe.operators.aggregates import select_aggregates

READINGS = "reading_id long, category string, value string"
EVENTS = "event_id long, k string, ts timestamp, w long"


def test_samplers_on_empty_input(spark):
    empty = spark.createDataFrame([], READINGS)
    assert sampling.bernoulli(empty, 0.1, key="reading_id").count() == 0
    assert sampling.systematic(empty, 7, "reading_id").count() == 0
    assert sampling.reservoir(empty, 10, key="reading_id").count() == 0
    assert sampling.stratified(empty, "category", key="reading_id", rate=0.1).count() == 0
    assert sampling.stratified(empty, "category", key="reading_id", size=5).count() == 0
    rates = sampling.sampling_rate(sampling.bernoulli(empty, 0.5, key="reading_id"), by="category").collect()
    assert [(r.scope, r.kept, r.represented, r.rate) for r in rates] == [("all", 0, 0.0, 0.0)]


def test_named_aggregates_on_empty_input(spark):
    empty = spark.createDataFrame([], READINGS)
    row = select_aggregates(empty, [("COUNT", "*"), ("SUM", "value"), ("MAX", "value", "top")]).collect()
    assert [tuple(r) for r in row] == [(0, 0.0, 0.0)]
    assert select_aggregates(empty, ["category", ("AVG", "value")], by="category").count() == 0


def test_sketches_on_empty_input(spark):
    empty = spark.createDataFrame([], "item string, weight long")
    assert [tuple(r) for r in sketches.hll_estimate(sketches.hll_registers(empty, "item")).collect()] == [(0.0,)]
    assert sketches.hll_estimate(sketches.hll_registers(empty.withColumn("g", F.lit("x")), "item", by="g"),
                                 by="g").count() == 0
    cells = sketches.cms_build(empty, "item", "weight")
    assert cells.count() == 0
    probes = spark.createDataFrame([("a",)], "item string")
    assert [tuple(r) for r in sketches.cms_lookup(probes, "item", cells).collect()] == [("a", 0)]
    assert sketches.native_distinct_estimate(sketches.native_distinct_sketch(empty, "item")).first()[0] == 0.0


def test_windows_on_empty_input(spark):
    empty = spark.createDataFrame([], EVENTS)
    as_of = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    assert windows.trailing_totals(empty, "ts", "k", "w", 600).count() == 0
    assert windows.sliding_totals(empty, "ts", "k", "w").count() == 0
    hist = windows.histogram(empty, "ts", "k", "w", as_of)
    assert hist.count() == 0
    assert windows.count_at(hist, "k", [as_of]).count() == 0
    assert windows.distinct_events(empty).count() == 0


def test_collapse_copies_counts_and_keeps_maps(spark):
    rows = [(1, {"a": "x"}), (1, {"a": "x"}), (2, {})]
    df = spark.createDataFrame(rows, "k long, cells map<string,string>")
    got = {r.k: r._c for r in sampling.collapse_copies(df, "k").collect()}
    assert got == {1: 2, 2: 1}
    plain = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k long, v string")
    got_plain = sorted(tuple(r) for r in sampling.collapse_copies(plain, "k").select("k", "v", "_c").collect())
    assert got_plain == [(1, "a", 2), (2, None, 1)]
