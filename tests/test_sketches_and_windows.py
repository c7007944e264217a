"""Sketches and window summaries against exact answers computed in plain Python."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from approxframe.operators import sketches, windows

UTC = dt.timezone.utc


# ------------------------------------------------------------------ distinct counts

@pytest.mark.parametrize("n", [150, 2000, 30000])
def test_hll_estimate_within_ten_percent(spark, n):
    items = spark.range(n).select(F.concat(F.lit("item-"), F.col("id").cast("string")).alias("item"))
    # repeats and nulls do not change the distinct count
    items = items.unionByName(items.limit(50)).unionByName(spark.createDataFrame([(None,)], "item string"))
    est = sketches.hll_estimate(sketches.hll_registers(items, "item")).first().distinct_est
    assert abs(est - n) <= 0.1 * n


def test_hll_merge_is_union_order_free_and_idempotent(spark):
    a = spark.range(0, 3000).select(F.col("id").cast("string").alias("item"))
    b = spark.range(2000, 6000).select(F.col("id").cast("string").alias("item"))
    ra, rb = sketches.hll_registers(a, "item"), sketches.hll_registers(b, "item")
    whole = {tuple(r) for r in sketches.hll_registers(a.unionByName(b), "item").collect()}
    assert {tuple(r) for r in sketches.hll_merge(ra, rb).collect()} == whole
    assert {tuple(r) for r in sketches.hll_merge(rb, ra).collect()} == whole
    assert {tuple(r) for r in sketches.hll_merge(ra, ra).collect()} == {tuple(r) for r in ra.collect()}


def test_hll_merge_rejects_other_seed(spark):
    a = spark.range(100).select(F.col("id").cast("string").alias("item"))
    with pytest.raises(Exception, match="seed"):
        sketches.hll_merge(sketches.hll_registers(a, "item"), sketches.hll_registers(a, "item", seed=7)).collect()


# ------------------------------------------------------------------ frequencies

@pytest.fixture(scope="module")
def hits(spark):
    rng = random.Random(5)
    rows = []
    for i in range(20000):
        # a heavy head and a long tail; texts that differ only by case or a trailing space
        item = f"sku-{int(rng.paretovariate(1.2)) % 300}" if rng.random() < 0.7 else f"p-{rng.randrange(5000)}"
        rows.append((item, rng.choice([1, 1, 1, 2, 5])))
    rows += [("SKU-1", 3), ("sku-1 ", 4), ("", 2), (None, 9)]
    return rows


def test_count_min_never_low_and_within_its_bound(spark, hits):
    df = spark.createDataFrame(hits, "item string, weight long")
    cells = sketches.cms_build(df, "item", "weight")
    est = {r.item: r.freq_est for r in sketches.cms_lookup(df, "item", cells).collect()}
    exact = defaultdict(int)
    for item, w in hits:
        if item is not None:
            exact[item] += w
    assert set(est) == set(exact)
    assert all(est[k] >= v for k, v in exact.items())
    # Count-Min bound: over-count <= (e / width) * total weight except with probability e^-depth
    bound = math.e / 2048 * sum(w for item, w in hits if item is not None)
    over = sum(est[k] - v > bound for k, v in exact.items())
    assert over <= max(1, 2 * math.exp(-5) * len(exact))


def test_count_min_merge_adds_cells(spark, hits):
    df = spark.createDataFrame([(i, x, w) for i, (x, w) in enumerate(hits)], "i long, item string, weight long")
    whole = {(r.row_index, r.bucket): r.total for r in sketches.cms_build(df, "item", "weight").collect()}
    parts = sketches.cms_merge(sketches.cms_build(df.where("i < 7000"), "item", "weight"),
                               sketches.cms_build(df.where("i >= 7000"), "item", "weight"))
    assert {(r.row_index, r.bucket): r.total for r in parts.collect()} == whole


# ------------------------------------------------------------------ membership

def test_bloom_has_no_false_negatives_and_few_false_positives(spark):
    seen = spark.range(1000).select(F.concat(F.lit("in-"), F.col("id").cast("string")).alias("item"))
    bloom = sketches.bloom_build(seen, "item")
    probes = seen.unionByName(
        spark.range(14000).select(F.concat(F.lit("out-"), F.col("id").cast("string")).alias("item")))
    flagged = sketches.bloom_lookup(probes, "item", bloom)
    assert flagged.where(F.col("item").startswith("in-") & ~F.col("might_contain")).count() == 0
    fp = flagged.where(F.col("item").startswith("out-") & F.col("might_contain")).count() / 14000
    predicted = sketches.bloom_fill(bloom).first().fpr_est
    assert fp < 0.05
    assert abs(fp - predicted) < 0.01


def test_bloom_null_item_gives_null_and_empty_filter_fill_is_zero(spark):
    empty = spark.createDataFrame([], "item string")
    bloom = sketches.bloom_build(empty, "item")
    assert tuple(sketches.bloom_fill(bloom).first()) == (0, 0.0, 0.0)
    probes = spark.createDataFrame([("x",), (None,)], "item string")
    got = {r.item: r.might_contain for r in sketches.bloom_lookup(probes, "item", bloom).collect()}
    assert got == {"x": False, None: None}


# ------------------------------------------------------------------ windows

def _events(spark, rows):
    return spark.createDataFrame(rows, "k string, ts timestamp, w long")


@pytest.fixture(scope="module")
def event_rows():
    rng = random.Random(11)
    start = dt.datetime(2026, 3, 1, tzinfo=UTC)
    rows = []
    for _ in range(4000):
        # one hot key, a few cold ones and a null key; whole seconds, so many ties
        k = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", None])
        t = start + dt.timedelta(seconds=rng.randrange(0, 3 * 3600))
        w = rng.choice([0, 1, 1, 1, 2, 10, 1000])
        rows.append((k, t, w))
    return rows


def test_trailing_totals_match_brute_force(spark, event_rows):
    width = 600
    out = windows.trailing_totals(_events(spark, event_rows), "ts", "k", "w", width)
    got = sorted((r.k or "", r.ts, r.trailing_total) for r in out.collect())
    expected = []
    for k, t, _ in event_rows:
        total = sum(w2 for k2, t2, w2 in event_rows
                    if k2 == k and t - dt.timedelta(seconds=width) <= t2 <= t)
        expected.append((k or "", t.replace(tzinfo=None), total))
    got = [(k, t.replace(tzinfo=None) if t.tzinfo else t, v) for k, t, v in got]
    assert got == sorted(expected)


def test_histogram_counts_within_eps_and_never_over(spark, event_rows):
    as_of = dt.datetime(2026, 3, 1, 2, 0, tzinfo=UTC)
    window, eps = 3600, 0.01
    hist = windows.histogram(_events(spark, event_rows), "ts", "k", "w", as_of, window, eps)
    # bucket totals add up to the key's weight in the window
    inside = defaultdict(int)
    for k, t, w in event_rows:
        if as_of - dt.timedelta(seconds=window) <= t <= as_of:
            inside[k] += w
    sums = {r.k: r.s for r in hist.groupBy("k").agg(F.sum("total").alias("s")).collect()}
    assert sums == dict(inside)
    times = [as_of + dt.timedelta(minutes=m) for m in range(0, 61, 3)]
    est = {(r.k, r.query_ts.replace(tzinfo=UTC) if r.query_ts.tzinfo is None else r.query_ts): r.count_est
           for r in windows.count_at(hist, "k", times).collect()}
    for t in times:
        for k in inside:
            true = sum(w for k2, ts, w in event_rows
                       if k2 == k and t - dt.timedelta(seconds=window) <= ts <= as_of)
            e = est[(k, t)]
            assert true / (1 + eps) - 1e-9 <= e <= true


def test_count_at_rejects_a_time_before_the_summary(spark, event_rows):
    as_of = dt.datetime(2026, 3, 1, 2, 0, tzinfo=UTC)
    hist = windows.histogram(_events(spark, event_rows), "ts", "k", "w", as_of)
    with pytest.raises(Exception, match="before"):
        windows.count_at(hist, "k", [as_of - dt.timedelta(minutes=1)]).collect()


def test_native_distinct_sketch_within_ten_percent_and_merges(spark):
    a = spark.range(0, 30000).select(F.concat(F.lit("x-"), F.col("id").cast("string")).alias("item"),
                                     (F.col("id") % 2).alias("g"))
    b = spark.range(20000, 50000).select(F.concat(F.lit("x-"), F.col("id").cast("string")).alias("item"),
                                         (F.col("id") % 2).alias("g"))
    sa, sb = sketches.native_distinct_sketch(a, "item", by="g"), sketches.native_distinct_sketch(b, "item", by="g")
    est = {r.g: r.distinct_est for r in sketches.native_distinct_estimate(
        sketches.native_distinct_merge(sa, sb, by="g"), by="g").collect()}
    assert set(est) == {0, 1}
    assert all(abs(v - 25000) <= 2500 for v in est.values())
    whole = sketches.native_distinct_estimate(sketches.native_distinct_sketch(a.unionByName(b), "item")).first()
    assert abs(whole.distinct_est - 50000) <= 5000
