"""Jobs that answer from stored summaries or samples, against exact answers."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from approxframe.functions.numbers import number_sql
from approxframe.operators.timeutil import utc_day
from approxframe.operators import overlap, sampling
from approxframe.plans import daily_totals, forecasts, item_reports, order_subset, precise_means

from .support import assert_same_rows, duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _heavy_items_hold(rows, weights):
    """Every item with 0.5% of its source's absolute weight is there, none under 0.4%, and weights are within 0.1%."""
    found = {(r.source, r.item): r.weight_est for r in rows}
    assert len(found) == len(rows)
    for source in {s for s, _ in weights}:
        whole = sum(amount for (s, _), (_, amount) in weights.items() if s == source)
        for (s, item), (weight, _) in weights.items():
            if s == source and weight >= 0.005 * whole:
                assert (s, item) in found
            if s == source and (s, item) in found:
                assert weight >= 0.004 * whole and abs(found[s, item] - weight) <= 0.001 * whole


def _true_weights(con):
    return {(s, i): (w, a) for s, i, w, a in con.execute(
        "SELECT source, item, sum(weight), sum(abs(weight)) FROM item_hits WHERE item IS NOT NULL GROUP BY ALL").fetchall()}


def test_heavy_items_in_any_order_of_days(spark, tables, tmp_path):
    weights = _true_weights(duck(tables))
    _heavy_items_hold(item_reports.item_heavy_hitters_job(spark, tables).collect(), weights)
    hits = spark.read.parquet(f"{tables}/item_hits.parquet")
    month = F.month(utc_day("seen_at"))
    for part in (month == 3, month == 1, month == 3, ~month.isin(1, 3)):
        rows = item_reports.item_heavy_hitters(spark, hits.where(part), str(tmp_path)).collect()
    _heavy_items_hold(rows, weights)


def test_summaries_drop_only_light_items(spark):
    # Made-up hits: 3,000 items of a day weigh alike, and every third is taken back.
    rng = random.Random(4)
    rows = [("web", f"i{i}", 1) for i in range(3000)] + [("web", f"i{i}", -1) for i in range(0, 3000, 3)]
    rows += [("web", f"hot{i}", rng.choice([40, -40])) for i in range(10)] + [(None, "x", 1), ("web", None, 99), (None, "y", None)]
    df = spark.createDataFrame(rows, "source string, item string, weight long")
    summary = item_reports.frequent_items(df, "item", "weight", ["source"], size=50)
    assert summary.where("source = 'web' and item is not null").count() == 50
    heavy = {(r.source, r.item): r.weight_est for r in item_reports.heavy_items(summary, ["source"], 0.005).collect()}
    assert heavy == {(s, i): w for s, i, w in rows if i and (i.startswith("hot") and w > 0 or i == "x")}


def test_daily_totals_with_late_and_repeated_batches(spark, tables, tmp_path):
    con = duck(tables)
    expected = con.execute(daily_totals.DAILY_TOTALS_SQL)
    names, rows = [d[0] for d in expected.description], expected.fetchall()
    whole = daily_totals.daily_totals_job(spark, tables)
    assert whole.columns == names
    assert_same_rows(whole.collect(), rows)
    readings = spark.read.parquet(f"{tables}/readings.parquet")
    loaded = F.dayofmonth(utc_day("ingested_at"))
    for part in (loaded > 20, loaded <= 10, loaded > 20, (loaded > 10) & (loaded <= 20)):
        found = daily_totals.add_batches(spark, readings.where(part), str(tmp_path))
    assert_same_rows(found.collect(), rows)


def test_a_batch_delivered_again_takes_back_its_share(spark, tmp_path):
    def batch(*rows):
        return spark.createDataFrame([*rows], "a long, b string, c string, d string, e string").selectExpr(
            "a reading_id", "b category", "c value", "timestamp(d) recorded_at", "timestamp(e) ingested_at")

    store = str(tmp_path)
    daily_totals.add_batches(spark, batch((1, "A", "5", "2026-01-01", "2026-01-02"), (2, "A", "900", "2026-01-03", "2026-01-02")), store)
    daily_totals.add_batches(spark, batch((3, "A", "7", "2026-01-01", "2026-01-05"), (3, "A", "7", "2026-01-01", "2026-01-05")), store)
    # The first batch comes again without its largest value: that day has no readings left.
    found = daily_totals.add_batches(spark, batch((1, "A", "6", "2026-01-01", "2026-01-02")), store).collect()
    assert [(str(r.day), r.category, r.reading_count, r.value_sum, r.value_min, r.value_max) for r in found] == [
        ("2026-01-01", "A", 2, 13.0, 6.0, 7.0)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.1"])
def test_means_are_precise_and_sampled_no_more_than_needed(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    x = number_sql("value")
    true = duck(tables).execute(f"""SELECT translate(trim(category, ' \t\r\n'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
        count({x}), avg({x}), stddev_pop({x}) FROM readings GROUP BY 1""").fetchall()
    found = {r.category: r for r in precise_means.category_means_job(spark, tables).collect()}
    assert len(found) == len(true)
    for category, count, mean, spread in true:
        row = found[category]
        assert row.number_count == count and row.rows_used <= count
        if count == 0:
            assert row.avg_est is None and row.half_width is None
            continue
        assert row.half_width <= 0.01 * abs(row.avg_est)
        assert abs(row.avg_est - mean) <= 2.5 * row.half_width + 1e-9 * abs(mean)
        assert row.rows_used <= 1000 + 2 * (196 * spread / mean) ** 2
        assert row.rows_used < count or row.half_width == 0


def test_order_subset_keeps_references(spark, tables, tmp_path):
    for _ in range(2):
        listed = order_subset.write_order_subset(spark, tables, str(tmp_path))
    expected = duck(tables).execute(order_subset.ORDER_SUBSET_SQL)
    assert listed.columns == [d[0] for d in expected.description]
    assert_same_rows(listed.collect(), expected.fetchall())
    subset = {t: spark.read.parquet(f"{tmp_path}/{t}.parquet") for t in order_subset.TABLES}
    for name, rows in subset.items():
        source = spark.read.parquet(f"{tables}/{name}.parquet")
        assert rows.columns == source.columns and rows.exceptAll(source).isEmpty()
    assert subset["orders"].join(subset["customer"], F.col("o_custkey") == F.col("c_custkey"), "left_anti").isEmpty()


def test_common_items_of_sources(spark, tables, tmp_path):
    con = duck(tables)
    sets = {}
    for source, item in con.execute("SELECT DISTINCT source, item FROM item_hits WHERE item IS NOT NULL").fetchall():
        sets.setdefault(source, set()).add(item)
    hits = spark.read.parquet(f"{tables}/item_hits.parquet")
    for part in (F.col("hit_id") % 2 == 0, F.col("hit_id") % 3 == 0, F.col("hit_id") % 2 == 1):
        rows = forecasts.common_items(spark, hits.where(part), str(tmp_path)).collect()
    names = sorted(sets, key=lambda s: (s is not None, (s or "").encode()))
    assert {(r.source_a, r.source_b) for r in rows} == {(a, b) for i, a in enumerate(names) for b in names[i + 1:]}
    for r in rows:
        a, b = sets[r.source_a], sets[r.source_b]
        for estimate, true in ((r.common_est, a & b), (r.only_a_est, a - b), (r.only_b_est, b - a)):
            assert abs(estimate - len(true)) <= 0.05 * len(a | b)


def test_common_items_of_large_sets(spark):
    df = spark.range(60_000).selectExpr("id item", "'a' s").union(spark.range(45_000, 145_000).selectExpr("id item", "'b' s"))
    row, = overlap.overlaps(overlap.least_hashes(df, "item", "s"), "s").collect()
    assert [abs(x - t) < 0.05 * 145_000 for x, t in zip(row[2:], (15_000, 45_000, 85_000))] == [True] * 3


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_join_sizes(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    con = duck(tables)
    found = {r.join_name: r.rows_est for r in forecasts.join_sizes_job(spark, tables).collect()}
    for name, ends in forecasts.JOINS.items():
        (a, x), (b, y) = [forecasts.JOIN_COLUMNS[e] for e in ends]
        true, s, t = con.execute(f"""
            WITH a AS (SELECT {x} AS k, count(*) AS n FROM {a} WHERE {x} IS NOT NULL GROUP BY 1),
                 b AS (SELECT {y} AS k, count(*) AS n FROM {b} WHERE {y} IS NOT NULL GROUP BY 1)
            SELECT (SELECT coalesce(sum(a.n * b.n), 0) FROM a JOIN b USING (k)), (SELECT sum(n * n) FROM a), (SELECT sum(n * n) FROM b)""").fetchone()
        assert abs(found[name] - float(true)) <= 0.05 * float(s * t) ** 0.5


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_items_seen_lately(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    true = duck(tables).execute("""
        WITH d AS (SELECT DISTINCT item, seen_at::DATE AS day FROM item_hits)
        SELECT probe_id, item, asked_at, CASE WHEN item IS NOT NULL THEN EXISTS (
            SELECT 1 FROM d WHERE d.item = p.item AND d.day BETWEEN asked_at::DATE - 6 AND asked_at::DATE) END FROM probes p""").fetchall()
    rows = [tuple(r) for r in forecasts.seen_lately_job(spark, tables).collect()]
    assert len(rows) == len(true)
    expected = {(i, x): seen for i, x, _, seen in true}
    assert all(seen == expected[i, x] or (seen and expected[i, x] is False) for i, x, _, seen in rows)
    unseen = {(x, at.date()) for i, x, at, _ in rows if expected[i, x] is False}
    wrong = {(x, at.date()) for i, x, at, seen in rows if expected[i, x] is False and seen}
    assert len(wrong) <= 5 + 0.02 * len(unseen)


def test_forgotten_days_leave_the_others(spark, tmp_path):
    hits = spark.createDataFrame([("a", "2026-01-01"), ("b", "2026-01-02"), ("c", "2026-01-05"), (None, "2026-01-05")], "item string, d string")
    path = forecasts.add_item_days(spark, hits.selectExpr("item", "timestamp(d) seen_at"), str(tmp_path))
    forecasts.forget_item_days(spark, path, dt.date(2026, 1, 2))
    probes = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, None)], "probe_id long, item string").selectExpr(
        "*", "timestamp('2026-01-05') asked_at")
    assert {r.probe_id: r.seen_lately for r in forecasts.seen_lately(spark, probes, path).collect()} == {1: False, 2: True, 3: True, 4: None}


def test_counter_totals_by_weight(spark, tables):
    expected = duck(tables).execute(forecasts.COUNTER_TOTALS_SQL)
    found = forecasts.counter_totals_job(spark, tables)
    assert found.columns == [d[0] for d in expected.description]
    assert_same_rows(found.collect(), expected.fetchall())


def test_priority_samples_are_unbiased_and_beat_uniform_ones(spark):
    rows = spark.range(2000).selectExpr("id", "if(id % 100 = 0, 10000, 1 + id % 3) x").cache()
    true = rows.agg(F.sum("x")).first()[0]
    by_size, uniform = [], []
    for seed in range(25):
        by_size.append(sampling.priority(rows, 200, "x", "id", seed).agg(F.sum("_amount")).first()[0])
        uniform.append(sampling.bernoulli(rows, 0.1, key="id", seed=seed).agg(F.sum(F.col("x") * F.col("_weight"))).first()[0] or 0)
    assert abs(sum(by_size) / 25 - true) < 0.002 * true
    assert sum(abs(x - true) for x in by_size) < 0.1 * sum(abs(x - true) for x in uniform)
