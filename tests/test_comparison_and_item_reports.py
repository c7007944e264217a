"""Samples beside exact answers, and item reports against true counts."""

import os

import pytest
from pyspark.sql import functions as F

from approxframe.operators import sampling
from approxframe.operators.comparison import compare, compare_samples
from approxframe.plans import item_reports

from .support import assert_same_rows, duck


def _rows(spark):
    # Made-up measures: group b has no number, and one row has no group.
    cells = [("a", str(i)) for i in range(1, 41)] + [("b", "none"), ("b", None), (None, "7")]
    return spark.createDataFrame([(i, g, x) for i, (g, x) in enumerate(cells)], "id long, g string, x string")


def test_full_samples_equal_the_exact_answer(spark):
    df = _rows(spark)
    samples = {
        "bernoulli": sampling.bernoulli(df, 1.0, key="id"),
        "systematic": sampling.systematic(df, 1, order_by="id"),
        "reservoir": sampling.reservoir(df, 100, key="id"),
        "fixed": sampling.stratified(df, "g", key="id", size=100),
        "rate": sampling.stratified(df, "g", key="id", rate=1.0),
    }
    got = compare_samples(df, samples, ["x"], by="g").collect()
    expected = [(s, g, "x", n, total, total, err, mean, mean, err) for s in samples for g, n, total, mean, err in [
        ("a", 40, 820.0, 20.5, 0.0), ("b", 2, None, None, None), (None, 1, 7.0, 7.0, 0.0)]]
    assert_same_rows([tuple(r) for r in got], expected)


def test_groups_without_sampled_rows_stay(spark):
    df = _rows(spark)
    sample = sampling.systematic(df.where("g = 'a'"), 2, order_by="id")
    rows = {r.g: r for r in compare(df, sample, ["x"], by="g").collect()}
    assert rows["a"].kept == 20 and rows["a"].sum_est == 840.0 and rows["a"].sum_err == pytest.approx(20 / 820)
    assert rows[None].kept == 0 and rows[None].sum_exact == 7.0 and rows[None].sum_est is None


def test_overall_comparison_has_one_row_per_measure(spark):
    df = _rows(spark)
    row, = compare(df, sampling.bernoulli(df, 1.0, key="id"), ["x"]).collect()
    assert (row.kept, row.sum_exact, row.sum_est, row.sum_err) == (43, 827.0, 827.0, 0.0)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_item_activity_is_close_to_true_counts(spark, tables):
    got = {(r.source, r.day): r for r in item_reports.item_activity_job(spark, tables).collect()}
    true = duck(tables).execute("""
        WITH h AS (SELECT DISTINCT source, seen_at::DATE AS day, item FROM item_hits WHERE item IS NOT NULL),
        f AS (SELECT source, item, min(day) AS day FROM h GROUP BY ALL)
        SELECT d.source, d.day, (SELECT count(*) FROM f WHERE f.source IS NOT DISTINCT FROM d.source AND f.day = d.day),
               count(DISTINCT h.item) FILTER (h.day = d.day), count(DISTINCT h.item) FILTER (h.day > d.day - 7),
               count(DISTINCT h.item)
        FROM (SELECT DISTINCT source, day FROM h) d
        JOIN h ON h.source IS NOT DISTINCT FROM d.source AND h.day <= d.day AND h.day > d.day - 30
        GROUP BY d.source, d.day""").fetchall()
    assert len(got) == len(true)
    for source, day, new, *active in true:
        row = got[source, day]
        assert row.new_items == new
        for estimate, count in zip((row.active_1d, row.active_7d, row.active_30d), active):
            assert abs(estimate - count) <= 0.1 * count


def test_a_day_delivered_again_changes_nothing(spark, tables, tmp_path):
    hits = spark.read.parquet(f"{tables}/item_hits.parquet")
    first = item_reports.item_activity(spark, hits, str(tmp_path)).collect()
    assert_same_rows(item_reports.item_activity(spark, hits, str(tmp_path)).collect(), first)


def test_item_sources_miss_no_pair_and_add_few(spark, tables):
    got = {(r.item, r.source): r.freq_est for r in item_reports.item_sources_job(spark, tables).collect()}
    con = duck(tables)
    pairs = con.execute("""SELECT item, source, sum(weight) FILTER (weight > 0) FROM item_hits
                           WHERE item IN (SELECT item FROM probes) GROUP BY ALL""").fetchall()
    assert {(item, source) for item, source, _ in pairs} <= set(got)
    asked = con.execute("SELECT count(DISTINCT item) FROM probes").fetchone()[0]
    for source in {s for _, s in got}:
        true = sum(s == source for _, s, _ in pairs)
        assert sum(s == source for _, s in got) - true <= 5 + 0.02 * (asked - true)


def test_new_items_when_days_arrive_one_by_one(spark, tables, tmp_path):
    hits = spark.read.parquet(f"{tables}/item_hits.parquet")
    whole = item_reports.item_activity(spark, hits, str(tmp_path / "whole")).collect()
    day = F.dayofmonth("seen_at")
    for part in (day > 20, day <= 10, day > 20, (day > 10) & (day <= 20)):
        rows = item_reports.item_activity(spark, hits.where(part), str(tmp_path / "parts")).collect()
    assert_same_rows([r[:3] for r in rows], [r[:3] for r in whole])


def test_item_sources_can_run_again_on_their_store(spark, tmp_path):
    # Made-up hits; the second run must not see those of the first.
    hits = spark.createDataFrame([("a", "web", 2), ("b", "app", 1)], "item string, source string, weight long")
    probes = hits.select("item")
    for part, expected in ((hits, {("a", "web", 2), ("b", "app", 1)}), (hits.where("item = 'b'"), {("b", "app", 1)})):
        assert {tuple(r) for r in item_reports.item_sources(spark, part, probes, str(tmp_path)).collect()} == expected
