"""Weekly percentiles from stored summaries, and returned goods from examined orders, against exact answers."""

import bisect
import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from approxframe.functions.numbers import number_sql
from approxframe.operators import quantiles
from approxframe.operators.timeutil import utc_day
from approxframe.plans import power_percentiles, returned_goods

from .support import assert_same_rows, duck


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def _ranks_hold(value, numbers, rank, error=0.005):
    numbers = sorted(numbers)
    below, upto = bisect.bisect_left(numbers, value), bisect.bisect_right(numbers, value)
    return below <= (rank + error) * len(numbers) and upto >= (rank - error) * len(numbers)


def _percentiles_hold(rows, numbers):
    assert sorted(((r.zone, r.day) for r in rows), key=repr) == sorted(numbers, key=repr)
    for r in rows:
        week = [x for age in range(7) for x in numbers.get((r.zone, r.day - dt.timedelta(age)), [])]
        assert all(_ranks_hold(r[name], week, rank) for name, rank in power_percentiles.RANKS.items()), r


def test_weekly_percentiles_in_any_order_of_days(spark, tables, tmp_path):
    reports = spark.read.parquet(f"{tables}/meter_reports.parquet")
    numbers = {(zone, day): xs for zone, day, xs in duck(tables).execute(f"""
        SELECT zone, day, list(x) FROM (SELECT zone, reported_at::DATE AS day, {number_sql('power')} AS x
        FROM read_parquet('{tables}/meter_reports.parquet')) WHERE x IS NOT NULL GROUP BY ALL""").fetchall()}
    _percentiles_hold(power_percentiles.power_percentiles_job(spark, tables).collect(), numbers)
    day = F.dayofmonth(utc_day("reported_at"))
    for part in (day > 20, day < 9, day > 20, day.between(9, 20)):
        rows = power_percentiles.power_percentiles(spark, reports.where(part), str(tmp_path)).collect()
    _percentiles_hold(rows, numbers)


def test_merged_summaries_of_very_different_sizes(spark):
    # Made-up numbers: groups from one number to many, ties, and summaries whose numbers lie apart.
    rng = random.Random(2)
    parts = {0: [7.0], 1: [float(rng.randint(0, 3)) for _ in range(50)], 2: [rng.gauss(500, 90) for _ in range(30_000)],
             3: [rng.random() * 1e6 for _ in range(1500)], 4: [None, None]}
    df = spark.createDataFrame([(p, x) for p, xs in parts.items() for x in xs], "part int, x double").repartition(7)
    summaries = quantiles.quantile_summary(df, "x", ["part"]).checkpoint()
    assert {r.part: r.number_count for r in summaries.collect()} == {p: len(xs) for p, xs in parts.items() if p < 4}
    wanted = {f"q{i}": i / 40 for i in range(41)}
    for chosen in ([0], [1], [0, 1], [2, 3], [0, 1, 2, 3]):
        found = quantiles.merged_quantiles(summaries.where(F.col("part").isin(chosen)), [], wanted).first()
        numbers = [x for p in chosen for x in parts[p]]
        assert all(_ranks_hold(found[name], numbers, rank, 0.0015) for name, rank in wanted.items())


def test_returned_value_equals_its_sql(spark, tables):
    expected = duck(tables).execute(returned_goods.RETURNED_VALUE_SQL)
    names, rows = [d[0] for d in expected.description], expected.fetchall()
    found = returned_goods.returned_value_job(spark, tables)
    assert found.columns == names
    assert_same_rows(found.collect(), rows)


def test_returned_value_is_near_the_exact_one(spark):
    # Made-up orders of one month; every fifth has a return.
    orders = spark.range(5000).selectExpr("id o_orderkey", "date'2026-03-09' o_orderdate", "id * 50.0D o_totalprice")
    lines = spark.range(10_000).selectExpr("id % 5000 l_orderkey", "if(id % 5 = 0, 'R', 'N') l_returnflag",
                                           "(id % 5000) * 10.0D l_extendedprice", "if(id % 7 = 0, null, 0.1D) l_discount")
    exact = lines.where("l_returnflag = 'R'").selectExpr("sum(l_extendedprice * (1 - l_discount))").first()[0]
    row = returned_goods.returned_value(orders, lines).first()
    assert (row.order_count, row.examined) == (5000, 300) and 0 < row.std_error < exact / 5
    assert abs(row.returned_est - exact) < 3 * row.std_error
    whole = returned_goods.returned_value(orders, lines, size=5000).first()
    assert whole.std_error == 0 and abs(whole.returned_est - exact) < 1e-6 * exact
    assert returned_goods.returned_value(orders.limit(0), lines).count() == 0
