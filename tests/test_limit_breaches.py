"""Periods over a limit, against a plain sweep over each key's events."""

import datetime as dt
import os

import pytest

from approxframe.operators.breaches import limit_breaches
from approxframe.plans import event_windows

from .support import assert_same_rows

HOUR = dt.timedelta(hours=1)
TEN = dt.datetime(2026, 1, 5, 10, tzinfo=dt.timezone.utc)


def _breaches(spark, events, limit=1000):
    df = spark.createDataFrame(events, "key string, at timestamp, weight long")
    return [tuple(r) for r in limit_breaches(df, "at", "key", "weight", 3600, limit).collect()]


def test_touching_periods_join_and_a_gap_parts_them(spark):
    second = dt.timedelta(seconds=1)
    got = _breaches(spark, [("a", TEN, 1500), ("a", TEN + HOUR, 1500), ("b", TEN, 1500), ("b", TEN + HOUR + second, 1500),
                            (None, TEN, 600), (None, TEN + HOUR / 2, 600), ("c", TEN, 1000), ("d", TEN, None), ("e", None, 5000)])
    stamp = [(k, s.astimezone(dt.timezone.utc), e.astimezone(dt.timezone.utc), p) for k, s, e, p in got]
    assert_same_rows(stamp, [("a", TEN, TEN + 2 * HOUR, 3000), ("b", TEN, TEN + HOUR, 1500),
                             ("b", TEN + HOUR + second, TEN + 2 * HOUR + second, 1500), (None, TEN + HOUR / 2, TEN + HOUR, 1200)])


def _swept(events, limit):
    """The same periods by walking through the moments at which a key's count changes."""
    out = []
    for key in {k for k, _, _ in events}:
        changes = {}
        for _, at, weight in (e for e in events if e[0] == key):
            changes[at, 0] = changes.get((at, 0), 0) + weight
            changes[at + HOUR, 1] = changes.get((at + HOUR, 1), 0) - weight
        count, start, peak = 0, None, 0
        for (at, _), change in sorted(changes.items()):
            count += change
            if count > limit:
                start, peak = start or at, max(peak, count)
            elif start:
                out.append((key, start, at, peak))
                start, peak = None, 0
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("limit", [1000, 5])
def test_breaches_match_a_sweep(spark, data_root, folder, limit):
    tally = spark.read.parquet(os.path.join(data_root, folder, "tally_events.parquet"))
    events = [(r.stream_key, r.event_ts, r.weight) for r in tally.distinct().collect() if r.weight and r.weight > 0]
    expected = _swept(events, limit)
    assert expected
    assert_same_rows([tuple(r) for r in event_windows.hourly_limit_breaches(tally, limit).collect()], expected)


def test_events_are_read_once_and_join_no_block_totals(spark):
    events = [(None, 1, TEN, 700), (None, 1, TEN, 700), (None, 2, TEN, 700), ("a", 3, TEN, 1001), ("a", 4, TEN + HOUR, None), ("a", 5, TEN, -5)]
    tally = spark.createDataFrame([(i, k, at, at, w) for k, i, at, w in events],
                                  "event_id long, stream_key string, event_ts timestamp, arrival_ts timestamp, weight long")
    found = event_windows.hourly_limit_breaches(tally)
    assert sorted(r.peak for r in found.collect()) == [1001, 1400]
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
