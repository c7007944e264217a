"""Streams equal their batch counterparts, across micro-batches and a restart.

Each case lands a small table as several files in arrival order, runs the
streaming job one file per micro-batch, abandons it after one batch as a
crash would, resumes it from its checkpoint, and compares the final table
with the batch operator on the whole input.
"""

import datetime as dt
import random

import pytest

from approxframe.operators import sampling, sketches, windows
from approxframe.plans.estimates import sampled_category_estimates
from approxframe.sources import streams
from approxframe.streaming import event_streams, sample_streams, sketch_streams

from .support import land_in_order

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 1, 1, tzinfo=UTC)


def _twice(job):
    job(1)
    return job(None)


def _nulls_last(row):
    return tuple((x is None, "" if x is None else x) for x in row)


@pytest.fixture(scope="module")
def hit_rows():
    rng = random.Random(2)
    rows = []
    for i in range(3000):
        item = None if i % 211 == 0 else rng.choice([f"sku-{rng.randrange(50)}", f"p-{rng.randrange(2000)}", ""])
        rows.append((i, item, rng.choice([1, 1, 2, -1]), rng.choice(["web", "app", None]),
                     T0 + dt.timedelta(seconds=i)))
    return rows


@pytest.fixture(scope="module")
def landed_hits(spark, hit_rows, tmp_path_factory):
    df = spark.createDataFrame(hit_rows, streams.ITEM_HITS_SCHEMA)
    return df, land_in_order(spark, df, str(tmp_path_factory.mktemp("hits")), 4, "seen_at")


def _stream(spark, folder, schema):
    return streams.parquet_stream(spark, folder, schema, max_files_per_batch=1)


def test_frequency_sketch_stream_equals_batch(spark, landed_hits, tmp_path):
    df, folder = landed_hits
    got = _twice(lambda stop: sketch_streams.frequency_sketch(
        spark, _stream(spark, folder, streams.ITEM_HITS_SCHEMA), str(tmp_path), stop_after_batches=stop))
    expected = sketches.cms_build(df, "item", "weight")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_membership_filter_stream_equals_batch(spark, landed_hits, tmp_path):
    df, folder = landed_hits
    got = _twice(lambda stop: sketch_streams.membership_filter(
        spark, _stream(spark, folder, streams.ITEM_HITS_SCHEMA), str(tmp_path), stop_after_batches=stop))
    expected = sketches.bloom_build(df, "item")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_distinct_registers_stream_equal_batch(spark, landed_hits, tmp_path):
    df, folder = landed_hits
    got = _twice(lambda stop: sketch_streams.distinct_registers(
        spark, _stream(spark, folder, streams.ITEM_HITS_SCHEMA), str(tmp_path), stop_after_batches=stop))
    expected = sketches.hll_registers(df, "item", by="source")
    assert (sorted(map(tuple, got.collect()), key=_nulls_last)
            == sorted(map(tuple, expected.collect()), key=_nulls_last))


@pytest.fixture(scope="module")
def landed_readings(spark, tmp_path_factory):
    rng = random.Random(4)
    rows = []
    # readings made up for the test, with unreadable values and repeated ids
    for i in range(2500):
        cat = rng.choice(["A", "A", "A", "B", "C", "", None, "a"])
        rid = i if i % 97 else i - 1  # a few exact copies share a reading_id
        rows.append((rid, cat, str(rng.randrange(50, 501)) if i % 13 else "n/a", "site-1",
                     T0 + dt.timedelta(seconds=i), T0 + dt.timedelta(seconds=i)))
    fixed = {r[0]: r for r in rows}
    rows = [fixed[r[0]] for r in rows]
    df = spark.createDataFrame(rows, streams.READINGS_SCHEMA)
    return df, land_in_order(spark, df, str(tmp_path_factory.mktemp("readings")), 4, "ingested_at")


def test_stratum_samples_stream_equal_batch(spark, landed_readings, tmp_path):
    df, folder = landed_readings
    got = _twice(lambda stop: sample_streams.stratum_samples(
        spark, _stream(spark, folder, streams.READINGS_SCHEMA), str(tmp_path), size=40, stop_after_batches=stop))
    expected = sampling.stratified(df, "category", key="reading_id", size=40)

    def picked(rows):
        return sorted(((r.reading_id, r.category, r._weight) for r in rows), key=_nulls_last)

    assert picked(got.collect()) == picked(expected.collect())
    sizes = {r.category: r.n for r in df.groupBy("category").count().withColumnRenamed("count", "n").collect()}
    assert all(r.seen == sizes[r.category] for r in got.collect())


def test_group_estimates_stream_equal_batch(spark, landed_readings, tmp_path):
    df, folder = landed_readings
    got = _twice(lambda stop: sample_streams.group_estimates(
        spark, _stream(spark, folder, streams.READINGS_SCHEMA), str(tmp_path), stop_after_batches=stop))
    expected = sampled_category_estimates(df)
    a = sorted(map(tuple, got.collect()), key=_nulls_last)
    b = sorted(map(tuple, expected.collect()), key=_nulls_last)
    assert [x[0] for x in a] == [x[0] for x in b]
    for x, y in zip(a, b):
        assert x[1:] == pytest.approx(y[1:])


@pytest.fixture(scope="module")
def event_rows():
    rows = []
    for i in range(600):
        ts = T0 + dt.timedelta(minutes=i)
        rows.append((i, "gate-01" if i % 3 else "gate-02", ts, ts + dt.timedelta(seconds=5), 1))
    rows.append((10_000, "gate-01", T0 + dt.timedelta(minutes=300), T0 + dt.timedelta(minutes=301), 7))
    rows.append((10_000, "gate-01", T0 + dt.timedelta(minutes=300), T0 + dt.timedelta(minutes=301), 7))
    # made up for the test: one event arriving far behind the watermark
    rows.append((20_000, "gate-02", T0 + dt.timedelta(minutes=10), T0 + dt.timedelta(minutes=590), 100))
    return rows


@pytest.fixture(scope="module")
def landed_events(spark, event_rows, tmp_path_factory):
    df = spark.createDataFrame(event_rows, streams.TALLY_EVENTS_SCHEMA)
    return df, land_in_order(spark, df, str(tmp_path_factory.mktemp("events")), 5, "arrival_ts")


def test_distinct_events_stream_writes_each_event_once(spark, landed_events, tmp_path):
    df, folder = landed_events
    got = _twice(lambda stop: event_streams.distinct_events(
        spark, _stream(spark, folder, streams.TALLY_EVENTS_SCHEMA), str(tmp_path), stop_after_batches=stop))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, df.distinct().collect()))


def test_window_totals_stream_emits_closed_windows_once(spark, landed_events, event_rows, tmp_path):
    _, folder = landed_events
    got = _twice(lambda stop: event_streams.window_totals(
        spark, _stream(spark, folder, streams.TALLY_EVENTS_SCHEMA), str(tmp_path), stop_after_batches=stop))
    rows = [(r.window_start.replace(tzinfo=None), r.stream_key, r.total) for r in got.collect()]
    assert len({(w, k) for w, k, _ in rows}) == len(rows)
    # brute force: each event id once, the event far behind the watermark dropped,
    # windows of 10 minutes every 5, only those closed by the final watermark
    once = {r[0]: r for r in event_rows if r[0] != 20_000}
    close = max(r[2] for r in event_rows) - dt.timedelta(hours=1)
    expected = {}
    for _, key, ts, _, w in once.values():
        m = int((ts - T0).total_seconds() // 60)
        for start in (m - m % 5 - 5, m - m % 5):
            if T0 + dt.timedelta(minutes=start + 10) <= close:
                at = (T0 + dt.timedelta(minutes=start)).replace(tzinfo=None)
                expected[(at, key)] = expected.get((at, key), 0) + w
    assert sorted(rows) == sorted((w, k, t) for (w, k), t in expected.items())


def test_window_summary_stream_equals_batch_summary(spark, landed_events, event_rows, tmp_path):
    df, folder = landed_events
    got = _twice(lambda stop: event_streams.window_summary(
        spark, _stream(spark, folder, streams.TALLY_EVENTS_SCHEMA), str(tmp_path), stop_after_batches=stop))
    counted = df.dropDuplicates(["event_id"]).where("weight is not null")
    as_of = max(r[2] for r in event_rows)
    expected = windows.histogram(counted, "event_ts", "stream_key", "weight", as_of, 3600, 0.01)
    assert sorted(map(tuple, got.collect()), key=_nulls_last) == sorted(map(tuple, expected.collect()),
                                                                         key=_nulls_last)


def test_streams_over_an_empty_landing_folder(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    hits = _stream(spark, str(landing), streams.ITEM_HITS_SCHEMA)
    assert sketch_streams.frequency_sketch(spark, hits, str(tmp_path / "cms")).count() == 0
    readings = _stream(spark, str(landing), streams.READINGS_SCHEMA)
    assert sample_streams.stratum_samples(spark, readings, str(tmp_path / "res"), size=5).count() == 0
    events = _stream(spark, str(landing), streams.TALLY_EVENTS_SCHEMA)
    summary = event_streams.window_summary(spark, events, str(tmp_path / "sum"))
    assert summary.count() == 0
    assert event_streams.counts_after_summary(spark, summary).count() == 0
