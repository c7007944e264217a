"""The stream of distinct items per source over the last day, against exact counts."""

import datetime as dt
import os

from approxframe.sources import streams
from approxframe.streaming.active_items import active_items

from .support import duck, land_in_order

HOUR = dt.timedelta(hours=1)


def _check(rows, hits):
    """Every full hour passed by the stream has its row, within 10% or 2 of the exact count."""
    true, end = {}, max(seen for _, _, seen in hits)
    for source, item, seen in hits:
        hour = seen.replace(minute=0, second=0, microsecond=0)
        hour += HOUR * (seen > hour)
        while hour <= seen + 24 * HOUR:
            if item is not None and hour <= end:
                true.setdefault((source, hour), set()).add(item)
            hour += HOUR
    found = {(r.source, r.hour): r.active_est for r in rows}
    assert len(found) == len(rows) and found.keys() == true.keys()
    for key, items in true.items():
        assert abs(found[key] - len(items)) <= max(2, 0.1 * len(items)), key


def _hits(con, where="true"):
    return con.execute(f"SELECT source, item, seen_at::TIMESTAMP FROM item_hits WHERE {where}").fetchall()


def test_hours_of_a_stopped_and_resumed_stream(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "odd")
    hits = spark.read.parquet(f"{tables}/item_hits.parquet")
    src = land_in_order(spark, hits, str(tmp_path / "landed"), 5, "seen_at")
    for stop in (2, None):
        stream = streams.parquet_stream(spark, src, streams.ITEM_HITS_SCHEMA, 1)
        rows = active_items(spark, stream, str(tmp_path / "store"), stop_after_batches=stop).collect()
    _check(rows, _hits(duck(tables)))


def test_hits_on_the_hour_and_between_batches(spark, tmp_path):
    # Made-up hits: some on a full hour, also where a batch ends, and a gap of more than a day.
    start = dt.datetime(2026, 1, 1)
    times = [0, 1, 59, 60, 60, 61, 120, 120, 180, 3000, 3060, 3061]
    hits = [("a" if i % 3 else None, None if i == 8 else f"i{i % 5}", start + dt.timedelta(minutes=m)) for i, m in enumerate(times)]
    rows = [(i, item, 1, source, seen.isoformat()) for i, (source, item, seen) in enumerate(hits)]
    df = spark.createDataFrame(rows, "hit_id long, item string, weight long, source string, t string")
    df = df.selectExpr("hit_id", "item", "weight", "source", "timestamp(t) seen_at")
    folder = land_in_order(spark, df, str(tmp_path / "landed"), 6, "hit_id")
    stream = streams.parquet_stream(spark, folder, streams.ITEM_HITS_SCHEMA, 1)
    _check(active_items(spark, stream, str(tmp_path / "store")).collect(), hits)
