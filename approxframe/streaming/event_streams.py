"""Streaming jobs over the weighted event stream.

* ``window_totals``: weighted totals per key over sliding windows of event
  time. The watermark (greatest event time of earlier micro-batches minus the
  delay) closes a window once it passes the window's end: the window is
  emitted once, in append mode, and its state is dropped. Events older than
  the watermark are dropped. Retried deliveries repeat an event id with the
  same event time; deduplicating on (event id, event time) under the same
  watermark keeps that state bounded too.
* ``distinct_events``: the stream written once per event id. Retries are
  identical copies, arrival time included, so deduplication is keyed on
  (event id, arrival time) under an arrival-time watermark, and its state
  holds only the ids of the last ``delay`` of arrivals. The input must arrive
  in arrival-time order up to that delay; rows older than the watermark are
  dropped as late.

* ``window_summary``: the bucket summary of each key's last ``window`` of
  event time (see :func:`approxframe.operators.windows.histogram`), kept
  current as of the greatest event time seen. Its state is the distinct
  events with a weight inside that window, so it is bounded by the window,
  not the stream; an event older than the window can never count again and
  is dropped, and a retried event inside it is counted once.

The first two append micro-batch ``b`` as partition ``batch_id=b`` of their
table, so a replayed batch replaces its own rows. The summary's state is
stored in two alternating slots, so a replayed batch reads the same earlier
state and rewrites only its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from approxframe.operators import windows
from approxframe.operators.timeutil import MICROS_PER_SECOND
from approxframe.streaming.runner import (
    latest_version, read_appended, read_current, replace_table, run_available, write_batch_partition,
    write_version,
)

WINDOW_SCHEMA = "window_start TIMESTAMP, stream_key STRING, window_end TIMESTAMP, total BIGINT"


def closed_window_totals(events: DataFrame, ts: str = "event_ts", key: str = "stream_key",
                         weight: str = "weight", event_id: str = "event_id", length: str = "10 minutes",
                         slide: str = "5 minutes", delay: str = "1 hour") -> DataFrame:
    """The streaming plan: deduplicate, skip null weights, total per sliding window and key."""
    ev = (events.withWatermark(ts, delay).dropDuplicates([event_id, ts])
          .where(F.col(weight).isNotNull()))
    totals = windows.sliding_totals(ev, ts, key, weight, length, slide)
    return totals.select("window_start", key, "window_end", "total")


def window_totals(spark: SparkSession, events: DataFrame, store_dir: str, length: str = "10 minutes",
                  slide: str = "5 minutes", delay: str = "1 hour",
                  stop_after_batches: int | None = None) -> DataFrame:
    """Append every window once the watermark closes it; return all closed windows so far."""
    base = store_dir.rstrip("/")
    plan = closed_window_totals(events, length=length, slide=slide, delay=delay)
    run_available(plan, lambda batch, bid: write_batch_partition(batch, f"{base}/windows", bid),
                  f"{base}/_checkpoint", output_mode="append", stop_after_batches=stop_after_batches)
    return read_appended(spark, f"{base}/windows", WINDOW_SCHEMA)


def distinct_events(spark: SparkSession, events: DataFrame, store_dir: str, event_id: str = "event_id",
                    arrival: str = "arrival_ts", delay: str = "1 hour",
                    stop_after_batches: int | None = None) -> DataFrame:
    """Append each event once, dropping retried deliveries; return the table so far."""
    base = store_dir.rstrip("/")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in events.schema.fields)
    plan = events.withWatermark(arrival, delay).dropDuplicates([event_id, arrival])
    run_available(plan, lambda batch, bid: write_batch_partition(batch, f"{base}/events", bid),
                  f"{base}/_checkpoint", output_mode="append", stop_after_batches=stop_after_batches)
    return read_appended(spark, f"{base}/events", schema)


SUMMARY_SCHEMA = ("stream_key STRING, bucket INT, oldest_ts TIMESTAMP, newest_ts TIMESTAMP, total BIGINT, "
                  "as_of TIMESTAMP, window_seconds BIGINT, eps DOUBLE")
_STATE_COLUMNS = ["event_id", "stream_key", "event_ts", "weight"]


def _summary_batch(spark: SparkSession, base: str, batch: DataFrame, batch_id: int, window_seconds: int,
                   eps: float) -> None:
    state_path = f"{base}/recent"
    rows = batch.select(*_STATE_COLUMNS).where(F.col("weight").isNotNull())
    previous = latest_version(spark, state_path, batch_id)
    if previous is not None:
        rows = previous.select(*_STATE_COLUMNS).unionByName(rows)
    rows = windows.distinct_events(rows)
    newest = rows.agg(F.max(F.unix_micros("event_ts"))).first()[0]
    if newest is None:
        return
    cutoff = F.timestamp_micros(F.lit(int(newest) - int(window_seconds) * MICROS_PER_SECOND))
    write_version(rows.where(F.col("event_ts") >= cutoff), state_path, batch_id)
    recent = latest_version(spark, state_path, batch_id + 1)
    as_of = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=int(newest))
    summary = windows.histogram(recent, "event_ts", "stream_key", "weight", as_of, window_seconds, eps)
    replace_table(summary, f"{base}/summary", batch_id)


def window_summary(spark: SparkSession, events: DataFrame, store_dir: str, window_seconds: int = 3600,
                   eps: float = 0.01, stop_after_batches: int | None = None) -> DataFrame:
    """Keep each key's bucket summary of the last ``window_seconds`` of event time
    current, as of the greatest event time seen; return the current summary.

    Window counts at any time t at or after its ``as_of`` follow from it with
    :func:`approxframe.operators.windows.count_at`, never over and at most a
    factor 1 / (1 + eps) under.
    """
    base = store_dir.rstrip("/")
    run_available(events, lambda batch, bid: _summary_batch(spark, base, batch, bid, window_seconds, eps),
                  f"{base}/_checkpoint", stop_after_batches=stop_after_batches)
    return read_current(spark, f"{base}/summary", SUMMARY_SCHEMA)


def counts_after_summary(spark: SparkSession, summary: DataFrame, steps: int = 5,
                         every_seconds: int = 900) -> DataFrame:
    """Window counts per key at as_of + j * every_seconds, j < steps, from a summary's own as_of."""
    newest = summary.agg(F.max(F.unix_micros("as_of"))).first()[0]
    if newest is None:
        return spark.createDataFrame([], "stream_key STRING, query_ts TIMESTAMP, count_est DOUBLE")
    start = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=int(newest))
    times = [start + dt.timedelta(seconds=j * int(every_seconds)) for j in range(int(steps))]
    return windows.count_at(summary, "stream_key", times)
