"""Time-window counting over weighted, timestamped events.

* ``sliding_totals``: Spark's sliding ``window`` grouping; each event lands in
  every window that contains it, windows are [start, end).
* ``trailing_totals``: for every event, the weight of its key's events in
  [t - W, t]. A plain range window partitioned by key would put a hot key in
  one task; instead time is cut into blocks of length W, each event is copied
  into the next block too, and the range window runs per (key, block). The
  copies make every block self-sufficient; they are dropped afterwards.
* ``histogram``: an exponential-histogram summary of each key's events in the
  window before ``as_of`` (Datar, Gionis, Indyk and Motwani, 2002), built as a
  set: events are bucketed by the weight strictly newer than them on a
  (1 + eps) logarithmic scale. ``count_at`` sums whole buckets that lie inside
  the queried window, so it never over-counts and under-counts by at most one
  bucket, a factor 1/(1 + eps).
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from approxframe.operators.timeutil import MICROS_PER_SECOND, micros
from approxframe.session import ensure_checkpoint_dir

# Time blocks per histogram window for the prefix sum of newer weight.
HISTOGRAM_BLOCKS = 64


def distinct_events(events: DataFrame, event_id: str = "event_id") -> DataFrame:
    """Drop retried deliveries: rows repeating an event id are identical copies.

    So the distinct rows are the distinct events: a hash aggregation on all
    columns, partially aggregated before the shuffle, so a hot group of copies
    is combined map-side (deduplicating on the id alone would keep a first
    value of every other column, which Spark plans as a sort-based
    aggregation). ``event_id`` names the identifying column; every column
    takes part in the comparison.
    """
    return events.distinct()


def sliding_totals(events: DataFrame, ts: str, key: str, weight: str, length: str = "10 minutes",
                   slide: str = "5 minutes") -> DataFrame:
    """Per (window, key): total weight and number of events; windows aligned to the epoch."""
    w = F.window(ts, length, slide)
    g = events.groupBy(w.alias("_win"), F.col(key)).agg(
        F.sum(weight).cast("long").alias("total"), F.count(F.lit(1)).alias("events"))
    return g.select(F.col("_win.start").alias("window_start"), key, F.col("_win.end").alias("window_end"),
                    "total", "events")


def trailing_totals(events: DataFrame, ts: str, key: str, weight: str, width_seconds: int,
                    out: str = "trailing_total") -> DataFrame:
    """For every event, the total weight of its key's events in [t - W, t], itself included."""
    width = int(width_seconds) * MICROS_PER_SECOND
    t = F.unix_micros(F.col(ts))
    base = events.withColumn("_t", t).withColumn("_blk", F.floor(F.col("_t") / F.lit(width)).cast("long"))
    copies = base.withColumn("_copy", F.explode(F.array(F.lit(0), F.lit(1))))
    copies = copies.withColumn("_blk", F.col("_blk") + F.col("_copy"))
    frame = Window.partitionBy(key, "_blk").orderBy("_t").rangeBetween(-width, 0)
    summed = copies.withColumn(out, F.sum(weight).over(frame).cast("long"))
    return summed.where(F.col("_copy") == 0).drop("_t", "_blk", "_copy")


def histogram(events: DataFrame, ts: str, key: str, weight: str, as_of: dt.datetime,
              window_seconds: int = 3600, eps: float = 0.01) -> DataFrame:
    """Bucket summary of each key's events with as_of - W <= ts <= as_of.

    For each distinct time t, c(t) is the weight of strictly newer events;
    bucket -1 holds c = 0, else floor(ln c / ln(1 + eps)). One row per
    (key, bucket): oldest_ts, newest_ts, total.
    """
    if not eps > 0:
        raise ValueError("eps must be positive")
    hi = F.timestamp_micros(F.lit(micros(as_of)))
    lo = F.timestamp_micros(F.lit(micros(as_of) - int(window_seconds) * MICROS_PER_SECOND))
    recent = events.where((F.col(ts) >= lo) & (F.col(ts) <= hi))
    # A small table that the steps below read several times: summed once, then kept.
    ensure_checkpoint_dir(events.sparkSession)
    per_t = recent.groupBy(key, ts).agg(F.sum(weight).alias("_wt")).checkpoint()
    # c(t) as a block prefix sum: the window is cut into HISTOGRAM_BLOCKS time blocks; the weight of
    # strictly newer blocks comes from a per-key table of block totals (a few rows per key), and only
    # the times inside one block are ordered together, so a hot key is spread over its blocks.
    span = int(window_seconds) * MICROS_PER_SECOND + 1
    width = max(1, -(-span // HISTOGRAM_BLOCKS))
    per_t = per_t.withColumn(
        "_blk", F.floor((F.unix_micros(F.col(ts)) - F.lit(micros(as_of) - span + 1)) / F.lit(width)).cast("long"))
    newer_blocks = Window.partitionBy(key).orderBy(F.col("_blk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (per_t.groupBy(key, "_blk").agg(F.sum("_wt").alias("_bt"))
              .withColumn("_after", F.coalesce(F.sum("_bt").over(newer_blocks), F.lit(0)))
              .select(F.col(key).alias("_bk"), F.col("_blk").alias("_bb"), "_after"))
    per_t = per_t.join(blocks, per_t[key].eqNullSafe(F.col("_bk")) & (per_t["_blk"] == F.col("_bb")))
    newer = Window.partitionBy(key, "_blk").orderBy(F.col(ts).desc()).rowsBetween(Window.unboundedPreceding, -1)
    c = F.col("_after") + F.coalesce(F.sum("_wt").over(newer), F.lit(0))
    bucket = F.when(c <= 0, F.lit(-1)).otherwise(
        F.floor(F.log(c.cast("double")) / F.lit(math.log(1.0 + eps))))
    b = per_t.withColumn("bucket", bucket.cast("int"))
    out = b.groupBy(key, "bucket").agg(F.min(ts).alias("oldest_ts"), F.max(ts).alias("newest_ts"),
                                       F.sum("_wt").cast("long").alias("total"))
    return out.select(key, "bucket", "oldest_ts", "newest_ts", "total", hi.alias("as_of"),
                      F.lit(int(window_seconds)).cast("long").alias("window_seconds"),
                      F.lit(float(eps)).alias("eps"))


def count_at(hist: DataFrame, key: str, times: list[dt.datetime]) -> DataFrame:
    """Window counts per key at each query time t >= as_of, from a histogram.

    Sums buckets whose oldest event is at or after t - W (the bound is
    inclusive). true / (1 + eps) <= estimate <= true.
    """
    ts = [micros(t) for t in times]
    exploded = hist.select(key, "oldest_ts", "total", "as_of", "window_seconds",
                           F.explode(F.array(*[F.lit(x) for x in ts])).alias("_q"))
    bad = F.unix_micros(F.col("as_of")) > F.col("_q")
    cutoff = F.col("_q") - F.col("window_seconds") * F.lit(MICROS_PER_SECOND)
    inside = F.when(F.unix_micros(F.col("oldest_ts")) >= cutoff, F.col("total")).otherwise(F.lit(0))
    checked = F.when(bad, F.raise_error(F.lit("query time before the summary's as_of"))).otherwise(inside)
    g = exploded.groupBy(key, "_q").agg(F.sum(checked).cast("double").alias("count_est"))
    return g.select(key, F.timestamp_micros(F.col("_q")).alias("query_ts"), "count_est")
