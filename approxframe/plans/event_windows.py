"""Window jobs over the weighted ``tally_events`` stream table (batch side).

Rows repeating an event_id are retried deliveries and count once; rows with a
null weight are skipped; a null stream_key is a key of its own. Only
event_ts decides which window an event belongs to, however late it arrived.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from approxframe.operators import windows
from approxframe.operators.breaches import limit_breaches
from approxframe.operators.timeutil import MICROS_PER_SECOND, floor_div, micros, utc_day
from approxframe.sources.tables import read_table

AS_OF = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
HOUR = 3600
EPS = 0.01


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tally_events")


def counted_events(tally: DataFrame) -> DataFrame:
    """Events that count: one row per event_id, weight present."""
    return windows.distinct_events(tally).where(F.col("weight").isNotNull())


def ten_minute_totals(tally: DataFrame) -> DataFrame:
    """Per 10-minute window sliding by 5 minutes and key: total weight and events."""
    return windows.sliding_totals(counted_events(tally), "event_ts", "stream_key", "weight",
                                  "10 minutes", "5 minutes")


def trailing_ten_minutes(tally: DataFrame) -> DataFrame:
    """Per event: the exact weight of its key's events in the ten minutes up to its time."""
    ev = counted_events(tally).select("event_id", "stream_key", "event_ts", "weight")
    return windows.trailing_totals(ev, "event_ts", "stream_key", "weight", 600).select(
        "event_id", "stream_key", "event_ts", "trailing_total")


def hourly_limit_breaches(tally: DataFrame, limit: int = 1000) -> DataFrame:
    """Every period in which a key's weight over the last hour was above ``limit``, with its peak."""
    return limit_breaches(counted_events(tally), "event_ts", "stream_key", "weight", HOUR, limit)


def hourly_limit_breaches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_limit_breaches(_events(spark, tables_dir))


def hour_histogram(tally: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per key, the last hour before ``as_of`` in logarithmic buckets (1% error)."""
    cut_lo = F.timestamp_micros(F.lit(micros(as_of) - HOUR * MICROS_PER_SECOND))
    cut_hi = F.timestamp_micros(F.lit(micros(as_of)))
    # filter first so the time range reaches the Parquet scan, then drop retries
    recent = tally.where((F.col("event_ts") >= cut_lo) & (F.col("event_ts") <= cut_hi))
    return windows.histogram(counted_events(recent), "event_ts", "stream_key", "weight", as_of, HOUR, EPS)


def hour_counts_at(tally: DataFrame, as_of: dt.datetime = AS_OF, steps: int = 5,
                   every: dt.timedelta = dt.timedelta(minutes=15)) -> DataFrame:
    """Sliding one-hour counts per key at as_of + j * 15 min, j < 5, from the histogram."""
    times = [as_of + j * every for j in range(steps)]
    if any(t < as_of for t in times):
        raise ValueError("query times must not precede as_of")
    return windows.count_at(hour_histogram(tally, as_of), "stream_key", times)


def late_arrivals(tally: DataFrame, late_after_seconds: int = HOUR) -> DataFrame:
    """Per key and UTC day of event_ts: events, events later than the watermark
    delay, their weight, and the greatest lateness in whole seconds."""
    ev = windows.distinct_events(tally)
    lateness = F.unix_micros(F.col("arrival_ts")) - F.unix_micros(F.col("event_ts"))
    late = lateness > F.lit(late_after_seconds * MICROS_PER_SECOND)
    return (ev.select("stream_key", utc_day("event_ts").alias("day"), "weight", lateness.alias("_lat"),
                      late.alias("_late"))
            .groupBy("stream_key", "day").agg(
                F.count(F.lit(1)).alias("events"),
                F.count(F.when(F.col("_late"), F.lit(1))).alias("late_events"),
                F.coalesce(F.sum(F.when(F.col("_late"), F.col("weight"))), F.lit(0)).cast("long").alias("late_weight"),
                floor_div(F.max("_lat"), MICROS_PER_SECOND).alias("max_lateness_seconds")))


def ten_minute_totals_job(spark, base_dir):
    return ten_minute_totals(_events(spark, base_dir))


def trailing_ten_minutes_job(spark, base_dir):
    return trailing_ten_minutes(_events(spark, base_dir))


def hour_histogram_job(spark, base_dir):
    return hour_histogram(_events(spark, base_dir))


def hour_counts_at_job(spark, base_dir):
    return hour_counts_at(_events(spark, base_dir))


def late_arrivals_job(spark, base_dir):
    return late_arrivals(_events(spark, base_dir))


_EV = "(SELECT DISTINCT * FROM tally_events WHERE weight IS NOT NULL)"
TEN_MINUTE_TOTALS_SQL = f"""
WITH e AS {_EV},
w AS (SELECT stream_key, weight, time_bucket(INTERVAL 5 MINUTE, event_ts) AS b FROM e)
SELECT start AS window_start, stream_key, start + INTERVAL 10 MINUTE AS window_end,
       sum(weight)::BIGINT AS total, count(*) AS events
FROM (SELECT stream_key, weight, b AS start FROM w UNION ALL
      SELECT stream_key, weight, b - INTERVAL 5 MINUTE FROM w)
GROUP BY start, stream_key"""
TRAILING_TEN_MINUTES_SQL = f"""
SELECT event_id, stream_key, event_ts,
       sum(weight) OVER (PARTITION BY stream_key ORDER BY event_ts
                         RANGE BETWEEN INTERVAL 600 SECOND PRECEDING AND CURRENT ROW)::BIGINT AS trailing_total
FROM {_EV}"""
HOUR_HISTOGRAM_SQL = f"""
WITH e AS (SELECT * FROM {_EV} WHERE event_ts BETWEEN TIMESTAMPTZ '2026-02-28 23:00:00+00'
                                                AND TIMESTAMPTZ '2026-03-01 00:00:00+00'),
t AS (SELECT stream_key, event_ts, sum(weight) AS wt FROM e GROUP BY ALL),
c AS (SELECT *, coalesce(sum(wt) OVER (PARTITION BY stream_key ORDER BY event_ts DESC
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS c FROM t)
SELECT stream_key, (CASE WHEN c <= 0 THEN -1 ELSE floor(ln(c) / ln(1.01)) END)::INTEGER AS bucket,
       min(event_ts) AS oldest_ts, max(event_ts) AS newest_ts, sum(wt)::BIGINT AS total,
       TIMESTAMPTZ '2026-03-01 00:00:00+00' AS as_of, 3600::BIGINT AS window_seconds, 0.01::DOUBLE AS eps
FROM c GROUP BY ALL"""
HOUR_COUNTS_AT_SQL = f"""
WITH h AS ({HOUR_HISTOGRAM_SQL}),
q AS (SELECT TIMESTAMPTZ '2026-03-01 00:00:00+00' + j * INTERVAL 15 MINUTE AS query_ts FROM range(5) t(j))
SELECT stream_key, query_ts,
       sum(CASE WHEN oldest_ts >= query_ts - INTERVAL 3600 SECOND THEN total ELSE 0 END)::DOUBLE AS count_est
FROM h JOIN q ON TRUE GROUP BY stream_key, query_ts"""
LATE_ARRIVALS_SQL = """
WITH e AS (SELECT DISTINCT * FROM tally_events),
l AS (SELECT stream_key, (event_ts AT TIME ZONE 'UTC')::DATE AS day, weight,
             epoch_us(arrival_ts) - epoch_us(event_ts) AS lat FROM e)
SELECT stream_key, day, count(*) AS events, count(*) FILTER (WHERE lat > 3600000000) AS late_events,
       coalesce(sum(weight) FILTER (WHERE lat > 3600000000), 0)::BIGINT AS late_weight,
       floor(max(lat) / 1000000)::BIGINT AS max_lateness_seconds
FROM l GROUP BY stream_key, day"""
