"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def micros(t: dt.datetime) -> int:
    """Epoch microseconds of an aware datetime (naive ones are taken as UTC)."""
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    delta = t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def ts_literal(t: dt.datetime) -> Column:
    return F.timestamp_micros(F.lit(micros(t)))


def floor_div(x: Column, d: int) -> Column:
    """Integer floor division, exact for negative values too."""
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def utc_day(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(floor_div(F.unix_micros(t), MICROS_PER_DAY).cast("int"))
