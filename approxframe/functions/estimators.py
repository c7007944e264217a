"""Aggregate expressions, exact or scaled by a sample's ``_weight`` column.

COUNT counts rows (a named measure does not change that); SUM, AVG, MIN and
MAX use only cells that have a number and give 0.0 when there is none, so a
global aggregate always has a value. Estimates follow Horvitz-Thompson:
COUNT and SUM add up weights, AVG is the weighted mean (the plain mean when
weights are equal), MIN and MAX are the sample's own extremes. With
``empty=None`` an aggregate without any number is null instead of 0.0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEIGHT = "_weight"


def _w(weight) -> Column | None:
    if weight is None:
        return None
    return F.col(weight) if isinstance(weight, str) else weight


def exact_count() -> Column:
    return F.count(F.lit(1))


def count_numbers(x: Column) -> Column:
    return F.count(x)


def est_count(weight=WEIGHT) -> Column:
    w = _w(weight)
    if w is None:
        return F.count(F.lit(1)).cast("double")
    return F.coalesce(F.sum(w), F.lit(0.0))


def _or_empty(value: Column, empty: float | None) -> Column:
    return value if empty is None else F.coalesce(value, F.lit(empty))


def est_sum(x: Column, weight=WEIGHT, empty: float | None = 0.0) -> Column:
    w = _w(weight)
    term = x if w is None else x * w
    return _or_empty(F.sum(term), empty)


def est_avg(x: Column, weight=WEIGHT, empty: float | None = 0.0) -> Column:
    w = _w(weight)
    if w is None:
        return _or_empty(F.avg(x), empty)
    return _or_empty(F.try_divide(F.sum(x * w), F.sum(F.when(x.isNotNull(), w))), empty)


def est_min(x: Column, empty: float | None = 0.0) -> Column:
    return _or_empty(F.min(x), empty)


def est_max(x: Column, empty: float | None = 0.0) -> Column:
    return _or_empty(F.max(x), empty)


def relative_error(estimate: Column, exact: Column) -> Column:
    """|estimate - exact| / |exact|; null when exact is 0 or either side is null."""
    return F.when(exact != 0, F.abs(estimate - exact) / F.abs(exact))
