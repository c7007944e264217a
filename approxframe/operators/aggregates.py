"""Exact and sample-weighted aggregation, overall or by group.

``aggregate`` is one hash aggregation (partial aggregates before the shuffle,
final after), so several measures cost one pass and a hot group is combined
map-side before it reaches a single task. A global aggregate always returns
exactly one row, also on empty input; a grouped one returns a row per group
present. Group keys are real columns: null is a group of its own and never
merges with ``''`` or the text ``'NULL'``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from approxframe.functions.estimators import (
    WEIGHT, est_avg, est_count, est_max, est_min, est_sum, exact_count,
)
from approxframe.functions.numbers import measure


def aggregate(df: DataFrame, aggs, by=None) -> DataFrame:
    """Aggregate ``df`` to the named expressions, grouped by ``by`` when given.

    ``aggs`` maps output names to aggregate columns, as a dict or a sequence
    of (name, column) pairs. Names must be unique: two aggregates never share
    an output column.
    """
    pairs = list(aggs.items()) if isinstance(aggs, dict) else list(aggs)
    names = [n for n, _ in pairs]
    if len(set(names)) != len(names):
        raise ValueError("output names must be unique")
    exprs = [c.alias(n) for n, c in pairs]
    if not by:
        return df.agg(*exprs)
    keys = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*keys).agg(*exprs)


def is_weighted(df: DataFrame) -> bool:
    return WEIGHT in df.columns


def measure_summary(df: DataFrame, value: str, by=None,
                    outputs=("count", "sum", "avg", "min", "max"), prefix: str | None = None,
                    count_name: str = "row_count") -> DataFrame:
    """COUNT/SUM/AVG/MIN/MAX of a measure, exact or estimated from a weighted sample.

    On a sample (a ``_weight`` column is present) COUNT and SUM are scaled by
    the weights and returned as doubles; AVG is the weighted mean; MIN and MAX
    are the sample's extremes.
    """
    x = measure(df, value)
    p = prefix or value
    weighted = is_weighted(df)
    w = WEIGHT if weighted else None
    makers = {
        "count": (count_name, lambda: est_count(w) if weighted else exact_count()),
        "n": (f"{p}_count", lambda: F.count(x)),
        "sum": (f"{p}_sum", lambda: est_sum(x, w)),
        "avg": (f"{p}_avg", lambda: est_avg(x, w)),
        "min": (f"{p}_min", lambda: est_min(x)),
        "max": (f"{p}_max", lambda: est_max(x)),
    }
    aggs = {}
    for o in outputs:
        name, make = makers[o]
        aggs[name] = make()
    return aggregate(df, aggs, by)


AGGREGATE_KINDS = ("COUNT", "SUM", "AVG", "MIN", "MAX")


def default_name(kind: str, column: str | None) -> str:
    """The name an unaliased aggregate gets: kind and column upper-cased, such as ``SUM(VALUE)``."""
    arg = "*" if column in (None, "*") else column.upper()
    return f"{kind.upper()}({arg})"


def select_aggregates(df: DataFrame, items, by=()) -> DataFrame:
    """Group keys and aggregates in the requested order, each aggregate named by
    its alias or else by :func:`default_name`.

    ``items`` holds group-key names (which must be in ``by``) and aggregate
    specs ``(kind, column)`` or ``(kind, column, alias)``, kind one of COUNT,
    SUM, AVG, MIN and MAX. COUNT counts rows whatever its column. On a
    weighted sample COUNT and SUM are scaled by ``_weight``. A plain column
    that is not a group key is rejected, as are two outputs with one name.
    """
    keys = [by] if isinstance(by, str) else list(by)
    weighted = is_weighted(df)
    w = WEIGHT if weighted else None
    aggs, order = [], []
    for item in items:
        if isinstance(item, str):
            if item not in keys:
                raise ValueError(f"{item!r} is neither a group key nor an aggregate")
            order.append(item)
            continue
        kind, column, *alias = item
        kind = kind.upper()
        if kind not in AGGREGATE_KINDS:
            raise ValueError(f"unknown aggregate {kind!r}; expected one of {AGGREGATE_KINDS}")
        name = alias[0] if alias and alias[0] else default_name(kind, column)
        if kind == "COUNT":
            expr = est_count(w) if weighted else exact_count()
        else:
            x = measure(df, column)
            expr = {"SUM": lambda: est_sum(x, w), "AVG": lambda: est_avg(x, w),
                    "MIN": lambda: est_min(x), "MAX": lambda: est_max(x)}[kind]()
        aggs.append((name, expr))
        order.append(name)
    if len(set(order)) != len(order):
        raise ValueError("output names must be unique")
    return aggregate(df, aggs, keys or None).select(*[F.col(f"`{n}`") for n in order])


def with_approximate_flag(result: DataFrame, approximate: bool) -> DataFrame:
    """Tag a result as approximate (computed from a sample), even at a 100% rate."""
    return result.withColumn("is_approximate", F.lit(bool(approximate)))
