"""Join conditions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column | None:
    """A null-safe equality condition on same-named columns of two DataFrames."""
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond
