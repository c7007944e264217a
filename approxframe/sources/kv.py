"""Schemaless rows: a ``MAP<STRING, STRING>`` column of cell texts per row.

A row may lack any key; a missing key reads as null. Keys match exactly
(``'Category'`` and ``'category '`` are other keys).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cell(map_col: str, name: str) -> Column:
    """The text under exactly ``name``, or null when the key is absent or its value null."""
    return F.try_element_at(F.col(map_col), F.lit(name))


def map_rows_to_table(df: DataFrame, names, map_col: str = "cells", keep=()) -> DataFrame:
    """Give schemaless rows named string columns; other keys are ignored."""
    return df.select(*keep, *[cell(map_col, n).alias(n) for n in names])
