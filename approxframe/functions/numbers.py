"""Reading numbers out of text measure columns.

A text cell's number is the longest decimal prefix after leading white space,
read as a double: ``' 120'`` is 120, ``'12abc'`` is 12, ``'1,000'`` is 1,
``'0x1F'`` is 0, ``'.5'`` is 0.5 and ``'1e2'`` is 100. Cells that are null,
have no such prefix, or read as an infinite value (``'1e999'``, a 400-digit
integer) have no number. ``'inf'``, ``'nan'`` and non-ASCII digits have none.

Everything here is a built-in JVM expression, so it stays inside whole-stage
code generation; nothing runs in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

# Leading white space, then sign, digits with optional fraction (or a bare
# fraction), then an optional exponent. Digits are ASCII only.
NUMBER_PREFIX = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# White space as C's isspace: space, tab, LF, VT, FF, CR.
SPACE = r"[ \t\n\x0B\f\r]"
_LEADING = r"^" + SPACE + r"*(" + NUMBER_PREFIX + r")"
_BLANK = r"^" + SPACE + r"*\z"

_INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _finite(x: Column) -> Column:
    return F.when(F.abs(x) == F.lit(_INF), F.lit(None).cast("double")).otherwise(x)


def leading_number(text) -> Column:
    """The number of a text cell as a double, or null when it has none."""
    t = _col(text)
    raw = F.regexp_extract(t, _LEADING, 1).try_cast("double")
    return _finite(raw)


def measure(df, name: str) -> Column:
    """The number of column ``name``: numeric columns as they are, text parsed."""
    field = df.schema[name]
    if isinstance(field.dataType, NumericType):
        return _finite(F.col(name).cast("double"))
    return leading_number(F.col(name))


def number_class(text) -> Column:
    """Classify a text cell: null, empty, unreadable, out_of_range or readable."""
    t = _col(text)
    prefix = F.regexp_extract(t, _LEADING, 1)
    parsed = prefix.try_cast("double")
    return (
        F.when(t.isNull(), F.lit("null"))
        .when(t.rlike(_BLANK), F.lit("empty"))
        .when(parsed.isNull(), F.lit("unreadable"))
        .when(F.abs(parsed) == F.lit(_INF), F.lit("out_of_range"))
        .otherwise(F.lit("readable"))
    )


def has_trailing_text(text) -> Column:
    """True when text follows the number prefix, other than trailing white space."""
    t = _col(text)
    matched = F.regexp_extract(t, r"^(" + SPACE + r"*" + NUMBER_PREFIX + r")", 1)
    rest = F.substring(t, F.length(matched) + 1, 1 << 30)
    return (F.length(matched) > 0) & ~rest.rlike(_BLANK)


def number_sql(column: str) -> str:
    """The same number as a DuckDB SQL expression, for SQL statements of a job's answer."""
    pat = _LEADING.replace("'", "''")
    raw = f"TRY_CAST(regexp_extract({column}, '{pat}', 1) AS DOUBLE)"
    return f"(CASE WHEN isinf({raw}) THEN NULL ELSE {raw} END)"
