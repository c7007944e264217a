"""Seeded, portable hashes for reproducible sampling and sketching.

``h_i(x)`` is the leading hex digits of ``md5('<seed>:<i>:' || x)`` read as an
unsigned integer; ``x`` is the key's text (integers in decimal, strings as
UTF-8). The same definition is easy to state in any SQL engine, so samples
and sketches can be checked value for value, and it does not depend on
partitioning or row order (unlike ``rand``/``DataFrame.sample``).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

U_BITS = 52                     # 13 hex digits
H_BITS = 60                     # 15 hex digits
_TWO_52 = float(1 << U_BITS)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _hash_text(key, seed, index) -> Column:
    """The text '<seed>:<index>:' || key whose md5 gives h_index(key)."""
    if isinstance(seed, Column) or isinstance(index, Column):
        s = seed.cast("string") if isinstance(seed, Column) else F.lit(str(int(seed)))
        i = index.cast("string") if isinstance(index, Column) else F.lit(str(int(index)))
        return F.concat(s, F.lit(":"), i, F.lit(":"), _col(key).cast("string"))
    return F.concat(F.lit(f"{int(seed)}:{int(index)}:"), _col(key).cast("string"))


def seeded_hash(key, seed=42, index=0, hex_digits: int = 15) -> Column:
    """First ``hex_digits`` hex digits of md5('<seed>:<index>:' || key) as a bigint.

    ``seed`` and ``index`` are integers or integer columns.
    """
    if not 1 <= hex_digits <= 15:
        raise ValueError("hex_digits must be in 1..15 to fit a signed 64-bit integer")
    return F.conv(F.substring(F.md5(_hash_text(key, seed, index)), 1, hex_digits), 16, 10).cast("bigint")


def seeded_hash_mod(key, modulus: int, seed=42, index=0) -> Column:
    """h_index(key) mod ``modulus``, in [0, modulus).

    For a power-of-two modulus only the trailing hex digits of h that hold its
    low bits are converted (3 digits for 2,048), which is cheaper per row and
    gives the same value.
    """
    m = int(modulus)
    if m < 1:
        raise ValueError(f"modulus must be positive, got {modulus}")
    if m & (m - 1) == 0 and m.bit_length() - 1 <= H_BITS:
        digits = max(1, math.ceil((m.bit_length() - 1) / 4))
        low = F.substring(F.md5(_hash_text(key, seed, index)), 16 - digits, digits)
        return F.pmod(F.conv(low, 16, 10).cast("bigint"), F.lit(m))
    return F.pmod(seeded_hash(key, seed, index), F.lit(m))


def uniform_hex(key, seed=42) -> Column:
    """The 13 hex digits behind :func:`uniform`, as text.

    md5 gives fixed-width lower-case hex, so comparing these texts orders
    them exactly as their numbers; :func:`below` uses that to test u < p
    without converting the digits to a number.
    """
    if isinstance(seed, Column):
        text = F.concat(seed.cast("string"), F.lit(":0:"), _col(key).cast("string"))
    else:
        text = F.concat(F.lit(f"{int(seed)}:0:"), _col(key).cast("string"))
    return F.substring(F.md5(text), 1, 13)


def below(digits: Column, rate: float) -> Column:
    """u < rate for the text of :func:`uniform_hex`: the same rows as ``uniform(...) < rate``.

    u = H / 2^52 with H < 2^52 an integer, so u < p exactly when H < ceil(p * 2^52),
    and that threshold written as 13 hex digits compares as text. A null key gives
    null, so it is never selected.
    """
    threshold = math.ceil(float(rate) * (1 << U_BITS))
    if threshold >= 1 << U_BITS:
        return F.when(digits.isNotNull(), F.lit(True))
    return digits < F.lit(format(max(threshold, 0), "013x"))


def in_sample(key, rate: float, seed=42) -> Column:
    """True when the row of ``key`` is in the keyed Bernoulli sample at ``rate``: u(key) < rate."""
    return below(uniform_hex(key, seed), rate)


def uniform_bits(key, seed=42) -> Column:
    """The 52-bit integer behind :func:`uniform`; orders rows exactly like ``u``."""
    return seeded_hash(key, seed, 0, 13)


def uniform(key, seed=42) -> Column:
    """u(key) in [0, 1): first 13 hex digits of md5('<seed>:0:' || key) / 2^52."""
    return uniform_bits(key, seed) / F.lit(_TWO_52)


def fast_uniform(key, seed=42) -> Column:
    """A cheaper u(key) in [0, 1) from Spark's 64-bit xxHash of (seed, key).

    Several times faster per row than the md5-based :func:`uniform`, and just
    as independent of partitioning and row order, but tied to Spark's hash:
    other engines cannot reproduce the same sample.
    """
    h = F.xxhash64(F.lit(int(seed)), _col(key))
    return F.pmod(h, F.lit(1 << U_BITS)) / F.lit(_TWO_52)


def uniform_sql(key_sql: str, seed: int = 42) -> str:
    """u(key) as a DuckDB expression, for SQL statements of a job's answer."""
    return (f"(('0x' || substr(md5('{int(seed)}:0:' || CAST({key_sql} AS VARCHAR)), 1, 13))::BIGINT"
            f" / 4503599627370496.0)")


def hash_sql(key_sql: str, seed: int = 42, index: int = 0) -> str:
    """h_i(key), 15 hex digits, as a DuckDB expression."""
    return f"(('0x' || substr(md5('{int(seed)}:{int(index)}:' || {key_sql}), 1, 15))::BIGINT)"
