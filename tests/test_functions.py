"""Number parsing, seeded hashing and estimators on small hand-made rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from approxframe.functions.estimators import est_avg, est_count, est_max, est_min, est_sum, relative_error
from approxframe.functions.hashing import below, seeded_hash, seeded_hash_mod, uniform, uniform_hex
from approxframe.functions.numbers import has_trailing_text, leading_number, number_class

# Cell texts made up for the test, dirty on purpose: padding, unit suffixes, separators, hex,
# exponents, non-ASCII digits.
NUMBER_CASES = [
    (" 120", 120.0), ("12abc", 12.0), ("1,000", 1.0), ("0x1F", 0.0), (".5", 0.5), ("1e2", 100.0),
    ("+5", 5.0), ("-3.5e-1", -0.35), ("5.", 5.0), ("\t7\n", 7.0), ("1e-400", 0.0), ("12 kg", 12.0),
    ("1e999", None), ("9" * 400, None), ("inf", None), ("nan", None), ("N/A", None), ("", None),
    ("   ", None), ("e5", None), ("-", None), ("١٢", None), ("１", None), (None, None),
]


def test_leading_number(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(NUMBER_CASES)], "i int, t string")
    got = {r.i: r.x for r in df.select("i", leading_number("t").alias("x")).collect()}
    for i, (text, expected) in enumerate(NUMBER_CASES):
        assert got[i] == pytest.approx(expected) if expected is not None else got[i] is None, text


def test_number_class_and_trailing_text(spark):
    rows = [("1", "readable", False), ("12abc", "readable", True), ("7  ", "readable", False),
            (None, "null", False), ("", "empty", False), (" \t", "empty", False), ("abc", "unreadable", False),
            ("1e999", "out_of_range", True)]
    df = spark.createDataFrame([(t,) for t, _, _ in rows], "t string")
    got = [(r.c, r.p) for r in df.select(number_class("t").alias("c"), has_trailing_text("t").alias("p")).collect()]
    for (text, cls, partial), (c, p) in zip(rows, got):
        assert c == cls, text
        if cls in ("readable",):
            assert p == partial, text


def _py_hash(seed, index, key, digits=15):
    return int(hashlib.md5(f"{seed}:{index}:{key}".encode("utf-8")).hexdigest()[:digits], 16)


def test_seeded_hash_and_uniform_match_md5(spark):
    # items include a composed and a decomposed accent, which must hash differently
    keys = ["sku-00001", "", "café-1", "café-1", "X " * 300]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    rows = df.select("k", seeded_hash("k", 42, 3).alias("h"), uniform("k", 7).alias("u")).collect()
    for r in rows:
        assert r.h == _py_hash(42, 3, r.k)
        assert r.u == _py_hash(7, 0, r.k, 13) / 2**52
    ids = spark.range(0, 50).select(F.col("id"), uniform("id").alias("u")).collect()
    for r in ids:
        assert r.u == _py_hash(42, 0, r.id, 13) / 2**52
        assert 0.0 <= r.u < 1.0


def test_estimators_weighted_and_empty(spark):
    df = spark.createDataFrame([(1.0, 2.0), (None, 2.0), (3.0, 4.0)], "x double, w double")
    r = df.agg(est_count("w").alias("c"), est_sum(F.col("x"), "w").alias("s"), est_avg(F.col("x"), "w").alias("a"),
               est_min(F.col("x")).alias("mn"), est_max(F.col("x")).alias("mx")).first()
    assert (r.c, r.s, r.mn, r.mx) == (8.0, 14.0, 1.0, 3.0)
    assert r.a == pytest.approx(14.0 / 6.0)
    empty = df.where(F.lit(False)).agg(est_count("w").alias("c"), est_sum(F.col("x"), "w").alias("s"),
                                       est_avg(F.col("x"), "w").alias("a")).first()
    assert (empty.c, empty.s, empty.a) == (0.0, 0.0, 0.0)
    e = spark.createDataFrame([(11.0, 10.0), (1.0, 0.0)], "e double, x double").select(
        relative_error(F.col("e"), F.col("x")).alias("r")).collect()
    assert e[0].r == pytest.approx(0.1) and e[1].r is None


@pytest.mark.parametrize("rate", [1e-9, 0.01, 0.1, 0.25, 0.5, 0.7, 0.999999, 1.0])
def test_hex_threshold_selects_exactly_u_below_rate(spark, rate):
    df = spark.range(-50, 5000).withColumnRenamed("id", "k").unionByName(
        spark.createDataFrame([(None,)], "k long"))
    picked = df.select("k", below(uniform_hex("k"), rate).alias("a"), (uniform("k") < rate).alias("b"))
    assert picked.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0
    assert picked.where("k is null").first().a in (None, False)


@pytest.mark.parametrize("modulus", [1, 2, 16, 2048, 4096, 1 << 20, 10_000, 7])
def test_hash_mod_equals_full_hash_mod(spark, modulus):
    df = spark.createDataFrame([(f"item-{i}",) for i in range(500)] + [("",), ("café",)], "x string")
    picked = df.select(seeded_hash_mod("x", modulus, 42, 3).alias("a"),
                       F.pmod(seeded_hash("x", 42, 3), F.lit(modulus)).alias("b"))
    assert picked.where(F.col("a") != F.col("b")).count() == 0
