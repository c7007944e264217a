"""Samplers against brute-force selections of the same rows."""

import hashlib
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from approxframe.operators import sampling
from approxframe.session import work_dir


def u(key, seed=42):
    return int(hashlib.md5(f"{seed}:0:{key}".encode()).hexdigest()[:13], 16) / 2**52


@pytest.fixture(scope="module")
def rows():
    # strata: a hot one, small ones, a null stratum, and exact copies of some rows
    out = []
    for i in range(1, 1201):
        s = "hot" if i % 3 else ("s%d" % (i % 7))
        if i % 97 == 0:
            s = None
        out.append((i * 3, s, float(i)))
    out += [out[10], out[10], out[500]]
    return out


@pytest.fixture(scope="module")
def df(spark, rows):
    return spark.createDataFrame(rows, "k long, s string, x double").repartition(5)


def test_bernoulli_keeps_by_key(df, rows):
    got = Counter((r.k, r._weight) for r in sampling.bernoulli(df, 0.25, key="k").collect())
    expected = Counter((k, 4.0) for k, _, _ in rows if u(k) < 0.25)
    assert got == expected


def test_bernoulli_of_sample_multiplies_weights(df):
    twice = sampling.bernoulli(sampling.bernoulli(df, 0.5, key="k"), 0.5, key="k", seed=9)
    assert {r._weight for r in twice.collect()} == {4.0}


@pytest.mark.parametrize("rate", [0.0, 1.5, float("nan")])
def test_bad_rate(df, rate):
    with pytest.raises(ValueError):
        sampling.bernoulli(df, rate, key="k")


def test_systematic_positions(df, rows):
    got = Counter(r.k for r in sampling.systematic(df, 7, "k", block_keys=50).collect())
    ordered = sorted(k for k, _, _ in rows)
    expected = Counter(ordered[i - 1] for i in range(7, len(ordered) + 1, 7))
    assert got == expected


def _brute_smallest(rows, n_of):
    strata = {}
    for r in rows:
        strata.setdefault(r[1], []).append(r)
    out = Counter()
    for s, rs in strata.items():
        rs.sort(key=lambda r: (u(r[0]), r[0]))
        keep = n_of(len(rs))
        for r in rs[:keep]:
            out[(r[0], r[1], len(rs) / keep)] += 1
    return out


def test_stratified_fixed_size(df, rows):
    got = Counter((r.k, r.s, r._weight) for r in sampling.stratified(df, "s", key="k", size=5).collect())
    assert got == _brute_smallest(rows, lambda n: min(5, n))


def test_stratified_rate_rounds_up(df, rows):
    got = Counter((r.k, r.s, r._weight) for r in sampling.stratified(df, "s", key="k", rate=0.07).collect())
    assert got == _brute_smallest(rows, lambda n: math.ceil(round(n * 0.07, 9)))


def test_smallest_per_stratum_refines_large_cut_buckets(df, rows):
    # a tiny candidate limit forces the histogram search to refine its cut buckets
    kept = sampling.smallest_per_stratum(df, "s", "k", 42, size=300, candidate_rows=3)
    got = Counter((r.k, r.s) for r in kept.collect())
    expected = Counter((k, s) for (k, s, _w), c in _brute_smallest(rows, lambda n: min(300, n)).items()
                       for _ in range(c))
    assert got == expected


def test_reservoir_exact_size_and_weight(df, rows):
    s = sampling.reservoir(df, 100, key="k").collect()
    assert len(s) == 100
    assert {r._weight for r in s} == {len(rows) / 100}
    expected = sorted(rows, key=lambda r: (u(r[0]), r[0]))[:100]
    assert Counter(r.k for r in s) == Counter(r[0] for r in expected)
    everything = sampling.reservoir(df, 10_000, key="k").collect()
    assert len(everything) == len(rows) and {r._weight for r in everything} == {1.0}


def test_sampling_rate(df):
    s = sampling.stratified(df, "s", key="k", size=5)
    rates = sampling.sampling_rate(s, by="s").collect()
    overall = [r for r in rates if r.scope == "all"][0]
    assert overall.represented == pytest.approx(df.count())
    empty = sampling.sampling_rate(s.where(F.lit(False))).first()
    assert (empty.kept, empty.represented, empty.rate) == (0, 0.0, 0.0)


def test_systematic_narrows_blocks_for_crowded_keys(spark):
    # keys crowded at both ends of a wide range, with a few copies
    keys = list(range(1, 3001)) + [10**12 + i for i in range(1, 301)] + [5, 5, 2999]
    df = spark.createDataFrame([(x,) for x in keys], "k long").repartition(4)
    got = Counter(r.k for r in sampling.systematic(df, 7, "k", block_keys=200).collect())
    ordered = sorted(keys)
    assert got == Counter(ordered[i - 1] for i in range(7, len(ordered) + 1, 7))


def test_the_input_is_not_read_again_for_a_small_sample(spark):
    path = work_dir(spark, "rows")
    rows = spark.range(3000).selectExpr("nullif(id, 7) k", "nullif(id % 3, 0) s")
    rows.union(rows.limit(90)).write.parquet(path)
    table = spark.read.parquet(path)
    for size, read in ((5, False), (5000, True)):
        kept = sampling.smallest_per_stratum(table, "s", "k", 42, size=size)
        assert ("parquet" in kept._jdf.queryExecution().optimizedPlan().toString()) == read
        assert {r.s: r.n for r in kept.groupBy("s").agg(F.count("*").alias("n")).collect()} == {s: min(size, 1030) for s in (None, 1, 2)}
