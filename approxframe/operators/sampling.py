"""Samplers: each returns the kept rows with their columns unchanged plus ``_weight``.

``_weight`` is the number of input rows a kept row stands for (1 / inclusion
probability, or the step of a systematic sample). Sampling an already weighted
table multiplies the weights, so estimates keep standing for the full table.

Random choices come from :func:`approxframe.functions.hashing.uniform` over a
key column, never from ``rand``: the kept set is the same whatever the
partitioning, row order or engine. Rows that share a key are kept or dropped
together, so a key must identify a row up to exact copies.

Fixed-size samples (reservoir and stratified) select "the n smallest rows by
(u, key)" per stratum with a distributed histogram search (see
:func:`smallest_per_stratum`): no stratum, however large, is sorted in one task,
and no row passes through the driver.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from approxframe.functions.hashing import U_BITS, fast_uniform, in_sample, uniform_bits, uniform_hex
from approxframe.session import ensure_checkpoint_dir

WEIGHT = "_weight"

# Histogram search: 3 hex digits (12 bits) of u per level, refined while a cut
# bucket still holds more than CANDIDATE_ROWS rows.
_LEVEL_DIGITS = 3
_HEX_DIGITS = U_BITS // 4
CANDIDATE_ROWS = 2_000_000

# Cuts of up to so many strata, about a megabyte, go to every task; rows then stay where they are read.
BROADCAST_STRATA = 10_000


def check_rate(rate: float) -> float:
    rate = float(rate)
    if not (0.0 < rate <= 1.0) or math.isnan(rate):
        raise ValueError(f"sampling rate must be in (0, 1], got {rate}")
    return rate


def _with_weight(df: DataFrame, factor: Column) -> DataFrame:
    """Set or multiply the ``_weight`` column by ``factor``."""
    if WEIGHT in df.columns:
        return df.withColumn(WEIGHT, F.col(WEIGHT) * factor)
    return df.withColumn(WEIGHT, factor.cast("double"))


def _cols(by) -> list[str]:
    if by is None:
        return []
    if isinstance(by, str):
        return [by]
    return list(by)


# --------------------------------------------------------------------------- Bernoulli

HASHES = ("md5", "xxhash64")


def _row_key(df: DataFrame, key: str) -> Column:
    """The text a row is sampled by: its key, or a hash of the whole row where the key is null.

    Rows without a key are thus sampled one by one (exact copies together), like all others.
    """
    plain = [f.name for f in df.schema.fields if not isinstance(f.dataType, MapType)]
    return F.coalesce(F.col(key).cast("string"), F.concat(F.lit("null:"), F.xxhash64(*plain).cast("string")))


def bernoulli(df: DataFrame, rate: float, key: str | None = None, seed: int = 42,
              hash: str = "md5") -> DataFrame:
    """Keep each row independently with probability ``rate``; weight 1 / rate.

    With ``key`` a row is kept exactly when ``u(key) < rate``: reproducible and
    independent of partitioning. ``hash="md5"`` (the default) gives a sample
    any SQL engine can reproduce; ``hash="xxhash64"`` is several times cheaper
    per row but only Spark reproduces it. Without a key Spark's own row
    sampler is used. A narrow filter: no shuffle.
    """
    rate = check_rate(rate)
    if hash not in HASHES:
        raise ValueError(f"hash must be one of {HASHES}, got {hash!r}")
    if key is None:
        kept = df.sample(withReplacement=False, fraction=rate, seed=seed)
    else:
        if hash == "md5":
            keep = in_sample(_row_key(df, key), rate, seed)
        else:
            keep = F.coalesce(F.when(F.col(key).isNotNull(), fast_uniform(key, seed)),
                              fast_uniform(_row_key(df, key), seed)) < F.lit(rate)
        kept = df.where(keep)
    return _with_weight(kept, F.lit(1.0 / rate))


# --------------------------------------------------------------------------- systematic

def systematic(df: DataFrame, step: int, order_by: str, block_keys: int = 1_000_000) -> DataFrame:
    """Keep rows at positions step, 2*step, ... (from 1) in ``order_by`` order; weight step.

    ``order_by`` must be an integer column that identifies a row up to exact
    copies; rows where it is null come first. Positions are computed without a global sort: distinct keys with
    their copy counts are grouped into ordered key blocks of about
    ``block_keys`` keys (narrowed when keys crowd part of their range), the
    small table of block totals is prefix-summed, and a running count inside
    each block gives every key its position range. A key with c copies occupying positions
    (start, start + c] contributes floor((start+c)/step) - floor(start/step)
    copies, so hot groups of copies are counted, never enumerated.
    """
    step = int(step)
    if step < 1:
        raise ValueError(f"systematic step must be at least 1, got {step}")
    cols = df.columns
    k = F.col(order_by)
    # Key range and row count straight from the input: partial aggregation, no shuffle. The row
    # count bounds the number of distinct keys, which is all the block sizing needs.
    stats = df.agg(F.min(k).alias("lo"), F.max(k).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if stats is None or stats["n"] == 0:
        return _with_weight(df.limit(0), F.lit(float(step)))
    lo = int(stats["lo"] if stats["lo"] is not None else 1) - 1  # the place of rows without a key
    hi, n = int(stats["hi"] if stats["hi"] is not None else 1), int(stats["n"])
    k = F.coalesce(k, F.lit(lo))
    n_blocks = max(1, math.ceil(n / block_keys))
    ensure_checkpoint_dir(df.sparkSession)
    while True:
        width = max(1, math.ceil((hi - lo + 1) / n_blocks))
        block = F.floor((k - F.lit(lo)) / F.lit(width)).cast("long")
        # Rows (copies included) and approximate distinct keys per block, partially aggregated on the
        # scan; a small table, kept by a checkpoint for the checks below and the prefix sum.
        totals = (df.select(block.alias("_blk"), order_by).groupBy("_blk")
                  .agg(F.count(F.lit(1)).alias("_bc"), F.approx_count_distinct(order_by).alias("_keys"))
                  .checkpoint(eager=True))
        fullest = totals.agg(F.max("_keys")).first()[0] or 0
        # Keys crowded into part of their range fill some blocks far past block_keys: narrow the blocks.
        if fullest <= 4 * block_keys or width == 1:
            break
        n_blocks *= math.ceil(fullest / block_keys)
    blocked = collapse_copies(df, order_by).withColumn("_blk", block)
    offsets = _running_totals(totals)
    positioned = blocked.join(offsets.select("_blk", "_off"), "_blk")
    in_block = Window.partitionBy("_blk").orderBy(order_by).rowsBetween(Window.unboundedPreceding, 0)
    positioned = positioned.withColumn("_end", F.col("_off") + F.sum("_c").over(in_block))
    take = (F.floor(F.col("_end") / step) - F.floor((F.col("_end") - F.col("_c")) / step)).cast("int")
    kept = (positioned.withColumn("_take", take).where(F.col("_take") > 0)
            .select(*cols, F.explode(F.sequence(F.lit(1), F.col("_take"))).alias("_i"))
            .select(*cols))
    return _with_weight(kept, F.lit(float(step)))


def _running_totals(totals: DataFrame, blocks_per_group: int = 1000) -> DataFrame:
    """``(_blk, _off)``: the rows before each block. Groups of blocks are summed first, so no task sums all blocks."""
    before = (Window.unboundedPreceding, -1)
    grouped = totals.withColumn("_grp", F.floor(F.col("_blk") / blocks_per_group))
    groups = grouped.groupBy("_grp").agg(F.sum("_bc").alias("_gc"))
    groups = groups.select("_grp", F.coalesce(F.sum("_gc").over(Window.orderBy("_grp").rowsBetween(*before)), F.lit(0)).alias("_start"))
    within = F.sum("_bc").over(Window.partitionBy("_grp").orderBy("_blk").rowsBetween(*before))
    return (grouped.withColumn("_off", F.coalesce(within, F.lit(0))).join(groups, "_grp")
            .select("_blk", (F.col("_off") + F.col("_start")).alias("_off")))


def collapse_copies(df: DataFrame, key: str) -> DataFrame:
    """One row per distinct row, with ``_c``, the number of its exact copies.

    Grouping on every column keeps this a hash aggregation with partial
    aggregation before the shuffle, so a hot group of copies is combined
    map-side. Map columns cannot be grouping keys; with one present, rows are
    grouped by ``key`` and one representative is kept (copies are identical).
    """
    cols = df.columns
    if not any(isinstance(f.dataType, MapType) for f in df.schema.fields):
        return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("_c"),
                                F.any_value(F.struct(*[F.col(c) for c in cols])).alias("_row"))
            .select("_row.*", "_c"))


# --------------------------------------------------------------------------- fixed size

def _exact_ceil(rate: float) -> Column:
    """ceil(rate * N) computed in decimal, so 7% of 100 is 7, not 8."""
    d = Decimal(repr(rate))
    scale = max(0, -d.as_tuple().exponent)
    precision = min(38, scale + 20)
    return F.ceil(F.col("_size").cast(f"decimal({precision},{scale})")
                  * F.lit(str(d)).cast(f"decimal({precision},{scale})")).cast("long")


def smallest_per_stratum(df: DataFrame, by, key: str, seed: int, size: int | None = None,
                         rate: float | None = None,
                         candidate_rows: int = CANDIDATE_ROWS) -> DataFrame:
    """Per stratum of N_h rows keep the n_h rows first by (u(key), key).

    n_h = min(size, N_h) or ceil(rate * N_h). Returns the kept rows plus ``_size``
    (stratum size) and ``_keep`` (rows kept in the stratum).

    Plan: u is handled as its 13 hex digits (text order is number order, so no
    digit is converted to a number). The first 3 digits (12 bits) give 4,096
    buckets; a partial-aggregated histogram per (stratum, bucket) finds each
    stratum's cut bucket. Rows below the cut are kept by a narrow filter; only
    the cut bucket's rows are ranked. While a cut bucket holds more than
    ``candidate_rows`` rows, the search refines it with the next 3 digits.
    When the rows up to the cuts are at most a quarter of all, they are
    checkpointed, so the input is read twice: for the histogram and for them.
    Exact copies are ranked as one (key, count) entry and replicated at the
    end, so a hot group of copies never lands in one task.
    """
    ensure_checkpoint_dir(df.sparkSession)
    strata = _cols(by)
    cols = df.columns
    work = df.withColumn("_h", uniform_hex(_row_key(df, key), seed)).withColumn("_k", F.col(key))
    if not strata:
        work = work.withColumn("_s", F.lit(0))
        strata_keys = ["_s"]
    else:
        strata_keys = strata

    def prefix(digits: int) -> Column:
        return F.substring("_h", 1, digits)

    digits = _LEVEL_DIGITS
    hist = (work.withColumn("_b", prefix(digits))
            .groupBy(*strata_keys, "_b").agg(F.count(F.lit(1)).alias("_cnt")))
    sizes_w = Window.partitionBy(*strata_keys)
    hist = hist.withColumn("_size", F.sum("_cnt").over(sizes_w))
    if size is not None:
        if int(size) < 1:
            raise ValueError(f"sample size must be at least 1, got {size}")
        hist = hist.withColumn("_keep", F.least(F.col("_size"), F.lit(int(size)).cast("long")))
    else:
        rate = check_rate(rate)
        hist = hist.withColumn("_keep", _exact_ceil(rate))
    hist = hist.withColumn("_need", F.col("_keep"))
    cuts = _find_cut(hist, strata_keys, extra=["_size", "_keep"])
    cuts, found = _kept_cuts(cuts)

    # Refine every stratum's cut bucket while one is still too large for one task.
    while digits < _HEX_DIGITS and (found["fullest"] or 0) > candidate_rows:
        finer = min(_HEX_DIGITS, digits + _LEVEL_DIGITS)
        cand = _attach(work, cuts, strata_keys).where(prefix(digits) == F.col("_cut"))
        hist = (cand.withColumn("_b", prefix(finer))
                .groupBy(*strata_keys, "_b", "_size", "_keep", "_base").agg(F.count(F.lit(1)).alias("_cnt"))
                .withColumn("_need", F.col("_keep") - F.col("_base")))
        cuts, found = _kept_cuts(_find_cut(hist, strata_keys, extra=["_size", "_keep"], base_col="_base"))
        digits = finer

    rows = _attach(work, cuts, strata_keys).where(prefix(digits) <= F.col("_cut"))
    if found["near"] is not None and 4 * found["near"] <= found["rows"]:
        rows = rows.checkpoint(eager=True)
    below = rows.where(prefix(digits) < F.col("_cut")).select(*cols, "_size", "_keep")
    cand = rows.where(prefix(digits) == F.col("_cut"))
    # exact copies collapse to one entry with their count
    extra = ["_h", "_k", "_size", "_keep", "_base"]
    grouped = collapse_copies(cand.select(*strata_keys, *extra, *[c for c in cols if c not in strata_keys]), key)
    order = Window.partitionBy(*strata_keys).orderBy("_h", "_k").rowsBetween(Window.unboundedPreceding, 0)
    grouped = grouped.withColumn("_cum", F.sum("_c").over(order))
    need = F.col("_keep") - F.col("_base")
    take = F.least(F.col("_c"), F.greatest(need - (F.col("_cum") - F.col("_c")), F.lit(0)))
    ranked = (grouped.withColumn("_take", take.cast("int")).where(F.col("_take") > 0)
              .select(*cols, "_size", "_keep", F.explode(F.sequence(F.lit(1), F.col("_take"))).alias("_i"))
              .drop("_i"))
    return below.unionByName(ranked)


def _find_cut(hist: DataFrame, strata_keys: list[str], extra: list[str], base_col: str | None = None) -> DataFrame:
    """From a (stratum, bucket, count) histogram, each stratum's cut bucket.

    ``_cut`` is the first bucket whose running count reaches ``_need``; rows in
    earlier buckets are all kept. ``_base`` counts rows already kept before the
    cut, ``_in_cut`` the rows in the cut bucket. A stratum whose need is zero
    gets the empty text as its cut, which no bucket equals or falls below.
    """
    w = Window.partitionBy(*strata_keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    h = hist.withColumn("_run", F.sum("_cnt").over(w))
    prior = F.col(base_col) if base_col else F.lit(0).cast("long")
    h = h.withColumn("_prior", prior)
    reached = h.where(F.col("_run") >= F.col("_need"))
    # smallest reaching bucket per stratum (the running sum always reaches N >= need)
    first = (reached.groupBy(*strata_keys, *extra, "_prior", "_need")
             .agg(F.min(F.struct("_b", "_run", "_cnt")).alias("_m")))
    cuts = first.select(
        *strata_keys, *extra,
        F.when(F.col("_need") > 0, F.col("_m._b")).otherwise(F.lit("")).alias("_cut"),
        (F.col("_prior") + F.when(F.col("_need") > 0, F.col("_m._run") - F.col("_m._cnt"))
         .otherwise(F.lit(0))).alias("_base"),
        F.when(F.col("_need") > 0, F.col("_m._cnt")).otherwise(F.lit(0)).alias("_in_cut"))
    return cuts


def _kept_cuts(cuts: DataFrame) -> tuple[DataFrame, Row]:
    """The cuts, checkpointed, and their totals: ``fullest`` cut bucket, rows up to the cuts (``near``) and all ``rows``."""
    cuts = cuts.checkpoint(eager=True)
    found = cuts.agg(F.count(F.lit(1)).alias("strata"), F.max("_in_cut").alias("fullest"),
                     F.sum(F.col("_base") + F.col("_in_cut")).alias("near"), F.sum("_size").alias("rows")).first()
    return F.broadcast(cuts) if found["strata"] <= BROADCAST_STRATA else cuts, found


def _attach(work: DataFrame, cuts: DataFrame, strata_keys: list[str]) -> DataFrame:
    """Join each row to its stratum's cut, null-safely on the stratum keys.

    Without strata the one cut is four numbers, so they are attached as
    literals instead of by a join.
    """
    if strata_keys == ["_s"]:
        one = cuts.select("_size", "_keep", "_cut", "_base").first()
        vals = [None] * 4 if one is None else list(one)
        attached = work if one is not None else work.where(F.lit(False))
        return attached.select("*", *[F.lit(v).cast(t).alias(n) for v, t, n in zip(
            vals, ["long", "long", "string", "long"], ["_size", "_keep", "_cut", "_base"])])
    c = cuts.select(*[F.col(s).alias(f"_cs_{i}") for i, s in enumerate(strata_keys)],
                    "_size", "_keep", "_cut", "_base")
    cond = None
    for i, s in enumerate(strata_keys):
        e = work[s].eqNullSafe(F.col(f"_cs_{i}"))
        cond = e if cond is None else cond & e
    joined = work.join(c, cond)
    return joined.drop(*[f"_cs_{i}" for i in range(len(strata_keys))])


def reservoir(df: DataFrame, size: int, key: str, seed: int = 42) -> DataFrame:
    """A uniform sample of exactly min(size, N) rows, first by (u(key), key); weight N / min(size, N)."""
    if int(size) < 1:
        raise ValueError(f"reservoir size must be at least 1, got {size}")
    kept = smallest_per_stratum(df, None, key, seed, size=int(size))
    factor = F.col("_size").cast("double") / F.col("_keep").cast("double")
    return _with_weight(kept, factor).drop("_size", "_keep")


def stratified(df: DataFrame, by, key: str, size: int | None = None, rate: float | None = None,
               seed: int = 42) -> DataFrame:
    """Stratified sample: per stratum min(size, N_h) or ceil(rate * N_h) rows; weight N_h / n_h.

    ``by`` names the stratum column(s); null is a stratum of its own and no
    stratum is lost (n_h >= 1 whenever N_h >= 1).
    """
    if (size is None) == (rate is None):
        raise ValueError("give exactly one of size or rate")
    kept = smallest_per_stratum(df, by, key, seed, size=size, rate=rate)
    factor = F.col("_size").cast("double") / F.col("_keep").cast("double")
    return _with_weight(kept, factor).drop("_size", "_keep")


# --------------------------------------------------------------------------- rates

def sampling_rate(sample: DataFrame, by=None) -> DataFrame:
    """Realised rate of a weighted sample: kept rows / sum of weights (0.0 when empty).

    Returns one row per stratum (``scope = 'stratum'``) when ``by`` is given,
    plus one overall row (``scope = 'all'``, stratum columns null). Both
    levels come from one pass (a roll-up); a zero row keeps the overall row
    present for an empty sample.
    """
    strata = _cols(by)
    aggs = [F.count(F.lit(1)).alias("kept"), F.coalesce(F.sum(WEIGHT), F.lit(0.0)).alias("represented")]
    nulls = [F.lit(None).cast(sample.schema[s].dataType).alias(s) for s in strata]
    if not strata:
        out = sample.agg(*aggs).select(F.lit("all").alias("scope"), "kept", "represented")
    else:
        top = (1 << len(strata)) - 1
        levels = (sample.rollup(*strata).agg(*aggs, F.grouping_id().cast("long").alias("_gid"))
                  .where((F.col("_gid") == 0) | (F.col("_gid") == top)))
        zero = sample.sparkSession.range(1).select(
            *nulls, F.lit(0).cast("long").alias("kept"), F.lit(0.0).alias("represented"),
            F.lit(top).cast("long").alias("_gid"))
        out = (levels.unionByName(zero).groupBy("_gid", *strata)
               .agg(F.sum("kept").alias("kept"), F.sum("represented").alias("represented"))
               .select(F.when(F.col("_gid") == 0, F.lit("stratum")).otherwise(F.lit("all")).alias("scope"),
                       *strata, "kept", "represented"))
    return out.withColumn("rate", F.coalesce(F.try_divide(F.col("kept").cast("double"), F.col("represented")),
                                             F.lit(0.0)))


# --------------------------------------------------------------------------- priority

def priority(df: DataFrame, size: int, amount: str, key: str, seed: int = 42, total: str = "_amount") -> DataFrame:
    """``size`` rows, chosen so that large amounts are likelier to be kept, with the amount each stands for in ``total``.

    A row's rank is its amount divided by v(key), uniform in (0, 1]; the greatest ranks stay (Duffield, Lund and Thorup, 2007). A kept row
    stands for its own amount or the greatest rank left out, whichever is more. Sums of ``total`` over any group are unbiased, and
    rare large amounts, which a uniform sample mostly misses, are kept for certain. Rows without a positive amount
    are skipped. ``key`` must identify a row. Only the kept rows come together in one task.
    """
    v = (uniform_bits(key, seed) + 1) / F.lit(float(1 << U_BITS))
    order = [F.desc("_rank"), F.col(key)]
    first = df.where(F.col(amount) > 0).withColumn("_rank", F.col(amount) / v).orderBy(*order).limit(size + 1)
    placed = first.withColumn("_place", F.row_number().over(Window.orderBy(*order)))
    cut = F.coalesce(F.max(F.when(F.col("_place") > size, F.col("_rank"))).over(Window.partitionBy(F.lit(1))), F.lit(0.0))
    return placed.withColumn(total, F.greatest(F.col(amount).cast("double"), cut)).where(F.col("_place") <= size).drop("_rank", "_place")
