"""Sketches as small, mergeable tables.

Each sketch is a DataFrame that carries its shape and seed as columns, so a
lookup or merge can refuse a sketch built differently:

* distinct count (HyperLogLog): ``(by..., bucket, rank, m, seed)``, one row per
  register that holds an item;
* weighted frequency (Count-Min): ``(by..., row_index, bucket, total, depth,
  width, seed)``, one row per touched cell;
* membership (Bloom filter): ``(by..., word, bits, m, k, seed)``, 32 bit
  positions per word.

Building is one pass: hashes are computed per row, then a hash aggregation
with ``max``, ``sum`` or ``bit_or`` merges map-side before the shuffle, so the
shuffle carries at most one sketch per map task. Merging two sketches is a
union followed by the same aggregation. A hot item only increments its cells
in partial aggregates. Lookups join to the sketch, whose size is fixed by its
shape (registers, cells, words), so broadcasting it is bounded.

Hashes: ``h_i(x)`` = first 15 hex digits of md5('<seed>:<i>:' || x), where x
is the item's exact UTF-8 text. Null items are skipped; ``''`` is an item.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from approxframe.functions.hashing import H_BITS, seeded_hash, seeded_hash_mod


def _cols(by) -> list[str]:
    if by is None:
        return []
    return [by] if isinstance(by, str) else list(by)


def _shape_guard(name: str, lo: Column, hi: Column) -> Column:
    return F.when(lo != hi, F.raise_error(F.lit(f"sketches with different {name} cannot be merged")))


def _of_shape(value: str, **shape: int) -> Column:
    """A sketch's stored value; the query fails if the sketch was built with another shape or seed."""
    same = F.lit(True)
    for name, expected in shape.items():
        same = same & (F.col(name) == F.lit(expected))
    wanted = ", ".join(f"{n}={v}" for n, v in shape.items())
    return F.when(same, F.col(value)).otherwise(
        F.raise_error(F.lit(f"the sketch was not built with {wanted}")).cast("long")).alias(value)


def _sized(sketch: DataFrame, rows: int, by) -> DataFrame:
    """Broadcast a sketch whose shape bounds it to a few rows; leave others to the planner."""
    return F.broadcast(sketch) if not _cols(by) and rows <= 1_000_000 else sketch


# ----------------------------------------------------------------------------- HyperLogLog

def hll_registers(df: DataFrame, item: str, by=None, m: int = 1024, seed: int = 42) -> DataFrame:
    """Register table: per (by..., bucket) the greatest rank of the items hashed there.

    bucket = top log2(m) bits of the 60-bit hash; rank = 1 + leading zeros of
    the remaining bits (Flajolet et al., 2007).
    """
    p = int(math.log2(m))
    if 1 << p != m or not 4 <= p <= 16:
        raise ValueError("m must be a power of two between 16 and 65536")
    rest = H_BITS - p
    keys = _cols(by)
    h = seeded_hash(F.col(item), seed, 0)
    w = h.bitwiseAND(F.lit((1 << rest) - 1))
    rank = F.when(w == 0, F.lit(rest + 1)).otherwise(F.lit(rest + 1) - F.length(F.bin(w)))
    regs = (df.where(F.col(item).isNotNull())
            .select(*keys, F.shiftright(h, rest).cast("int").alias("bucket"), rank.cast("int").alias("rank"))
            .groupBy(*keys, "bucket").agg(F.max("rank").alias("rank")))
    return regs.select(*keys, "bucket", "rank", F.lit(m).alias("m"), F.lit(seed).alias("seed"))


def hll_merge(*sketches: DataFrame, by=None) -> DataFrame:
    """Union of register tables: per register the greater rank. Order-free and idempotent.

    Sketches built with a different ``m`` or ``seed`` fail the query.
    """
    keys = _cols(by)
    u = sketches[0]
    for s in sketches[1:]:
        u = u.unionByName(s)
    g = u.groupBy(*keys, "bucket").agg(
        F.max("rank").alias("rank"), F.min("m").alias("_m0"), F.max("m").alias("_m1"),
        F.min("seed").alias("_s0"), F.max("seed").alias("_s1"))
    guard = F.coalesce(_shape_guard("m", F.col("_m0"), F.col("_m1")),
                       _shape_guard("seed", F.col("_s0"), F.col("_s1")))
    return g.select(*keys, "bucket", F.when(guard.isNull(), F.col("rank")).alias("rank"),
                    F.col("_m0").alias("m"), F.col("_s0").alias("seed"))


def hll_estimate(registers: DataFrame, by=None) -> DataFrame:
    """Distinct-count estimate per group: alpha*m^2 / sum(2^-rank), with linear
    counting m*ln(m/empty) when that estimate is at most 2.5m and a register is empty.
    Without ``by`` the result is one row, 0.0 for an empty sketch."""
    keys = _cols(by)
    g = registers.groupBy(*keys).agg(
        F.first("m").alias("m"),
        F.count(F.lit(1)).alias("_present"),
        F.sum(F.pow(F.lit(2.0), -F.col("rank").cast("double"))).alias("_z"))
    m = F.col("m").cast("double")
    empty = m - F.col("_present")
    alpha = F.lit(0.7213) / (F.lit(1.0) + F.lit(1.079) / m)
    raw = alpha * m * m / (F.col("_z") + empty)
    est = F.when((raw <= F.lit(2.5) * m) & (empty > 0), m * F.log(m / empty)).otherwise(raw)
    # A global estimate is one row even for an empty sketch, where it is 0.
    return g.select(*keys, (est if keys else F.coalesce(est, F.lit(0.0))).alias("distinct_est"))


def native_distinct_sketch(df: DataFrame, item: str, by=None, lg_config_k: int = 12) -> DataFrame:
    """Spark's built-in HyperLogLog sketch per group: ``(by..., sketch BINARY, lg_config_k)``.

    A faster choice than :func:`hll_registers` when only Spark reads the
    sketch: it hashes inside the JVM (no md5), and its sketches merge with
    :func:`native_distinct_merge`. Its estimate may differ slightly with
    partitioning, and it takes strings, integers and binaries, not doubles.
    """
    keys = _cols(by)
    g = (df.where(F.col(item).isNotNull()).groupBy(*keys)
         .agg(F.hll_sketch_agg(F.col(item), lg_config_k).alias("sketch")))
    return g.withColumn("lg_config_k", F.lit(int(lg_config_k)))


def native_distinct_merge(*sketches_: DataFrame, by=None) -> DataFrame:
    """Union of built-in HyperLogLog sketches per group."""
    keys = _cols(by)
    u = sketches_[0]
    for s in sketches_[1:]:
        u = u.unionByName(s)
    return u.groupBy(*keys).agg(F.hll_union_agg("sketch", True).alias("sketch"),
                                F.max("lg_config_k").alias("lg_config_k"))


def native_distinct_estimate(sketches_: DataFrame, by=None) -> DataFrame:
    """Distinct-count estimate per group from built-in HyperLogLog sketches."""
    keys = _cols(by)
    return sketches_.select(*keys, F.hll_sketch_estimate("sketch").cast("double").alias("distinct_est"))


# ----------------------------------------------------------------------------- Count-Min

def cms_build(df: DataFrame, item: str, weight: str | None = None, by=None, depth: int = 5,
              width: int = 2048, seed: int = 42) -> DataFrame:
    """Cell table: every row adds its signed weight (1 without a weight column) to
    cell (i, h_i(item) mod width) for each row index i < depth."""
    keys = _cols(by)
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    cells = (df.where(F.col(item).isNotNull())
             .select(*keys, F.col(item).alias("_x"), w.alias("_w"),
                     F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row_index"))
             .withColumn("bucket", seeded_hash_mod(F.col("_x"), width, seed, F.col("row_index")).cast("int"))
             .groupBy(*keys, "row_index", "bucket").agg(F.sum("_w").alias("total")))
    return cells.select(*keys, F.col("row_index").cast("int").alias("row_index"), "bucket",
                        F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total"),
                        F.lit(depth).alias("depth"), F.lit(width).alias("width"), F.lit(seed).alias("seed"))


def cms_merge(*sketches: DataFrame, by=None) -> DataFrame:
    """Cell-wise sum of Count-Min tables of one shape."""
    keys = _cols(by)
    u = sketches[0]
    for s in sketches[1:]:
        u = u.unionByName(s)
    g = u.groupBy(*keys, "row_index", "bucket").agg(
        F.sum("total").alias("total"), F.min("depth").alias("depth"), F.max("depth").alias("_d1"),
        F.min("width").alias("width"), F.max("width").alias("_w1"),
        F.min("seed").alias("seed"), F.max("seed").alias("_s1"))
    guard = F.coalesce(_shape_guard("depth", F.col("depth"), F.col("_d1")),
                       _shape_guard("width", F.col("width"), F.col("_w1")),
                       _shape_guard("seed", F.col("seed"), F.col("_s1")))
    return g.select(*keys, "row_index", "bucket", F.when(guard.isNull(), F.col("total")).alias("total"),
                    "depth", "width", "seed")


def cms_lookup(items: DataFrame, item: str, sketch: DataFrame, depth: int = 5, width: int = 2048,
               seed: int = 42, by=None) -> DataFrame:
    """Estimated frequency per distinct non-null item: the least of its ``depth``
    cells (an absent cell counts 0). Never too low when weights are non-negative.

    With ``by`` both tables have those columns, and each item is looked up in its own group's
    sketch. A sketch of another shape or seed fails the query.
    """
    keys = _cols(by)
    cells = sketch.select(*[F.col(c).alias(f"_by_{c}") for c in keys], F.col("row_index").alias("_row"),
                          F.col("bucket").alias("_cell"), _of_shape("total", depth=depth, width=width, seed=seed))
    probes = (items.where(F.col(item).isNotNull()).select(*keys, F.col(item).alias("item")).distinct()
              .select(*keys, "item", F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row_index"))
              .withColumn("bucket", seeded_hash_mod(F.col("item"), width, seed, F.col("row_index")).cast("int")))
    same = (F.col("row_index") == F.col("_row")) & (F.col("bucket") == F.col("_cell"))
    for c in keys:
        same = same & F.col(c).eqNullSafe(F.col(f"_by_{c}"))
    joined = probes.join(_sized(cells, depth * width, by), same, "left")
    return joined.groupBy(*keys, "item").agg(F.min(F.coalesce(F.col("total"), F.lit(0))).cast("long").alias("freq_est"))


# ----------------------------------------------------------------------------- Bloom filter

def _bloom_positions(x: Column, m: int, k: int, seed: int) -> list[Column]:
    return [seeded_hash_mod(x, m, seed, i) for i in range(k)]


def bloom_build(df: DataFrame, item: str, by=None, m: int = 10_000, k: int = 3, seed: int = 42) -> DataFrame:
    """Word table: each item sets bit positions h_i(item) mod m, i < k; 32 positions per word."""
    keys = _cols(by)
    pos = (df.where(F.col(item).isNotNull())
           .select(*keys, F.explode(F.array(*_bloom_positions(F.col(item), m, k, seed))).alias("_p")))
    words = (pos.select(*keys, (F.col("_p") / 32).cast("int").alias("word"),
                        F.expr("shiftleft(1L, cast(_p % 32 AS INT))").alias("_mask"))
             .groupBy(*keys, "word").agg(F.bit_or("_mask").alias("bits")))
    return words.select(*keys, "word", "bits", F.lit(m).alias("m"), F.lit(k).alias("k"),
                        F.lit(seed).alias("seed"))


def bloom_merge(*filters: DataFrame, by=None) -> DataFrame:
    """Word-wise OR of Bloom filters of one shape."""
    keys = _cols(by)
    u = filters[0]
    for s in filters[1:]:
        u = u.unionByName(s)
    g = u.groupBy(*keys, "word").agg(
        F.bit_or("bits").alias("bits"), F.min("m").alias("m"), F.max("m").alias("_m1"),
        F.min("k").alias("k"), F.max("k").alias("_k1"), F.min("seed").alias("seed"), F.max("seed").alias("_s1"))
    guard = F.coalesce(_shape_guard("m", F.col("m"), F.col("_m1")), _shape_guard("k", F.col("k"), F.col("_k1")),
                       _shape_guard("seed", F.col("seed"), F.col("_s1")))
    return g.select(*keys, "word", F.when(guard.isNull(), F.col("bits")).alias("bits"), "m", "k", "seed")


def bloom_lookup(df: DataFrame, item: str, bloom: DataFrame, m: int = 10_000, k: int = 3,
                 seed: int = 42, by=None) -> DataFrame:
    """Add ``might_contain`` to every row: true when all k bits of the item are set,
    null for a null item. One join per hash function against the word table, which has at
    most ceil(m/32) rows per group. With ``by`` both tables have those columns, and each row is looked up
    in its own group's filter. A filter of another shape or seed fails the query."""
    keys = _cols(by)
    words = bloom.select(*keys, "word", _of_shape("bits", m=m, k=k, seed=seed))
    out = df
    checks = []
    for i, p in enumerate(_bloom_positions(F.col(item), m, k, seed)):
        out = out.withColumn(f"_p{i}", p)
        w = words.select(F.col("word").alias(f"_w{i}"), F.col("bits").alias(f"_b{i}"),
                         *[F.col(c).alias(f"_by{i}_{c}") for c in keys])
        same = (F.col(f"_p{i}") / 32).cast("int") == F.col(f"_w{i}")
        for c in keys:
            same = same & F.col(c).eqNullSafe(F.col(f"_by{i}_{c}"))
        out = out.join(_sized(w, m // 32 + 1, by), same, "left").drop(*[f"_by{i}_{c}" for c in keys])
        checks.append(F.coalesce(
            F.expr(f"shiftright(_b{i}, cast(_p{i} % 32 AS INT)) & 1") == 1,
            F.lit(False)))
    flag = checks[0]
    for c in checks[1:]:
        flag = flag & c
    flag = F.when(F.col(item).isNotNull(), flag)
    drop = [f"_{x}{i}" for i in range(k) for x in ("p", "w", "b")]
    return out.withColumn("might_contain", flag).drop(*drop)


def bloom_groups(df: DataFrame, item: str, bloom: DataFrame, by, m: int = 10_000, k: int = 3,
                 seed: int = 42) -> DataFrame:
    """Every distinct non-null item with each group whose filter may contain it: ``(item, by...)``.

    An item's k positions are joined with the set bits of all groups at once, so groups need not be
    listed. A filter of another shape or seed fails the query.
    """
    keys = _cols(by)
    words = bloom.select(*keys, F.col("word").alias("_word"), _of_shape("bits", m=m, k=k, seed=seed))
    asked = (df.where(F.col(item).isNotNull()).select(F.col(item).alias("item")).distinct()
             .select("item", F.explode(F.array(*_bloom_positions(F.col("item"), m, k, seed))).alias("_p")))
    is_set = F.expr("shiftright(bits, cast(_p % 32 AS INT)) & 1") == 1
    hits = asked.join(words, (F.col("_p") / 32).cast("int") == F.col("_word")).where(is_set)
    return hits.groupBy("item", *keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == k).drop("_n")


def bloom_fill(bloom: DataFrame, m: int = 10_000, k: int = 3, by=None) -> DataFrame:
    """Set bits, fill ratio and predicted false-positive rate fill^k (0 for an empty filter), overall or
    per group. A filter of another shape fails the query."""
    keys = _cols(by)
    set_bits = F.coalesce(F.sum(F.bit_count("bits")), F.lit(0)).cast("long")
    g = bloom.select(*keys, _of_shape("bits", m=m, k=k)).groupBy(*keys).agg(set_bits.alias("set_bits"))
    fill = F.col("set_bits") / F.lit(float(m))
    return g.select(*keys, "set_bits", fill.alias("fill"), F.pow(fill, F.lit(float(k))).alias("fpr_est"))
