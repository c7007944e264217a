"""Near-duplicate groups from 64-bit SimHash fingerprints and covering locality-sensitive hashing.

Fingerprints within ``radius`` bits are linked, and linked documents form groups. A family of
``2 ** (radius + 1) - 1`` bit masks is built so that for any set of up to ``radius`` differing
bits at least one mask hides all of them. Two linked fingerprints are therefore equal under that
mask and meet in its bucket: no link is lost, whatever the data. Every mask still shows about
half of the bits, so unrelated fingerprints rarely meet.

Equal fingerprints are one node, so a large group of copies costs one row. A bucket gives a
spanning set of its links, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from approxframe.llm.columns import checkpointed, free_name, row_hash, text_function
from approxframe.llm.components import component_roots

UPPER_TO_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
HASH_SEED = 42
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str, shingle_words: int = 4) -> int:
    """The SimHash of a text's word shingles: a bit is set if over half of their hashes set it.

    Words are runs without ASCII white space, with A-Z lower-cased; repeated shingles count each
    time. A text with fewer words is one shingle, and a text without words has fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").translate(UPPER_TO_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    last = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, last)], dtype=">u8")
    columns = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(columns[:, i], minlength=256) @ _BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def with_fingerprint(docs: DataFrame, text: str = "text", column: str = "fingerprint",
                     shingle_words: int = 4) -> DataFrame:
    """Add each whole text's fingerprint as a signed 64-bit integer; null and empty texts get 0."""
    simhash = text_function(lambda t: (_signed(fingerprint(t, shingle_words)),), "bits long")
    return docs.withColumn(column, simhash(F.col(text))["bits"])


def covering_masks(radius: int) -> list[int]:
    """Bit masks over 64 bits such that any ``radius`` bits are all hidden by at least one of them.

    Bit i carries a label of ``radius + 1`` binary digits, and mask v shows bit i when the label
    and v share an odd number of set digits. For any ``radius`` labels there is a nonzero v that
    shares an even number with each, by counting dimensions.
    """
    labels = [1 + i % (2 ** (radius + 1) - 1) for i in range(64)]
    return [sum(1 << i for i, label in enumerate(labels) if (label & v).bit_count() % 2)
            for v in range(1, 2 ** (radius + 1))]


def _spanning_links(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within ``radius`` bits that connect whatever such links connect, at most one per member."""
    waiting = np.unique(members)
    links: list[tuple[int, int]] = []
    while len(waiting):
        frontier, waiting = [waiting[0]], waiting[1:]
        while frontier and len(waiting):
            near = np.bitwise_count(waiting ^ frontier[-1]) <= radius
            source = frontier.pop()
            links += [(int(source), int(x)) for x in waiting[near]]
            frontier += list(waiting[near])
            waiting = waiting[~near]
    return links


def near_links(fingerprints: DataFrame, radius: int = 4, bucket_rows: int = 2000) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the fingerprints which links of up to ``radius`` bits connect.

    ``fingerprints`` has one distinct value per row in column ``fp``. Buckets of up to
    ``bucket_rows`` values are compared inside one task. Values of a larger bucket are linked
    through half-way points instead: two values within the radius both lie within half of it
    from some point, and all values that near to one point are within the radius of each
    other, so each is linked to the smallest of them. That takes grouped minima only.
    """
    if radius % 2:
        raise ValueError(f"the radius must be even, not {radius}")
    masks = covering_masks(radius)
    tables = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("key"))
                       for i, m in enumerate(masks)])
    keyed = fingerprints.select("fp", F.explode(tables).alias("t")).select("fp", "t.mask", "t.key")
    buckets = keyed.groupBy("mask", "key").agg(
        F.count("*").alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b")).where("n > 1")
    buckets = checkpointed(buckets)
    pairs = buckets.where("n = 2").select("a", "b").where(F.bit_count(F.expr("a ^ b")) <= radius)
    crowded = keyed.join(buckets.where("n > 2").select("mask", "key", "n"), ["mask", "key"])

    compared = (crowded.where(F.col("n") <= bucket_rows).groupBy("mask", "key")
                .agg(F.collect_list("fp").alias("fps")).select("fps"))

    def compare_buckets(batches):
        for batch in batches:
            links = [link for fps in batch["fps"] for link in _spanning_links(np.asarray(fps), radius)]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    linked = compared.mapInPandas(compare_buckets, "a long, b long")
    return pairs.union(linked).union(_links_by_midpoint(crowded.where(F.col("n") > bucket_rows), masks, radius)).distinct()


def _links_by_midpoint(members: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Link bucket members to the smallest member near each point at half the radius."""
    def hidden_flips(mask: int) -> np.ndarray:
        out = {0}
        for _ in range(radius // 2):
            out |= {x ^ (1 << i) for x in out for i in range(64) if not mask >> i & 1}
        return np.array([_signed(x) for x in out], dtype=np.int64)

    def points_around(batches):
        flips = [hidden_flips(m) for m in masks]
        for batch in batches:
            for mask, part in batch.groupby("mask"):
                for fps in np.array_split(part["fp"].to_numpy(), len(part) // 500 + 1):
                    yield pd.DataFrame({"fp": fps.repeat(len(flips[mask])),
                                        "point": (fps[:, None] ^ flips[mask]).ravel()})

    points = members.select("fp", "mask").mapInPandas(points_around, "fp long, point long")
    low = points.groupBy("point").agg(F.min("fp").alias("a"))
    return points.join(low, "point").where("fp <> a").select("a", F.col("fp").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 4,
                    radius: int = 4) -> DataFrame:
    """Give every document its fingerprint and the smallest id among all documents it is linked to.

    Documents are linked when their fingerprints differ in at most ``radius`` bits; links chain.
    Returns ``(id, fingerprint, component_id)`` with the fingerprint as 16 hex digits, one row per
    input row. Null, empty and blank texts have fingerprint 0 and are linked like any other. Rows
    that repeat an id each keep their row. A null id never names a group: a group without any
    other id has a null ``component_id``.
    """
    prints = checkpointed(with_fingerprint(docs.select(F.col(id).alias("id"), F.col(text).alias("text")),
                                           column="fp", shingle_words=shingle_words).select("id", "fp"))
    groups = fingerprint_groups(prints, radius)
    return prints.join(groups, "fp").select(
        F.col("id").alias(id), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprint_groups(prints: DataFrame, radius: int = 4) -> DataFrame:
    """For rows ``(id, fp)``: each distinct fingerprint's group as ``(fp, root, component_id)``."""
    nodes = checkpointed(prints.groupBy("fp").agg(F.min("id").alias("low_id")))
    roots = component_roots(near_links(nodes.select("fp"), radius))
    rooted = nodes.join(roots, nodes["fp"] == roots["node"], "left").select(
        "fp", F.coalesce("root", "fp").alias("root"), "low_id")
    names = rooted.groupBy("root").agg(F.min("low_id").alias("component_id"))
    return rooted.join(names, "root").select("fp", "root", "component_id")


def keep_one_per_group(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 4,
                       radius: int = 4) -> DataFrame:
    """Keep one document of every near-duplicate group: the one with the smallest id.

    All columns stay as they are. If several rows of a group share the smallest id, or no row
    has an id, the one with the smallest content hash stays, and of exact copies any one.
    """
    k1, k2, fp = (free_name(docs, name) for name in ("row_hash_1", "row_hash_2", "fingerprint"))
    keyed = docs.withColumns({k1: row_hash(docs), k2: row_hash(docs, 1)})
    prints = checkpointed(with_fingerprint(keyed, text, fp, shingle_words).select(
        F.col(id).alias("id"), F.col(fp).alias("fp"), F.col(k1).alias("k1"), F.col(k2).alias("k2")))
    groups = fingerprint_groups(prints.select("id", "fp"), radius)
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "k1", "k2")).alias("first")
    chosen = prints.join(groups.select("fp", "root"), "fp").groupBy("root").agg(first)
    kept = keyed.join(chosen.select(F.col("first.k1").alias(k1), F.col("first.k2").alias(k2)), [k1, k2])
    return kept.dropDuplicates([k1, k2]).select(*docs.columns)
