"""Interleaving sources so that every stretch of the mixture keeps to target weights.

Each source is cut into blocks of documents. In an ideal mixture all sources would flow at once, each as fast as its weight
among those not yet empty. A block gets as release time the slot in which it would begin to flow, and as deadline the
slot in which it would end, as in proportionate-fair scheduling; each slot then goes to the released block with the
earliest deadline. Every deadline is met, so at any slot every source has had its share to within less than one block.

A block is a fixed share of the table, so the schedule has the same length for any number of documents. Sources
smaller than one block are never a block away from their share; they are scheduled together as one, and their
number has no limit.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from approxframe.llm.columns import checkpointed, free_name, row_hash

#: All sources that are smaller than a block.
SMALL = "small"


def ideal_times(blocks: dict[str, int], weights: dict[str, float]) -> dict[str, np.ndarray]:
    """When each block of a source would begin to flow and, one place on, when it would end, counted in slots.

    A source flows at its weight divided by the weights of all sources not yet empty. In a clock that ticks by these weights
    a source's blocks are evenly spaced, whatever the others do; the ticks are then turned into slots. A weight of 0 counts as
    very small, so such a source comes last.
    """
    least = 1e-9 * max(weights.values(), default=1.0)
    weights = {s: max(w, least) for s, w in weights.items()}
    sources = [s for s, n in blocks.items() if n]
    weight = np.array([weights[s] for s in sources], dtype=float)
    ends = np.array([blocks[s] for s in sources]) / weight
    order = np.argsort(ends)
    weight, ends, sizes = weight[order], ends[order], np.array([blocks[s] for s in sources])[order]
    # Up to each source's end: the blocks of sources that are empty by then, and the weight of the others.
    emptied, flowing = np.r_[0, np.cumsum(sizes)], np.r_[np.cumsum(weight[::-1])[::-1], 0.0]
    times = {}
    for source in sources:
        ticks = np.arange(blocks[source] + 1) / weights[source]
        phase = np.searchsorted(ends, ticks)
        times[source] = np.round(emptied[phase] + flowing[phase] * ticks, 6)
    return times


def fair_slots(blocks: dict[str, int], weights: dict[str, float]) -> dict[str, np.ndarray]:
    """The slot of every block of every source, earliest deadline first among released blocks."""
    times = ideal_times(blocks, weights)
    slots = {s: np.zeros(n, dtype=np.int64) for s, n in blocks.items()}
    names = sorted(times)
    release = np.concatenate([np.floor(times[s][:-1]) for s in names]) if names else np.zeros(0)
    deadline = np.concatenate([np.ceil(times[s][1:]) for s in names]) if names else release
    source = np.repeat(np.arange(len(names)), [blocks[s] for s in names])
    number = np.concatenate([np.arange(blocks[s]) for s in names]) if names else release
    ready: list[tuple[float, int, int]] = []
    waiting, after = np.argsort(release, kind="stable"), 0
    release, waiting = release.tolist(), waiting.tolist()
    for slot in range(len(waiting)):
        while after < len(waiting) and release[waiting[after]] <= slot:
            block = waiting[after]
            heapq.heappush(ready, (deadline[block], int(source[block]), int(number[block])))
            after += 1
        _, owner, block = heapq.heappop(ready)
        slots[names[owner]][block] = slot
    return slots


def with_group_order(docs: DataFrame, group: str, column: str, total: int, shard_rows: int = 10_000) -> DataFrame:
    """Number the documents of each group from 0 in an order fixed by a hash of the row.

    A large group is numbered in many shards at once: shards are counted first, and each begins where
    the shards before it end.
    """
    shard, order, key, part, offset = (free_name(docs, n) for n in ("shard", "row_order", "shard_group", "shard_number", "offset"))
    shards = -(-total // shard_rows) or 1
    keyed = docs.withColumn(order, row_hash(docs)).withColumn(shard, F.pmod(order, F.lit(shards)).cast("int"))
    counts = keyed.groupBy(F.col(group).alias(key), F.col(shard).alias(part)).agg(F.count("*").alias("n"))
    before = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, part, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(offset))
    within = F.row_number().over(Window.partitionBy(group, shard).orderBy(order)) - 1
    joined = keyed.withColumn(column, within).join(offsets, (F.col(group) == F.col(key)) & (F.col(shard) == F.col(part)))
    return joined.withColumn(column, F.col(column) + F.col(offset)).drop(key, part, offset, shard, order)


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, source: str = "source",
                block_rows: int = 16, smoothing: float = 0.5, most_blocks: int = 50_000) -> DataFrame:
    """Add each document's ``mix_block`` (within its source), ``mix_slot`` and ``mix_position``.

    Sorted by ``mix_position``, the documents are the mixture. All documents stay. Target ``weights`` go by
    source; without them a source of n documents weighs ``n ** smoothing``, which raises small sources.
    A null source is a source of its own, and one without a weight counts as the lightest. Blocks have ``block_rows``
    documents, or as many more as it takes to have ``most_blocks`` full ones. Only sources of a whole block, so no more
    than that, reach the driver. When a source runs out, the others go on with their weights in proportion.
    """
    counts = docs.groupBy(F.col(source).cast("string").alias("source")).agg(F.count("*").alias("n"))
    if weights:
        lightest = float(min(weights.values()))
        given = F.lit(lightest)
        for name, weight in weights.items():
            is_it = F.col("source").isNull() if name is None else F.col("source") == F.lit(name)
            given = F.when(is_it, F.lit(float(weight))).otherwise(given)
    else:
        given = F.pow(F.col("n").cast("double"), F.lit(smoothing))
    counts = checkpointed(counts.withColumn("weight", given))
    total = counts.agg(F.sum("n")).first()[0] or 0
    size = max(block_rows, -(-total // most_blocks))
    large = counts.where(F.col("n") >= size).withColumn("name", F.coalesce(F.concat(F.lit("="), "source"), F.lit("null")))
    rest = counts.where(F.col("n") < size).agg(F.sum("n").alias("n"), F.sum("weight").alias("weight")).first()
    sources = {r["name"]: (r.n, r.weight) for r in large.collect()} | ({SMALL: (rest.n, rest.weight)} if rest.n else {})
    slots = fair_slots({s: -(-n // size) for s, (n, _) in sources.items()}, {s: w for s, (_, w) in sources.items()})

    @F.pandas_udf("long")
    def slot(names: pd.Series, blocks: pd.Series) -> pd.Series:
        out = np.empty(len(blocks), dtype=np.int64)
        for name, rows in blocks.groupby(names, sort=False).indices.items():
            out[rows] = slots[name][blocks.to_numpy()[rows]]
        return pd.Series(out)

    number, group, known, name = (free_name(docs, n) for n in ("number_in_source", "mix_group", "known_source", "source_name"))
    names = F.broadcast(large.select(F.col("source").alias(known), F.col("name").alias(name)))
    grouped = (docs.join(names, F.col(source).cast("string").eqNullSafe(F.col(known)), "left")
               .withColumn(group, F.coalesce(name, F.lit(SMALL))).drop(known, name))
    numbered = with_group_order(grouped, group, number, total)
    return (numbered.withColumn("mix_block", F.floor(F.col(number) / size))
            .withColumn("mix_slot", slot(F.col(group), F.col("mix_block")))
            .withColumn("mix_position", F.col("mix_slot") * size + F.col(number) % size).drop(number, group))


def mixture(docs: DataFrame, **options) -> DataFrame:
    """The documents themselves in mixture order: each output file holds one stretch of the mixture."""
    return mix_sources(docs, **options).repartitionByRange("mix_position").sortWithinPartitions("mix_position")
