"""Benchmark passages in training text, found with suffix arrays over the training data.

Every task sorts the word suffixes of its share of the documents into a suffix array and binary-searches
the first words of every benchmark suffix in it. All suffixes that begin alike stand together there, so one search gives
every verbatim occurrence with its place. Occurrences that follow each other in a document as in an item are
one longer match. Documents are whole within a task: nothing is shuffled.
A benchmark of any size is worked through in blocks of bounded size, one at a time.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from approxframe.llm.columns import checkpointed, free_name, use_small_batches

#: A-Z to a-z, and every ASCII character but letters and digits to a space.
_TO_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).translate(
    bytes(b + 32 if 65 <= b <= 90 else b for b in range(256)))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters and digits and of any character beyond ASCII."""
    return text.encode("utf-8", "surrogatepass").translate(_TO_WORDS).split() if isinstance(text, str) else []


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """The positions of ``words``, sorted by at least ``depth`` words from there on."""
    rank, known = words.astype(np.int64), 1
    while known < depth:
        ahead = np.zeros_like(rank)
        ahead[:-known] = rank[known:]
        rank = np.unique(rank * (int(ahead.max(initial=0)) + 1) + ahead, return_inverse=True)[1].ravel() + 1
        known *= 2
    return np.argsort(rank, kind="stable")


def _boundary(text: np.ndarray, order: np.ndarray, windows: np.ndarray, after: bool) -> np.ndarray:
    """Binary search of all windows at once: how many suffixes sort before each window (or its last match)."""
    low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(order))
    steps = np.arange(windows.shape[1])
    while (low < high).any():
        middle = (low + high) // 2
        there = text[order[np.minimum(middle, len(order) - 1)][:, None] + steps]
        differs = there != windows
        first = differs.argmax(axis=1)[:, None]
        less = np.take_along_axis(there, first, 1) < np.take_along_axis(windows, first, 1)
        before = less[:, 0] | (after & ~differs.any(axis=1))
        open_ = low < high
        low = np.where(open_ & before, middle + 1, low)
        high = np.where(open_ & ~before, middle, high)
    return low


#: A verbatim match: its words, first word in the text, item, and first word in the item.
Match = tuple[int, int, str, int]


class BenchmarkBlock:
    """The distinct windows of some benchmark items, each with the places where items hold it."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.number: dict[bytes, int] = {}
        found: dict[int, dict[tuple, list[tuple[int, int]]]] = {}
        self.names = [item for item, _ in items]
        for owner, (_, text) in enumerate(items):
            ids = [self.number.setdefault(w, len(self.number) + 1) for w in words_of(text)]
            size = min(window, len(ids))
            for i in range(len(ids) - size + 1 if ids else 0):
                found.setdefault(size, {}).setdefault(tuple(ids[i:i + size]), []).append((owner, i))
        self.windows = {size: np.array(list(w)) for size, w in found.items()}
        self.places = {size: np.array([p for places in w.values() for p in places]) for size, w in found.items()}
        self.bounds = {size: np.cumsum([0, *map(len, w.values())]) for size, w in found.items()}
        self.shortest = min(self.windows, default=0)

    def _matches(self, size: int, doc: np.ndarray, at: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, ...]:
        """Occurrences of windows, joined along their items: text, item, first word in the text and item, and length."""
        count = np.diff(self.bounds[size])[which]
        rows = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(self.bounds[size][which], count)
        (owner, place), doc, at = self.places[size][rows].T, np.repeat(doc, count), np.repeat(at, count)
        order = np.lexsort((at, at - place, owner, doc))
        doc, owner, at, place = doc[order], owner[order], at[order], place[order]
        same = (np.diff(doc) == 0) & (np.diff(owner) == 0) & (np.diff(at) == 1) & (np.diff(place) == 1)
        starts = np.flatnonzero(np.r_[True, ~same])
        return doc[starts], owner[starts], at[starts], place[starts], np.diff(np.r_[starts, len(doc)]) + size - 1

    def search(self, texts: list[list[bytes]]) -> list[tuple[list[int], set[str], Match | None]]:
        """For every text: the hit stretches as a flat list of starts and ends, the items found and the longest match.

        Of equally long matches the first in the text counts, then the one with the smallest item.
        """
        get = self.number.get
        ids = np.array([x for words in texts for x in (*(get(w, 0) for w in words), 0)], dtype=np.int64)
        begins = np.cumsum([0, *(len(words) + 1 for words in texts)])
        results: list[list] = [[[], set(), None] for _ in texts]
        if not self.windows or not len(ids):
            return results
        # Only stretches of known words as long as the shortest window can match.
        breaks = np.flatnonzero(ids == 0)
        lengths = np.diff(breaks, prepend=-1) - 1
        keep = np.repeat(lengths >= self.shortest, lengths + 1)
        places, text = np.flatnonzero(keep), ids[keep]
        if not len(text):
            return results
        order = suffix_array(text, max(self.windows))
        text = np.concatenate([text, np.zeros(max(self.windows), np.int64)])
        hits = []
        for size, windows in self.windows.items():
            low = _boundary(text, order, windows, after=False)
            count = _boundary(text, order, windows, after=True) - low
            which = np.repeat(np.arange(len(windows)), count)
            rows = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + low[which]
            at = places[order[rows]]
            doc = np.searchsorted(begins, at, side="right") - 1
            if len(at):
                for d, owner, start, place, length in zip(*[x.tolist() for x in self._matches(size, doc, at - begins[doc], which)]):
                    match, best = (length, start, self.names[owner], place), results[d][2]
                    results[d][1].add(match[2])
                    if best is None or (-match[0], *match[1:]) < (-best[0], *best[1:]):
                        results[d][2] = match
            hits.append(np.column_stack([doc, at - begins[doc], at - begins[doc] + size]))
        for d, start, end in sorted(np.concatenate(hits).tolist()):
            stretches = results[d][0]
            if stretches and start <= stretches[-1]:
                stretches[-1] = max(stretches[-1], end)
            else:
                stretches += [start, end]
        return results


def _shards(texts: pd.Series, shard_words: int):
    """The tokenised texts in shares of about ``shard_words`` words."""
    share, size = [], 0
    for text in texts:
        share.append(words_of(text))
        size += len(share[-1])
        if size >= shard_words:
            yield share
            share, size = [], 0
    yield share


_FOUND = "n_words long, hits array<int>, items array<string>, longest int, start int, item string, item_start int"


def _search_column(block: BenchmarkBlock, shard_words: int):
    @F.pandas_udf(_FOUND)
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = [(len(words), hits, sorted(items), *(match or (0, -1, None, -1))) for shard in _shards(texts, shard_words)
                for words, (hits, items, match) in zip(shard, block.search(shard))]
        return pd.DataFrame(rows, columns=[f.split()[0] for f in _FOUND.split(", ")])

    return search.asNondeterministic()


def _merged(stretches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(stretches):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


_SUMMARY = ("n_words long, n_hit long, n_items long, items_sha256 string, longest_words int, longest_start int, "
            "longest_item string, longest_item_start int")


def _summary_column():
    """A column function that joins what the blocks of the benchmark found in each text."""
    @F.pandas_udf(_SUMMARY)
    def summarise(found: pd.Series) -> pd.DataFrame:
        rows = []
        for blocks in found:
            stretches = _merged([(int(b["hits"][i]), int(b["hits"][i + 1]))
                                 for b in blocks for i in range(0, len(b["hits"]), 2)])
            items = sorted({item for b in blocks for item in b["items"]})
            match = min(((-b["longest"], b["start"], b["item"], b["item_start"]) for b in blocks if b["longest"]), default=(0, -1, None, -1))
            rows.append((blocks[0]["n_words"], sum(e - s for s, e in stretches), len(items),
                         hashlib.sha256(",".join(items).encode()).hexdigest(), -match[0], *match[1:]))
        return pd.DataFrame(rows, columns=[f.split()[0] for f in _SUMMARY.split(", ")])

    return summarise.asNondeterministic()


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, column: str, text: str = "text", item: str = "item_id",
                        item_text: str = "text", window: int = 10, block_chars: int = 20_000_000,
                        shard_words: int = 250_000) -> DataFrame:
    """Add a struct ``column`` that says how much of each whole text stands in the benchmark.

    A window is ``window`` consecutive words of an item, or the whole of a shorter item. A word inside
    any occurrence of a window is a hit. The struct has ``n_words``, ``n_hit``, ``n_items`` (items with a
    window in the text), ``items_sha256`` (of their ids, sorted as strings and joined with commas), and the
    longest verbatim match of at least a window with one item: ``longest_words``, and its first word in the text and
    in ``longest_item``. Null and empty texts have no words; items without words or id match nothing.

    The driver and the tasks hold one block of about ``block_chars`` benchmark characters at a time. What the blocks after the
    first one find is stored, by a digest of the text, before the next is read.
    """
    use_small_batches()
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text")).dropna()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // block_chars) or 1

    def search(number: int) -> Column:
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == number).collect()
        return _search_column(BenchmarkBlock([(r.item, r.text) for r in rows], window), shard_words)(F.col(text))

    digest, key, more = (free_name(docs, name) for name in ("text_digest", "found_digest", "found_more"))
    stored = [checkpointed(docs.select(F.md5(text).alias(key), search(number).alias(more)).where(F.size(f"{more}.hits") > 0)
                           .dropDuplicates([key])) for number in range(1, blocks)]
    if not stored:
        return docs.withColumn(column, _summary_column()(F.array(search(0))))
    others = reduce(DataFrame.union, stored).groupBy(key).agg(F.collect_list(more).alias(more))
    joined = docs.withColumn(digest, F.md5(text)).join(others, F.col(digest) == F.col(key), "left")
    every = F.concat(F.array(search(0)), F.coalesce(more, F.array().cast(f"array<struct<{_FOUND.replace(' ', ':').replace(',:', ',')}>>")))
    return joined.withColumn(column, _summary_column()(every)).drop(digest, key, more)


def contamination_report(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
                         **options) -> DataFrame:
    """One row per document with its benchmark hits; ``contaminated`` where there is any."""
    small = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    found = with_benchmark_hits(small, benchmark, "found", **options)
    return found.select(F.col("id").alias(id), "found.*").withColumn("contaminated", F.col("n_hit") > 0)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """Keep the documents without any benchmark window, with their columns as they are."""
    found = free_name(docs, "found")
    return with_benchmark_hits(docs, benchmark, found, text, **options).where(f"{found}.n_hit = 0").drop(found)
