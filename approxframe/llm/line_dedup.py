"""Removing passages that repeat earlier text, found by winnowing.

A passage may begin and end anywhere in a line, so texts are wrapped anew: every word begins a line of
``line_words`` words. Of each ``window`` consecutive lines the one with the smallest hash is selected. Two
texts that share ``line_words + window - 1`` words then always share a selected line, though only about one
line in ``window / 2`` is stored. A line that occurs once rules out all passages that it was selected for. For
the others, these passages together are a stretch of text, and later copies of a stretch are cut whole. Where one line stands in
different stretches, each passage in the first copy of every stretch is looked up on its own, so that
a copy is found whichever of the earlier documents has it.

Shuffles carry hashes. A line or passage shared by a third of all documents is one row after
partial aggregation, and joins against it can be split by Spark.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from approxframe.llm.columns import checkpointed, free_name

LINE_WORDS, WINDOW = 26, 25
PASSAGE_WORDS = LINE_WORDS + WINDOW - 1
#: Texts are hashed together in shares of about this size, to spare work for each text.
SHARE_CHARS = 200_000
_BASE, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_LETTER_CODES = (np.arange(1, 257, dtype=np.uint64) * _MIX) ^ np.uint64(_BASE)
_LAST = np.iinfo(np.int64).max


@lru_cache(maxsize=4)
def _powers(inverse: bool, bits: int) -> np.ndarray:
    steps = np.full(1 << bits, pow(_BASE, -1, 1 << 64) if inverse else _BASE, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _stretch_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of ``values``, which depends on nothing outside the stretch."""
    bits = max(16, len(values).bit_length())
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(False, bits)[:len(values)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers(True, bits)[starts]
    hashes ^= hashes >> np.uint64(32)
    hashes *= _MIX
    return hashes ^ hashes >> np.uint64(29)


def words_of(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins, and a hash of each; words are runs without ASCII white space."""
    values = np.frombuffer(data, dtype=np.uint8)
    space = np.ones(len(values) + 2, dtype=bool)
    np.take(_IS_SPACE, values, out=space[1:-1])
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], _stretch_hashes(_LETTER_CODES[values], edges[::2], edges[1::2])


def _sliding(values: np.ndarray, size: int, choose) -> np.ndarray:
    """``choose`` (minimum or maximum) over every ``size`` consecutive values, by doubling."""
    span = 1
    while span < size:
        step = min(span, size - span)
        values = choose(values[:-step], values[step:])
        span += step
    return values


def _window_lines(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per word: the last line of its text, the hash of its line, and the smallest hash in the window it begins."""
    total = len(words)
    last = np.repeat(bounds[1:], np.diff(bounds)) - LINE_WORDS
    starts = np.flatnonzero(np.arange(total) <= last)
    hashes = np.full(total + 2 * WINDOW, _LAST)
    hashes[starts] = _stretch_hashes(words, starts, starts + LINE_WORDS).view(np.int64)
    return last, hashes, _sliding(hashes, WINDOW, np.minimum)[:total]


def selected_lines(words: np.ndarray, begins: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the selected lines of texts whose words stand one after the other in ``words``.

    ``begins`` has the first word of each text; without it all words are one text. No line runs over the
    end of a text, and what is selected in one does not depend on the others. A text with fewer
    lines than a window selects the smallest. Where equal hashes crowd, as in text that repeats a
    few words, one in each window stays.
    """
    total = len(words)
    bounds = np.append([0] if begins is None else begins, total)
    last, hashes, least = _window_lines(words, bounds)
    starts = np.flatnonzero(np.arange(total) <= last)
    whole = np.arange(total) + WINDOW - 1 <= last
    whole[bounds[:-1][np.diff(bounds) >= LINE_WORDS]] = True
    chosen = np.full(total + WINDOW - 1, -_LAST)
    chosen[WINDOW - 1:][whole] = least[whole]
    places = starts[_sliding(chosen, WINDOW, np.maximum)[starts] == hashes[starts]]
    found = hashes[places]
    if (found[1:] == found[:-1]).any():
        keep, kept, text = np.ones(len(places), dtype=bool), 0, last[places]
        for i in range(1, len(places) - 1):
            if (found[i] == found[kept] == found[i + 1] and text[kept] == text[i + 1]
                    and places[i + 1] - places[kept] <= WINDOW):
                keep[i] = False
            else:
                kept = i
        places, found = places[keep], found[keep]
    return places, found


def passages(words: np.ndarray, begins: np.ndarray | None = None,
             lines: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of all passages of ``PASSAGE_WORDS`` words, or of those whose selected line is in ``lines``."""
    bounds = np.append([0] if begins is None else begins, len(words))
    if lines is None:
        ends = np.repeat(bounds[1:], np.diff(bounds))
        places = np.flatnonzero(np.arange(len(words)) + PASSAGE_WORDS <= ends)
    else:
        last, _, least = _window_lines(words, bounds)
        places = np.flatnonzero((np.arange(len(words)) + WINDOW - 1 <= last) & np.isin(least, lines))
    return places, _stretch_hashes(words, places, places + PASSAGE_WORDS).view(np.int64)


def _encoded(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


def _shares(batch: pd.DataFrame):
    """Rows whose texts are hashed together, with the hashes of all their words and the first word of each text."""
    size = batch["text"].str.len().cumsum() // SHARE_CHARS
    for _, share in batch.groupby(size, sort=False):
        texts = [_encoded(t) for t in share["text"]]
        starts, words = words_of(b"\n".join(texts))
        yield share, words, np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts[:-1])]))


def stretches(words: np.ndarray, begins: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """All passages, in stretches that have one selected line: first and last passage, hash of the line, hash of the text."""
    bounds = np.append([0] if begins is None else begins, len(words))
    last, hashes, least = _window_lines(words, bounds)
    whole = np.arange(len(words)) + WINDOW - 1 <= last
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (least[1:] != least[:-1]) | (hashes[:len(words)][:-1] == least[:-1])
    firsts = np.flatnonzero(new)
    ends = np.flatnonzero(whole & np.append(new[1:] | ~whole[1:], True)[:len(words)])
    return firsts, ends, least[firsts], _stretch_hashes(words, firsts, ends + PASSAGE_WORDS).view(np.int64)


def _repeated_lines(docs: DataFrame) -> DataFrame:
    """Hashes of the selected lines that occur more than once."""
    def select(batches):
        for batch in batches:
            for _, words, begins in _shares(batch.dropna()):
                yield pd.DataFrame({"line": selected_lines(words, begins)[1]})

    return docs.mapInPandas(select, "line long").groupBy("line").count().where("count > 1").select("line")


def _stretch_table(docs: DataFrame, id_type: str) -> DataFrame:
    """The stretches of all documents: ``(id, line, hash, again)``, ``again`` for lines that the text had before."""
    def select(batches):
        for batch in batches:
            for share, words, begins in _shares(batch.dropna()):
                firsts, _, lines, hashes = stretches(words, begins)
                owner = np.searchsorted(begins, firsts, side="right") - 1
                found = pd.DataFrame({"id": share["id"].to_numpy()[owner], "line": lines, "hash": hashes, "owner": owner})
                found["again"] = found.duplicated(["owner", "line"])
                yield found.drop_duplicates(["owner", "hash", "again"]).drop(columns="owner")

    return docs.mapInPandas(select, f"id {id_type}, line long, hash long, again boolean")


def _passage_table(docs: DataFrame, id: str, text: str, wanted: DataFrame, id_type: str) -> DataFrame:
    """The passages that the ``wanted`` lines ``(first, line)`` were selected for: ``(id, passages)``, a row for each text.

    The join reads ``docs`` as the final one does, so that Spark can shuffle the texts once for both.
    """
    first, lines = free_name(docs, "first_id"), free_name(docs, "wanted_lines")
    wanted = wanted.groupBy(F.col("first").alias(first)).agg(F.collect_set("line").alias(lines))

    def select(batches):
        for batch in batches:
            for share, words, begins in _shares(batch.dropna()):
                places, hashes = passages(words, begins, np.unique(np.concatenate(share["lines"].to_list())))
                parts = np.split(hashes, np.searchsorted(places, begins[1:]))
                yield pd.DataFrame({"id": share["id"].to_numpy(), "passages": [np.unique(p) for p in parts]})

    return (docs.join(wanted, docs[id] == wanted[first])
            .select(F.col(first).alias("id"), docs[text].alias("text"), F.col(lines).alias("lines"))
            .mapInPandas(select, f"id {id_type}, passages array<long>"))


def repeated_passages(docs: DataFrame, id: str, text: str) -> DataFrame:
    """Hashes of each document's stretches and passages that a document with a smaller id has too: ``(id, hashes)``.

    A text that may only repeat itself has a row without hashes.
    """
    id_type = docs.schema[id].dataType.simpleString()
    small = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    # Tables of distinct hashes are stored: apart from the grouping, Spark can split the join of a very frequent one.
    found = checkpointed(_stretch_table(small, id_type).join(checkpointed(_repeated_lines(small)), "line"))
    distinct = checkpointed(found.groupBy("hash").agg(F.min("id").alias("first"), F.min("line").alias("line")))
    copies = found.join(distinct.select("hash", "first"), "hash").where("id > first").select("id", "hash")

    varied = checkpointed(distinct.groupBy("line").count().where("count > 1").select("line"))
    table = checkpointed(_passage_table(docs, id, text, distinct.join(varied, "line"), id_type))
    every = table.select("id", F.explode("passages").alias("hash"))
    firsts = checkpointed(every.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                          .where("first < last").drop("last"))
    parts = every.join(firsts, "hash").where("id > first").select("id", "hash")
    alone = found.where("again").select("id", F.lit(None).cast("long").alias("hash"))
    return copies.union(parts).union(alone).groupBy("id").agg(F.collect_list("hash").alias("hashes"))


def cut_passages(text: str, earlier: np.ndarray) -> tuple[str, list[int], int]:
    """The text without its repeated passages, their character spans as a flat list, and the words removed.

    ``earlier`` has the hashes of stretches and passages to cut wherever they stand; other passages are cut from
    their second place on.
    """
    data = _encoded(text)
    begins, words = words_of(data)
    places, hashes = passages(words)
    cut = np.isin(hashes, earlier) | pd.Series(hashes).duplicated().to_numpy()
    firsts, ends, _, whole = stretches(words)
    cut |= np.repeat(np.isin(whole, earlier), ends - firsts + 1)
    places = places[cut]
    breaks = np.flatnonzero(np.diff(places) > PASSAGE_WORDS)
    begins = [*begins.tolist(), len(data)]
    kept, spans, at, chars, removed = [], [], 0, 0, 0
    if len(places):
        for start, end in zip(places[np.r_[0, breaks + 1]].tolist(), (places[np.r_[breaks, -1]] + PASSAGE_WORDS).tolist()):
            before, inside = data[at:begins[start]], data[begins[start]:begins[end]]
            kept.append(before)
            first = chars + len(before.decode("utf-8", "surrogatepass"))
            chars = first + len(inside.decode("utf-8", "surrogatepass"))
            spans += [first, chars]
            at, removed = begins[end], removed + end - start
    return b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass"), spans, removed


def drop_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text",
                           report: str | None = None) -> DataFrame:
    """Cut every passage of at least 50 words that an earlier document or an earlier part of the text has.

    Documents are in order of their ids. All rows stay, with all columns; a text that only repeats
    earlier ones becomes empty. ``report`` names an added struct with the removed ``spans`` (starts and
    ends in characters, the white space after a passage included) and the number of ``words``. Rows without
    id or text are left alone and are nobody's source. Rows that share an id count as
    one document: only repeats within each are cut.
    """
    named = docs.where(F.col(id).isNotNull())
    matches = repeated_passages(named, id, text)

    @F.pandas_udf("text string, spans array<int>, words int")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = [(t, [], 0) if m is None or t is None else cut_passages(t, m) for t, m in zip(texts, found)]
        return pd.DataFrame(rows, columns=["text", "spans", "words"])

    key, result = free_name(docs, "match_id"), free_name(docs, "cut_text")
    matches = matches.withColumnsRenamed({"id": key, "hashes": f"{key}_matches"})
    done = (named.join(matches, F.col(id) == F.col(key), "left")
            .withColumn(result, cut.asNondeterministic()(F.col(text), F.col(f"{key}_matches"))))
    nothing = F.struct(F.col(text).alias("text"), F.array().cast("array<int>").alias("spans"), F.lit(0).alias("words"))
    every = done.drop(key, f"{key}_matches").union(docs.where(F.col(id).isNull()).withColumn(result, nothing))
    every = every.withColumn(text, F.col(f"{result}.text"))
    if report:
        every = every.withColumn(report, F.struct(f"{result}.spans", f"{result}.words"))
    return every.drop(result)
