"""Phrases of two to four words that occur together more often than their parts suggest.

Texts are written as word numbers once, in chunks with a dictionary each. Words that are frequent over all chunks get a short
id, which travels back to the chunks that have the word; no task holds more than its own chunk's words. Every
chunk counts its phrases in quotient filters (see ``gram_filter``), one per shard, and each shard's filters are merged in
one task. The number of shards follows the number of words, and a frequent phrase is one entry per chunk,
so no shard outgrows a task. A phrase with a rare word is rare itself and never counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from approxframe.llm.columns import checkpointed, use_small_batches
from approxframe.llm.gram_filter import Packing, read_filter, summed, write_filter
from approxframe.operators.top import top_rows

_CHUNK = pa.schema([("chunk", pa.string()), ("lang", pa.string()), ("codes", pa.binary()),
                    ("words", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))])
#: Capitals become small letters, tabs spaces, and every mark or line break that ends a piece a full stop.
_CLEAN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz .........")
#: Words per chunk, and entries that a shard may have before shards are halved.
CHUNK_WORDS, SHARD_ENTRIES = 2_000_000, 2_000_000


class _Numbers(dict):
    """Numbers words from 0 as they come; 0 is the full stop, which no word can be."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _packed_codes(codes: np.ndarray) -> bytes:
    """Word numbers, compressed. Their first, second and further bytes stand together, since the further ones are mostly zero."""
    return pa.compress(codes.view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked_codes(data: pa.Buffer) -> np.ndarray:
    planes = np.frombuffer(pa.input_stream(data, compression="zstd").read(), dtype=np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view(np.int32).ravel()


def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write ``(lang, text)`` rows as chunks of word numbers, with each chunk's words and their counts by language."""
    task, held, size, number = TaskContext.get().partitionId(), {}, 0, 0

    def chunk() -> pa.RecordBatch:
        rows = []
        for lang, (numbers, texts) in held.items():
            codes = np.concatenate(texts)
            counts = np.bincount(codes, minlength=len(numbers))
            rows.append({"chunk": f"{task}-{number}", "lang": lang, "codes": _packed_codes(codes), "counts": counts[1:].tolist(),
                         "words": [w.decode("utf-8", "replace") for w in numbers][1:]})
        return pa.RecordBatch.from_pylist(rows, _CHUNK)

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if not text:
                continue
            words = text.encode("utf-8", "replace").translate(_CLEAN).replace(b".", b" . ").split()
            if lang not in held:
                held[lang] = (_Numbers({b".": 0}), [])
            numbers, texts = held[lang]
            texts.append(np.fromiter(map(numbers.__getitem__, words), dtype=np.int32, count=len(words)))
            texts.append(np.zeros(1, dtype=np.int32))
            size += len(words) + 1
            if size >= CHUNK_WORDS:
                yield chunk()
                held, size, number = {}, 0, number + 1
    if held:
        yield chunk()


def count_phrases(codes: np.ndarray, ids: np.ndarray, packings: list[Packing]) -> Iterator[tuple[int, int, bytes]]:
    """The filters of one chunk as (phrase size, shard, filter). ``ids`` gives each word number's id, 0 for none."""
    words = ids[codes]
    for packing in packings:
        last = len(words) - packing.size + 1
        places = [words[i:i + max(last, 0)] for i in range(packing.size)]
        inside = np.logical_and.reduce([p != 0 for p in places])
        high, low, counts = summed(*packing.permuted([p[inside] for p in places]))
        shards = packing.shards(high)
        starts = np.flatnonzero(np.r_[True, shards[1:] != shards[:-1]]) if len(shards) else []
        for begin, end in zip(starts, [*starts[1:], len(shards)]):
            yield packing.size, int(shards[begin]), write_filter(packing, high[begin:end], low[begin:end], counts[begin:end])


def phrase_counts(chunks: DataFrame, vocabulary: DataFrame, total: int, least: int) -> DataFrame:
    """``(gram, a)``: the word ids and the number of occurrences of every phrase that occurs ``least`` times or more."""
    top = vocabulary.agg(F.max("id")).first()[0] or 1
    id_bits = int(top).bit_length()
    if id_bits > 32:
        raise ValueError("word ids take more than 32 bits: raise the least number of occurrences")
    shard_bits = min(id_bits, max(0, (total // SHARD_ENTRIES).bit_length()))
    packings = {size: Packing(size, id_bits, shard_bits) for size in (2, 3, 4)}
    places = (chunks.select("chunk", "lang", F.posexplode("words").alias("place", "word"))
              .join(vocabulary.select("lang", "word", "id"), ["lang", "word"])
              .groupBy("chunk", "lang").agg(F.collect_list(F.shiftleft(F.col("place") + F.lit(1).cast("bigint"), 32) + F.col("id")).alias("ids")))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, pairs in zip(*batch.columns):
                pairs = pairs.values.to_numpy()
                codes = _unpacked_codes(codes.as_buffer())
                ids = np.zeros(int(codes.max(initial=0)) + 1, dtype=np.uint64)
                ids[pairs >> 32] = (pairs & 0xFFFFFFFF).astype(np.uint64)
                columns = list(zip(*count_phrases(codes, ids, list(packings.values()))))
                if columns:
                    yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int64()),
                                                      pa.array(columns[2], pa.binary())], names=["size", "shard", "filter"])

    def merge(key: tuple, filters: pd.DataFrame) -> pd.DataFrame:
        packing = packings[int(key[0])]
        parts = zip(*[read_filter(packing, int(key[1]), f) for f in filters["filter"]])
        high, low, counts = summed(*[np.concatenate(p) for p in parts])
        often = counts >= least
        grams = packing.restored(high[often], low[often]).astype(np.int64)
        return pd.DataFrame({"gram": list(grams), "a": counts[often]})

    coded = chunks.select("chunk", "lang", "codes").join(places, ["chunk", "lang"]).select("codes", "ids")
    filters = coded.mapInArrow(build, "size int, shard bigint, filter binary")
    return filters.groupBy("size", "shard").applyInPandas(merge, "gram array<bigint>, a bigint")


def frequent_words(chunks: DataFrame, least: int) -> DataFrame:
    """``(lang, word, a, id)`` for every word that occurs ``least`` times or more in its language."""
    words = (chunks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w"))
             .groupBy("lang", "w.words").agg(F.sum("w.counts").alias("a")).where(F.col("a") >= least)
             .select("lang", F.col("words").alias("word"), "a"))
    words = checkpointed(words)
    shards = words.count() // 500_000 + 1
    shard = F.pmod(F.xxhash64("lang", "word"), F.lit(shards))
    place = F.row_number().over(Window.partitionBy("shard").orderBy("lang", "word"))
    return checkpointed(words.withColumn("shard", shard).withColumn("id", place * shards + F.col("shard")).drop("shard"))


def _scored(grams: DataFrame) -> DataFrame:
    """Every phrase with its lowest-scoring cut: ``(gram, a, l, r, score)``."""
    size = F.size("gram")
    cuts = grams.where(size > 1).select("gram", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.withColumns({"first": F.slice("gram", F.lit(1), F.col("cut")),
                             "rest": F.slice("gram", F.col("cut") + 1, F.size("gram") - F.col("cut"))})
    parted = (cuts.join(grams.select(F.col("gram").alias("first"), F.col("a").alias("l")), "first")
              .join(grams.select(F.col("gram").alias("rest"), F.col("a").alias("r")), "rest"))
    score = F.expr("(cast(2000000 as decimal(20,0)) * a) div (cast(l as decimal(20,0)) + r)")
    least = F.min(F.struct(score.alias("score"), "cut", "l", "r"))
    return parted.groupBy("gram", "a").agg(least.alias("c")).select("gram", "a", "c.l", "c.r", "c.score")


def _inside_longer(grams: DataFrame) -> DataFrame:
    """For every phrase inside longer ones, the most occurrences of such a longer one: ``(gram, longer)``."""
    inner = F.expr("flatten(transform(sequence(2, size(gram) - 1), n -> transform(sequence(1, size(gram) - n + 1), i -> slice(gram, i, n))))")
    return (grams.where(F.size("gram") > 2).select(F.explode(inner).alias("gram"), F.col("a").alias("longer"))
            .groupBy("gram").agg(F.max("longer").alias("longer")))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    Texts are cut at ``.,;:!?`` and line breaks, A-Z in lower case, words at spaces and tabs. ``a`` counts a phrase's
    occurrences, ``l`` and ``r`` those of its first and second part at its weakest cut, ``n`` all words of the language;
    ``score`` is ``2000000 * a / (l + r)``, rounded down. Phrases under ``least`` occurrences don't count, and phrases that mostly
    occur in one longer phrase (80% or more) are left out. Equal scores go by ``a``, then by the phrase. A null language is
    ``und``; null and empty texts have no words, and other columns are not read. An empty table gives no rows.
    """
    use_small_batches()
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")), F.col(text))
    schema = "chunk string, lang string, codes binary, words array<string>, counts array<bigint>"
    chunks = checkpointed(texts.mapInArrow(encode_texts, schema))
    words_in = F.aggregate("counts", F.lit(0).cast("bigint"), lambda total, n: total + n)
    totals = chunks.groupBy("lang").agg(F.sum(words_in).alias("n"))
    vocabulary = frequent_words(chunks, least)
    total = totals.agg(F.sum("n")).first()[0] or 0
    longer = phrase_counts(chunks, vocabulary, int(total), least)
    grams = checkpointed(longer.unionByName(vocabulary.select(F.array("id").alias("gram"), "a")))
    kept = (_scored(grams).join(_inside_longer(grams), "gram", "left")
            .where(F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * 80)))
    spelled = (kept.select("gram", "a", "l", "r", "score", F.posexplode("gram").alias("place", "id"))
               .join(vocabulary.select("id", "lang", "word"), "id").groupBy("gram", "a", "l", "r", "score")
               .agg(F.min("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words")))
    phrases = spelled.select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "l", "r", "score")
    ranked = top_rows(phrases, top, ["lang"], [F.desc("score"), F.desc("a"), F.col("phrase")], spread="phrase", rank="rank")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
