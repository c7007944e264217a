"""Phrases and filters against plain counting, on texts made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from approxframe.llm import gram_filter
from approxframe.llm.collocations import collocations, count_phrases


@pytest.mark.parametrize("size", [2, 3, 4])
@pytest.mark.parametrize("id_bits, shard_bits", [(3, 0), (9, 4), (17, 6), (32, 12)])
def test_filters_give_back_every_entry(size, id_bits, shard_bits):
    packing = gram_filter.Packing(size, id_bits, min(shard_bits, id_bits))
    rng = np.random.default_rng(size)
    grams = rng.integers(1, min(1 << id_bits, 40), (5000, size)).astype(np.uint64)
    grams[0] = (1 << id_bits) - 1
    expected = Counter(map(tuple, grams.tolist()))
    ids = np.arange(int(grams.max()) + 1, dtype=np.uint64) if id_bits < 32 else None
    if ids is not None:
        codes = np.concatenate([grams.astype(np.int32), np.zeros((len(grams), 1), dtype=np.int32)], axis=1).ravel()
        filters = [(s, f) for _, s, f in count_phrases(codes, ids, [packing])]
    else:
        high, low, counts = gram_filter.summed(*packing.permuted(list(grams.T)))
        shards = packing.shards(high)
        filters = [(int(s), gram_filter.write_filter(packing, *[x[shards == s] for x in (high, low, counts)])) for s in np.unique(shards)]
    entries = [np.concatenate(p) for p in zip(*[gram_filter.read_filter(packing, s, f) for s, f in filters * 2])]
    high, low, counts = gram_filter.summed(*entries)
    found = dict(zip(map(tuple, packing.restored(high, low).tolist()), counts.tolist()))
    assert found == {g: 2 * n for g, n in expected.items()}


def plain_collocations(rows, least, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = [w for w in re.split("[ \t]", piece) if w]
            totals[lang] += len(words)
            for n in range(1, 5):
                for i in range(len(words) - n + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:i + n])] += 1
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inner = {}
        for p, a in often.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inner[p[i:i + n]] = max(a, inner.get(p[i:i + n], 0))
        kept = []
        for p, a in often.items():
            score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if 100 * inner.get(p, 0) < 80 * a:
                kept.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(kept)[:top])]
    return sorted(out)


def test_collocations_equal_plain_counting(spark):
    rng = random.Random(2)
    words = ["The", "of", "é", "new", "york", "times", "a", "b", "c", "new york times", "New\tYork", "in the\x1fend", "x y", "日本"]
    marks = [" ", " ", " ", " ", "  ", ", ", ".", "\n", "! ", " "]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randint(0, 60))))
            for _ in range(400)] + [("en", None), ("en", ""), ("fr", "one two " * 20_000), ("fr", "w" * 500_000), ("es", "uno dos")]
    df = spark.createDataFrame([(*r, 1, "c") for r in rows], "lang string, text string, id int, chunk string")
    for least, top in ((5, 2000), (30, 7)):
        found = sorted(tuple(r) for r in collocations(df.repartition(5), least=least, top=top).collect())
        assert found == plain_collocations(rows, least, top)


def test_no_texts_have_no_phrases(spark):
    df = spark.createDataFrame([(None, None), ("en", " . ")], "lang string, text string")
    assert collocations(df).count() == 0 and collocations(df.limit(0)).count() == 0
