"""The whole contamination report against a plain search, on made-up texts."""

import hashlib
import random

import pytest

from approxframe.llm.decontamination import contamination_report, words_of


def plain_report(text, items, window):
    words, hit, found, best = words_of(text), set(), set(), (0, -1, None, -1)
    for name, item in items:
        theirs = words_of(item)
        size = min(window, len(theirs))
        for i in range(len(words)):
            for j in range(len(theirs)):
                length = 0
                while i + length < len(words) and j + length < len(theirs) and words[i + length] == theirs[j + length]:
                    length += 1
                if size and length >= size:
                    hit.update(range(i, i + length))
                    found.add(name)
                    best = min(best, (-length, i, name, j))
    return (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), -best[0], *best[1:])


@pytest.mark.parametrize("block_chars", [20_000_000, 400])
def test_reports_equal_a_plain_search(spark, block_chars):
    rng = random.Random(3)
    parts = [" ".join(rng.choice("abcdefg") for _ in range(rng.randint(2, 9))) for _ in range(12)]
    items = [(f"q{i}", " ".join(rng.choice(parts) for _ in range(rng.randint(0, 5)))) for i in range(25)]
    texts = [None, "", *[". ".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(60)]]
    texts += [f"{items[3][1]} {items[4][1]}", texts[5]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: tuple(r)[1:-1] for r in contamination_report(docs, benchmark, window=6, block_chars=block_chars).collect()}
    assert found == {i: plain_report(t, items, 6) for i, t in enumerate(texts)}


def test_neighbouring_items_are_two_matches(spark):
    a, b = " ".join(f"a{i}" for i in range(10)), " ".join(f"b{i}" for i in range(10))
    docs = spark.createDataFrame([(1, f"x {a} {b} y")], "doc_id long, text string")
    row, = contamination_report(docs, spark.createDataFrame([("A", a), ("B", b)], "item_id string, text string")).collect()
    assert (row.n_hit, row.longest_words, row.longest_item, row.longest_start) == (20, 10, "A", 1)
