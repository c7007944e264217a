"""Operators on small tables made up for the tests: known answers, brute-force comparisons and odd rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from approxframe.llm import (
    decontamination, language_id, line_dedup, mixing, pii, quality, revisits, secret_scan, simhash, toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, fingerprint string, id int, hash int"


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null ids and texts, empty, blank, repeated and very long texts, and columns with names that operators use."""
    texts = [(0, prose(0, 80)), (1, None), (2, ""), (3, " \n"), (4, prose(4, 60_000)), (5, prose(0, 80)), (5, prose(0, 80)),
             (None, prose(0, 80)), (None, None), (6, "the the the " * 300), (7, "x"), (8, "é" * 5000)]
    return spark.createDataFrame([(i, t, None if i == 3 else "en", None if i == 2 else "a", 1, 0.5, "f", 1, 2)
                                  for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(0, 1), (4, 0), (6, None), (None, 1), (0, 1)], "doc_id long, toxic int")


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([("1", prose(0, 80)), ("2", None), (None, "x"), ("3", "")], "item_id string, text string")


@pytest.mark.parametrize("empty", [False, True])
def test_odd_rows_keep_their_row(odd_docs, labels, benchmark, empty):
    docs = odd_docs.limit(0) if empty else odd_docs
    rows = 0 if empty else odd_docs.count()
    reports = [
        secret_scan.secrets_report(docs), pii.personal_data_report(docs), quality.quality_report(docs),
        decontamination.contamination_report(docs, benchmark), simhash.near_duplicates(docs), mixing.mix_sources(docs),
        line_dedup.drop_repeated_passages(docs, report="cut"), toxicity.toxicity_report(docs, labels),
        toxicity.toxicity_report(docs, labels.limit(0)), decontamination.contamination_report(docs, benchmark.limit(0))]
    assert [len(r.collect()) for r in reports] == [rows] * len(reports)


def test_filters_keep_columns_and_clean_rows(odd_docs, labels, benchmark):
    kept = simhash.keep_one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["0", "1", "4", "6", "7", "8"]
    clean = decontamination.drop_contaminated(odd_docs, benchmark)
    assert clean.columns == odd_docs.columns
    assert sorted(str(r.doc_id) for r in clean.collect()) == ["1", "2", "3", "4", "6", "7", "8", "None"]
    assert toxicity.drop_toxic(odd_docs, labels.limit(0)).columns == odd_docs.columns


def test_near_duplicate_groups_equal_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    values = {rng.getrandbits(64) for _ in range(40)}
    for value in list(values) * 6:
        values.add(value ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 7))))
    values = [simhash._signed(v) for v in values]
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4 and find(a) != find(b):
                root[max(find(a), find(b))] = min(find(a), find(b))
    prints = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, fp long")
    lowest = {}
    for i, v in enumerate(values):
        lowest.setdefault(find(v), i)
    links = simhash.near_links
    for bucket_rows in (2000, 2):  # compared inside a task, and linked through half-way points
        monkeypatch.setattr(simhash, "near_links", lambda f, radius: links(f, radius, bucket_rows))
        found = {r.fp: r.component_id for r in simhash.fingerprint_groups(prints).collect()}
        assert found == {v: lowest[find(v)] for v in values}


def test_repeated_passages_are_cut_from_later_texts(spark):
    passage = prose(99, 60)
    own = {i: (prose(i * 2 + 200, 70), prose(i * 2 + 201, 40)) for i in range(6)}
    texts = {i: f"{a}\n{passage} {b}" for i, (a, b) in own.items()} | {9: prose(9, 300), 10: f"{own[9 - 9][0].split(' ')[0]} {prose(10, 49)}"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in line_dedup.drop_repeated_passages(docs, report="cut").collect()}
    for i, text in texts.items():
        if 0 < i < 6:
            assert found[i].text == f"{own[i][0]}\n{own[i][1]}" and found[i].cut["words"] == 60
            start, end = found[i].cut["spans"]
            assert text[start:end] == passage + " "
        else:
            assert found[i].text == text


def test_passages_are_cut_whichever_earlier_text_has_them(spark):
    texts = {0: prose(300, 80)}
    for i in range(1, 61, 3):
        notice, more = prose(i + 1000, 49), prose(i + 2000, 5)
        texts |= {i: f"{prose(i + 3000, 30)} {notice} {prose(i + 4000, 30)}"}
        texts |= {j: f"{prose(j + 3000, 30)} {notice} {more} {prose(j + 4000, 30)}" for j in (i + 1, i + 2)}
    # Two halves of 30 words from different texts are no passage that an earlier text has.
    texts |= {70: " ".join([*texts[1].split()[:30], *texts[4].split()[:30]])}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.cut["words"] for r in line_dedup.drop_repeated_passages(docs, report="cut").collect()}
    assert found == {i: 54 if i % 3 == 0 and 0 < i < 61 else 0 for i in texts}


def test_cut_passages_equal_brute_force(spark):
    rng = random.Random(12)
    parts = [prose(i + 5000, rng.randint(20, 70)) for i in range(12)]
    texts = {i: " ".join(rng.choice(parts) if rng.random() < 0.7 else prose(i + 6000, 25) for _ in range(rng.randint(1, 6)))
             for i in range(150)} | {150: "a b c " * 40}
    seen, kept = set(), {}
    for i, text in texts.items():
        words, cut = text.split(), set()
        for at in range(len(words) - 49):
            passage = tuple(words[at:at + 50])
            if passage in seen:
                cut.update(range(at, at + 50))
            seen.add(passage)
        kept[i] = [w for at, w in enumerate(words) if at not in cut]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.text.split() for r in line_dedup.drop_repeated_passages(docs).collect()} == kept


def test_toxic_words_are_found_behind_disguises(spark):
    # Made-up words stand for insults.
    rng = random.Random(1)
    rows = [(i, prose(i, 40) + (" blorgat dafnik" if rng.random() < 0.5 else "")) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", F.col("text").contains("blorgat").cast("int").alias("toxic"))
    report = toxicity.toxicity_report(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert len(report) > 100 and all(r.predicted == r.toxic for r in report)
    score = toxicity.fit_toxicity(docs, labels).scorer()
    for text in ("you bl0rgat dafn1k", "b l o r g a t d@fnik", "blooooorgat dafnik###"):
        assert score(text) > 0.3 > score("you there")


def test_every_one_of_many_toxic_words_counts(spark):
    # Made-up words stand for insults.
    rng = random.Random(3)
    insults = ["".join(rng.choices("klmnoprstuvz", k=9)) for _ in range(100)]
    rows = [(i, prose(i, 20) + (f" {insults[i // 5 % 100]}" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(2500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    score = toxicity.fit_toxicity(docs, docs).scorer()
    assert [w for w in insults if score(f"you {w} there") < 0.3] == [] and score("you there") < 0.3


def test_quality_limits_follow_the_source(spark):
    plain = [(i, prose(i, 100), "en", "prose") for i in range(150)]
    tables = [(1000 + i, prose(i, 100).replace(" ", " | "), "en", "tables") for i in range(150)]
    docs = spark.createDataFrame([*plain, *tables, (5000, tables[0][1], "en", "prose")], "doc_id long, text string, lang string, source string")
    dropped = quality.quality_report(docs).where("not kept").collect()
    assert [r.doc_id for r in dropped] == [5000] and not dropped[0].base_failed


def test_languages_from_several_kinds_of_evidence(spark):
    docs = spark.createDataFrame([("en", "the cat and the dog are here " * 20), ("de", "der hund und die katze sind hier " * 20),
                                  (None, "x"), ("en", None)], "lang string, text string")
    pages = [(i, f"https://www.site.de/{i}", "<html lang='de'><p>der hund und die katze</p>") for i in range(20)]
    pages += [(100, "https://www.site.de/x", "<html><p></p>"), (101, "https://a.com/", "<html lang=de><p>the cat and the dog are here</p>"),
              (102, None, None), (103, "not an address", "")]
    found = language_id.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), docs)
    answers = {r.page_id: r.lang for r in found.collect()}
    assert len(answers) == len(pages) and answers[100] == "de" and answers[101] == "en" and answers[3] == "de"
    assert language_id.identify_languages(found.selectExpr("page_id", "host url", "lang html"), docs.limit(0)).where("lang is null").count() == len(pages)


def test_revisits_take_the_latest_earlier_response(spark):
    def record(number, url, hour, kind, tag, content=None, status=200):
        headers = {"ETag": tag, "Content-Length": str(number), "Date": str(number)} if tag else None
        when = dt.datetime(2026, 1, 1) + dt.timedelta(hours=hour) if hour is not None else None
        return number, url, when, kind, status, headers, content

    records = spark.createDataFrame([
        record(1, "http://A.com/p/?b=2&a=1#x", 0, "response", "v1", "old"), record(2, "https://a.com:443/p?a=1&b=2", 30, "response", "v2", "new"),
        record(3, "a.com/p?a=1&b=2&utm_x=1", 10, "revisit", "v1"), record(4, "http://a.com/p?a=1&b=2", 90, "revisit", "W/v2"),
        record(5, "http://a.com/p?a=1&b=2", 91, "revisit", "v1"), record(6, "http://a.com/p?a=1&b=2", 92, "revisit", None),
        record(7, "http://b.com/", 1, "revisit", "v1"), record(8, None, None, "revisit", None),
        record(9, "http://a.com/p?a=1&b=2", 80, "response", "v9", "error", 500)],
        "record_id long, url string, captured_at timestamp, kind string, status int, headers map<string,string>, content string")
    found = {r.record_id: r for r in revisits.resolve_revisits(records).collect()}
    assert {k: (r.outcome, r.source_id, r.content) for k, r in found.items()} == {
        3: ("resolved", 1, "old"), 4: ("resolved", 2, "new"), 5: ("changed", 2, None), 6: ("unvalidated", 2, None),
        7: ("missing", None, None), 8: ("missing", None, None)}
    assert found[4].headers == {"etag": "v2", "content-length": "2", "date": "4"}
    assert revisits.resolve_revisits(records.limit(0)).count() == 0


def test_mixture_keeps_all_rows_and_places_each_once(spark):
    docs = spark.range(3000).selectExpr("id doc_id", "if(id % 3 = 0, 'big', concat('s', id % 7)) source")
    mixed = mixing.mix_sources(docs, {"big": 0.5}, block_rows=4).collect()
    assert len({r.mix_position for r in mixed}) == 3000 and len({r.doc_id for r in mixed}) == 3000
    early = [r.source == "big" for r in mixed if r.mix_slot < 96]
    assert abs(sum(early) / len(early) - 1 / 8) < 0.05  # eight sources of equal weight


def test_many_small_sources_are_mixed_with_large_ones(spark):
    docs = spark.range(60_000).selectExpr("id doc_id", "if(id < 30000, 'big', concat('host', id % 15000)) source")
    mixed = mixing.mix_sources(docs, {"big": 1.0, "host1": 0.001}, block_rows=16, most_blocks=1000).orderBy("mix_position").collect()
    assert sorted(r.doc_id for r in mixed) == list(range(60_000)) and len({r.mix_position for r in mixed}) == 60_000
    # 15,000 small sources of weight 0.001 flow 15 times as fast as the large one.
    early = [r.source == "big" for r in mixed if r.mix_slot < 160]
    assert abs(sum(early) / 60 - 10) < 1


def test_stages_keep_columns_of_any_name(spark):
    # Made-up documents with names that helper columns might take, and a map.
    text = prose(70, 90)
    rows = [(i, text if i in (3, 4) else prose(i + 700, 90), f"s{i % 2}", i, i, i, i, i, {"a": i}) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, s int, h int, offset int, first int, lines int, n map<string,int>")
    labels = spark.createDataFrame([(i, int(i == 3)) for i in range(3)], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([("q", prose(705, 90))], "item_id string, text string")
    for kept, ids in [
            (toxicity.drop_toxic(docs, labels), set(range(12))), (line_dedup.drop_repeated_passages(docs), set(range(12))),
            (simhash.keep_one_per_group(docs), set(range(12)) - {4}), (decontamination.drop_contaminated(docs, benchmark), set(range(12)) - {5}),
            (mixing.mixture(docs).drop("mix_block", "mix_slot", "mix_position"), set(range(12)))]:
        assert kept.columns == docs.columns
        found = kept.collect()
        assert {r.doc_id for r in found} == ids and all(r.s == r.lines == r.n["a"] == r.doc_id for r in found)


def test_common_toxic_labels_alone_drop_nothing(spark):
    docs = spark.createDataFrame([(i, prose(i, 30)) for i in range(6)], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, 0)], "doc_id long, toxic int")
    assert toxicity.drop_toxic(docs, labels).count() == 6
