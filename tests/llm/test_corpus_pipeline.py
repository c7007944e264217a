"""The whole pipeline on a small corpus with a known answer."""

import random

import corpus_pipeline

from .test_operators import prose


def test_pipeline_on_a_known_corpus(spark, tmp_path):
    # Made-up words stand for insults, and made-up passages for benchmark questions and notices.
    rng = random.Random(9)
    question, notice = prose(900, 40), prose(901, 60)
    texts = {i: prose(i + 1000, 70) for i in range(400)}
    toxic = {i for i in texts if i % 4 == 1 and i > 20}
    texts |= {i: f"{texts[i]} blorgat dafnik blorgat" for i in toxic}
    texts |= {4: texts[2], 6: texts[2] + " end", 14: prose(14, 40), 16: prose(14, 40)}
    texts |= {i: f"{texts[i]} {notice} {prose(i, 40)}" for i in (8, 10)}
    texts[12] += f" {question}"
    tables = {
        "documents": ([(i, t, "en", f"s{rng.randint(0, 2)}", len(t)) for i, t in texts.items()],
                      "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, int(i in toxic)) for i in texts], "doc_id long, quality int, toxic int"),
        "benchmark": ([("q1", question)], "item_id string, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    found = {r.doc_id: r.text for r in rows}
    expected = {i: t for i, t in texts.items() if i not in toxic | {12, 16}}
    expected |= {4: "", 6: "end", 10: texts[10].replace(notice + " ", "")}
    assert found == expected and len(rows) == len(found) == len({r.mix_position for r in rows})
