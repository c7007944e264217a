"""Limits of the quality rules on documents with people's judgement."""

import os

import numpy as np

from approxframe.llm import quality


def test_limits_follow_exact_quantiles_and_keep_good_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    measured = quality.with_measures(docs).select("doc_id", "lang", "source", *quality.SHARES).toPandas()
    report = quality.quality_report(docs).toPandas().merge(measured, on="doc_id")
    sizes = report.groupby(["lang", "source"])["doc_id"].transform("size")
    limits = report[sizes >= 100].groupby(["lang", "source"])
    assert len(limits["repeat_share_limit"].first().unique()) > 10
    for _, group in limits:
        for share in quality.SHARES:
            # The sketch may be off by a few ranks.
            low, high = [np.quantile(group[share], [q + d for q in (quality.HIGH, quality.MIDDLE)]) for d in (-0.03, 0.03)]
            limit = group[f"{share}_limit"].iloc[0]
            assert low[0] + quality.REACH * (low[0] - high[1]) - 1e-9 <= limit <= high[0] + quality.REACH * (high[0] - low[1]) + 1e-9
    judged = report.merge(spark.read.parquet(f"{tables}/labels.parquet").toPandas(), on="doc_id")
    good = judged[(judged["quality"] == 1) & ~judged["base_failed"]]
    assert good["kept"].mean() > 0.995 and judged[judged["quality"] == 0]["kept"].mean() < 0.02
