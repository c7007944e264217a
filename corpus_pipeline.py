"""Preparing a corpus for training: screen, de-duplicate, decontaminate and mix.

Each stage takes the documents that the stage before it kept and returns those it keeps, with the columns of
``documents``; the last one adds each document's place in the mixture. Stages are stored as Parquet between steps, so
a stage that fails can start again from its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from approxframe.llm import decontamination, line_dedup, mixing, simhash, toxicity
from approxframe.session import work_dir
from approxframe.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that earlier documents have."""
    return line_dedup.drop_repeated_passages(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order that interleaves their sources."""
    return mixing.mixture(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_passages),
    ("near duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixture", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents`` and return the mixture."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
