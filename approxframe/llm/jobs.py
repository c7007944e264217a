"""Ready jobs over a folder of tables: each reads its tables whole and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from approxframe.llm import (
    collocations, decontamination, language_id, line_dedup, mixing, pii, quality, secret_scan, simhash, toxicity,
    url_rules,
)
from approxframe.sources.tables import read_table


def page_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every page, with text statistics learnt from all documents."""
    return language_id.identify_languages(read_table(spark, tables_dir, "pages"), read_table(spark, tables_dir, "documents"))


def source_mixture_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a mixture that raises small sources."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "source"))


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.secrets_report(read_table(spark, tables_dir, "documents"))


def contamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontamination.contamination_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return pii.personal_data_report(read_table(spark, tables_dir, "documents"))


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without passages that earlier documents have, and what was cut."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = line_dedup.drop_repeated_passages(docs, report="removed")
    return cut.select("doc_id", "removed.words", "removed.spans", "text")


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.quality_report(read_table(spark, tables_dir, "documents"))


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity.toxicity_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


#: Parts of the web whose pages are wanted or unwanted.
ADDRESS_RULES = [
    url_rules.Rule("allow", "org"), url_rules.Rule("block", "example.org", "/es/"), url_rules.Rule("block", "example.org", "/en/1"),
    url_rules.Rule("allow", "com", "/fr/"), url_rules.Rule("block", "com", "/de/"),
]


def judged_addresses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is wanted, by listed rules and by what its parts have in common with decided ones."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge_addresses(pages, ADDRESS_RULES).drop("url")


def collocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of every language."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))
