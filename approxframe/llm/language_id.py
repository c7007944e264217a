"""The language of web pages from several kinds of evidence, joined by Bayes' rule.

Evidence for a page: how likely its visible text is in each language, the language its markup declares, and the
last part of its address. How far the markup and the address can be trusted is counted over all
pages. The prior is that of the page's host, smoothed towards its domain and that towards all pages, so a
host with few pages borrows from its neighbours. All counts are grouped aggregations.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from approxframe.llm.columns import checkpointed, use_small_batches

#: Three-letter sequences are counted in this many hash buckets.
BUCKETS = 1 << 15

_HIDDEN = re.compile(r"<(script|style|nav|footer)\b.*?</\1\s*>|<!--.*?-->", re.S | re.I)
_TAG = re.compile(r"<[^>]*>")
_DECLARED = re.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?([a-zA-Z]+)", re.I)


def visible_text(page: str) -> str:
    """A page's text without markup, scripts, navigation and footers."""
    return html.unescape(_TAG.sub(" ", _HIDDEN.sub(" ", page)))


def declared_language(page: str) -> str:
    """The main language tag of the page's root element, or an empty string."""
    found = _DECLARED.search(page)
    return found[1].lower() if found else ""


def trigram_buckets(text: str) -> np.ndarray:
    """The hash bucket of each three letters in a row; other characters than letters count as one gap."""
    letters = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    codes = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    mixed = (codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1]) * np.uint64(0x85EBCA77) + codes[2:]
    return (mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(49)).astype(np.int64)


def fit_text_model(docs: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Log probabilities of the trigram buckets in each language, from all texts with a known language.

    The driver gets the sums per language and bucket, at most ``BUCKETS`` for each language.
    """
    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for value, texts in batch.groupby("lang")["text"]:
                if value not in totals:
                    totals[value] = np.zeros(BUCKETS, dtype=np.int64)
                totals[value] += np.bincount(trigram_buckets("  ".join(texts)), minlength=BUCKETS)
        for value, total in totals.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": value, "bucket": used, "n": total[used]})

    use_small_batches()
    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    counts = known.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    rows = counts.toPandas()
    languages = sorted(rows["lang"].unique())
    table = np.full((len(languages), BUCKETS), 0.5)
    table[np.searchsorted(languages, rows["lang"]), rows["bucket"]] += rows["n"]
    return languages, np.log(table / table.sum(axis=1, keepdims=True))


def _shares(scores: Column) -> Column:
    """Log scores as probabilities that add up to 1."""
    powers = F.transform(scores, lambda x: F.exp(x - F.array_max(scores)))
    return F.transform(powers, lambda x: x / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))


def _sums(df: DataFrame, key: str, size: int) -> DataFrame:
    """Pages and summed language probabilities of each value of ``key``."""
    return df.groupBy(key).agg(F.array(*[F.sum(F.col("text_share")[i]) for i in range(size)]).alias(f"{key}_sum"))


def identify_languages(pages: DataFrame, docs: DataFrame, id: str = "page_id", url: str = "url", page: str = "html",
                       strength: float = 5.0, text_weight: float = 0.1) -> DataFrame:
    """One row per page: ``lang``, its ``probability``, and what each piece of evidence says alone.

    ``docs`` has texts with a known ``lang``. ``strength`` is the number of pages that a parent's prior
    counts for, and ``text_weight`` tempers the text's score, since overlapping trigrams are not
    independent. Pages without text, markup or address are judged by the evidence they have; a host's prior
    leaves the page itself out. Without any labelled text ``lang`` is null.
    """
    languages, logs = fit_text_model(docs)
    size = len(languages)

    @F.pandas_udf("declared string, text_score array<double>")
    def read(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            value = value or ""
            rows.append((declared_language(value), logs[:, trigram_buckets(visible_text(value))].sum(axis=1) * text_weight))
        return pd.DataFrame(rows, columns=["declared", "text_score"])

    host = F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))
    measured = pages.select(F.col(id).alias("id"), host.alias("host"), read.asNondeterministic()(F.col(page)).alias("read"))
    if not size:
        return measured.select(F.col("id").alias(id), F.lit(None).cast("string").alias("lang"),
                               F.lit(None).cast("double").alias("probability"), F.lit(None).cast("string").alias("text_lang"),
                               F.col("read.declared").alias("declared"), "host")
    names = F.array(*map(F.lit, languages))
    known = checkpointed(measured.select(
        "id", "host", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1).alias("domain"),
        F.regexp_extract("host", r"([^.]+)$", 1).alias("suffix"), "read.declared",
        _shares(F.col("read.text_score")).alias("text_share")))
    overall = known.agg(*[F.sum(F.col("text_share")[i]) for i in range(size)]).first()
    base = [(x or 0.0) + 1.0 for x in overall]
    base = [x / sum(base) for x in base]

    joined = known
    for key in ("host", "domain", "suffix", "declared"):
        joined = joined.join(_sums(known, key, size), key)

    def total(sums: str) -> Column:
        return F.aggregate(F.col(sums), F.lit(0.0), lambda a, b: a + b)

    def without_self(sums: str, i: int) -> Column:
        return F.greatest(F.col(sums)[i] - F.col("text_share")[i], F.lit(0.0))

    def smoothed(sums: str, i: int, parent: Column) -> Column:
        return (without_self(sums, i) + strength * parent) / (total(sums) - 1 + strength)

    def trust(sums: str, i: int) -> Column:
        """Log likelihood of this declaration or suffix in language i, but for a part equal in all languages."""
        return F.log(smoothed(sums, i, F.lit(base[i])) / base[i])

    scores = F.array(*[
        F.log(smoothed("host_sum", i, smoothed("domain_sum", i, F.lit(base[i])))) + F.log(F.col("text_share")[i] + 1e-12)
        + trust("declared_sum", i) + trust("suffix_sum", i) for i in range(size)])
    fused = joined.withColumn("share", _shares(scores))

    def likeliest(shares: str) -> Column:
        return F.element_at(names, F.array_position(F.col(shares), F.array_max(shares)).cast("int"))

    return fused.select(F.col("id").alias(id), likeliest("share").alias("lang"), F.array_max("share").alias("probability"),
                        likeliest("text_share").alias("text_lang"), "declared", "host")
