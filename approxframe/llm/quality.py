"""Quality rules whose thresholds adapt to each language and source.

Every whole text is measured once. Mergeable quantile sketches summarise the measures per language
and source; merged, they also describe each language and the whole table. A document is dropped
where a measure lies far above what nine in ten documents of its own group have, so a source of tables or of code
is held against its own kind. Groups too small to judge use their language's sketch, then the whole table's.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from approxframe.llm.columns import checkpointed, free_name, text_function

_SPACE, _SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"

#: Measures held against adaptive thresholds: each a count and what it is divided by.
SHARES = {"symbol_share": ("n_symbols", "word_chars"), "repeat_share": ("n_repeat_words", "n_words"),
          "dup_line_share": ("n_dup_lines", "n_lines")}
#: Ranks of the high and the middle quantile, and how many times their distance a document may lie above the high one.
HIGH, MIDDLE, REACH = 0.9, 0.5, 5


def measure_text(text: str) -> tuple[int, int, int, int, int, int]:
    """Counts of one text: words, their characters, symbols, repeated lines, words in repeats, lines.

    Words are runs without ASCII white space. A repeated line has a word and equals an earlier
    line. A word is in a repeat if a window of three words that holds it occurs twice or more.
    """
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    word_chars = len(text) - (len(data) - len(data.translate(None, _SPACE)))
    n_symbols = len(data) - len(data.translate(None, _SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip(_SPACE)]
    return len(words), word_chars, n_symbols, len(lines) - len(set(lines)), _words_in_repeats(words), len(lines)


def _words_in_repeats(words: list[bytes]) -> int:
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], dtype=np.int64)
    pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
    _, which, counts = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    often = counts[which] > 1
    inside = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        inside[shift:len(words) - 2 + shift] |= often
    return int(inside.sum())


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of ``measure_text`` and the shares that thresholds apply to. Null texts have no words."""
    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"
    measures = free_name(docs, "measures")
    measured = docs.withColumn(measures, text_function(measure_text, counts)(F.col(text)))
    names = [c.split()[0] for c in counts.split(", ")]
    measured = measured.withColumns({n: F.col(f"{measures}.{n}") for n in names}).drop(measures)
    return measured.withColumns({share: _sure_share(count, size) for share, (count, size) in SHARES.items()})


def _sure_share(count: str, size: str) -> Column:
    """A count's share without what may be chance: two standard deviations, so that up to four of anything prove nothing."""
    sure = F.greatest(F.col(count) - 2 * F.sqrt(F.col(count).cast("double")), F.lit(0.0))
    return sure / F.greatest(size, F.lit(1))


def share_sketches(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per language and source with a quantile sketch of every share, ready to store and merge."""
    return measured.groupBy(F.col(lang).alias("lang"), F.col(source).alias("source")).agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(s).alias(s) for s in SHARES])


def _limits(level: str) -> list[Column]:
    """Per share: the high quantile plus ``REACH`` times its distance from the middle one."""
    def quantile(share: str, rank: float) -> Column:
        return F.kll_sketch_get_quantile_double(share, F.lit(rank))

    return [(quantile(s, HIGH) + REACH * (quantile(s, HIGH) - quantile(s, MIDDLE))).alias(f"{level}_{s}") for s in SHARES]


def adaptive_limits(sketches: DataFrame, least_rows: int = 100) -> DataFrame:
    """The upper limit of every share per language and source, from the smallest level with enough rows.

    Levels are the group itself, its language and the whole table. Null languages and sources are
    groups of their own.
    """
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(s).alias(s) for s in SHARES]]
    own = sketches.select("lang", "source", F.col("n").alias("own_n"), *_limits("own"))
    by_lang = sketches.groupBy("lang").agg(*merged).select(
        F.col("lang").alias("lang_"), F.col("n").alias("lang_n"), *_limits("lang"))
    overall = sketches.agg(*merged).select(*_limits("all"))
    joined = own.join(by_lang, F.col("lang").eqNullSafe(F.col("lang_"))).join(F.broadcast(overall))
    return joined.select("lang", "source", *[
        F.when(F.col("own_n") >= least_rows, F.col(f"own_{s}")).when(F.col("lang_n") >= least_rows, F.col(f"lang_{s}"))
        .otherwise(F.col(f"all_{s}")).alias(f"{s}_limit") for s in SHARES])


def quality_report(docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang",
                   source: str = "source", least_words: int = 50, least_rows: int = 100) -> DataFrame:
    """Measures and verdict for every document.

    ``base_failed`` marks texts under ``least_words`` words and texts with over half of their words in
    repeats. ``kept`` also needs every share to be within the limit of the document's language and
    source. Null and empty texts fail; rows that repeat an id each get their verdict.
    """
    measured = checkpointed(with_measures(docs.select(
        F.col(id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(source).alias("source")))
        .drop("text"))
    limits = adaptive_limits(share_sketches(measured), least_rows).withColumnsRenamed({"lang": "l", "source": "s"})
    judged = measured.join(limits, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    within = [F.col(s) <= F.col(f"{s}_limit") for s in SHARES]
    verdict = ~failed
    for condition in within:
        verdict = verdict & condition
    return judged.select(F.col("id").alias(id), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), verdict.alias("kept"), *[f"{s}_limit" for s in SHARES])
