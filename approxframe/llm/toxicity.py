"""Toxicity scores for text whose words may be disguised.

A disguised word is taken as a clean word sent through a noisy channel that swaps letters for look-alike
digits and signs, stretches letters, spaces them out and adds signs. The possible originals form a
lattice of characters, and the Viterbi path under a character language model is the restored word.
The language model counts letters over the whole corpus. A logistic model over words and word
beginnings, fitted on labelled documents, then scores the restored text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from approxframe.llm.columns import checkpointed, free_name, text_function, use_small_batches

#: Letters that digits and signs stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
LETTERS = "abcdefghijklmnopqrstuvwxyz"

_STRETCHED = re.compile(r"(.)\1\1")
_DECORATION = re.compile(r"([^\w\s])\1{2,}|&\w+;")
_EDGE = " \t\n\r\v\f.,;:?!\"'()[]{}<>*#%&|$-_/\\~`^=+…«»“”‘’"
_SPACED = re.compile(r"(?<!\S)(?:[^\W_][ .*_-]){3,}[^\W_](?!\S)")
_NOISE_COST, _SWAP_COST, _STRETCH_COST = 4.0, 1.0, 0.5


class LetterModel:
    """Probabilities of a letter after two others, from weighted three-letter counts of words."""

    def __init__(self, counts: dict[str, int]):
        codes = {c: i + 1 for i, c in enumerate(LETTERS)}
        table = np.zeros((27, 27, 27))
        for gram, n in counts.items():
            table[tuple(codes.get(c, 0) for c in gram)] += n
        single = (table.sum(axis=(0, 1)) + 1) / (table.sum() + 27)
        pairs = table.sum(axis=0)
        double = (pairs + 20 * single) / (pairs.sum(axis=1, keepdims=True) + 20)
        triple = (table + 20 * double) / (table.sum(axis=2, keepdims=True) + 20)
        self.cost = {a + b: dict(zip(" " + LETTERS, (-np.log(triple[i, j])).tolist()))
                     for i, a in enumerate(" " + LETTERS) for j, b in enumerate(" " + LETTERS)}

    def restore(self, word: str) -> str:
        """The likeliest clean word behind a disguised one; letters outside a-z are kept."""
        paths = {"  ": (0.0, "")}
        last = ""
        for c in word:
            step: dict[str, tuple[float, str]] = {}
            for context, (cost, text) in paths.items():
                options = [(c, 0.0)] if c.isalpha() else [(x, _SWAP_COST) for x in LOOKALIKES.get(c, "")]
                if not c.isalpha():
                    options.append(("", _NOISE_COST))
                elif c == last:
                    options.append(("", _STRETCH_COST))
                for letter, extra in options:
                    key = letter if letter in self.cost["  "] else " "
                    follow = context[1] + key if letter else context
                    total = cost + extra + (self.cost[context][key] if letter else 0.0)
                    if follow not in step or total < step[follow][0]:
                        step[follow] = (total, text + letter)
            paths, last = step, c
        return min((cost + self.cost[context][" "], text) for context, (cost, text) in paths.items())[1]


def _has_stretched_letter(text: str) -> bool:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    same = codes[1:] == codes[:-1]
    return bool((same[1:] & same[:-1] & (codes[2:] > 96)).any())


class WordReader:
    """The restored words of texts; remembers what it restored, up to a bounded number of words."""

    def __init__(self, model: LetterModel, remembered: int = 50_000):
        self.model, self.remembered, self.known = model, remembered, {}

    def words(self, text: str) -> set[str]:
        lower = text.lower()
        found, stretched = set(), _has_stretched_letter(lower)
        for token in set(lower.split()):
            if not token.isalpha() or stretched and _STRETCHED.search(token):
                if token not in self.known:
                    if len(self.known) >= self.remembered:
                        self.known.clear()
                    self.known[token] = self._read(token)
                token = self.known[token]
            found.add(token)
        found.update(self.model.restore(re.sub(r"[\W_]", "", m[0])) for m in _SPACED.finditer(lower))
        found.discard("")
        return found

    def _read(self, token: str) -> str:
        core = _DECORATION.sub("", token)
        plain = core.strip(_EDGE)
        if plain.isalpha() and not _STRETCHED.search(plain):
            return plain
        core = core.rstrip(".,;:?!\"')")
        return self.model.restore(core) if any(c.isalpha() for c in core) else ""


def letter_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each three letters follow each other in the words of all texts: ``(gram, n)``.

    Words are lower-cased and padded with spaces; letters outside a-z count as spaces, so
    there are at most 27 ** 3 rows.
    """
    use_small_batches()
    table = np.zeros(256, dtype=np.int64)
    table[[ord(c) for c in LETTERS]] = table[[ord(c.upper()) for c in LETTERS]] = np.arange(1, 27)

    def count(batches):
        total = np.zeros(27 ** 3, dtype=np.int64)
        for batch in batches:
            for value in batch["text"]:
                if value:
                    codes = table[np.frombuffer(f"  {value} ".encode("utf-8", "surrogatepass"), dtype=np.uint8)]
                    total += np.bincount(codes[:-2] * 729 + codes[1:-1] * 27 + codes[2:], minlength=27 ** 3)
        grams = np.flatnonzero(total)
        signs = np.array(list(" " + LETTERS))
        names = ["".join(signs[[g // 729, g // 27 % 27, g % 27]]) for g in grams]
        yield pd.DataFrame({"gram": pd.Series(names, dtype=object), "n": total[grams]})

    return (docs.select(F.col(text).alias("text")).mapInPandas(count, "gram string, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")))


def word_features(words: set[str]) -> set[str]:
    """A text's features: its words, and the beginnings of four to eight letters of longer ones."""
    return words | {f"{w[:n]}*" for w in words for n in range(4, min(9, len(w)))}


@dataclass(frozen=True)
class ToxicityModel:
    """What scoring needs: the letter model, the weight of each feature, and the base rate's log odds."""

    letters: LetterModel
    weights: dict[str, float]
    intercept: float

    def scorer(self):
        """A function from a text to its probability of being toxic."""
        reader = WordReader(self.letters)
        heads = {f.rstrip("*")[:4] for f in self.weights}

        def score(text: str) -> float:
            candidates = {w for w in reader.words(text) if w[:4] in heads}
            present = sorted(f for f in word_features(candidates) if f in self.weights)
            return 1 / (1 + math.exp(-self.intercept - sum(self.weights[f] for f in present)))

        return score


def _logistic_fit(present: list[list[int]], features: int, target: np.ndarray, penalty: float = 0.1,
                  steps: int = 300) -> np.ndarray:
    """Weights of a ridge-penalised logistic model, by accelerated gradient descent; the last is the intercept.

    ``present`` has the numbers of each row's features.
    """
    rows = np.repeat(np.arange(len(present)), [len(p) + 1 for p in present])
    columns = np.array([c for p in present for c in (*p, features)], dtype=np.int64)

    def sums(weights: np.ndarray) -> np.ndarray:
        return np.bincount(rows, weights[columns], minlength=len(present))

    def back(values: np.ndarray) -> np.ndarray:
        return np.bincount(columns, values[rows], minlength=features + 1)

    largest = np.ones(features + 1)
    for _ in range(30):
        largest = back(sums(largest / np.linalg.norm(largest)))
    rate = 1 / (0.25 * 1.1 * np.linalg.norm(largest) + penalty)
    weights = ahead = np.zeros(features + 1)
    for k in range(steps):
        error = 1 / (1 + np.exp(-sums(ahead))) - target
        new = ahead - rate * (back(error) + penalty * np.r_[ahead[:-1], 0])
        weights, ahead = new, new + k / (k + 3) * (new - weights)
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic",
                 sample_rows: int = 20_000, least_association: float = 10.8) -> ToxicityModel:
    """Fit the letter model on all texts and the scoring model on labelled ones.

    At most ``sample_rows`` labels are used, chosen by a hash of the id; they and the features
    associated with them are all that reaches the driver. A feature counts from a likelihood-ratio statistic of
    ``least_association`` on, which one in a thousand unrelated features has by chance. Null labels are ignored. Without labels of both kinds every text scores the smoothed base rate.
    """
    letters = LetterModel({r.gram: r.n for r in letter_counts(docs, text).collect()})
    chosen = (labels.select(F.col(id).alias("id"), F.col(label).cast("int").alias("label")).where("label in (0, 1) and id is not null")
              .groupBy("id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(sample_rows))
    reader = WordReader(letters)
    words = text_function(lambda t: (sorted(reader.words(t)),), "words array<string>")
    read = checkpointed(docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
                        .select("label", words(F.col("text"))["words"].alias("words")))

    totals = read.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("t")).first()
    intercept = math.log((totals.t + 1) / (totals.n - totals.t + 9))
    if not 0 < totals.t < totals.n:
        return ToxicityModel(letters, {}, intercept)
    best = _associated(_feature_counts(read), totals.n, totals.t, least_association)
    number = {f: i for i, f in enumerate(best)}

    def select(batches):
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "present": [
                sorted(number[f] for f in word_features(set(ws)) if f in number) for ws in batch["words"]]})

    rows = read.mapInPandas(select, "label int, present array<int>").collect()
    target = np.array([r.label for r in rows], dtype=float)
    *weights, intercept = _logistic_fit([r.present for r in rows], len(best), target).tolist()
    return ToxicityModel(letters, dict(zip(best, weights)), intercept)


def _feature_counts(read: DataFrame) -> DataFrame:
    """Documents with each feature, and toxic ones among them, for rows ``(label, words)``."""
    def count(batches):
        for batch in batches:
            seen, toxic = Counter(), Counter()
            for label, words in zip(batch["label"], batch["words"]):
                present = word_features(set(words))
                seen.update(present)
                if label:
                    toxic.update(present)
            yield pd.DataFrame({"feature": list(seen), "n": list(seen.values()), "t": [toxic[f] for f in seen]})

    counts = read.mapInPandas(count, "feature string, n long, t long")
    return counts.groupBy("feature").agg(F.sum("n").alias("n"), F.sum("t").alias("t"))


def _associated(counts: DataFrame, n: int, toxic: int, least: float) -> list[str]:
    """The features whose presence and label are unlikely to be independent (likelihood ratio), in order."""
    def part(observed, row_total, column_total: int):
        return F.when(observed > 0, observed * F.log(observed * F.lit(float(n)) / (row_total * column_total))).otherwise(0.0)

    with_, without = F.col("n"), n - F.col("n")
    ratio = (part(F.col("t"), with_, toxic) + part(with_ - F.col("t"), with_, n - toxic)
             + part(toxic - F.col("t"), without, toxic) + part(without - toxic + F.col("t"), without, n - toxic))
    return [r.feature for r in counts.where((F.col("n") > 2) & (2 * ratio >= least)).select("feature").orderBy("feature").collect()]


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", column: str = "score") -> DataFrame:
    """Add each whole text's probability of being toxic; null and empty texts get the base rate."""
    scorers = []

    def score(value: str) -> tuple[float]:
        if not scorers:
            scorers.append(model.scorer())
        return (scorers[0](value),)

    return docs.withColumn(column, text_function(score, "score double")(F.col(text))["score"])


def training_labels(labels: DataFrame, id: str = "doc_id") -> DataFrame:
    """Labels outside the held-out quarter, which is those whose id's CRC-32 leaves 2 when divided by 4."""
    return labels.where(~is_held_out(id))


def is_held_out(id: str = "doc_id"):
    """Whether a row's label is kept for testing; null ids are not."""
    return F.coalesce(F.crc32(F.col(id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_report(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text",
                    threshold: float = 0.3) -> DataFrame:
    """Score every document with a model that never saw the held-out labels.

    Returns one row per document: id, ``held_out``, ``score`` and ``predicted``, which is 1 from
    ``threshold`` on.
    """
    model = fit_toxicity(docs, training_labels(labels, id), id, text)
    scored = with_toxicity(docs.select(F.col(id).alias("id"), F.col(text).alias("text")), model)
    return scored.select(F.col("id").alias(id), is_held_out("id").alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text",
               threshold: float = 0.3) -> DataFrame:
    """Keep the documents that score under ``threshold``, with their columns as they are.

    Where toxic labels are so common that even an empty text scores that high, a document goes only if its words raise its score
    further: without evidence, all stay.
    """
    score = free_name(docs, "score")
    model = fit_toxicity(docs, training_labels(labels, id), id, text)
    least = max(threshold, model.scorer()("") + 1e-9)
    return with_toxicity(docs, model, text, score).where(F.col(score) < least).drop(score)
