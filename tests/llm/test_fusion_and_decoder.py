"""The fused language probabilities and the decoder of disguised words, against plain computations."""

import itertools
import math
import random
from collections import defaultdict

import pytest

from approxframe.llm import language_id, toxicity


def test_restored_words_are_the_cheapest_of_all_paths():
    rng = random.Random(5)
    grams = ["".join(rng.choices(" abilost", k=3)) for _ in range(60)]
    model = toxicity.LetterModel({g: rng.randint(1, 500) for g in grams})
    for _ in range(1500):
        word = "".join(rng.choices("aablios1!0$é-", k=rng.randint(0, 6)))
        choices = []
        for i, c in enumerate(word):
            if c.isalpha():
                choices.append([(c, 0.0)] + [("", toxicity._STRETCH_COST)] * (word[i - 1:i] == c))
            else:
                choices.append([(x, toxicity._SWAP_COST) for x in toxicity.LOOKALIKES.get(c, "")] + [("", toxicity._NOISE_COST)])
        costs = defaultdict(lambda: math.inf)
        for path in itertools.product(*choices):
            text = "".join(letter for letter, _ in path)
            known = "".join(x if x in toxicity.LETTERS else " " for x in text)
            spoken = f"  {known} "
            cost = sum(extra for _, extra in path) + sum(model.cost[spoken[i:i + 2]][spoken[i + 2]] for i in range(len(known) + 1))
            costs[text] = min(costs[text], cost)
        assert costs[model.restore(word)] == pytest.approx(min(costs.values()))


def test_fused_probabilities_follow_bayes_rule(spark):
    # Made-up pages: hosts of one to many pages, declarations that are often wrong or missing.
    rng = random.Random(6)
    words = {"en": "the cat and dog are here with their friends".split(), "de": "der hund und die katze sind hier mit freunden".split(),
             "nl": "de hond en het katje zijn hier met vrienden".split()}
    docs = spark.createDataFrame([(lang, " ".join(rng.choices(w, k=200))) for lang, w in words.items()], "lang string, text string")
    pages = []
    for i in range(120):
        lang = rng.choice(list(words))
        declared = rng.choice([lang, lang, "en", None])
        host = rng.choice([f"www.big.{lang}", f"s{i}.small.com", f"{lang}.shared.org"])
        text = " ".join(rng.choices(words[lang] + words["en"], k=rng.randint(0, 4)))
        pages.append((i, host, declared or "", f"<html{f' lang={declared}' if declared else ''}><p>{text}</p>"))
    found = language_id.identify_languages(spark.createDataFrame(
        [(i, f"https://{host}/p", html) for i, host, _, html in pages], "page_id long, url string, html string"), docs)

    languages, logs = language_id.fit_text_model(docs)

    def shares(scores):
        top = [math.exp(x - max(scores)) for x in scores]
        return [x / sum(top) for x in top]

    text, sums = {}, defaultdict(lambda: [0.0] * 3)
    keys = {i: (("host", host), ("domain", host.split(".", 1)[1]), ("suffix", host.rsplit(".", 1)[1]), ("declared", declared))
            for i, host, declared, _ in pages}
    for i, _, _, html in pages:
        text[i] = shares(list(logs[:, language_id.trigram_buckets(language_id.visible_text(html))].sum(axis=1) * 0.1))
        for key in (*keys[i], "all"):
            sums[key] = [a + b for a, b in zip(sums[key], text[i])]
    base = [(x + 1) / (len(pages) + 3) for x in sums["all"]]
    for row in found.collect():
        own = text[row.page_id]

        def others(key, k, parent):
            """The share of language k among the other pages of a key, with five pages' worth of its parent's share."""
            return (sums[key][k] - own[k] + 5 * parent) / (sum(sums[key]) - 1 + 5)

        host, domain, suffix, declared = keys[row.page_id]
        fused = shares([math.log(others(host, k, others(domain, k, base[k])) * own[k] * others(declared, k, base[k]) / base[k]
                                 * others(suffix, k, base[k]) / base[k]) for k in range(3)])
        assert row.probability == pytest.approx(max(fused), rel=1e-6)
        assert row.lang == languages[fused.index(max(fused))]
