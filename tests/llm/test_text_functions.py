"""Functions on single texts against brute-force versions, on random small texts made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from approxframe.llm import decontamination, line_dedup, mixing, pii, quality, secret_scan, simhash
from approxframe.llm.automaton import Automaton


def random_text(rng, parts, most):
    return "".join(rng.choice(parts) for _ in range(rng.randint(0, most)))


def test_secret_spans_equal_regular_expressions():
    rng = random.Random(3)
    parts = ["token", "TOKEN", "api_key", "apikey", "passwd", "=", ":", " ", '"', "'", "AKIA", "A1B2C3D4E5F6G7",
             "0123456789abcdef", "ab", "é", "x", "secret", "\n", "abcdefghijkl", ".", "€"]
    assign = re.compile(r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
    for _ in range(4000):
        text = random_text(rng, parts, 14)
        expected = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[1]) >= 12]
        expected += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        expected += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert secret_scan.scan_text(text, secret_scan.BASE_RULES) == [(k, a, b) for a, _, k, b in sorted(expected)]


def test_service_credentials():
    # Made-up credentials.
    found = secret_scan.scan_text("k ghp_" + "a1B2" * 9 + " -----BEGIN RSA PRIVATE KEY----- AIza" + "x" * 35)
    assert [k for k, _, _ in found] == ["github", "private_key", "google"]


@pytest.mark.parametrize("pattern", ["(ab|a)*b?", "a{2,}b", "[^a]b+", "(?i:aB)c?", "a.b"])
def test_automaton_accepts_what_the_expression_does(pattern):
    rng, automaton = random.Random(1), Automaton([pattern])
    for _ in range(500):
        data = random_text(rng, "abcAB\n", 6).encode()
        state = 0
        for b in data:
            state = automaton.table[state, b]
        if data:
            assert bool(automaton.accepts[state]) == bool(re.fullmatch(pattern.encode(), data))


def test_plain_identifiers_equal_regular_expressions():
    rng = random.Random(3)
    parts = ["a", "@", "b.c", ".", "-", " ", "+1", "(", "555", "4111111111111111", "1234", "256", "12.3", "0", "é",
             "x@y.zz", "+", "\n", "%", "10.0.0.1", ")"]

    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    for _ in range(4000):
        text = random_text(rng, parts, 12)
        assert pii.plain_identifiers(text) == {
            "email": [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)],
            "ip": [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                   if all(int(p) <= 255 for p in m[0].split("."))],
            "card": [m.span() for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
                     if 16 <= len(digits(m)) <= 19 and pii._luhn(digits(m))],
            "phone": [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]}


@pytest.mark.parametrize("text, masked", [  # made-up identifiers
    ("write jo.e [at] mail (dot) example dot com now", "write [email] now"),
    ("call plus one five five five one two three four five six seven", "call [phone]"),
    ("bоb@exаmple.com and ４１１１ 1111 1111 1111", "[email] and [card]"),
    ("we meet at noon dot. one two three", "we meet at noon dot. one two three"),
    ("ask john dot smith@example.com", "ask [email]"),
    ("ask jane at example.com, or bob@example dot com", "ask [email], or [email]"),
    ("look at example dot com or at example.com", "look at example dot com or at example.com"),
])
def test_disguised_identifiers_map_back_to_the_source(text, masked):
    assert pii.masked(text) == masked


def test_quality_measures():
    rng = random.Random(2)
    for _ in range(3000):
        text = random_text(rng, ["a", "b", "é", " ", " ", "\n", "\n", "\x85", "\xa0", "#", "|", "c d", "a b c", "\r"], 25)
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        threes = Counter(zip(words, words[1:], words[2:]))
        inside = {i + j for i in range(len(words) - 2) if threes[tuple(words[i:i + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert quality.measure_text(text)[:5] == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_benchmark_search_finds_every_window():
    rng = random.Random(5)
    for _ in range(400):
        words = ["a", "B", "é", "c1", "D-d", "zz"][:rng.randint(1, 6)]
        items = [(str(i), " ".join(rng.choices(words, k=rng.randint(0, 7)))) for i in range(rng.randint(0, 5))]
        texts = [decontamination.words_of(" ".join(rng.choices([*words, "q"], k=rng.randint(0, 20)))) for _ in range(4)]
        for text, (stretches, found, _) in zip(texts, decontamination.BenchmarkBlock(items, 3).search(texts)):
            hits, expected = set(), set()
            for item, value in items:
                own = decontamination.words_of(value)
                size = min(3, len(own))
                for i in range(len(own) - size + 1 if own else 0):
                    for at in range(len(text) - size + 1):
                        if text[at:at + size] == own[i:i + size]:
                            hits |= set(range(at, at + size))
                            expected.add(item)
            assert found == expected
            assert {x for i in range(0, len(stretches), 2) for x in range(*stretches[i:i + 2])} == hits


def test_covering_masks_hide_any_few_bits():
    masks, rng = simhash.covering_masks(4), random.Random(1)
    for _ in range(3000):
        bits = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not mask & bits for mask in masks)


def test_texts_that_share_fifty_words_share_a_selected_line():
    rng = random.Random(4)
    for size in (1, 2, 5, 1000) * 40:
        def some(n):
            return [f"w{rng.randrange(size)}" for _ in range(n)]
        run = some(50)
        texts = [" ".join(some(rng.randint(0, 90)) + run + some(rng.randint(0, 90))).encode() for _ in range(2)]
        a, b = (set(line_dedup.selected_lines(line_dedup.words_of(t)[1])[1].tolist()) for t in texts)
        assert a & b


def test_selected_lines_do_not_depend_on_other_texts():
    rng = random.Random(6)
    texts = [" ".join(rng.choice(["a", "b", f"w{rng.randrange(500)}"]) for _ in range(rng.choice([0, 3, 26, 30, 51, 200]))).encode()
             for _ in range(200)]
    starts, words = line_dedup.words_of(b"\n".join(texts))
    begins = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts[:-1])]))
    places, hashes = line_dedup.selected_lines(words, begins)
    owner = np.searchsorted(begins, places, side="right") - 1
    for i, text in enumerate(texts):
        alone = line_dedup.selected_lines(line_dedup.words_of(text)[1])
        assert (places[owner == i] - begins[i]).tolist() == alone[0].tolist()
        assert hashes[owner == i].tolist() == alone[1].tolist()


def check_shares(blocks, weights):
    """At any slot each source has had its ideal share to within one block, also after others have run out."""
    slots = mixing.fair_slots(blocks, weights)
    total = sum(blocks.values())
    assert sorted(np.concatenate([*slots.values(), []]).tolist()) == list(range(total))
    left, shares, now, at = dict(blocks), {s: [(0.0, 0.0)] for s in blocks}, 0.0, 0.0
    while any(left.values()):
        flowing = {s: weights[s] for s, n in left.items() if n > 0}
        whole = sum(flowing.values())
        step = min(left[s] * whole / w for s, w in flowing.items())
        now += step
        for s in blocks:
            given = step * flowing.get(s, 0) / whole
            shares[s].append((now, shares[s][-1][1] + given))
            left[s] = 0 if left[s] - given < 1e-6 else left[s] - given
    times = np.arange(total + 1)
    for s, own in slots.items():
        ideal = np.interp(times, *zip(*shares[s]))
        assert (abs(np.searchsorted(own, times) - ideal) < 1.001).all()


def test_every_stretch_keeps_to_the_weights_within_one_block():
    rng = random.Random(7)
    for _ in range(300):
        blocks = {f"s{i}": rng.randint(0, 200) for i in range(rng.randint(1, 12))}
        check_shares(blocks, {s: rng.choice([rng.random() + 0.01, rng.randint(1, 9)]) for s in blocks})


@pytest.mark.parametrize("blocks, weights", [
    ({"a": 62_500, "b": 6_250}, {"a": 1_000_000 ** 0.5, "b": 100_000 ** 0.5}),
    ({"a": 90_000, "b": 9}, {"a": 0.9999, "b": 0.0001}),
    ({"a": 90_000, "b": 30_000, "c": 1}, {"a": 0.7, "b": 0.3, "c": 1e-9}),
    ({f"s{i}": 2 + i % 5 for i in range(3000)}, {f"s{i}": 1.0 + i % 7 for i in range(3000)}),
])
def test_long_mixtures_keep_to_the_given_weights(blocks, weights):
    if len(blocks) > 100:
        slots = mixing.fair_slots(blocks, weights)
        assert sorted(np.concatenate(list(slots.values())).tolist()) == list(range(sum(blocks.values())))
        times = mixing.ideal_times(blocks, weights)
        assert all((own + 1 <= np.ceil(times[s][1:])).all() and (own >= np.floor(times[s][:-1])).all() for s, own in slots.items())
    else:
        check_shares(blocks, weights)
