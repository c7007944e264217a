"""Repairs of small made-up conversations against all possible edits."""

import hashlib
import itertools
import random
import re

from approxframe.llm import conversation_repair
from approxframe.llm.conversation_repair import cheapest_edits, repair_conversations


def brute_force(rows):
    """The cheapest audit of a few ordered turns by trying all, with counts and the repaired text."""
    seen, faults = set(), []
    for _, role, text in rows:
        if not text.strip(" \t\n\v\f\r"):
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        else:
            fault = "" if text.rstrip(" \t\n\v\f\r")[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
    best = None
    for inserted in range(2):  # deleting four turns is cheaper than inserting two
        for letters in itertools.product("DIKR", repeat=len(rows) + inserted):
            if letters.count("I") != inserted:
                continue
            for roles in itertools.product("ua", repeat=letters.count("I") + letters.count("R")):
                new, left, cost, out = iter(roles), iter(zip(rows, faults)), 0, []
                for letter in letters:
                    if letter == "I":
                        out.append(({"u": "user", "a": "assistant"}[next(new)], ""))
                        cost += 5
                        continue
                    (_, role, text), fault = next(left)
                    if letter == "D":
                        cost += 2
                        continue
                    cost += 1000 * (fault in ("blank", "duplicate")) + 5 * (fault == "truncated") + (letter == "R")
                    out.append((role if letter == "K" else {"u": "user", "a": "assistant"}[next(new)], text))
                if re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in out)):
                    answer = cost, "".join(letters), "\n".join(f"{r}:{t}" for r, t in out)
                    best = min(best or answer, answer)
    numbers = [n for n, _, _ in rows if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, best[0], best[1],
            hashlib.sha256(best[2].encode()).hexdigest())


def made_up(rng, most):
    roles, texts = ["user", "assistant", "system", " ", "other"], ["Yes.", "No!", "and", " \n", "", "Well?\t", "é"]
    rows = [(rng.choice([None, *range(6)]), rng.choice(roles[:3] if rng.random() < 0.8 else roles), rng.choice(texts))
            for _ in range(rng.randint(0, most))]
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).hexdigest()))


def test_repairs_equal_brute_force(spark):
    rng = random.Random(5)
    talks = {i: made_up(rng, 4) for i in range(120)} | {None: made_up(rng, 3)}
    turns = [(i, *row, "extra") for i, rows in talks.items() for row in rows]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, part string")
    ids = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in repair_conversations(df, ids).collect()}
    assert len(found) == len(talks)
    for i, rows in talks.items():
        assert found[i] == brute_force(rows), rows


def test_stretches_are_chained_to_the_whole_search(monkeypatch):
    monkeypatch.setattr(conversation_repair, "STRETCH", 3)
    rng = random.Random(6)
    for _ in range(300):
        part, turns = conversation_repair.Part(), []
        for i in range(rng.randint(4, 30)):
            initial, fault, copies = rng.choice("suax"), rng.choice(["", "truncated", "blank"]), rng.choice([1, 1, 4])
            part.add(i, initial, fault, True, copies)
            turns += ["-"] * (copies - 1) + ["-"] if fault == "blank" else [initial + "~" * (fault != "")] + ["-"] * (copies - 1)
        table = part.table(is_whole=False)
        assert min(table["", e] for e in ("", "a") if ("", e) in table) == cheapest_edits(turns, "", ("", "a"))


def test_a_conversation_that_spans_many_tasks(spark):
    # A made-up talk of 6,000 turns, a third of them copies of one message, beside many short ones.
    def talk(i):
        return [(i, n, ("user", "assistant")[n % 2], f"Turn {n}." if n % 3 else "Yes.") for n in range(6000 if i == 7 else 4)]

    rows = [row for i in range(300) for row in talk(i)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in repair_conversations(df.repartition(8)).collect()}
    turns, seen = [], set()
    for _, _, role, text in talk(7):
        turns.append("-" if (role, text) in seen else role[0])
        seen.add((role, text))
    cost, audit = cheapest_edits(turns, "", ("", "a"))
    assert (found[7].cost, found[7].audit, found[7].duplicate) == (cost, audit, turns.count("-"))
    assert len(found) == 300 and found[8].audit == cheapest_edits(["u", "a", "u", "a"], "", ("", "a"))[1]


def test_null_and_missing_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    df = spark.createDataFrame([(1, None, None, None), (1, None, None, "Hi."), (2, 1, "user", "x" * 3_000_000 + ".")], schema)
    found = {r.conv_id: r for r in repair_conversations(df).collect()}
    assert (found[1].gaps, found[1].blank, found[1].illegal, found[1].audit) == (0, 1, 1, "DD")
    assert found[2].audit == "D" and repair_conversations(df.limit(0)).count() == 0
    empty = repair_conversations(df.limit(0), df).collect()
    assert {(r.conv_id, r.cost, r.audit, r.repaired_sha256) for r in empty} == {
        (i, 0, "", hashlib.sha256(b"").hexdigest()) for i in (1, 2)}
