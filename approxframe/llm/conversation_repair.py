"""Repairing the structure of conversations with the cheapest edits.

A well-formed conversation is empty, or an optional system turn followed by user and assistant turns in alternation. Each
turn can be kept, given another role or deleted, and empty turns can be inserted. The cheapest edits are a shortest
path through a lattice of turns and last roles, searched from both ends (bidirectional Dijkstra).

Conversations of any length are repaired whole. Turns are dealt to tasks in order, so one conversation may span many
tasks; a stretch of it is searched for every pair of roles before and after it, and stretches are joined like
links of a chain. The last step reads each conversation's texts in order, batch by batch, to write the
repaired text's digest: the one step in which a conversation passes through a single task, since such a
digest can only be computed in order.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from approxframe.llm.columns import use_small_batches

#: The roles that may follow each last role; nothing comes before the first turn.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Last roles with which a conversation may end.
ENDINGS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5

_SPACE = " \t\n\x0b\f\r"
#: Turns that are searched together.
STRETCH = 256

Answer = tuple[int, str]
#: The cheapest edits of a stretch by the last role before it and after it.
Table = dict[tuple[str, str], Answer]


@lru_cache(maxsize=None)
def _edits(turn: str) -> list[tuple[str, int, str, str]]:
    """Every edit of a turn as (letter, cost, last role before, last role after).

    A turn is written as its role's initial, with ``~`` where its text is cut short, or ``-`` where it must go.
    """
    edits = [("D", DELETE, last, last) for last in FOLLOWING]
    if turn != "-":
        extra = TRUNCATED if turn.endswith("~") else 0
        for last, roles in FOLLOWING.items():
            edits += [("K", extra, last, role) for role in roles if role == turn[0]]
            edits += [("R", REROLE + extra, last, role) for role in roles if role in ROLES]
    return edits


@lru_cache(maxsize=None)
def _steps(turn: str | None, forward: bool) -> dict[str, list[tuple[str, int, str]]]:
    """The edits of a turn by the role they start from, or by the one they lead to; without a turn, insertions."""
    if turn is None:
        edits = [("I", INSERT, last, role) for last, roles in FOLLOWING.items() for role in roles if role in ROLES]
    else:
        edits = _edits(turn)
    steps: dict[str, list] = {last: [] for last in FOLLOWING}
    for letter, cost, before, after in edits:
        steps[before if forward else after].append((letter, cost, after if forward else before))
    return steps


def cheapest_edits(turns: list[str], start: str, ends: tuple[str, ...]) -> Answer | None:
    """Cost and letters of the cheapest edits that lead from last role ``start`` to one of ``ends``.

    Two heaps grow from both ends of the lattice until no crossing of equal cost is left; of the cheapest
    edits, those with the least letters in ASCII order are returned. Nodes of equal cost are settled in the order of
    turns passed, so a node's letters are final when it is.
    """
    size = len(turns)
    found = ({(0, start): (0, "")}, {(size, end): (0, "") for end in ends})
    heaps = ([(0, 0, 0, start)], [(0, 0, size, end) for end in ends])
    settled: tuple[set, set] = (set(), set())
    least = float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= least:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        forward, mine, other = side == 0, found[side], found[1 - side]
        cost, passed, at, last = heapq.heappop(heaps[side])
        if (at, last) in settled[side]:
            continue
        settled[side].add((at, last))
        letters = mine[at, last][1]
        if (at, last) in other:
            least = min(least, cost + other[at, last][0])
        options = [(at, passed, step) for step in _steps(None, forward)[last]]
        if forward and at < size:
            options += [(at + 1, passed + 1, step) for step in _steps(turns[at], True)[last]]
        elif not forward and at > 0:
            options += [(at - 1, passed + 1, step) for step in _steps(turns[at - 1], False)[last]]
        for place, count, (letter, price, role) in options:
            answer = (cost + price, letters + letter if forward else letter + letters)
            known = mine.get((place, role))
            if known is None or answer < known:
                mine[place, role] = answer
                if known is None or answer[0] < known[0]:
                    heapq.heappush(heaps[side], (answer[0], count, place, role))
                if (place, role) in other:
                    least = min(least, answer[0] + other[place, role][0])
    return min(((a[0] + found[1][node][0], a[1] + found[1][node][1]) for node, a in found[0].items() if node in found[1]),
               default=None)


def search_stretch(turns: list[str]) -> Table:
    """The cheapest edits of a stretch for every last role before it and after it."""
    answers = {(a, b): cheapest_edits(turns, a, (b,)) for a in FOLLOWING for b in FOLLOWING}
    return {pair: answer for pair, answer in answers.items() if answer is not None}


def chained(first: Table, second: Table) -> Table:
    """The cheapest edits of two neighbouring stretches together.

    Equally cheap edits of a stretch never begin with each other, so the least letters of both make the least of all.
    """
    out: Table = {}
    for (a, b), (cost, letters) in first.items():
        for c in FOLLOWING:
            if (b, c) in second:
                answer = (cost + second[b, c][0], letters + second[b, c][1])
                out[a, c] = min(out.get((a, c), answer), answer)
    return out


def chain(tables: list[Table]) -> Table:
    """The cheapest edits of several stretches in a row, joined in pairs so that no long one is copied often."""
    while len(tables) > 1:
        tables = [chained(*tables[i:i + 2]) if i + 1 < len(tables) else tables[i] for i in range(0, len(tables), 2)]
    return tables[0]


class Part:
    """What is known of neighbouring turns of one conversation: fault counts, turn numbers, end roles and edits."""

    def __init__(self) -> None:
        self.blank = self.duplicate = self.truncated = self.illegal = self.numbers = 0
        self.low = self.high = None
        self.first = self.last = None
        self.waiting: list[str] = []
        self.tables: list[tuple[int, Table]] = []

    def add(self, number: int | None, initial: str, fault: str, is_first: bool, copies: int) -> None:
        """Take in the copies of one turn; ``is_first`` tells whether its message is new to the conversation."""
        repeated = 0 if fault == "blank" else copies - is_first
        self.blank += copies if fault == "blank" else 0
        self.duplicate += repeated
        self.truncated += fault == "truncated" and is_first
        self.illegal += (self.last is not None and self.last + initial not in ("su", "ua", "au")) + copies - 1
        self.first, self.last = self.first if self.first is not None else initial, initial
        if number is not None and number != self.high:
            self.numbers += 1
            self.low, self.high = number if self.low is None else self.low, number
        if fault != "blank" and is_first:
            self.waiting.append((initial or "?") + ("~" if fault == "truncated" else ""))
            copies -= 1
        while copies > 0:
            some = min(copies, STRETCH)
            self.waiting += ["-"] * some
            copies -= some
            self._search_full_stretches()
        self._search_full_stretches()

    def _search_full_stretches(self) -> None:
        while len(self.waiting) > STRETCH:
            self._push(1, search_stretch(self.waiting[:STRETCH]))
            del self.waiting[:STRETCH]

    def _push(self, weight: int, table: Table) -> None:
        """Add a table at the end, joining tables of equal weight so that no long one is copied often."""
        while self.tables and self.tables[-1][0] <= weight:
            before = self.tables.pop()
            weight, table = weight + before[0], chained(before[1], table)
        self.tables.append((weight, table))

    def table(self, is_whole: bool) -> Table:
        """The cheapest edits of all turns. A whole conversation begins without a last role."""
        if is_whole and not self.tables:
            answer = cheapest_edits(self.waiting, "", ENDINGS)
            return {("", ""): answer} if answer else {}
        return chain([t for _, t in self.tables] + ([search_stretch(self.waiting)] if self.waiting else []))

    def packed(self, is_whole: bool) -> dict:
        table = self.table(is_whole)
        return {"counts": [self.blank, self.duplicate, self.truncated, self.illegal, self.numbers, self.low, self.high],
                "roles": [self.first, self.last], "pairs": [f"{a or '.'}{b or '.'}" for a, b in table],
                "costs": [cost for cost, _ in table.values()], "audits": [letters for _, letters in table.values()]}


_PART = "struct<counts:array<bigint>,roles:array<string>,pairs:array<string>,costs:array<bigint>,audits:array<string>>"


def _joined_parts(parts: list[dict]) -> tuple[list[int], Answer]:
    """Gaps and fault counts (gaps, blank, duplicate, truncated, illegal), cost and audit of a conversation."""
    blank = duplicate = truncated = illegal = numbers = 0
    low = high = last = None
    tables = []
    for part in parts:
        b, d, t, i, n, part_low, part_high = part["counts"]
        blank, duplicate, truncated = blank + b, duplicate + d, truncated + t
        illegal += i + (last is not None and last + part["roles"][0] not in ("su", "ua", "au"))
        last = part["roles"][1]
        if part_low is not None:
            numbers += n - (part_low == high)
            low, high = part_low if low is None else low, part_high
        answers = zip(part["costs"], part["audits"])
        tables.append({(pair[0].strip("."), pair[1].strip(".")): answer for pair, answer in zip(part["pairs"], answers)})
    gaps = 0 if low is None else high - low + 1 - numbers
    edits = chain(tables) if tables else {}
    best = min((edits["", end] for end in ENDINGS if ("", end) in edits), default=(0, ""))
    return [gaps, blank, duplicate, truncated, illegal], best


class Rewriter:
    """Applies an audit to turns given in order, and keeps the digest of the repaired text."""

    def __init__(self, audit: str) -> None:
        self.audit, self.at, self.last = audit, 0, ""
        self.digest, self.is_empty = hashlib.sha256(), True

    def _write(self, role: str, text: str) -> None:
        line = f"{role}:{text}" if self.is_empty else f"\n{role}:{text}"
        self.digest.update(line.encode("utf-8", "surrogatepass"))
        self.is_empty = False

    def _next_role(self) -> str:
        self.last = "a" if self.last == "u" else "u"
        return ROLES[self.last]

    def insertions(self) -> None:
        while self.audit[self.at:self.at + 1] == "I":
            self._write(self._next_role(), "")
            self.at += 1

    def turn(self, role: str, text: str) -> None:
        self.insertions()
        letter = self.audit[self.at]
        self.at += 1
        if letter == "K":
            self.last = role[:1]
            self._write(role, text)
        elif letter == "R":
            self._write(self._next_role(), text)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _search(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Search the conversations of one task; those at its edges may go on in other tasks."""
    done: list[dict] = []
    part, key, begin, is_edge, is_new = None, None, None, True, None

    def finish(edge: bool) -> None:
        done.append(dict(zip(schema.names, [key[0], *begin, part.packed(is_whole=not edge)])))

    for conv, number, role, digest, is_line, fault, copies in _rows(batches):
        if not is_line:
            is_new = (conv, number, role, digest)
            continue
        if part is None or key[0] != conv:
            if part is not None:
                finish(is_edge)
                is_edge = False
                if len(done) >= 1000:
                    yield pa.RecordBatch.from_pylist(done, schema)
                    done.clear()
            part, key, begin = Part(), (conv,), (number, role, digest)
        part.add(number, role[:1], fault, is_new == (conv, number, role, digest), copies)
    if part is not None:
        finish(True)
    if done:
        yield pa.RecordBatch.from_pylist(done, schema)


def _rewrite(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Join each conversation's parts, then run through its texts."""
    done: list[list] = []
    conv, parts, answer, writer = None, None, None, None

    def begin() -> None:
        nonlocal answer, writer
        answer = _joined_parts(parts)
        writer = Rewriter(answer[1][1])

    def finish() -> None:
        if writer is None:
            begin()
        writer.insertions()
        done.append([conv, *answer[0], *answer[1], writer.digest.hexdigest()])

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)

    for this, step, role, text, part in _rows(batches):
        if parts is None or this != conv:
            if parts is not None:
                finish()
                if len(done) >= 1000:
                    yield batch()
                    done.clear()
            conv, parts, answer, writer = this, [], None, None
        if step == 1:
            parts.append(part)
        elif step == 2:
            if writer is None:
                begin()
            writer.turn(role, text)
    if parts is not None:
        finish()
    if done:
        yield batch()


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest edits that repair it and the repaired text's SHA-256.

    Turns go by number, null numbers first; turns of one number go by role and a digest of their text. A null role or text
    counts as one space. A turn's first fault counts: blank (white space only), duplicate (role and text seen
    earlier) or truncated (its last other character is not ``.``, ``!`` or ``?``). ``gaps`` counts missing turn
    numbers and ``illegal`` neighbours whose roles may not follow each other.

    ``audit`` has a letter per edit: Keep (free), Rerole to user or assistant (1), Delete (2, a must for blank and duplicate
    turns) and Insert an empty turn (5). A truncated turn that stays costs 5 more. Ids in ``conversations`` get a row even
    without turns, with zeros, an empty audit and the digest of nothing. A null id is a conversation of its own.
    """
    use_small_batches()
    id_type = turns.schema[conv].dataType.simpleString()
    trimmed = F.rtrim(F.col("text"), F.lit(_SPACE))
    fault = (F.when(trimmed == "", "blank").when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise(""))
    rows = turns.select(F.col(conv).alias("conv"), F.col(turn).cast("bigint").alias("number"),
                        F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.coalesce(F.col(text), F.lit(" ")).alias("text"))
    rows = rows.withColumn("digest", F.md5("text"))
    narrow = rows.select("conv", "number", "role", "digest", fault.alias("fault"))
    lines = narrow.groupBy("conv", "number", "role", "digest", "fault").agg(F.count("*").alias("copies"))
    # Where each message comes first: a struct, because a least value would pass over null numbers.
    firsts = (narrow.groupBy("conv", "role", "digest").agg(F.min(F.struct("number")).alias("least"))
              .select("conv", "least.number", "role", "digest"))
    order = ["conv", "number", "role", "digest"]
    ordered = (lines.select(*order, F.lit(True).alias("is_line"), "fault", "copies")
               .unionByName(firsts.withColumn("is_line", F.lit(False)), allowMissingColumns=True)
               .repartitionByRange(*order).sortWithinPartitions(*order, "is_line"))
    key_fields = f"conv {id_type}, number bigint, role string, digest string"
    parts = _apply(ordered, _search, f"{key_fields}, part {_PART}")

    ids = (conversations if conversations is not None else turns.limit(0)).select(F.col(conv).alias("conv")).distinct()
    steps = (rows.withColumn("step", F.lit(2)).unionByName(parts.withColumn("step", F.lit(1)), allowMissingColumns=True)
             .unionByName(ids.withColumn("step", F.lit(0)), allowMissingColumns=True))
    streamed = (steps.repartition("conv").sortWithinPartitions("conv", "step", "number", "role", "digest")
                .select("conv", "step", "role", "text", "part"))
    return _apply(streamed, _rewrite, f"`{conv}` {id_type}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, "
                                      "illegal bigint, cost bigint, audit string, repaired_sha256 string")


def _apply(df: DataFrame, function, schema: str) -> DataFrame:
    """Run ``function`` over the batches of each task, giving it the Arrow form of ``schema``."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    fields = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(lambda batches: function(batches, fields), schema)
