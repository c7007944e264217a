"""Finding secrets in text with one automaton for all rules.

The rules are compiled into one minimal automaton that reads each text once, from its end to its
start, and reports at which bytes a match of which rule begins. From the leftmost beginning the
rule's own automaton then reads forward to the longest match, and the search goes on behind it.
Texts without a beginning cost no more than that one pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from approxframe.llm.automaton import Automaton
from approxframe.llm.columns import text_function
from approxframe.llm.spans import character_offsets, digest, joined


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and the least length of a match (or of its assigned value)."""

    kind: str
    pattern: str
    least: int = 0
    of_value: bool = False

    def holds(self, match: bytes) -> bool:
        if self.of_value:
            match = match[min(i for i in (match.find(b":"), match.find(b"=")) if i >= 0) + 1:].lstrip(b" ")
            match = match[1:] if match[:1] in (b"'", b'"') else match
        return len(match) >= self.least


#: Rules that every scan reports in its counts, then the formats of well-known services' credentials.
BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", 12, True),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
SERVICE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"(ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abpr]-[A-Za-z0-9-]+", 20),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
)
RULES = BASE_RULES + SERVICE_RULES


class Scanner:
    """All rules compiled: where matches begin, and each rule's way from there to its longest match."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        combined = Automaton([r.pattern for r in rules], anywhere=True, backwards=True)
        self.rows = self._linked(combined)
        self.forward = [Automaton([r.pattern]) for r in rules]

    @staticmethod
    def _linked(automaton: Automaton) -> list:
        """The transition arrays as lists that hold the next lists, with the accepted rules last."""
        rows = [[None] * 256 + [int(x)] for x in automaton.accepts]
        for row, targets in zip(rows, automaton.table.tolist()):
            row[:256] = [rows[t] for t in targets]
        return rows

    def spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """All matches as (start, rule number, end) in bytes: leftmost, longest, and apart within a rule."""
        row, begins = self.rows[0], []
        for i, b in enumerate(reversed(data)):
            row = row[b]
            if row[256]:
                begins.append((len(data) - 1 - i, row[256]))
        found, free = [], [0] * len(self.rules)
        for start, matched in reversed(begins):
            for k, rule in enumerate(self.rules):
                if matched >> k & 1 and start >= free[k]:
                    free[k] = self._end(self.forward[k], data, start)
                    if rule.holds(data[start:free[k]]):
                        found.append((start, k, free[k]))
        return found

    @staticmethod
    def _end(automaton: Automaton, data: bytes, at: int) -> int:
        table, accepts, dead = automaton.table, automaton.accepts, automaton.dead
        state, end = 0, at
        while at < len(data) and state != dead:
            state = table[state, data[at]]
            at += 1
            if accepts[state]:
                end = at
        return end


@cache
def _scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def scan_text(text: str, rules: tuple[Rule, ...] = RULES) -> list[tuple[str, int, int]]:
    """The secrets of one text as (kind, start, end), offsets in characters, by start and then by rule."""
    data = text.encode("utf-8", "surrogatepass")
    found = _scanner(rules).spans(data)
    offsets = character_offsets(data, [x for start, _, end in found for x in (start, end)])
    return [(rules[k].kind, offsets[start], offsets[end]) for start, k, end in found]


def find_secrets(text: Column | str) -> Column:
    """The secrets of a text column as ``array<struct<kind, start, end>>``; null texts have none."""
    scan = text_function(lambda t: (scan_text(t),), "spans array<struct<kind: string, start: int, end: int>>")
    return scan(F.col(text) if isinstance(text, str) else text)["spans"]


def secrets_report(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets of every whole text: counts of the base kinds, their spans' digest, and all spans.

    ``spans`` joins ``kind:start:end`` with commas, by start and then in rule order, offsets in
    characters and the end exclusive. ``base_sha256`` is the SHA-256 of the same text over the base
    kinds alone. Null and empty texts have no spans.
    """
    base = {r.kind for r in BASE_RULES}

    def summary(value: str) -> tuple:
        spans = scan_text(value)
        kinds = [s[0] for s in spans]
        return (*(kinds.count(r.kind) for r in BASE_RULES), digest(s for s in spans if s[0] in base), joined(spans))

    counts = ", ".join(f"n_{r.kind} long" for r in BASE_RULES)
    report = text_function(summary, f"{counts}, base_sha256 string, spans string")
    return docs.select(F.col(id), report(F.col(text)).alias("found")).select(id, "found.*")
