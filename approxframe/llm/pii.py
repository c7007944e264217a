"""Personal data in text, also where it is disguised.

Plain identifiers (e-mail and IP addresses, payment cards, phone numbers) are found as they stand.
Then three transducers rewrite what disguises use, each keeping for every character of its output
the source span that it came from: letters and digits that only look like ASCII, ``at`` and ``dot``
written as words or in brackets, and digits written as words. Identifiers found in the rewritten text
are mapped back through those spans, so every result names characters of the source.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from approxframe.llm.columns import text_function
from approxframe.llm.spans import digest, joined

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Cyrillic and Greek letters that look like the Latin letters below them.
_LOOKALIKES = str.maketrans("абеіјорсухѕԁһкмтАВЕІЈОРСУХЅНКМТαονιρΑΒΕΗΙΚΜΝΟΡΤΥΧΖ",
                            "a6eijopcyxsdhkmtABEIJOPCYXSHKMTaovipABEHIKMNOPTYXZ")
_DIGITS = {word: str(i) for i, word in enumerate(
    "zero one two three four five six seven eight nine".split())} | {"oh": "0"}

_BRACKETS = re.compile(r"\s*(?:\[\s*(at|dot)\s*\]|\(\s*(at|dot)\s*\)|\{\s*(at|dot)\s*\}|<\s*(at|dot)\s*>)\s*", re.I)
_WORDS = re.compile(r"(?<=[A-Za-z0-9_%+-])\s+at\s+(?=[A-Za-z0-9-]+(?:\s+dot\s+[A-Za-z0-9-]+)+\b|(?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,}\b)|"
                    r"(?<=[A-Za-z0-9-])\s+dot\s+(?=[A-Za-z0-9-])", re.I)
#: Words that stand before ``at`` and a web site more often than a name does.
_NOT_NAMES = frozenset("all and are available be been buy check contact details directly download find found free "
                       "get go help her here him hosted in info information is it join learn live look looked looking looks me "
                       "meet more now off on online or order out page pages people project read register see shop sign site so "
                       "sold store team that them these this those today up us visit was watch we website were work works you".split())
#: Lower-case forms without which a text has no disguise of that sort; quick to search for.
_BRACKETED = re.compile(r"[\[({<]\s*(?:at|dot)\s*[\])}>]")
_AT_DOMAIN = re.compile(r"\sat\s+(?:[a-z0-9-]++\.)+[a-z]{2,}")
_NUMBER_WORDS = re.compile(rf"(?:{'|'.join(_DIGITS)})[\x20-]+(?:{'|'.join(_DIGITS)})\b|plus\s")
_SPELLED = re.compile(rf"\b(?:{'|'.join(_DIGITS)})(?:[\x20-]+(?:{'|'.join(_DIGITS)}))+\b|\bplus(?=\s+(?:{'|'.join(_DIGITS)}|[0-9])\b)",
                      re.I)
_GAP_AFTER_PLUS = re.compile(r"(?<=\+)\s+(?=[0-9])")
_DIGIT_WORD = re.compile(r"[a-z]+", re.I)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            yield start, m.end()
            free = m.end()


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def plain_identifiers(text: str) -> dict[str, list[tuple[int, int]]]:
    """The undisguised identifiers of a text by kind: leftmost, longest and apart within a kind."""
    def digits(m: re.Match) -> str:
        return re.sub(r"[^0-9]", "", m[0])

    def small_parts(m: re.Match) -> bool:
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))

    return {
        "email": list(_emails(text)) if "@" in text else [],
        "ip": [m.span() for m in _IP.finditer(text) if small_parts(m)],
        "card": [m.span() for m in _CARD.finditer(text) if 16 <= len(digits(m)) <= 19 and _luhn(digits(m))],
        "phone": [m.span() for m in _PHONE.finditer(text) if 8 <= len(digits(m)) <= 15] if "+" in text else [],
    }


class Rewritten:
    """A rewritten text that knows the source span of each of its characters."""

    def __init__(self, text: str):
        self.text = text
        self.starts = self.ends = None

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The source characters behind the rewritten characters from ``start`` to ``end``."""
        return (start, end) if self.starts is None else (self.starts[start], self.ends[end - 1])

    def rewrite(self, pattern: re.Pattern, output: Callable[[re.Match], list[tuple[str, int, int]]]) -> None:
        """Replace every match by ``output``'s characters, each with its span in the current text."""
        text, starts, ends, at = [], [], [], 0
        old_starts = self.starts or range(len(self.text))
        old_ends = self.ends or range(1, len(self.text) + 1)
        for m in pattern.finditer(self.text):
            text.append(self.text[at:m.start()])
            starts += old_starts[at:m.start()]
            ends += old_ends[at:m.start()]
            for c, a, b in output(m):
                text.append(c)
                starts.append(old_starts[a])
                ends.append(old_ends[b - 1])
            at = m.end()
        if at:
            self.text = "".join([*text, self.text[at:]])
            self.starts, self.ends = [*starts, *old_starts[at:]], [*ends, *old_ends[at:]]


@lru_cache(maxsize=65_536)
def _ascii_letter(c: str) -> str:
    plain = unicodedata.normalize("NFKC", c).translate(_LOOKALIKES)
    return plain if len(plain) == 1 and plain.isascii() else c


def _ascii_form(text: str) -> str:
    """Look-alike letters and digits as ASCII, one character for one; all others stay."""
    odd = {ord(c): _ascii_letter(c) for c in set(text) if not c.isascii() and _ascii_letter(c) != c}
    return text.translate(odd) if odd else text


def _as_sign(m: re.Match) -> list[tuple[str, int, int]]:
    word = next((g for g in m.groups() if g), m[0].strip()) if m.re is _BRACKETS else m[0].strip()
    if m.re is _WORDS and word.lower() == "at":
        before = re.search(r"[a-z]+\Z", m.string[max(0, m.start() - 20):m.start()].lower())
        if before and before[0] in _NOT_NAMES:
            return [(m.string[i], i, i + 1) for i in range(*m.span())]
    return [("@" if word.lower() == "at" else ".", *m.span())]


def _as_digits(m: re.Match) -> list[tuple[str, int, int]]:
    if m[0].lower() == "plus":
        return [("+", *m.span())]
    return [(_DIGITS[w[0].lower()], m.start() + w.start(), m.start() + w.end()) for w in _DIGIT_WORD.finditer(m[0])]


def _disguised(text: str) -> Rewritten | None:
    """The text without disguises, or None where it has none."""
    plain = text if text.isascii() else _ascii_form(text)
    result = Rewritten(plain)
    lower = plain.lower()
    if _BRACKETED.search(lower):
        result.rewrite(_BRACKETS, _as_sign)
    if "dot" in lower or _AT_DOMAIN.search(lower):
        result.rewrite(_WORDS, _as_sign)
    if _NUMBER_WORDS.search(lower):
        result.rewrite(_SPELLED, _as_digits)
        result.rewrite(_GAP_AFTER_PLUS, lambda m: [])
    return None if result.text == text else result


def disguised_identifiers(text: str, plain: dict[str, list[tuple[int, int]]]) -> dict[str, list[tuple[int, int]]]:
    """Identifiers that only the rewritten text shows, by kind.

    They overlap none of ``plain``, or hold every one that they overlap and more: a partly disguised identifier.
    """
    clear = _disguised(text)
    if clear is None:
        return {}
    found = {}
    for kind, spans in plain_identifiers(clear.text).items():
        found[kind], k, taken = [], 0, plain[kind]
        for start, end in (clear.source(*s) for s in spans):
            while k < len(taken) and taken[k][1] <= start:
                k += 1
            inside = [t for t in taken[k:k + end - start] if t[0] < end]
            if all(start <= a and b <= end and (a, b) != (start, end) for a, b in inside):
                found[kind].append((start, end))
    return found


def identifiers(text: str) -> list[tuple[str, int, int]]:
    """All identifiers of a text, plain and disguised, as (kind, start, end), by kind and then by start."""
    plain = plain_identifiers(text)
    hidden = disguised_identifiers(text, plain)
    return [(kind, *span) for kind in KINDS for span in sorted(plain[kind] + hidden.get(kind, []))]


def personal_data_report(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data of every whole text: counts, a digest and all spans.

    ``n_email`` to ``n_phone`` and ``base_sha256`` cover plain identifiers, ``n_disguised`` counts
    the others, and ``spans`` has both, as ``kind:start:end`` by kind and start. Null and empty
    texts have none.
    """
    def summary(value: str) -> tuple:
        plain = plain_identifiers(value)
        hidden = disguised_identifiers(value, plain)
        base = [(kind, *span) for kind in KINDS for span in plain[kind]]
        every = [(kind, *span) for kind in KINDS for span in sorted(plain[kind] + hidden.get(kind, []))]
        return (*(len(plain[k]) for k in KINDS), len(every) - len(base), digest(base), joined(every))

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    report = text_function(summary, f"{counts}, n_disguised long, base_sha256 string, spans string")
    return docs.select(F.col(id), report(F.col(text)).alias("found")).select(id, "found.*")


def masked(text: str) -> str:
    """The text with every identifier replaced by its kind in brackets; overlapping ones are replaced together."""
    out, at = [], 0
    for start, end, kind in sorted(((a, b, k) for k, a, b in identifiers(text)), key=lambda s: (s[0], -s[1])):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])
