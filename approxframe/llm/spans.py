"""Spans of text as (kind, start, end), offsets in characters with the end exclusive."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable


def joined(spans: Iterable[tuple[str, int, int]]) -> str:
    """The spans as ``kind:start:end``, joined with commas in their given order."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(spans: Iterable[tuple[str, int, int]]) -> str:
    """The SHA-256 of the joined spans in lower-case hex."""
    return hashlib.sha256(joined(spans).encode()).hexdigest()


def character_offsets(data: bytes, offsets: Iterable[int]) -> dict[int, int]:
    """Character offsets of byte offsets into UTF-8 text, in one pass over the text."""
    found, at, count = {}, 0, 0
    for offset in sorted(set(offsets)):
        count += len(data[at:offset].decode("utf-8", "surrogatepass"))
        found[offset] = count
        at = offset
    return found
