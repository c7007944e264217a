"""Counting quotient filters for word sequences: compact, sorted and without loss.

A sequence of two to four word ids is packed into two halves, and a Feistel permutation spreads these evenly over all
values. The first bits of the result are the quotient; they say where an entry stands, so only the other bits, the remainder, are
stored. Since the permutation can be undone and remainders are kept in full, every counted sequence is
recovered exactly. Filters over the same ids are merged by sorting their entries together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ROUNDS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9)
_MIX = np.uint64(0x94D049BB133111EB)


def _spread(x: np.ndarray, key: int, bits: int) -> np.ndarray:
    """A fixed pseudo-random function of ``x`` with ``bits`` bits."""
    x = (x ^ (x >> np.uint64(31)) ^ np.uint64(key)) * _MIX
    return ((x ^ (x >> np.uint64(29))) * np.uint64(key | 1)) >> np.uint64(64 - bits)


@dataclass(frozen=True)
class Packing:
    """How sequences of ``size`` word ids of ``id_bits`` bits become permuted halves, and how many bits name a shard."""

    size: int
    id_bits: int
    shard_bits: int

    @property
    def high_bits(self) -> int:
        return self.id_bits * (1 if self.size == 2 else 2)

    @property
    def low_bits(self) -> int:
        return self.id_bits * (2 if self.size == 4 else 1)

    def permuted(self, ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Both permuted halves of sequences given as one array per place."""
        shift, first = np.uint64(self.id_bits), self.high_bits // self.id_bits
        high = ids[0] if first == 1 else (ids[0] << shift) | ids[1]
        low = ids[first] if self.size - first == 1 else (ids[first] << shift) | ids[first + 1]
        for key in _ROUNDS:
            high = high ^ _spread(low, key, self.high_bits)
            low = low ^ _spread(high, key, self.low_bits)
        return high, low

    def restored(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The word ids behind permuted halves, one row per sequence."""
        for key in reversed(_ROUNDS):
            low = low ^ _spread(high, key, self.low_bits)
            high = high ^ _spread(low, key, self.high_bits)
        shift, mask = np.uint64(self.id_bits), np.uint64((1 << self.id_bits) - 1)
        first = [high] if self.high_bits == self.id_bits else [high >> shift, high & mask]
        return np.stack(first + ([low] if self.low_bits == self.id_bits else [low >> shift, low & mask]), axis=1)

    def shards(self, high: np.ndarray) -> np.ndarray:
        return high >> np.uint64(self.high_bits - self.shard_bits) if self.shard_bits else np.zeros_like(high)


def summed(high: np.ndarray, low: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries in order, equal ones merged and their counts added."""
    order = np.lexsort((low, high))
    high, low = high[order], low[order]
    starts = np.flatnonzero(np.r_[True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])]) if len(high) else order
    if counts is None:
        totals = np.diff(np.r_[starts, len(high)])
    else:
        totals = np.add.reduceat(counts[order], starts) if len(high) else counts
    return high[starts], low[starts], totals.astype(np.int64)


def _packed_bytes(values: np.ndarray, bits: int) -> bytes:
    """The last ``bits`` bits of every value in as few whole bytes as hold them."""
    width = -(-bits // 8)
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpacked_bytes(data: memoryview, count: int, bits: int) -> np.ndarray:
    width = -(-bits // 8)
    wide = np.zeros((count, 8), dtype=np.uint8)
    wide[:, :width] = np.frombuffer(data, dtype=np.uint8, count=count * width).reshape(count, width)
    return wide.view("<u8").reshape(count).astype(np.uint64)


def _moved_bits(packing: Packing, rest: int) -> int:
    """How many first bits of the second half are stored with the remainder, so that the others fill whole bytes."""
    odd = packing.low_bits % 8
    return odd if rest + odd <= 64 else 0


def write_filter(packing: Packing, high: np.ndarray, low: np.ndarray, counts: np.ndarray) -> bytes:
    """One shard's sorted entries as a filter.

    It holds the number of entries, the number of quotient bits, two bits or so per entry that mark where each quotient's run ends,
    the remainders, and the counts: a byte each, with larger ones in full behind.
    """
    rest = packing.high_bits - packing.shard_bits
    quotient_bits = min(rest, max(len(high).bit_length() - 1, 0), 24)
    rest -= quotient_bits
    own = high & np.uint64((1 << (rest + quotient_bits)) - 1)
    quotients = (own >> np.uint64(rest)).astype(np.int64) if rest < 64 else np.zeros(len(high), dtype=np.int64)
    runs = np.zeros(len(high) + (1 << quotient_bits), dtype=bool)
    runs[quotients + np.arange(len(high))] = True
    own &= np.uint64((1 << rest) - 1)
    moved = _moved_bits(packing, rest)
    kept = packing.low_bits - moved
    if moved:
        own, low = (own << np.uint64(moved)) | (low >> np.uint64(kept)), low & np.uint64((1 << kept) - 1)
    large = counts[counts > 254]
    return b"".join([
        np.array([len(high), quotient_bits], dtype="<u4").tobytes(), np.packbits(runs).tobytes(),
        _packed_bytes(own, rest + moved), _packed_bytes(low, kept),
        np.minimum(counts, 255).astype(np.uint8).tobytes(), large.astype("<i8").tobytes()])


def read_filter(packing: Packing, shard: int, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries of a filter: both permuted halves and the counts."""
    view = memoryview(data)
    count, quotient_bits = (int(x) for x in np.frombuffer(view, dtype="<u4", count=2))
    rest, at = packing.high_bits - packing.shard_bits - quotient_bits, 8
    size = count + (1 << quotient_bits)
    runs = np.unpackbits(np.frombuffer(view, dtype=np.uint8, count=-(-size // 8), offset=at), count=size)
    at += -(-size // 8)
    quotients = (np.flatnonzero(runs) - np.arange(count)).astype(np.uint64)
    moved = _moved_bits(packing, rest)
    kept = packing.low_bits - moved
    own = _unpacked_bytes(view[at:], count, rest + moved)
    at += count * -(-(rest + moved) // 8)
    low = _unpacked_bytes(view[at:], count, kept)
    at += count * -(-kept // 8)
    if moved:
        own, low = own >> np.uint64(moved), low | ((own & np.uint64((1 << moved) - 1)) << np.uint64(kept))
    counts = np.frombuffer(view, dtype=np.uint8, count=count, offset=at).astype(np.int64)
    counts[counts == 255] = np.frombuffer(view, dtype="<i8", offset=at + count)
    prefix = np.uint64(shard << (packing.high_bits - packing.shard_bits))
    return prefix | (quotients << np.uint64(rest)) | own if rest < 64 else prefix | own, low, counts
