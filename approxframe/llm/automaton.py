"""Regular expressions as one deterministic automaton over bytes.

Supported syntax: literal characters, ``.``, escapes such as ``\\.``, ``\\x20`` and ``\\n``, classes,
groups ``(...)``, ``(?:...)`` and ``(?i:...)`` (A-Z and a-z alike), ``|``, ``?``, ``*``, ``+`` and
``{n,}``. Expressions are compiled by subset construction and minimised into transition arrays.
"""

from __future__ import annotations

import numpy as np


class _Parser:
    """Turns an expression into nested tuples: ("set", bytes), ("seq", parts), ("any", options), ("star", part)."""

    def __init__(self, pattern: str):
        self.pattern, self.at = pattern, 0

    def peek(self) -> str:
        return self.pattern[self.at:self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.pattern[self.at - 1]

    def options(self, fold: bool = False) -> tuple:
        found = [self.sequence(fold)]
        while self.peek() == "|":
            self.take()
            found.append(self.sequence(fold))
        return ("any", found)

    def sequence(self, fold: bool) -> tuple:
        parts = []
        while self.peek() not in ("", "|", ")"):
            parts += self.repeated(self.atom(fold))
        return ("seq", parts)

    def repeated(self, part: tuple) -> list[tuple]:
        mark = self.peek()
        if mark == "{":
            end = self.pattern.index(",}", self.at)
            least, self.at = int(self.pattern[self.at + 1:end]), end + 2
            return [part] * least + [("star", part)]
        if mark and mark in "?*+":
            self.take()
            return {"?": [("any", [part, ("seq", [])])], "*": [("star", part)], "+": [part, ("star", part)]}[mark]
        return [part]

    def atom(self, fold: bool) -> tuple:
        c = self.take()
        if c == "(":
            if self.pattern.startswith("?", self.at):
                end = self.pattern.index(":", self.at)
                fold, self.at = fold or "i" in self.pattern[self.at:end], end + 1
            inside = self.options(fold)
            self.take()
            return inside
        if c == "[":
            members, negated = set(), self.peek() == "^"
            self.at += negated
            while self.peek() != "]":
                low = high = self.character(self.take())
                if self.peek() == "-" and self.pattern[self.at + 1] != "]":
                    self.take()
                    high = self.character(self.take())
                members.update(range(low, high + 1))
            self.take()
            members = set(range(256)) - members if negated else members
        else:
            members = set(range(256)) - {10} if c == "." else {self.character(c)}
        if fold:
            members |= {b ^ 32 for b in members if chr(b).isascii() and chr(b).isalpha()}
        return ("set", frozenset(members))

    def character(self, c: str) -> int:
        if c != "\\":
            return ord(c)
        c = self.take()
        if c == "x":
            self.at += 2
            return int(self.pattern[self.at - 2:self.at], 16)
        return ord({"n": "\n", "t": "\t", "r": "\r"}.get(c, c))


def _reversed(node: tuple) -> tuple:
    kind, inside = node
    if kind == "set":
        return node
    if kind == "star":
        return kind, _reversed(inside)
    return kind, [_reversed(x) for x in (inside[::-1] if kind == "seq" else inside)]


class Automaton:
    """The minimal deterministic automaton of several expressions at once.

    ``table[state, byte]`` is the next state, ``accepts[state]`` a bit set of the expressions
    that have matched on arrival there, and ``dead`` the state from which nothing can match, or
    -1. With ``anywhere`` a match may begin at every byte, otherwise only at the first. With
    ``backwards`` the automaton reads the bytes from last to first.
    """

    def __init__(self, patterns: list[str], anywhere: bool = False, backwards: bool = False):
        self._free: list[list[int]] = []
        self._edges: list[list[tuple[frozenset, int]]] = []
        start, final = self._state(), {}
        for i, pattern in enumerate(patterns):
            tree = _Parser(pattern).options()
            first, last = self._fragment(_reversed(tree) if backwards else tree)
            self._free[start].append(first)
            final[last] = 1 << i
        table, accepts = self._subsets(start, final, anywhere)
        self.table, self.accepts = self._minimal(table, accepts)
        alone = (self.table == np.arange(len(self.table))[:, None]).all(axis=1) & (self.accepts == 0)
        self.dead = int(np.argmax(alone)) if alone.any() else -1

    def _state(self) -> int:
        self._free.append([])
        self._edges.append([])
        return len(self._free) - 1

    def _fragment(self, node: tuple) -> tuple[int, int]:
        kind, inside = node
        first = last = self._state()
        if kind == "set":
            last = self._state()
            self._edges[first].append((inside, last))
        elif kind == "seq":
            for part in inside:
                a, b = self._fragment(part)
                self._free[last].append(a)
                last = b
        elif kind == "star":
            a, b = self._fragment(inside)
            self._free[first].append(a)
            self._free[b].append(first)
        else:
            last = self._state()
            for part in inside:
                a, b = self._fragment(part)
                self._free[first].append(a)
                self._free[b].append(last)
        return first, last

    def _reach(self, states: set[int]) -> frozenset:
        found, waiting = set(states), list(states)
        while waiting:
            for x in self._free[waiting.pop()]:
                if x not in found:
                    found.add(x)
                    waiting.append(x)
        return frozenset(found)

    def _subsets(self, start: int, final: dict[int, int], anywhere: bool) -> tuple[np.ndarray, np.ndarray]:
        begin = self._reach({start})
        number, order, rows = {begin: 0}, [begin], []
        for subset in order:
            targets: list[set[int]] = [set() for _ in range(256)]
            for state in subset:
                for members, target in self._edges[state]:
                    for b in members:
                        targets[b].add(target)
            row, seen = [], {}
            for target in targets:
                key = frozenset(target)
                if key not in seen:
                    reached = self._reach(target | ({start} if anywhere else set()))
                    if reached not in number:
                        number[reached] = len(order)
                        order.append(reached)
                    seen[key] = number[reached]
                row.append(seen[key])
            rows.append(row)
        return np.array(rows), np.array([sum(final.get(s, 0) for s in subset) for subset in order])

    @staticmethod
    def _minimal(table: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge states that no continuation tells apart, by refining groups until they are stable."""
        _, group = np.unique(accepts, return_inverse=True)
        while True:
            _, first, finer = np.unique(np.column_stack([group, group[table]]), axis=0,
                                        return_index=True, return_inverse=True)
            finer = finer.ravel()
            if finer.max() == group.max():
                break
            group = finer
        swap = np.arange(len(first))
        swap[[0, finer[0]]] = swap[[finer[0], 0]]  # the start is state 0
        order = first[np.argsort(swap)]
        return swap[finer][table[order]], accepts[order]
