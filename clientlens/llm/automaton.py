"""Byte automata for sets of patterns, built by subset construction and minimised.

Patterns are regular expressions over bytes: literals, ``\\xNN``, escaped signs, classes
such as ``[A-Za-z_]``, groups, ``|``, ``?``, ``*``, ``+``, ``{n}`` and ``{n,}``. A
compiled automaton is one flat transition array, so a scan costs one look-up per byte
however many patterns it holds.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

_TOKEN = re.compile(r"\\x([0-9A-Fa-f]{2})|\\(.)|\[([^\]]+)\]|\{(\d+)(,?)\}|(.)", re.S)


@dataclass(frozen=True)
class Automaton:
    """``table[state + byte]`` is the next state; states are multiples of 256, the first is 0."""

    table: list[int]
    accepting: frozenset[int]

    def found_in(self, data: bytes) -> bool:
        """Whether the automaton accepts after the last byte."""
        state, table = 0, self.table
        for byte in data:
            state = table[state + byte]
        return state in self.accepting

    def longest(self, data: bytes, start: int) -> int:
        """End of the longest match that begins at ``start``, or -1."""
        state, table, accepting, end = 0, self.table, self.accepting, start if 0 in self.accepting else -1
        for at in range(start, len(data)):
            state = table[state + data[at]]
            if state < 0:
                break
            if state in accepting:
                end = at + 1
        return end


class _Nfa:
    """States with silent steps, and steps on sets of bytes."""

    def __init__(self) -> None:
        self.silent: list[list[int]] = []
        self.steps: list[tuple[frozenset[int], int] | None] = []

    def state(self) -> int:
        self.silent.append([])
        self.steps.append(None)
        return len(self.steps) - 1

    def add(self, node: tuple, start: int) -> int:
        """Add a pattern after ``start`` and return its last state."""
        kind, *parts = node
        if kind == "byte":
            end = self.state()
            at = self.state()
            self.silent[start].append(at)
            self.steps[at] = (parts[0], end)
        elif kind == "all":
            end = start
            for part in parts[0]:
                end = self.add(part, end)
        elif kind == "any":
            end = self.state()
            for part in parts[0]:
                first = self.state()
                self.silent[start].append(first)
                self.silent[self.add(part, first)].append(end)
        else:
            inner, low, high = parts
            end = start
            for _ in range(low):
                end = self.add(inner, end)
            if high is None:
                loop = self.state()
                self.silent[end].append(loop)
                self.silent[self.add(inner, loop)].append(loop)
                end = loop
            elif high > low:
                skip = self.state()
                self.silent[end].append(skip)
                self.silent[self.add(inner, end)].append(skip)
                end = skip
        return end

    def closure(self, states: set[int]) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for state in self.silent[todo.pop()]:
                if state not in seen:
                    seen.add(state)
                    todo.append(state)
        return frozenset(seen)


def _parsed(pattern: str) -> tuple:
    tokens = [m for m in _TOKEN.finditer(pattern)]

    def choice(at: int) -> tuple[tuple, int]:
        options, run = [], []
        while at < len(tokens) and tokens[at][6] != ")":
            code, escaped, members, count, more, sign = tokens[at].groups()
            at += 1
            if sign == "|":
                options.append(("all", run))
                run = []
            elif sign == "(":
                inner, at = choice(at)
                run.append(inner)
                at += 1
            elif count:
                run.append(("repeat", run.pop(), int(count), None if more else int(count)))
            elif sign and sign in "?*+":
                run.append(("repeat", run.pop(), int(sign == "+"), 1 if sign == "?" else None))
            elif members:
                ranges = re.findall(r"(.)-(.)|(.)", members, re.S)
                run.append(("byte", frozenset(b for a, z, one in ranges for b in range(ord(a or one), ord(z or one) + 1))))
            else:
                run.append(("byte", frozenset([int(code, 16) if code else ord(escaped or sign)])))
        return ("any", [*options, ("all", run)]), at

    return choice(0)[0]


def compile_patterns(patterns: Sequence[str], anywhere: bool = False) -> Automaton:
    """One automaton for all patterns. With ``anywhere`` it accepts once any of them has
    occurred at any place; otherwise it matches from the first byte, and -1 ends a scan."""
    nfa = _Nfa()
    start = nfa.state()
    if anywhere:
        loop = nfa.state()
        nfa.silent[start].append(loop)
        nfa.steps[loop] = (frozenset(range(256)), start)
    ends = {nfa.add(_parsed(p), start) for p in patterns}
    sets = {nfa.closure({start}): 0}
    rows: list[list[int]] = []
    order = list(sets)
    for states in order:
        if anywhere and states & ends:
            rows.append([sets[states]] * 256)
            continue
        targets: list[set[int]] = [set() for _ in range(256)]
        for state in states:
            if nfa.steps[state]:
                members, target = nfa.steps[state]
                for byte in members:
                    targets[byte].add(target)
        closed: dict[frozenset[int], int] = {}
        row = []
        for target in map(frozenset, targets):
            if target not in closed:
                if not target:
                    closed[target] = -1
                else:
                    full = nfa.closure(set(target))
                    if full not in sets:
                        sets[full] = len(order)
                        order.append(full)
                    closed[target] = sets[full]
            row.append(closed[target])
        rows.append(row)
    return _minimised(rows, [bool(states & ends) for states in order])


def _minimised(rows: list[list[int]], accepts: list[bool]) -> Automaton:
    """Merge states that no continuation tells apart, refining classes until none splits."""
    classes = [int(a) for a in accepts]
    while True:
        keys: dict[tuple, int] = {}
        refined = [keys.setdefault((c, *(classes[t] if t >= 0 else -1 for t in row)), len(keys)) for c, row in zip(classes, rows)]
        if len(keys) == len(set(classes)):
            break
        classes = refined
    place = {c: i for i, c in enumerate(dict.fromkeys(classes))}
    table: list[int] = []
    for c in place:
        table += [256 * place[classes[t]] if t >= 0 else -1 for t in rows[classes.index(c)]]
    return Automaton(table, frozenset(256 * place[c] for c, a in zip(classes, accepts) if a))
