"""A run-length index of byte strings, and long matches of other strings against it.

The Burrows-Wheeler transform of the strings lists, for all their suffixes in sorted order,
the byte before each. In repetitive texts it has few runs of equal bytes, and only runs are
kept, with the text positions of their first and last rows. Matching statistics come from
reading a string backwards: while the byte before the current row is the one read, the match
grows; else it goes on from the nearer end of a run of that byte that shares more with it.

All strings of a batch are read in step, so that each step is a few array operations.
"""

from __future__ import annotations

import numpy as np

from clientlens.llm.words import powers

_CODES = np.random.default_rng(11).integers(1, 2**63, 257, dtype=np.uint64)
_PACKED = 7  # signs of 9 bits that fit in a 64-bit integer


class RunIndex:
    """Index of the strings ``data[bounds[i]:bounds[i + 1]]``, for matches of ``width`` bytes.

    ``classes`` counts the different byte strings of that width at the starts of suffixes."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, width: int):
        sizes = np.diff(bounds)
        ends = np.cumsum(sizes + 1) - 1
        self.width, signs = width, np.zeros(len(data) + len(sizes), np.int64)
        # Each string is followed by the sign 0, which no byte equals.
        is_byte = np.ones(len(signs), bool)
        is_byte[ends] = False
        signs[is_byte] = data.astype(np.int64) + 1
        up, self._down = powers(len(signs) + 1)
        self._sums = np.zeros(len(signs) + 1, np.uint64)
        np.cumsum(_CODES[signs] * up[:-1], out=self._sums[1:])
        left = np.repeat(ends, sizes + 1) - np.arange(len(signs))
        rows = _sorted_suffixes(signs, left)
        before = np.where(rows > 0, signs[rows - 1], 0)
        self._run = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
        self._last = np.append(self._run[1:], len(rows)) - 1
        self._sign = before[self._run]
        self._first_at, self._last_at = rows[self._run], rows[self._last]
        # The suffixes that begin with a byte are sorted like the suffixes that it precedes.
        order = np.argsort(self._sign, kind="stable")
        lengths = (self._last - self._run + 1)[order]
        self._shift = np.empty(len(order), np.int64)
        self._shift[order] = np.cumsum(lengths) - lengths
        self._shift -= self._run
        self._by_sign = self._sign[order] * len(order) + order
        starts = self._span(rows, np.minimum(rows + width, len(signs)))
        self._class = np.flatnonzero(np.concatenate([[True], starts[1:] != starts[:-1]]))
        self.classes = len(self._class)

    def _span(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sums[end] - self._sums[start]) * self._down[start]

    def _common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many signs the suffixes at ``a`` and ``b`` share, ``most`` at most."""
        shared, size = np.zeros(len(a), np.int64), len(self._sums) - 1
        step = 1 << max(0, int(most.max(initial=0)).bit_length() - 1)
        while step:
            x, y = a + shared, b + shared
            fits = (shared + step <= most) & (x + step <= size) & (y + step <= size)
            x, y = np.where(fits, x, 0), np.where(fits, y, 0)
            shared += step * (fits & (self._span(x, x + step) == self._span(y, y + step)))
            step >>= 1
        return shared

    def match(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each byte of the given strings, the class of the ``width`` bytes that start there,
        or -1 where the index does not hold them."""
        sizes = np.diff(bounds)
        longest_first = np.argsort(-sizes, kind="stable")
        ends, sizes = bounds[1:][longest_first], sizes[longest_first]
        found = np.full(len(data), -1, np.int64)
        row, at, length = (np.zeros(len(sizes), np.int64) for _ in range(3))
        at += self._first_at[0]
        reading = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), "left")
        for step, n in enumerate(reading.tolist()):
            row, at, length = row[:n], at[:n], length[:n]
            place = ends[:n] - 1 - step
            sign = data[place].astype(np.int64) + 1
            run = np.searchsorted(self._run, row, "right") - 1
            lost = np.flatnonzero(self._sign[run] != sign)
            run[lost], at[lost], length[lost], row[lost] = self._nearest(sign[lost], run[lost], at[lost], length[lost])
            row, at, length = row + self._shift[run], at - 1, length + 1
            unknown = lost[length[lost] == 0]
            row[unknown], at[unknown] = 0, self._first_at[0]
            long = length >= self.width
            found[place[long]] = row[long]
        hit = found >= 0
        found[hit] = np.searchsorted(self._class, found[hit], "right") - 1
        return found

    def _nearest(self, sign: np.ndarray, run: np.ndarray, at: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run, text position, match length and row at the end of a run of ``sign`` before or
        after ``run``, whichever shares more with the match; length -1 if there is no such run."""
        runs = len(self._run)
        next_ = np.searchsorted(self._by_sign, sign * runs + run)
        best = np.zeros_like(run), at, np.full_like(length, -1), np.zeros_like(run)
        for place, position, row in ((next_ - 1, self._last_at, self._last), (next_, self._first_at, self._run)):
            there = self._by_sign[np.clip(place, 0, runs - 1)]
            usable = (place >= 0) & (place < runs) & (there // runs == sign)
            there = there % runs
            shared = np.where(usable, self._common(position[there], at, np.where(usable, length, 0)), -1)
            better = shared > best[2]
            best = tuple(np.where(better, new, old) for new, old in zip((there, position[there], shared, row[there]), best))
        return best


def _sorted_suffixes(signs: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Start of each suffix in sorted order. A suffix ends with its own string, ``left`` signs
    on; equal ones are ordered by place. Sorts by ever longer beginnings, twice as long each time."""
    size = len(signs)
    padded = np.concatenate([signs, np.zeros(_PACKED, np.int64)])
    key = np.zeros(size, np.int64)
    for i in range(_PACKED):
        key = key << 9 | np.where(left >= i, padded[i : i + size], 0)
    order = np.argsort(key)
    rank = np.empty(size, np.int64)
    tied, known = np.arange(size), _PACKED
    while True:
        # Rows of equal keys lie together and share the rank of the first.
        here = order[tied]
        new = np.concatenate([[True], key[here][1:] != key[here][:-1]])
        rank[here] = tied[np.flatnonzero(new)][np.cumsum(new) - 1]
        tied = tied[~(new & np.append(new[1:], True))]
        if not len(tied):
            return order
        here = order[tied]
        if known > left.max():
            order[tied] = here[np.argsort(rank[here] * size + here)]
            return order
        beyond = np.where(left[here] >= known, rank[np.minimum(here + known, size - 1)] + 1, 0)
        key[here] = rank[here] * (size + 1) + beyond
        order[tied] = here[np.argsort(key[here])]
        known *= 2
