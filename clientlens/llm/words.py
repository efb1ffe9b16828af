"""Word and line positions and 64-bit hashes of whole texts, computed on arrays.

A *word* is a run of bytes other than space and 0x09-0x0D. Texts are handled in
chunks of whole documents of about ``CHUNK_BYTES``, so memory stays bounded by
the chunk, or by one document where that is longer. Hashes are 64 bits wide and
seeded by constants, so all tasks and all runs agree on them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

CHUNK_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_CODES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POSITION_CODES = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


class _Powers:
    """Powers of the odd base and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, CHUNK_BYTES * 9 // 8)
            steps = np.full(size, _BASE, np.uint64)
            steps[0] = 1
            cls.up = np.cumprod(steps)
            steps[1:] = pow(_BASE, -1, 2**64)
            cls.down = np.cumprod(steps)
        return cls.up[:n], cls.down[:n]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base of all hashes here, and of its inverse."""
    return _Powers.upto(n)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that their order looks random."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Chunk:
    """Some consecutive texts as one byte array, each text followed by a newline.

    ``bounds[i]:bounds[i + 1] - 1`` holds text ``i`` of the chunk; ``first`` is the
    place of its first text among all texts given.
    """

    first: int
    data: np.ndarray
    bounds: np.ndarray
    sums: np.ndarray
    inverse: np.ndarray

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each byte range."""
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def lowered(self) -> Chunk:
        """The same texts with A-Z in lower case."""
        return hashed(_LOWER[self.data], self.bounds, self.first)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text (as index into ``bounds``) of every word."""
        space = np.concatenate([[True], _SPACE[self.data]])
        edges = np.flatnonzero(space[1:] != space[:-1])
        starts, ends = edges[::2], edges[1::2]
        return starts, ends, np.searchsorted(self.bounds, starts, "right") - 1

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text of every line; a text of n newlines has n + 1 lines."""
        ends = np.flatnonzero(self.data == 10)
        starts = np.concatenate([[0], ends[:-1] + 1]).astype(ends.dtype)
        return starts, ends, np.searchsorted(self.bounds, starts, "right") - 1


def chunks(texts: Sequence[str | None], lower: bool = False) -> Iterator[Chunk]:
    """Chunks that cover all ``texts`` in order; null counts as an empty text."""
    part, size, first = [], 0, 0
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "replace") if isinstance(text, str) else b""
        if part and size + len(raw) > CHUNK_BYTES:
            yield _chunk(first, part, lower)
            part, size, first = [], 0, i
        part.append(raw)
        size += len(raw) + 1
    if part:
        yield _chunk(first, part, lower)


def _chunk(first: int, part: list[bytes], lower: bool) -> Chunk:
    data = np.frombuffer(b"\n".join(part) + b"\n", np.uint8)
    bounds = np.concatenate([[0], np.cumsum([len(x) + 1 for x in part])])
    return hashed(_LOWER[data] if lower else data, bounds, first)


def hashed(data: np.ndarray, bounds: np.ndarray, first: int = 0) -> Chunk:
    """Texts that lie in ``data`` between ``bounds``, ready to give hashes of spans."""
    up, down = _Powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:-1], out=sums[1:])
    return Chunk(first, data, bounds, sums, down)


def runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each range of a sequence of hashes, such as the words of a line."""
    up, down = _Powers.upto(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words of one text."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total += hashes[i : i + n] * _POSITION_CODES[i]
    return mix(total)


def shingle_sets(texts: Iterable[str | None], width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``width``-word shingles.

    A-Z are lower-cased. A text of fewer words has its whole word sequence as its
    one shingle; a text without a word has none.
    """
    for chunk in chunks(list(texts), lower=True):
        starts, ends, owner = chunk.words()
        hashes = chunk.spans(starts, ends)
        cuts = np.searchsorted(owner, np.arange(len(chunk.bounds)))
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield np.unique(windows(hashes[a:b], min(width, b - a))) if b > a else np.zeros(0, np.uint64)
