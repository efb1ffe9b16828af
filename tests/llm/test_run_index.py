"""Matches against the run-length index, compared with plain search."""

import random

import numpy as np
import pytest

from clientlens.llm.run_index import RunIndex


def joined(strings):
    return np.frombuffer(b"".join(strings), np.uint8), np.concatenate([[0], np.cumsum([len(s) for s in strings])]).astype(np.int64)


@pytest.mark.parametrize("seed", range(12))
def test_matches_equal_plain_search(seed):
    rng = random.Random(seed)
    signs = bytes([0, 10, 97, 255][: 2 + seed % 3])
    base = bytes(rng.choices(signs, k=60))
    strings = []
    for _ in range(rng.randrange(1, 25)):
        at = rng.randrange(50)
        strings.append(base[at : at + rng.randrange(1, 40)] + bytes(rng.choices(signs, k=rng.randrange(6))))
    width = rng.choice([1, 3, 8])
    held, read = strings[::2], [*strings, b"zz" + base, b"q"]
    index = RunIndex(*joined(held), width)
    data, bounds = joined(read)
    found = index.match(data, bounds)
    names = {}
    for start, end in zip(bounds[:-1], bounds[1:]):
        for at in range(start, end):
            window = data[at : min(at + width, end)].tobytes()
            known = len(window) == width and any(window in s for s in held)
            assert (found[at] >= 0) == known
            if known:
                assert names.setdefault(window, found[at]) == found[at]
    assert len(set(names.values())) == len(names)
