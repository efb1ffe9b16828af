"""Embedding groups against all pairs in double precision."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clientlens.llm import embeddings


def plain(vectors, threshold=0.9):
    good = {i: np.array(v, float) for i, v in vectors if v and None not in v and np.isfinite(np.array(v, float)).all() and np.any(v)}
    links, label = {i: 0 for i, _ in vectors}, {i: i for i, _ in vectors}
    for a in good:
        for b in good:
            if a < b and len(good[a]) == len(good[b]) and good[a] @ good[b] / np.sqrt(good[a] @ good[a]) / np.sqrt(good[b] @ good[b]) >= threshold:
                links[a] += 1
                links[b] += 1
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (links[i], label[i], label[i] == i) for i, _ in vectors}


@pytest.mark.parametrize("cell_rows, tile_rows", [(2048, 4096), (20, 15)])
def test_groups_match_all_pairs(spark, monkeypatch, cell_rows, tile_rows):
    monkeypatch.setattr(embeddings, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(embeddings, "TILE_ROWS", tile_rows)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    rows = [c + rng.normal(size=16) * s for c in centres for s in (0.0, 0.0, 0.1, 0.2, 0.3, 0.3, 0.4, 0.5, 0.5, 0.6)]
    rows += [centres[0] + rng.normal(size=16) * 0.05 for _ in range(60)] + [rng.normal(size=16) for _ in range(40)]
    rows = [[float(np.float32(v)) for v in r] for r in rows]
    rows += [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0], [1e-30] * 3, [1e-30] * 3]
    vectors = [(int(i), r) for i, r in zip(rng.permutation(len(rows)), rows)]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").selectExpr("*", "1 copies", "2 part")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.group(frame).collect()}
    assert found == plain(vectors)


def test_empty_table(spark):
    assert embeddings.group(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def result(frame):
    return sorted(((r.vec_id, r.n_links, r.component_id, r.kept) for r in embeddings.group(frame).collect()), key=str)


VECTORS = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.1]), (3, [0.1, -1.0]), (3, [0.1, -1.0]), (4, [-1.0, 0.0]), (5, [-1.0, -0.0]), (None, [1.0, 0.0]), (None, None), (6, None)]
#: Rows that share an id share the links of all its vectors.
GROUPED = [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 1, 3, True), (3, 1, 3, True), (4, 1, 4, True), (5, 1, 4, False), (6, 0, 6, True), (None, 0, None, True), (None, 0, None, True)]


@pytest.mark.parametrize("kind", ["float", "double"])
def test_repeated_and_missing_ids(spark, kind):
    assert result(spark.createDataFrame(VECTORS, f"vec_id long, embedding array<{kind}>")) == GROUPED


def test_vectors_with_one_digest_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "digest", lambda c: F.size(c).cast("long"))
    assert result(spark.createDataFrame(VECTORS, "vec_id long, embedding array<float>")) == GROUPED


def test_rows_find_their_class_without_moving_vectors(spark):
    plan = embeddings.group(spark.createDataFrame(VECTORS, "vec_id long, embedding array<float>"))._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan
    assert not [line for line in plan.splitlines() if "Join" in line and "embedding" in line]


@pytest.mark.parametrize("size", [3, 64, 1500])
def test_bounds_keep_every_pair_at_the_threshold(size):
    rng = np.random.default_rng(5)
    x = embeddings.unit(rng.normal(size=(200, size)))
    aside = rng.normal(size=x.shape)
    aside = embeddings.unit(aside - (aside * x).sum(axis=1)[:, None] * x)
    y = 0.9 * x + np.sqrt(1 - 0.9**2) * aside
    factors_x, factors_y = embeddings.bound_factors(x, y, 0.9)
    assert ((factors_x @ factors_y.T >= 0) | (x @ y.T < 0.9 - 1e-9)).all()
    factors_x, factors_y = embeddings.bound_factors(x, -x, 0.9)
    assert not (np.diag(factors_x @ factors_y.T) >= 0).any()
