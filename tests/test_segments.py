"""Segments of buyers, against a plain k-means with many starts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from clientlens.plans import segments

SCHEMA = "CustomerID long, purchases long, total_spend decimal(38,2), last_purchase timestamp_ntz"


def _positions(rows) -> np.ndarray:
    logs = np.log([[1 + r.recency_days, r.purchases, float(r.total_spend)] for r in rows])
    return (logs - logs.mean(0)) / logs.std(0)


def _cost(points: np.ndarray, label: np.ndarray) -> float:
    return sum(((points[label == s] - points[label == s].mean(0)) ** 2).sum() for s in set(label))


def _best_cost(points: np.ndarray, k: int) -> float:
    draw, best = np.random.default_rng(1), np.inf
    for _ in range(40):
        centres = points[draw.choice(len(points), k, replace=False)]
        for _ in range(40):
            label = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([points[label == s].mean(0) if (label == s).any() else centres[s] for s in range(k)])
        best = min(best, _cost(points, label))
    return best


def test_segments_are_near_the_best_division(spark):
    draw = np.random.default_rng(7)
    n = 3000
    counts = draw.geometric(0.2, n)
    spends = (counts * draw.lognormal(4, 1, n)).round(2)
    days = draw.exponential(200, n).astype(int)
    start = dt.datetime(2018, 7, 2, 9)
    data = [(i, int(c), Decimal(f"{s:.2f}"), start - dt.timedelta(days=int(d))) for i, (c, s, d) in enumerate(zip(counts, spends, days))]
    found = segments.segment_buyers(spark.createDataFrame([*data, (n, 0, Decimal(0), None)], SCHEMA))
    rows = found.collect()
    assert sorted(r.CustomerID for r in rows) == list(range(n)) and min(r.recency_days for r in rows) == 0
    points, label = _positions(rows), np.array([r.segment for r in rows])
    assert set(label) == {1, 2, 3, 4, 5} and _cost(points, label) <= 1.05 * _best_cost(points, 5)
    report = segments.segment_report(found).collect()
    means = [r["mean_total_spend"] for r in report]
    assert means == sorted(means, reverse=True) and sum(r["customers"] for r in report) == n


@pytest.mark.parametrize("spends", [[], [5], [5, 5, 70, 900]])
def test_few_positions_are_segments_of_their_own(spark, spends):
    at = dt.datetime(2018, 1, 1)
    rows = spark.createDataFrame([(i, 1, Decimal(s), at) for i, s in enumerate(spends)], SCHEMA)
    found = {r.CustomerID: r.segment for r in segments.segment_buyers(rows).collect()}
    assert found == {i: 1 + sorted(set(spends), reverse=True).index(s) for i, s in enumerate(spends)}
