"""The anonymous extract, against a brute-force placement."""

from __future__ import annotations

import random
from collections import Counter

from clientlens import rules
from clientlens.plans import sharing


def _placed(rows, k: int) -> tuple[Counter, int]:
    waiting, out = [], Counter()
    for gender, age, postcode, score in rows:
        band = next((label for lower, label in rules.AGE_BANDS if age is not None and age >= lower), None)
        if score is not None:
            waiting.append((gender, band, (postcode or "").rjust(4, "0") if postcode else "", score))
    for digits in (4, 3, 2, 1, 0):
        able = [r for r in waiting if r[2] or not digits]
        sizes = Counter((r[0], r[1], r[2][:digits]) for r in able)
        for r in able:
            if sizes[r[0], r[1], r[2][:digits]] >= k:
                out[r[0], r[1], r[2][:digits], r[3]] += 1
                waiting.remove(r)
    return out, len(waiting)


def test_extract_equals_brute_force(spark):
    pick = random.Random(5).choice
    postcodes = ["2000", "2001", "2010", "2100", "3000", "812", "", None]
    rows = [(pick(["m", "f", None]), pick([None, 3, 22, 90]), pick(postcodes), pick([None, 0.1, 0.5, 1.0])) for _ in range(900)]
    rows += [("u", 30, "4000", 0.2)] * 9
    profile_rows = spark.createDataFrame(rows, "Gender string, Age long, Postcode string, affl_score double")
    cells = sharing.score_cells(profile_rows)
    expected, withheld = _placed(rows, 10)
    extract = [tuple(r) for r in sharing.anonymous_rows(cells).collect()]
    assert Counter(extract) == expected and len({area for _, _, area, _ in expected}) > 5
    assert min(Counter(r[:3] for r in extract).values()) >= 10
    assert cells.where("area IS NULL").selectExpr("sum(customers)").first()[0] == withheld >= 9
