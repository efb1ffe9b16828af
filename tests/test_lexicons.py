"""Lookup files built from customers and census tables."""

from __future__ import annotations

import json
import tempfile
from collections import defaultdict

import pytest

from clientlens.operators.versions import latest_versions
from clientlens.plans import cleansing, gender, lexicons
from clientlens.plans.inputs import Inputs
from clientlens.sources.lookups import parse_lookup_map
from clientlens.sources.tables import parse_customer_dates, table_path


def test_learned_names(spark, sf_dir):
    titles = {r["Salutation"]: r["Gender_Title"] for r in gender.gender_from_title(spark, sf_dir).collect()}
    latest = latest_versions(Inputs(spark, sf_dir).raw_customers).selectExpr("*", "Gender AS Reported")
    bearers = defaultdict(lambda: {"m": 0, "f": 0})
    for r in cleansing.cleanse_contacts(parse_customer_dates(latest)).collect():
        said = {"m": "m", "male": "m", "f": "f", "female": "f"}.get((r["Reported"] or "").strip(" ").lower())
        known = titles.get(r["Salutation"]) or said
        for name in set((r["FirstName"] or "").replace("-", " ").split()) - {"test", "testing"} if known else ():
            bearers[name][known] += 1
    expected = {}
    for name, n in bearers.items():
        tenth = n["m"] + n["f"]
        expected[name] = (n["m"], n["f"], "m" if 10 * n["m"] >= 9 * tenth else "f" if 10 * n["f"] >= 9 * tenth else "u")
    rows = lexicons.learn_first_name_genders(spark, sf_dir).collect()
    assert {r["name"]: (r["males"], r["females"], r["gender"]) for r in rows} == expected and len(rows) == len(expected) > 0
    out = tempfile.mkdtemp(prefix="names-") + "/names"
    lexicons.run_learn_first_name_genders(spark, table_path(sf_dir, "customer_records"), table_path(sf_dir, "lookup_files"), out)
    body = spark.read.text(out, wholetext=True).first()[0]
    assert json.loads(body) == {name: found for name, (_, _, found) in expected.items()}


def test_census_income_takes_the_commonest_category(spark):
    columns = ["m/20_24/$0", "m/20_24/$300_399", "m/20_24/not stated", "f/85+/not stated", "f/85+/$3000+"]
    rows = [("POA2000", 5, 7, 7, 3, None), ("POA0800", 2, 2, 1, 0, None), ("POA3000", None, None, None, 1, 1), ("Total", 9, 9, 9, 9, 9)]
    tables = spark.createDataFrame(rows, "area string, " + ", ".join(f"`{c}` long" for c in columns))
    found = {r["gap"]: r["income"] for r in lexicons.census_income(tables).collect()}
    assert found == {"m/20_24/2000": "$300_399", "f/85+/2000": "not stated", "m/20_24/0800": "$0", "f/85+/3000": "$3000+"}
