"""Gender inference checked against a brute-force Python version of its rules."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest

from clientlens.plans import cleansing, gender
from tests import brute
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def lex(duck) -> brute.Lexicons:
    return brute.load(duck)


@pytest.fixture(scope="module")
def cleaned(duck) -> pd.DataFrame:
    return duck.sql(cleansing.CLEAN_CONTACT_FIELDS_SQL).to_arrow_table().to_pandas()


def test_gender_from_title(spark, sf_dir, lex, cleaned):
    got = gender.gender_from_title(spark, sf_dir).toPandas()
    rows = [(s, brute.from_title(s, lex)) for s in sorted(set(cleaned["Salutation"]))]
    assert_same_rows(got, pd.DataFrame(rows, columns=got.columns))


def test_gender_from_first_name(spark, sf_dir, lex, cleaned):
    got = gender.gender_from_first_name(spark, sf_dir).toPandas()
    firsts = sorted({f for f in cleaned["FirstName"] if f is not None})
    rows = [(f, brute.from_first_name(f, lex)) for f in firsts]
    assert_same_rows(got, pd.DataFrame(rows, columns=got.columns))


def test_gender_from_email(spark, sf_dir, lex, cleaned):
    got = gender.gender_from_email(spark, sf_dir).toPandas()
    rows = [(e, brute.from_email(e, lex)) for e in sorted(set(cleaned["EmailAddress"]))]
    assert_same_rows(got, pd.DataFrame(rows, columns=got.columns))


def _resolved(cleaned, lex):
    rows = cleaned[["Salutation", "FirstName", "EmailAddress"]].itertuples(index=False)
    return [brute.resolve_gender(s, f, e, lex) for s, f, e in rows]


def test_resolve_customer_gender(spark, sf_dir, lex, cleaned):
    got = gender.resolve_customer_gender(spark, sf_dir).toPandas()
    expected = pd.DataFrame({"CustomerID": cleaned["CustomerID"], "Gender": _resolved(cleaned, lex)})
    assert_same_rows(got, expected)


def test_gender_inference_agreement(spark, sf_dir, lex, cleaned, duck):
    got = gender.gender_inference_agreement(spark, sf_dir).toPandas()
    raw = duck.sql("SELECT Gender FROM customer_records").to_arrow_table().to_pandas()["Gender"]
    inferred = _resolved(cleaned, lex)
    counts = Counter()
    for cid, lst, reported, g in zip(cleaned["CustomerID"], cleaned["CustomerListID"], raw, inferred):
        if pd.notna(cid) and pd.notna(lst) and lst == 2:
            counts[(reported.strip(" ").lower() if reported is not None else None, g)] += 1
    rows = [(r, g, n) for (r, g), n in counts.items()]
    assert_same_rows(got, pd.DataFrame(rows, columns=got.columns))


def test_unknown_first_names(spark, sf_dir, lex, cleaned):
    got = gender.unknown_first_names(spark, sf_dir).toPandas()
    counts = Counter()
    for f in cleaned["FirstName"]:
        if f is not None:
            counts.update({t for t in brute.name_tokens(f) if t not in lex.names and t not in lex.nicknames})
    assert_same_rows(got, pd.DataFrame(list(counts.items()), columns=got.columns))
