"""The enrichment job and its views checked against the brute-force rules."""

from __future__ import annotations

import datetime
import itertools
from collections import Counter

import pandas as pd
import pytest

from clientlens import schemas
from clientlens.operators.versions import latest_versions
from clientlens.plans import cleansing, enrichment
from clientlens.plans.inputs import Inputs
from clientlens.sources.tables import parse_customer_dates
from tests import brute
from tests.helpers import assert_same_rows

AGE_SQL = cleansing.CUSTOMER_AGES_SQL


@pytest.fixture(scope="module")
def lex(duck) -> brute.Lexicons:
    return brute.load(duck)


def expected_enriched(duck, lex, source_sql: str) -> pd.DataFrame:
    """Enriched rows of the main-list rows of ``source_sql`` (a customer_records-shaped query)."""
    sql = cleansing.CLEAN_CONTACT_FIELDS_SQL.replace("FROM customer_records", "FROM src")
    sql = sql.replace("SELECT CustomerID,", "SELECT CustomerID, HomePhone, WorkPhone,", 1)
    age = "CAST(floor(date_diff('day', DateOfBirth, DATE '2018-01-01') / 365.0) AS BIGINT)"
    query = f"""
        WITH src AS ({source_sql}), c AS ({sql})
        SELECT *, {age} AS Age FROM c WHERE CustomerID IS NOT NULL AND CustomerListID = 2
    """
    rows = duck.sql(query).to_arrow_table().to_pandas().to_dict("records")
    out = [{**r, **brute.enrich_row(r, lex)} for r in rows]
    return pd.DataFrame(out, columns=list(schemas.ENRICHED_COLUMNS))


def test_enrich_customers(spark, sf_dir, duck, lex):
    got = enrichment.enrich_customers(spark, sf_dir).toPandas()
    assert list(got.columns) == list(schemas.ENRICHED_COLUMNS)
    assert_same_rows(got, expected_enriched(duck, lex, "SELECT * FROM customer_records"))


def test_enrich_latest_customers(spark, sf_dir, duck, lex):
    got = enrichment.enrich_latest_customers(spark, sf_dir).toPandas()
    latest = """
        SELECT * FROM customer_records WHERE CustomerID IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY ModifiedDate DESC NULLS LAST,
            CustomerListID DESC NULLS LAST, Salutation DESC NULLS LAST, FirstName DESC NULLS LAST,
            LastName DESC NULLS LAST, Gender DESC NULLS LAST, DateOfBirth DESC NULLS LAST,
            EmailAddress DESC NULLS LAST, Postcode DESC NULLS LAST, MobilePhone DESC NULLS LAST,
            HomePhone DESC NULLS LAST, WorkPhone DESC NULLS LAST, State DESC NULLS LAST,
            City DESC NULLS LAST, CountryName DESC NULLS LAST, CreatedDate DESC NULLS LAST) = 1
    """
    assert_same_rows(got, expected_enriched(duck, lex, latest))
    assert got["CustomerID"].is_unique


def test_latest_version_among_ties_and_other_lists(spark, sf_dir, tmp_path):
    # Made-up customers: every pair of these versions, some of them alike in date, list or name.
    days = [None, datetime.datetime(2017, 1, 1), datetime.datetime(2017, 1, 2)]
    kinds = list(itertools.product([None, 1, 2, 3], [None, "Anna", "Mary-Jane"], days))
    pairs = enumerate(itertools.combinations_with_replacement(kinds, 2))
    versions = [(i, *kind) for i, pair in pairs for kind in pair] + [(None, 2, "Anna", days[1])]
    rows = [
        tuple({"CustomerID": i, "CustomerListID": n, "FirstName": name, "City": name and name[::-1], "ModifiedDate": day}.get(c) for c in schemas.CUSTOMER_COLUMNS)
        for i, n, name, day in versions
    ]
    spark.createDataFrame(rows, schemas.CUSTOMER_RECORDS).write.parquet(f"{tmp_path}/customer_records.parquet")
    Inputs(spark, sf_dir).lookup_files.write.parquet(f"{tmp_path}/lookup_files.parquet")
    inp = Inputs(spark, str(tmp_path))
    whole = enrichment.enrich(parse_customer_dates(latest_versions(inp.raw_customers)), inp.lookups)
    got = enrichment.enrich_latest_customers(spark, str(tmp_path))
    assert_same_rows(got.toPandas(), whole.toPandas())


def test_latest_versions_are_shuffled_and_read_once(spark, sf_dir):
    plan = enrichment.enrich_latest_customers(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(CustomerID") == 1
    assert "CountryName" not in plan


def test_tester_review_and_counts(spark, sf_dir, duck, lex):
    expected = expected_enriched(duck, lex, "SELECT * FROM customer_records")
    review = enrichment.tester_review(spark, sf_dir).toPandas()
    assert_same_rows(review, expected[expected["isTester"].notna()][list(schemas.TESTER_REVIEW_COLUMNS)])

    counts = enrichment.business_type_counts(spark, sf_dir).toPandas()
    typed = expected[expected["Business"].notna()]
    rows = [(b, len(g), g["CustomerID"].nunique()) for b, g in typed.groupby("Business")]
    assert_same_rows(counts, pd.DataFrame(rows, columns=counts.columns))

    mix = enrichment.gender_mix_by_postcode(spark, sf_dir).toPandas()
    tally = Counter(zip(expected["Postcode"], expected["Gender"]))
    assert_same_rows(mix, pd.DataFrame([(p, g, n) for (p, g), n in tally.items()], columns=mix.columns))
