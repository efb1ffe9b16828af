"""Export, quarantine, enrichment summaries and the approximate estimators."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict

import pandas as pd
import pytest

from clientlens import schemas
from clientlens.plans import cleansing, enrichment, export, spend
from clientlens.sources.tables import table_path
from tests import brute
from tests.helpers import assert_same_rows
from tests.test_classification import STAFF_ANYWHERE, STUDENT_ANYWHERE
from tests.test_enrichment import expected_enriched


@pytest.fixture(scope="module")
def lex(duck) -> brute.Lexicons:
    return brute.load(duck)


def _sql(duck, sql) -> pd.DataFrame:
    return duck.sql(sql).to_arrow_table().to_pandas()


def expected_export(duck, lex, source: str = "customer_records") -> pd.DataFrame:
    c = cleansing
    rows = _sql(
        duck,
        f"""SELECT CustomerID, {c._SALUTATION_SQL} AS Salutation,
                   ltrim(lower(replace(FirstName, '-', ' ')), ' ') AS FirstName,
                   ltrim(lower(replace(replace(replace(LastName, '''', ''), '`', ''), '-', ' ')), ' ') AS LastName,
                   {c._CLEAN_DOB_SQL} AS DateOfBirth, CreatedDate, ModifiedDate, EmailAddress,
                   lower(State) AS State, lower(City) AS City, {c._POSTCODE_SQL} AS Postcode,
                   lower(CountryName) AS CountryName, {c._MOBILE_SQL} AS MobilePhone, HomePhone, WorkPhone
            FROM {source}
            WHERE EmailAddress IS NOT NULL AND NOT contains(EmailAddress, 'ourco')
              AND CustomerID IS NOT NULL AND CustomerListID = 2""",
    ).to_dict("records")
    universities = lex.json("university_domains.json")
    out = []
    for r in rows:
        e = r["EmailAddress"].lower() if "@" in r["EmailAddress"] else ""
        d = brute.domain(e)
        r["University"] = universities.get(d, "none") if d else "none"
        r["isStudentOrStaff"] = "student" if STUDENT_ANYWHERE.search(e) else "staff" if STAFF_ANYWHERE.search(e) else "no"
        r["Gender_Title"] = brute.from_title(r["Salutation"], lex) or ""
        out.append(r)
    return pd.DataFrame(out, columns=list(schemas.EXPORT_COLUMNS))


def test_export_customers(spark, sf_dir, duck, lex):
    got = export.export_customers(spark, sf_dir).toPandas()
    assert list(got.columns) == list(schemas.EXPORT_COLUMNS)
    expected = expected_export(duck, lex)
    assert_same_rows(got, expected)

    counts = export.university_enrolment_counts(spark, sf_dir).toPandas()
    tally = expected.groupby(["University", "isStudentOrStaff"]).size().reset_index(name="rows")
    assert_same_rows(counts, tally)


def test_export_file_round_trip(spark, sf_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "customers")
    root = sf_dir
    export.run_export_customers(spark, table_path(root, "customer_records"), table_path(root, "lookup_files"), out, num_files=1)
    files = [f for f in os.listdir(out) if f.endswith(".csv.gz")]
    assert len(files) == 1
    back = pd.read_csv(os.path.join(out, files[0]), dtype=str, keep_default_na=False, na_values=[])
    assert list(back.columns) == list(schemas.EXPORT_COLUMNS)
    expected = export.export_customers(spark, sf_dir).toPandas()
    assert len(back) == len(expected)
    # Empty strings are written quoted and nulls as nothing, so they read back apart.
    text = spark.read.options(header=True, nullValue="\\N").csv(out).toPandas()
    for col in ["Gender_Title", "Postcode", "HomePhone", "Salutation"]:
        assert (text[col] == "").sum() == (expected[col] == "").sum()
        assert text[col].isna().sum() == expected[col].isna().sum()


def test_demographic_profile_and_spend_by_business(spark, sf_dir, duck, lex):
    enriched = expected_enriched(duck, lex, "SELECT * FROM customer_records")
    bands = [(85, "85+"), (75, "75_84"), (65, "65_74"), (55, "55_64"), (45, "45_54"), (35, "35_44"), (25, "25_34"), (20, "20_24"), (15, "15_19")]

    def band(age):
        if age is None or pd.isna(age):
            return None
        return next((label for lower, label in bands if age >= lower), None)

    groups: dict = defaultdict(list)
    for age, g, cid in zip(enriched["Age"], enriched["Gender"], enriched["CustomerID"]):
        groups[(band(age), g)].append(cid)
    rows = [(a, g, len(ids), len(set(ids))) for (a, g), ids in groups.items()]
    got = enrichment.demographic_profile(spark, sf_dir).toPandas()
    assert_same_rows(got, pd.DataFrame(rows, columns=got.columns))

    yearly = _sql(duck, spend.YEARLY_SPEND_SQL)
    per_buyer = yearly.groupby("SalesCustomerID")["spend_per_year"].sum().to_dict()
    members: dict = defaultdict(set)
    for b, cid in zip(enriched["Business"], enriched["CustomerID"]):
        members[b].add(cid)
    rows = []
    for b, ids in members.items():
        spent = [per_buyer[i] for i in ids if i in per_buyer]
        rows.append((b, len(ids), len(spent), sum(spent) if spent else None))
    got = enrichment.spend_by_business_type(spark, sf_dir).toPandas()
    assert_same_rows(got, pd.DataFrame(rows, columns=got.columns))


def _values_by_year(duck) -> dict[int, list[float]]:
    yearly = _sql(duck, spend.YEARLY_SPEND_SQL)
    return {y: sorted(float(v) for v in g["spend_per_year"]) for y, g in yearly.groupby("year")}


def _within_rank(values, q, value, err):
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if abs(v - value) < 1e-9]
    return any(abs(r - q * n) <= err * n for r in ranks)


def test_spend_threshold_approx(spark, sf_dir, duck):
    values = _values_by_year(duck)[2017]
    got = spend.spend_threshold_approx(spark, sf_dir).toPandas()
    assert sorted(got["quantile"]) == [0.1, 0.8]
    for q, v in zip(got["quantile"], got["value"]):
        assert _within_rank(values, q, v, 0.1)


def test_spend_threshold_by_year_approx(spark, sf_dir, duck):
    values = _values_by_year(duck)
    got = spend.spend_threshold_by_year_approx(spark, sf_dir).toPandas()
    assert sorted(got["year"]) == sorted(values)
    for y, v in zip(got["year"], got["upper_threshold"]):
        assert _within_rank(values[y], 0.8, v, 0.1)


def test_distinct_buyers_by_year_approx(spark, sf_dir, duck):
    exact = dict(
        duck.sql(
            "SELECT CAST(year(transaction_datetime) AS INTEGER), count(DISTINCT SalesCustomerID) FROM sales_facts "
            "WHERE SalesCustomerID IS NOT NULL AND sales_amt > 0 GROUP BY 1"
        ).fetchall()
    )
    got = spend.distinct_buyers_by_year_approx(spark, sf_dir).toPandas()
    assert sorted(got["year"]) == sorted(exact)
    for y, b in zip(got["year"], got["buyers"]):
        assert abs(b - exact[y]) <= 0.05 * exact[y]


def test_export_latest_customers(spark, sf_dir, duck, lex):
    from tests.test_affluence import LATEST_ROWS_SQL

    got = export.export_latest_customers(spark, sf_dir).toPandas()
    assert got["CustomerID"].is_unique
    duck.execute(f"CREATE OR REPLACE TEMP VIEW latest_rows AS {LATEST_ROWS_SQL}")
    expected = expected_export(duck, lex, "latest_rows")
    assert_same_rows(got, expected)
