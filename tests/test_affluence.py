"""Census income match and affluence scores, checked with DuckDB over a census
table that Python's json module builds from the census lookup file."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from clientlens import rules
from clientlens.functions.scores import income_score
from clientlens.plans import affluence, cleansing, spend
from tests.helpers import assert_same_rows

BANDS = " ".join(f"WHEN '{band}' THEN {float(score)}" for band, score in rules.INCOME_SCORES.items())

LATEST_ROWS_SQL = """
SELECT * FROM customer_records WHERE CustomerID IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY ModifiedDate DESC NULLS LAST,
    CustomerListID DESC NULLS LAST, Salutation DESC NULLS LAST, FirstName DESC NULLS LAST,
    LastName DESC NULLS LAST, Gender DESC NULLS LAST, DateOfBirth DESC NULLS LAST,
    EmailAddress DESC NULLS LAST, Postcode DESC NULLS LAST, MobilePhone DESC NULLS LAST,
    HomePhone DESC NULLS LAST, WorkPhone DESC NULLS LAST, State DESC NULLS LAST,
    City DESC NULLS LAST, CountryName DESC NULLS LAST, CreatedDate DESC NULLS LAST) = 1
"""


def create_score_views(duck, source: str = "customer_records", suffix: str = "") -> None:
    """Views keyed, income_scores and scored (plus ``suffix``) over the rows of ``source``."""
    age = "CAST(floor(date_diff('day', dob, DATE '2018-01-01') / 365.0) AS BIGINT)"
    group = " ".join(f"WHEN {age} >= {lower} THEN '{label}'" for lower, label in rules.AGE_BANDS)
    dob = cleansing._PARSED_DOB_SQL
    duck.execute(f"""
        CREATE OR REPLACE TEMP VIEW keyed{suffix} AS
        SELECT *, concat_ws('/', lower(Gender), age_group, Postcode) AS abs_col
        FROM (SELECT *, CASE {group} END AS age_group
              FROM (SELECT *, {dob} AS dob FROM {source}
                    WHERE CustomerID IS NOT NULL AND CustomerListID = 2) a) b
    """)
    duck.execute(f"""
        CREATE OR REPLACE TEMP VIEW income_scores{suffix} AS
        SELECT k.*, c.income, CASE c.income {BANDS} END AS bias_score
        FROM keyed{suffix} k JOIN census c ON k.abs_col = c.gap
    """)
    duck.execute(f"""
        CREATE OR REPLACE TEMP VIEW scored{suffix} AS
        SELECT i.*, p.max_spend, p.purch_score,
               least(round_even(greatest(p.purch_score, coalesce(i.bias_score, p.purch_score)), 2), 1.0) AS affl_score
        FROM income_scores{suffix} i JOIN ({spend.PURCHASE_SCORES_2017_SQL}) p ON i.CustomerID = p.SalesCustomerID
    """)


@pytest.fixture(scope="module")
def scored_duck(duck):
    body = duck.sql("SELECT body FROM lookup_files WHERE file_name = 'census_weekly_income.json'").fetchall()[0][0]
    census = pd.DataFrame(list(json.loads(body).items()), columns=["gap", "income"])
    duck.register("census", census)
    create_score_views(duck)
    yield duck
    duck.unregister("census")


def _check(got, duck, sql):
    assert_same_rows(got.toPandas(), duck.sql(sql).to_arrow_table().to_pandas())


def test_customer_income_scores(spark, sf_dir, scored_duck):
    _check(
        affluence.customer_income_scores(spark, sf_dir),
        scored_duck,
        "SELECT CustomerID, age_group, abs_col, income, bias_score FROM income_scores",
    )


def test_unmatched_census_customers(spark, sf_dir, scored_duck):
    _check(
        affluence.unmatched_census_customers(spark, sf_dir),
        scored_duck,
        "SELECT CustomerID, abs_col FROM keyed k WHERE NOT EXISTS (SELECT 1 FROM census c WHERE c.gap = k.abs_col)",
    )


def test_score_affluence(spark, sf_dir, scored_duck):
    _check(
        affluence.score_affluence(spark, sf_dir),
        scored_duck,
        "SELECT CustomerID, affl_score, income, bias_score, max_spend, purch_score FROM scored",
    )


def test_affluent_customers(spark, sf_dir, scored_duck):
    _check(
        affluence.affluent_customers(spark, sf_dir),
        scored_duck,
        "SELECT CustomerID, max(affl_score) AS affl_score FROM scored WHERE affl_score >= 0.5 GROUP BY 1",
    )


def test_affluence_by_age_group(spark, sf_dir, scored_duck):
    _check(
        affluence.affluence_by_age_group(spark, sf_dir),
        scored_duck,
        """SELECT age_group, lower(Gender) AS gender, count(*) AS customers, avg(affl_score) AS mean_affl_score,
                  count(*) FILTER (WHERE affl_score >= 0.5) AS affluent
           FROM scored GROUP BY 1, 2""",
    )


def test_affluence_by_state(spark, sf_dir, scored_duck):
    _check(
        affluence.affluence_by_state(spark, sf_dir),
        scored_duck,
        """WITH latest AS (
               SELECT CustomerID, nullif(trim(lower(State), ' \t\n\r\v\f'), '') AS state FROM customer_records
               WHERE CustomerID IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY ModifiedDate DESC NULLS LAST,
                   CustomerListID DESC NULLS LAST, Salutation DESC NULLS LAST, FirstName DESC NULLS LAST,
                   LastName DESC NULLS LAST, Gender DESC NULLS LAST, DateOfBirth DESC NULLS LAST,
                   EmailAddress DESC NULLS LAST, Postcode DESC NULLS LAST, MobilePhone DESC NULLS LAST,
                   HomePhone DESC NULLS LAST, WorkPhone DESC NULLS LAST, State DESC NULLS LAST,
                   City DESC NULLS LAST, CountryName DESC NULLS LAST, CreatedDate DESC NULLS LAST) = 1)
           SELECT l.state, count(*) AS rows, count(DISTINCT s.CustomerID) AS customers,
                  avg(affl_score) AS mean_affl_score, count(*) FILTER (WHERE affl_score >= 0.5) AS affluent
           FROM scored s LEFT JOIN latest l USING (CustomerID) GROUP BY 1""",
    )


def test_score_latest_affluence(spark, sf_dir, scored_duck):
    got = affluence.score_latest_affluence(spark, sf_dir).toPandas()
    assert got["CustomerID"].is_unique
    scored_duck.execute(f"CREATE OR REPLACE TEMP VIEW latest_rows AS {LATEST_ROWS_SQL}")
    create_score_views(scored_duck, "latest_rows", "_latest")
    sql = "SELECT CustomerID, affl_score, income, bias_score, max_spend, purch_score FROM scored_latest"
    assert_same_rows(got, scored_duck.sql(sql).to_arrow_table().to_pandas())


def test_income_scores_of_all_bands(spark):
    scores = {
        "$0": 0.0, "$1_149": 0.0, "$150_299": 0.0, "$300_399": 0.1, "$400_499": 0.16, "$500_649": 0.21, "$650_799": 0.27, "$800_999": 0.33,
        "$1000_1249": 0.39, "$1250_1499": 0.44, "$1500_1749": 0.5, "$1750_1999": 0.67, "$2000_2999": 0.83, "$3000+": 1.0,
        "not stated": None, "": None, None: None,
    }
    bands = spark.createDataFrame([(band,) for band in scores], "income string")
    found = {r.income: r.score for r in bands.select("income", income_score("income").alias("score")).collect()}
    assert {band: None if score is None else float(score) for band, score in found.items()} == scores
