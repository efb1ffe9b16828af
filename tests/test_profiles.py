"""Profiles, mailing lists and score comparisons, against brute-force versions."""

from __future__ import annotations

import re
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from clientlens import cli
from clientlens.plans import affluence, cleansing, enrichment, gender, prediction, profiles, spend
from clientlens.plans.versions import latest_customer_versions
from clientlens.sources.tables import parse_customer_dates, read_sales_facts, table_path
from tests.helpers import assert_same_rows

SPENDING_SQL = """
SELECT SalesCustomerID, COUNT(DISTINCT transaction_id) AS purchases, SUM(sales_amt) AS total_spend,
       MAX(transaction_datetime) AS last_purchase
FROM sales_facts WHERE SalesCustomerID IS NOT NULL AND sales_amt > 0 GROUP BY 1
"""


@pytest.fixture(scope="module")
def profile_rows(spark, sf_dir):
    return profiles.customer_profiles(spark, sf_dir).toPandas()


def _none(v):
    return None if pd.isna(v) else v


def test_profiles_extend_enriched_rows(spark, sf_dir, duck, profile_rows):
    enriched = enrichment.enrich_latest_customers(spark, sf_dir).toPandas()
    assert_same_rows(profile_rows[list(enriched.columns)], enriched)
    scored = affluence.score_latest_affluence(spark, sf_dir).toPandas()
    complete = profile_rows.set_index("CustomerID").loc[scored["CustomerID"]].reset_index()
    assert_same_rows(complete[list(scored.columns)], scored)
    others = profile_rows[~profile_rows["CustomerID"].isin(scored["CustomerID"])]
    assert others["affl_score"].isna().all() and len(others)
    bought = {r[0]: r[1:] for r in duck.sql(SPENDING_SQL).fetchall()}
    for row in profile_rows.itertuples():
        assert (row.purchases, row.total_spend, _none(row.last_purchase)) == bought.get(row.CustomerID, (0, 0, None))


def test_mailing_list_keeps_the_most_affluent_per_address(spark, sf_dir, profile_rows):
    best: dict[str, list] = {}
    for r in profile_rows.itertuples():
        email = r.EmailAddress
        if pd.isna(r.affl_score) or r.affl_score < 0.5 or _none(r.isTester) == "yes" or _none(r.EmailType) or _none(r.Business):
            continue
        if not email or email.count("@") != 1 or email[0] == "@" or email[-1] == "@" or "ourco" in email:
            continue
        best.setdefault(email, []).append((-r.affl_score, r.CustomerID, r.FirstName, r.LastName))
    expected = []
    for email, people in best.items():
        minus, cid, first, last = min(people, key=lambda p: p[:2])
        expected.append((email, cid, first, last, -minus, len(people)))
    got = profiles.affluent_mailing_list(spark, sf_dir).toPandas()
    assert expected
    assert_same_rows(got, pd.DataFrame(expected, columns=got.columns))


def test_mailing_list_command_takes_threshold_and_substrings(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="mailing-")
    paths = [a for n, t in (("customers", "customer_records"), ("sales", "sales_facts"), ("lookups", "lookup_files")) for a in (f"--{n}", table_path(sf_dir, t))]
    cli.main(["mailing-list", *paths, "--out", f"{out}/list", "--threshold", "0.9", "--exclude", "webpost"])
    rows = spark.read.parquet(f"{out}/list")
    assert rows.count() and rows.agg(F.min("affl_score")).first()[0] >= 0.9
    assert rows.where(F.col("EmailAddress").contains("webpost")).count() == 0


def test_dropped_customers_are_scored_from_repaired_keys(spark, sf_dir):
    latest = latest_customer_versions(spark, sf_dir).where("CustomerListID = 2")
    scored = set(affluence.score_latest_affluence(spark, sf_dir).toPandas()["CustomerID"])
    purchase = spend.purchase_scores(spark, sf_dir).toPandas().set_index("SalesCustomerID")["purch_score"].to_dict()
    bands = {r["gap"]: r["income"] for r in profiles.Inputs(spark, sf_dir).lookups.census.collect()}
    inferred = gender.gender.infer_gender(cleansing.cleanse_contacts(parse_customer_dates(latest)).select("CustomerID", "Salutation", "FirstName", "EmailAddress"), profiles.Inputs(spark, sf_dir).lookups)
    inferred = {r["CustomerID"]: r["Gender"] for r in inferred.collect()}
    ages = affluence.affluence.with_census_key(parse_customer_dates(latest)).select("CustomerID", "age_group")
    ages = {r["CustomerID"]: r["age_group"] for r in ages.collect()}
    postcode = re.compile(r"(?<!\w)([2-8][0-9]{3}|[89][0-9]{2})(?!\w)")
    expected = {}
    for r in latest.collect():
        cid = r["CustomerID"]
        if cid in scored:
            continue
        said = (r["Gender"] or "").strip(" ").lower()
        sex = {"m": "m", "male": "m", "f": "f", "female": "f"}.get(said, inferred[cid])
        raw = r["Postcode"] or ""
        found = postcode.search(raw)
        code = raw if re.fullmatch("[0-9]{4}", raw) else found.group(0).rjust(4, "0") if found else None
        parts = (sex, ages[cid], code)
        expected[cid] = (bands.get("/".join(parts)) if None not in parts else None, purchase.get(cid))
    got = profiles.score_dropped_customers(spark, sf_dir).toPandas()
    assert len(got) == len(expected) and got["income"].notna().any()
    for r in got.itertuples():
        assert (_none(r.income), _none(r.purch_score)) == expected[r.CustomerID]
        known = [s for s in (r.bias_score, r.purch_score) if not pd.isna(s)]
        assert _none(r.affl_score) == (max(known) if known else None)


def test_score_changes(spark, sf_dir):
    inp = profiles.Inputs(spark, sf_dir)
    latest = parse_customer_dates(latest_customer_versions(spark, sf_dir))
    runs = []
    for year, as_of in ((2016, "2017-01-01"), (2017, "2018-01-01")):
        rows = affluence.score(latest, inp.sales.where(f"load_ts < timestamp_ntz'{as_of} 00:00:00'"), inp.lookups, as_of=as_of, year=year)
        runs.append({r["CustomerID"]: r["affl_score"] for r in rows.select("CustomerID", "affl_score").collect()})
    names = {(True, True): "stayed", (False, True): "entered", (True, False): "left", (False, False): "below"}
    expected = []
    for cid in runs[0].keys() | runs[1].keys():
        a, b = runs[0].get(cid), runs[1].get(cid)
        expected.append((cid, a, b, names[(a or 0) >= 0.5, (b or 0) >= 0.5]))
    got = profiles.affluence_changes(spark, sf_dir).toPandas()
    assert set(got["change"]) == set(names.values())
    assert_same_rows(got, pd.DataFrame(expected, columns=got.columns))


def test_prediction_beats_past_spend_and_ignores_later_sales(spark, sf_dir, duck):
    got = prediction.predict_top_spenders(spark, sf_dir)
    past = duck.sql(
        "SELECT SalesCustomerID, CAST(SUM(sales_amt) AS DOUBLE) AS spent FROM sales_facts WHERE SalesCustomerID IS NOT NULL "
        "AND sales_amt > 0 AND year(transaction_datetime) < 2017 GROUP BY 1"
    ).df()
    rows = got.toPandas().merge(past, on="SalesCustomerID", how="outer")
    assert rows["likelihood"].between(0, 1).all() and len(rows) == len(past)

    def area(score):
        ranks, top = score.rank(), rows["top_spender"].astype(bool)
        return (ranks[top].sum() - top.sum() * (top.sum() + 1) / 2) / (top.sum() * (~top).sum())

    assert area(rows["likelihood"]) > area(rows["spent"])
    assert prediction.area_under_roc(got) == pytest.approx(area(rows["likelihood"]), abs=0.01)
    sales = read_sales_facts(spark, table_path(sf_dir, "sales_facts")).where("year(transaction_datetime) < 2017")
    assert_same_rows(
        prediction.predict(sales).toPandas()[["SalesCustomerID", "likelihood"]], rows[["SalesCustomerID", "likelihood"]]
    )


def test_prediction_without_earlier_outcomes(spark):
    schema = "transaction_id long, SalesCustomerID long, transaction_datetime timestamp_ntz, sales_amt decimal(18,2), load_ts timestamp_ntz"
    sales = spark.sql("SELECT 1L, 7L, timestamp_ntz'2016-05-01 00:00:00', 10.00, null UNION ALL SELECT 2L, 8L, timestamp_ntz'2016-05-01 00:00:00', 20.00, null")
    sales = sales.toDF("transaction_id", "SalesCustomerID", "transaction_datetime", "sales_amt", "load_ts").to(spark.createDataFrame([], schema).schema)
    rows = {r["SalesCustomerID"]: r for r in prediction.predict(sales, 2017).collect()}
    assert 0 <= rows[7]["likelihood"] < rows[8]["likelihood"] <= 1 and not rows[8]["top_spender"]
    assert prediction.predict(sales, 2016).count() == 0
