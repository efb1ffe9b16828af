"""The command line writes each job's output and replaces earlier output on a re-run."""

from __future__ import annotations

import json
import tempfile

from clientlens import cli, schemas
from clientlens.plans import affluence, enrichment, profiles
from clientlens.plans.versions import CustomerMaster
from clientlens.sources.tables import table_path
from tests.conftest import sample_dir
from tests.helpers import assert_same_rows


def test_enrich_and_score_commands(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="cli-")
    customers, sales, lookups = (table_path(sf_dir, n) for n in ("customer_records", "sales_facts", "lookup_files"))
    for _ in range(2):
        assert cli.main(["enrich", "--customers", customers, "--lookups", lookups, "--out", f"{out}/enriched"]) == 0
        assert cli.main(
            ["score", "--customers", customers, "--sales", sales, "--lookups", lookups, "--out", f"{out}/scores"]
        ) == 0
    enriched = spark.read.parquet(f"{out}/enriched").toPandas()
    assert list(enriched.columns) == list(schemas.ENRICHED_COLUMNS)
    assert_same_rows(enriched, enrichment.enrich_customers(spark, sf_dir).toPandas())
    assert_same_rows(spark.read.parquet(f"{out}/scores").toPandas(), affluence.score_affluence(spark, sf_dir).toPandas())


def test_quarantine_and_merge_commands(spark, sf_dir, capsys):
    out = tempfile.mkdtemp(prefix="cli-")
    customers = table_path(sf_dir, "customer_records")
    cli.main(["quarantine", "--customers", customers, "--accepted", f"{out}/ok", "--rejected", f"{out}/bad"])
    total = spark.read.parquet(customers).count()
    accepted, rejected = spark.read.parquet(f"{out}/ok"), spark.read.parquet(f"{out}/bad")
    assert accepted.count() + rejected.count() == total
    assert "reject_reason" in rejected.columns and "reject_reason" not in accepted.columns

    cli.main(["merge", "--master", f"{out}/master", "--batch", customers])
    first = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    cli.main(["merge", "--master", f"{out}/master", "--batch", customers])
    second = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert (first["version"], second["version"]) == (1, 2)
    assert first["skipped_null_ids"] == spark.read.parquet(customers).where("CustomerID IS NULL").count()
    master = CustomerMaster(spark, f"{out}/master")
    assert_same_rows(master.read(1).toPandas(), master.read(2).toPandas())


def test_profile_and_prediction_commands(spark, capsys):
    folder, out = sample_dir("sf0.001"), tempfile.mkdtemp(prefix="cli-")
    customers, sales, lookups = (table_path(folder, n) for n in ("customer_records", "sales_facts", "lookup_files"))
    inputs = ["--customers", customers, "--sales", sales, "--lookups", lookups]
    cli.main(["profiles", *inputs, "--out", f"{out}/profiles"])
    assert spark.read.parquet(f"{out}/profiles").count() == enrichment.enrich_latest_customers(spark, folder).count()
    runs = ["--earlier-year", "2016", "--earlier-as-of", "2017-01-01", "--later-year", "2017", "--later-as-of", "2018-01-01"]
    cli.main(["compare-scores", *inputs, *runs, "--out", f"{out}/changes"])
    assert_same_rows(spark.read.parquet(f"{out}/changes").toPandas(), profiles.affluence_changes(spark, folder).toPandas())
    cli.main(["sales-versions", "--sales", sales, "--customers", customers, "--out", f"{out}/facts"])
    assert spark.read.parquet(f"{out}/facts").count() == spark.read.parquet(sales).select("transaction_id").distinct().count()
    cli.main(["predict-top-spenders", "--sales", sales, "--out", f"{out}/predicted"])
    assert 0.5 < json.loads(capsys.readouterr().out.strip().splitlines()[-1])["area_under_roc"] <= 1
