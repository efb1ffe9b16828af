"""Streaming jobs: files arrive in batches with a stop and restart between them;
once everything has arrived the results equal the batch jobs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from clientlens.plans import enrichment, spend
from clientlens.sources.tables import read_customer_records, read_sales_facts, table_path
from clientlens.streaming import enrich as stream_enrich
from clientlens.streaming import spend as stream_spend
from tests.helpers import assert_same_rows


def _write_parts(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files by ranges of ``order_col``; return their paths."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part-{i:03d}")
        ranked.where(F.col("_part") == i).drop("_part").write.parquet(path)
        paths.append(path)
    return paths


def _arrive(paths, inbox):
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(inbox, f"{os.path.basename(p)}-{name}"))


def test_yearly_spend_stream_survives_restart(spark, sf_dir):
    base = tempfile.mkdtemp(prefix="stream-spend-")
    sales = read_sales_facts(spark, table_path(sf_dir, "sales_facts"))
    parts = _write_parts(sales, os.path.join(base, "staged"), 4, "load_ts")
    inbox = os.path.join(base, "inbox")
    os.makedirs(inbox)
    changes, checkpoint = os.path.join(base, "changes"), os.path.join(base, "checkpoint")
    for batch in (parts[:1], parts[1:3], parts[3:]):
        _arrive(batch, inbox)
        stream_spend.start_yearly_spend_stream(
            spark, inbox, changes, checkpoint, max_files_per_trigger=1, compact_every=2
        ).awaitTermination()
    assert "upto=1" in os.listdir(changes)
    got = stream_spend.current_yearly_spend(spark, changes)
    assert_same_rows(got.toPandas(), spend.yearly_spend(spark, sf_dir).toPandas())
    peak = stream_spend.peak_spend(got)
    assert_same_rows(peak.toPandas(), spend.peak_spend(spark, sf_dir).toPandas())


def test_enrich_stream_survives_restart(spark, sf_dir):
    base = tempfile.mkdtemp(prefix="stream-enrich-")
    customers = read_customer_records(spark, table_path(sf_dir, "customer_records"))
    parts = _write_parts(customers, os.path.join(base, "staged"), 3, "CreatedDate")
    inbox = os.path.join(base, "inbox")
    os.makedirs(inbox)
    out, checkpoint = os.path.join(base, "out"), os.path.join(base, "checkpoint")
    lookups = table_path(sf_dir, "lookup_files")
    for batch in (parts[:1], parts[1:]):
        _arrive(batch, inbox)
        stream_enrich.start_enrich_stream(spark, inbox, lookups, out, checkpoint).awaitTermination()
    got = stream_enrich.read_enriched(spark, out)
    assert_same_rows(got.toPandas(), enrichment.enrich_customers(spark, sf_dir).toPandas())
