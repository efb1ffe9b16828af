"""Master merges and duplicate grouping, checked with DuckDB and a brute-force union-find."""

from __future__ import annotations

import datetime
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from clientlens import schemas
from clientlens.operators.quality import column_profile
from clientlens.operators.versions import numbered_versions
from clientlens.plans import cleansing, quality, versions
from clientlens.plans.versions import CustomerMaster
from clientlens.sources.tables import read_customer_records
from tests.helpers import assert_same_rows

LATEST_SQL = versions.LATEST_CUSTOMER_VERSIONS_SQL


def _check(got, duck, sql):
    assert_same_rows(got.toPandas(), duck.sql(sql).to_arrow_table().to_pandas())


def test_master_merge_in_batches_any_order(spark, sf_dir, duck):
    rows = read_customer_records(spark, os.path.join(sf_dir, "customer_records.parquet"))
    first, second, third = rows.randomSplit([1.0, 1.0, 1.0], seed=7)
    master = CustomerMaster(spark, os.path.join(tempfile.mkdtemp(prefix="master-"), "master"))
    reports = [master.merge(b) for b in (third, first, second, first)]
    assert [r.version for r in reports] == [1, 2, 3, 4]
    assert sum(r.skipped_null_ids for r in reports[:3]) == rows.where("CustomerID IS NULL").count()
    _check(master.read(), duck, LATEST_SQL)
    _check(versions.upsert_customer_master(spark, sf_dir), duck, LATEST_SQL)


def test_small_batch_rewrites_only_its_buckets(spark, sf_dir):
    rows = read_customer_records(spark, os.path.join(sf_dir, "customer_records.parquet"))
    root = os.path.join(tempfile.mkdtemp(prefix="master-"), "master")
    CustomerMaster(spark, root, buckets=16).merge(rows)
    one = rows.where("CustomerID IS NOT NULL").limit(1).withColumn("ModifiedDate", F.lit("2030-01-01 00:00:00").cast("timestamp_ntz"))
    one = one.withColumn("City", F.lit("Newtown"))
    master = CustomerMaster(spark, root)
    report = master.merge(one)
    assert master.buckets == 16 and len([f for f in os.listdir(report.path) if f.startswith("bucket=")]) == 1
    assert len(master.superseded()) == 1
    before, after = master.read(1), master.read()
    assert after.count() == before.count() and after.exceptAll(before).collect() == one.collect()


def test_versions_of_repeated_rows_are_numbered_once(spark):
    day = lambda n: n and datetime.datetime(2017, 1, n)
    records = [(1, "a", 2), (1, None, 2), (1, "b", None), (1, "a", 2), (1, "a", 3), (1, "a", 2), (2, None, None), (2, None, None), (None, "a", 1), (1, "a", 3)]
    rows = [tuple({"CustomerID": i, "City": city, "ModifiedDate": day(n)}.get(c) for c in schemas.CUSTOMER_COLUMNS) for i, city, n in records]
    numbered = numbered_versions(spark.createDataFrame(rows, schemas.CUSTOMER_RECORDS))
    found = sorted((r.CustomerID, r.version, r.City, r.ModifiedDate, r.valid_to, r.is_current) for r in numbered.collect())
    assert found == [
        (1, 1, "b", None, day(2), False),
        (1, 2, None, day(2), day(2), False),
        (1, 3, "a", day(2), day(3), False),
        (1, 4, "a", day(3), None, True),
        (2, 1, None, None, None, True),
    ]
    # Whole records are dealt to tasks once only.
    assert numbered._jdf.queryExecution().sparkPlan().toString().count("Aggregate") == 0


def test_sales_are_deduplicated_once(spark, sf_dir):
    plan = versions.sales_with_customer_version(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(transaction_id") == 1


def test_duplicate_customer_groups(spark, sf_dir, duck):
    got = quality.duplicate_customer_groups(spark, sf_dir).toPandas()
    rows = duck.sql(
        f"SELECT CustomerID, {cleansing._EMAIL_SQL} AS e, {cleansing._MOBILE_SQL} AS m "
        "FROM customer_records WHERE CustomerID IS NOT NULL"
    ).fetchall()
    parent: dict[int, int] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_owner: dict[str, int] = {}
    for cid, e, m in rows:
        find(cid)
        for key in (f"e:{e}" if e else None, f"m:{m}" if m else None):
            if key is None:
                continue
            if key in first_owner:
                a, b = find(cid), find(first_owner[key])
                parent[max(a, b)] = min(a, b)
            else:
                first_owner[key] = cid
    groups: dict[int, list[int]] = {}
    for cid in parent:
        groups.setdefault(find(cid), []).append(cid)
    expected = [(c, min(g), len(g)) for g in groups.values() if len(g) >= 2 for c in g]
    assert_same_rows(got, pd.DataFrame(expected, columns=got.columns))


def test_column_profile_groups_one_column_at_a_time(spark):
    rows = spark.createDataFrame([(1, " \t"), (1, "a"), (None, "A"), (2, None), (2, "a")], "k int, t string")
    profile = column_profile(rows)
    assert sorted(map(tuple, profile.collect())) == [("k", 5, 1, 0, 2), ("t", 5, 1, 1, 3)]
    assert sorted(map(tuple, column_profile(rows.limit(0)).collect())) == [("k", 0, 0, 0, 0), ("t", 0, 0, 0, 0)]
    # Expand would copy whole rows once for each column.
    assert "Expand" not in profile._jdf.queryExecution().executedPlan().toString()
