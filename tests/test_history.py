"""Monthly score history, against separate scoring runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clientlens.operators.versions import numbered_versions
from clientlens.plans import affluence, history
from clientlens.plans.inputs import Inputs
from clientlens.sources.tables import parse_customer_dates

IN_FORCE_SQL = """
SELECT * EXCEPT (_n) FROM (
    SELECT c.*, row_number() OVER (PARTITION BY CustomerID ORDER BY
        CASE WHEN version = 1 OR ModifiedDate IS NULL OR ModifiedDate <= timestamp_ntz'{day} 00:00:00' THEN version END DESC NULLS LAST) AS _n
    FROM record_versions c) WHERE _n = 1
"""


def test_history_equals_single_runs(spark, sf_dir):
    inp = Inputs(spark, sf_dir)
    numbered_versions(inp.raw_customers).createOrReplaceTempView("record_versions")
    series = [tuple(r) for r in history.affluence_score_history(spark, sf_dir).collect()]
    assert len({s[:2] for s in series}) == len(series) and series
    scored = 0
    for day in ("2015-01-01", "2016-03-01", "2017-12-01", "2018-07-01"):
        rows = parse_customer_dates(spark.sql(IN_FORCE_SQL.format(day=day)))
        sales = inp.sales.where(F.col("load_ts") < F.lit(day).cast("timestamp_ntz"))
        run = affluence.score(rows, sales, inp.lookups, as_of=day, year=int(day[:4]) - 1)
        expected = {r["CustomerID"]: r["affl_score"] for r in run.collect()}
        at = dt.date.fromisoformat(day)
        assert {c: score for c, start, end, score in series if start <= at and (end is None or at < end)} == expected
        scored += len(expected)
    assert scored
    starts = {(c, start): score for c, start, _, score in series}
    assert all(starts.get((c, end)) != score for c, _, end, score in series)
    assert all(start.day == 1 and (end is None or start < end <= dt.date(2018, 7, 1)) for _, start, end, _ in series)


def test_a_year_without_known_sales_scores_nobody(spark, sf_dir):
    inp = Inputs(spark, sf_dir)
    sales = inp.sales.where("year(transaction_datetime) <> 2016")
    runs = history.monthly_scores(inp.raw_customers, sales, inp.lookups, "2016-11-01", "2018-02-01").select("run").distinct().collect()
    assert {r["run"] for r in runs} == {dt.date(2016, 11, 1), dt.date(2016, 12, 1), dt.date(2018, 1, 1), dt.date(2018, 2, 1)}
