"""Affluence scores as they stood at the start of every month, for audits and backtests.

All months are scored together. Sales and record versions become spans of months, from the
first scoring date that knows them to the first that knows better, so the tables meet once
per customer however many months there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientlens import rules
from clientlens.functions.dates import parse_birth_date
from clientlens.operators import affluence, spend
from clientlens.operators.filters import positive_sales
from clientlens.operators.quantiles import exact_percentile_by
from clientlens.operators.versions import version_spans
from clientlens.plans.inputs import Inputs
from clientlens.session import Scratch
from clientlens.sources.lookups import Lookups
from clientlens.sources.sinks import write_parquet
from clientlens.sources.tables import read_customer_records, read_sales_facts

FIRST_RUN, LAST_RUN = "2015-01-01", "2018-07-01"


def _month_after(moment: Column) -> Column:
    """The first start of a month later than ``moment``."""
    return F.add_months(F.trunc(F.to_date(moment), "month"), 1)


def _month_from(moment: Column) -> Column:
    """The first start of a month at or after ``moment``."""
    return _month_after(moment - F.expr("INTERVAL '0.000001' SECOND"))


def _months(start: Column, end: Column) -> Column:
    """The starts of months from ``start`` up to ``end``, exclusive; none when they cross."""
    months = F.sequence(start, F.add_months(end, -1), F.expr("INTERVAL 1 MONTH"))
    return F.when(start < end, months)


def _known_spend(sales: DataFrame, first: Column, end: Column) -> DataFrame:
    """``SalesCustomerID, year, spend_per_year`` as known from run ``start`` up to ``until``."""
    added = (
        positive_sales(sales.where(F.col("load_ts") < end.cast("timestamp_ntz")))
        .groupBy("SalesCustomerID", F.year("transaction_datetime").alias("year"), F.greatest(_month_after(F.col("load_ts")), first).alias("start"))
        .agg(F.sum("sales_amt").alias("added"))
        .where(F.col("start") < end)
    )
    by_start = Window.partitionBy("SalesCustomerID", "year").orderBy("start")
    return added.select(
        "SalesCustomerID", "year", "start",
        F.coalesce(F.lead("start").over(by_start), end).alias("until"),
        F.sum("added").over(by_start).alias("spend_per_year"),
    )


def _thresholds(known: DataFrame, q: float, scratch: Scratch) -> DataFrame:
    """``run, threshold``: each run's spend threshold, from the calendar year before it."""
    new_year = F.make_date(F.col("year") + 1, F.lit(1), F.lit(1))
    runs = _months(F.greatest("start", new_year), F.least(F.col("until"), F.add_months(new_year, 12)))
    values = known.select(F.explode(runs).alias("run"), "spend_per_year")
    return exact_percentile_by(values, "spend_per_year", "run", q, scratch).select("run", F.col("value").alias("threshold"))


def _peaks(known: DataFrame, end: Column) -> DataFrame:
    """``SalesCustomerID, start, until, max_spend``. Known spend never falls, so the peak is
    the highest value so far."""
    by_start = Window.partitionBy("SalesCustomerID").orderBy("start")
    return known.groupBy("SalesCustomerID", "start").agg(F.max("spend_per_year").alias("highest")).select(
        "SalesCustomerID", "start",
        F.coalesce(F.lead("start").over(by_start), end).alias("until"),
        F.max("highest").over(by_start).alias("max_spend"),
    )


def monthly_scores(
    raw_customers: DataFrame, sales: DataFrame, lookups: Lookups, first_run: str = FIRST_RUN, last_run: str = LAST_RUN,
    list_id: int = rules.MAIN_LIST_ID, q: float = rules.THRESHOLD_QUANTILE,
) -> DataFrame:
    """``CustomerID, run, affl_score`` for every start of a month from ``first_run`` to ``last_run``.

    A run knows the sales loaded before it and the record version then in force. Its threshold
    is that of the calendar year before it; without known sales in that year it scores nobody.
    """
    first, end = F.lit(first_run).cast("date"), F.add_months(F.lit(last_run).cast("date"), 1)
    scratch = Scratch(sales.sparkSession, "score_history")
    known = scratch.write(_known_spend(sales, first, end), "known_spend")
    versions = (
        version_spans(raw_customers, ["CustomerListID", "Gender", "DateOfBirth", "Postcode"])
        .where(F.col("CustomerListID") == F.lit(list_id))
        .select(
            "CustomerID", "Gender", parse_birth_date("DateOfBirth").alias("DateOfBirth"), "Postcode",
            F.greatest(_month_from(F.col("_from")), first).alias("_first"),
            F.least(_month_from(F.col("_to")), end).alias("_end"),
        )
    )
    runs = _months(F.greatest("_first", "start"), F.least("_end", "until"))
    rows = versions.join(_peaks(known, end), F.col("CustomerID") == F.col("SalesCustomerID")).select(
        "CustomerID", "Gender", "DateOfBirth", "Postcode", "max_spend", F.explode(runs).alias("run")
    )
    matched = affluence.match_census(affluence.with_census_key(rows, F.col("run")), lookups).where("_census_hit")
    # One row a run, so the thresholds are always small.
    scored = matched.join(F.broadcast(_thresholds(known, q, scratch)), "run")
    purchase = spend.score_against(F.col("max_spend"), F.col("threshold"))
    return scored.select("CustomerID", "run", affluence.affluence_score(purchase, F.col("bias_score")).alias("affl_score"))


def score_history(
    raw_customers: DataFrame, sales: DataFrame, lookups: Lookups, first_run: str = FIRST_RUN, last_run: str = LAST_RUN, **params
) -> DataFrame:
    """``CustomerID, valid_from, valid_to, affl_score``: one row for each longest series of months
    with the same score. ``valid_to`` is the first month after it, null for a series that lasts."""
    scores = monthly_scores(raw_customers, sales, lookups, first_run, last_run, **params)
    same = Window.partitionBy("CustomerID", "affl_score").orderBy("run")
    series = scores.withColumn("_series", F.add_months("run", -F.row_number().over(same)))
    after = F.add_months(F.max("run"), 1)
    return series.groupBy("CustomerID", "affl_score", "_series").agg(
        F.min("run").alias("valid_from"), F.when(F.max("run") < F.lit(last_run).cast("date"), after).alias("valid_to")
    ).select("CustomerID", "valid_from", "valid_to", "affl_score")


def affluence_score_history(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return score_history(inp.raw_customers, inp.sales, inp.lookups)


def run_score_history(
    spark: SparkSession, customers_path: str, sales_path: str, lookups_path: str, out_path: str, num_files: int | None = None, **params
) -> None:
    """Overwrite ``out_path`` with the score history as Parquet."""
    customers, sales = read_customer_records(spark, customers_path), read_sales_facts(spark, sales_path)
    write_parquet(score_history(customers, sales, Lookups.read(spark, lookups_path), **params), out_path, num_files)
