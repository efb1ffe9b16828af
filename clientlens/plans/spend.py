"""Spend jobs over sales facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens import rules
from clientlens.operators import quantiles, spend
from clientlens.operators.versions import latest_versions
from clientlens.plans.inputs import Inputs
from clientlens.plans.versions import LATEST_CUSTOMER_VERSIONS_SQL
from clientlens.session import Scratch
from clientlens.sources.sinks import write_parquet
from clientlens.sources.tables import read_sales_facts


def yearly_spend(spark: SparkSession, root: str) -> DataFrame:
    return spend.yearly_spend(Inputs(spark, root).sales)


def _yearly_of(spark: SparkSession, root: str, year: int) -> DataFrame:
    return spend.yearly_spend(spend.sales_in_year(Inputs(spark, root).sales, year))


def yearly_spend_report(spark: SparkSession, root: str) -> DataFrame:
    return spend.order_yearly_spend(yearly_spend(spark, root))


def peak_spend(spark: SparkSession, root: str) -> DataFrame:
    return spend.peak_spend(yearly_spend(spark, root))


def spend_threshold(spark: SparkSession, root: str, year: int = rules.THRESHOLD_YEAR, q: float = rules.THRESHOLD_QUANTILE) -> DataFrame:
    t = spend.spend_threshold(_yearly_of(spark, root, year), year, q)
    return t.select(F.col("upper_threshold").cast("double"))


def spend_threshold_by_list(spark: SparkSession, root: str, year: int = rules.THRESHOLD_YEAR, q: float = rules.THRESHOLD_QUANTILE) -> DataFrame:
    """The year's exact spend threshold per customer list, beside the one over all lists.

    A buyer belongs to the list of its latest record version; buyers without one form the
    null list.
    """
    yearly = _yearly_of(spark, root, year)
    overall = spend.spend_threshold(yearly, year, q).first()["upper_threshold"]
    lists = latest_versions(Inputs(spark, root).raw_customers).select("CustomerID", "CustomerListID")
    values = yearly.join(lists, F.col("SalesCustomerID") == F.col("CustomerID"), "left")
    found = quantiles.exact_percentile_by(values, "spend_per_year", "CustomerListID", q, Scratch(spark, "spend_threshold_by_list"))
    return found.select(
        "CustomerListID",
        F.col("rows").alias("buyers"),
        F.col("value").cast("double").alias("upper_threshold"),
        F.lit(overall).cast("double").alias("overall_threshold"),
    )


def spend_threshold_approx(
    spark: SparkSession, root: str, year: int = rules.THRESHOLD_YEAR, quantiles_=(0.1, 0.8), relative_error: float = 0.1
) -> DataFrame:
    values = _yearly_of(spark, root, year)
    return quantiles.approx_percentiles(values, "spend_per_year", quantiles_, relative_error)


def spend_threshold_by_year_approx(spark: SparkSession, root: str, q: float = rules.THRESHOLD_QUANTILE, relative_error: float = 0.1) -> DataFrame:
    return quantiles.approx_percentile_by(yearly_spend(spark, root), "spend_per_year", "year", q, relative_error, "upper_threshold")


def purchase_scores(spark: SparkSession, root: str, year: int = rules.THRESHOLD_YEAR, q: float = rules.THRESHOLD_QUANTILE) -> DataFrame:
    threshold = spend.spend_threshold(_yearly_of(spark, root, year), year, q)
    return spend.purchase_scores(spend.peak_spend(yearly_spend(spark, root)), threshold)


def top_spenders(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return spend.top_spenders(peak_spend(spark, root), k)


def late_sales_by_year(spark: SparkSession, root: str) -> DataFrame:
    return spend.late_sales_by_year(Inputs(spark, root).sales)


def orphan_sales(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return spend.orphan_sales(inp.sales, inp.raw_customers)


def distinct_buyers_by_year_approx(spark: SparkSession, root: str, relative_error: float = 0.05) -> DataFrame:
    return spend.distinct_buyers_by_year(Inputs(spark, root).sales, relative_error)


def dedupe_sales_facts(spark: SparkSession, root: str) -> DataFrame:
    return spend.dedupe_sales(Inputs(spark, root).sales)


def run_dedupe_sales_facts(spark: SparkSession, sales_path: str, out_path: str, num_files: int | None = None) -> int:
    """Overwrite ``out_path`` with one row per transaction; return the copies removed."""
    deduped = spend.dedupe_sales(read_sales_facts(spark, sales_path))
    write_parquet(deduped, out_path, num_files)
    written = spark.read.parquet(out_path)
    return written.agg(F.sum(F.col("copies") - 1).alias("removed")).first()["removed"] or 0


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the spend jobs return, used by the tests to check the Spark plans.

YEARLY_SPEND_SQL = """
SELECT SalesCustomerID,
       CAST(year(transaction_datetime) AS INTEGER) AS year,
       SUM(sales_amt) AS spend_per_year
FROM sales_facts
WHERE SalesCustomerID IS NOT NULL AND sales_amt > 0
GROUP BY 1, 2
"""

PEAK_SPEND_SQL = f"""
SELECT SalesCustomerID, MAX(spend_per_year) AS max_spend
FROM ({YEARLY_SPEND_SQL}) y
GROUP BY 1
"""

SPEND_THRESHOLD_2017_SQL = f"""
WITH v AS (SELECT spend_per_year AS s FROM ({YEARLY_SPEND_SQL}) y WHERE year = 2017),
     r AS (SELECT s, cume_dist() OVER (ORDER BY s) AS cd FROM v)
SELECT CAST(MIN(s) AS DOUBLE) AS upper_threshold FROM r WHERE cd >= 0.8
"""

SPEND_THRESHOLD_BY_LIST_2017_SQL = f"""
WITH l AS (SELECT CustomerID, CustomerListID FROM ({LATEST_CUSTOMER_VERSIONS_SQL}) c),
     v AS (SELECT l.CustomerListID, spend_per_year AS s
           FROM ({YEARLY_SPEND_SQL}) y LEFT JOIN l ON l.CustomerID = y.SalesCustomerID WHERE year = 2017),
     r AS (SELECT *, cume_dist() OVER (PARTITION BY CustomerListID ORDER BY s) AS cd FROM v)
SELECT CustomerListID, COUNT(*) AS buyers, CAST(MIN(s) FILTER (WHERE cd >= 0.8) AS DOUBLE) AS upper_threshold,
       (SELECT upper_threshold FROM ({SPEND_THRESHOLD_2017_SQL}) t) AS overall_threshold
FROM r GROUP BY 1
"""

PURCHASE_SCORES_2017_SQL = f"""
WITH p AS ({PEAK_SPEND_SQL}),
     v AS (SELECT spend_per_year AS s FROM ({YEARLY_SPEND_SQL}) y WHERE year = 2017),
     r AS (SELECT s, cume_dist() OVER (ORDER BY s) AS cd FROM v),
     t AS (SELECT MIN(s) AS t FROM r WHERE cd >= 0.8),
     c AS (SELECT p.SalesCustomerID, p.max_spend, t.t,
                  CAST(round(p.max_spend * 100) AS HUGEINT) * 100 AS a,
                  CAST(round(t.t * 100) AS HUGEINT) AS b
           FROM p CROSS JOIN t),
     d AS (SELECT *, a // b AS q, a % b AS rem FROM c)
SELECT SalesCustomerID, max_spend,
       CASE WHEN max_spend >= t THEN 1.0
            ELSE CAST(CASE WHEN 2 * rem > b THEN q + 1
                           WHEN 2 * rem < b THEN q
                           WHEN q % 2 = 1 THEN q + 1 ELSE q END AS DOUBLE) / 100.0
       END AS purch_score
FROM d
"""

TOP_SPENDERS_SQL = f"""
SELECT SalesCustomerID, max_spend, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (ORDER BY max_spend DESC, SalesCustomerID ASC) AS rank
      FROM ({PEAK_SPEND_SQL}) p) r
WHERE rank <= 100
"""

LATE_SALES_BY_YEAR_SQL = """
SELECT CAST(year(transaction_datetime) AS INTEGER) AS year,
       COUNT(*) FILTER (WHERE year(load_ts) > year(transaction_datetime)) AS late_rows,
       COALESCE(SUM(sales_amt) FILTER (WHERE year(load_ts) > year(transaction_datetime)
                                         AND SalesCustomerID IS NOT NULL AND sales_amt > 0), 0) AS late_spend
FROM sales_facts
GROUP BY 1
"""

ORPHAN_SALES_SQL = """
SELECT SalesCustomerID, COUNT(*) AS transactions, SUM(sales_amt) AS total_amt
FROM sales_facts s
WHERE SalesCustomerID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_records c WHERE c.CustomerID = s.SalesCustomerID)
GROUP BY 1
"""

DEDUPED_SALES_SQL = """
SELECT transaction_id, any_value(SalesCustomerID) AS SalesCustomerID,
       any_value(transaction_datetime) AS transaction_datetime, any_value(sales_amt) AS sales_amt,
       any_value(load_ts) AS load_ts, COUNT(*) AS copies
FROM sales_facts
GROUP BY 1
"""

SALES_WITH_YEAR_SQL = """
SELECT *, CAST(year(transaction_datetime) AS INTEGER) AS year FROM sales_facts
"""
