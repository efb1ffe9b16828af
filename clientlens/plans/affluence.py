"""The affluence scoring job and its summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens import rules, schemas
from clientlens.functions.text import strip_white_space
from clientlens.operators import affluence, spend
from clientlens.operators.versions import latest_versions
from clientlens.plans.inputs import Inputs
from clientlens.sources.lookups import Lookups
from clientlens.sources.sinks import write_parquet


def score(
    customers: DataFrame,
    sales: DataFrame,
    lookups: Lookups,
    list_id: int = rules.MAIN_LIST_ID,
    as_of=rules.AS_OF,
    year: int = rules.THRESHOLD_YEAR,
    q: float = rules.THRESHOLD_QUANTILE,
) -> DataFrame:
    """Scored rows with every working column: income, age group, raw gender and scores.

    The threshold uses all buyers on every list; peak spend uses all years.
    """
    yearly = spend.yearly_spend(sales)
    threshold = spend.spend_threshold(spend.yearly_spend(spend.sales_in_year(sales, year)), year, q)
    purchase = spend.purchase_scores(spend.peak_spend(yearly), threshold)
    income = affluence.customer_income_scores(customers, lookups, list_id, as_of)
    return affluence.score_rows(income, purchase)


def score_affluence(spark: SparkSession, root: str, list_id: int = rules.MAIN_LIST_ID, as_of=rules.AS_OF, year: int = rules.THRESHOLD_YEAR, q: float = rules.THRESHOLD_QUANTILE) -> DataFrame:
    inp = Inputs(spark, root)
    return score(inp.customers, inp.sales, inp.lookups, list_id, as_of, year, q).select(*schemas.SCORE_COLUMNS)


def run_score_affluence(
    spark: SparkSession,
    customers_path: str,
    sales_path: str,
    lookups_path: str,
    out_path: str,
    num_files: int | None = None,
    **params,
) -> None:
    """Read the three inputs with declared types, score, and overwrite ``out_path`` with Parquet."""
    from clientlens.sources.tables import load_customer_records, read_sales_facts

    rows = score(
        load_customer_records(spark, customers_path),
        read_sales_facts(spark, sales_path),
        Lookups.read(spark, lookups_path),
        **params,
    )
    write_parquet(rows.select(*schemas.SCORE_COLUMNS), out_path, num_files)


def affluence_score_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Customers per tenth of the affluence score and income band, over latest record versions."""
    from clientlens.sources.tables import parse_customer_dates

    inp = Inputs(spark, root)
    scored = score(parse_customer_dates(latest_versions(inp.raw_customers)), inp.sales, inp.lookups)
    # Rounding keeps a score such as 0.7 from falling just below its boundary; 1 counts in the last band.
    tenth = F.least(F.floor(F.round(F.col("affl_score") * 10, 6)), F.lit(9)).cast("int")
    band = F.format_string("%.1f-%.1f", tenth / 10, (tenth + 1) / 10)
    return scored.groupBy(band.alias("score_band"), "income").agg(F.count(F.lit(1)).alias("customers"))


def score_latest_affluence(
    spark: SparkSession, root: str, list_id: int = rules.MAIN_LIST_ID, as_of=rules.AS_OF, year: int = rules.THRESHOLD_YEAR, q: float = rules.THRESHOLD_QUANTILE
) -> DataFrame:
    """Affluence scores over each customer's latest record version: one row per customer id.

    Re-exported copies and superseded versions of a customer would otherwise
    each get a score row; here only the version the customer master keeps is
    scored, when it is on the list.
    """
    from clientlens.sources.tables import parse_customer_dates

    inp = Inputs(spark, root)
    latest = parse_customer_dates(latest_versions(inp.raw_customers))
    return score(latest, inp.sales, inp.lookups, list_id, as_of, year, q).select(*schemas.SCORE_COLUMNS)


def customer_income_scores(spark: SparkSession, root: str, list_id: int = rules.MAIN_LIST_ID, as_of=rules.AS_OF) -> DataFrame:
    inp = Inputs(spark, root)
    rows = affluence.customer_income_scores(inp.customers, inp.lookups, list_id, as_of)
    return rows.select("CustomerID", "age_group", "abs_col", "income", "bias_score")


def unmatched_census_customers(spark: SparkSession, root: str, list_id: int = rules.MAIN_LIST_ID, as_of=rules.AS_OF) -> DataFrame:
    inp = Inputs(spark, root)
    return affluence.unmatched_census_customers(inp.customers, inp.lookups, list_id, as_of)


def affluent_customers(spark: SparkSession, root: str, threshold: float = rules.AFFLUENCE_THRESHOLD) -> DataFrame:
    rows = score_affluence(spark, root)
    return rows.where(F.col("affl_score") >= F.lit(threshold)).groupBy("CustomerID").agg(F.max("affl_score").alias("affl_score"))


def _summary(rows: DataFrame, keys, threshold: float = rules.AFFLUENCE_THRESHOLD):
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("affl_score").alias("mean_affl_score"),
        F.count_if(F.col("affl_score") >= F.lit(threshold)).cast("bigint").alias("affluent"),
    )


def affluence_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    rows = score(inp.customers, inp.sales, inp.lookups).withColumn("gender", F.lower("Gender"))
    return _summary(rows, ["age_group", "gender"])


def affluence_by_state(spark: SparkSession, root: str, threshold: float = rules.AFFLUENCE_THRESHOLD) -> DataFrame:
    """Score rows grouped by the state of each customer's latest record."""
    inp = Inputs(spark, root)
    rows = score(inp.customers, inp.sales, inp.lookups).select("CustomerID", "affl_score")
    state = strip_white_space(F.lower("State"))
    states = latest_versions(inp.raw_customers).select(
        "CustomerID", F.when(state != "", state).alias("state")
    )
    joined = rows.join(states, "CustomerID", "left")
    return joined.groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("CustomerID").alias("customers"),
        F.avg("affl_score").alias("mean_affl_score"),
        F.count_if(F.col("affl_score") >= F.lit(threshold)).cast("bigint").alias("affluent"),
    )


def customers_without_purchases(spark: SparkSession, root: str, list_id: int = rules.MAIN_LIST_ID) -> DataFrame:
    inp = Inputs(spark, root)
    ids = (
        inp.raw_customers.where(F.col("CustomerID").isNotNull() & (F.col("CustomerListID") == F.lit(list_id)))
        .select("CustomerID")
        .distinct()
    )
    buyers = spend.yearly_spend(inp.sales).select(F.col("SalesCustomerID").alias("CustomerID")).distinct()
    return ids.join(buyers, "CustomerID", "left_anti")


# Reference SQL (DuckDB, tables registered as views under their names) stating
# which main-list customers have no positive sale, used by the tests.
CUSTOMERS_WITHOUT_PURCHASES_SQL = """
SELECT DISTINCT CustomerID FROM customer_records
WHERE CustomerID IS NOT NULL AND CustomerListID = 2
  AND CustomerID NOT IN (SELECT SalesCustomerID FROM sales_facts
                         WHERE SalesCustomerID IS NOT NULL AND sales_amt > 0)
"""
