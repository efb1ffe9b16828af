"""Sales aggregates: yearly spend, peak spend, thresholds and sales checks.

Aggregations combine on the map side first, so a house account holding a
large share of all sales shrinks to one row per task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientlens import rules
from clientlens.functions.scores import round_half_even_ratio
from clientlens.operators.filters import positive_sales
from clientlens.operators.quantiles import DEFAULT_ACCURACY, exact_percentile


def yearly_spend(sales: DataFrame) -> DataFrame:
    """``SalesCustomerID, year, spend_per_year``: exact sum of positive sales per calendar year."""
    return (
        positive_sales(sales)
        .groupBy("SalesCustomerID", F.year("transaction_datetime").cast("int").alias("year"))
        .agg(F.sum("sales_amt").alias("spend_per_year"))
    )


def sales_in_year(sales: DataFrame, year: int) -> DataFrame:
    """Sales of one calendar year, as a range on the sale time that reaches the file scan."""
    start = F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    ts = F.col("transaction_datetime")
    return sales.where((ts >= start) & (ts < end))


def order_yearly_spend(yearly: DataFrame) -> DataFrame:
    """Yearly spend sorted by customer id, then year."""
    return yearly.orderBy("SalesCustomerID", "year")


def peak_spend(yearly: DataFrame) -> DataFrame:
    """``SalesCustomerID, max_spend``: highest yearly spend, rounded half-even to cents."""
    return yearly.groupBy("SalesCustomerID").agg(F.bround(F.max("spend_per_year"), 2).alias("max_spend"))


def spend_threshold(
    yearly: DataFrame,
    year: int = rules.THRESHOLD_YEAR,
    q: float = rules.THRESHOLD_QUANTILE,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """One row ``upper_threshold`` (exact, as a decimal): the q-th discrete percentile of
    one year's yearly spend over all buyers. Fails at once when that year has no sales."""
    values = yearly.where(F.col("year") == F.lit(year))
    threshold = exact_percentile(values, "spend_per_year", q, accuracy, out="upper_threshold")
    if threshold.first()["upper_threshold"] is None:
        raise ValueError(f"no sales with a positive amount in {year}: the spend threshold is undefined")
    return threshold


def score_against(max_spend, threshold):
    """1.0 at or above the threshold, else max_spend / threshold rounded half-even to 2 places."""
    return F.when(max_spend >= threshold, F.lit(1.0)).otherwise(round_half_even_ratio(max_spend, threshold))


def purchase_score(max_spend, threshold: DataFrame):
    """``score_against`` the one value of the table ``threshold``."""
    return score_against(max_spend, threshold.select("upper_threshold").scalar())


def purchase_scores(peak: DataFrame, threshold: DataFrame) -> DataFrame:
    """``SalesCustomerID, max_spend, purch_score``: each buyer's best year against the threshold."""
    score = purchase_score(F.col("max_spend"), threshold)
    return peak.select("SalesCustomerID", "max_spend", score.alias("purch_score"))


def buyer_summary(sales: DataFrame) -> DataFrame:
    """``SalesCustomerID, purchases, total_spend, last_purchase, max_spend`` over positive sales.

    Copies of a transaction lie in one year, so its distinct transactions are counted per
    year, in the same aggregation that sums the year's spend.
    """
    yearly = (
        positive_sales(sales)
        .groupBy("SalesCustomerID", F.year("transaction_datetime").alias("year"))
        .agg(
            F.count_distinct("transaction_id").alias("purchases"),
            F.sum("sales_amt").alias("spend_per_year"),
            F.max("transaction_datetime").alias("last_purchase"),
        )
    )
    return yearly.groupBy("SalesCustomerID").agg(
        F.sum("purchases").alias("purchases"),
        F.sum("spend_per_year").cast("decimal(38,2)").alias("total_spend"),
        F.max("last_purchase").alias("last_purchase"),
        F.bround(F.max("spend_per_year"), 2).alias("max_spend"),
    )


def top_by(df: DataFrame, value: str, key: str, k: int, rank: str = "rank") -> DataFrame:
    """The k rows with the largest ``value`` (ties by ``key`` ascending), numbered from 1.

    The limit runs as a per-task top-k merged into k rows, so only k rows ever
    meet in one task.
    """
    order = [F.col(value).desc(), F.col(key).asc()]
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_spenders(peak: DataFrame, k: int = 100) -> DataFrame:
    return top_by(peak, "max_spend", "SalesCustomerID", k)


def distinct_buyers_by_year(sales: DataFrame, relative_error: float = 0.05) -> DataFrame:
    """``year, buyers``: HyperLogLog estimate of distinct buyers with a positive sale per year.

    The sketch is sized at a quarter of the stated error, so estimates stay
    within it with high probability.
    """
    rsd = max(relative_error / 4.0, 0.005)
    return (
        positive_sales(sales)
        .groupBy(F.year("transaction_datetime").cast("int").alias("year"))
        .agg(F.approx_count_distinct("SalesCustomerID", rsd).cast("double").alias("buyers"))
    )


def late_sales_by_year(sales: DataFrame) -> DataFrame:
    """``year, late_rows, late_spend`` of sales loaded after their calendar year closed."""
    year = F.year("transaction_datetime")
    late = F.year("load_ts") > year
    counted = late & F.col("SalesCustomerID").isNotNull() & (F.col("sales_amt") > 0)
    return sales.groupBy(year.cast("int").alias("year")).agg(
        F.count_if(late).cast("bigint").alias("late_rows"),
        F.coalesce(F.sum(F.when(counted, F.col("sales_amt"))), F.lit(0).cast("decimal(28,2)")).alias("late_spend"),
    )


def orphan_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """``SalesCustomerID, transactions, total_amt`` for buyer ids matching no customer record.

    Sales are aggregated per buyer before the anti-join, so a heavy buyer is
    one row on the join's shuffle.
    """
    per_buyer = (
        sales.where(F.col("SalesCustomerID").isNotNull())
        .groupBy("SalesCustomerID")
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("sales_amt").alias("total_amt"))
    )
    ids = customers.select(F.col("CustomerID").alias("SalesCustomerID")).where(F.col("SalesCustomerID").isNotNull())
    return per_buyer.join(ids, "SalesCustomerID", "left_anti")


def dedupe_sales(sales: DataFrame) -> DataFrame:
    """One row per transaction id, its columns unchanged, with ``copies``, the rows it arrived in."""
    cols = [c for c in sales.columns if c != "transaction_id"]
    return sales.groupBy("transaction_id").agg(
        *[F.any_value(c).alias(c) for c in cols], F.count(F.lit(1)).alias("copies")
    ).select("transaction_id", *cols, "copies")
