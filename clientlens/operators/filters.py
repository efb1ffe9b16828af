"""Row filters of the jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientlens import rules


def main_list(df: DataFrame, list_id: int = rules.MAIN_LIST_ID) -> DataFrame:
    """Rows with a customer id on the given customer list."""
    return df.where(F.col("CustomerID").isNotNull() & (F.col("CustomerListID") == F.lit(list_id)))


def exclude_emails(df: DataFrame, substrings=rules.EXCLUDED_EMAIL_SUBSTRINGS, col: str = "EmailAddress") -> DataFrame:
    """Drop rows whose raw email contains any substring (case-sensitive); null emails go too."""
    email = F.col(col)
    hits = [email.contains(s) for s in substrings]
    keep = email.isNotNull()
    if hits:
        keep = keep & ~reduce(lambda a, b: a | b, hits)
    return df.where(keep)


def reject_reason(list_id: int = rules.MAIN_LIST_ID):
    """Why a row is not on the main list: 'missing id', 'other list', or null when accepted."""
    return (
        F.when(F.col("CustomerID").isNull(), F.lit("missing id"))
        .when(F.col("CustomerListID").isNull() | (F.col("CustomerListID") != F.lit(list_id)), F.lit("other list"))
    )


def split_accepted(df: DataFrame, list_id: int = rules.MAIN_LIST_ID) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with ``reject_reason``); together they are the input."""
    tagged = df.withColumn("reject_reason", reject_reason(list_id))
    accepted = tagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = tagged.where(F.col("reject_reason").isNotNull())
    return accepted, rejected


def positive_sales(sales: DataFrame) -> DataFrame:
    """Sales with a customer and a positive amount; refunds are ignored, not netted."""
    return sales.where(F.col("SalesCustomerID").isNotNull() & (F.col("sales_amt") > 0))
