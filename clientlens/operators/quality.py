"""Data quality checks of the customer export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from clientlens.functions.text import clean_email


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name, rows, nulls, blanks, distinct_values``.

    Blanks are string values empty after removing spaces and tabs at both
    ends. Distinct values are compared exactly. Each column is read and grouped
    by itself, so a task holds values of one column and never whole rows.
    """
    return reduce(DataFrame.unionByName, [_profile_of(df, f) for f in df.schema.fields])


def _profile_of(df: DataFrame, field: StructField) -> DataFrame:
    value, n = F.col("value"), F.col("n")
    blank = F.regexp_replace(value, r"^[ \t]+|[ \t]+$", "") == "" if isinstance(field.dataType, StringType) else F.lit(False)
    rows_where = lambda condition: F.coalesce(F.sum(F.when(condition, n)), F.lit(0).cast("bigint"))
    values = df.groupBy(F.col(field.name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return values.agg(
        F.lit(field.name).alias("column_name"),
        rows_where(F.lit(True)).alias("rows"),
        rows_where(value.isNull()).alias("nulls"),
        rows_where(blank).alias("blanks"),
        F.count(value).alias("distinct_values"),
    )


def duplicate_emails(customers: DataFrame) -> DataFrame:
    """Cleaned emails (not '') used by two or more customer ids, with ``customers``."""
    emails = customers.where(F.col("CustomerID").isNotNull()).select(
        "CustomerID", clean_email("EmailAddress").alias("EmailAddress")
    )
    counts = emails.where(F.col("EmailAddress") != "").groupBy("EmailAddress").agg(
        F.count_distinct("CustomerID").alias("customers")
    )
    return counts.where(F.col("customers") >= 2)
