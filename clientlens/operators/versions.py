"""Customer record versions: latest version, full history and master merges.

Versions of a customer are ordered by ModifiedDate (null oldest), ties by the
column values in table order, nulls first, text by code point. The order is
total over distinct rows, so the latest version is well defined and merging
batches in any order, or re-merging one, gives the same master.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientlens import schemas
from clientlens.operators.hot_keys import left_join_spread


def version_key(columns=schemas.CUSTOMER_COLUMNS):
    """The ordering struct: ModifiedDate first, then every column in table order."""
    return F.struct(F.col("ModifiedDate").alias("_modified"), *[F.col(c) for c in columns])


def latest_versions(customers: DataFrame, columns=schemas.CUSTOMER_COLUMNS) -> DataFrame:
    """One row per non-null CustomerID: its latest version, all columns unchanged.

    ``max`` over the ordering struct combines partially on the map side, so
    only one candidate per customer and task reaches the shuffle.
    """
    best = (
        customers.where(F.col("CustomerID").isNotNull())
        .groupBy(F.col("CustomerID").alias("_id"))
        .agg(F.max(version_key(columns)).alias("_v"))
    )
    return best.select(*[F.col(f"_v.{c}").alias(c) for c in columns])


def numbered_versions(customers: DataFrame, columns=schemas.CUSTOMER_COLUMNS) -> DataFrame:
    """Every distinct version of each customer with all its columns, ``version`` (from 1, oldest
    first), ``valid_to`` (the next version's ModifiedDate) and ``is_current``.

    Rows are sorted by customer once; of equal ones, which then lie side by side, the last is kept.
    """
    rows = customers.where(F.col("CustomerID").isNotNull()).select(*columns)
    w = Window.partitionBy("CustomerID").orderBy(F.col("ModifiedDate").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in columns])
    rows_so_far = F.count(F.lit(1)).over(w)  # with all that equal the row
    return rows.select(
        "*",
        F.dense_rank().over(w).cast("int").alias("version"),
        F.lead("ModifiedDate").over(w).alias("valid_to"),
        F.lead(F.lit(1)).over(w).isNull().alias("is_current"),
        (F.row_number().over(w) == rows_so_far).alias("_last"),
    ).where("_last").drop("_last")


def version_history(customers: DataFrame, columns=schemas.CUSTOMER_COLUMNS) -> DataFrame:
    """Every distinct version of each customer, numbered from 1, with validity ranges."""
    return numbered_versions(customers, columns).select(
        "CustomerID", "version", "ModifiedDate", "valid_to", "is_current", "EmailAddress", "MobilePhone", "Postcode"
    )


def version_spans(customers: DataFrame, details) -> DataFrame:
    """``CustomerID, version``, the columns ``details`` and the time ``_from`` .. ``_to`` in which
    a version is in force, ``_to`` exclusive; null ends are open.

    A version is in force from its ModifiedDate (an unknown one counts as always) until the
    next one's; the first also before. The spans of one customer never overlap.
    """
    versions = numbered_versions(customers)
    return versions.select(
        "CustomerID",
        "version",
        *details,
        F.when(F.col("version") > 1, F.col("ModifiedDate")).alias("_from"),
        F.col("valid_to").alias("_to"),
        "is_current",
    ).where(F.col("is_current") | (F.col("_to").isNotNull() & (F.col("_from").isNull() | (F.col("_from") < F.col("_to"))))).drop("is_current")


def with_version_in_force(
    sales: DataFrame, customers: DataFrame, details=("CustomerListID", "Postcode", "State"), counts: DataFrame | None = None
) -> DataFrame:
    """Sales with ``version`` and ``details`` of the customer record in force at each sale.

    A sale meets one span of ``version_spans`` at most; the columns are null when no customer
    matches. The sales of a buyer with very many, such as a house account, are spread over
    tasks, each with a copy of that buyer's versions. ``counts`` are the ``key_counts`` of the
    buyers, if known; those of sales with re-sent copies will do.
    """
    spans = version_spans(customers, details).withColumnRenamed("CustomerID", "_key")
    at = F.col("transaction_datetime")
    met = (F.col("_from").isNull() | (F.col("_from") <= at)) & (F.col("_to").isNull() | (at < F.col("_to")))
    return left_join_spread(sales, spans, "SalesCustomerID", counts, met).select(*sales.columns, "version", *details)


def merge_versions(master: DataFrame, batch: DataFrame, columns=schemas.CUSTOMER_COLUMNS) -> DataFrame:
    """The master after merging ``batch``: a row replaces the stored one only when it
    would be chosen over it; new ids are inserted; null ids are skipped."""
    return latest_versions(master.select(*columns).unionByName(batch.select(*columns)), columns)
