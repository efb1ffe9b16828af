"""The customer enrichment job and the reports built on its rows.

Enrichment cleanses main-list customer rows and adds age, inferred gender,
email parts, role-address and tester flags, education, student or staff, and
business type. Inferred labels are heuristics for marketing segmentation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens import rules, schemas
from clientlens.functions import age_group, age_in_years
from clientlens.operators import classify, gender
from clientlens.operators.filters import main_list
from clientlens.operators.spend import yearly_spend
from clientlens.operators.versions import latest_versions
from clientlens.plans.cleansing import cleanse_contacts, with_email_parts
from clientlens.plans.inputs import Inputs
from clientlens.sources.lookups import Lookups
from clientlens.sources.sinks import write_parquet


def enrich(
    customers: DataFrame, lookups: Lookups, list_id: int = rules.MAIN_LIST_ID, as_of=rules.AS_OF, source: DataFrame | None = None
) -> DataFrame:
    """Enriched rows of date-parsed customer records, one per kept input row. If the records were
    selected from a ``source`` at some cost, gender inference takes its names and addresses from there."""
    df = main_list(customers, list_id).select(*schemas.CONTACT_COLUMNS)
    values = None if source is None else main_list(source, list_id).select(*schemas.CONTACT_COLUMNS)
    return enrich_rows(df, lookups, as_of, values=values)


def enrich_rows(
    df: DataFrame, lookups: Lookups, as_of=rules.AS_OF, keep: tuple[str, ...] = (), values: DataFrame | None = None
) -> DataFrame:
    """Enrich already filtered, date-parsed contact rows; columns named in ``keep`` pass through.
    ``values`` are rows that hold at least the names and addresses of these, if others than these."""
    df = cleanse_contacts(df)
    df = df.withColumn("Age", age_in_years("DateOfBirth", as_of))
    df = gender.infer_gender(df, lookups, rows=None if values is None else cleanse_contacts(values))
    df = with_email_parts(df)
    df = classify.role_email_type(df, lookups)
    df = classify.tester_flag(df, lookups)
    df = classify.education_by_domain(df, lookups)
    df = df.withColumn("StudentOrStaff", classify.student_or_staff())
    df = classify.business_type(df, lookups)
    return df.select(*schemas.ENRICHED_COLUMNS, *keep)


def enrich_customers(spark: SparkSession, root: str, list_id: int = rules.MAIN_LIST_ID, as_of=rules.AS_OF) -> DataFrame:
    inp = Inputs(spark, root)
    return enrich(inp.customers, inp.lookups, list_id, as_of)


def run_enrich_customers(
    spark: SparkSession,
    customers_path: str,
    lookups_path: str,
    out_path: str,
    list_id: int = rules.MAIN_LIST_ID,
    as_of=rules.AS_OF,
    num_files: int | None = None,
) -> None:
    """Read customers and lookups, enrich, and overwrite ``out_path`` with Parquet."""
    from clientlens.sources.tables import load_customer_records

    customers = load_customer_records(spark, customers_path)
    enriched = enrich(customers, Lookups.read(spark, lookups_path), list_id, as_of)
    write_parquet(enriched, out_path, num_files)


def tester_review(spark: SparkSession, root: str) -> DataFrame:
    rows = enrich_customers(spark, root)
    return rows.where(F.col("isTester").isNotNull()).select(*schemas.TESTER_REVIEW_COLUMNS)


def enrich_latest_customers(spark: SparkSession, root: str, list_id: int = rules.MAIN_LIST_ID, as_of=rules.AS_OF) -> DataFrame:
    """Enrichment of each customer's latest version, when that version is on the list.

    The latest versions take a shuffle of all records, so only the enriched rows themselves are
    made from them.
    """
    from clientlens.sources.tables import parse_customer_dates

    inp = Inputs(spark, root)
    # Versions that tie on the columns up to the last contact column have the same contact data.
    last = max(map(schemas.CUSTOMER_COLUMNS.index, schemas.CONTACT_COLUMNS))
    columns = schemas.CUSTOMER_COLUMNS[: last + 1]
    # A version on another list only shows that older ones are outdated. Its list, which comes before
    # the contact data in the order of versions, already tells it apart from those on this list.
    on_list = F.col("CustomerListID") == list_id
    contact_data = columns[columns.index("CustomerListID") + 1 :]
    versions = inp.raw_customers.withColumns({c: F.when(on_list, F.col(c)) for c in contact_data})
    latest = parse_customer_dates(latest_versions(versions, columns))
    return enrich(latest, inp.lookups, list_id, as_of, source=inp.customers)


def business_type_counts(spark: SparkSession, root: str) -> DataFrame:
    rows = enrich_customers(spark, root)
    return (
        rows.where(F.col("Business").isNotNull())
        .groupBy("Business")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("CustomerID").alias("customers"))
    )


def demographic_profile(spark: SparkSession, root: str) -> DataFrame:
    rows = enrich_customers(spark, root).withColumn("age_group", age_group("Age"))
    return rows.groupBy("age_group", "Gender").agg(
        F.count(F.lit(1)).alias("customers"), F.count_distinct("CustomerID").alias("distinct_customers")
    )


def gender_mix_by_postcode(spark: SparkSession, root: str) -> DataFrame:
    rows = enrich_customers(spark, root)
    return rows.groupBy("Postcode", "Gender").agg(F.count(F.lit(1)).alias("customers"))


def spend_by_business_type(spark: SparkSession, root: str) -> DataFrame:
    """All-time positive spend per business type; a customer counts in every type it has.

    Spend is summed per buyer first, so the join to the membership rows meets
    one row per buyer.
    """
    inp = Inputs(spark, root)
    members = enrich(inp.customers, inp.lookups).select("Business", "CustomerID").distinct()
    per_buyer = (
        yearly_spend(inp.sales)
        .groupBy(F.col("SalesCustomerID").alias("CustomerID"))
        .agg(F.sum("spend_per_year").alias("spend"))
    )
    joined = members.join(per_buyer, "CustomerID", "left")
    return joined.groupBy("Business").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("spend").alias("buyers"),
        F.sum("spend").cast("decimal(38,2)").alias("total_spend"),
    )
