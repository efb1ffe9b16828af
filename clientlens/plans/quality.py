"""Data quality jobs over the customer export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens import rules, schemas
from clientlens.functions import clean_email, clean_mobile, email_domain
from clientlens.operators import filters, graph, quality
from clientlens.operators.spend import top_by
from clientlens.plans.inputs import Inputs
from clientlens.sources.sinks import write_parquet
from clientlens.sources.tables import read_customer_records


def customer_record_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.column_profile(Inputs(spark, root).raw_customers)


def duplicate_emails(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_emails(Inputs(spark, root).raw_customers)


def contact_links(customers: DataFrame) -> DataFrame:
    """``node, key`` edges from customer ids to their non-empty cleaned email and mobile."""
    ids = customers.where(F.col("CustomerID").isNotNull())
    email = ids.select(F.col("CustomerID").alias("node"), F.concat(F.lit("e:"), clean_email("EmailAddress")).alias("key"))
    mobile = ids.select(F.col("CustomerID").alias("node"), F.concat(F.lit("m:"), clean_mobile("MobilePhone")).alias("key"))
    edges = email.unionByName(mobile)
    return edges.where(F.col("key").isNotNull() & ~F.col("key").isin("e:", "m:"))


def duplicate_customer_groups(spark: SparkSession, root: str) -> DataFrame:
    return graph.linked_groups(contact_links(Inputs(spark, root).raw_customers))


def top_email_domains(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    c = Inputs(spark, root).raw_customers.where(F.col("CustomerID").isNotNull())
    domains = c.select("CustomerID", email_domain(clean_email("EmailAddress")).alias("EmailDomain"))
    counts = (
        domains.where(F.col("EmailDomain").isNotNull() & (F.col("EmailDomain") != ""))
        .groupBy("EmailDomain")
        .agg(F.count_distinct("CustomerID").alias("customers"))
    )
    return top_by(counts, "customers", "EmailDomain", k)


def run_quarantine(spark: SparkSession, customers_path: str, accepted_path: str, rejected_path: str, list_id: int = rules.MAIN_LIST_ID) -> None:
    """Overwrite ``accepted_path`` with accepted rows and ``rejected_path`` with rejected rows and reasons."""
    accepted, rejected = filters.split_accepted(read_customer_records(spark, customers_path), list_id)
    write_parquet(accepted, accepted_path)
    write_parquet(rejected, rejected_path)


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the quality jobs return, used by the tests to check the Spark plans.

_EMAIL_SQL = "CASE WHEN contains(EmailAddress, '@') THEN trim(lower(EmailAddress), ' ') ELSE '' END"


def _profile_sql(field) -> str:
    name = field.name
    text = field.dataType.simpleString() == "string"
    blanks = f"count(*) FILTER (WHERE trim({name}, ' \t') = '')" if text else "0"
    return (
        f"SELECT '{name}' AS column_name, count(*) AS rows, count(*) - count({name}) AS nulls, "
        f"CAST({blanks} AS BIGINT) AS blanks, count(DISTINCT {name}) AS distinct_values FROM customer_records"
    )


CUSTOMER_RECORD_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(_profile_sql(f) for f in schemas.CUSTOMER_RECORDS.fields)

DUPLICATE_EMAILS_SQL = f"""
SELECT e AS EmailAddress, count(DISTINCT CustomerID) AS customers
FROM (SELECT CustomerID, {_EMAIL_SQL} AS e FROM customer_records WHERE CustomerID IS NOT NULL) t
WHERE e <> '' GROUP BY 1 HAVING count(DISTINCT CustomerID) >= 2
"""

TOP_EMAIL_DOMAINS_SQL = f"""
SELECT EmailDomain, customers, CAST(rank AS INTEGER) AS rank FROM (
    SELECT EmailDomain, count(DISTINCT CustomerID) AS customers,
           row_number() OVER (ORDER BY count(DISTINCT CustomerID) DESC, EmailDomain) AS rank
    FROM (SELECT CustomerID, CASE WHEN contains(e, '@') THEN split_part(e, '@', 2) END AS EmailDomain
          FROM (SELECT CustomerID, {_EMAIL_SQL} AS e FROM customer_records WHERE CustomerID IS NOT NULL) t) s
    WHERE EmailDomain IS NOT NULL AND EmailDomain <> ''
    GROUP BY 1) r
WHERE rank <= 20
"""
