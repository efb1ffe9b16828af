"""The customer export job: export cleansing rules, university and student status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens import rules, schemas
from clientlens.functions import (
    clean_birth_date,
    clean_first_name,
    clean_last_name,
    clean_location,
    clean_mobile,
    clean_postcode,
    clean_salutation,
    export_email,
)
from clientlens.operators import classify, gender
from clientlens.operators.filters import exclude_emails, main_list
from clientlens.plans.inputs import Inputs
from clientlens.sources.lookups import Lookups
from clientlens.sources.sinks import write_csv_gzip


def export(
    customers: DataFrame,
    lookups: Lookups,
    list_id: int = rules.MAIN_LIST_ID,
    substrings=rules.EXCLUDED_EMAIL_SUBSTRINGS,
    universities: DataFrame | None = None,
) -> DataFrame:
    """Export rows of date-parsed customer records in the export column order."""
    df = main_list(exclude_emails(customers, substrings), list_id)
    df = df.withColumn("EmailAddress_", export_email("EmailAddress"))
    df = classify.university_by_email(df, lookups, "EmailAddress_", universities=universities)
    df = df.withColumn("isStudentOrStaff", classify.student_or_staff_unanchored("EmailAddress_"))
    df = df.withColumns(
        {
            "Postcode": clean_postcode("Postcode"),
            "Salutation": clean_salutation("Salutation"),
            "DateOfBirth": clean_birth_date("DateOfBirth"),
            "FirstName": clean_first_name("FirstName", "left"),
            "LastName": clean_last_name("LastName", "left"),
            "MobilePhone": clean_mobile("MobilePhone"),
            "State": clean_location("State"),
            "City": clean_location("City"),
            "CountryName": clean_location("CountryName"),
        }
    )
    df = gender.gender_from_title(df, lookups, default="")
    return df.select(*schemas.EXPORT_COLUMNS)


def export_customers(spark: SparkSession, root: str, list_id: int = rules.MAIN_LIST_ID, substrings=rules.EXCLUDED_EMAIL_SUBSTRINGS) -> DataFrame:
    inp = Inputs(spark, root)
    return export(inp.customers, inp.lookups, list_id, substrings)


def export_latest_customers(spark: SparkSession, root: str, list_id: int = rules.MAIN_LIST_ID, substrings=rules.EXCLUDED_EMAIL_SUBSTRINGS) -> DataFrame:
    """The export extract over each customer's latest record version: one row per customer id."""
    from clientlens.operators.versions import latest_versions
    from clientlens.sources.tables import parse_customer_dates

    inp = Inputs(spark, root)
    return export(parse_customer_dates(latest_versions(inp.raw_customers)), inp.lookups, list_id, substrings)


def run_export_customers(
    spark: SparkSession,
    customers_path: str,
    lookups_path: str,
    out_path: str,
    list_id: int = rules.MAIN_LIST_ID,
    substrings=rules.EXCLUDED_EMAIL_SUBSTRINGS,
    num_files: int | None = None,
) -> None:
    """Read customers and lookups, export, and overwrite ``out_path`` with gzip CSV."""
    from clientlens.sources.tables import load_customer_records

    customers = load_customer_records(spark, customers_path)
    rows = export(customers, Lookups.read(spark, lookups_path), list_id, substrings)
    write_csv_gzip(rows, out_path, num_files)


def university_enrolment_counts(spark: SparkSession, root: str) -> DataFrame:
    rows = export_customers(spark, root)
    return rows.groupBy("University", "isStudentOrStaff").agg(F.count(F.lit(1)).alias("rows"))
