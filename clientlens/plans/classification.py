"""Classification jobs: one row per distinct cleaned value, or per customer row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens.functions import (
    clean_email,
    clean_first_name,
    clean_last_name,
    clean_mobile,
    email_domain,
    email_prefix,
    export_email,
)
from clientlens.operators import classify
from clientlens.plans.inputs import Inputs


def _emails(inp: Inputs) -> DataFrame:
    return inp.raw_customers.select(clean_email("EmailAddress").alias("EmailAddress")).distinct()


def _export_emails(inp: Inputs) -> DataFrame:
    return inp.raw_customers.select(export_email("EmailAddress").alias("EmailAddress_")).distinct()


def role_email_flags(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    prefixes = _emails(inp).select(email_prefix("EmailAddress").alias("EmailPrefix")).distinct()
    return classify.role_email_type(prefixes, inp.lookups).select("EmailPrefix", "EmailType")


def tester_flags(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    rows = inp.raw_customers.select(
        "CustomerID",
        clean_first_name("FirstName").alias("FirstName"),
        clean_last_name("LastName").alias("LastName"),
        email_domain(clean_email("EmailAddress")).alias("EmailDomain"),
    )
    return classify.tester_flag(rows, inp.lookups).select("CustomerID", "FirstName", "LastName", "EmailDomain", "isTester")


def education_by_domain(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    domains = _emails(inp).select(email_domain("EmailAddress").alias("EmailDomain")).where(F.col("EmailDomain").isNotNull()).distinct()
    return classify.education_by_domain(domains, inp.lookups).select("EmailDomain", "Education")


def university_by_email(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    out = classify.university_by_email(_export_emails(inp), inp.lookups)
    return out.select(F.col("EmailAddress_").alias("EmailAddress"), "University")


def student_or_staff(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return _emails(inp).select("EmailAddress", classify.student_or_staff().alias("StudentOrStaff"))


def student_or_staff_unanchored(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return _export_emails(inp).select(
        F.col("EmailAddress_").alias("EmailAddress"), classify.student_or_staff_unanchored().alias("isStudentOrStaff")
    )


def business_by_email(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return classify.business_by_email(_emails(inp), inp.lookups).select("EmailAddress", "Business1")


def business_by_phone(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    phones = inp.raw_customers.select(clean_mobile("MobilePhone").alias("MobilePhone")).where(F.col("MobilePhone").isNotNull()).distinct()
    return classify.business_by_phone(phones, inp.lookups).select("MobilePhone", "Business2")


def _with_domain(inp: Inputs) -> DataFrame:
    return _emails(inp).withColumn("EmailDomain", email_domain("EmailAddress"))


def travel_agent_flags(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return classify.travel_agent_flag(_with_domain(inp), inp.lookups).select("EmailAddress", "isTA")


def hotel_flags(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return classify.hotel_flag(_with_domain(inp), inp.lookups).select("EmailAddress", "isHotel")


def resolve_business_type(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    rows = inp.raw_customers.select(
        "CustomerID",
        clean_email("EmailAddress").alias("EmailAddress"),
        clean_mobile("MobilePhone").alias("MobilePhone"),
    ).withColumn("EmailDomain", email_domain("EmailAddress"))
    return classify.business_type(rows, inp.lookups).select("CustomerID", "EmailAddress", "MobilePhone", "Business")


def business_contact_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose mobile and email name different business types, for directory upkeep."""
    inp = Inputs(spark, root)
    rows = inp.raw_customers.where("CustomerID is not null").select(
        "CustomerID",
        clean_email("EmailAddress").alias("EmailAddress"),
        clean_mobile("MobilePhone").alias("MobilePhone"),
    ).withColumn("EmailDomain", email_domain("EmailAddress"))
    typed = classify.business_type(rows, inp.lookups, drop=False)
    return (
        typed.select(
            "CustomerID", "EmailAddress", "MobilePhone", F.col("Business2").alias("phone_business"),
            F.coalesce("isHotel", "isTA", "Business1").alias("email_business"),
        )
        .where(F.col("phone_business") != F.col("email_business"))
        .distinct()
    )
