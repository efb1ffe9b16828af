"""Gender inference jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens import rules
from clientlens.functions import clean_email, clean_first_name, clean_salutation, name_tokens
from clientlens.operators import gender
from clientlens.operators.filters import main_list
from clientlens.plans.cleansing import cleanse_contacts
from clientlens.plans.inputs import Inputs


def gender_from_title(spark: SparkSession, root: str, default: str | None = None) -> DataFrame:
    inp = Inputs(spark, root)
    titles = inp.raw_customers.select(clean_salutation("Salutation").alias("Salutation")).distinct()
    return gender.gender_from_title(titles, inp.lookups, default=default).select("Salutation", "Gender_Title")


def gender_from_first_name(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    lexicon = gender.name_lexicon(inp.lookups.names, inp.lookups.nicknames)
    values = inp.raw_customers.select(clean_first_name("FirstName").alias("_value")).where(F.col("_value").isNotNull()).distinct()
    found = gender.first_name_genders(values, lexicon, inp.lookups)
    return values.join(found, "_value", "left").select(F.col("_value").alias("FirstName"), "Gender_Name")


def gender_from_email(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    lexicon = gender.name_lexicon(inp.lookups.names, inp.lookups.nicknames)
    values = inp.raw_customers.select(clean_email("EmailAddress").alias("_value")).distinct()
    found = gender.email_genders(values, lexicon, inp.lookups)
    return values.join(found, "_value", "left").select(F.col("_value").alias("EmailAddress"), "Gender_Email")


def resolve_customer_gender(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    rows = cleanse_contacts(inp.customers).select("CustomerID", "Salutation", "FirstName", "EmailAddress")
    return gender.infer_gender(rows, inp.lookups).select("CustomerID", "Gender")


def gender_inference_agreement(spark: SparkSession, root: str, list_id: int = rules.MAIN_LIST_ID) -> DataFrame:
    inp = Inputs(spark, root)
    rows = main_list(inp.customers, list_id)
    rows = rows.withColumn("reported_gender", F.lower(F.trim("Gender")))
    rows = cleanse_contacts(rows).select("reported_gender", "Salutation", "FirstName", "EmailAddress")
    inferred = gender.infer_gender(rows, inp.lookups, out="inferred_gender")
    return inferred.groupBy("reported_gender", "inferred_gender").agg(F.count(F.lit(1)).alias("customers"))


def unknown_first_names(spark: SparkSession, root: str) -> DataFrame:
    """First-name tokens known to neither lexicon, with the rows whose name holds them."""
    inp = Inputs(spark, root)
    tokens = inp.raw_customers.select(F.explode(F.array_distinct(name_tokens(clean_first_name("FirstName")))).alias("token"))
    lexicon = gender.name_lexicon(inp.lookups.names, inp.lookups.nicknames).select("token")
    unknown = tokens.join(inp.lookups.small(lexicon, "names", "nicknames"), "token", "left_anti")
    return unknown.groupBy("token").agg(F.count(F.lit(1)).alias("rows"))
