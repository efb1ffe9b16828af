"""Jobs that build lookup files for the other jobs: first-name genders and census incomes."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens import rules
from clientlens.functions.text import clean_first_name, clean_salutation, name_tokens
from clientlens.operators.gender import gender_from_title
from clientlens.operators.versions import latest_versions
from clientlens.plans.inputs import Inputs
from clientlens.plans.profiles import reported_gender
from clientlens.sources.lookups import Lookups
from clientlens.sources.sinks import write_json_object
from clientlens.sources.tables import read_customer_records

SHARE = Decimal("0.9")
INCOME_CATEGORIES = (*rules.INCOME_SCORES, "not stated")


def name_genders(customers: DataFrame, lookups: Lookups, share: Decimal = SHARE) -> DataFrame:
    """``name, males, females, gender`` of each first-name token of ``customers``, one row each.

    A customer's gender is that of the title, else the reported one; others don't count. A
    name is 'm' or 'f' when at least ``share`` of its bearers are, else 'u'.
    """
    titled = gender_from_title(customers.select(clean_salutation("Salutation").alias("Salutation"), "FirstName", "Gender"), lookups)
    known = titled.select(
        F.coalesce("Gender_Title", reported_gender(F.col("Gender"))).alias("known"),
        F.explode(F.array_distinct(name_tokens(clean_first_name("FirstName")))).alias("name"),
    ).where(F.col("known").isNotNull() & ~F.col("name").isin(list(rules.TEST_WORDS)))
    counts = known.groupBy("name").agg(F.count_if(F.col("known") == "m").alias("males"), F.count_if(F.col("known") == "f").alias("females"))
    enough = F.lit(share) * (F.col("males") + F.col("females"))
    gender = F.when(F.col("males") >= enough, "m").when(F.col("females") >= enough, "f").otherwise("u")
    return counts.withColumn("gender", gender)


def learn_first_name_genders(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return name_genders(latest_versions(inp.raw_customers), inp.lookups)


def run_learn_first_name_genders(spark: SparkSession, customers_path: str, lookups_path: str, out_path: str, share: Decimal = SHARE) -> None:
    """Overwrite ``out_path`` with the learned names as a JSON object from name to gender."""
    latest = latest_versions(read_customer_records(spark, customers_path))
    names = name_genders(latest, Lookups.read(spark, lookups_path), share)
    write_json_object(names.select(F.col("name").alias("key"), F.col("gender").alias("value")), out_path)


def census_income(tables: DataFrame) -> DataFrame:
    """``gap, income``: the commonest income category by gender, age group and postcode.

    ``tables`` has a row per postcode: ``area``, such as POA2000, and a column of person
    counts named ``gender/age group/category`` for each combination. Ties go to the lower
    band, 'not stated' last. Combinations without persons have no row. A row holds all
    that its keys need, so nothing is shuffled.
    """
    rank = {category: i for i, category in enumerate(INCOME_CATEGORIES)}
    groups: dict[tuple[str, str], list] = {}
    for column in tables.columns:
        if column != "area":
            gender, age, category = column.split("/")
            persons = F.coalesce(F.col(f"`{column}`").cast("long"), F.lit(0)).alias("persons")
            groups.setdefault((gender, age), []).append(F.struct(persons, F.lit(-rank[category]).alias("order"), F.lit(category).alias("income")))
    postcode = F.regexp_extract("area", "^POA([0-9]{4})$", 1)
    best = [
        F.struct(F.concat_ws("/", F.lit(gender), F.lit(age), postcode).alias("gap"), F.array_max(F.array(*counts)).alias("best"))
        for (gender, age), counts in groups.items()
    ]
    rows = tables.where(postcode != "").select(F.inline(F.array(*best)))
    return rows.where(F.col("best.persons") > 0).select("gap", "best.income")


def write_census_income(tables: DataFrame, out_path: str) -> None:
    """Overwrite ``out_path`` with the income lookup of census ``tables`` as one JSON object."""
    write_json_object(census_income(tables).select(F.col("gap").alias("key"), F.col("income").alias("value")), out_path)
