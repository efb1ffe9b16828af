"""An extract of affluence scores that outside analysts can use without telling who a customer is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clientlens.functions.dates import age_group
from clientlens.plans.inputs import Inputs
from clientlens.plans.profiles import customer_profiles, profiles
from clientlens.session import Scratch
from clientlens.sources.lookups import Lookups
from clientlens.sources.sinks import write_parquet
from clientlens.sources.tables import read_customer_records, read_sales_facts

MIN_CUSTOMERS = 10


def score_cells(profile_rows: DataFrame, k: int = MIN_CUSTOMERS) -> DataFrame:
    """``gender, age_group, area, affl_score, customers``; customers without an area are withheld.

    The area is the start of the postcode, as long as possible, down to nothing, so that at
    least ``k`` scored customers share gender, age group and area. Each length takes only
    customers that no longer one has placed; those without a postcode wait for the last.
    Customers are counted first, so areas are found on a table that postcodes bound.
    """
    postcode = F.coalesce("Postcode", F.lit(""))
    cells = (
        profile_rows.where(F.col("affl_score").isNotNull())
        .groupBy(
            F.col("Gender").alias("gender"), age_group("Age").alias("age_group"),
            F.when(F.length(postcode) == 3, F.concat(F.lit("0"), postcode)).otherwise(postcode).alias("postcode"), "affl_score",
        )
        .agg(F.count(F.lit(1)).alias("customers"))
        .repartition("gender", "age_group")
        .withColumn("area", F.lit(None).cast("string"))
    )
    for digits in (4, 3, 2, 1, 0):
        start = F.substring("postcode", 1, digits)
        waiting = F.col("area").isNull() & ((F.col("postcode") != "") | F.lit(digits == 0))
        sharing = F.sum(F.when(waiting, F.col("customers"))).over(Window.partitionBy("gender", "age_group", start))
        cells = cells.withColumn("area", F.when(waiting & (sharing >= k), start).otherwise(F.col("area")))
    return cells.groupBy("gender", "age_group", "area", "affl_score").agg(F.sum("customers").alias("customers"))


def anonymous_rows(cells: DataFrame) -> DataFrame:
    """One row per placed customer, in an order that follows from the rows alone."""
    placed = cells.where(F.col("area").isNotNull()).sortWithinPartitions("gender", "age_group", "area", "affl_score")
    copies = F.explode(F.sequence(F.lit(1), "customers"))
    return placed.select("gender", "age_group", "area", "affl_score", copies.alias("_copy")).drop("_copy")


def anonymous_score_extract(spark: SparkSession, root: str) -> DataFrame:
    return anonymous_rows(score_cells(customer_profiles(spark, root)))


def run_anonymous_score_extract(
    spark: SparkSession, customers_path: str, sales_path: str, lookups_path: str, out_path: str, k: int = MIN_CUSTOMERS, num_files: int | None = None
) -> int:
    """Overwrite ``out_path`` with the extract as Parquet; returns how many customers are withheld."""
    rows = profiles(read_customer_records(spark, customers_path), read_sales_facts(spark, sales_path), Lookups.read(spark, lookups_path))
    cells = Scratch(spark, "anonymous_scores").write(score_cells(rows, k), "cells")
    write_parquet(anonymous_rows(cells), out_path, num_files)
    return cells.where(F.col("area").isNull()).agg(F.coalesce(F.sum("customers"), F.lit(0))).first()[0]
