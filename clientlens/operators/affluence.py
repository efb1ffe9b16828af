"""Census income match and affluence scores.

The affluence score is the greater of a purchase score (best year against
the top fifth of one year's spenders) and a census income score for the
customer's gender, age group and postcode. It is a heuristic ranking, not a
measure of any one person's income.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientlens import rules
from clientlens.functions.dates import age_group, age_in_years
from clientlens.functions.scores import census_key, income_score
from clientlens.operators.filters import main_list
from clientlens.sources.lookups import Lookups


def with_census_key(customers: DataFrame, as_of=rules.AS_OF) -> DataFrame:
    """Add ``age_now``, ``age_group`` and ``abs_col`` from raw gender, parsed birth date and raw postcode."""
    df = customers.withColumn("age_now", age_in_years("DateOfBirth", as_of))
    df = df.withColumn("age_group", age_group("age_now"))
    return df.withColumn("abs_col", census_key("Gender", "age_group", "Postcode"))


def census_matches(customers: DataFrame, lookups: Lookups, list_id: int = rules.MAIN_LIST_ID, as_of=rules.AS_OF) -> DataFrame:
    """Main-list rows with a census key, ``income`` and ``bias_score`` where the key is known.

    The income columns are null for rows whose key the census lacks.
    """
    return match_census(with_census_key(main_list(customers, list_id), as_of), lookups)


def match_census(keyed: DataFrame, lookups: Lookups) -> DataFrame:
    """Add ``income``, ``bias_score`` and ``_census_hit`` by ``abs_col``; null where the census lacks the key."""
    census = lookups.census.select(F.col("gap").alias("abs_col"), "income", F.lit(True).alias("_census_hit"))
    return lookups.left_join(keyed, census, "abs_col", "census").withColumn("bias_score", income_score("income"))


def customer_income_scores(customers: DataFrame, lookups: Lookups, list_id: int = rules.MAIN_LIST_ID, as_of=rules.AS_OF) -> DataFrame:
    """Main-list rows whose census key matches, with ``income`` and ``bias_score``."""
    return census_matches(customers, lookups, list_id, as_of).where(F.col("_census_hit")).drop("_census_hit")


def unmatched_census_customers(customers: DataFrame, lookups: Lookups, list_id: int = rules.MAIN_LIST_ID, as_of=rules.AS_OF) -> DataFrame:
    """Main-list rows whose census key matches nothing, which the income match drops."""
    return census_matches(customers, lookups, list_id, as_of).where(F.col("_census_hit").isNull()).select("CustomerID", "abs_col")


def affluence_score(purch, bias):
    """The greater of two scores (a null income score is skipped), rounded half-even, capped at 1."""
    best = F.bround(F.greatest(purch, bias), 2)
    return F.when(best >= 1, F.lit(1.0)).otherwise(best).cast("double")


def score_rows(income_scores: DataFrame, purchase: DataFrame) -> DataFrame:
    """Join income-scored customers to their purchase score and add ``affl_score``.

    Customers without a positive sale have no purchase score and drop out.
    All columns of both sides are kept for summaries.
    """
    joined = income_scores.join(purchase, income_scores["CustomerID"] == purchase["SalesCustomerID"], "inner")
    return joined.withColumn("affl_score", affluence_score(F.col("purch_score"), F.col("bias_score")))
