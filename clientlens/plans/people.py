"""People behind customer accounts, scored once with the spending of all their accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens import rules
from clientlens.functions.text import clean_email, clean_first_name, clean_last_name, clean_mobile
from clientlens.operators import affluence, spend
from clientlens.operators.filters import main_list
from clientlens.operators.graph import link_components, links_by_key
from clientlens.operators.hot_keys import left_join_spread
from clientlens.operators.versions import latest_versions
from clientlens.plans.inputs import Inputs
from clientlens.session import Scratch
from clientlens.sources.lookups import Lookups
from clientlens.sources.sinks import write_parquet
from clientlens.sources.tables import parse_customer_dates, read_customer_records, read_sales_facts

MAX_NAMES = 10


def account_people(accounts: DataFrame, max_names: int = MAX_NAMES) -> DataFrame:
    """``CustomerID, person_id`` for every row of ``accounts``, which has one row per customer.

    Accounts with the same full name and a common email address or mobile number are one
    person's, also through further accounts; ``person_id`` is the smallest CustomerID. A contact
    that stands beside more than ``max_names`` names is a placeholder and links nobody.
    Runs now.
    """
    scratch = Scratch(accounts.sparkSession, "people")
    contacts = F.explode(F.array(clean_email("EmailAddress"), clean_mobile("MobilePhone")))
    named = accounts.select(
        "CustomerID", F.struct(clean_first_name("FirstName").alias("first"), clean_last_name("LastName").alias("last")).alias("name"), contacts.alias("contact")
    ).where((F.col("name.first") != "") & (F.col("name.last") != "") & (F.col("contact") != ""))
    named = scratch.write(named, "contacts")
    names = named.select("contact", "name").distinct().groupBy("contact").agg(F.count(F.lit(1)).alias("_names"))
    placeholders = names.where(F.col("_names") > max_names).withColumnRenamed("contact", "_key")
    real = left_join_spread(named, placeholders, "contact").where(F.col("_names").isNull())
    shared = real.select(F.col("CustomerID").alias("node"), F.to_json(F.struct("name", "contact")).alias("key"))
    people = link_components(links_by_key(shared, scratch))
    ids = accounts.select("CustomerID").join(people, F.col("CustomerID") == F.col("node"), "left")
    mapping = scratch.write(ids.select("CustomerID", F.coalesce("component", "CustomerID").alias("person_id")), "people")
    scratch.remove("contacts")
    scratch.remove("edges")
    return mapping


def score_accounts(
    raw_customers: DataFrame, sales: DataFrame, lookups: Lookups, list_id: int = rules.MAIN_LIST_ID, as_of=rules.AS_OF,
    year: int = rules.THRESHOLD_YEAR, q: float = rules.THRESHOLD_QUANTILE, max_names: int = MAX_NAMES,
) -> tuple[DataFrame, DataFrame]:
    """One scored row per person, and the ``account_people`` of the listed customers.

    A person's best year adds up all accounts; the threshold stays that of single customers.
    The income score is the highest of any account. Without sales, or without a census match,
    there is no affluence score.
    """
    latest = parse_customer_dates(main_list(latest_versions(raw_customers), list_id))
    people = account_people(latest, max_names)
    income = affluence.census_matches(latest, lookups, list_id, as_of).select("CustomerID", "bias_score", "_census_hit")
    accounts = people.join(income, "CustomerID").groupBy("person_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.max("bias_score").alias("bias_score"), F.max("_census_hit").alias("matched")
    )
    yearly = spend.yearly_spend(sales)
    threshold = spend.spend_threshold(spend.yearly_spend(spend.sales_in_year(sales, year)), year, q)
    spent = (
        yearly.join(people, F.col("SalesCustomerID") == F.col("CustomerID"))
        .groupBy("person_id", "year").agg(F.sum("spend_per_year").alias("spend"))
        .groupBy("person_id").agg(F.max("spend").cast("decimal(38,2)").alias("max_spend"))
        .withColumn("purch_score", spend.purchase_score(F.col("max_spend"), threshold))
    )
    score = F.when(F.col("matched") & F.col("purch_score").isNotNull(), affluence.affluence_score(F.col("purch_score"), F.col("bias_score")))
    scored = accounts.join(spent, "person_id", "left").select(
        "person_id", "accounts", "max_spend", "purch_score", "bias_score", score.alias("affl_score")
    )
    return scored, people


def score_people(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return score_accounts(inp.raw_customers, inp.sales, inp.lookups)[0]


def run_score_people(
    spark: SparkSession, customers_path: str, sales_path: str, lookups_path: str, out_path: str, accounts_path: str,
    num_files: int | None = None, **params,
) -> None:
    """Overwrite ``out_path`` with the scored people and ``accounts_path`` with the person of each customer."""
    customers, sales = read_customer_records(spark, customers_path), read_sales_facts(spark, sales_path)
    scored, people = score_accounts(customers, sales, Lookups.read(spark, lookups_path), **params)
    write_parquet(people, accounts_path, num_files)
    write_parquet(scored, out_path, num_files)
