"""Customer profiles and the campaign jobs built on them.

All of them take each customer's latest record version, so a customer has one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens import rules, schemas
from clientlens.functions import clean_postcode
from clientlens.functions.scores import census_key
from clientlens.operators import affluence, gender, spend
from clientlens.operators.filters import exclude_emails
from clientlens.operators.versions import latest_versions
from clientlens.plans.affluence import score
from clientlens.plans.cleansing import cleanse_contacts
from clientlens.plans.enrichment import enrich_rows
from clientlens.plans.inputs import Inputs
from clientlens.sources.lookups import Lookups
from clientlens.sources.sinks import write_parquet
from clientlens.sources.tables import parse_customer_dates, read_customer_records, read_sales_facts


def _threshold(sales: DataFrame, year: int, q: float) -> DataFrame:
    return spend.spend_threshold(spend.yearly_spend(spend.sales_in_year(sales, year)), year, q)


def profiles(
    raw_customers: DataFrame,
    sales: DataFrame,
    lookups: Lookups,
    list_id: int = rules.MAIN_LIST_ID,
    as_of=rules.AS_OF,
    year: int = rules.THRESHOLD_YEAR,
    q: float = rules.THRESHOLD_QUANTILE,
) -> DataFrame:
    """One row per main-list customer: enriched contact data, spending history and scores.

    Customers without sales or without a census match stay; only their scores are null.
    """
    latest = parse_customer_dates(latest_versions(raw_customers))
    census = affluence.census_matches(latest, lookups, list_id, as_of)
    kept = ("income", "bias_score", "_census_hit")
    rows = enrich_rows(census.select(*schemas.CONTACT_COLUMNS, *kept), lookups, as_of, kept)
    buyers = spend.buyer_summary(sales).withColumn("purch_score", spend.purchase_score(F.col("max_spend"), _threshold(sales, year, q)))
    score_ = F.when(
        F.col("_census_hit") & F.col("purch_score").isNotNull(),
        affluence.affluence_score(F.col("purch_score"), F.col("bias_score")),
    )
    return rows.join(buyers, F.col("CustomerID") == F.col("SalesCustomerID"), "left").select(
        *schemas.ENRICHED_COLUMNS,
        F.coalesce("purchases", F.lit(0).cast("bigint")).alias("purchases"),
        F.coalesce("total_spend", F.lit(0).cast("decimal(38,2)")).alias("total_spend"),
        "last_purchase",
        "max_spend",
        "purch_score",
        "income",
        "bias_score",
        score_.alias("affl_score"),
    )


def customer_profiles(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return profiles(inp.raw_customers, inp.sales, inp.lookups)


def _read(spark: SparkSession, customers_path: str, sales_path: str, lookups_path: str):
    return read_customer_records(spark, customers_path), read_sales_facts(spark, sales_path), Lookups.read(spark, lookups_path)


def run_customer_profiles(
    spark: SparkSession, customers_path: str, sales_path: str, lookups_path: str, out_path: str, num_files: int | None = None, **params
) -> None:
    """Overwrite ``out_path`` with the profiles as Parquet."""
    write_parquet(profiles(*_read(spark, customers_path, sales_path, lookups_path), **params), out_path, num_files)


def mailing_list(profile_rows: DataFrame, threshold: float = rules.AFFLUENCE_THRESHOLD, substrings=rules.EXCLUDED_EMAIL_SUBSTRINGS) -> DataFrame:
    """Affluent private customers, one row per email address.

    Testers, role addresses, businesses and addresses holding one of ``substrings`` are left
    out. The most affluent customer stands for an address, the smallest id among equals.
    """
    rows = profile_rows.where(
        (F.col("affl_score") >= F.lit(threshold))
        & (F.col("isTester").isNull() | (F.col("isTester") == "no"))
        & F.col("EmailType").isNull()
        & F.col("Business").isNull()
        & F.col("EmailAddress").rlike(r"^[^@]+@[^@]+\z")
    )
    person = F.struct("CustomerID", "FirstName", "LastName", "affl_score")
    best = F.min_by(person, F.struct(-F.col("affl_score"), F.col("CustomerID")))
    return (
        exclude_emails(rows, substrings)
        .groupBy("EmailAddress")
        .agg(best.alias("p"), F.count(F.lit(1)).alias("customers"))
        .select("EmailAddress", "p.*", "customers")
    )


def affluent_mailing_list(spark: SparkSession, root: str) -> DataFrame:
    return mailing_list(customer_profiles(spark, root))


def run_mailing_list(
    spark: SparkSession, customers_path: str, sales_path: str, lookups_path: str, out_path: str,
    threshold: float = rules.AFFLUENCE_THRESHOLD, substrings=rules.EXCLUDED_EMAIL_SUBSTRINGS, num_files: int | None = None,
) -> None:
    """Overwrite ``out_path`` with the mailing list as Parquet."""
    rows = profiles(*_read(spark, customers_path, sales_path, lookups_path))
    write_parquet(mailing_list(rows, threshold, substrings), out_path, num_files)


def score_changes(
    raw_customers: DataFrame,
    sales: DataFrame,
    lookups: Lookups,
    earlier: tuple[int, str] = (rules.THRESHOLD_YEAR - 1, "2017-01-01"),
    later: tuple[int, str] = (rules.THRESHOLD_YEAR, rules.AS_OF),
    list_id: int = rules.MAIN_LIST_ID,
    q: float = rules.THRESHOLD_QUANTILE,
    threshold: float = rules.AFFLUENCE_THRESHOLD,
) -> DataFrame:
    """Compare two scoring runs, each a threshold year and a scoring date.

    A run sees only sales loaded before its date; both see the same customer records.
    """
    latest = parse_customer_dates(latest_versions(raw_customers))

    def run(year: int, as_of, out: str) -> DataFrame:
        known = sales.where(F.col("load_ts") < F.lit(f"{as_of} 00:00:00").cast("timestamp_ntz"))
        return score(latest, known, lookups, list_id, as_of, year, q).select("CustomerID", F.col("affl_score").alias(out))

    both = run(*earlier, "earlier_score").join(run(*later, "later_score"), "CustomerID", "full")
    was, is_ = (F.coalesce(F.col(c) >= F.lit(threshold), F.lit(False)) for c in ("earlier_score", "later_score"))
    change = F.when(was & is_, "stayed").when(is_, "entered").when(was, "left").otherwise("below")
    return both.select("CustomerID", "earlier_score", "later_score", change.alias("change"))


def affluence_changes(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return score_changes(inp.raw_customers, inp.sales, inp.lookups)


def run_affluence_changes(
    spark: SparkSession, customers_path: str, sales_path: str, lookups_path: str, out_path: str, num_files: int | None = None, **params
) -> None:
    """Overwrite ``out_path`` with the comparison of two scoring runs as Parquet."""
    write_parquet(score_changes(*_read(spark, customers_path, sales_path, lookups_path), **params), out_path, num_files)


def reported_gender(c):
    """'m' or 'f' when the raw text says so in one of its usual spellings, else null."""
    text = F.lower(F.trim(c))
    return F.when(text.isin("m", "male"), "m").when(text.isin("f", "female"), "f")


def full_postcode(c):
    """A raw value of four digits, else the cleaned postcode with its leading 0; null when none."""
    cleaned = clean_postcode(c)
    return F.when(c.rlike(r"^[0-9]{4}\z"), c).when(cleaned != "", F.lpad(cleaned, 4, "0"))


def score_dropped(
    raw_customers: DataFrame,
    sales: DataFrame,
    lookups: Lookups,
    list_id: int = rules.MAIN_LIST_ID,
    as_of=rules.AS_OF,
    year: int = rules.THRESHOLD_YEAR,
    q: float = rules.THRESHOLD_QUANTILE,
) -> DataFrame:
    """Score main-list customers whom affluence scoring drops.

    Their census key is repaired from inferred gender and a cleaned postcode, and either
    score alone is enough.
    """
    latest = parse_customer_dates(latest_versions(raw_customers))
    purchase = spend.purchase_scores(spend.peak_spend(spend.yearly_spend(sales)), _threshold(sales, year, q))
    scored = affluence.census_matches(latest, lookups, list_id, as_of).join(
        purchase, F.col("CustomerID") == F.col("SalesCustomerID"), "left"
    )
    dropped = scored.where(F.col("_census_hit").isNull() | F.col("purch_score").isNull())
    repaired = dropped.withColumns({"_reported": reported_gender(F.col("Gender")), "_postcode": full_postcode(F.col("Postcode"))})
    contacts = cleanse_contacts(repaired).select(
        "CustomerID", "Salutation", "FirstName", "EmailAddress", "_reported", "_postcode", "age_group", "purch_score"
    )
    keyed = gender.infer_gender(contacts, lookups).withColumn("_gender", F.coalesce("_reported", "Gender"))
    whole = F.col("_gender").isNotNull() & F.col("age_group").isNotNull() & F.col("_postcode").isNotNull()
    keyed = keyed.withColumn("abs_col", F.when(whole, census_key("_gender", "age_group", "_postcode")))
    return affluence.match_census(keyed, lookups).select(
        "CustomerID", "income", "bias_score", "purch_score",
        affluence.affluence_score(F.col("purch_score"), F.col("bias_score")).alias("affl_score"),
    )


def score_dropped_customers(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return score_dropped(inp.raw_customers, inp.sales, inp.lookups)
