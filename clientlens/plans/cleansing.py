"""Cleansing jobs: one output row per customer row, repeats kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clientlens import rules
from clientlens.functions import (
    age_group,
    age_in_years,
    clean_birth_date,
    clean_email,
    clean_first_name,
    clean_last_name,
    clean_location,
    clean_mobile,
    clean_postcode,
    clean_salutation,
    email_domain,
    email_prefix,
)
from clientlens.functions.scores import census_key
from clientlens.operators import filters
from clientlens.plans.inputs import Inputs
from clientlens.sources.tables import with_sales_year


def cleanse_contacts(df: DataFrame, trim_names: str = "both", trim_email: bool = True) -> DataFrame:
    """Apply the enrichment job's contact-field rules to date-parsed customer rows."""
    return df.withColumns(
        {
            "Salutation": clean_salutation("Salutation"),
            "FirstName": clean_first_name("FirstName", trim_names),
            "LastName": clean_last_name("LastName", trim_names),
            "DateOfBirth": clean_birth_date("DateOfBirth"),
            "EmailAddress": clean_email("EmailAddress", trim_email),
            "Postcode": clean_postcode("Postcode"),
            "MobilePhone": clean_mobile("MobilePhone"),
        }
    )


def with_email_parts(df: DataFrame, col: str = "EmailAddress") -> DataFrame:
    return df.withColumns({"EmailDomain": email_domain(col), "EmailPrefix": email_prefix(col)})


def load_customer_records(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).customers


def load_sales_facts(spark: SparkSession, root: str) -> DataFrame:
    return with_sales_year(Inputs(spark, root).sales)


def clean_emails(spark: SparkSession, root: str, trim: bool = True) -> DataFrame:
    c = Inputs(spark, root).raw_customers
    return c.select("CustomerID", clean_email("EmailAddress", trim).alias("EmailAddress"))


def clean_postcodes(spark: SparkSession, root: str) -> DataFrame:
    c = Inputs(spark, root).raw_customers
    return c.select("CustomerID", clean_postcode("Postcode").alias("Postcode"))


def clean_salutations(spark: SparkSession, root: str) -> DataFrame:
    c = Inputs(spark, root).raw_customers
    return c.select("CustomerID", clean_salutation("Salutation").alias("Salutation"))


def clean_person_names(spark: SparkSession, root: str, trim: str = "both") -> DataFrame:
    c = Inputs(spark, root).raw_customers
    return c.select(
        "CustomerID",
        clean_first_name("FirstName", trim).alias("FirstName"),
        clean_last_name("LastName", trim).alias("LastName"),
    )


def clean_mobiles(spark: SparkSession, root: str) -> DataFrame:
    c = Inputs(spark, root).raw_customers
    return c.select("CustomerID", clean_mobile("MobilePhone").alias("MobilePhone"))


def clean_locations(spark: SparkSession, root: str) -> DataFrame:
    c = Inputs(spark, root).raw_customers
    return c.select(
        "CustomerID",
        clean_location("State").alias("State"),
        clean_location("City").alias("City"),
        clean_location("CountryName").alias("CountryName"),
    )


def split_email_addresses(spark: SparkSession, root: str) -> DataFrame:
    c = Inputs(spark, root).raw_customers
    emails = c.select("CustomerID", clean_email("EmailAddress").alias("EmailAddress"))
    return with_email_parts(emails).select("CustomerID", "EmailAddress", "EmailPrefix", "EmailDomain")


def clean_birth_dates(spark: SparkSession, root: str, min_year: int = rules.MIN_BIRTH_YEAR) -> DataFrame:
    c = Inputs(spark, root).customers
    return c.select("CustomerID", clean_birth_date("DateOfBirth", min_year).alias("DateOfBirth"))


def customer_ages(spark: SparkSession, root: str, as_of=rules.AS_OF) -> DataFrame:
    c = Inputs(spark, root).customers
    dob = clean_birth_date("DateOfBirth")
    return c.select("CustomerID", dob.alias("DateOfBirth"), age_in_years(dob, as_of).alias("Age"))


def age_groups(spark: SparkSession, root: str, as_of=rules.AS_OF) -> DataFrame:
    c = Inputs(spark, root).customers
    age = age_in_years("DateOfBirth", as_of)
    return c.select("CustomerID", age.alias("age_now"), age_group(age).alias("age_group"))


def census_keys(spark: SparkSession, root: str, as_of=rules.AS_OF) -> DataFrame:
    c = Inputs(spark, root).customers
    group = age_group(age_in_years("DateOfBirth", as_of))
    return c.select("CustomerID", census_key("Gender", group, "Postcode").alias("abs_col"))


def exclude_emails(spark: SparkSession, root: str, substrings=rules.EXCLUDED_EMAIL_SUBSTRINGS) -> DataFrame:
    return filters.exclude_emails(Inputs(spark, root).raw_customers, substrings)


def clean_contact_fields(spark: SparkSession, root: str) -> DataFrame:
    c = Inputs(spark, root).customers
    return cleanse_contacts(c).select(
        "CustomerID",
        "CustomerListID",
        "Salutation",
        "FirstName",
        "LastName",
        "DateOfBirth",
        "EmailAddress",
        "Postcode",
        "MobilePhone",
    )


def quarantine_customer_rows(spark: SparkSession, root: str, list_id: int = rules.MAIN_LIST_ID) -> DataFrame:
    """The rejected rows with ``reject_reason``; ``clientlens.cli quarantine`` writes both sides."""
    _, rejected = filters.split_accepted(Inputs(spark, root).raw_customers, list_id)
    return rejected


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the cleansing jobs return, used by the tests to check the Spark plans.

_EMAIL_SQL = "CASE WHEN contains(EmailAddress, '@') THEN trim(lower(EmailAddress), ' ') ELSE '' END"
_POSTCODE_SQL = r"regexp_extract(Postcode, '\b(([2-8][0-9]{3})|([89][0-9]{2}))\b', 0)"
_MOBILE_SQL = r"regexp_extract(regexp_replace(MobilePhone, '[ \t\n\v\f\r]', '', 'g'), '4[0-9]{8}', 0)"
_SALUTATION_SQL = (
    "CASE WHEN lower(regexp_replace(Salutation, '[^A-Za-z]', '', 'g')) "
    "IN ('mr', 'ms', 'mrs', 'dr', 'mister', 'miss') THEN lower(Salutation) ELSE '' END"
)
_FIRST_NAME_SQL = "trim(lower(replace(FirstName, '-', ' ')), ' ')"
_LAST_NAME_SQL = "trim(lower(replace(replace(replace(LastName, '''', ''), '`', ''), '-', ' ')), ' ')"
_PARSED_DOB_SQL = (
    r"CASE WHEN regexp_full_match(DateOfBirth, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9:.]+)?') "
    "THEN TRY_CAST(substr(DateOfBirth, 1, 10) AS DATE) END"
)
_CLEAN_DOB_SQL = f"CASE WHEN year({_PARSED_DOB_SQL}) >= 1918 THEN {_PARSED_DOB_SQL} END"
_AGE_SQL = "CAST(floor(date_diff('day', {dob}, DATE '2018-01-01') / 365.0) AS BIGINT)"
_AGE_GROUP_SQL = (
    "CASE WHEN {age} >= 85 THEN '85+' WHEN {age} >= 75 THEN '75_84' WHEN {age} >= 65 THEN '65_74' "
    "WHEN {age} >= 55 THEN '55_64' WHEN {age} >= 45 THEN '45_54' WHEN {age} >= 35 THEN '35_44' "
    "WHEN {age} >= 25 THEN '25_34' WHEN {age} >= 20 THEN '20_24' WHEN {age} >= 15 THEN '15_19' END"
)

CLEAN_EMAILS_SQL = f"SELECT CustomerID, {_EMAIL_SQL} AS EmailAddress FROM customer_records"
CLEAN_POSTCODES_SQL = f"SELECT CustomerID, {_POSTCODE_SQL} AS Postcode FROM customer_records"
CLEAN_SALUTATIONS_SQL = f"SELECT CustomerID, {_SALUTATION_SQL} AS Salutation FROM customer_records"
CLEAN_PERSON_NAMES_SQL = (
    f"SELECT CustomerID, {_FIRST_NAME_SQL} AS FirstName, {_LAST_NAME_SQL} AS LastName FROM customer_records"
)
CLEAN_MOBILES_SQL = f"SELECT CustomerID, {_MOBILE_SQL} AS MobilePhone FROM customer_records"
CLEAN_LOCATIONS_SQL = (
    "SELECT CustomerID, lower(State) AS State, lower(City) AS City, lower(CountryName) AS CountryName "
    "FROM customer_records"
)
SPLIT_EMAIL_ADDRESSES_SQL = f"""
SELECT CustomerID, e AS EmailAddress, split_part(e, '@', 1) AS EmailPrefix,
       CASE WHEN contains(e, '@') THEN split_part(e, '@', 2) END AS EmailDomain
FROM (SELECT CustomerID, {_EMAIL_SQL} AS e FROM customer_records) t
"""
CLEAN_BIRTH_DATES_SQL = f"SELECT CustomerID, {_CLEAN_DOB_SQL} AS DateOfBirth FROM customer_records"
CUSTOMER_AGES_SQL = f"""
SELECT CustomerID, dob AS DateOfBirth, {_AGE_SQL.format(dob='dob')} AS Age
FROM (SELECT CustomerID, {_CLEAN_DOB_SQL} AS dob FROM customer_records) t
"""
AGE_GROUPS_SQL = f"""
SELECT CustomerID, age_now, {_AGE_GROUP_SQL.format(age='age_now')} AS age_group
FROM (SELECT CustomerID, {_AGE_SQL.format(dob=_PARSED_DOB_SQL)} AS age_now FROM customer_records) t
"""
CENSUS_KEYS_SQL = f"""
SELECT CustomerID, concat_ws('/', lower(Gender), {_AGE_GROUP_SQL.format(age='age_now')}, Postcode) AS abs_col
FROM (SELECT *, {_AGE_SQL.format(dob=_PARSED_DOB_SQL)} AS age_now FROM customer_records) t
"""
EXCLUDE_EMAILS_SQL = """
SELECT * FROM customer_records WHERE EmailAddress IS NOT NULL AND NOT contains(EmailAddress, 'ourco')
"""
CLEAN_CONTACT_FIELDS_SQL = f"""
SELECT CustomerID, CustomerListID, {_SALUTATION_SQL} AS Salutation, {_FIRST_NAME_SQL} AS FirstName,
       {_LAST_NAME_SQL} AS LastName, {_CLEAN_DOB_SQL} AS DateOfBirth, {_EMAIL_SQL} AS EmailAddress,
       {_POSTCODE_SQL} AS Postcode, {_MOBILE_SQL} AS MobilePhone
FROM customer_records
"""
LOAD_CUSTOMER_RECORDS_SQL = f"SELECT * REPLACE ({_PARSED_DOB_SQL} AS DateOfBirth) FROM customer_records"

QUARANTINE_CUSTOMER_ROWS_SQL = """
SELECT *, CASE WHEN CustomerID IS NULL THEN 'missing id' ELSE 'other list' END AS reject_reason
FROM customer_records WHERE CustomerID IS NULL OR CustomerListID IS NULL OR CustomerListID <> 2
"""
