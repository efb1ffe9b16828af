"""Each job whose result SQL can state is checked against DuckDB over the same tables."""

from __future__ import annotations

import pytest

from clientlens.plans import affluence, cleansing, quality, spend, versions
from tests.helpers import assert_same_rows

CASES = [
    (spend.yearly_spend, spend.YEARLY_SPEND_SQL),
    (spend.yearly_spend_report, spend.YEARLY_SPEND_SQL),
    (spend.peak_spend, spend.PEAK_SPEND_SQL),
    (spend.spend_threshold, spend.SPEND_THRESHOLD_2017_SQL),
    (spend.spend_threshold_by_list, spend.SPEND_THRESHOLD_BY_LIST_2017_SQL),
    (versions.sales_with_customer_version, versions.SALES_WITH_CUSTOMER_VERSION_SQL),
    (spend.purchase_scores, spend.PURCHASE_SCORES_2017_SQL),
    (spend.top_spenders, spend.TOP_SPENDERS_SQL),
    (spend.late_sales_by_year, spend.LATE_SALES_BY_YEAR_SQL),
    (spend.orphan_sales, spend.ORPHAN_SALES_SQL),
    (spend.dedupe_sales_facts, spend.DEDUPED_SALES_SQL),
    (cleansing.load_sales_facts, spend.SALES_WITH_YEAR_SQL),
    (cleansing.clean_emails, cleansing.CLEAN_EMAILS_SQL),
    (cleansing.clean_postcodes, cleansing.CLEAN_POSTCODES_SQL),
    (cleansing.clean_salutations, cleansing.CLEAN_SALUTATIONS_SQL),
    (cleansing.clean_person_names, cleansing.CLEAN_PERSON_NAMES_SQL),
    (cleansing.clean_mobiles, cleansing.CLEAN_MOBILES_SQL),
    (cleansing.clean_locations, cleansing.CLEAN_LOCATIONS_SQL),
    (cleansing.split_email_addresses, cleansing.SPLIT_EMAIL_ADDRESSES_SQL),
    (cleansing.clean_birth_dates, cleansing.CLEAN_BIRTH_DATES_SQL),
    (cleansing.customer_ages, cleansing.CUSTOMER_AGES_SQL),
    (cleansing.age_groups, cleansing.AGE_GROUPS_SQL),
    (cleansing.census_keys, cleansing.CENSUS_KEYS_SQL),
    (cleansing.exclude_emails, cleansing.EXCLUDE_EMAILS_SQL),
    (cleansing.clean_contact_fields, cleansing.CLEAN_CONTACT_FIELDS_SQL),
    (cleansing.load_customer_records, cleansing.LOAD_CUSTOMER_RECORDS_SQL),
    (cleansing.quarantine_customer_rows, cleansing.QUARANTINE_CUSTOMER_ROWS_SQL),
    (versions.latest_customer_versions, versions.LATEST_CUSTOMER_VERSIONS_SQL),
    (versions.customer_version_history, versions.CUSTOMER_VERSION_HISTORY_SQL),
    (quality.customer_record_quality_report, quality.CUSTOMER_RECORD_QUALITY_REPORT_SQL),
    (quality.duplicate_emails, quality.DUPLICATE_EMAILS_SQL),
    (quality.top_email_domains, quality.TOP_EMAIL_DOMAINS_SQL),
    (affluence.customers_without_purchases, affluence.CUSTOMERS_WITHOUT_PURCHASES_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf_dir, duck, job, sql):
    got = job(spark, sf_dir).toPandas()
    expected = duck.sql(sql).to_arrow_table().to_pandas()
    assert_same_rows(got, expected)


def test_yearly_spend_report_comes_in_order(spark, sf_dir, duck):
    got = [(r.SalesCustomerID, r.year) for r in spend.yearly_spend_report(spark, sf_dir).collect()]
    expected = duck.sql(f"SELECT SalesCustomerID, year FROM ({spend.YEARLY_SPEND_SQL}) ORDER BY SalesCustomerID NULLS FIRST, year").fetchall()
    assert got == expected
