"""Classifiers and lookup parsers checked against a brute-force Python version.

The lookup files are a handful of small rows, so the expected tables are built
with Python's json module (a repeated key keeps its last value, as a dict
does) and the per-value rules with Python regular expressions.
"""

from __future__ import annotations

import json
import re
from collections import Counter

import pandas as pd
import pytest

from clientlens.operators.classify import business_by_email, business_by_phone
from clientlens.plans import classification, cleansing, lookups
from clientlens.plans.cleansing import cleanse_contacts
from clientlens.plans.inputs import Inputs
from clientlens.sources.lookups import Lookups
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def files(duck) -> dict[str, str]:
    return dict(duck.sql("SELECT file_name, body FROM lookup_files").fetchall())


def _json(files, name):
    return json.loads(files[name])


def _words(files, name):
    return {line.strip() for line in files[name].splitlines() if line.strip()}


@pytest.fixture(scope="module")
def cleaned(duck) -> pd.DataFrame:
    return duck.sql(cleansing.CLEAN_CONTACT_FIELDS_SQL).to_arrow_table().to_pandas()


@pytest.fixture(scope="module")
def emails(cleaned) -> list[str]:
    return sorted(set(cleaned["EmailAddress"]))


def _domain(e):
    return e.split("@")[1] if "@" in e else None


def test_parse_lookup_map(spark, sf_dir, files):
    for name in ["first_names.json", "business_emails.json", "business_phones.json", "education_domains.json"]:
        got = lookups.parse_lookup_map(spark, sf_dir, name).toPandas()
        expected = pd.DataFrame(list(_json(files, name).items()), columns=["key", "value"])
        assert_same_rows(got, expected)


def test_parse_census_income(spark, sf_dir, files):
    got = lookups.parse_census_income(spark, sf_dir).toPandas()
    expected = pd.DataFrame(list(_json(files, "census_weekly_income.json").items()), columns=["gap", "income"])
    assert_same_rows(got, expected)


def test_parse_title_lexicon(spark, sf_dir, files):
    got = lookups.parse_title_lexicon(spark, sf_dir).toPandas()
    lex = _json(files, "salutations.json")
    rows = {(t, g, title) for t, genders in lex.items() for g, titles in genders.items() for title in titles}
    assert_same_rows(got, pd.DataFrame(sorted(rows), columns=["tier", "gender", "title"]))


def test_parse_nickname_lexicon(spark, sf_dir, files):
    got = lookups.parse_nickname_lexicon(spark, sf_dir).toPandas()
    rows = {(n, name) for n, names in _json(files, "nicknames.json").items() for name in names}
    assert_same_rows(got, pd.DataFrame(sorted(rows), columns=["nickname", "name"]))


def test_parse_word_list(spark, sf_dir, files):
    for name in [f for f in files if f.endswith(".txt")]:
        got = lookups.parse_word_list(spark, sf_dir, name).toPandas()
        assert_same_rows(got, pd.DataFrame(sorted(_words(files, name)), columns=["entry"]))


def test_lookup_duplicate_keys(spark, sf_dir, files):
    got = lookups.lookup_duplicate_keys(spark, sf_dir).toPandas()
    rows = []
    for name, body in files.items():
        if name.endswith(".json"):
            pairs = json.loads(body, object_pairs_hook=lambda kv: kv)
            rows += [(name, k, n) for k, n in Counter(k for k, _ in pairs).items() if n > 1]
    assert_same_rows(got, pd.DataFrame(rows, columns=["file_name", "key", "occurrences"]))


def test_role_email_flags(spark, sf_dir, files, emails):
    got = classification.role_email_flags(spark, sf_dir).toPandas()
    roles = _words(files, "role_prefixes.txt")
    prefixes = sorted({e.split("@")[0] for e in emails})
    expected = pd.DataFrame([(p, "role based" if p in roles else None) for p in prefixes], columns=got.columns)
    assert_same_rows(got, expected)


def test_tester_flags(spark, sf_dir, files, cleaned):
    got = classification.tester_flags(spark, sf_dir).toPandas()
    fragments = _words(files, "tester_domains.txt")
    rows = []
    for cid, first, last, email in cleaned[["CustomerID", "FirstName", "LastName", "EmailAddress"]].itertuples(index=False):
        domain = _domain(email)
        if first is None or last is None or not domain:
            flag = None
        else:
            words = set(f"{first} {last}".lower().split())
            flag = "yes" if words & {"test", "testing"} and any(f in domain for f in fragments) else "no"
        rows.append((cid, first, last, domain, flag))
    assert_same_rows(got, pd.DataFrame(rows, columns=got.columns))


def test_education_by_domain(spark, sf_dir, files, emails):
    got = classification.education_by_domain(spark, sf_dir).toPandas()
    table = _json(files, "education_domains.json")
    domains = sorted({d for d in map(_domain, emails) if d is not None})
    assert_same_rows(got, pd.DataFrame([(d, table.get(d)) for d in domains], columns=got.columns))


def test_business_by_email_and_phone(spark, sf_dir, files, emails, cleaned):
    got = classification.business_by_email(spark, sf_dir).toPandas()
    table = _json(files, "business_emails.json")
    assert_same_rows(got, pd.DataFrame([(e, table.get(e)) for e in emails], columns=got.columns))
    got = classification.business_by_phone(spark, sf_dir).toPandas()
    table = _json(files, "business_phones.json")
    phones = sorted({m for m in cleaned["MobilePhone"] if m is not None})
    assert_same_rows(got, pd.DataFrame([(m, table.get(m)) for m in phones], columns=got.columns))


@pytest.mark.parametrize(
    "job, stem, label",
    [(classification.hotel_flags, "hotel", "hotels & accommodation"), (classification.travel_agent_flags, "travel_agent", "travel agents")],
)
def test_listed_flags(spark, sf_dir, files, emails, job, stem, label):
    got = job(spark, sf_dir).toPandas()
    listed, domains = _words(files, f"{stem}_emails.txt"), _words(files, f"{stem}_domains.txt")
    rows = [(e, label if e in listed or _domain(e) in domains else None) for e in emails]
    assert_same_rows(got, pd.DataFrame(rows, columns=got.columns))


def test_resolve_business_type(spark, sf_dir, files, cleaned):
    got = classification.resolve_business_type(spark, sf_dir).toPandas()
    hotel = (_words(files, "hotel_emails.txt"), _words(files, "hotel_domains.txt"))
    agent = (_words(files, "travel_agent_emails.txt"), _words(files, "travel_agent_domains.txt"))
    by_email, by_phone = _json(files, "business_emails.json"), _json(files, "business_phones.json")
    rows = []
    for cid, email, mobile in cleaned[["CustomerID", "EmailAddress", "MobilePhone"]].itertuples(index=False):
        d = _domain(email)
        choices = [
            "hotels & accommodation" if email in hotel[0] or d in hotel[1] else None,
            "travel agents" if email in agent[0] or d in agent[1] else None,
            by_email.get(email),
            by_phone.get(mobile) if mobile is not None else None,
        ]
        rows.append((cid, email, mobile, next((c for c in choices if c is not None), None)))
    assert_same_rows(got, pd.DataFrame(rows, columns=got.columns))


def _export_emails(duck):
    raw = [r[0] for r in duck.sql("SELECT DISTINCT EmailAddress FROM customer_records").fetchall()]
    return sorted({e.lower() if e is not None and "@" in e else "" for e in raw})


def test_university_by_email(spark, sf_dir, files, duck):
    got = classification.university_by_email(spark, sf_dir).toPandas()
    table = _json(files, "university_domains.json")
    rows = [(e, table.get(_domain(e), "none") if _domain(e) else "none") for e in _export_emails(duck)]
    assert_same_rows(got, pd.DataFrame(rows, columns=got.columns))


STAFF = re.compile(r"[a-z]+[a-z_.-]+@[a-z.]+\.?edu\.*(au)*\b", re.ASCII)
STUDENT = re.compile(r"[a-z]+[a-z.]*[0-9]+.*@[a-z.]+\.?edu\.*(au)*\b", re.ASCII)
STUDENT_ANYWHERE = re.compile(r"\b[0-9]*\w+[0-9]+\w*@[a-z]+\.?edu\.*(au)*\b", re.ASCII)
STAFF_ANYWHERE = re.compile(r"\b[a-z-]+\.*[a-z-]+@[a-z]+\.?edu\.*(au)*\b", re.ASCII)


def test_student_or_staff(spark, sf_dir, emails):
    got = classification.student_or_staff(spark, sf_dir).toPandas()
    rows = [(e, "staff" if STAFF.match(e) else "student" if STUDENT.match(e) else None) for e in emails]
    assert_same_rows(got, pd.DataFrame(rows, columns=got.columns))


def test_student_or_staff_unanchored(spark, sf_dir, duck):
    got = classification.student_or_staff_unanchored(spark, sf_dir).toPandas()
    rows = [
        (e, "student" if STUDENT_ANYWHERE.search(e) else "staff" if STAFF_ANYWHERE.search(e) else "no")
        for e in _export_emails(duck)
    ]
    assert_same_rows(got, pd.DataFrame(rows, columns=got.columns))


def test_large_directories_give_the_same(spark, sf_dir):
    """Directories over the broadcast limit join with a shuffle, each by its own size."""
    inp = Inputs(spark, sf_dir)
    rows = cleanse_contacts(inp.customers).select("CustomerID", "EmailAddress", "MobilePhone")
    sizes = inp.lookups.file_bytes
    limit = sizes["business_emails.json"] - 1
    large = Lookups(inp.lookup_files, broadcast_text_bytes=limit)
    assert not large.fits("business_emails") and large.fits("role_prefixes") and inp.lookups.fits("business_emails")

    def found(lookups):
        df = business_by_phone(business_by_email(rows, lookups), lookups)
        return df.select("CustomerID", "EmailAddress", "MobilePhone", "Business1", "Business2").toPandas()

    assert_same_rows(found(Lookups(inp.lookup_files, broadcast_text_bytes=0)), found(inp.lookups))
