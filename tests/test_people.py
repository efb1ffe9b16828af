"""People behind several accounts, against a brute-force grouping."""

from __future__ import annotations

from collections import Counter, defaultdict

import pandas as pd

from clientlens.operators.versions import latest_versions
from clientlens.plans import affluence, cleansing, people, spend
from clientlens.plans.inputs import Inputs
from clientlens.sources.tables import parse_customer_dates
from tests.helpers import assert_same_rows


def _groups(rows, max_names: int) -> dict[int, int]:
    """Smallest id of each row's person; rows are (id, first name, last name, contacts)."""
    names, shared, person = defaultdict(set), defaultdict(list), {r[0]: r[0] for r in rows}
    for cid, first, last, contacts in rows:
        for contact in contacts if first and last else ():
            if contact:
                names[contact].add((first, last))
                shared[first, last, contact].append(cid)
    links = [ids for (*_, contact), ids in shared.items() if len(names[contact]) <= max_names]
    moved = True
    while moved:
        moved = False
        for ids in links:
            least = min(person[i] for i in ids)
            moved |= any(person[i] != least for i in ids)
            person.update(dict.fromkeys(ids, least))
    return person


def test_people_equal_brute_force(spark, sf_dir):
    inp = Inputs(spark, sf_dir)
    latest = parse_customer_dates(latest_versions(inp.raw_customers).where("CustomerListID = 2"))
    cleaned = cleansing.cleanse_contacts(latest).select("CustomerID", "FirstName", "LastName", "EmailAddress", "MobilePhone").collect()
    person = _groups([(*r[:3], r[3:]) for r in cleaned], people.MAX_NAMES)
    scored, mapping = people.score_accounts(inp.raw_customers, inp.sales, inp.lookups)
    assert {r["CustomerID"]: r["person_id"] for r in mapping.collect()} == person

    threshold = float(spend.spend_threshold(spark, sf_dir).first()[0])
    yearly = defaultdict(lambda: defaultdict(int))
    for r in spend.yearly_spend(spark, sf_dir).collect():
        if r["SalesCustomerID"] in person:
            yearly[person[r["SalesCustomerID"]]][r["year"]] += r["spend_per_year"]
    income = defaultdict(list)
    for r in affluence.affluence.customer_income_scores(latest, inp.lookups).collect():
        income[person[r["CustomerID"]]].append(r["bias_score"])
    sizes, expected = Counter(person.values()), []
    for pid in sizes:
        most = max(yearly[pid].values(), default=None)
        purchase = None if most is None else min(1.0, round(float(most) / threshold, 2))
        bias = max((b for b in income[pid] if b is not None), default=None)
        score = max(purchase, bias or 0.0) if purchase is not None and income[pid] else None
        expected.append((pid, sizes[pid], most, purchase, bias, score))
    got = scored.toPandas()
    assert_same_rows(got, pd.DataFrame(expected, columns=got.columns))


def test_chains_placeholders_and_missing_names(spark):
    # Invented customers: 1-2 share an email, 2-3 a mobile; 4 has another name; 5 and 6 have no last name.
    rows = [
        (3, "Ann", "Lee", "x@a.example", "0412345678"), (2, "ann", "Lee ", "B@a.example", "+61 412 345 678"), (1, "Ann", "Lee", "b@a.example", None),
        (4, "Bob", "Lee", "b@a.example", None), (5, "Cy", "", "c@a.example", None), (6, "Cy", None, "c@a.example", None),
    ]
    rows += [(i, f"N{i // 2}", "Poe", "none@a.example", "") for i in range(10, 34)]
    accounts = spark.createDataFrame(rows, "CustomerID long, FirstName string, LastName string, EmailAddress string, MobilePhone string")
    found = {r["CustomerID"]: r["person_id"] for r in people.account_people(accounts).collect()}
    assert found == {i: i for i in [4, 5, 6, *range(10, 34)]} | {1: 1, 2: 1, 3: 1}
    joined = {r["CustomerID"]: r["person_id"] for r in people.account_people(accounts, max_names=12).collect()}
    assert all(joined[i] == i // 2 * 2 for i in range(10, 34))
    assert people.account_people(accounts.limit(0)).count() == 0
