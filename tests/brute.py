"""Brute-force Python versions of the enrichment rules, for checking the Spark jobs.

They work on a handful of small lookup files and on one value at a time, so
they are only meant for the sample tables of the tests.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass


@dataclass
class Lexicons:
    files: dict[str, str]

    def json(self, name: str):
        if name not in self._parsed:
            self._parsed[name] = json.loads(self.files[name])
        return self._parsed[name]

    def words(self, name: str) -> set[str]:
        if name not in self._parsed:
            self._parsed[name] = {line.strip() for line in self.files[name].splitlines() if line.strip()}
        return self._parsed[name]

    def __post_init__(self):
        self._parsed: dict = {}
        self.names = self.json("first_names.json")
        self.nicknames = self.json("nicknames.json")
        titles = self.json("salutations.json")
        self.titles = {g: {t for tier in titles.values() for t in tier.get(g, [])} for g in ("m", "f")}


def load(duck) -> Lexicons:
    return Lexicons(dict(duck.sql("SELECT file_name, body FROM lookup_files").fetchall()))


def domain(email):
    return email.split("@")[1] if email is not None and "@" in email else None


def longest(tokens):
    return min(tokens, key=lambda t: (-len(t), t))


def name_tokens(first):
    return [t for t in re.split(r"[\s\-]+", first) if t]


def from_title(salutation, lex: Lexicons):
    if salutation in lex.titles["m"]:
        return "m"
    if salutation in lex.titles["f"]:
        return "f"
    return None


def from_first_name(first, lex: Lexicons):
    if first is None:
        return None
    kept = [t for t in name_tokens(first) if t in lex.names or t in lex.nicknames]
    if not kept:
        return None
    t = longest(kept)
    if t in lex.names:
        return lex.names[t]
    full = [n for n in lex.nicknames[t] if n in lex.names]
    return lex.names[longest(full)] if full else None


def from_email(email, lex: Lexicons):
    if not email:
        return None
    tokens = [t.strip() for t in re.split(r"[_.\-]", email)]
    tokens = [t for t in tokens if t]
    known = [t for t in tokens if t in lex.names]
    if known and lex.names[longest(known)] != "u":
        return lex.names[longest(known)]
    nicks = [t for t in tokens if t in lex.nicknames]
    if nicks:
        t = longest(nicks)
        if lex.names.get(t, "u") != "u":
            return lex.names[t]
    return None


def resolve_gender(salutation, first, email, lex: Lexicons):
    votes = [from_title(salutation, lex), from_first_name(first, lex), from_email(email, lex)]
    return next((v for v in votes if v is not None), None)


STAFF = re.compile(r"[a-z]+[a-z_.-]+@[a-z.]+\.?edu\.*(au)*\b", re.ASCII)
STUDENT = re.compile(r"[a-z]+[a-z.]*[0-9]+.*@[a-z.]+\.?edu\.*(au)*\b", re.ASCII)


def student_or_staff(email):
    return "staff" if STAFF.match(email) else "student" if STUDENT.match(email) else None


def is_tester(first, last, email, lex: Lexicons):
    d = domain(email)
    if first is None or last is None or not d:
        return None
    words = set(f"{first} {last}".lower().split())
    return "yes" if words & {"test", "testing"} and any(f in d for f in lex.words("tester_domains.txt")) else "no"


def business(email, mobile, lex: Lexicons):
    d = domain(email)
    choices = [
        "hotels & accommodation"
        if email in lex.words("hotel_emails.txt") or d in lex.words("hotel_domains.txt")
        else None,
        "travel agents"
        if email in lex.words("travel_agent_emails.txt") or d in lex.words("travel_agent_domains.txt")
        else None,
        lex.json("business_emails.json").get(email),
        lex.json("business_phones.json").get(mobile) if mobile is not None else None,
    ]
    return next((c for c in choices if c is not None), None)


def enrich_row(row: dict, lex: Lexicons) -> dict:
    """The enrichment columns of one cleaned contact row."""
    email = row["EmailAddress"]
    prefix = email.split("@")[0]
    return {
        "Gender": resolve_gender(row["Salutation"], row["FirstName"], email, lex),
        "EmailDomain": domain(email),
        "EmailPrefix": prefix,
        "EmailType": "role based" if prefix in lex.words("role_prefixes.txt") else None,
        "isTester": is_tester(row["FirstName"], row["LastName"], email, lex),
        "Education": lex.json("education_domains.json").get(domain(email)) if domain(email) is not None else None,
        "StudentOrStaff": student_or_staff(email),
        "Business": business(email, row["MobilePhone"], lex),
    }
