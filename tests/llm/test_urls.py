"""URL rules and list against a plain Python version; all URLs are made up for the test."""

import re
from itertools import product

from clientlens.llm import urls

ODD = [None, "", "no scheme", "http://", "://a.net/es/x", "http://EXAMPLE.com/en/", "http://example.com", "http://example.com/en", "x://y://z.com/", "http://É.ORG/a\nb?c", "http://xexample.com/en/1", "http://b.org/" + "p" * 9000]


def plain(url, listed):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    best = max((r for r in urls.RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)), key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "block" if url in listed else "allow"


def test_verdicts_match_plain_python(spark):
    made = [f"http://{h}/{p}" for h, p in product(["a.org", "www.example.com", "m.example.com", "x.net", "com", "spam.org"], ["", "en/1", "es/2", "fr/", "en"])]
    listed = {u for u in made if "spam" in u or "x.net" in u} | {"http://b.org/" + "p" * 9000}
    table = list(enumerate(ODD + made + made[:3]))
    pages = spark.createDataFrame(table, "page_id long, url string").selectExpr("*", "1 host", "2 block", "3 verdict")
    lists = spark.createDataFrame([(u,) for u in [*listed, *listed, None, "junk"]], "url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(pages, lists).collect()}
    assert got == {i: plain(u, listed) for i, u in table}


def test_canonical_forms(spark):
    same = ["http://www.a.org/x/?b=2&a=1&utm_source=m#top", "https://A.org:443/x?a=1&b=2", "http://a.org/x//?ref=q&a=1&b=2"]
    frame = spark.createDataFrame([(u,) for u in same], "url string")
    assert {r[0] for r in frame.select(urls.canonical(frame.url)).collect()} == {"a.org/x?a=1&b=2"}


def test_empty_tables_and_no_rules(spark):
    none = spark.createDataFrame([], "page_id long, url string")
    one = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert urls.judge(none, none).count() == 0
    assert [r.verdict for r in urls.judge(one, none, rules=()).collect()] == ["allow"]
