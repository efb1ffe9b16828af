"""Quality rules against a plain Python version, on texts made up for the test."""

import random
import re

from pyspark.sql import functions as F

from clientlens.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \t\n", "é " * 30, "a b c d e f g h i j", "one\n\none\n one\nTwo\n", "x" * 70000, "#*$ %&| <> ü\x85y z" * 4, "a a a a a a\ra b c d e f"]


def plain(text):
    found = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    runs = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
    covered = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)}
    return (
        len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)
    )


def test_counts_match_plain_python(spark):
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choice(["ab ", "c\n", "dé ", "e", "  ", "F| "]) for _ in range(rng.randrange(200))) for _ in range(60)]
    rows = quality.judge(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'s' source", "1 host", "2 `row`")).collect()
    assert {r.doc_id: tuple(r[c] for c in quality.COUNTS) for r in rows} == {i: plain(t) for i, t in enumerate(texts)}
    for r in rows:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)


def test_shared_lines_go_and_depleted_documents_are_rejected(spark):
    def own(i, n):
        return " ".join(f"w{i}x{k}" for k in range(n))

    shared = "Read this  notice about cookies and terms of the site now please"
    docs = [(i, f"{own(i, 30)}\n{shared if i % 2 else shared.upper()}", "a") for i in range(8)]
    docs += [(i, f"{own(i, 2)}\n{shared}", "a") for i in range(8, 12)] + [(20, shared, "b"), (21, None, None), (21, None, None)]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in quality.keep_good(df, max_line_share=0.5, min_line_docs=3).collect()}
    assert set(kept) - {8, 9, 10, 11} == {*range(8), 20}
    assert sum("cookies" in t.lower() for i, t in kept.items() if i != 20) == 1
    assert len({*kept} & {8, 9, 10, 11}) <= 1


def test_one_share_decides_on_hosts_of_every_size(spark):
    sizes = {"small": 20, "middle": 500, "large": 50_000}
    docs = spark.createDataFrame(list(sizes.items()), "source string, n int").selectExpr("source", "explode(sequence(0, n - 1)) i").selectExpr(
        "concat(source, i) doc_id", "source",
        "concat(array_join(transform(sequence(1, 12), k -> concat(source, i, 'x', k)), ' '), if(i % 5 = 0, '\nall rights reserved', '')) text",
    )
    for share, lost in ((0.1, {s: n // 5 - 1 for s, n in sizes.items()}), (0.3, {})):
        rows = quality.judge(docs, max_line_share=share).where("size(drop_lines) > 0").groupBy(F.regexp_extract("doc_id", "[a-z]+", 0)).count()
        assert dict(map(tuple, rows.collect())) == lost


def test_empty_table(spark):
    assert quality.judge(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_verdicts_do_not_depend_on_how_a_table_is_stored(spark, tmp_path):
    line = "This line is on most pages of the site, so it is boilerplate."
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(20)) + (f"\n{line}" if i % 3 else ""), "a") for i in range(60)]
    found = []
    for name, order in (("up", rows), ("down", rows[::-1])):
        spark.createDataFrame(order, "doc_id long, text string, source string").coalesce(1).write.parquet(f"{tmp_path}/{name}")
        found.append(sorted(map(tuple, quality.judge(spark.read.parquet(f"{tmp_path}/{name}")).collect())))
    assert found[0] == found[1] and [r[0] for r in found[0] if r[-1]] == [i for i in range(2, 60) if i % 3]


def test_rows_that_share_an_id_are_judged_each(spark):
    good = " ".join(f"w{k}" for k in range(20))
    docs = spark.createDataFrame([(1, good, "a"), (1, "too short", "a"), (1, good, "a"), (None, good + " x", "b"), (None, "", "b")], "doc_id long, text string, source string")
    assert sorted(map(tuple, quality.keep_good(docs).collect()), key=repr) == sorted([(1, good, "a"), (1, good, "a"), (None, good + " x", "b")], key=repr)
