"""Repeated passages against a plain Python version, on texts made up for the test."""

import random
import re

from clientlens.llm import passages

UNIT = re.compile(r"[^\x20\x09-\x0D](?:[^\n]*?[.!?](?=[\x20\x09-\x0D]|$)|[^\n]*[^\x20\x09-\x0D])", re.S)


WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shared(ours, theirs):
    n = 0
    while n < min(len(ours), len(theirs)) and ours[n] == theirs[n]:
        n += 1
    return n


def plain(docs, least):
    seen, spans, split = {}, [], {}
    for doc_id, text in sorted(docs):
        places = [[(w.start() + m.start(), w.end() + m.start()) for w in WORD.finditer(m[0])] for m in UNIT.finditer(text or "")]
        own = split[doc_id] = [[text[a:b].lower() for a, b in unit] for unit in places]
        runs, run = [], []
        for i, unit in enumerate(own):
            if tuple(unit) in seen:
                run.append(i)
            else:
                seen[tuple(unit)] = (doc_id, i)
                runs.append(run)
                run = []
        for run in filter(None, [*runs, run]):
            low, high = run[0], run[-1]
            size, start, end = sum(len(own[i]) for i in run), places[low][0][0], places[high][-1][1]
            (first, at), (last, to) = seen[tuple(own[low])], seen[tuple(own[high])]
            if low and at and (doc_id, low - 1) not in [seen[tuple(own[i])] for i in run]:
                if n := shared(own[low - 1][::-1], split[first][at - 1][::-1]):
                    size, start = size + n, places[low - 1][-n][0]
            if high + 1 < len(own) and to + 1 < len(split[last]):
                if n := shared(own[high + 1], split[last][to + 1]):
                    size, end = size + n, places[high + 1][n - 1][1]
            if size >= least:
                spans.append((doc_id, start, end, size, first))
    return sorted(spans)


def test_passages_match_plain_python(spark):
    rng = random.Random(2)
    sentences = [" ".join(rng.choice(["Um", "é", "wort", "x.y", "so"]) + str(rng.randrange(90)) for _ in range(rng.randrange(1, 9))) + rng.choice(".!?") for _ in range(120)]
    docs = []
    for i in range(80):
        at = rng.randrange(110)
        own = [f"own{i} text {k}." for k in range(4)]
        docs.append((i, rng.choice([" ", "\n", "  \n\t"]).join([*own, *sentences[at : at + rng.randrange(9)], f"end{i} ."])))
    docs += [(100, None), (101, ""), (102, "\n \n"), (103, "a b " * 40000), (104, ("a b " * 40000).upper())]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 digest", "2 `row`", "3 words")
    assert sorted(map(tuple, passages.find(frame, 12).collect())) == plain(docs, 12)


def test_passages_may_begin_and_end_inside_sentences(spark):
    passage = " ".join(f"a{i}" for i in range(9)) + ". " + " ".join(f"b{i}" for i in range(9)) + ". " + " ".join(f"c{i}" for i in range(9))
    docs = spark.createDataFrame([(1, f"Here {passage} ends."), (2, f"Élan: {passage.upper()} goes on. More.")], "doc_id long, text string")
    assert [tuple(r) for r in passages.find(docs).collect()] == [(2, 6, 6 + len(passage), 27, 1)]
    assert {r.doc_id: r.text for r in passages.remove(docs).collect()}[2] == "Élan:  goes on. More."


def test_removal_keeps_the_first_copy(spark):
    passage = "Élan vital is here. " + " ".join(f"w{i}" for i in range(30)) + "."
    docs = spark.createDataFrame([(2, f"Second. {passage} After it.", "b"), (1, f"First one! {passage}", "a"), (3, None, None), (4, "", "c")], "doc_id long, text string, cuts string")
    left = {r.doc_id: r.text for r in passages.remove(docs).collect()}
    assert left == {1: f"First one! {passage}", 2: "Second.  After it.", 3: None, 4: ""}
    assert passages.remove(docs).columns == docs.columns
    assert passages.find(docs.limit(0)).count() == 0
