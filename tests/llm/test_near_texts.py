"""Near-duplicate groups against all-pairs Jaccard, on texts made up for the test."""

import random
import re

from clientlens.llm import near_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, width):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + width]) for i in range(max(len(found) - width + 1, bool(found)))}


def plain_groups(docs, width):
    sets = {i: shingles(t, width) for i, t in docs}
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_texts, "TILE_TEXTS", 20)
    rng = random.Random(11)

    def text(n):
        return [f"w{rng.randrange(5000)}" for _ in range(n)]

    passage = text(40)
    docs = [text(rng.randrange(1, 12)) for _ in range(30)] + [text(60) + passage for _ in range(60)]
    for base in [text(n) for n in (6, 30, 50, 120, 400)]:
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
            docs.append(copy)
    docs = list(enumerate([" ".join(d) for d in docs] + [None, "", " \n", "One two", "one  TWO", "É x", "é x", "a " * 50000, "a " * 9]))
    rng.shuffle(docs)
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 part", "2 digest", "3 family")
    for width in (4, 5):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_texts.group(frame, width).collect()}
        assert found == plain_groups(docs, width)


def test_short_texts_link_with_longer_ones_that_hold_them(spark):
    docs = []
    for i in range(100):
        text = [f"t{i}w{k}" for k in range(62)]
        docs += [(2 * i, " ".join(text[:51])), (2 * i + 1, " ".join(text[:62]))]
    rows = near_texts.group(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.n_shingles for r in rows} == {47, 58}
    assert [r.doc_id for r in rows if r.component_id != r.doc_id // 2 * 2] == []


def test_one_of_each_group_stays(spark):
    same = " ".join(f"w{i}" for i in range(60))
    frame = spark.createDataFrame([(3, same, "x"), (1, same.upper(), "y"), (1, same.upper(), "y"), (5, None, None), (None, "a b", "z")], "doc_id long, text string, kept string")
    left = near_texts.drop_copies(frame)
    assert left.columns == frame.columns
    assert sorted((r.doc_id or 0) for r in left.collect()) == [0, 1, 5]


def test_different_texts_stay_whatever_their_ids(spark):
    texts = [" ".join(f"{name}{i}" for i in range(30)) for name in "abcd"]
    frame = spark.createDataFrame([(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3]), (None, None), (None, "")], "doc_id long, text string")
    left = [(r.doc_id, r.text) for r in near_texts.drop_copies(frame).collect()]
    assert sorted(left, key=str) == sorted([(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (None, None), (None, "")], key=str)


def test_empty_table(spark):
    assert near_texts.group(spark.createDataFrame([], "doc_id long, text string")).count() == 0
