"""Resampling towards a target against a plain Python version, on texts made up for the test."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from clientlens.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def buckets(text):
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain(docs, target):
    found = [buckets(t) for _, t in docs]
    source, goal = Counter(b for _, f in found for b in f), Counter(b for t in target for b in buckets(t)[1])
    s_all, t_all = sum(source.values()), sum(goal.values())
    gain = lambda b: math.floor(1000 * math.log((goal[b] + 1) * (s_all + 10000) / ((source[b] + 1) * (t_all + 10000))))
    rows = []
    for (doc_id, _), (n_words, features) in zip(docs, found):
        weight = sum(map(gain, features))
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(features), weight, score, None, n_words])
    long = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    for i, row in enumerate(long[: 5 * len(long) // 100]):
        row[4] = i + 1
    return sorted((tuple(r[:5]) for r in rows), key=repr)


def corpus():
    rng = random.Random(3)
    words = ["Straße", "don't", "É", "x9", "the", "OF", "and", "日本語", "a_b", "und"]
    docs = [(i, rng.choice([" ", "\n", ", ", "\x00"]).join(rng.choices(words, k=rng.randrange(60)))) for i in range(900)]
    return docs + [(1000, None), (1001, ""), (1002, "?!"), (1003, "ab, c " * 9000), (1004, "y" * 40000), (None, "the end " * 30), (7, docs[7][1])]


def test_scores_and_ranks_match_plain_python(spark, tmp_path, monkeypatch):
    docs, target = corpus(), ["the x9 und the x9", None, "É " * 50]
    spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 bucket", "2 weight", "3 place").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(t,) for t in target], "text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = resampling.resampled_documents(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect()), key=repr) == plain(docs, target)


def test_parts_of_long_texts_add_up(monkeypatch):
    text = " ".join(f"w{i % 97} É{i % 13}," for i in range(500))
    whole = buckets(text)
    monkeypatch.setattr(resampling, "PART_BYTES", 10)
    parts = [p for p in resampling.feature_buckets(["a", text, None]) if p[0] == 1]
    assert len(parts) > 100 and sum(n for _, n, _ in parts) == whole[0]
    assert Counter(b for _, _, f in parts for b in f.tolist()) == Counter(whole[1])


def test_drawn_rows_keep_their_columns(spark):
    docs = spark.createDataFrame(corpus(), "doc_id long, text string").selectExpr("*", "text item", "1 `row`")
    target = spark.createDataFrame([("the x9",)], "text string")
    drawn = resampling.draw(docs, target, percent=10)
    long = sum(buckets(t)[0] >= 20 for _, t in corpus())
    assert drawn.columns == docs.columns and drawn.count() == long // 10
    assert resampling.draw(docs.limit(0), target).count() == 0
    assert resampling.draw(docs, target.limit(0)).count() == long * 5 // 100
