"""Copied byte strings against a plain Python version, on texts made up for the test."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from clientlens.llm import copied_bytes


def plain(docs):
    first = {}
    for doc_id, text in docs:
        data = (text or "").encode()
        for at in range(len(data) - 49 if doc_id is not None else 0):
            window = data[at : at + 50]
            first[window] = min(first.get(window, doc_id), doc_id)
    rows = []
    for doc_id, text in docs:
        data = (text or "").encode()
        gone = [False] * (len(data) + 1)
        for at in range(len(data) - 49 if doc_id is not None else 0):
            if first[data[at : at + 50]] < doc_id:
                gone[at : at + 50] = [True] * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not gone[i + 1] for i, g in enumerate(gone[:-1]))
        rows.append((doc_id, len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(rows, key=repr)


def corpus(seed):
    rng = random.Random(seed)
    source = "".join(rng.choice(["um ", "é", "wort ", "x.y\n", "so, ", "a"]) for _ in range(3000))
    docs = []
    for i in rng.sample(range(1000), 150):
        parts = []
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(source) - 300)
            parts += [source[at : at + rng.randrange(300)], "".join(rng.choices("abcdefg ", k=rng.randrange(60)))]
        docs.append((i, "".join(parts)))
    line = "This very common line is in very many of the documents here."
    docs += [(2000 + i, f"{i} {line} {i * i}") for i in range(200)]
    docs += [(5, "ab" * 9000), (4001, "ab" * 400 + "c" + "ab" * 100), (4002, None), (4003, ""), (4004, line[:49]), (4005, line[:50]), (4006, line), (4006, line), (4006, line + "!"), (None, line), (4007, "\x00" * 60), (4008, "\x00" * 51)]
    return docs


def test_removed_bytes_match_plain_python(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(copied_bytes, "GROUP_BYTES", 20_000)
    docs = corpus(1)
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 mark", "2 data", "3 item")
    frame.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = copied_bytes.documents_without_copies(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=repr) == plain(docs)


@pytest.mark.parametrize("size", [60, 700, 1 << 20])
def test_pieces_cover_each_string_once(monkeypatch, size):
    monkeypatch.setattr(copied_bytes, "_BLOCK", size)
    texts = [(t or "").encode() for _, t in corpus(2)]
    data, bounds = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    found, anchors = [], {}
    for first, block in copied_bytes._blocks(bounds):
        cut = copied_bytes.pieces(data[block[0] : block[-1]], block - block[0])
        for i, at, n, a in zip(*(cut[c].tolist() for c in ("text", "start", "strings", "anchor"))):
            for place in range(at, at + n):
                place += int(block[0])
                found.append((first + i, place - int(bounds[first + i])))
                assert anchors.setdefault(data[place : place + 50].tobytes(), a) == a
    assert sorted(found) == [(i, at) for i, t in enumerate(texts) for at in range(len(t) - 49)]


def test_small_indexes_find_the_same(monkeypatch):
    docs = {d: t.encode() for d, t in corpus(3) if t and d}
    data, bounds = np.frombuffer(b"".join(docs.values()), np.uint8), np.cumsum([0, *map(len, docs.values())])
    cut = copied_bytes.pieces(data, bounds)
    ids = np.array(list(docs))[cut["text"]]
    pieces = [data[a : a + n + 49].tobytes() for a, n in zip(cut["start"].tolist(), cut["strings"].tolist())]
    start = (cut["start"] - bounds[cut["text"]]).astype(np.int32)
    size = (cut["strings"] + 49).astype(np.int32)
    group = pa.table({"doc_id": ids, "mark": np.zeros(len(ids), np.int32), "start": start, "size": size, "anchor": cut["anchor"], "piece": pieces})

    def found():
        ranges = copied_bytes._compare(group).to_pandas()
        return {(d, p) for d, a, b in zip(ranges["doc_id"], ranges["start"], ranges["end"]) for p in range(a, b)}

    whole = found()
    monkeypatch.setattr(copied_bytes, "INDEX_BYTES", 3000)
    assert whole and found() == whole


def test_rows_keep_their_columns(spark):
    copied = "Ein Satz über Äpfel, der in beiden Texten steht, und zwar ganz."
    docs = spark.createDataFrame([(2, f"b {copied} b", 7), (1, copied, 8), (3, None, 9)], "doc_id int, text string, data int")
    left = copied_bytes.remove(docs)
    assert left.schema.names == docs.schema.names
    assert {(r.doc_id, r.text, r.data) for r in left.collect()} == {(2, "b  b", 7), (1, copied, 8), (3, None, 9)}
    assert copied_bytes.remove(docs.limit(0)).count() == 0


def test_hashes_of_pieces_travel_in_few_bytes():
    rng = np.random.default_rng(4)
    texts = [rng.integers(97, 123, 3000, np.uint8).tobytes() for _ in range(200)]
    batch = pa.RecordBatch.from_pydict({"doc_id": np.arange(200) + 70_000, "data": texts})
    rows = pa.Table.from_batches(copied_bytes._anchors(iter([batch]), 3))
    keys = copied_bytes._unpacked(rows["key"], np.int64)
    pieces = copied_bytes._pieces_of(np.frombuffer(b"".join(texts), np.uint8), 3000 * np.arange(201))
    assert rows.num_rows == 3 and sorted(keys) == sorted(pieces["key"])
    sent = sum(len(pa.compress(v.as_py(), "lz4_raw", asbytes=True)) for c in ("doc_id", "anchor", "key") for v in rows[c])
    assert sent < 15 * len(keys)
