"""Packed sequences: whole texts in gapless sequences, and few of them."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from clientlens.llm import packing
from tests.conftest import sample_dir


def check(rows, capacity):
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


@pytest.mark.parametrize("leaf", [50_000, 150])
def test_sequences_are_gapless_and_few(spark, monkeypatch, leaf):
    monkeypatch.setattr(packing, "LEAF_PIECES", leaf)
    monkeypatch.setattr(packing, "FAN_IN", 3)
    rng = random.Random(6)
    lengths = [min(100, int(rng.paretovariate(1) * 6)) for _ in range(4000)]
    frame = spark.createDataFrame([(i % 3000, n) for i, n in enumerate(lengths)], "row_key long, length long").selectExpr("*", "1 bin", "2 node")
    rows = packing.pack(frame, 100).collect()
    assert sorted((r.row_key, r.length) for r in rows) == sorted((i % 3000, n) for i, n in enumerate(lengths))
    assert check(rows, 100) <= 1.02 * sum(lengths) / 100 + 1
    assert packing.pack(frame.limit(0), 100).count() == 0


def test_pieces_hold_whole_texts(spark):
    path = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    texts = [None, "", " \n", "It's  OK.\n\nDon't <|endoftext|>stop\tNOW... (x)", "ΟΔΟΣ é é ́x İ  q\x85\x1cz", "wort " * 9000, "y" * 30000, "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 piece", "2 start")
    found = {(r.doc_id, r.piece): (r.start, r.length, bytes(r.ids)) for r in packing.pieces(docs, path).collect()}
    expected = {}
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, at in enumerate(range(0, len(ids), 4096)):
            part = ids[at : at + 4096]
            expected[i, piece] = (at, len(part), part.tobytes())
    assert found == expected


def test_checksums_of_packed_documents(spark):
    folder = sample_dir("sf0.001")
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    expected = []
    for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        expected += [(r.doc_id, at // 4096, at, zlib.crc32(ids[at : at + 4096].tobytes())) for at in range(0, len(ids), 4096)]
    rows = packing.packed_documents(spark, folder).collect()
    assert sorted((r.doc_id, r.piece, r.start, r.ids_crc32) for r in rows) == sorted(expected)
    check(rows, 4096)


def test_words_keep_their_ids_beside_signs(monkeypatch):
    monkeypatch.setattr(packing, "CHARACTERS_AT_ONCE", 40)
    texts = ["Stop!!! (Yes)... a,b. it's; don't' e= x_y_ ab̸", None, "", "long " * 30, "end?\n\nEnd.'s"]
    assert list(packing.groups(texts)) == [(0, 1), (1, 3), (3, 4), (4, 5)]
    words = packing.Words(packing.default_tokenizer())
    expected = [words.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in words.ids(texts)] == expected
    assert "stop" in words.known and "!!!" in words.known
