"""Merkle manifests against a plain Python version."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from clientlens.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def tree(leaves):
    """Root of the leaves, and for each its siblings as (before, after) on every level."""
    nodes, paths = [(d, [i]) for i, d in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), 16):
            run = nodes[at : at + 16]
            for i, (_, below) in enumerate(run):
                for leaf_at in below:
                    paths[leaf_at].append(("".join(d for d, _ in run[:i]), "".join(d for d, _ in run[i + 1 :])))
            above.append((digest(*[d for d, _ in run]), sum((b for _, b in run), [])))
        nodes = above
    return nodes[0][0], paths


def plain(rows):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    groups = {}
    for doc_id, text, lang, source, n_chars in rows:
        groups.setdefault(source, []).append((doc_id, text, lang, source, n_chars))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in order:
        members = sorted(groups[source])
        trees.append((members, *tree([leaf(d, s, la, n, t) for d, t, la, s, n in members])))
    root, upper = tree([t[1] for t in trees])
    out = []
    for (members, subroot, paths), above in zip(trees, upper):
        for (doc_id, text, lang, source, n_chars), path in zip(members, paths):
            own, found = leaf(doc_id, source, lang, n_chars, text), text
            if zlib.crc32(str(doc_id).encode()) % 5 == 0 and text is not None:
                found = text.translate(lower)
            folded = leaf(doc_id, source, lang, n_chars, found)
            for before, after in path + above:
                folded = digest(before, folded, after)
            out.append((doc_id, own, subroot, root, digest(*[b + a for b, a in path + above]), folded, folded == root))
    return sorted(out)


def rows_of(sizes):
    rng = random.Random(4)
    rows, doc_id = [], 0
    for source, size in sizes:
        for _ in range(size):
            doc_id += rng.randrange(1, 5)
            text = rng.choice([None, "", "all lower", "Élan VITAL", "x\ny" * 9])
            rows.append((doc_id, text, rng.choice([None, "en"]), source, rng.choice([None, 7])))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("sizes", [[("one", 1)], [("a", 16), ("A", 17), (None, 1), ("", 2), ("é", 700)], [(f"s{i}", 1 + i % 3) for i in range(300)], [("big", 4200), ("b", 1)]])
def test_manifest_matches_plain_python(spark, tmp_path, sizes):
    rows = rows_of(sizes)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(map(tuple, manifest.document_manifest(spark, str(tmp_path)).collect()))
    assert found == plain(rows)


def test_odd_rows_and_other_columns(spark):
    rows = [(None, "x", "n"), (None, "x", "n"), (3, None, None), (3, "", "n"), (3, "", "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 place", "2 node", "3 `row`", "text members")
    leaves = docs.withColumn("leaf", manifest.leaf_digest({c: F.col(c) for c in docs.columns}))
    proofs = manifest.prove(leaves, "source", "doc_id")
    assert proofs.columns == [*leaves.columns, "subroot", "root", "path"]
    found = proofs.withColumn("folded", manifest.folded(F.col("leaf"), F.col("path"))).collect()
    assert len(found) == len(rows) and {r.folded for r in found} == {found[0].root}
    assert manifest.prove(leaves.limit(0), "source", "doc_id").count() == 0
