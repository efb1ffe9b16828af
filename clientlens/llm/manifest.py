"""Merkle manifests: one digest for a table, and a proof for each row that it belongs there.

Each row has a leaf digest. Per group, leaves in order form runs of ``FAN_OUT`` whose
digests form runs again, up to the group's subroot; the subroots, ordered by group, are
joined likewise into the root. A row's proof lists its siblings on every level. Whoever
has the row, its proof and the root can tell whether the row was altered.

Proofs grow by pointer jumping. Every node starts with its own siblings and a pointer to
its parent. A self-join then appends to each node's segment that of the node it points
to, and takes over its pointer, which doubles the distance covered. After log2(levels)
joins all segments reach the root. The leaves of one run share all but their first step,
so they travel as one row until the end.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens.llm.tables import id_remainder, numbered, read
from clientlens.operators.hot_keys import hot_results, join_results
from clientlens.session import Scratch

FAN_OUT = 16
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_DIGEST = 64  # hex digits
_STEPS = "array<struct<before:string,after:string>>"


def leaf_digest(columns: Mapping[str, Column]) -> Column:
    """SHA-256 of a row: each value as ``-`` if null, else its length in bytes, ``:`` and itself."""

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns.values())), 256)


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf's to the root's."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` and a proof give; another than the manifest's if the row was altered."""
    return F.aggregate(path, leaf, lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]), 256))


def _step(digests: str, place: Column) -> Column:
    """Siblings before and after one member of a run, whose digests are joined in ``digests``."""
    return F.struct(
        F.substring(digests, F.lit(1), place * _DIGEST).alias("before"),
        F.substring(digests, (place + 1) * _DIGEST + 1, F.length(digests)).alias("after"),
    )


def prove(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``path``, the siblings ``before`` and ``after``
    the row's own branch on each level from leaf to root.

    ``leaves`` has a column ``leaf`` of hex digests. Groups are ordered as text, null first; rows
    of a group by ``order``, null first, then by leaf. Rows that are equal in both are
    interchangeable. A lone row is its own root and has an empty path; an empty table gives an
    empty result. Builds the tree when called.
    """
    scratch = Scratch(leaves.sparkSession, "manifest")
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = leaves.select(key.alias("key"), F.col(order).alias("rank"), "leaf", F.monotonically_increasing_id().alias("row"), F.struct("*").alias("item"))
    placed = numbered(rows, [F.col(c) for c in ("key", "rank", "leaf", "row")], scratch, "leaves").select("key", "place", "leaf", "item")
    trees = scratch.write(placed.groupBy("key").agg(F.min("place").alias("tree"), F.count(F.lit(1)).alias("leaves")), "trees")
    total = trees.agg(F.sum("leaves")).first()[0]
    if not total:
        return leaves.select("*", F.lit("").alias("subroot"), F.lit("").alias("root"), F.array().cast(_STEPS).alias("path"))
    members = join_results(placed, trees, "key", hot_results(trees, "leaves", total))
    at = F.floor((F.col("place") - F.col("tree")) / FAN_OUT)
    runs = members.groupBy("tree", "leaves", at.alias("at")).agg(F.array_sort(F.collect_list(F.struct("place", "leaf", "item"))).alias("members"))
    digests = F.array_join("members.leaf", "")
    # A node is named by the place of its first leaf and its level, in the last 6 bits.
    runs = scratch.write(
        runs.select(
            (F.col("members")[0]["place"] * 64).alias("node"), "tree", "at", F.ceil(F.col("leaves") / FAN_OUT).alias("nodes"), F.lit(1).cast("long").alias("below"),
            F.when(F.col("leaves") == 1, digests).otherwise(F.sha2(digests, 256)).alias("digest"),
            (F.col("leaves") == 1).alias("alone"), digests.alias("digests"), F.col("members.item").alias("items"),
        ),
        "runs",
    )
    links, tops, level = _climb(runs.select("node", "tree", "at", "nodes", "below", "digest"), 0, scratch, False)
    subroots = numbered(tops, [F.col("tree")], scratch, "subroots")
    groups = subroots.count()
    subroots = subroots.select("node", F.lit(-1).cast("long").alias("tree"), F.col("place").alias("at"), F.lit(groups).cast("long").alias("nodes"), "below", "digest")
    upper, top, level = _climb(subroots, level, scratch, True)
    root = top.first()
    segments = _jump([*links, *upper], root, level, scratch)
    step = F.when(F.col("alone"), F.array().cast(_STEPS)).otherwise(F.array(_step("digests", F.col("pos").cast("int"))))
    return (
        runs.join(segments.select("node", "steps", "subroot"), "node", "left")
        .select("alone", "digests", "steps", "subroot", F.posexplode("items").alias("pos", "item"))
        .select(
            "item.*", F.coalesce("subroot", F.lit(root.digest)).alias("subroot"), F.lit(root.digest).alias("root"),
            F.concat(step, F.coalesce("steps", F.array().cast(_STEPS))).alias("path"),
        )
    )


def _climb(nodes: DataFrame, level: int, scratch: Scratch, to_root: bool) -> tuple[list[DataFrame], DataFrame, int]:
    """Join the nodes of each tree level by level. Returns each level's links from node to parent
    with the siblings there, the top nodes of all trees, and the last level."""
    links, tops, first = [], nodes.where("nodes = 1"), level
    while (nodes := nodes.where("nodes > 1")).head(1):
        level += 1
        members = F.array_sort(F.collect_list(F.struct("at", "node", "below", "digest")))
        runs = nodes.groupBy("tree", F.floor(F.col("at") / FAN_OUT).alias("at"), F.ceil(F.col("nodes") / FAN_OUT).alias("nodes")).agg(
            members.alias("members"), F.sum("below").alias("below")
        )
        runs = scratch.write(
            runs.withColumn("digests", F.array_join("members.digest", "")).withColumn("digest", F.sha2("digests", 256))
            .withColumn("node", F.shiftleft(F.shiftright(F.col("members")[0]["node"], 6), 6) + level),
            f"level-{level}",
        )
        subroot = F.col("member.digest") if to_root and level == first + 1 else F.lit(None).cast("string")
        links.append(
            runs.select("digests", F.col("node").alias("up"), F.posexplode("members").alias("pos", "member")).select(
                "member.node", "up", F.array(_step("digests", F.col("pos").cast("int"))).alias("steps"), subroot.alias("subroot"), "member.below"
            )
        )
        nodes = runs.select("node", "tree", "at", "nodes", "below", "digest")
        tops = tops.unionByName(nodes.where("nodes = 1"))
    return links, tops, level


def _jump(links: list[DataFrame], root, levels: int, scratch: Scratch) -> DataFrame:
    """``node, steps, subroot`` up to the root for every node below it."""
    if not links:
        return scratch.spark.createDataFrame([], f"node long, steps {_STEPS}, subroot string")
    segments = links[0]
    for more in links[1:]:
        segments = segments.unionByName(more)
    reach = 1
    while reach < levels:
        # Of the nodes on one level, fewer than a hundred can have a hundredth of all below them.
        ahead = segments.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"), F.col("subroot").alias("above"), F.col("below").alias("under"))
        jumped = join_results(segments.where(F.col("up") != root.node), ahead, "up", hot_results(ahead, "under", root.below)).select(
            "node", F.col("next").alias("up"), F.concat("steps", "more").alias("steps"), F.coalesce("subroot", "above").alias("subroot"), "below"
        )
        segments = scratch.write(segments.where(F.col("up") == root.node).unionByName(jumped), f"reach-{reach}")
        reach *= 2
    return segments


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document of ``folder``, then check the proofs. A fifth of the documents, by id,
    is checked with its letters A-Z lower-cased, so that altered rows show as not verified."""
    docs = read(spark, folder, "documents")
    values = {c: F.col(c) for c in COLUMNS}
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = leaf_digest({**values, "text": lowered})
    leaves = docs.withColumn("leaf", leaf_digest(values)).select(
        "doc_id", "source", "leaf", F.when(id_remainder("doc_id", 5) == 0, altered).otherwise(F.col("leaf")).alias("found")
    )
    proofs = prove(leaves, "source", "doc_id").select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), folded(F.col("found"), F.col("path")).alias("folded_root"))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
