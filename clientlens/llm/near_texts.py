"""Near-duplicate documents by word shingles.

Each text's set of shingles is hashed by one function, and its ``SKETCH`` smallest
hashes are its bottom-k sketch. Equal sets count once. Two sets of Jaccard similarity
0.8 share at least ``SHARED`` sketch values but for a chance below one in a million, so

* a text with fewer values that occur in any other sketch has no partner and drops out;
* of the others, only the rarest values are listed, as many as leave ``SHARED - 1``
  unlisted: two texts that share ``SHARED`` values then meet in at least one list.

Texts that meet in lists, directly or through others, form a family. Only members of
one family are compared: a sketch of the union estimates their similarity, and the full
sets decide. A large family is cut into tiles of bounded size, each pair of members
meeting in exactly one tile, and a tile returns only the links that join groups, never
all pairs. Passages common to many unrelated texts make no family, since each of these
texts has rarer values to be listed by.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens.llm.tables import read
from clientlens.llm.words import shingle_sets
from clientlens.operators.graph import link_components, links_by_key
from clientlens.operators.hot_keys import hot_results, join_results
from clientlens.session import Scratch

SKETCH = 48
SHARED = 24
TILE_SHINGLES = 1_000_000
TILE_TEXTS = 4096


def group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs(doc_id, text)``.

    Texts link when ``100 * shared >= percent * union`` over their sets of distinct
    ``width``-word shingles, for a percent of 80 or more. component_id is the smallest
    doc_id that links reach, itself included; kept marks that document. Null and empty
    texts have no shingle and link with nothing. Rows that share a doc_id, null
    included, are one document. Other columns are ignored.
    """
    if percent < 80:
        raise ValueError("sketches are sized for similarities of 80 percent or more")
    scratch = Scratch(docs.sparkSession, "near-texts")
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), s[:SKETCH].view(np.int64)) for s in shingle_sets(batch["text"], width)]
            out = pd.DataFrame(rows, columns=["n_shingles", "digest", "sketch"])
            yield out.assign(doc_id=batch["doc_id"].to_numpy())[["doc_id", *out.columns]]

    sketches = scratch.write(
        texts.mapInPandas(sketched, "doc_id long, n_shingles long, digest binary, sketch array<long>"), "sketches"
    )
    filled = sketches.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = scratch.write(
        filled.groupBy("digest").agg(F.min(F.struct("doc_id", "n_shingles", "sketch")).alias("first")).select("digest", "first.*"),
        "classes",
    )
    families = link_components(links_by_key(rare_values(classes, percent, scratch), scratch))
    families = scratch.write(families.join(classes.select(F.col("doc_id").alias("node"), "n_shingles"), "node"), "families")
    for done in ("edges", "values"):
        scratch.remove(done)
    links = scratch.write(_links(texts, families, width, percent), "links")
    groups = classes.select("digest", "doc_id").join(
        link_components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select("digest", F.coalesce("component", "doc_id").alias("component_id"))
    return (
        filled.select("doc_id", "n_shingles", "digest").join(groups, "digest").drop("digest")
        .unionByName(sketches.where((F.col("n_shingles") == 0) | F.col("doc_id").isNull()).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def rare_values(classes: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """``node, key``: the sketch values by which each text is listed. Reads how many texts
    have each value from a table of ``scratch``."""
    size = F.size("sketch")
    # A longer partner's sketch lacks some values of a short text, so never ask for more than SHARED.
    needed = F.least(F.ceil(size * F.lit(percent) / 100), F.lit(SHARED)).cast("int")
    values = classes.select("doc_id", needed.alias("needed"), F.explode("sketch").alias("value"))
    shared = scratch.write(values.groupBy("value").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1"), "values")
    return (
        join_results(values, shared, "value", hot_results(shared, "texts", classes.count() * SKETCH))
        .groupBy("doc_id", "needed").agg(F.sort_array(F.collect_list(F.struct("texts", "value"))).alias("found"))
        .where(F.size("found") >= F.col("needed"))
        .select(F.col("doc_id").alias("node"), F.explode(F.slice("found", F.lit(1), F.size("found") - F.col("needed") + 1)).alias("key"))
        .select("node", F.col("key.value").alias("key"))
    )


def _links(texts: DataFrame, families: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a, b`` that connect the members of each family as all their links do."""
    sizes = families.groupBy("component").agg(
        F.greatest(F.ceil(F.sum("n_shingles") / TILE_SHINGLES), F.ceil(F.count(F.lit(1)) / TILE_TEXTS)).alias("parts"),
        F.count(F.lit(1)).alias("texts"),
    )
    members = join_results(families, sizes, "component", hot_results(sizes, "texts", families.count())).select(
        F.col("node").alias("doc_id"), F.col("component").alias("family"), "parts", F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part")
    )

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="text").assign(shingles=[s.view(np.int64) for s in shingle_sets(batch["text"], width)])

    tiles = (
        texts.join(members, "doc_id").select("doc_id", "family", "parts", "part", "text")
        .mapInPandas(full_sets, "doc_id long, family long, parts long, part int, shingles array<long>")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1)))
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    )
    return tiles.groupBy("family", "low", "high").applyInPandas(lambda tile: joining_links(tile, percent), "a long, b long")


def joining_links(tile: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between texts of a tile that join two groups not yet joined in it."""
    ids, part = tile["doc_id"].to_numpy(), tile["part"].to_numpy()
    sets = [np.asarray(s).view(np.uint64) for s in tile["shingles"]]
    sizes = np.array([len(s) for s in sets])
    vocabulary, places = np.unique(np.concatenate(sets), return_inverse=True)
    places = np.split(places, np.cumsum(sizes)[:-1])
    sketches = np.full((len(sets), SKETCH), np.iinfo(np.uint64).max)
    for row, s in zip(sketches, sets):
        row[: min(len(s), SKETCH)] = s[:SKETCH]
    mark, groups, links = np.zeros(len(vocabulary), bool), np.arange(len(sets)), []
    across = part.min() != part.max()
    for i in range(len(sets) - 1):
        others = np.arange(i + 1, len(sets))
        fits = (groups[others] != groups[i]) & (100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i]))
        others = others[fits & (part[others] != part[i]) if across else fits]
        if len(others):
            others = others[union_estimate(sketches[i], sketches[others]) >= SHARED / SKETCH]
        if not len(others):
            continue
        mark[places[i]] = True
        starts = np.concatenate([[0], np.cumsum(sizes[others])[:-1]])
        both = np.add.reduceat(mark[np.concatenate([places[j] for j in others])].astype(np.int64), starts)
        mark[places[i]] = False
        for j in others[100 * both >= percent * (sizes[others] + sizes[i] - both)]:
            if groups[j] != groups[i]:
                links.append((ids[i], ids[j]))
                groups[groups == groups[j]] = groups[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def union_estimate(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of a text to others: the share of the smallest values of each union that both have."""
    merged = np.sort(np.hstack([np.broadcast_to(one, others.shape), others]), axis=1)
    real = merged[:, 1:] != np.iinfo(np.uint64).max
    twice = (merged[:, 1:] == merged[:, :-1]) & real
    rank = 1 + np.cumsum(~twice & real, axis=1)
    return (twice & (rank <= SKETCH)).sum(axis=1) / np.minimum(rank[:, -1], SKETCH)


def drop_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, in the same columns: the one
    with the smallest doc_id, a null one first. Only texts decide what is a copy, so rows
    that share a doc_id or have none stay if their texts differ. Texts without a word stay."""
    scratch = Scratch(docs.sparkSession, "copies")
    rows = scratch.write(docs.select(F.struct("*").alias("item"), F.monotonically_increasing_id().alias("row")), "rows")
    groups = group(rows.select(F.col("row").alias("doc_id"), "item.text"), width, percent)
    kept = (
        groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "item.doc_id"), "row")
        .groupBy("component_id").agg(F.min(F.struct("doc_id", "row"))["row"].alias("row"))
    )
    return rows.join(kept, "row", "left_semi").select("item.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents of ``folder`` that share 80 percent of their four-word shingles."""
    return group(read(spark, folder, "documents"), width=4)
