"""Near-duplicate embeddings: links between vectors whose cosine reaches a threshold.

Equal vectors count once. Vectors fall into cells by their nearest pivot, and a vector
also visits every other cell that a partner of it could lie in. That test is exact: a
partner is at most ``sqrt(2 - 2 * threshold)`` away, so a vector further than that from
the plane between two pivots has no partner beyond it. Pivots are a bounded sample and
change only how much work there is, never the result.

Cells are cut into tiles of bounded size; two vectors meet in exactly one tile. There
they are quantised to 8-bit integers, whose products bound each cosine rigorously from
the vectors' own quantisation errors. One matrix product gives the bounds of all pairs,
errors included. Only pairs that may reach the threshold are computed again in double
precision. A tile returns counts and the links that join groups, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientlens.llm.tables import read
from clientlens.operators.graph import link_components
from clientlens.session import Scratch

CELL_ROWS = 8192
MAX_CELLS = 1024
TILE_ROWS = 8192
_BLOCK = 512


def group(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors(vec_id, embedding)``.

    n_links counts the other rows whose vector has a cosine of at least ``threshold``
    (above 0) with this one; component_id is the smallest vec_id that links reach,
    itself included. Vectors that are null, empty, zero or hold null or non-finite
    components link with nothing, nor do vectors of different lengths, nor rows
    without a vec_id. Other columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "embeddings")
    kind = "array<float>" if dict(vectors.dtypes)["embedding"] == "array<float>" else "array<double>"
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(kind))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(sound & F.col("vec_id").isNotNull(), F.lit(False))
    classes = scratch.write(
        vectors.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("digest", digest("embedding")), "classes"
    )
    sizes = classes.agg(F.count(F.lit(1)).alias("classes"), F.count_distinct("digest").alias("digests")).first()
    # Rows find their class by its digest alone, unless two classes share one.
    key = ["digest"] if sizes.digests == sizes.classes else ["digest", "embedding"]
    cells = min(MAX_CELLS, -(-sizes.classes // CELL_ROWS))
    sample = classes.orderBy(F.xxhash64("vec_id"), "vec_id").limit(cells).select("embedding").collect() if cells else []
    pivots: dict[int, list] = {}
    for row in sample:
        pivots.setdefault(len(row.embedding), []).append(unit(np.array([row.embedding]))[0])
    found = scratch.write(_tiles(classes, {k: np.array(v) for k, v in pivots.items()}, threshold), "found")
    counts = found.where("other is null").groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = link_components(found.where("other is not null").select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    linked = classes.join(counts, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
        *key,
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )
    rows = vectors.select("vec_id", "embedding", F.when(usable, digest("embedding")).alias("digest"))
    return rows.join(linked, key, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def digest(embedding: str) -> Column:
    return F.xxhash64(embedding)


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, by way of their largest component so that no square overflows."""
    x = x.astype(float)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _tiles(classes: DataFrame, pivots: dict[int, np.ndarray], threshold: float) -> DataFrame:
    reach = np.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-9

    def cells(embeddings: pd.Series) -> pd.Series:
        """The cells that each vector lies in or visits, its own first."""
        found = pd.Series(index=embeddings.index, dtype=object)
        for size, rows in embeddings.groupby(embeddings.map(len)):
            x = unit(np.stack(rows))
            centres = pivots.get(size, np.zeros((1, size)))
            near = x @ centres.T
            home = near.argmax(axis=1)
            gaps = np.linalg.norm(centres[:, None] - centres[None], axis=2) if len(centres) <= 64 else np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
            visits = near[np.arange(len(x)), home][:, None] - near <= reach * gaps[home] + 1e-7
            visits &= np.arange(len(centres))[None] >= home[:, None]
            found[rows.index] = pd.Series(np.split(np.nonzero(visits)[1], visits.sum(axis=1).cumsum()[:-1]), rows.index)
        return found

    placed_rows = classes.select(
        "vec_id", "copies", "embedding", F.size("embedding").alias("size"), F.posexplode(F.pandas_udf(cells, "array<int>")("embedding")).alias("at", "cell")
    ).withColumn("visitor", F.col("at") > 0)
    parts = placed_rows.groupBy("size", "cell").agg(
        F.ceil(F.count_if(~F.col("visitor")) / TILE_ROWS).cast("int").alias("home_parts"),
        F.ceil(F.count_if("visitor") / TILE_ROWS).cast("int").alias("visitor_parts"),
    ).where("home_parts > 0")
    part = F.pmod(F.xxhash64("vec_id"), F.when(F.col("visitor"), F.col("visitor_parts")).otherwise(F.col("home_parts"))).cast("int")

    def places(n: str, low, high, visiting: bool):
        return F.transform(
            F.sequence(F.lit(1), F.col(n)),
            lambda i: F.struct(F.lit(visiting).alias("visiting"), low(i - 1).alias("low"), high(i - 1).alias("high")),
        )

    mine = F.col("part")
    as_home = places("home_parts", lambda i: F.least(i, mine), lambda i: F.greatest(i, mine), False)
    met_by_visitors = F.when(F.col("visitor_parts") > 0, places("visitor_parts", lambda i: i, lambda i: mine, True)).otherwise(F.slice(as_home, 1, 0))
    as_visitor = places("home_parts", lambda i: mine, lambda i: i, True)
    tiles = placed_rows.join(parts, ["size", "cell"]).withColumn("part", part).withColumn(
        "tile", F.explode(F.when(F.col("visitor"), as_visitor).otherwise(F.concat(as_home, met_by_visitors)))
    )
    return tiles.select("vec_id", "copies", "embedding", "visitor", "part", "size", "cell", "tile.*").groupBy(
        "size", "cell", "visiting", "low", "high"
    ).applyInPandas(lambda tile: compare(tile, threshold), "vec_id long, n_links long, other long")


def compare(tile: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Link counts of a tile's vectors (other is null) and links that join its groups."""
    first = tile["visitor"] if tile["visiting"].iloc[0] else tile["part"] == tile["low"].iloc[0]
    alike = not tile["visiting"].iloc[0] and tile["low"].iloc[0] == tile["high"].iloc[0]
    left, right = (tile, tile) if alike else (tile[first], tile[~first])
    if left.empty or right.empty:
        return pd.DataFrame({"vec_id": [], "n_links": [], "other": []}, dtype="int64")
    x, y = unit(np.stack(left["embedding"])), unit(np.stack(right["embedding"]))
    bounds_x, bounds_y = bound_factors(x, y, threshold)
    ids = np.concatenate([left["vec_id"], right["vec_id"]])
    copies_x, copies_y = left["copies"].to_numpy(), right["copies"].to_numpy()
    n_x, n_y = np.zeros(len(x), np.int64), np.zeros(len(y), np.int64)
    groups, links = np.arange(len(ids)), []
    if alike:
        groups[len(x) :] = groups[: len(x)]
    for at in range(0, len(x), _BLOCK):
        first_y = at if alike else 0
        may_link = bounds_x[at : at + _BLOCK] @ bounds_y[first_y:].T >= 0
        i, j = np.divmod(np.flatnonzero(may_link), may_link.shape[1])
        i, j = i + at, j + first_y
        if alike:
            i, j = i[i < j], j[i < j]
        real = np.concatenate([np.einsum("nd,nd->n", x[i[k : k + 50_000]], y[j[k : k + 50_000]]) for k in range(0, len(i), 50_000)] or [np.zeros(0)]) >= threshold
        i, j = i[real], j[real]
        np.add.at(n_x, i, copies_y[j])
        np.add.at(n_y, j, copies_x[i])
        cuts = np.flatnonzero(np.diff(i)) + 1
        for row, partners in zip(i[np.concatenate([[0], cuts])] if len(i) else [], np.split(j, cuts)):
            while len(partners := partners[groups[len(x) + partners] != groups[row]]):
                links.append((ids[row], 0, ids[len(x) + partners[0]]))
                groups[groups == groups[len(x) + partners[0]]] = groups[row]
    counts = pd.DataFrame({"vec_id": ids, "n_links": np.concatenate([n_x, n_y])})
    joined = pd.DataFrame(links, columns=["vec_id", "n_links", "other"])
    return pd.concat([counts[counts["n_links"] > 0].assign(other=None), joined]).astype({"vec_id": "int64", "n_links": "int64", "other": "Int64"})


def quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors as 8-bit integer codes, each vector's scale, and the length of its error."""
    scale = np.abs(x).max(axis=1) / 127
    codes = np.rint(x / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(x - codes * scale[:, None], axis=1)


def bound_factors(x: np.ndarray, y: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows for ``x`` and ``y``, vectors of length 1, whose product is 0 or more for each pair
    with a cosine of at least ``threshold``.

    With errors ex and ey, x.y is at most the coded product plus ex + (1 + ex) ey. That sum less
    the threshold, divided by both scales, is the product of the codes and two further columns.
    """
    (codes_x, scale_x, ex), (codes_y, scale_y, ey) = quantised(x), quantised(y)
    # The product is in single precision, whose rounding grows with the number of columns.
    least = threshold - 1e-5 - (x.shape[1] + 2) * 2.0**-21
    return (
        np.column_stack([codes_x, (ex - least) / scale_x, (1 + ex) / scale_x]).astype(np.float32),
        np.column_stack([codes_y, 1 / scale_y, ey / scale_y]).astype(np.float32),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group all vectors of ``folder`` whose cosine is 0.9 or more."""
    return group(read(spark, folder, "embeddings"))
