"""Joins of rows with one result per key, where a few keys may hold most of the rows.

Spark can't split a key whose result was aggregated just before the join, so all rows of
the key would meet in one task. ``join_results`` leaves the rows of such hot keys where they
lie and sends them the keys' results. ``left_join_spread`` deals the rows of hot keys, and
those without a key, to many tasks, and copies what they join to each. Fewer than ``MAX_HOT``
keys can each hold more than one ``MAX_HOT``-th of the rows, which bounds what is collected,
broadcast and copied at any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

MAX_HOT = 100
#: Tasks that share the rows of one hot key.
SALTS = 64


def is_hot(rows: str, total: int | Column) -> Column:
    """Whether ``rows``, a column of row counts by key, is a hot key's among ``total`` rows."""
    return F.col(rows) * MAX_HOT > total


def hot_results(results: DataFrame, rows: str, total: int) -> list[Row]:
    """The rows of ``results``, one per key, whose keys are hot; ``total`` is the sum of its
    column ``rows`` or more. Runs now."""
    return results.where(is_hot(rows, total)).collect()


def join_results(df: DataFrame, results: DataFrame, key: str, hot: Sequence[Row]) -> DataFrame:
    """Inner join of ``df`` with ``results``, which has one row per key; ``hot`` are its rows
    of hot keys."""
    if not hot:
        return df.join(results, key)
    is_here = F.col(key).isin([r[results.columns.index(key)] for r in hot])
    known = df.sparkSession.createDataFrame(hot, results.schema)
    return df.where(is_here).join(F.broadcast(known), key).unionByName(df.where(~is_here).join(results.where(~is_here), key))


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """``_value, _rows``: each value of ``key`` but null, and how many rows have it."""
    return df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))


def left_join_spread(df: DataFrame, other: DataFrame, key: str, counts: DataFrame | None = None, met: Column | None = None) -> DataFrame:
    """Left join of ``df`` with ``other``, whose column ``_key`` holds values of ``key``.

    ``counts`` are the ``key_counts`` of the rows, if known. ``met`` is a further condition on
    the columns of both. The result has the columns of ``df``, then those of ``other`` but ``_key``.
    """
    counts = key_counts(df, key) if counts is None else counts
    total = counts.agg(F.sum("_rows")).scalar()
    hot = F.broadcast(counts.where(is_hot("_rows", total)).select(F.col("_value").alias("_hot")))
    is_spread = F.col("_hot").isNotNull() | F.col(key).isNull()
    mine = df.join(hot, F.col(key) == F.col("_hot"), "left").withColumn(
        "_salt", F.when(is_spread, F.pmod(F.xxhash64(*df.columns), F.lit(SALTS))).otherwise(0)
    )
    salts = F.when(F.col("_hot").isNotNull(), F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    theirs = other.join(hot, F.col("_key") == F.col("_hot"), "left").select(*other.columns, F.explode(salts.cast("array<long>")).alias("_other_salt"))
    same = (F.col(key) == F.col("_key")) & (F.col("_salt") == F.col("_other_salt"))
    joined = mine.join(theirs, same if met is None else same & met, "left")
    return joined.select(*df.columns, *[c for c in other.columns if c != "_key"])
