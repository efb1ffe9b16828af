"""Connected components of linked ids.

Links are kept as pairs (high, low) that always point from the larger id to the
smaller. Each round first moves every pair's low end to the smallest id next to
it, then hangs all low ends of an id on the smallest of them. This shortens
paths by half or more a round, so the rounds grow with the logarithm of the
longest chain. The pairs never outnumber the first ones. Minimums combine before
the shuffle and go to a hub's pairs by broadcast, so no task gets all pairs of a hub.
A round's pairs are
written to the session's shared folder, which cuts lineage and gives the next
round true sizes to plan with; the round before is then deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from clientlens.operators.hot_keys import hot_results, is_hot, join_results
from clientlens.session import Scratch


def link_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; component is the smallest
    node that its links reach, itself included. Runs its rounds when called."""
    scratch = Scratch(links.sparkSession, "components")
    pairs = scratch.write(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct(),
        "pairs-0",
    )
    done = 0
    while (state := _state(pairs)).moving:
        near = (
            pairs.select(F.col("low").alias("node"), F.col("high").alias("other"))
            .unionByName(pairs.select(F.col("high").alias("node"), F.col("low").alias("other")))
            .groupBy("node")
            .agg(F.min("other").alias("least"))
        )
        moved = join_results(pairs, near.withColumnRenamed("node", "low"), "low", state.hot_lows).select(
            "high", F.least("low", "least").alias("low")
        )
        lowest = moved.groupBy("high").agg(F.min("low").alias("least"))
        hot = lowest.where(F.col("high").isin(state.hot_highs)).collect() if state.hot_highs else []
        hung = join_results(moved, lowest, "high", hot).select(
            F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("pair")
        )
        pairs = scratch.write(hung.select("pair.*").where(F.col("high") != F.col("low")).distinct(), f"pairs-{done + 1}")
        scratch.remove(f"pairs-{done}")
        done += 1
    roots = pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def _state(pairs: DataFrame) -> Row:
    """``moving``: how many nodes are not yet settled, as a high end with one low end or as
    a low end alone. ``hot_lows``: the low ends of very many pairs, each with the smallest
    node next to it. ``hot_highs``: the high ends of very many pairs."""
    total = pairs.count()
    ends = pairs.select(F.col("high").alias("node"), F.col("low").alias("other"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        pairs.select(F.col("low").alias("node"), F.col("high").alias("other"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    sums = ends.groupBy("node").agg(F.min("other").alias("least"), F.sum("up").alias("up"), F.sum("down").alias("down"))
    return sums.agg(
        F.count_if((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0))).alias("moving"),
        F.collect_list(F.when(is_hot("down", total), F.struct("node", "least"))).alias("hot_lows"),
        F.collect_list(F.when(is_hot("up", total), F.col("node"))).alias("hot_highs"),
    ).first()


def links_by_key(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Links ``a, b`` that join all nodes sharing a key in ``edges(node, key)``: each node
    with the key's smallest, so a shared value adds one link per node, never one per pair.
    Keys of a single node add none. The links read the edges from a table of ``scratch``."""
    edges = scratch.write(edges.select("node", "key").where(F.col("node").isNotNull() & F.col("key").isNotNull()), "edges")
    ends = edges.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("most"), F.count(F.lit(1)).alias("rows")).where(F.col("b") != F.col("most"))
    linked = join_results(edges, ends, "key", hot_results(ends, "rows", edges.count()))
    return linked.where(F.col("node") != F.col("b")).select(F.col("node").alias("a"), "b")


def linked_groups(edges: DataFrame, min_size: int = 2) -> DataFrame:
    """``CustomerID, group_id, group_size`` for ids in components of at least ``min_size``."""
    scratch = Scratch(edges.sparkSession, "links")
    comps = link_components(links_by_key(edges, scratch))
    scratch.remove("edges")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        comps.join(sizes, "component")
        .where(F.col("group_size") >= min_size)
        .select(F.col("node").alias("CustomerID"), F.col("component").alias("group_id"), "group_size")
    )
