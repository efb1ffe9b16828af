"""Groups of linked ids: long chains, hubs, and random graphs against a plain union-find."""

import random

from clientlens.operators.graph import link_components, linked_groups


def groups(spark, edges):
    rows = linked_groups(spark.createDataFrame(edges, "node long, key string")).collect()
    return {r.CustomerID: (r.group_id, r.group_size) for r in rows}


def test_long_chain_with_its_smallest_ids_at_both_ends(spark):
    order = [1, *range(3, 1001), 2]
    edges = [(n, f"k{i}") for i, pair in enumerate(zip(order, order[1:])) for n in pair]
    assert groups(spark, edges) == {n: (1, 1000) for n in order}


def test_hub_shared_by_many_ids_and_values_of_one_id(spark):
    edges = [(n, "hub") for n in range(10, 3000)] + [(n, f"own{n}") for n in range(5000, 5100)] + [(7, None), (None, "hub")]
    assert groups(spark, edges) == {n: (10, 2990) for n in range(10, 3000)}


def test_random_links_match_union_find(spark):
    rng = random.Random(5)
    links = [(rng.randrange(900), rng.randrange(900)) for _ in range(500)]
    parent = list(range(900))

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    found = {r.node: r.component for r in link_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: root(n) for a, b in links if a != b for n in (a, b)}


def test_no_links(spark):
    assert link_components(spark.createDataFrame([], "a long, b long")).collect() == []
