"""Test the graph and co-occurrence operators against brute-force implementations."""

from collections import Counter
from itertools import pairwise, permutations
from random import Random

import numpy as np
import pytest

from orelake.operators import graph
from orelake.operators.cooccurrence import top_cooccurring_items
from tests.building import create_df
from tests.comparing import sort_rows, collect_sorted_rows


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = [f"n{i:02}" for i in range(24)]
    Random(3).shuffle(chain)
    star = [("z", f"s{i}") for i in range(9)]
    edges_df = create_df(
        spark,
        "a string, b string",
        [*pairwise(chain), *star, *star, ("alone", "alone")],
    )
    expected = {node: "n00" for node in chain} | {
        node: "s0" for edge in star for node in edge
    }
    actual = dict(graph.connected_components(edges_df).collect())
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_page_rank_with_dangling_nodes_and_salted_hub(spark, monkeypatch):
    monkeypatch.setattr(graph, "ROWS_PER_SALT", 3)
    node_ids, iterations = ["", ":", *"abcdefgh"], 4
    weights = np.random.default_rng(5).integers(0, 4, (10, 10))
    weights[3:6] = 0
    edges = [
        (node_ids[src], node_ids[dst], int(weights[src, dst]))
        for src, dst in zip(*weights.nonzero())
    ]

    transition_weights = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    ranks = np.full(10, 0.1)
    for _ in range(iterations):
        ranks = 0.015 + 0.85 * ranks @ (
            transition_weights / transition_weights.sum(axis=1, keepdims=True)
        )

    nodes_df = create_df(spark, "node string", zip(node_ids))
    edges_df = create_df(spark, "source string, target string, weight int", edges)
    actual_df = graph.page_rank(nodes_df, edges_df, iterations)
    assert dict(actual_df.collect()) == pytest.approx(dict(zip(node_ids, ranks)))


def test_top_cooccurring_items_across_multiple_blocks(spark):
    rng = Random(2)
    baskets = [set(rng.choices("abcdefghijkl", k=rng.randint(1, 5))) for _ in range(40)]
    baskets.append({*"abcdefghijkl", *[f"rare{i}" for i in range(8)]})
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = []
    for item in item_counts:
        top_items = sorted(
            (-count, right)
            for (left, right), count in pair_counts.items()
            if left == item
        )[:3]
        expected += [
            (item, rank, other, -neg_count, item_counts[item], item_counts[other])
            for rank, (neg_count, other) in enumerate(top_items, 1)
        ]

    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    actual_df = top_cooccurring_items(
        create_df(spark, "basket int, item string", rows), 3, block_items=8
    )
    assert collect_sorted_rows(actual_df) == sort_rows(expected)
