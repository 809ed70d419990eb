from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from orelake.llm.components import find_component_roots, find_local_roots
from tests.building import create_df
from tests.llm.corpus import brute_force_components


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_local_roots_match_brute_force(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert dict(enumerate(find_local_roots(20, left, right))) == brute_force_components(
        range(20), edges
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_merges_chain_and_star_components_across_partitions(spark, setting, broadcasts):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    if not broadcasts:
        setting("spark.sql.autoBroadcastJoinThreshold", -1)
    chain = Random(1).sample(range(-500, 500), 60 if broadcasts else 8)
    edges = [
        *zip(chain, chain[1:]),
        *[(2_000, leaf) for leaf in range(1_000, 1_300)] * 2,
    ]
    edges_df = create_df(spark, "a bigint, b bigint", [*edges, (9_999, 9_999)])
    nodes = {node for edge in edges for node in edge}
    assert sorted(find_component_roots(edges_df).collect()) == sorted(
        brute_force_components(nodes, edges).items()
    )
