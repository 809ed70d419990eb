import math

import numpy as np
import pyarrow as pa
import pytest

from orelake.llm.embeddings import find_near_duplicate_vectors
from orelake.llm.hyperplanes import LshTables
from tests.building import create_df
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpus import brute_force_components

COLUMNS = "vec_id bigint, embedding array<double>, label int"


def unit_vector_with_cosine(cosine: float) -> list[float]:
    return [cosine, math.sqrt(1 - cosine**2)]


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_links_and_components_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(12, 24))[[0] * 100 + [*range(12)] * 15]
    vectors = centers + rng.normal(size=centers.shape) * rng.uniform(0.1, 0.4, (280, 1))
    vectors = np.concatenate([vectors, vectors[:20], rng.normal(size=(50, 24))])
    labels = np.arange(len(vectors)) % 2
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels == labels[:, None])
    roots = brute_force_components(range(len(vectors)), np.argwhere(adjacency).tolist())

    df = create_df(spark, COLUMNS, zip(roots, vectors.tolist(), labels.tolist()))
    groups_df = find_near_duplicate_vectors(
        df, within="label", miss_rate=1e-7, block_rows=block_rows
    )
    assert collect_sorted_rows(groups_df) == [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_handles_edge_case_vectors_labels_and_ids(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]] * 2
    isolated = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    isolated += [
        (200, [1, 0], None),
        (201, [1, 0], None),
        (202, [1, 0], 2),
        (203, [1, 0, 0], 1),
    ]
    isolated += [(204, [1, 0], 3), (205, unit_vector_with_cosine(0.9299999), 3)]
    linked = [
        (1, [1, 0], 1),
        (1, [1, 0], 1),
        (None, [1e200, 0], 1),
        (5, unit_vector_with_cosine(0.9300001), 1),
    ]
    df = create_df(spark, COLUMNS, isolated + linked).selectExpr(
        "*", "0 AS node", "'x' AS n_links"
    )
    assert collect_sorted_rows(
        find_near_duplicate_vectors(df, within="label")
    ) == sort_rows(
        [(vec_id, 0, vec_id, True) for vec_id, *_ in isolated]
        + [(vec_id, 3, 1, vec_id == 1) for vec_id, *_ in linked]
    )


@pytest.mark.parametrize("vectors", [0, 10**6, 10**12])
def test_lsh_tables_meet_target_miss_rate_at_any_size(vectors):
    tables = LshTables.sized_for(vectors, 0.93, 1e-4)
    collision_prob = (1 - math.acos(0.93) / math.pi) ** tables.bits
    assert (1 - collision_prob) ** tables.count <= 1e-4
    assert vectors / 2**tables.bits < 512


def test_lsh_candidates_include_pairs_at_threshold_and_exclude_unrelated_pairs():
    planes, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(2_000, 256, 2)))
    tables = LshTables.sized_for(10**5, 0.93, 0.01)
    signatures = []
    for cosine in (1, 0.93):
        batch = tables.sign(
            pa.array(list(planes @ unit_vector_with_cosine(cosine)))
        ).field("signature")
        signatures.append(
            np.array([list(signature) for signature in batch.to_pylist()], np.uint8)
        )
    shares_bucket = np.equal(*map(tables.buckets, signatures)).any(axis=1)
    is_candidate = tables.are_candidates(*signatures)
    assert (shares_bucket & is_candidate.diagonal()).mean() >= 0.985
    assert is_candidate.sum() == is_candidate.diagonal().sum()
