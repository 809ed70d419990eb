import re
from functools import reduce
from itertools import combinations
from operator import xor
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from orelake.llm.covering import HammingCode, find_hamming_pairs
from orelake.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from tests.building import create_df, get_query_plan
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    brute_force_components,
    create_documents_df,
    generate_text,
)


def plain_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = [
        sum(shingle_hash >> bit & 1 for shingle_hash in hashes) for bit in range(64)
    ]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@given(st.text("aB Éé\t\n\x0b\x1c\xa0"))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) % 2**64 == plain_fingerprint(text)


def test_fingerprint_does_not_truncate_long_text():
    text = "a b " * 40_000 + "c " * 90_000
    assert fingerprint(text.encode()) == fingerprint(b"c c c")


@pytest.mark.parametrize(
    "check_bits, max_distance", [(3, 2), (5, 0), (5, 2), (5, 3), (6, 2)]
)
def test_finds_each_pair_within_max_distance_exactly_once(
    spark, check_bits, max_distance
):
    rng = Random(check_bits)
    centers = [0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(4)]]
    bit_flips = [
        [1 << bit for bit in rng.sample(range(64), count % 4)] for count in range(30)
    ]
    bit_flips += [[1 << 63], [1, 1 << 63], [1, 1 << 31], [1, 1 << 31, 1 << 62]]
    fingerprints = {
        reduce(xor, masks, center) - 2**63 for center in centers for masks in bit_flips
    }

    df = create_df(spark, "fingerprint bigint", zip(fingerprints))
    actual = find_hamming_pairs(df, max_distance, HammingCode(check_bits)).collect()
    expected = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert sorted(map(sorted, actual)) == sorted(map(sorted, expected))


@pytest.mark.parametrize("threshold", ["10m", -1])
def test_splits_skewed_anchor_without_losing_pairs(spark, setting, threshold):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Identical halves cancel out when XOR-folded, so all of these fingerprints map to anchor 0.
    skewed_values = {half | half << 31 for half in range(100)}
    fingerprints = (
        skewed_values | {value ^ 0b11 << 20 for value in skewed_values} | {-1, -2, -4}
    )

    df = create_df(spark, "fingerprint bigint", zip(fingerprints))
    pairs_df = find_hamming_pairs(df, 2, HammingCode(5), block_residents=8)
    assert re.search(r"Left keys \[2\]: \[anchor#\w+, block#", get_query_plan(pairs_df))
    expected = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 2
    ]
    assert sorted(map(sorted, pairs_df.collect())) == sorted(map(sorted, expected))


def test_hamming_code_length_scales_with_corpus_size():
    assert [
        HammingCode.cheapest(size, 2).length for size in (0, 10**9, 10**11)
    ] == [31, 31, 63]


def test_groups_match_brute_force(spark):
    texts = [
        f"{generate_text(seed, 1_500)} {generate_text(suffix_len, suffix_len)}"
        for seed in "ab"
        for suffix_len in range(14)
    ]
    texts = [*texts, *texts[:3], *EDGE_CASE_TEXTS]
    fingerprints = list(map(plain_fingerprint, texts))
    ids = range(len(texts))
    pairs = [
        (a, b)
        for a, b in combinations(ids, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    expected = brute_force_components(ids, pairs)
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[expected[doc_id]]) > 2
        for doc_id in ids
    )

    groups = collect_ordered_by_id(
        find_near_duplicate_groups(create_documents_df(spark, texts)),
        "fingerprint",
        "component_id",
    )
    assert [(bits % 2**64, root) for bits, root in groups] == [
        *zip(fingerprints, expected.values())
    ]


def test_groups_rows_with_null_ids(spark):
    rows = [(None, "a"), (3, "A"), (3, "A"), (None, "b")]
    groups_df = find_near_duplicate_groups(
        create_df(spark, "doc_id int, text string", rows)
    ).drop("fingerprint")
    assert collect_sorted_rows(groups_df) == sort_rows(
        [(None, 3), (3, 3), (3, 3), (None, None)]
    )


@pytest.mark.parametrize("threshold", ["10m", -1])
def test_deduplication_keeps_exactly_one_row_per_group(spark, setting, threshold):
    setting("spark.sql.autoBroadcastJoinThreshold", threshold)
    expected = [
        (1, "same text", "x"),
        (2, "twice", None),
        (None, "no id", "y"),
        (2, None, "z"),
    ]
    duplicates = [
        (7, "Same  text", "x"),
        (None, "same text", "x"),
        expected[1],
        expected[2],
        (9, "", "z"),
    ]
    docs_df = create_df(
        spark, "doc_id bigint, text string, _wins string", duplicates + expected
    )
    docs_df = docs_df.selectExpr("*", "0 AS _salt", "map(1, 2) AS `a.b`")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(
        deduplicated_df.select("doc_id", "text", "_wins")
    ) == sort_rows(expected)
