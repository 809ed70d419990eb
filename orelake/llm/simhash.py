"""Near-duplicate text detection by Hamming distance of SimHash fingerprints (Charikar 2002)."""

from __future__ import annotations

from itertools import chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orelake.functions.text import quoted
from orelake.llm.components import assign_component_ids
from orelake.llm.covering import find_hamming_pairs
from orelake.llm.lookups import add_lookup_columns, join_lookup_table
from orelake.llm.words import Words
from orelake.llm.workers import (
    as_list,
    make_batch_udf,
    sanitize_text,
    unique_column_name,
)
from orelake.operators.joins import row_hash
from orelake.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**16 - 1


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash fingerprint of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles.
    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = iter(Words(text.lower()))
    first_shingle = list(islice(words, shingle_words))
    streams = tee(chain(first_shingle, words), len(first_shingle))
    shifted = [islice(stream, offset, None) for offset, stream in enumerate(streams)]
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `fingerprint` and `component_id` per input row.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    smallest id in the row's connected component. Texts are read once and never shuffled.
    Fingerprints are deduplicated before the pair search, so exact duplicates add no search cost.

    Null texts and texts with no words share fingerprint 0. Rows with a null id are clustered
    normally; a component with only null ids has a null `component_id`. Other columns are ignored.
    Duplicate rows share a component, and empty input returns an empty DataFrame.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in as_list(texts)], pa.int64()
        )

    fingerprint_udf = make_batch_udf(
        docs.sparkSession, compute_fingerprints, pa.int64()
    )
    fingerprints = materialize(
        docs.select(
            F.col(quoted(id_column)).alias("doc_id"),
            fingerprint_udf(sanitize_text(text_column).cast("binary")).alias("node"),
        )
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(
            F.min("doc_id").alias("least_id"), F.count("*").alias("copies")
        )
    )
    edges = find_hamming_pairs(nodes.selectExpr("node AS fingerprint"), max_distance)
    duplicate_nodes = nodes.filter("copies > 1").select("node", "least_id")
    components = assign_component_ids(nodes, edges).union(duplicate_nodes)
    components = components.groupBy("node").agg(
        F.min("component_id").alias("component_id")
    )
    return join_lookup_table(fingerprints, components, "node").selectExpr(
        "doc_id",
        "node AS fingerprint",
        "coalesce(component_id, doc_id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, unchanged, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by the text hash
    and then the row hash, so the result is deterministic and duplicate rows are reduced to one.
    """
    doc_id = F.col(quoted(id_column))
    doc_key = F.struct(
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("id"),
        F.xxhash64(sanitize_text(text_column)).alias("text_hash"),
    )
    keyed_docs = docs.select(
        doc_key.alias("doc_id"), F.col(quoted(text_column)).alias("text")
    )
    groups = find_near_duplicate_groups(
        keyed_docs, "doc_id", "text", shingle_words, max_distance
    )
    duplicate_keys = materialize(
        groups.groupBy("doc_id")
        .agg(
            F.expr("bool_or(doc_id = component_id) AS wins"),
            F.count("*").alias("repeats"),
        )
        .filter("NOT wins OR repeats > 1")
        .select("doc_id", "wins")
    )

    keep_column = unique_column_name(docs, "_wins")
    flagged_docs = add_lookup_columns(
        docs, doc_key, duplicate_keys.withColumnRenamed("wins", keep_column)
    )
    unique_docs = flagged_docs.filter(F.isnull(keep_column)).drop(keep_column)
    if duplicate_keys.filter("wins").count() == 0:
        return unique_docs
    canonical_row = F.min_by(
        F.struct(*map(quoted, docs.columns)), row_hash(docs)
    ).alias("row")
    return unique_docs.union(
        flagged_docs.filter(F.col(keep_column))
        .groupBy(doc_key)
        .agg(canonical_row)
        .select("row.*")
    )
