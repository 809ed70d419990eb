"""Near-duplicate detection for embeddings, using LSH candidates verified by exact cosine similarity.

Vectors in the same bucket are compared in two passes, one tile of the bucket's similarity matrix
at a time. The first pass shuffles only signatures, once per hash table, and finds the vectors that
have a candidate match in each tile. The second shuffles only those vectors and computes their
cosine similarities. Each tile emits link counts and a spanning forest instead of all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orelake.functions.text import quoted
from orelake.llm.components import assign_component_ids, find_local_roots
from orelake.llm.hyperplanes import SIGNATURE_TYPE, LshTables, normalize_rows
from orelake.llm.lookups import join_lookup_table
from orelake.llm.workers import as_list, batch_by_size, with_struct_fields
from orelake.scratch import materialize
from orelake.session import task_count

MIN_COSINE = 0.93
MISS_RATE = 1e-4
BLOCK_ROWS = 1024

_ROWS_PER_BATCH = 10_000
_TILE_KEYS = ("group", "table", "bucket", "row_block", "column_block")
_TILE_POSITION_COLUMNS = (*_TILE_KEYS, "block", "node")


def find_near_duplicate_vectors(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    within: str | None = None,
    min_cosine: float = MIN_COSINE,
    miss_rate: float = MISS_RATE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster near-duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per input row.

    Two rows are linked if their vectors have the same dimension, their double-precision cosine
    similarity is at least `min_cosine`, and they match on the `within` column, if given. There are
    no false positives. The false negative rate is `miss_rate` at the threshold and much lower for
    more similar pairs. `vec_id` is the row's ID, `n_links` counts its direct links, `component_id`
    is the minimum ID in its connected component, and `kept` is true if that is the row's own ID.

    Identical vectors are deduplicated before comparison. Buckets with more than `block_rows`
    distinct vectors are split into blocks whose tiles are distributed across tasks, so skewed
    buckets are neither truncated nor processed by a single task.

    A row has no links if its `within` value is null, or its vector is null, empty, zero or contains
    a null or non-finite value. Duplicate rows are linked to each other. Rows with a null ID are
    linked normally but never kept. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < min_cosine <= 1 or not 0 < miss_rate < 1:
        raise ValueError("min_cosine and miss_rate must lie between 0 and 1")
    vectors = df.select(
        F.col(quoted(id_column)).alias("vec_id"),
        F.col(quoted(vector_column)).alias("vector"),
        (F.col(quoted(within)) if within else F.lit(0)).alias("label"),
    )
    max_group_size = (
        vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    )
    tables = LshTables.sized_for(max_group_size, min_cosine, miss_rate)
    nodes = _distinct_vectors(vectors, tables)

    tiled = _assign_tiles(nodes, block_rows)
    candidates = _apply_per_tile(
        tiled,
        partial(_candidates, tables),
        tiled.select(*_TILE_POSITION_COLUMNS).schema,
    )
    tile_results = _apply_per_tile(
        candidates.join(nodes.select("node", "copies", "signature", "vector"), "node"),
        partial(_verify_candidates, tables, min_cosine),
        "node bigint, root bigint, links bigint",
    )
    linked_nodes = tile_results.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = linked_nodes.join(
        assign_component_ids(nodes, tile_results.select("node", "root")), "node"
    )
    duplicates = (
        nodes.join(linked_nodes, "node", "left")
        .selectExpr(
            "content",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(component_id, least_id) AS component_id",
        )
        .filter("n_links > 0")
    )
    return (
        join_lookup_table(
            vectors.select("vec_id", _content_hash()), duplicates, "content"
        )
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("coalesce(vec_id = component_id, false)"))
    )


def _content_hash() -> Column:
    """Hash the vector and label into a 128-bit join key, or null if either is invalid."""
    is_valid = F.expr(
        "label IS NOT NULL AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> abs(double(x)) < double('inf'))"
    )
    halves = [
        F.xxhash64(F.lit(half), "label", "vector").alias(half)
        for half in ("high", "low")
    ]
    return F.when(is_valid, F.struct(*halves)).alias("content")


def _distinct_vectors(vectors: DataFrame, tables: LshTables) -> DataFrame:
    deduplicated = (
        vectors.select("*", _content_hash())
        .filter("content IS NOT NULL")
        .groupBy(
            "content", F.xxhash64("label", F.size("vector")).alias("group"), "vector"
        )
        .agg(F.min("vec_id").alias("least_id"), F.count("*").alias("copies"))
    )
    with_signatures = with_struct_fields(
        deduplicated, tables.sign, SIGNATURE_TYPE, F.col("vector")
    )
    return materialize(
        with_signatures.withColumn("node", F.monotonically_increasing_id())
    )


def _assign_tiles(nodes: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each vector's signature to every tile it belongs to."""
    bucket_keys = ["group", "table", "bucket"]
    value_columns = ["node", "signature"]
    entries = nodes.select(
        "group", F.posexplode("buckets").alias("table", "bucket"), *value_columns
    )
    block_counts = entries.groupBy(*bucket_keys).agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    return (
        join_lookup_table(entries, block_counts.filter("blocks > 1"), bucket_keys)
        .fillna({"blocks": 1})
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
        .withColumn("other", F.expr("explode(sequence(0, blocks - 1))"))
        .select(
            *bucket_keys,
            F.least("block", "other").alias("row_block"),
            F.greatest("block", "other").alias("column_block"),
            "block",
            *value_columns,
        )
    )


def _apply_per_tile(
    df: DataFrame,
    compare: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply `compare` to each tile with at least two rows. An Arrow batch can hold multiple tiles."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks_by_tile = groupby(
            (chunk for batch in batches for chunk in _split_batch_by_tile(batch)),
            itemgetter(0),
        )
        tiles = (
            pa.concat_batches([chunk for _, chunk in chunks])
            for _, chunks in chunks_by_tile
        )
        results = (compare(tile) for tile in tiles if len(tile) > 1)
        yield from map(
            pa.concat_batches, batch_by_size(filter(len, results), _ROWS_PER_BATCH)
        )

    partitioned = df.repartition(
        task_count(df.sparkSession), *_TILE_KEYS
    ).sortWithinPartitions(*_TILE_KEYS)
    return materialize(partitioned.mapInArrow(process_partition, schema))


def _split_batch_by_tile(
    batch: pa.RecordBatch,
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    keys = np.column_stack([batch[name].to_numpy() for name in _TILE_KEYS])
    boundaries = 1 + np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1))
    for start, stop in pairwise([0, *boundaries, len(batch)] if len(batch) else []):
        yield keys[start].tolist(), batch.slice(start, stop - start)


def _candidates(tables: LshTables, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Return the tile positions of vectors whose signature is within the Hamming threshold of another."""
    pairs = _find_new_pairs(
        tables, tile, _signature_matrix(tile), tables.are_candidates
    )
    return tile.select(_TILE_POSITION_COLUMNS).filter(
        np.bincount(np.concatenate(pairs), minlength=len(tile)) > 0
    )


def _verify_candidates(
    tables: LshTables, min_cosine: float, tile: pa.RecordBatch
) -> pa.RecordBatch:
    """Check exact cosine similarity and return each linked vector's link count and tile-local root."""
    unit_vectors = normalize_rows(tile["vector"])
    left, right = _find_new_pairs(
        tables, tile, unit_vectors, lambda a, b: a @ b.T >= min_cosine
    )
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    roots = nodes[find_local_roots(len(tile), left, right)]
    is_linked = link_counts > 0
    return pa.record_batch(
        {
            "node": nodes[is_linked],
            "root": roots[is_linked],
            "links": link_counts[is_linked],
        }
    )


def _find_new_pairs(
    tables: LshTables,
    tile: pa.RecordBatch,
    values: np.ndarray,
    are_similar: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs with similar `values`, skipping pairs that share a bucket in an earlier table."""
    table, row_block, column_block = (
        tile[name][0].as_py() for name in ("table", "row_block", "column_block")
    )
    blocks = tile["block"].to_numpy()
    rows = np.flatnonzero(blocks == row_block)
    columns = np.flatnonzero(blocks == column_block)
    is_match = are_similar(values[rows], values[columns])
    row_indices, column_indices = np.nonzero(
        np.triu(is_match, 1) if row_block == column_block else is_match
    )
    left = rows[row_indices]
    right = columns[column_indices]
    for prior_buckets in (
        tables.buckets(_signature_matrix(tile)).T[:table] if len(left) else []
    ):
        is_new = prior_buckets[left] != prior_buckets[right]
        left, right = left[is_new], right[is_new]
    return left, right


def _signature_matrix(tile: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(as_list(tile["signature"])), np.uint8).reshape(
        len(tile), -1
    )
