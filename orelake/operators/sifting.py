"""Bloom filter prefiltering to reduce the shuffle in joins and deduplication.

The filter only decides which rows can skip the shuffle. False positives still go through the
exact join or aggregation, so they never affect results. Inputs are read multiple times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelake.operators.bloom import BITS_PER_KEY, build_filter, split_by_membership
from orelake.operators.frames import is_large
from orelake.operators.joins import BROADCAST_LIMIT_BYTES
from orelake.scratch import materialize

MAX_BLOOM_FILTER_KEYS = BROADCAST_LIMIT_BYTES * 8 // BITS_PER_KEY


def should_use_bloom_filter(df: DataFrame, keys_df: DataFrame) -> bool:
    """Return whether a filter on `keys_df` can be broadcast and would prune most of a large `df`."""
    return is_large(df) and keys_df.count() <= min(
        df.count() // 2, MAX_BLOOM_FILTER_KEYS
    )


def bloom_filter_join(
    left_df: DataFrame, right_df: DataFrame, key: str, how: str
) -> list[DataFrame]:
    """Run a "left", "left_semi" or "left_anti" join on an unskewed key; return DataFrames to union.

    The first is the materialized join output. The second, if present, holds the rows that cannot
    match. It lacks the columns of `right_df` and is recomputed from `left_df` on every use.
    """
    # Equal keys only produce the same hash if their data types match.
    same_type = left_df.schema[key].dataType == right_df.schema[key].dataType
    passthrough_dfs = []
    if same_type and should_use_bloom_filter(left_df, right_df):
        left_df, unmatched_df = split_by_membership(
            left_df, key, materialize(build_filter(right_df, key))
        )
        passthrough_dfs = [] if how == "left_semi" else [unmatched_df]
    return [
        materialize(left_df.join(right_df.hint("merge"), key, how), dense=True),
        *passthrough_dfs,
    ]


def split_duplicate_candidates(
    df: DataFrame, *keys: Column | str
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into possible duplicates on `keys` and rows guaranteed to be unique.

    Only key hashes are shuffled. Returns `(df, None)` if the input is too small to benefit or
    has too many duplicate keys for a Bloom filter.
    """
    if not is_large(df):
        return df, None
    hashed_df = df.withColumn("_key_hash", F.xxhash64(*keys))
    duplicate_hashes_df = materialize(
        hashed_df.groupBy("_key_hash").count().filter("count > 1").drop("count")
    )
    if duplicate_hashes_df.count() > MAX_BLOOM_FILTER_KEYS:
        return df, None
    bloom_filter = materialize(build_filter(duplicate_hashes_df, "_key_hash"))
    candidates_df, unique_df = split_by_membership(hashed_df, "_key_hash", bloom_filter)
    return candidates_df.drop("_key_hash"), unique_df.drop("_key_hash")
