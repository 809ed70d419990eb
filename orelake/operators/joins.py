"""Join helpers that broadcast inputs known to be small and otherwise handle skew by salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelake.functions.text import quoted
from orelake.operators.frames import estimated_bytes
from orelake.scratch import materialize
from orelake.session import task_count

BROADCAST_LIMIT_BYTES = 200 * 1024 * 1024
ROWS_PER_SALT = 20_000
# Only the 10,000 most frequent keys can be salted. Any other key accounts for less than 0.01% of
# the rows.
SALTED_KEYS = 10_000

_MIN_SIZE_RATIO = 10
_BYTES_PER_FIELD = 16
_BYTES_PER_HASH_ENTRY = 64
_LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def measure_broadcast_bytes(df: DataFrame) -> int:
    """Scan all of `df` to estimate its in-memory size as a broadcast hash table."""
    row_bytes = F.lit(_BYTES_PER_HASH_ENTRY + _BYTES_PER_FIELD * len(df.columns)).cast(
        "bigint"
    )
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(quoted(name)), F.lit(0))
        elif dtype.startswith(("array", "map", "struct")):
            row_bytes += F.coalesce(
                4 * F.octet_length(F.to_json(quoted(name))), F.lit(0)
            )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def fits_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether `df` can be broadcast. Scans it once unless its size estimate is small."""
    if _auto_broadcast_threshold(df) < 0:
        return False
    return (
        _fits_auto_broadcast(df, limit_bytes)
        or measure_broadcast_bytes(df) <= limit_bytes
    )


def join_on_unskewed_key(
    df: DataFrame, other: DataFrame, key: str, how: str
) -> DataFrame:
    """Join on a key known not to be skewed, broadcasting a small `other` to avoid a shuffle."""
    return df.join(
        F.broadcast(other) if _is_broadcast_cheaper(other, df) else other, key, how
    )


def prefilter_for_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Drop rows with no match in `other` ahead of a join, if a broadcast semi-join is cheap."""
    keys = other.select(key)
    return (
        df.join(F.broadcast(keys), key, "left_semi")
        if _is_broadcast_cheaper(keys, df)
        else df
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join a fact table to a lookup table that has one or a few rows per key.

    A lookup of up to `limit_bytes` is broadcast to avoid shuffling the facts. Larger lookups fall
    back to `salted_join`. Right and full joins also include the unmatched lookup rows.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how in ("right", "full"):
        joined_df = lookup_join(
            facts, lookup, keys, "left" if how == "full" else "inner", limit_bytes
        )
        unmatched_df = lookup.join(facts.select(*keys).distinct(), keys, "left_anti")
        return joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    _require_lookup_join_type(how)
    if _fits_auto_broadcast(lookup, limit_bytes):
        return facts.join(F.broadcast(lookup), keys, how)
    lookup = materialize(lookup)
    if estimated_bytes(lookup) <= limit_bytes and fits_broadcast(lookup, limit_bytes):
        return facts.join(F.broadcast(lookup), keys, how)
    return salted_join(facts, lookup, keys, how)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a shuffle join that salts hot keys, including null, to spread them across tasks.

    Only the lookup rows for hot keys are replicated, once per salt. Adaptive query execution is
    not enough here: it does not split a skewed join whose other side is an aggregate, or whose
    output is grouped by the join key. The salt is a hash of the fact row, so task retries are
    deterministic. Identical rows get the same salt, so collapse them first or keep their id column.
    """
    _require_lookup_join_type(how)
    # Equal keys hash equally only if their types match; a union resolves the join's common type.
    common_types = facts.select(*keys).union(lookup.select(*keys)).dtypes
    key_hash = F.xxhash64(
        *[F.col(key).cast(dtype) for key, dtype in common_types]
    ).alias("_key_hash")
    max_salts = 4 * task_count(facts.sparkSession)
    num_salts = F.least(F.ceil(F.col("count") / rows_per_salt), F.lit(max_salts))
    hot_keys = materialize(
        facts.groupBy(key_hash)
        .count()
        .filter(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"), "_key_hash")
        .limit(SALTED_KEYS)
        .select("_key_hash", num_salts.alias("_salts"))
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        df = df.select("*", key_hash).join(F.broadcast(hot_keys), "_key_hash", "left")
        return df.withColumn("_salt", salt).drop("_key_hash", "_salts")

    row_salt = F.when(F.isnull("_salts"), 0).otherwise(
        F.pmod(row_hash(facts), "_salts")
    )
    all_salts = F.expr("explode(sequence(0, coalesce(_salts - 1, 0)))")
    salted_facts = with_salt(facts, row_salt)
    replicated_lookup = with_salt(lookup, all_salts)
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def row_hash(df: DataFrame) -> Column:
    """Hash all columns except those containing maps, which Spark cannot hash."""
    return F.xxhash64(
        *[quoted(name) for name, dtype in df.dtypes if "map<" not in dtype]
    )


def _require_lookup_join_type(how: str) -> None:
    if how not in _LOOKUP_JOIN_TYPES:
        raise ValueError(f"Unsupported join type {how!r}")


def _is_broadcast_cheaper(small_df: DataFrame, large_df: DataFrame) -> bool:
    """Return whether broadcasting `small_df` is cheaper than a shuffle.

    A broadcast is built on one machine, so it only pays off when the other side is much larger.
    """
    is_much_smaller = estimated_bytes(small_df) * _MIN_SIZE_RATIO <= estimated_bytes(
        large_df
    )
    return is_much_smaller and fits_broadcast(small_df)


def _auto_broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _fits_auto_broadcast(df: DataFrame, limit_bytes: int) -> bool:
    """Return whether `df` is within both Spark's auto-broadcast threshold and `limit_bytes`."""
    return estimated_bytes(df) <= min(limit_bytes, _auto_broadcast_threshold(df))
