"""Mapping between partition values and directory names.

A *label* identifies one partition directory. It is the value cast to a string,
NULL_PARTITION_LABEL for null and empty values, or a SHA-256 digest for strings that cannot be
used in a directory name. Rows in a hashed partition keep their original value in
FULL_VALUE_COLUMN, so one bad value cannot fail the entire write.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelake.functions.text import empty_to_null

NULL_PARTITION_LABEL = "__HIVE_DEFAULT_PARTITION__"
FULL_VALUE_COLUMN = "_full_partition_value"

_DIGEST_PREFIX = "~sha256~"
_MAX_FOLDER_NAME_BYTES = 255


def _needs_digest(column: str) -> Column:
    value = F.col(column)
    escaped_bytes = F.octet_length(value) + 2 * F.regexp_count(value, F.lit(r"\W"))
    is_too_long = escaped_bytes > _MAX_FOLDER_NAME_BYTES - len(f"{column}=")
    return (
        is_too_long | (value == NULL_PARTITION_LABEL) | value.startswith(_DIGEST_PREFIX)
    )


def _encode_partition_value(column: str) -> Column:
    digest = F.concat(F.lit(_DIGEST_PREFIX), F.sha2(column, 256))
    return F.when(_needs_digest(column), digest).otherwise(empty_to_null(column))


def get_row_partition_label(column: str, is_string: bool) -> Column:
    """Return an expression for each row's partition label."""
    label = (
        _encode_partition_value(column) if is_string else F.col(column).cast("string")
    )
    return F.coalesce(label, F.lit(NULL_PARTITION_LABEL))


def parse_partition_label(entry: str) -> str:
    """Extract the partition label from a table-relative directory or file path."""
    return unquote(entry.partition("/")[0].partition("=")[2])


def is_under_digest(entry: str) -> bool:
    """Return whether `entry` is in a hashed partition, with its value in FULL_VALUE_COLUMN."""
    return parse_partition_label(entry).startswith(_DIGEST_PREFIX)


def encode_partition_values(df: DataFrame, column: str) -> DataFrame:
    """Encode a string partition column for writing, preserving the originals of hashed values."""
    full_value = F.when(_needs_digest(column), F.col(column))
    return df.withColumns(
        {FULL_VALUE_COLUMN: full_value, column: _encode_partition_value(column)}
    )


def decode_partition_values(df: DataFrame, column: str) -> DataFrame:
    """Reverse `encode_partition_values` while preserving partition pruning on `column`."""
    is_digest = F.coalesce(F.col(column).startswith(_DIGEST_PREFIX), F.lit(False))
    decoded_df = df.filter(is_digest).withColumn(column, F.col(FULL_VALUE_COLUMN))
    return df.filter(~is_digest).unionByName(decoded_df).drop(FULL_VALUE_COLUMN)
