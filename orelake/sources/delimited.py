"""Parsing of delimited text files with per-file headers.

Spark's CSV reader matches all files to one schema by position, so it silently swaps values when
a producer reorders or adds columns. This module matches each line to its own file's header.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelake.functions.text import empty_to_null
from orelake.operators.joins import lookup_join
from orelake.scratch import cached, materialize
from orelake.sources.raw import (
    EXTRA_FIELDS,
    SOURCE_HEADER,
    Source,
    to_bronze_column_name,
    strip_carriage_return,
)

# Matches an opening quote, the text up to the closing quote or end of line, and any closing quote.
_QUOTED_PART = r'"((?:[^"]++|"")*+)"?'


def split_fields(line: Column, separator: Column) -> Column:
    """Split a line into fields, preserving quotes and ignoring separators inside them."""
    escaped_separator = F.regexp_replace(separator, r"\p{Punct}", r"\\$0")
    field_pattern = F.format_string(
        f"(?s)%1$s((?:{_QUOTED_PART})?(?:(?!%1$s).)*+)", escaped_separator
    )
    quote_aware_fields = F.regexp_extract_all(
        F.concat(separator, line), field_pattern, 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(
        F.split(line, escaped_separator)
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    content = F.replace(
        F.regexp_extract(field, _QUOTED_PART, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_replace(field, rf"\A{_QUOTED_PART}", "")
    return F.when(field.startswith('"'), F.concat(content, suffix)).otherwise(field)


def header_names(header: Column, separator: Column) -> Column:
    """Parse a header line into column names, lowercased to match bronze."""
    return F.transform(
        split_fields(header, separator), lambda name: F.lower(unquote(name))
    )


def extract_header(body: Column | str) -> Column:
    """Return the first non-blank line of a file's text, or null if there is none."""
    line = strip_carriage_return(
        F.regexp_extract(body, r"\A\ufeff?(?: *+\r?\n)*+([^\n]*)", 1)
    )
    return F.when(F.trim(line) != "", line)


@contextmanager
def parse_delimited(
    scanned: DataFrame, source: Source, only: DataFrame | None = None
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the parsed records and their count, limited to each `source_file` in `only` if given.

    A line with too few or too many fields is mapped by position and marked corrupt. Lines are
    cached so that files are read once and the positions used to identify headers stay stable.
    """
    position = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    numbered_lines = scanned.select(
        F.col("_metadata.file_path").alias("path"),
        position.alias("position"),
        strip_carriage_return(F.col("value")).alias("line"),
    )
    separator = F.lit(source.separator)
    with cached(numbered_lines.filter(F.trim("line") != "")) as lines:
        file_summaries = lines.groupBy("path").agg(
            F.min(F.struct("position", "line")).alias("header"),
            (F.count("*") - 1).alias("records"),
        )
        file_metadata = file_summaries.filter("records > 0").select(
            "*",
            header_names(F.col("header.line"), separator).alias("names"),
            source.name_file(F.col("path")).alias("source_file"),
        )
        if only is not None:
            file_metadata = file_metadata.join(only, "source_file", "left_semi")
        files = materialize(file_metadata)
        records = _match_to_headers(
            lines, files, _column_names(files, source), separator
        )
        yield records, files.agg(F.sum("records")).first()[0] or 0


def _column_names(files: DataFrame, source: Source) -> list[str]:
    names = [name.lower() for name in source.fields]
    if source.widens:
        names += sorted(
            name for (name,) in files.select(F.explode("names")).distinct().collect()
        )
    return list(dict.fromkeys(names))


def _match_to_headers(
    lines: DataFrame, files: DataFrame, column_names: list[str], separator: Column
) -> DataFrame:
    def get_header_indexes(field_names: Column | str) -> Column:
        return F.transform(
            field_names, lambda name: F.array_position("names", name).cast("int") - 1
        )

    def get_field_values(indexes_column: str) -> Column:
        return F.transform(
            indexes_column, lambda index: empty_to_null(unquote(F.get("fields", index)))
        )

    layouts = files.withColumn(
        "others", F.array_except("names", F.lit(column_names))
    ).select(
        "path",
        "header",
        "source_file",
        "others",
        F.size("names").alias("width"),
        get_header_indexes(F.lit(column_names)).alias("indexes"),
        get_header_indexes("others").alias("other_indexes"),
    )
    split_lines = (
        lookup_join(lines, layouts, "path", "inner")
        .filter("position != header.position")
        .withColumn("fields", split_fields(F.col("line"), separator))
    )
    is_corrupt = F.size("fields") != F.col("width")
    return split_lines.withColumn("values", get_field_values("indexes")).select(
        *[
            F.get("values", index).alias(to_bronze_column_name(name))
            for index, name in enumerate(column_names)
        ],
        is_corrupt.alias("is_corrupt"),
        F.when(is_corrupt, F.col("line")).alias("corrupt_text"),
        F.map_from_arrays("others", get_field_values("other_indexes")).alias(
            EXTRA_FIELDS
        ),
        F.col("header.line").alias(SOURCE_HEADER),
        "source_file",
    )
