"""Raw file source definitions and readers."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from orelake.schemas import BRONZE_AUDIT, PARSE_OUTCOME

SOURCE_HEADER = "source_header"
EXTRA_FIELDS = "extra_fields"

TEXT_FORMATS = ("csv", "json", "jsonl")
FORMATS = (*TEXT_FORMATS, "parquet")

# For each source format: the Spark reader format and options, and the parse metadata columns
# stored in bronze. All formats are splittable except whole-document JSON.
_READER_CONFIGS = {
    "csv": ("text", {"lineSep": "\n"}),
    "json": ("text", {"wholetext": "true"}),
    "jsonl": ("text", {"lineSep": "\n"}),
    "parquet": ("parquet", {"mergeSchema": "true"}),
}
_PARSE_COLUMNS = {
    "csv": {
        **PARSE_OUTCOME,
        EXTRA_FIELDS: "map<string,string>",
        SOURCE_HEADER: "string",
    },
    "json": {**PARSE_OUTCOME, EXTRA_FIELDS: "map<string,string>"},
    "jsonl": {**PARSE_OUTCOME, EXTRA_FIELDS: "map<string,string>"},
    "parquet": {},
}
_RESERVED_COLUMNS_PATTERN = "|".join(
    [*BRONZE_AUDIT, *PARSE_OUTCOME, SOURCE_HEADER, EXTRA_FIELDS]
)
_NEEDS_PREFIX_PATTERN = re.compile(
    rf"(raw_)*({_RESERVED_COLUMNS_PATTERN}|_.*|)", re.IGNORECASE | re.DOTALL
)


def full_path(file_path: Column) -> Column:
    """Return the full file path unchanged. This is the default for `Source.name_file`."""
    return file_path


@dataclass(frozen=True)
class Source:
    """A directory of raw input files, including any subdirectories.

    fields: the fields expected in every record. Text formats store them as strings.
    nested: for JSON Lines, maps additional columns to the (object, field) to extract.
    name_file: maps a file path to the `source_file` value stored in bronze.
    widens: for CSV, enables schema evolution, permanently adding a column for every header name.
        Otherwise undeclared fields go to the EXTRA_FIELDS map, so a headerless file cannot
        pollute the schema.
    """

    path: str
    format: str
    fields: Sequence[str]
    separator: str = ","
    nested: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    name_file: Callable[[Column], Column] = full_path
    widens: bool = False

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(
                f"Unknown source format {self.format!r}; use one of {FORMATS}"
            )

    @property
    def parse_columns(self) -> dict[str, str]:
        """The parse metadata columns stored in bronze for this format."""
        return _PARSE_COLUMNS[self.format]

    def scan(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Read the files as lines, whole documents or typed rows, in batch or streaming mode."""
        spark_format, options = _READER_CONFIGS[self.format]
        # Only Parquet sources need partition discovery, which recursive lookup disables.
        recursive = self.format != "parquet"
        return reader.load(
            self.path, spark_format, recursiveFileLookup=recursive, **options
        )

    def source_file(self) -> Column:
        """Return the `source_file` lineage column for rows read by `scan`."""
        return self.name_file(F.col("_metadata.file_path")).alias("source_file")


def to_bronze_column_name(field_name: str) -> str:
    """Return a source field's bronze column name, prefixing `raw_` to avoid reserved names."""
    return (
        f"raw_{field_name}"
        if _NEEDS_PREFIX_PATTERN.fullmatch(field_name)
        else field_name
    )


def to_source_field_name(column: str) -> str:
    """Return a bronze column's source field name. Inverse of `to_bronze_column_name`."""
    return (
        column.removeprefix("raw_")
        if _NEEDS_PREFIX_PATTERN.fullmatch(column)
        else column
    )


def get_source_field(columns: Collection[str], name: str) -> Column:
    """Return a field as a string from its bronze column, falling back to EXTRA_FIELDS or null."""
    fallback = F.col(EXTRA_FIELDS)[name] if EXTRA_FIELDS in columns else F.lit(None)
    return (F.col(name) if name in columns else fallback).cast("string")


def strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
