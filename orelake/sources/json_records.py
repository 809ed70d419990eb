"""Strict parsers for JSON documents and JSON Lines that keep values as strings.

Fields that a source does not declare go into the EXTRA_FIELDS map. Numbers are preserved exactly
as they appear in the input.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelake.schemas import ddl
from orelake.sources.raw import (
    EXTRA_FIELDS,
    Source,
    to_bronze_column_name,
    strip_carriage_return,
)

_OBJECT_TYPE = "map<string, string>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_BYTE_ORDER_MARK = "\ufeff"
_WHITE_SPACE = " \t\r\n"

# Random token that producers cannot predict, so it will not appear in input files.
_SENTINEL = f"~{uuid4().hex[:16]}~"
_VALUE_END = r"[ \t\r\n]*+[,\]}]"
_MAY_CONTAIN_FLOAT = rf"\d[.eE][\d.eE+-]++{_VALUE_END}"
_UP_TO_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)'
_NUMBER = rf"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?={_VALUE_END})"


def parse_documents(scanned: DataFrame, source: Source) -> DataFrame:
    """Parse files containing a JSON object or an array of objects into one row per object.

    Any other content produces one corrupt row, so a truncated file is never partially loaded.
    """
    text = F.ltrim("value", F.lit(_BYTE_ORDER_MARK + _WHITE_SPACE))
    array_text = F.when(
        text.startswith("{"), F.concat(F.lit("["), text, F.lit("]"))
    ).otherwise(text)
    files = scanned.filter(text != "").select(
        source.source_file(),
        F.col("value").alias("text"),
        text.startswith("{").alias("is_lone"),
        _parse_with_envelope(array_text, is_array=True).alias("parsed"),
    )
    objects = _unwrap_envelope("parsed", is_array=True)
    is_valid = F.forall(objects, F.isnotnull) & (
        ~F.col("is_lone") | (F.size(objects) == 1)
    )
    validated_files = files.select(
        "source_file", "text", F.when(is_valid, objects).alias("objects")
    )
    corrupt_text = F.when(F.isnull("objects"), F.col("text")).alias("corrupt_text")
    # With plain explode, Catalyst would parse every file a second time to filter out empty arrays.
    records = validated_files.select("source_file", corrupt_text, "objects").select(
        "source_file", "corrupt_text", F.explode_outer("objects").alias("record")
    )
    return _flatten_fields(
        records.filter("record IS NOT NULL OR corrupt_text IS NOT NULL"), source
    )


def parse_lines(scanned: DataFrame, source: Source) -> DataFrame:
    """Parse each non-blank line into a row, marked corrupt unless it is exactly one JSON object."""
    lines = scanned.filter(F.ltrim("value", F.lit(_WHITE_SPACE)) != "").select(
        source.source_file(),
        strip_carriage_return(F.col("value")).alias("text"),
        _parse_with_envelope(F.col("value"), is_array=False).alias("parsed"),
    )
    records = lines.withColumn("record", _unwrap_envelope("parsed", is_array=False))
    records = records.withColumn(
        "corrupt_text", F.when(F.isnull("record"), F.col("text"))
    )
    if not source.nested:
        return _flatten_fields(records, source)

    nested_struct = F.from_json(_mark_numbers(F.col("text")), _nested_schema(source))
    nested_struct = F.when(F.isnotnull("record"), nested_struct)
    nested_columns = [
        _unmark_numbers(F.col("inner")[parent][child]).alias(name)
        for name, (parent, child) in source.nested.items()
    ]
    return _flatten_fields(
        records.withColumn("inner", nested_struct), source, *nested_columns
    )


JSON_PARSERS = {"json": parse_documents, "jsonl": parse_lines}


def _parse_with_envelope(text: Column, is_array: bool) -> Column:
    """Parse `text` wrapped in an array with an end marker, since Spark ignores trailing content.

    The array's key and the marker are unpredictable, so input that closes the array early can
    neither forge the marker nor reopen the array.
    """
    end_marker = f'[{{"{_SENTINEL}":""}}]' if is_array else f'{{"{_SENTINEL}":""}}'
    value_type = f"array<{_OBJECT_TYPE}>" if is_array else _OBJECT_TYPE
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), _mark_numbers(text), F.lit(f",{end_marker}]}}")
    )
    return F.from_json(
        envelope,
        f"`{_SENTINEL}` array<{value_type}>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )


def _unwrap_envelope(envelope: str, is_array: bool) -> Column:
    """Return the envelope's value, or null unless the input was exactly one well-formed value."""
    values = F.col(envelope)[_SENTINEL]
    end_marker = F.get(F.get(values, 1), 0) if is_array else F.get(values, 1)
    is_well_formed = (
        F.map_contains_key(end_marker, _SENTINEL)
        & F.col(envelope)["unreadable"].isNull()
    )
    return F.when(is_well_formed, F.get(values, 0))


def _mark_numbers(text: Column) -> Column:
    """Quote numbers as sentinel-wrapped strings so Spark does not round decimals to doubles."""
    marked = F.regexp_replace(
        text, _UP_TO_NUMBER + _NUMBER, f'$1"{_SENTINEL}$2{_SENTINEL}"'
    )
    return F.when(text.rlike(_MAY_CONTAIN_FLOAT), marked).otherwise(text)


def _unmark_numbers(value: Column) -> Column:
    unmarked = F.regexp_replace(value, f'"?{_SENTINEL}"?', "")
    return F.when(value.contains(_SENTINEL), unmarked).otherwise(value)


def _nested_schema(source: Source) -> str:
    fields_by_parent: dict[str, dict[str, str]] = {}
    for parent, child in source.nested.values():
        fields_by_parent.setdefault(parent, {})[child] = "string"
    return ddl(
        {
            parent: f"struct<{ddl(fields)}>"
            for parent, fields in fields_by_parent.items()
        }
    )


def _flatten_fields(
    records: DataFrame, source: Source, *nested_columns: Column
) -> DataFrame:
    extra_fields = F.map_filter("record", lambda name, _: ~name.isin(*source.fields))
    return records.select(
        *[
            _unmark_numbers(F.col("record")[name]).alias(to_bronze_column_name(name))
            for name in source.fields
        ],
        *nested_columns,
        F.isnull("record").alias("is_corrupt"),
        "corrupt_text",
        F.transform_values(extra_fields, lambda _, value: _unmark_numbers(value)).alias(
            EXTRA_FIELDS
        ),
        "source_file",
    )
