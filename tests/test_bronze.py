"""Tests for bronze file ingestion. The malformed files are synthetic."""

import csv
import gzip
import os
from dataclasses import replace
from datetime import datetime
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orelake.operators.layout import compact
from orelake.operators.quality import QualityError
from orelake.plans import bronze
from orelake.queries.ingestion import WHOLESALE_ORDER_FIELDS, parquet_source_ingest
from orelake.sources.delimited import parse_delimited, split_fields, unquote
from orelake.sources.raw import Source
from tests.building import (
    PowerCut,
    create_arrow_table,
    list_data_files,
    write_landing_files,
    create_df,
    july_datetime,
    power_cut_at,
)
from tests.comparing import sort_rows, collect_sorted_rows


@pytest.fixture
def feed(lake):
    def create_feed(source_format: str, files: dict[str, str], **source_options):
        source = Source(
            lake.path("raw", "feed"), source_format, ["id", "name"], **source_options
        )
        write_landing_files(source.path, files)
        return source, bronze.bronze_table(lake, "feed", source)

    return create_feed


def test_csv_files_use_their_own_headers_when_split_across_partitions(feed, setting):
    setting("spark.sql.files.maxPartitionBytes", 40)
    files = {
        "a.csv": '﻿\r\nNAME;id\r\n" Ann; ""B"" ";007\r\n\r\nNAME;id\r\nshort\r\n;1;long\r\n"open;2',
        "late/b.csv": "id\n3\n",
        "empty.csv": "",
    }
    source, table = feed("csv", files, separator=";")
    assert bronze.ingest(source, table, july_datetime(1)) == 6
    assert collect_sorted_rows(
        table.read().select("id", "name", "is_corrupt")
    ) == sort_rows(
        [
            ("007", ' Ann; "B" ', False),
            ("id", "NAME", False),
            (None, "short", True),
            ("1", None, True),
            (None, "open;2", True),
            ("3", None, False),
        ]
    )


def test_header_detection_survives_cache_eviction(spark, feed, setting):
    setting("spark.sql.files.maxPartitionBytes", 12)
    source, _ = feed("csv", {"a": "\nid,name\n1,Ann\nid,name\n", "b": "name,id\nBob,2"})
    with parse_delimited(source.scan(spark.read), source) as (records_df, _):
        spark.catalog.clearCache()
        assert collect_sorted_rows(records_df.select("id", "name")) == [
            ("1", "Ann"),
            ("2", "Bob"),
            ("id", "name"),
        ]


def test_split_fields_matches_csv_module_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in product('a|" ', repeat=length)
    ]
    fields = F.transform(split_fields(F.col("line"), F.lit("|")), unquote)
    actual = dict(
        create_df(spark, "line string", zip(lines)).select("line", fields).collect()
    )
    assert actual == {line: next(csv.reader([line], delimiter="|")) for line in lines}


def test_incremental_load_appends_only_new_files_with_schema_evolution(feed):
    source, table = feed("csv", {"a.csv": "id,name\n1,Ann\n"}, widens=True)
    bronze.ingest(source, table, july_datetime(1))
    initial_files = list_data_files(table.path)
    write_landing_files(source.path, {"b.csv": "id,Coupon,layer\n2,X,top\n"})
    assert [bronze.ingest(source, table, july_datetime(day)) for day in (2, 3)] == [
        1,
        0,
    ]

    assert initial_files < list_data_files(table.path)
    columns = ["id", "coupon", "raw_layer", "layer", "ingestion_timestamp"]
    assert collect_sorted_rows(
        table.read(all_columns=True).select(*columns)
    ) == sort_rows(
        [
            ("1", None, None, "bronze", july_datetime(1)),
            ("2", "X", "top", "bronze", july_datetime(2)),
        ]
    )


@pytest.mark.parametrize(
    "source_format, text", [("csv", "id\n{}"), ("json", '{{"id": "{}"}}')]
)
def test_new_files_are_detected_from_load_history_regardless_of_mtime(
    feed, source_format, text
):
    source, table = feed(source_format, {"a": text.format("a")})
    bronze.ingest(source, table, july_datetime(1))
    table.replace(table.read().limit(0))

    write_landing_files(
        source.path,
        {"b": text.format("b"), "copied": text.format("copied"), "blank": " "},
    )
    os.utime(f"{source.path}/copied", (0, 0))
    assert [bronze.ingest(source, table, july_datetime(day)) for day in (2, 3)] == [
        2,
        0,
    ]
    assert collect_sorted_rows(table.read().select("id")) == [("b",), ("copied",)]
    loaded_files_df = bronze.read_loaded_files(table).selectExpr(
        "split_part(source_file, '/', -1)", "row_count"
    )
    assert collect_sorted_rows(loaded_files_df) == [
        ("a", 1),
        ("b", 1),
        ("blank", 0),
        ("copied", 1),
    ]


def test_ingested_files_are_not_reopened(feed):
    source, table = feed("jsonl", {"a.gz": ""})
    ingested_file = Path(source.path, "a.gz")
    ingested_file.write_bytes(gzip.compress(b'{"id": "1"}'))
    bronze.ingest(source, table, july_datetime(1))
    write_landing_files(source.path, {"a.gz": "no longer readable", "b": '{"id": "2"}'})
    os.utime(ingested_file, (0, 0))
    assert bronze.ingest(source, table, july_datetime(2)) == 1


def test_missing_load_history_is_derived_from_table_rows(feed):
    source, table = feed("jsonl", {"a": '{"id": "1"}'})
    bronze.ingest(source, table, july_datetime(1))
    table_copy = replace(table, path=f"{table.path}-copy")
    table_copy.replace(table.read())
    assert bronze.ingest(source, table_copy, july_datetime(2)) == 0


def test_undeclared_columns_are_stored_in_extra_fields_without_schema_change(feed):
    header = ",".join(["id", *(f"C{i}" for i in range(2_500))])
    files = {
        "wide": f"{header},c7\n{header},again",
        "sound": "id,name\n1,Ann",
        "bare": "2,Bob\n3,",
    }
    source, table = feed("csv", files)
    assert bronze.ingest(source, table, july_datetime(1)) == 3

    df = table.read(all_columns=True)
    assert df.columns == list(table.columns)
    assert dict(df.select("id", "extra_fields").collect()) == {
        "id": {f"c{i}": f"C{i}" for i in range(2_500)},
        "1": {},
        None: {"2": "3", "bob": None},
    }


def test_compaction_preserves_columns_added_by_schema_evolution(feed):
    source, table = feed("csv", {}, widens=True)
    for name, text in {"a.csv": "id,name\n1,Ann", "b.csv": "id,coupon\n2,X"}.items():
        write_landing_files(source.path, {name: text})
        bronze.ingest(source, table, july_datetime(1))
    rows_before = collect_sorted_rows(table.read(all_columns=True))
    assert compact(table).files_after == 1
    assert collect_sorted_rows(table.read(all_columns=True)) == rows_before


def test_json_file_is_loaded_in_full_or_as_one_corrupt_row(feed):
    truncated_json = '[{"id": "4"}, {"id": '
    files = {
        "array": '[{"id": 1, "name": "", "new": [1, 2]},\n {"ID": "2"}]',
        "lone": '{"id": "3", "name": "\\u00e9"}',
        "cut_off": truncated_json,
        "nothing": "[]",
    }
    source, table = feed("json", files)
    bronze.ingest(source, table, july_datetime(1))
    df = table.read().selectExpr("id", "name", "extra_fields.new", "corrupt_text")
    assert collect_sorted_rows(df) == sort_rows(
        [
            ("1", "", "[1,2]", None),
            (None,) * 4,
            ("3", "é", None, None),
            (None, None, None, truncated_json),
        ]
    )


def test_malformed_json_line_does_not_affect_other_lines(feed):
    lines = '{"id": "1", "device": {"os": "ios"}}\r\n{"id": \r\n\n{"id": "2"} x\n{"id": "3"}'
    source, table = feed("jsonl", {"a": lines}, nested={"os": ("device", "os")})
    bronze.ingest(source, table, july_datetime(1))
    assert collect_sorted_rows(
        table.read().select("id", "os", "corrupt_text")
    ) == sort_rows(
        [
            ("1", "ios", None),
            (None, None, '{"id": '),
            (None, None, '{"id": "2"} x'),
            ("3", None, None),
        ]
    )


@pytest.mark.parametrize(
    "source_format, value", [("jsonl", '{"id":"inj"}'), ("json", '[{"id":"a"}]')]
)
def test_json_with_trailing_text_is_corrupt_regardless_of_brackets(
    feed, source_format, value
):
    suffixes = [
        '],"x":[1',
        f'],"values":[{value}',
        f",{value}",
        f",{value}]}}",
        "]}",
        ",",
    ]
    source, table = feed(
        source_format, {str(i): value + suffix for i, suffix in enumerate(suffixes)}
    )
    bronze.ingest(source, table, july_datetime(1))
    expected = [(None, True, value + suffix) for suffix in suffixes]
    assert collect_sorted_rows(
        table.read().select("id", "is_corrupt", "corrupt_text")
    ) == sort_rows(expected)


def test_json_numbers_are_preserved_verbatim(feed):
    numbers = ["12345678901234567890.123", "1722470400.5", "1e400", "-0.50E+01"]
    name = '{"a":[1.10,2],"b":"3.10, \\"4.10]"}'
    valid_lines = [
        f'{{"id": {n} , "name": {name}, "more": {n}, "app": {{"v":{n}}}}}'
        for n in numbers
    ]
    malformed_lines = ["{1.5: 2.5}", '{"id": 01.5}', '{"id": 1.}', '{"id": 1.5 2.5}']
    source, table = feed(
        "jsonl",
        {"a": "\n".join(valid_lines + malformed_lines)},
        nested={"v": ("app", "v")},
    )
    bronze.ingest(source, table, july_datetime(1))
    df = table.read().selectExpr("id", "name", "extra_fields.more", "v", "corrupt_text")
    assert collect_sorted_rows(df) == sort_rows(
        [(n, name, n, n, None) for n in numbers]
        + [(*[None] * 4, line) for line in malformed_lines]
    )


def test_interrupted_load_recovers_without_duplicates(feed):
    source, table = feed("jsonl", {"a": '{"id": "1"}'})
    with pytest.raises(PowerCut), power_cut_at(2):
        bronze.ingest(source, table, july_datetime(1))
    bronze.ingest(source, table, july_datetime(2))
    assert collect_sorted_rows(table.read().select("id", "ingestion_timestamp")) == [
        ("1", july_datetime(1))
    ]


def test_load_that_drops_rows_fails_row_count_check(feed, monkeypatch):
    source, table = feed("jsonl", {"a": '{"id": "1"}\n' * 100})
    with_lineage = bronze.with_lineage
    monkeypatch.setattr(
        bronze, "with_lineage", lambda *args: with_lineage(*args).limit(98)
    )
    with pytest.raises(
        QualityError, match="Row count check FAILED: 98 rows, but at least 99"
    ):
        bronze.ingest(source, table, july_datetime(1))
    assert not table.exists()


def test_parquet_ingestion_preserves_types_and_values(spark, setting, tmp_path):
    setting("spark.sql.session.timeZone", "America/New_York")
    types = ["bigint", "bigint", "string", "double", "timestamp_ntz", "string"]
    schema = dict(zip(WHOLESALE_ORDER_FIELDS, types))
    rows = [
        (1, 7, " f", float("inf"), datetime(2024, 3, 10, 2, 30), ""),
        (2, *[None] * 5),
    ]
    pq.write_table(create_arrow_table(schema, rows), tmp_path / "orders.parquet")

    loaded_df = parquet_source_ingest(spark, str(tmp_path))
    assert loaded_df.dtypes[:6] == list(schema.items())
    assert collect_sorted_rows(loaded_df) == [
        (*row, "bronze", f"file:{tmp_path}/orders.parquet") for row in rows
    ]


def test_parquet_with_missing_column_fails_schema_check(lake, tmp_path):
    pq.write_table(create_arrow_table("id int", [(1,)]), tmp_path / "typed.parquet")
    source = Source(str(tmp_path / "typed.parquet"), "parquet", ["id", "name"])
    with pytest.raises(QualityError, match="Schema check FAILED: missing name"):
        bronze.ingest(
            source, bronze.bronze_table(lake, "typed", source), july_datetime(1)
        )
