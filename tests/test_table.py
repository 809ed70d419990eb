from collections import Counter
from datetime import timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from orelake.operators.merge import (
    ACTION_COLUMN,
    delete_matching,
    merge,
    read_with_actions,
)
from orelake.operators.quality import QualityError
from orelake.sources import table as table_module
from orelake.sources.table import Table
from tests.building import PowerCut, list_data_files, create_df, power_cut_at
from tests.comparing import sort_rows, collect_sorted_rows

COLUMNS = {"id": "int", "kind": "string", "note": "string"}


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), COLUMNS, partition_by="kind")


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, COLUMNS, values)


def test_nonexistent_table_reads_as_empty(table):
    assert not table.exists()
    assert table.read().dtypes == list(COLUMNS.items())
    assert collect_sorted_rows(table.read()) == []


def test_special_partition_values_round_trip_through_merge(table, rows):
    kinds = ["a/b=c", "100%", "%2F", "a b+c", "007", "..", "[x]*", "é" * 200]
    kinds += ["__HIVE_DEFAULT_PARTITION__", None]
    table.replace(rows(*[(row_id, kind, "old") for row_id, kind in enumerate(kinds)]))
    updates = [(row_id, kind, "new") for row_id, kind in enumerate(kinds)]
    merge(table, rows(*updates), "id")
    assert collect_sorted_rows(table.read()) == sort_rows(updates)


def test_skewed_partition_is_written_by_multiple_tasks(spark, table):
    ids_df = spark.range(300_000, numPartitions=4)
    kind_expr = "if(id < 10, 'rare', 'common') AS kind"
    note_expr = "sha2(string(id), 256) AS note"
    table.replace(ids_df.selectExpr("id", kind_expr, note_expr))
    file_counts = Counter(path.parent.name for path in list_data_files(table.path))
    assert file_counts["kind=common"] > 1 == file_counts["kind=rare"]


def test_write_does_not_modify_shared_session_config(spark, table, rows):
    initial_config = spark.conf.getAll
    original_parquet = DataFrameWriter.parquet
    captured_configs = []

    def parquet_spy(*args, **kwargs):
        captured_configs.append(spark.conf.getAll)
        original_parquet(*args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", parquet_spy):
        table.replace(rows((1, "a", None)))
    assert captured_configs == [initial_config]


def test_fully_selected_partition_collapses_to_single_entry(spark, table):
    df = spark.range(24, numPartitions=12).selectExpr(
        "id", "id % 2 AS kind", "'' AS note"
    )
    table.replace(df, keep_layout=True)
    selected_files_df = (
        table.read(with_file=True)
        .filter("kind = '0' OR id = 1")
        .select("_file.file_path")
    )
    (batch,) = table.portions_with(selected_files_df)
    folder, file = sorted(batch.entries)
    assert folder == "kind=0" and file.startswith("kind=1/")


def test_batched_merge_keeps_each_key_exactly_once_after_crash(
    table, rows, monkeypatch
):
    monkeypatch.setattr(table_module, "ENTRIES_PER_WRITE", 2)
    table.replace(
        rows(*[(row_id, kind, "old") for row_id, kind in enumerate("abcdee")])
    )
    updates = [
        (row_id, kind, "new") for row_id, kind in zip([0, 1, 2, 3, 4, 9], "edcbac")
    ]
    with pytest.raises(PowerCut), power_cut_at(2, under="_staging"):
        merge(table, rows(*updates), "id")
    assert collect_sorted_rows(table.read().select("id")) == list(zip(range(6)))
    merge(table, rows(*updates), "id")
    assert collect_sorted_rows(table.read()) == sort_rows([*updates, (5, "e", "old")])


def test_delete_rewrites_only_files_with_matching_rows(spark, table, rows):
    table.replace(rows((1, "a", "x"), (2, "a", None), (3, "b", "y"), (4, "c", "x")))
    unchanged_files = {
        path for path in list_data_files(table.path) if path.parent.name == "kind=b"
    }
    delete_matching(
        table, F.upper("note"), create_df(spark, "doomed string", [("X",), (None,)])
    )
    assert collect_sorted_rows(table.read()) == sort_rows(
        [(2, "a", None), (3, "b", "y")]
    )
    assert unchanged_files < list_data_files(table.path)


def test_failed_audit_leaves_table_unchanged(table, rows):
    def fail_audit(staged_df):
        raise QualityError(f"{staged_df.count()} rows refused")

    table.replace(rows((1, "a", "old")))
    with pytest.raises(QualityError, match="2 rows refused"):
        table.replace(rows((2, "a", "new"), (3, "b", "new")), audit=fail_audit)
    assert collect_sorted_rows(table.read()) == [(1, "a", "old")]
    assert table.expired() == []
    assert [Path(folder).parent.name for folder in table.expired(timedelta(0))] == [
        "_staging"
    ]


def test_append_with_write_id_is_idempotent(table, rows):
    for _ in range(2):
        table.append(rows((1, "a", None)), write_id="batch-1")
    assert table.read().count() == 1


def test_replace_partitions_overwrites_only_specified_partitions(table, rows):
    table.replace(rows((1, "a", None), (2, "b", None), (3, "c", None)))
    table.replace_partitions(rows((4, "a", None)), {"a", "b"})
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace_partitions(rows((5, "c", None)), {"a"})
    assert collect_sorted_rows(table.read()) == [(3, "c", None), (4, "a", None)]


def test_replace_where_keeps_rows_when_predicate_is_null(table, rows):
    table.replace(rows((1, "a", "x"), (2, "a", None), (3, "b", "y")))
    table.replace_where(rows((4, "c", "x")), F.col("note") == "x")
    assert collect_sorted_rows(table.read()) == sort_rows(
        [(2, "a", None), (3, "b", "y"), (4, "c", "x")]
    )


def test_replaced_files_are_retained_and_listed_once_expired(table, rows):
    table.replace(rows((1, "a", None)))
    (replaced_file,) = list_data_files(table.path)
    table.replace(rows((2, "a", None)))
    assert table.expired() == []
    (folder,) = table.expired(timedelta(0))
    assert Path(folder, replaced_file).exists()


def test_merge_rewrites_only_files_with_changed_rows(table, rows):
    table.append(rows((1, "a", "old"), (2, "b", "old")))
    unchanged_files = list_data_files(table.path)
    table.append(rows((3, "a", "old"), (4, "a", "old"), (5, "c", "old")))
    plan = merge(table, rows((3, "a", None), (5, "b", "moved"), (6, "b", "new")), "id")

    assert unchanged_files < list_data_files(table.path)
    assert not Path(table.path, "kind=c").exists()
    assert collect_sorted_rows(
        read_with_actions(table, plan, "id").select(*COLUMNS, ACTION_COLUMN)
    ) == sort_rows(
        [
            (1, "a", "old", "kept"),
            (2, "b", "old", "kept"),
            (3, "a", None, "updated"),
            (4, "a", "old", "kept"),
            (5, "b", "moved", "updated"),
            (6, "b", "new", "inserted"),
        ]
    )


@pytest.mark.parametrize(
    "source, message",
    [
        ([(1, "a", "x"), (1, "b", "y")], "Duplicate check FAILED"),
        ([(None, "a", "x")], "Null check FAILED: id"),
        ([(1, "a", None)], "Null check FAILED: note"),
    ],
)
def test_merge_rejects_invalid_source_before_writing(table, rows, source, message):
    with pytest.raises(QualityError, match=message):
        merge(table, rows(*source), "id", required=["note"])
    assert not table.exists()


def test_write_is_atomic_when_interrupted_at_any_rename(spark, tmp_path, rows):
    unchanged_rows = [(1, "a", "k")]
    old_rows = [(2, "a", "r"), (3, "b", "r")]
    new_rows = [(4, "a", "n"), (5, "c", "n")]
    for rename_number in count(1):
        table = Table(
            spark, str(tmp_path / f"cut-{rename_number}"), COLUMNS, partition_by="kind"
        )
        table.append(rows(*unchanged_rows), keep_layout=True)
        table.append(rows(*old_rows), keep_layout=True)
        try:
            with power_cut_at(rename_number):
                table.replace_where(
                    rows(*new_rows), F.col("note") == "r", keep_layout=True
                )
            break
        except PowerCut:
            expected = unchanged_rows + (old_rows if rename_number == 1 else new_rows)
            assert collect_sorted_rows(table.read()) == expected
            table.recover()
            assert (
                collect_sorted_rows(spark.read.parquet(table.path).select(*COLUMNS))
                == expected
            )
    assert rename_number == 7


@pytest.mark.parametrize("folders", [1, 50])
def test_large_append_uses_concurrent_writers_with_one_file_per_partition(
    spark, table, monkeypatch, folders
):
    monkeypatch.setattr("orelake.operators.frames.LARGE_BYTES", 0)
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_parquet = DataFrameWriter.parquet
    writer_limits = []

    def parquet_spy(writer: DataFrameWriter, path: str, **kwargs) -> None:
        assert spark.conf.get(config_key, None) is None
        writer_limits.append(int(writer._df.sparkSession.conf.get(config_key)))
        original_parquet(writer, path, **kwargs)

    interleaved_df = spark.range(500, numPartitions=1)
    interleaved_df = interleaved_df.selectExpr(
        "int(id) id", f"string(id % {folders}) kind", "'' note"
    )
    with patch.object(DataFrameWriter, "parquet", parquet_spy):
        table.append(interleaved_df, keep_layout=True)
    assert min(writer_limits) > 1
    assert len(list_data_files(table.path)) == folders
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(interleaved_df)
