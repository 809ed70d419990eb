from collections import Counter, defaultdict
from math import ceil
from statistics import mean

import pytest

from orelake.operators.layout import compact, auto_compact
from orelake.queries import layout, upkeep, upkeep_sql
from orelake.scratch import materialize
from orelake.sources.dataset import read_table
from orelake.sources.table import Table
from tests import odd_shop
from tests.building import (
    PowerCut,
    list_data_files,
    july_datetime,
    get_query_plan,
    plans_written,
    power_cut_at,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def fragmented(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), {"id": "bigint", "part": "int"}, partition_by="part"
    )
    df = spark.range(6_000, numPartitions=6).selectExpr(
        "xxhash64(id % 5000) id", "sign(id) part"
    )
    table.replace(df, keep_layout=True)
    return table


def test_compaction_preserves_rows_and_writes_one_file_per_small_partition(
    spark, odd_dir
):
    compacted_df = layout.compact_bronze_events(spark, odd_dir)
    original_df = read_table(spark, odd_dir, "bronze_events")
    assert collect_sorted_rows(
        compacted_df.select(*original_df.columns)
    ) == collect_sorted_rows(original_df)
    file_layout_df = compacted_df.selectExpr(
        "file_no", "ingest_date = date(ingestion_timestamp)"
    )
    assert collect_sorted_rows(file_layout_df.distinct()) == [(1, True)]


def test_compaction_uses_target_file_size_and_skips_compact_partitions(fragmented):
    skipped_files = {
        path for path in list_data_files(fragmented.path) if path.parts[0] == "part=0"
    }
    result = compact(fragmented, target_file_bytes=30_000)
    assert (result.files_before, result.files_after, result.folders_rewritten) == (
        7,
        3,
        1,
    )
    assert skipped_files < list_data_files(fragmented.path)


def test_compaction_skips_well_sized_files_and_respects_excess_file_tolerance(
    spark, fragmented
):
    small_files = list_data_files(fragmented.path)
    fragmented.append(
        spark.range(4_000).selectExpr("xxhash64(id) id", "1 part").coalesce(1)
    )
    well_sized_files = list_data_files(fragmented.path) - small_files
    assert compact(fragmented, 30_000, tolerated_surplus=4).folders_rewritten == 0
    assert compact(fragmented, 30_000, tolerated_surplus=3).files_after == 4
    assert well_sized_files < list_data_files(fragmented.path)


@pytest.mark.parametrize(("most_runs", "shuffles"), [(3, False), (2, True), (1, True)])
def test_compaction_rewrites_large_partitions_directly_and_shuffles_the_rest(
    spark, fragmented, monkeypatch, most_runs, shuffles
):
    monkeypatch.setattr("orelake.operators.layout._LEAST_DIRECT_BYTES", 0)
    monkeypatch.setattr("orelake.operators.layout._MOST_DIRECT_RUNS", most_runs)
    fragmented.append(
        spark.range(3, numPartitions=3).selectExpr("id", "0 part"), keep_layout=True
    )
    rows_before = collect_sorted_rows(fragmented.read())
    with plans_written(fragmented.path) as plans:
        assert compact(fragmented, target_file_bytes=30_000).files_after == 3
    assert ["Exchange" in plan for plan in plans] == [shuffles]
    assert collect_sorted_rows(fragmented.read()) == rows_before


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(fragmented):
    rows_before = collect_sorted_rows(fragmented.read())
    with pytest.raises(PowerCut), power_cut_at(3):
        compact(fragmented)
    assert collect_sorted_rows(fragmented.read()) == rows_before
    assert compact(fragmented).files_after == 2
    assert collect_sorted_rows(fragmented.read()) == rows_before


@pytest.mark.parametrize("listed_directly", [32, 1])
def test_auto_compact_merges_only_small_files_in_partitions_over_file_limit(
    spark, fragmented, monkeypatch, listed_directly
):
    monkeypatch.setattr(
        "orelake.operators.layout._ENTRIES_WORTH_A_JOB", listed_directly
    )
    fragmented.append(
        spark.range(4_000).selectExpr("xxhash64(id) id", "1 part").coalesce(1)
    )
    fragmented.append(
        spark.range(3, numPartitions=3).selectExpr("id", "0 part"), keep_layout=True
    )
    files_before = list_data_files(fragmented.path)
    rows_before = collect_sorted_rows(fragmented.read())
    largest_file = max(
        files_before, key=lambda path: (fragmented.path / path).stat().st_size
    )
    files_within_limit = {path for path in files_before if path.parts[0] == "part=0"}

    auto_compact(fragmented, target_file_bytes=30_000)
    assert list_data_files(fragmented.path) & files_before == {
        largest_file,
        *files_within_limit,
    }
    assert len(list_data_files(fragmented.path)) == len(files_within_limit) + 1 + 2
    assert collect_sorted_rows(fragmented.read()) == rows_before


def test_auto_compaction_preserves_rows_and_limits_small_files_across_appends(
    spark, odd_dir
):
    report_df = upkeep.lake_auto_compaction(spark, odd_dir)
    file_count_cols = ["small_files", "peak_small_files"]
    assert_matches_sql(
        report_df.drop(*file_count_cols), upkeep_sql.ROWS_PER_PARTITION, odd_dir
    )
    assert all(
        1 <= final <= peak <= 4
        for final, peak in report_df.select(*file_count_cols).collect()
    )


def test_append_in_batches_splits_multi_file_input_evenly_without_shuffle(
    spark, tmp_path
):
    df = materialize(spark.range(21, numPartitions=5).selectExpr("id % 4 AS id"))
    batch_sizes = []

    def append_batch(table: Table, batch_df) -> None:
        assert "hashpartitioning" not in get_query_plan(batch_df)
        batch_sizes.append(batch_df.count())
        table.append(batch_df)

    table = Table(spark, str(tmp_path), {"id": "bigint"})
    upkeep._append_in_batches(table, df, 3, append_batch)
    assert batch_sizes == [7, 7, 7]
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)


def test_sized_write_bounds_file_count_and_rows_per_file(spark, odd_dir):
    max_rows = 25
    expected = Counter(
        event[2] or None for event in odd_shop.generate_tables()["stored_events"]
    )
    report = layout.events_sized_write(spark, odd_dir, rows_per_file=max_rows).collect()
    assert {row.event_type: row.row_count for row in report} == expected
    for row in report:
        assert (
            ceil(row.row_count / max_rows)
            <= row.file_count
            <= 2 * ceil(row.row_count / max_rows)
        )
        assert row.largest_file_rows <= max_rows


def test_zorder_enables_file_skipping_on_either_column(spark, tmp_path):
    orders_df = spark.range(6_000).selectExpr(
        "string(id)",
        "if(id % 3 = 0, 'guest', concat('C', pmod(hash(id), 700)))",
        "if(id % 500 = 0, date '1970-01-01', date '2024-01-01' + pmod(hash(id, 1), 180))",
        "if(id % 7 = 0, NULL, '')",
        "decimal(id)",
        "'COMPLETED'",
    )
    orders = collect_sorted_rows(orders_df)
    data_dir = odd_shop.write(
        tmp_path, {"stored_orders": [(*order, july_datetime(1)) for order in orders]}
    )
    clustered_df = layout.zorder_stored_orders(spark, data_dir)
    assert collect_sorted_rows(clustered_df.drop("file_no")) == orders

    rows_by_file = defaultdict(list)
    for row in clustered_df.collect():
        rows_by_file[row.file_no].append(row)
    assert sorted(rows_by_file) == list(range(1, len(rows_by_file) + 1))
    assert len(rows_by_file) >= 16
    assert max(map(len, rows_by_file.values())) <= 3 * len(orders) / len(rows_by_file)
    for col_index in (1, 2):
        values_per_file = [
            [row[col_index] for row in file_rows] for file_rows in rows_by_file.values()
        ]
        file_ranges = [(min(values), max(values)) for values in values_per_file]
        assert (
            mean(
                low <= order[col_index] <= high
                for order in orders
                for low, high in file_ranges
            )
            <= 0.6
        )


def test_date_range_read_scans_only_requested_partitions(spark, odd_dir):
    input_files = layout.orders_date_range_read(spark, odd_dir).inputFiles()
    partitions = {path.split("/")[-2] for path in input_files}
    assert partitions == {"order_date=2024-02-26", "order_date=2024-02-29"}
