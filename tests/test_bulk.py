"""Verify that the large-table code paths return the same rows with less data movement."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orelake.entities import ENTITIES, EVENTS
from orelake.operators.frames import union_by_name
from orelake.operators.layout import compact
from orelake.operators.merge import ACTION_COLUMN, merge, read_with_actions
from orelake.operators.sifting import bloom_filter_join, split_duplicate_candidates
from orelake.plans import cleaning, silver
from orelake.queries import silver as queries
from orelake.queries import silver_sql
from orelake.scratch import materialize
from orelake.sources.dataset import read_bronze, read_silver_snapshot
from orelake.sources.table import Table
from tests.building import (
    bronze_rows,
    list_data_files,
    july_datetime,
    get_query_plan,
    plans_written,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def as_if_large(monkeypatch):
    def force_large_table_path() -> None:
        monkeypatch.setattr("orelake.operators.frames.LARGE_BYTES", 0)
        monkeypatch.setattr("orelake.sources.table._LEAST_FILE_ROWS", 1)

    return force_large_table_path


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_bloom_filter_join_matches_regular_join(spark, as_if_large, how, key_type):
    left_df = spark.range(20_000).selectExpr("nullif(id % 19000, 5) AS key", "id")
    right_df = spark.range(5_000).selectExpr(
        f"{key_type}(nullif(id % 4900 * 5, 0)) key", "id detail"
    )
    as_if_large()
    joined_df = union_by_name(bloom_filter_join(left_df, right_df, "key", how))
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key", how)
    )


def test_duplicate_candidates_exclude_nearly_all_unique_rows(spark, as_if_large):
    df = spark.range(10_000).selectExpr("nullif(id % 9900, 0) AS key", "id")
    as_if_large()
    candidates_df, unique_df = split_duplicate_candidates(df, "key")
    assert collect_sorted_rows(
        union_by_name([candidates_df, unique_df])
    ) == collect_sorted_rows(df)
    assert unique_df.filter("key IS NULL OR key < 100").isEmpty()
    assert unique_df.count() > 9_600


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
@pytest.mark.parametrize("per", [[], ["ingestion_timestamp"]])
def test_bulk_validation_and_deduplication_match_default_path(
    spark, odd_dir, as_if_large, entity, per
):
    bronze_df = read_bronze(spark, odd_dir, entity)
    expected = collect_sorted_rows(
        cleaning.validate_and_deduplicate(bronze_df, entity, *per).selectExpr(
            "to_json(struct(*))"
        )
    )
    as_if_large()
    validated_df = materialize(
        cleaning.validate_and_deduplicate(bronze_df, entity, *per)
    )
    assert (
        collect_sorted_rows(validated_df.selectExpr("to_json(struct(*))")) == expected
    )


def test_bulk_upsert_keeps_latest_valid_record_per_key(spark, lake, as_if_large):
    # The events are synthetic, and one has a deliberately unparseable timestamp.
    def make_event(
        event_id: str, user_id: str, timestamp: str = "2024-07-01T10:00:00Z"
    ) -> tuple:
        return event_id, user_id, "page_view", "/", timestamp, "S1"

    loads = {
        1: [
            make_event("E1", "first"),
            make_event("E2", "first"),
            make_event("E3", "first"),
        ],
        2: [
            make_event(" E1", "second"),
            make_event("E2", "second", "noon"),
            make_event("E4", "second"),
        ],
        3: [make_event("E3", "third")],
    }
    as_if_large()
    for run_time in (july_datetime(2), july_datetime(3)):
        silver.upsert_new_loads(
            lake, EVENTS, bronze_rows(spark, EVENTS, loads), run_time
        )
    user_by_event = dict(
        collect_sorted_rows(lake.silver(EVENTS).read().select("event_id", "user_id"))
    )
    assert user_by_event == {
        "E1": "second",
        "E2": "first",
        "E3": "third",
        "E4": "second",
    }
    assert silver.log_row_count(lake, EVENTS) == 4


def test_bootstrap_with_few_partitions_writes_zstd_without_shuffle(
    spark, lake, odd_dir, as_if_large
):
    snapshot_df = read_silver_snapshot(spark, odd_dir, EVENTS)
    as_if_large()
    with plans_written(lake.silver(EVENTS).path) as plans:
        table = silver.adopt(lake, EVENTS, snapshot_df)
    assert ["Exchange" in plan for plan in plans] == [False]
    assert collect_sorted_rows(table.read().select("event_id")) == collect_sorted_rows(
        snapshot_df.select("event_id")
    )
    for path in list_data_files(table.path):
        assert (
            pq.read_metadata(Path(table.path, path)).row_group(0).column(0).compression
            == "ZSTD"
        )


@pytest.fixture
def numbers(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), {"id": "bigint", "part": "int"}, partition_by="part"
    )
    table.replace(spark.range(1_000).selectExpr("id", "id % 2 AS part"))
    return table


def test_bulk_merge_plan_does_not_copy_unmatched_rows(spark, numbers, as_if_large):
    source_df = materialize(spark.range(990, 3_000).selectExpr("id", "2 AS part"))
    as_if_large()
    merge_plan = merge(numbers, source_df, "id", source_lasts=True)
    assert collect_sorted_rows(merge_plan.groupBy(ACTION_COLUMN).count()) == [
        ("inserted", 2_000),
        ("updated", 10),
    ]
    plan_only_files = set(merge_plan.inputFiles()) - set(source_df.inputFiles())
    assert spark.read.schema("id bigint").parquet(*plan_only_files).count() < 100
    assert collect_sorted_rows(numbers.read().groupBy("part").count()) == [
        (0, 495),
        (1, 495),
        (2, 2_010),
    ]


def test_bulk_merge_plan_stays_valid_when_source_reads_target(numbers, as_if_large):
    as_if_large()
    merge_plan = merge(
        numbers, numbers.read().selectExpr("id + 990 AS id", "part"), "id"
    )
    assert collect_sorted_rows(merge_plan.groupBy(ACTION_COLUMN).count()) == [
        ("inserted", 990),
        ("updated", 10),
    ]


def test_bulk_quarantine_replay_matches_reference_sql(spark, odd_dir, as_if_large):
    as_if_large()
    repaired_df = queries.quarantine_replay(spark, odd_dir)
    assert_matches_sql(repaired_df, silver_sql.REPAIRED_RECORDS, odd_dir)


def test_read_with_actions_avoids_shuffle_unless_files_mix_actions(
    spark, numbers, as_if_large
):
    as_if_large()
    merge_plan = merge(
        numbers, spark.range(990, 3_000).selectExpr("id", "int(id % 3) AS part"), "id"
    )
    expected = [(key, key % 2, "kept") for key in range(990)]
    expected += [(key, key % 3, "updated") for key in range(990, 1_000)]
    expected += [(key, key % 3, "inserted") for key in range(1_000, 3_000)]

    merged_df = read_with_actions(numbers, merge_plan, "id")
    assert "hashpartitioning" not in get_query_plan(merged_df)
    assert not set(merged_df.inputFiles()) & set(merge_plan.inputFiles())
    assert collect_sorted_rows(merged_df) == expected
    compact(numbers)
    assert collect_sorted_rows(read_with_actions(numbers, merge_plan, "id")) == expected


def test_bulk_event_merge_actions_match_reference_sql(spark, odd_dir, as_if_large):
    as_if_large()
    merged_df = queries.silver_events_merge(spark, odd_dir)
    assert_matches_sql(merged_df, silver_sql.UPSERTED_EVENTS, odd_dir)
