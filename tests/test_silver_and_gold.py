"""Silver and gold layer tests using synthetic dirty data and hand-calculated expected results."""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from functools import partial

import pyarrow.parquet as pq
import pytest

from orelake.entities import EVENTS, ORDERS
from orelake.functions.parsing import parse_slashed_date
from orelake.operators.quality import QualityError
from orelake.plans import aggregates, cleaning, silver
from orelake.sources.serving import temporary_store
from orelake.sources.table import Table
from tests.building import (
    PowerCut,
    bronze_rows,
    list_data_files,
    july_datetime,
    power_cut_at,
)
from tests.comparing import collect_sorted_rows

FIRST, SECOND = date(2025, 2, 1), date(2025, 2, 2)
DIRTY_ORDERS = {
    1: [
        ("A1", "C1", "2025-02-01", "Lamp", "99.00", "completed"),
        ("A4", "C2", "2025-02-01", "Pen", "3", ""),
    ],
    2: [
        (" A1 ", "C1", "2025-02-01", "Lamp", "10.00", "COMPLETED"),
        ("A2", None, "2025-02-01", "Mug", "5.00", "COMPLETED"),
        ("A3", "C2", "2025-02-01", "Pen", "0", "COMPLETED"),
        ("A4", "C2", "bad", "Pen", "3.00", "COMPLETED"),
        ("   ", "C3", "2025-02-02", "Cup", "4.00", "COMPLETED"),
        ("A7", "C3", "2025-02-02", "Cup", "4.25", " Completed "),
        ("A8", "C3", "2025-02-02", "Cup", "4.30", "returned"),
        ("A9", "C1", "2025-02-02", "Cup", "4.26", "COMPLETED"),
    ],
    3: [("A9", "C1", "2025-02-02", "Cup", "NaN", "CANCELLED")],
}
EXPECTED_REJECTION_REASONS = [
    ("A2", "missing_customer_id"),
    ("A3", "bad_amount"),
    ("A4", "bad_order_date"),
    ("A9", "bad_amount"),
    (None, "missing_order_id"),
]


def order(
    order_id: str, customer_id: str, order_date: date, amount: str = "1"
) -> tuple:
    return order_id, customer_id, str(order_date), "Cup", amount, "COMPLETED"


@pytest.fixture
def dirty(spark):
    return bronze_rows(spark, ORDERS, DIRTY_ORDERS)


@pytest.fixture
def served(lake):
    with temporary_store(lake.spark) as store:
        yield replace(lake, serving=store)


def test_rebuild_deduplicates_valid_rows_and_quarantines_invalid_rows(lake, dirty):
    assert silver.rebuild(lake, ORDERS, dirty, july_datetime(4)) == 4
    silver_df = lake.silver(ORDERS).read()
    assert collect_sorted_rows(
        silver_df.selectExpr("order_id", "string(amount)", "status")
    ) == [
        ("A1", "10.00", "COMPLETED"),
        ("A7", "4.25", "COMPLETED"),
        ("A8", "4.30", "RETURNED"),
        ("A9", "4.26", "COMPLETED"),
    ]
    assert (
        collect_sorted_rows(
            lake.quarantine(ORDERS).read().select("record_id", "reason")
        )
        == EXPECTED_REJECTION_REASONS
    )


def test_gold_aggregates(dirty):
    orders_df = cleaning.get_silver_candidates(dirty, ORDERS)
    assert collect_sorted_rows(aggregates.daily_sales(orders_df)) == [
        (FIRST, 1, Decimal("10.00"), Decimal("10.00"), Decimal("10.00"), 1),
        (SECOND, 2, Decimal("8.51"), Decimal("4.26"), Decimal("4.26"), 2),
    ]
    assert collect_sorted_rows(aggregates.customer_summary(orders_df)) == [
        ("C1", 2, Decimal("14.26"), Decimal("7.13"), SECOND, FIRST),
        ("C3", 2, Decimal("8.55"), Decimal("4.28"), SECOND, SECOND),
    ]


def test_strict_upsert_fails_before_writing(lake, dirty):
    with pytest.raises(QualityError, match="Null check FAILED: order_date has 1"):
        silver.upsert(lake, ORDERS, dirty, july_datetime(4), strict=True)
    assert not lake.silver(ORDERS).exists()
    assert not lake.quarantine(ORDERS).exists()


def test_missing_bronze_column_fails_schema_check(dirty):
    with pytest.raises(QualityError, match="Schema check FAILED: missing status"):
        cleaning.clean(dirty.drop("status"), ORDERS)


def test_quality_gate_blocks_rebuild_with_too_many_rejected_rows(spark, lake):
    loads = {
        1: [order("A", "C", FIRST), order("B", "C", "bad"), order("C", "C", "bad")]
    }
    assert not silver.rebuild_with_quality_gate(
        lake, ORDERS, bronze_rows(spark, ORDERS, loads), july_datetime(2)
    )
    assert not lake.silver(ORDERS).exists()
    assert silver.check_results(lake).read().count() == 8


def test_idempotent_upsert_writes_nothing_on_replay(lake, dirty):
    silver.idempotent_upsert(lake, ORDERS, dirty)
    files_before = list_data_files(lake.silver(ORDERS).path)
    silver.idempotent_upsert(
        lake, ORDERS, dirty.filter("source_file = 'day-1' AND order_id = 'A1'")
    )
    assert list_data_files(lake.silver(ORDERS).path) == files_before


def test_incremental_upsert_applies_each_load_once_despite_interruption(lake, dirty):
    silver.upsert_new_loads(lake, ORDERS, dirty, july_datetime(1))
    with pytest.raises(PowerCut), power_cut_at(1, under="merged_orders_loads"):
        silver.upsert_new_loads(lake, ORDERS, dirty, july_datetime(2))
    for day in (3, 4):
        silver.upsert_new_loads(lake, ORDERS, dirty, july_datetime(day))

    timestamps = dict(
        lake.silver(ORDERS).read().select("order_id", "silver_timestamp").collect()
    )
    assert timestamps == {
        "A4": july_datetime(1),
        **dict.fromkeys(["A1", "A7", "A8", "A9"], july_datetime(3)),
    }
    assert (
        collect_sorted_rows(
            lake.quarantine(ORDERS).read().select("record_id", "reason")
        )
        == EXPECTED_REJECTION_REASONS
    )


def test_late_loads_and_appended_rows_are_merged_without_overwriting_newer_rows(
    spark, lake
):
    loads = {3: [order("A", "of 3", FIRST)], 9: [order("C", "of 9", FIRST)]}

    def upsert_and_collect(day: int, **kwargs) -> list[tuple]:
        bronze_df = bronze_rows(spark, ORDERS, loads)
        silver.upsert_new_loads(lake, ORDERS, bronze_df, july_datetime(day), **kwargs)
        return collect_sorted_rows(
            lake.silver(ORDERS)
            .read()
            .selectExpr("customer_id", "day(silver_timestamp)")
        )

    assert upsert_and_collect(3) == [("of 3", 3)]
    loads[2] = [order("A", "outdated", FIRST), order("B", "of 2", FIRST)]
    assert upsert_and_collect(2) == [("of 2", 2), ("of 3", 3)]
    loads[3].append(order("D", "of 3 too", FIRST))
    assert upsert_and_collect(4, all_remaining=True) == [
        ("of 2", 2),
        ("of 3", 4),
        ("of 3 too", 4),
        ("of 9", 4),
    ]


@pytest.mark.parametrize("job", [silver.rebuild, silver.upsert])
def test_incomplete_silver_write_fails_row_count_check(lake, dirty, monkeypatch, job):
    original_write = Table._write_files

    def lossy_write(table: Table, df, *args) -> None:
        original_write(table, df.limit(2) if table.partition_by else df, *args)

    monkeypatch.setattr(Table, "_write_files", lossy_write)
    with pytest.raises(
        QualityError, match="Row count check FAILED: 2 rows, but at least 3"
    ):
        job(lake, ORDERS, dirty, july_datetime(4))
    assert not lake.silver(ORDERS).exists()


def test_quarantine_preserves_all_duplicates_of_rejected_row(spark):
    rejected_df = bronze_rows(spark, ORDERS, {1: [order("A", "", FIRST)]})
    duplicates_df = rejected_df.selectExpr("*", "explode(sequence(1, 70000))")
    assert (
        cleaning.get_quarantine_rows(
            cleaning.validate_and_deduplicate(duplicates_df, ORDERS), ORDERS
        ).count()
        == 70_000
    )


def test_quarantine_replay_recovers_rows_with_new_parser_and_is_idempotent(spark, lake):
    first_load = [order("held", "C", FIRST), order("newer", "C", "2025/01/01")]
    second_load = [order("held", "C", "2025/02/02"), order("newer", "C", FIRST)]
    second_load += [order("new", "C", " 2025/02/01"), order("new", "", "2025/02/02")]
    bronze_df = bronze_rows(
        spark,
        ORDERS,
        {1: first_load, 2: [*second_load, order("never", "C", "2025/02/30")]},
    )
    silver.upsert(lake, ORDERS, bronze_df, july_datetime(2))
    replay = partial(
        silver.replay_quarantined, lake, ORDERS, bronze_df, [parse_slashed_date]
    )
    tables = orders, quarantine = lake.silver(ORDERS), lake.quarantine(ORDERS)

    replay(july_datetime(3))
    assert collect_sorted_rows(
        orders.read().selectExpr("order_id", "order_date", "day(silver_timestamp)")
    ) == [
        ("held", SECOND, 3),
        ("new", FIRST, 3),
        ("newer", FIRST, 2),
    ]
    expected_reasons = [("never", "bad_order_date"), ("new", "missing_customer_id")]
    assert (
        collect_sorted_rows(quarantine.read().select("record_id", "reason"))
        == expected_reasons
    )
    files_before = [list_data_files(table.path) for table in tables]
    replay(july_datetime(4))
    assert [list_data_files(table.path) for table in tables] == files_before


def test_backfill_inserts_only_missing_events_in_date_range(spark, lake):
    def make_event(event_id: str, user_id: str, day_and_time: str) -> tuple:
        return event_id, user_id, "bounce", "/", f"2025-02-{day_and_time}", None

    initial_loads = {1: [make_event("E1", "old", "03 00:00:00")]}
    late_events = [
        make_event("E1", "new", "01 00:00:00"),
        make_event("E2", "new", "02 23:59:59"),
        make_event("E3", "new", "03 00:00:00"),
    ]
    silver.rebuild(
        lake, EVENTS, bronze_rows(spark, EVENTS, initial_loads), july_datetime(1)
    )
    for _ in range(2):
        silver.backfill(
            lake,
            EVENTS,
            bronze_rows(spark, EVENTS, {2: late_events}),
            FIRST,
            SECOND,
            july_datetime(2),
        )
    events_df = lake.silver(EVENTS).read()
    assert collect_sorted_rows(events_df.select("event_id", "user_id")) == [
        ("E1", "old"),
        ("E2", "new"),
    ]
