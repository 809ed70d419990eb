"""Streaming tests for late, out-of-order and duplicate data, and recovery from mid-batch failures."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from orelake.plans.bronze import bronze_table
from orelake.queries import streams, streams_sql
from orelake.sources.raw import Source
from orelake.streaming.events import (
    CheckoutMatches,
    HourlyFunnel,
    UniqueEvents,
    UserVisits,
)
from orelake.streaming.ingest import ingest_new_files
from orelake.streaming.orders import LiveDailySales, LiveOrders
from orelake.streaming.runner import read_bronze_stream
from tests.building import bronze_rows, write_landing_files, july_datetime, power_cut_at
from tests.comparing import assert_matches_sql, sort_rows, collect_sorted_rows


def make_event(
    event_id: str, event_time, event_type: str = "page_view", user_id: str = "U1"
) -> tuple:
    return event_id, user_id, event_type, "/", str(event_time), "S1"


def order(day: int, status: str = "COMPLETED", amount: str = "5") -> tuple:
    return "A1", "C1", f"2024-07-{day:02}", "Cup", amount, status


def feed(job, loads: dict[int, list[tuple]], cut_under: str | None = None) -> None:
    """Process the loads as one micro-batch.

    If `cut_under` is set, simulate a crash on the first write under that path, then retry.
    """
    spark = job.lake.spark
    source_path = job.lake.path("bronze", "watched")
    bronze_rows(spark, job.entity, loads).write.mode("append").parquet(source_path)
    stream_df = read_bronze_stream(spark, source_path, job.entity)
    if cut_under:
        with pytest.raises(StreamingQueryException, match="PowerCut"), power_cut_at(
            1, cut_under
        ):
            job.catch_up(stream_df)
    job.catch_up(stream_df)


def test_landing_files_are_ingested_exactly_once_across_restarts(lake):
    source = Source(lake.path("raw", "feed"), "json", ["id"])
    table = bronze_table(lake, "feed", source)
    checkpoint = lake.path("control", "feed")
    write_landing_files(source.path, {"a": '[{"id": 1}, {"id": 2}]'})
    with pytest.raises(StreamingQueryException, match="PowerCut"), power_cut_at(3):
        ingest_new_files(source, table, checkpoint)
    write_landing_files(source.path, {"b": '{"id": 1}'})
    for _ in range(2):
        ingest_new_files(source, table, checkpoint)
    assert collect_sorted_rows(table.read().select("id")) == [("1",), ("1",), ("2",)]


def test_deduplication_keeps_first_ingested_event_regardless_of_event_time(lake):
    job = UniqueEvents(lake)
    future_time = july_datetime(1).replace(year=2042)
    feed(
        job,
        {
            1: [make_event("E1", july_datetime(1)), make_event("E2", future_time)],
            2: [make_event("E1", july_datetime(2))],
        },
    )
    feed(
        job,
        {
            29: [
                make_event("E1", july_datetime(3)),
                *[make_event("E3", july_datetime(1))] * 2,
            ]
        },
        cut_under=job.name,
    )
    assert collect_sorted_rows(
        job.events.read().select("event_id", "event_timestamp", "first_ingested_at")
    ) == [
        ("E1", july_datetime(1), july_datetime(1)),
        ("E2", future_time, july_datetime(1)),
        ("E3", july_datetime(1), july_datetime(29)),
    ]


def test_replayed_batch_is_counted_once(lake):
    job = HourlyFunnel(lake)
    feed(job, {2: [make_event("E1", july_datetime(1))]})
    loads = {
        4: [make_event("E2", july_datetime(1))],
        5: [make_event("E3", july_datetime(1), user_id="late")],
    }
    feed(job, loads, cut_under=job.counts.path)
    assert collect_sorted_rows(job.counts.read()) == [
        (july_datetime(1), "page_view", 2, 1, 1, july_datetime(1).date())
    ]
    assert collect_sorted_rows(job.late_events.read().select("event_id")) == [("E3",)]


def test_late_event_merges_multi_day_visit_with_next_visit(lake):
    job = UserVisits(lake)
    event_times = [
        july_datetime(1, 0) + timedelta(minutes=30 * step) for step in range(3 * 48)
    ]
    feed(
        job,
        {
            4: [
                make_event(str(ts), ts)
                for ts in [
                    *event_times,
                    july_datetime(4, 0, 30),
                    july_datetime(4, 1, 1),
                ]
            ]
        },
    )
    assert job.visits.read().count() == 3
    feed(job, {9: [make_event("bridge", july_datetime(4, 0), "purchase")]})
    assert collect_sorted_rows(job.visits.read().drop("user_id", "day")) == [
        (july_datetime(1, 0), july_datetime(4, 0, 30), len(event_times) + 2, 1),
        (july_datetime(4, 1, 1), july_datetime(4, 1, 1), 1, 0),
    ]


def test_checkout_matches_purchase_across_batch_and_date_boundaries(lake):
    job = CheckoutMatches(lake)
    first_batch = [
        make_event("P2", july_datetime(2, 0, 20), "purchase"),
        make_event("C1", july_datetime(1, 23, 40), "checkout"),
    ]
    feed(job, {2: first_batch})
    second_batch = [
        make_event("P1", july_datetime(2, 0, 10), "purchase"),
        make_event("C2", july_datetime(2, 0, 11), "checkout"),
        make_event("C3", july_datetime(1, 23, 39), "checkout"),
    ]
    feed(job, {3: second_batch}, cut_under=job.matches.path)
    matches_df = job.matches.read().select("checkout_event_id", "purchase_event_id")
    assert collect_sorted_rows(matches_df) == sort_rows(
        [("C1", "P1"), ("C2", "P2"), ("C3", None)]
    )


def test_stale_or_invalid_version_does_not_overwrite_order(lake):
    job = LiveOrders(lake)
    feed(job, {5: [order(1, "RETURNED")]})
    feed(job, {4: [order(2)], 6: [order(3, amount="0")]}, cut_under=job.quarantine.path)
    orders_df = job.orders.read().select("status", "ingestion_timestamp")
    assert collect_sorted_rows(orders_df) == [("RETURNED", july_datetime(5))]
    assert collect_sorted_rows(job.quarantine.read().select("reason")) == [
        ("bad_amount",)
    ]


def test_order_date_change_updates_daily_sales_after_crash_between_table_writes(lake):
    job, amount = LiveDailySales(lake), Decimal(5)
    feed(job, {2: [order(1)]})
    feed(job, {3: [order(2)]}, cut_under=job.sales.path)
    assert collect_sorted_rows(job.sales.read()) == [
        (date(2024, 7, 2), 1, amount, amount, amount, 1)
    ]


@pytest.mark.parametrize("waves", [1, 5])
def test_user_visits_are_independent_of_batch_count(spark, odd_dir, waves):
    visits_df = streams.stream_user_visits(spark, odd_dir, waves)
    assert_matches_sql(visits_df, streams_sql.USER_VISITS, odd_dir)
