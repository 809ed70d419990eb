"""Check that physical plans avoid unnecessary scans, shuffles and parsing."""

import re

import pytest

from orelake.entities import ENTITIES, EVENTS, ORDERS
from orelake.plans import aggregates, cleaning, silver
from orelake.reports import audits
from orelake.sources.dataset import read_bronze, read_silver_snapshot
from orelake.streaming.events import UserVisits
from tests.building import get_query_plan


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


def test_daily_sales_pushes_down_status_filter_and_prunes_columns(spark, odd_dir):
    plan = get_query_plan(
        aggregates.daily_sales(read_silver_snapshot(spark, odd_dir, ORDERS))
    )
    assert "EqualTo(status,COMPLETED)" in plan
    assert get_scanned_columns(plan) == {
        "customer_id",
        "order_date",
        "amount",
        "status",
    }


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_each_typed_field_is_parsed_once(spark, odd_dir, entity):
    plan = get_query_plan(
        cleaning.valid_rows(read_bronze(spark, odd_dir, entity), entity)
    )
    assert plan.count("RLIKE") == sum(
        data_type != "string" for data_type in entity.fields.values()
    )


def test_validate_and_deduplicate_scans_and_shuffles_once_with_partial_aggregation(
    spark, odd_dir
):
    plan = get_query_plan(
        cleaning.validate_and_deduplicate(read_bronze(spark, odd_dir, EVENTS), EVENTS)
    )
    assert plan.count("hashpartitioning") == 1
    assert plan.count("ReadSchema") == 1
    assert "partial_max" in plan


def test_stream_cleans_and_shuffles_each_batch_once(spark, lake, odd_dir):
    plan = get_query_plan(
        UserVisits(lake).first_deliveries(read_bronze(spark, odd_dir, EVENTS))
    )
    assert plan.count("RLIKE") == plan.count("hashpartitioning") == 1
    assert "page_url" not in get_scanned_columns(plan)


def test_reconciliation_prunes_unused_columns(spark, odd_dir):
    plan = get_query_plan(
        audits.reconciliation(read_bronze(spark, odd_dir, EVENTS), EVENTS)
    )
    assert get_scanned_columns(plan) == {
        *EVENTS.critical,
        "ingestion_timestamp",
        "source_file",
    }


def test_event_type_filter_prunes_partitions(spark, lake, odd_dir):
    table = silver.adopt(lake, EVENTS, read_silver_snapshot(spark, odd_dir, EVENTS))
    plan = get_query_plan(table.read().filter("event_type = 'purchase'"))
    assert re.search(r"PartitionFilters: .*event_type#\d+ = purchase", plan)
