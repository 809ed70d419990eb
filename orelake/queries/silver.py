"""Queries that clean bronze data and load or merge it into silver tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orelake.entities import ENTITIES, EVENTS, ORDERS, Entity
from orelake.functions.parsing import parse_epoch_milliseconds, parse_slashed_date
from orelake.functions.times import utc_now
from orelake.lake import Lake, create_scratch_lake
from orelake.operators.frames import union_by_name
from orelake.operators.joins import lookup_join
from orelake.operators.merge import ACTION_COLUMN, INSERTED, UPDATED, read_with_actions
from orelake.plans import cleaning, silver
from orelake.plans.registry import BronzeUnion, ingest_registered, merge_registered
from orelake.queries.ingestion import get_text_sources
from orelake.reports import history
from orelake.reports.audits import quarantine_listing
from orelake.session import map_concurrently, run_concurrently
from orelake.sources.dataset import read_bronze, read_silver_snapshot, read_table
from orelake.sources.landing import delivered_path, unpack

FALLBACK_TIME_PARSERS = {
    ORDERS.name: [parse_slashed_date],
    EVENTS.name: [parse_epoch_milliseconds],
}

# Projections that map orders and events to a common schema.
_RECORD_COLUMNS = {
    ORDERS.name: (
        "'orders' AS entity",
        "order_id AS record_id",
        "customer_id AS owner_id",
        "CAST(order_date AS timestamp_ntz) AS occurred_at",
        "product_name AS item",
        "status AS kind",
        "amount",
        "CAST(NULL AS string) AS session_id",
    ),
    EVENTS.name: (
        "'events' AS entity",
        "event_id AS record_id",
        "user_id AS owner_id",
        "event_timestamp AS occurred_at",
        "page_url AS item",
        "event_type AS kind",
        "session_id",
    ),
}


def silver_orders_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver orders with the latest valid row per order, cleaned, cast and quality-checked."""
    return _rebuild(spark, data_dir, ORDERS)


def silver_events_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite silver events with the latest valid row per event, cleaned, checked and in UTC."""
    return _rebuild(spark, data_dir, EVENTS)


def silver_orders_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bronze orders into silver and return each order with its merge action."""
    return _upsert(spark, data_dir, ORDERS)


def silver_events_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bronze events into silver and return each event with its merge action."""
    return _upsert(spark, data_dir, EVENTS)


def silver_orders_guarded_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bronze orders without letting stale records overwrite newer silver rows."""
    lake = _create_lake_from_snapshot(spark, data_dir, ORDERS)
    plan = silver.idempotent_upsert(lake, ORDERS, read_bronze(spark, data_dir, ORDERS))
    merged = read_with_actions(lake.silver(ORDERS), plan, ORDERS.key)
    return merged.select(*ORDERS.fields, "silver_timestamp", ACTION_COLUMN)


def silver_orders_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = (datetime(2024, 7, 15, 12), datetime(2024, 8, 1)),
) -> DataFrame:
    """Incrementally upsert new loads at each run time; the last run merges all remaining loads."""
    lake = _create_lake_from_snapshot(spark, data_dir, ORDERS)
    bronze = read_bronze(spark, data_dir, ORDERS)
    for run_time in run_times:
        is_last_run = run_time == run_times[-1]
        silver.upsert_new_loads(
            lake, ORDERS, bronze, run_time, all_remaining=is_last_run
        )
    return lake.silver(ORDERS).read().select(*ORDERS.fields, "silver_timestamp")


def orders_partition_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bronze orders and report row count changes for each rewritten date partition."""
    lake = _create_lake_from_snapshot(spark, data_dir, ORDERS)
    plan = silver.upsert(lake, ORDERS, read_bronze(spark, data_dir, ORDERS), utc_now())
    before = read_silver_snapshot(spark, data_dir, ORDERS)
    after = lake.silver(ORDERS).read()
    return history.partition_movements(plan, ORDERS.partition_by, before, after)


def silver_events_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 6, 24),
    last: date = date(2024, 6, 30),
) -> DataFrame:
    """Backfill late events for a date range (insert-only) and report the daily count changes."""
    lake = _create_lake_from_snapshot(spark, data_dir, EVENTS)
    silver.backfill(
        lake, EVENTS, read_bronze(spark, data_dir, EVENTS), first, last, utc_now()
    )
    in_date_range = silver.within_days(EVENTS, first, last)
    before = read_silver_snapshot(spark, data_dir, EVENTS)
    after = lake.silver(EVENTS).read()
    return history.daily_event_growth(
        before.filter(in_date_range), after.filter(in_date_range)
    )


def silver_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four data quality checks before and after quarantine; publish only passing data."""
    lake = create_scratch_lake(spark)

    def run_quality_gate(entity: Entity) -> bool:
        return silver.rebuild_with_quality_gate(
            lake, entity, read_bronze(spark, data_dir, entity), utc_now()
        )

    map_concurrently(spark, run_quality_gate, ENTITIES)
    return silver.check_results(lake).read().drop("checked_at")


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid bronze rows and list each with its rejection reason and source file."""
    lake = create_scratch_lake(spark)

    def quarantine_invalid_rows(entity: Entity) -> DataFrame:
        validated = cleaning.validate_and_deduplicate(
            read_bronze(spark, data_dir, entity), entity
        )
        lake.quarantine(entity).replace(cleaning.get_quarantine_rows(validated, entity))
        return quarantine_listing(lake.quarantine(entity).read(), entity)

    return union_by_name(map_concurrently(spark, quarantine_invalid_rows, ENTITIES))


def registry_driven_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each enabled source into its entity's silver table and report each record's source."""
    lake = create_scratch_lake(spark)
    landing_files = read_table(spark, data_dir, "landing_files")
    sources = get_text_sources(lake, data_dir)

    def ingest_sources() -> None:
        unpack(
            landing_files,
            lake.folders["raw"],
            {source.folder: source.name for source in sources},
        )
        ingest_registered(
            lake, sources, utc_now(), delivered_path, landings=landing_files
        )

    run_concurrently(spark, ingest_sources, partial(adopt_stored, lake, data_dir))
    plans = merge_registered(lake, sources, utc_now())

    def read_merged_records(entity: Entity) -> DataFrame:
        source_folders = (
            BronzeUnion(lake, entity, sources).files().select("source_file", "folder")
        )
        plan = lookup_join(plans[entity.name], source_folders, "source_file")
        merged = read_with_actions(lake.silver(entity), plan, entity.key, "folder")
        return merged.selectExpr(*_RECORD_COLUMNS[entity.name], ACTION_COLUMN, "folder")

    return union_by_name(map(read_merged_records, ENTITIES))


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    time_forms: Mapping[str, Sequence] = FALLBACK_TIME_PARSERS,
) -> DataFrame:
    """Upsert, replay quarantined rows with fallback time parsers, and return recovered records."""
    lake = create_scratch_lake(spark)

    def recover_records(entity: Entity) -> DataFrame:
        bronze = read_bronze(spark, data_dir, entity)
        silver.adopt(lake, entity, read_silver_snapshot(spark, data_dir, entity))
        silver.upsert(lake, entity, bronze, utc_now())
        plan = silver.replay_quarantined(
            lake, entity, bronze, time_forms[entity.name], utc_now()
        )
        changed = read_with_actions(lake.silver(entity), plan, entity.key)
        changed = changed.filter(F.col(ACTION_COLUMN).isin(INSERTED, UPDATED))
        return changed.selectExpr(
            *_RECORD_COLUMNS[entity.name], f"{ACTION_COLUMN} AS replay_action"
        )

    return union_by_name(map_concurrently(spark, recover_records, ENTITIES))


def adopt_stored(lake: Lake, data_dir: str) -> None:
    """Initialize both of the lake's silver tables from the snapshot."""

    def load_snapshot(entity: Entity) -> None:
        silver.adopt(lake, entity, read_silver_snapshot(lake.spark, data_dir, entity))

    map_concurrently(lake.spark, load_snapshot, ENTITIES)


def _create_lake_from_snapshot(
    spark: SparkSession, data_dir: str, entity: Entity
) -> Lake:
    lake = create_scratch_lake(spark)
    silver.adopt(lake, entity, read_silver_snapshot(spark, data_dir, entity))
    return lake


def _rebuild(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    lake = create_scratch_lake(spark)
    silver.rebuild(lake, entity, read_bronze(spark, data_dir, entity), utc_now())
    return lake.silver(entity).read().select(*entity.fields, "layer")


def _upsert(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    lake = _create_lake_from_snapshot(spark, data_dir, entity)
    plan = silver.upsert(lake, entity, read_bronze(spark, data_dir, entity), utc_now())
    silver.log_row_count(lake, entity)
    return read_with_actions(lake.silver(entity), plan, entity.key).select(
        *entity.fields, ACTION_COLUMN
    )
