"""Data-quality reports. With `strict`, a failed check raises a QualityError instead."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orelake.entities import ENTITIES, ORDERS, Entity
from orelake.operators.frames import union_by_name
from orelake.operators.profiling import infer_types, profile
from orelake.plans.gold import CUSTOMER_SUMMARY, EVENT_FUNNEL
from orelake.reports import audits, deliveries
from orelake.sources.dataset import (
    read_bronze,
    read_silver_snapshot,
    read_table,
    read_tables,
)

TABLE_KEYS = {
    "bronze_orders": ["order_id"],
    "stored_orders": ["order_id"],
    "bronze_events": ["event_id"],
    "stored_events": ["event_id"],
    "lineitem": ["l_orderkey", "l_linenumber"],
}
DRIFT_COLUMNS = {"orders": "status", "events": "event_type"}


def dq_row_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that at least 99% of the rows in each bronze load pass silver validation."""
    return _for_each_entity(spark, data_dir, audits.valid_rows_per_load)


def dq_null_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count nulls in critical columns before and after cleaning. NaN counts only in float columns."""

    def count_critical_nulls(bronze: DataFrame, entity: Entity) -> DataFrame:
        return audits.null_counts(
            bronze, f"bronze_{entity.name}", entity.critical, entity.cleaners
        )

    value_nulls_df = audits.null_counts(
        read_table(spark, data_dir, "events"), "events", ["value"]
    )
    report_df = _for_each_entity(spark, data_dir, count_critical_nulls).unionByName(
        value_nulls_df
    )
    if strict:
        audits.raise_on_nulls(report_df)
    return report_df


def dq_schema_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check each landed CSV file's header against the expected columns in the source registry."""
    landing_files_df, registry_df = read_tables(
        spark, data_dir, "landing_files", "source_registry"
    )
    report_df = audits.header_conformance(landing_files_df, registry_df)
    if strict:
        audits.raise_on_missing_columns(report_df)
    return report_df


def dq_duplicate_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check that each table's single or composite key is unique, and count duplicate rows."""
    report_df = union_by_name(
        audits.key_uniqueness(read_table(spark, data_dir, name), name, keys)
        for name, keys in TABLE_KEYS.items()
    )
    if strict:
        audits.raise_on_duplicates(report_df)
    return report_df


def serving_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gold keys that would be rejected or collide in the serving database, before export."""
    return union_by_name(
        audits.serving_key_violations(
            read_silver_snapshot(spark, data_dir, table.entity), table.serving
        )
        for table in (CUSTOMER_SUMMARY, EVENT_FUNNEL)
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each bronze source column: row, null, blank and distinct counts, range and length."""

    def profile_entity(bronze: DataFrame, entity: Entity) -> DataFrame:
        table_name = F.lit(f"bronze_{entity.name}").alias("table_name")
        return profile(bronze, list(entity.fields)).select(table_name, "*")

    return _for_each_entity(spark, data_dir, profile_entity)


def bronze_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per order file to show how an inferred schema would drift."""
    bronze = read_table(spark, data_dir, "bronze_orders")
    return infer_types(bronze, list(ORDERS.fields), per="source_file")


def duplicate_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate orders, distinguishing exact duplicates from conflicting versions."""
    return audits.conflicting_duplicates(
        read_table(spark, data_dir, "bronze_orders"), ORDERS
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per source file: rejected, superseded, quarantined or kept."""
    return _for_each_entity(spark, data_dir, audits.reconciliation)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report first-arrival delays in days, for sizing a run's lookback window."""
    return _for_each_entity(spark, data_dir, audits.arrival_delays)


def source_freshness(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2024, 8, 5, 1)
) -> DataFrame:
    """Summarize files per source and flag overdue, never-delivered and unregistered sources."""
    landing_files_df, registry_df = read_tables(
        spark, data_dir, "landing_files", "source_registry"
    )
    return deliveries.source_freshness(landing_files_df, registry_df, moment)


def repeated_file_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier bronze file's content, regardless of file name."""
    return _for_each_entity(spark, data_dir, deliveries.repeated_files)


def double_fired_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate events with different IDs inflate each event type's count."""
    return deliveries.double_fired(read_table(spark, data_dir, "stored_events"))


def quarantine_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid records that were later corrected and those that are still unresolved."""

    def compute_backlog(bronze: DataFrame, entity: Entity) -> DataFrame:
        return deliveries.quarantine_backlog(
            read_silver_snapshot(spark, data_dir, entity), bronze, entity
        )

    return _for_each_entity(spark, data_dir, compute_backlog)


def load_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure status or event type distribution drift per load, which row-level checks miss."""

    def compute_drift(bronze: DataFrame, entity: Entity) -> DataFrame:
        return deliveries.distribution_drift(bronze, entity, DRIFT_COLUMNS[entity.name])

    return _for_each_entity(spark, data_dir, compute_drift)


def _for_each_entity(
    spark: SparkSession,
    data_dir: str,
    build_report: Callable[[DataFrame, Entity], DataFrame],
) -> DataFrame:
    return union_by_name(
        build_report(read_bronze(spark, data_dir, entity), entity)
        for entity in ENTITIES
    )
