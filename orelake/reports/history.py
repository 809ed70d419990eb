"""Record change history derived from bronze lineage columns.

Windows are partitioned by record key or by day, after the data is reduced to one row per load
in each partition, so partition size is bounded by the number of loads.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orelake.entities import COMPLETED, ORDERS, Entity
from orelake.functions.money import money_sum
from orelake.functions.text import join_matching_names
from orelake.functions.times import time_literal
from orelake.operators.frames import union_by_name
from orelake.operators.merge import ACTION_COLUMN, BEFORE_COLUMN, INSERTED, UPDATED
from orelake.plans import cleaning
from orelake.plans.aggregates import completed
from orelake.schemas import MONEY


def change_feed(existing: DataFrame, bronze: DataFrame, entity: Entity) -> DataFrame:
    """Return the changes that merging `bronze` would make: inserts and update pre/post-images."""
    key = entity.key
    attributes = F.struct(*entity.attributes)
    incoming = cleaning.get_silver_candidates(bronze, entity).select(
        key, attributes.alias("after")
    )
    joined = incoming.join(
        existing.select(key, attributes.alias("before")), key, "left"
    )
    change_flags = {
        name: F.expr(f"NOT before.{name} <=> after.{name}")
        for name in entity.attributes
    }
    row_images_sql = """if(before IS NULL,
        map('insert', after),
        map('update_before', before, 'update_after', after))"""
    changes = joined.filter("NOT before <=> after").select(
        key,
        F.explode(F.expr(row_images_sql)).alias("change_type", "values"),
        F.when(F.isnotnull("before"), join_matching_names(change_flags)).alias(
            "changed_columns"
        ),
    )
    return changes.select(key, "change_type", "values.*", "changed_columns")


def as_of(
    existing: DataFrame, bronze: DataFrame, entity: Entity, as_of_time: datetime
) -> DataFrame:
    """Return a snapshot with loads merged up to `as_of_time`, flagging rows that change later."""
    version = F.struct(*entity.recency)
    was_loaded = F.col("ingestion_timestamp") <= time_literal(as_of_time)
    incoming = (
        cleaning.clean(bronze, entity)
        .filter(F.isnull(cleaning.REASON))
        .groupBy(entity.key)
        .agg(
            F.max(F.when(was_loaded, version)).alias("early"),
            F.max(version).alias("latest"),
        )
    )

    def merge_version(version_column: str) -> Column:
        attributes = F.struct(
            *[f"{version_column}.{name}" for name in entity.attributes]
        )
        is_valid = entity.quarantine.holds(
            F.col(f"{version_column}.{entity.time_column}")
        )
        return F.when(is_valid, attributes).otherwise(F.col("stored"))

    return (
        existing.select(entity.key, F.struct(*entity.attributes).alias("stored"))
        .join(incoming, entity.key, "full")
        .select(
            entity.key,
            merge_version("early").alias("past"),
            merge_version("latest").alias("present"),
        )
        .filter("past IS NOT NULL")
        .selectExpr(entity.key, "past.*", "NOT past <=> present AS changed_since")
    )


def scd2_history(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Build an SCD Type 2 history with a validity interval for each version of a record."""
    latest_per_load = cleaning.get_latest_records(
        cleaning.valid_rows(bronze, entity), entity, "ingestion_timestamp"
    )
    window = Window.partitionBy(entity.key).orderBy("ingestion_timestamp")
    attributes = F.struct(*entity.attributes)
    return (
        latest_per_load.withColumn(
            "is_repeat", attributes.eqNullSafe(F.lag(attributes).over(window))
        )
        .filter("NOT is_repeat")
        .select(
            entity.key,
            F.row_number().over(window).alias("version_no"),
            *entity.attributes,
            F.col("ingestion_timestamp").alias("valid_from"),
            F.lead("ingestion_timestamp").over(window).alias("valid_to"),
        )
        .withColumn("is_current", F.isnull("valid_to"))
    )


def sales_restatements(existing: DataFrame, bronze: DataFrame) -> DataFrame:
    """Compute how each load changed daily completed order counts and revenue.

    Each version of an order reverses the previous version's sale and adds its own. This takes
    a single pass, whereas replaying the loads would take one pass per load.
    """
    sale = F.when(F.col("status") == COMPLETED, F.struct("order_date", "amount"))
    latest_per_load = cleaning.get_latest_records(
        cleaning.valid_rows(bronze, ORDERS), ORDERS, "ingestion_timestamp"
    )
    order_window = Window.partitionBy("order_id").orderBy("ingestion_timestamp")
    is_first = F.row_number().over(order_window) == 1
    adjustments = (
        latest_per_load.select("order_id", "ingestion_timestamp", sale.alias("new"))
        .join(
            completed(existing).select("order_id", sale.alias("stored")),
            "order_id",
            "left",
        )
        .withColumn(
            "old",
            F.when(is_first, F.col("stored")).otherwise(
                F.lag("new").over(order_window)
            ),
        )
        .selectExpr("ingestion_timestamp", "stack(2, new, 1, old, -1) AS (sale, sign)")
        .filter("sale IS NOT NULL")
        .select("ingestion_timestamp", "sale.*", "sign")
        .withColumn("amount", F.expr("sign * amount"))
    )
    # Existing sales get a null ingestion timestamp, so they sort before every load.
    baseline = completed(existing).select(
        "order_date", F.lit(1).alias("sign"), "amount"
    )
    running_window = Window.partitionBy("sales_date").orderBy(
        F.asc_nulls_first("ingestion_timestamp")
    )
    return (
        union_by_name([adjustments, baseline])
        .groupBy("ingestion_timestamp", F.col("order_date").alias("sales_date"))
        .agg(
            F.sum("sign").alias("orders_change"),
            money_sum("amount").alias("revenue_change"),
        )
        .withColumn("total_orders", F.sum("orders_change").over(running_window))
        .withColumn(
            "total_revenue", F.sum("revenue_change").over(running_window).cast(MONEY)
        )
        .filter(
            "ingestion_timestamp IS NOT NULL AND (orders_change != 0 OR revenue_change != 0)"
        )
    )


def partition_movements(
    merge_plan: DataFrame, partition_column: str, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Count a merge's inserts, updates and moves per affected partition, with before/after totals."""
    previous_partition = f"{BEFORE_COLUMN}.{partition_column}"
    partition_changed = ~F.col(partition_column).eqNullSafe(F.col(previous_partition))
    inserts, updates = (
        merge_plan.filter(F.col(ACTION_COLUMN) == action)
        for action in (INSERTED, UPDATED)
    )
    rows_by_metric = {
        "rows_before": before.select(partition_column),
        "inserted_rows": inserts.select(partition_column),
        "updated_rows": updates.filter(~partition_changed).select(partition_column),
        "moved_in_rows": updates.filter(partition_changed).select(partition_column),
        "moved_out_rows": updates.filter(partition_changed).select(previous_partition),
        "rows_after": after.select(partition_column),
    }
    return (
        union_by_name(
            df.withColumn("kind", F.lit(metric))
            for metric, df in rows_by_metric.items()
        )
        .groupBy(partition_column)
        .agg(
            *[
                F.count_if(F.col("kind") == metric).alias(metric)
                for metric in rows_by_metric
            ]
        )
        .filter("inserted_rows + updated_rows + moved_in_rows + moved_out_rows > 0")
    )


def daily_event_growth(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count events and distinct users per day, before and after events were added to a table."""

    def count_by_day(events: DataFrame, suffix: str) -> DataFrame:
        return events.groupBy(F.to_date("event_timestamp").alias("event_date")).agg(
            F.count("*").alias(f"rows_{suffix}"),
            F.count_distinct("user_id").alias(f"users_{suffix}"),
        )

    joined = (
        count_by_day(after, "after")
        .join(count_by_day(before, "before"), "event_date", "left")
        .fillna(0)
    )
    return joined.selectExpr(
        "event_date",
        "rows_before",
        "rows_after - rows_before AS rows_added",
        "rows_after",
        "users_before",
        "users_after",
    )
