"""Source monitoring reports: freshness, duplicates, quarantine backlog and distribution drift."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orelake.entities import EVENTS, Entity
from orelake.functions.money import safe_divide
from orelake.functions.times import add_minutes, time_literal
from orelake.operators.joins import lookup_join, prefilter_for_join
from orelake.plans import cleaning
from orelake.schemas import LINEAGE
from orelake.scratch import materialize


def source_freshness(
    archive: DataFrame,
    registry: DataFrame,
    as_of_time: datetime,
    overdue_after_hours: int = 24,
) -> DataFrame:
    """Return file statistics and the freshness state of each source folder at `as_of_time`.

    The `state` is 'unregistered', 'disabled', 'never_delivered', 'overdue' or 'fresh'.
    """
    file_size = F.octet_length("body").cast("bigint")
    folder_stats = (
        archive.filter(F.col("landed_at") <= time_literal(as_of_time))
        .groupBy("folder")
        .agg(
            F.count("*").alias("file_count"),
            F.count_if(file_size == 0).alias("empty_files"),
            F.sum(file_size).alias("total_bytes"),
            F.max(file_size).alias("largest_file_bytes"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    due_at = add_minutes("last_landed_at", 60 * overdue_after_hours)
    state = (
        F.when(F.isnull("is_enabled"), "unregistered")
        .when(~F.col("is_enabled"), "disabled")
        .when(F.isnull("last_landed_at"), "never_delivered")
        .when(due_at < time_literal(as_of_time), "overdue")
        .otherwise("fresh")
    )
    return (
        folder_stats.join(registry.select("folder", "is_enabled"), "folder", "full")
        .select(*folder_stats.columns, state.alias("state"))
        .fillna(0)
    )


def repeated_files(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Find duplicate deliveries, ignoring row order, and match each to its original.

    A delivery is one file in one load. Its fingerprint is the sum of its rows' 120-bit hashes,
    which avoids collecting a file into a single task or comparing files pairwise.
    """
    # xxhash64 skips nulls, so also hash null flags to capture their positions.
    hash_inputs = [*entity.fields, *map(F.isnull, entity.fields)]
    hash_parts = [
        F.shiftright(F.xxhash64(F.lit(seed), *hash_inputs), 34) for seed in range(4)
    ]
    fingerprint = F.struct(*map(F.sum, hash_parts))
    content_keys = ["row_count", "fingerprint"]
    deliveries = materialize(
        bronze.groupBy(*LINEAGE).agg(
            F.count("*").alias("row_count"), fingerprint.alias("fingerprint")
        )
    )
    originals = deliveries.groupBy(*content_keys).agg(
        F.min(F.struct(*LINEAGE)).alias("original")
    )
    return (
        lookup_join(deliveries, originals, content_keys)
        .filter(F.struct(*LINEAGE) != F.col("original"))
        .select(
            F.lit(entity.name).alias("entity"),
            "source_file",
            "ingestion_timestamp",
            "row_count",
            F.col("original.source_file").alias("original_file"),
            F.col("original.ingestion_timestamp").alias("original_ingested_at"),
        )
    )


def double_fired(events: DataFrame) -> DataFrame:
    """Count duplicate events that differ only in their ID, per event type.

    Deduplication by ID does not remove them, so they inflate the funnel by `surplus_share`.
    """
    return (
        events.groupBy(*EVENTS.attributes)
        .count()
        .groupBy("event_type")
        .agg(
            F.sum("count").alias("event_count"),
            F.sum(F.col("count") - 1).alias("surplus_events"),
            F.max("count").alias("most_copies"),
        )
        .withColumn("surplus_share", safe_divide("surplus_events", "event_count"))
    )


def quarantine_backlog(
    existing: DataFrame, bronze: DataFrame, entity: Entity
) -> DataFrame:
    """Summarize the status of records that ever failed validation, by latest failure reason.

    A record counts as `healed_records` if a valid version arrived in the same or a later load.
    Otherwise it counts as `outdated_records` if an older valid or stored version exists, and as
    `missing_records` if none does. Rows with a null key cannot be tracked and are excluded.
    """
    reason = cleaning.invalid_reason(entity)
    loaded_at = F.col("ingestion_timestamp")
    failure = F.when(
        F.isnotnull(reason), F.struct(loaded_at.alias("at"), reason.alias("reason"))
    )
    valid_at = F.when(F.isnull(reason), loaded_at)
    failed_records = materialize(
        cleaning.clean(bronze, entity)
        .filter(F.isnotnull(entity.key))
        .groupBy(entity.key)
        .agg(F.max(failure).alias("unfit"), F.max(valid_at).alias("valid_at"))
        .filter("unfit IS NOT NULL")
    )
    existing_keys = prefilter_for_join(
        existing.selectExpr(entity.key, "true AS is_stored"), failed_records, entity.key
    )
    resolved_count = F.count_if(F.expr("valid_at >= unfit.at"))
    missing_count = F.count_if(F.expr("valid_at IS NULL AND is_stored IS NULL"))
    return (
        failed_records.join(existing_keys, entity.key, "left")
        .groupBy(F.lit(entity.name).alias("entity"), "unfit.reason")
        .agg(
            F.count("*").alias("record_count"),
            resolved_count.alias("healed_records"),
            (F.count("*") - resolved_count - missing_count).alias("outdated_records"),
            missing_count.alias("missing_records"),
        )
    )


def distribution_drift(bronze: DataFrame, entity: Entity, column: str) -> DataFrame:
    """Compare each load's distribution of the cleaned `column` with the baseline over all loads.

    `drift` is the total variation distance: the share of the load's rows that would have to change
    value to match the baseline. `risen_value` is the value furthest above its baseline share.
    """
    value = F.struct(entity.cleaned(column).alias("text")).alias("value")
    counts = materialize(bronze.groupBy("ingestion_timestamp", value).count())
    (total_rows,) = counts.agg(F.sum("count")).first()
    load_totals = counts.groupBy("ingestion_timestamp").agg(
        F.sum("count").alias("row_count")
    )
    baseline = counts.groupBy("value").agg(
        safe_divide(F.sum("count"), F.lit(total_rows)).alias("usual")
    )
    share_delta = safe_divide("count", "row_count") - F.col("usual")
    return (
        lookup_join(
            lookup_join(counts, load_totals, "ingestion_timestamp"), baseline, "value"
        )
        .groupBy(F.lit(entity.name).alias("entity"), "ingestion_timestamp", "row_count")
        .agg(
            F.sum(F.greatest(share_delta, F.lit(0.0))).alias("drift"),
            F.max(F.struct(share_delta, "value.text"))["text"].alias("risen_value"),
        )
    )
