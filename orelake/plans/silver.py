"""Silver layer: cleaned, typed and deduplicated records."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelake.entities import Entity
from orelake.functions.times import as_utc, time_literal
from orelake.lake import Lake
from orelake.operators.frames import from_records, union_by_name
from orelake.operators.joins import prefilter_for_join
from orelake.operators.layout import append_tidily, auto_compact
from orelake.operators.merge import (
    BEFORE_COLUMN,
    UPDATED,
    delete_matching,
    filter_by_keys,
    merge,
)
from orelake.operators.quality import (
    Check,
    MinRowCount,
    HasColumns,
    NoNulls,
    UniqueKey,
    enforce,
    make_row_count_audit,
    run_checks,
)
from orelake.operators.sifting import split_duplicate_candidates
from orelake.plans import cleaning
from orelake.schemas import LINEAGE, TIME
from orelake.scratch import materialize
from orelake.session import map_concurrently
from orelake.sources.table import Table

logger = logging.getLogger(__name__)

CHECK_RESULTS_SCHEMA = {
    "entity": "string",
    "stage": "string",
    "check_name": "string",
    "observed": "bigint",
    "threshold": "bigint",
    "passed": "boolean",
    "may_publish": "boolean",
    "checked_at": TIME,
}
MERGED_LOADS_SCHEMA = {
    "ingestion_timestamp": TIME,
    "row_count": "bigint",
    "run_time": TIME,
}

_LOAD_TIME_COLUMN = "ingestion_timestamp"


def adopt(lake: Lake, entity: Entity, df: DataFrame) -> Table:
    """Initialize the silver table from already cleaned rows, preserving `silver_timestamp`."""
    table = lake.silver(entity)
    table.replace(
        table.laid_out(_with_audit_columns(df, F.col("silver_timestamp"))),
        keep_layout=True,
    )
    return table


def validate_and_quarantine(
    lake: Lake,
    entity: Entity,
    bronze: DataFrame,
    strict: bool = False,
    load_filter: Column | None = None,
) -> DataFrame:
    """Validate and deduplicate `bronze` once, quarantine invalid rows, and return the valid ones.

    In `strict` mode, a record with an unparseable date or timestamp fails the job before any write
    instead of being quarantined. `load_filter` is a predicate on the lineage columns. Matching
    loads are deduplicated independently, so a key may be returned once per load; quarantined rows
    from other loads are preserved. Without it, the whole quarantine table is overwritten.
    """
    if load_filter is None:
        validated_df = materialize(
            cleaning.validate_and_deduplicate(bronze, entity), dense=True
        )
    else:
        validated_df = materialize(
            cleaning.validate_and_deduplicate(
                bronze.filter(load_filter), entity, _LOAD_TIME_COLUMN
            ),
            dense=True,
        )
    if strict:
        subject = f"silver {entity.name}"
        enforce(
            _before_quarantine(validated_df, entity),
            [NoNulls(entity.critical)],
            subject,
        )
    quarantine_df = cleaning.get_quarantine_rows(validated_df, entity)
    if load_filter is None:
        lake.quarantine(entity).replace(quarantine_df)
    else:
        lake.quarantine(entity).replace_where(quarantine_df, load_filter)
        auto_compact(lake.quarantine(entity))
    return cleaning.kept(validated_df)


def rebuild(
    lake: Lake,
    entity: Entity,
    bronze: DataFrame,
    run_time: datetime,
    strict: bool = False,
) -> int:
    """Create or overwrite the silver table from `bronze` and return its row count.

    The new files are committed only if they pass the row count, null and key uniqueness checks.
    """
    valid_df = validate_and_quarantine(lake, entity, bronze, strict)
    checks = [NoNulls(entity.critical), UniqueKey([entity.key])]
    audit = make_row_count_audit(
        valid_df.count(), *checks, subject=f"silver {entity.name}"
    )
    return lake.silver(entity).replace(
        _with_audit_columns(valid_df, time_literal(run_time)), audit=audit
    )


def upsert(
    lake: Lake,
    entity: Entity,
    bronze: DataFrame,
    run_time: datetime,
    strict: bool = False,
    **merge_options,
) -> DataFrame:
    """Upsert `bronze` into the silver table, always overwriting matched rows.

    Forwards `merge_options` to `merge` and returns the merge plan.
    """
    source_df = _with_audit_columns(
        validate_and_quarantine(lake, entity, bronze, strict), time_literal(run_time)
    )
    return _merge(lake, entity, source_df, **merge_options)


def upsert_new_loads(
    lake: Lake,
    entity: Entity,
    bronze: DataFrame,
    run_time: datetime,
    strict: bool = False,
    all_remaining: bool = False,
    files_df: DataFrame | None = None,
    **merge_options,
) -> None:
    """Upsert unmerged loads up to `run_time`, or all of them if `all_remaining` is set.

    A load is the set of rows sharing an ingestion timestamp. Regardless of arrival order, the
    result equals merging the loads one at a time, oldest first: neither a quarantined version nor
    one older than a merged version overwrites a row. A load that has gained rows is reprocessed.

    `files_df` is the output of `read_loaded_files`; without it, bronze is scanned to find loads.
    Progress is checkpointed after the merge, and merging a load is idempotent, so the job can be
    interrupted at any point without data loss.
    """
    checkpoint_table = lake.table(
        "control", f"merged_{entity.name}_loads", MERGED_LOADS_SCHEMA
    )
    files_df = (
        bronze.withColumn("row_count", F.lit(1)) if files_df is None else files_df
    )
    merged_loads_df = (
        checkpoint_table.read()
        .groupBy(_LOAD_TIME_COLUMN)
        .agg(F.max("row_count").alias("merged"))
    )
    is_due = F.lit(all_remaining) | (F.col(_LOAD_TIME_COLUMN) <= time_literal(run_time))
    loads_df = materialize(
        files_df.filter(F.isnotnull(_LOAD_TIME_COLUMN))
        .groupBy(_LOAD_TIME_COLUMN)
        .agg(F.sum("row_count").alias("row_count"))
        .join(merged_loads_df, _LOAD_TIME_COLUMN, "left")
        .filter(is_due | F.isnotnull("merged"))
        .withColumn("is_new", F.expr("row_count > coalesce(merged, 0)"))
    )
    earliest_new_ts, latest_ts, latest_merged_ts = loads_df.agg(
        F.min(F.when(F.col("is_new"), F.col(_LOAD_TIME_COLUMN))),
        F.max(_LOAD_TIME_COLUMN),
        F.max(F.when(~F.col("is_new"), F.col(_LOAD_TIME_COLUMN))),
    ).first()
    if earliest_new_ts is None:
        logger.info("Silver %s is up to date", entity.name)
        return

    # If a load arrives late, revalidate the newer merged loads to find which keys they contain.
    has_late_load = latest_merged_ts and latest_merged_ts > earliest_new_ts
    new_loads_df = loads_df.filter("is_new")
    if "ingest_date" in bronze.columns:
        bronze = bronze.filter(
            F.col("ingest_date").between(earliest_new_ts.date(), latest_ts.date())
        )
    if has_late_load:
        bronze = filter_by_keys(
            bronze, F.col(_LOAD_TIME_COLUMN), loads_df.select(_LOAD_TIME_COLUMN)
        )
    load_filter = F.col(_LOAD_TIME_COLUMN).between(
        time_literal(earliest_new_ts), time_literal(latest_ts)
    )
    source_df = validate_and_quarantine(lake, entity, bronze, strict, load_filter)
    if earliest_new_ts != latest_ts:
        duplicate_candidates_df, unique_df = split_duplicate_candidates(
            source_df, entity.key
        )
        latest_df = materialize(
            cleaning.get_latest_records(duplicate_candidates_df, entity), dense=True
        )
        source_df = (
            latest_df if unique_df is None else union_by_name([latest_df, unique_df])
        )
    if has_late_load:
        source_df = filter_by_keys(
            source_df, F.col(_LOAD_TIME_COLUMN), new_loads_df.select(_LOAD_TIME_COLUMN)
        )
    _merge(
        lake,
        entity,
        _with_audit_columns(source_df, time_literal(run_time)),
        **merge_options,
    )
    auto_compact(lake.silver(entity))
    append_tidily(
        checkpoint_table, new_loads_df.withColumn("run_time", time_literal(run_time))
    )


def idempotent_upsert(lake: Lake, entity: Entity, bronze: DataFrame) -> DataFrame:
    """Upsert `bronze` so that replaying old loads is a no-op, and return the merge plan.

    `silver_timestamp` is set to the ingestion timestamp. A source row is 'stale' if it is no newer
    than the target row and 'unchanged' if its attributes match; neither updates the target.
    """
    source_df = _with_audit_columns(
        validate_and_quarantine(lake, entity, bronze), F.col("ingestion_timestamp")
    )
    action = (
        F.when(
            F.col("silver_timestamp") <= F.col(f"{BEFORE_COLUMN}.silver_timestamp"),
            "stale",
        )
        .when(_is_unchanged(entity), "unchanged")
        .otherwise(UPDATED)
    )
    target_columns = [*entity.attributes, "silver_timestamp"]
    return _merge(lake, entity, source_df, recall=target_columns, when_matched=action)


def replay_quarantined(
    lake: Lake,
    entity: Entity,
    bronze: DataFrame,
    time_forms: Sequence[Callable[[str], Column]],
    run_time: datetime,
    **merge_options,
) -> DataFrame:
    """Reprocess quarantined rows with the extra parsers in `time_forms` and return the merge plan.

    Only keys with a newly parseable row are revalidated, across all their versions, so the result
    is the same as if the formats had always been supported. Identical records are marked
    'unchanged' and not rewritten. Recovered rows are deleted from quarantine last, so an
    interrupted replay is safe to retry.
    """
    extended_entity = entity.with_time_forms(*time_forms)
    unparsed_df = bronze.filter(entity.cleaned(entity.time_column).isNull())
    recovered_df = cleaning.valid_rows(unparsed_df, extended_entity).select(
        entity.key, *LINEAGE
    )
    recovered_df = materialize(recovered_df.distinct().toDF("record_id", *LINEAGE))

    keys_df = recovered_df.select("record_id").distinct()
    source_df = cleaning.get_silver_candidates(
        filter_by_keys(bronze, entity.cleaned(entity.key), keys_df), extended_entity
    )
    source_df = materialize(_with_audit_columns(source_df, time_literal(run_time)))
    action = F.when(_is_unchanged(entity), "unchanged").otherwise(UPDATED)
    match_options = {"recall": entity.attributes, "when_matched": action}
    merge_plan = _merge(lake, entity, source_df, **match_options, **merge_options)

    lineage_key = F.struct("record_id", *LINEAGE)
    quarantine_key = F.when(
        F.col(cleaning.REASON) == entity.quarantine.reason, lineage_key
    )
    delete_matching(
        lake.quarantine(entity), quarantine_key, recovered_df.select(lineage_key)
    )
    return merge_plan


def backfill(
    lake: Lake,
    entity: Entity,
    bronze: DataFrame,
    start_date: date,
    end_date: date,
    run_time: datetime,
) -> None:
    """Append missing records from `start_date` to `end_date` inclusive, without rewriting files."""
    table = lake.silver(entity)
    table.recover()
    # A key's latest version may fall outside the date range, so deduplicate across all versions.
    versions_df = cleaning.valid_rows(bronze, entity)
    in_date_range = within_days(entity, start_date, end_date)
    keys_df = versions_df.filter(in_date_range).select(entity.key).distinct()
    matched_df = filter_by_keys(bronze, entity.cleaned(entity.key), keys_df)
    backfill_df = materialize(
        cleaning.get_silver_candidates(matched_df, entity).filter(in_date_range)
    )
    existing_keys_df = prefilter_for_join(
        table.read().select(entity.key), backfill_df, entity.key
    )
    table.append(
        _with_audit_columns(
            backfill_df.join(existing_keys_df, entity.key, "left_anti"),
            time_literal(run_time),
        )
    )


def within_days(entity: Entity, start_date: date, end_date: date) -> Column:
    """Return an inclusive date range predicate that can be pushed down to the file scan."""
    time_col = F.col(entity.time_column)
    if entity.fields[entity.time_column] == "date":
        return time_col.between(start_date, end_date)
    start_ts, end_ts = (
        datetime.combine(day, time())
        for day in (start_date, end_date + timedelta(days=1))
    )
    return (time_col >= time_literal(start_ts)) & (time_col < time_literal(end_ts))


def log_row_count(lake: Lake, entity: Entity) -> int:
    """Log and return the number of rows in the silver table."""
    row_count = lake.silver(entity).read().count()
    logger.info("Silver %s holds %d rows", entity.name, row_count)
    return row_count


def standard_suite(entity: Entity, expected_rows: int) -> list[Check]:
    """Return the standard silver quality checks: row count, nulls, duplicates and schema."""
    return [
        MinRowCount(expected_rows),
        NoNulls(entity.critical),
        UniqueKey([entity.key]),
        HasColumns(list(entity.fields)),
    ]


def check_results(lake: Lake) -> Table:
    """Return the control table where `rebuild_with_quality_gate` stores its check results."""
    return lake.table("control", "check_results", CHECK_RESULTS_SCHEMA)


def rebuild_with_quality_gate(
    lake: Lake, entity: Entity, bronze: DataFrame, run_time: datetime
) -> bool:
    """Run the standard suite before and after quarantine, and store every result.

    The table is rebuilt only if all checks pass after quarantine. Returns True if it was rebuilt.
    """
    validated_df = materialize(cleaning.validate_and_deduplicate(bronze, entity))
    stages = {
        "before_quarantine": _before_quarantine(validated_df, entity),
        "after_quarantine": cleaning.kept(validated_df),
    }
    suite = standard_suite(entity, stages["before_quarantine"].count())
    suite_results = map_concurrently(
        lake.spark, partial(run_checks, checks=suite), stages.values()
    )
    results_by_stage = dict(zip(stages, suite_results))
    context = {"entity": entity.name, "checked_at": as_utc(run_time)}
    records = [
        {**context, **asdict(check), "stage": stage, "may_publish": result.passed}
        for stage, result in results_by_stage.items()
        for check in result.checks
    ]
    results_df = from_records(lake.spark, records, CHECK_RESULTS_SCHEMA)
    append_tidily(check_results(lake), results_df, keep_layout=True)
    lake.quarantine(entity).replace(cleaning.get_quarantine_rows(validated_df, entity))

    may_publish = results_by_stage["after_quarantine"].passed
    if may_publish:
        lake.silver(entity).replace(
            _with_audit_columns(stages["after_quarantine"], time_literal(run_time))
        )
    return may_publish


def _merge(lake: Lake, entity: Entity, source_df: DataFrame, **options) -> DataFrame:
    table = lake.silver(entity)
    return merge(
        table,
        source_df,
        entity.key,
        required=entity.critical,
        source_lasts=True,
        **options,
    )


def _is_unchanged(entity: Entity) -> Column:
    target_attributes = F.struct(
        *[f"{BEFORE_COLUMN}.{name}" for name in entity.attributes]
    )
    return F.struct(*entity.attributes) == target_attributes


def _before_quarantine(validated_df: DataFrame, entity: Entity) -> DataFrame:
    reason = F.col(cleaning.REASON)
    return validated_df.filter(reason.isNull() | (reason == entity.quarantine.reason))


def _with_audit_columns(df: DataFrame, silver_timestamp: Column) -> DataFrame:
    return df.withColumns(
        {"silver_timestamp": silver_timestamp, "layer": F.lit("silver")}
    )
