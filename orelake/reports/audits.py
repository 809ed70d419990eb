"""Data quality reports on ingested data and its processing outcomes."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orelake.entities import Entity
from orelake.functions.money import money_or_zero, safe_divide
from orelake.functions.text import empty_to_null, join_matching_names, quoted
from orelake.operators.dedupe import deduplicate_by_key
from orelake.operators.frames import from_records, union_by_name
from orelake.operators.joins import lookup_join
from orelake.operators.quality import (
    QualityError,
    format_duplicate_failure,
    is_missing,
    min_row_count,
    format_null_failure,
)
from orelake.plans import cleaning
from orelake.plans.cleaning import REASON
from orelake.schemas import LINEAGE, MONEY
from orelake.sources.delimited import (
    header_names,
    extract_header,
    split_fields,
    unquote,
)
from orelake.sources.raw import (
    SOURCE_HEADER,
    to_source_field_name,
    to_bronze_column_name,
)
from orelake.sources.serving import ServingTable


def valid_rows_per_load(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Check whether at least 99% of the rows in each load are valid for silver."""
    return (
        cleaning.clean(bronze, entity)
        .groupBy(F.lit(entity.name).alias("entity"), "ingestion_timestamp")
        .agg(
            F.count("*").alias("expected_rows"),
            F.count_if(F.isnull(cleaning.invalid_reason(entity))).alias("actual_rows"),
        )
        .withColumn("min_rows", min_row_count("expected_rows"))
        .withColumn("passed", F.expr("actual_rows >= min_rows"))
    )


def null_counts(
    df: DataFrame,
    table_name: str,
    columns: Sequence[str],
    cleaners: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Count nulls per column before and after cleaning, in a single scan."""
    cleaned = df.select(
        *[F.isnull(name).alias(f"_was_null_{name}") for name in columns],
        *[(cleaners or {}).get(name, F.col)(name).alias(name) for name in columns],
    )
    column_stats = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("total_rows"),
            F.count_if(f"_was_null_{name}").alias("raw_null_count"),
            F.count_if(is_missing(cleaned, name)).alias("null_count"),
        )
        for name in columns
    ]
    counts = cleaned.agg(F.array(*column_stats).alias("counts")).select(
        F.inline("counts")
    )
    return counts.withColumn("passed", F.col("null_count") == 0)


def raise_on_nulls(report: DataFrame) -> None:
    """Raise `QualityError` on failures in a `null_counts` report (one row per column)."""
    failures = report.filter("NOT passed").collect()
    if failures:
        counts = {
            f"{row.table_name}.{row.column_name}": row.null_count for row in failures
        }
        raise QualityError(format_null_failure(counts))


def key_uniqueness(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Return one row of uniqueness metrics for `keys`. Null is treated as a regular value."""
    return (
        df.groupBy(*keys)
        .count()
        .agg(
            F.lit(table_name).alias("table_name"),
            F.lit(",".join(keys)).alias("key_columns"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("total_rows"),
            F.count("*").alias("distinct_keys"),
            F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("duplicate_rows"),
            F.count_if(F.col("count") > 1).alias("repeated_keys"),
        )
        .withColumn("passed", F.col("duplicate_rows") == 0)
    )


def raise_on_duplicates(report: DataFrame) -> None:
    """Raise `QualityError` on failures in a `key_uniqueness` report (one row per table)."""
    failures = report.filter("NOT passed").collect()
    if failures:
        counts = {
            f"{row.table_name}({row.key_columns})": row.duplicate_rows
            for row in failures
        }
        raise QualityError(format_duplicate_failure(counts))


def header_conformance(archive: DataFrame, registry: DataFrame) -> DataFrame:
    """Compare each CSV file's header with the registry and list missing and extra columns."""
    csv_sources = registry.filter("source_format = 'csv'").select(
        "folder",
        F.coalesce(empty_to_null("field_separator"), F.lit(",")).alias("separator"),
        F.array_compact("expected_columns").alias("expected"),
    )
    headers = archive.select(
        "file_path", "folder", extract_header("body").alias("header")
    )
    header_columns = F.transform(
        split_fields(F.col("header"), F.col("separator")), unquote
    )

    def format_difference(left: str, right: str) -> Column:
        return F.array_join(F.sort_array(F.array_except(left, right)), ",")

    return (
        lookup_join(headers, csv_sources, "folder", "inner")
        .withColumn("found", F.coalesce(header_columns, F.array()))
        .select(
            "file_path",
            "folder",
            format_difference("expected", "found").alias("missing_columns"),
            format_difference("found", "expected").alias("extra_columns"),
            (F.size(F.array_except("expected", "found")) == 0).alias("passed"),
        )
    )


def raise_on_missing_columns(report: DataFrame) -> None:
    """Raise `QualityError` on failures in a `header_conformance` report.

    Only registered columns can be missing, which bounds the collected result.
    """
    missing_column = F.explode(F.split("missing_columns", ",")).alias("name")
    counts = report.filter("NOT passed").select(missing_column).groupBy("name").count()
    failures = sorted(counts.collect())
    if failures:
        details = ", ".join(
            f"{name} in {file_count} files" for name, file_count in failures
        )
        raise QualityError(f"Schema check FAILED: missing {details}")


def columns_first_seen(bronze: DataFrame, separator: str = ",") -> DataFrame:
    """Return the first-seen date and the null and non-null counts of each CSV source column.

    `bronze` must be read with all its columns.
    """
    source_columns = [
        name
        for name in bronze.columns
        if to_bronze_column_name(to_source_field_name(name)) == name
    ]
    count_exprs = [F.count(quoted(name)) for name in source_columns]
    row_count, *non_null_counts = bronze.agg(F.count("*"), *count_exprs).first()
    records = [
        {
            "column_name": to_source_field_name(name),
            "filled_count": count,
            "null_count": row_count - count,
        }
        for name, count in zip(source_columns, non_null_counts)
    ]
    schema = {"column_name": "string", "filled_count": "bigint", "null_count": "bigint"}
    header_columns = F.array_distinct(
        header_names(F.col(SOURCE_HEADER), F.lit(separator))
    )
    return (
        bronze.select("source_file", "ingest_date", SOURCE_HEADER)
        .distinct()
        .select("ingest_date", F.explode(header_columns).alias("column_name"))
        .groupBy("column_name")
        .agg(
            F.min("ingest_date").alias("first_landed_on"),
            F.count("*").alias("file_count"),
        )
        .join(from_records(bronze.sparkSession, records, schema), "column_name")
    )


def serving_key_violations(keys: DataFrame, table: ServingTable) -> DataFrame:
    """Find keys that violate the constraints of `table` or collide in a case-insensitive database.

    `keys` contains the key column, with one row per underlying record.
    """
    key_counts = keys.groupBy(table.key).agg(F.count("*").alias("record_count"))
    key_counts = key_counts.withColumn("folded", F.lower(F.rtrim(table.key)))
    collisions = key_counts.groupBy("folded").count().filter("count > 1")
    collisions = collisions.select("folded", F.lit("key_clash").alias("clash"))
    return lookup_join(key_counts, collisions, "folded").select(
        F.lit(table.name).alias("gold_table"),
        F.col(table.key).alias("group_key"),
        F.explode(F.array_compact(F.array(table.key_violation(), "clash"))).alias(
            "violation"
        ),
        "record_count",
    )


def quarantine_listing(quarantined: DataFrame, entity: Entity) -> DataFrame:
    """List quarantined rows with the raw value that failed validation."""
    rules = (*entity.rejections, entity.quarantine)
    raw_value = F.coalesce(
        *[F.when(F.col(REASON) == r.reason, F.col(r.column)) for r in rules]
    )
    return quarantined.select(
        F.lit(entity.name).alias("entity"),
        "record_id",
        REASON,
        raw_value.alias("raw_value"),
        "source_file",
        "ingestion_timestamp",
    )


def conflicting_duplicates(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Find duplicate keys and the columns that differ between their versions.

    Version and lineage counts are aggregated separately, each from only the columns it needs.
    A single aggregation with three distinct counts would shuffle four copies of every full row.
    """

    def has_conflict(name: str) -> Column:
        is_partly_null = F.count(name).between(1, F.count("*") - 1)
        return is_partly_null | (F.min(name) != F.max(name))

    fields = [entity.cleaned(name).alias(name) for name in entity.fields]
    cleaned = bronze.select(*fields, *LINEAGE).filter(F.isnotnull(entity.key))
    differing_columns = join_matching_names(
        {name: has_conflict(name) for name in entity.attributes}
    )
    version_stats = (
        cleaned.select(*entity.fields)
        .distinct()
        .groupBy(entity.key)
        .agg(
            F.count("*").alias("version_count"),
            differing_columns.alias("differing_columns"),
        )
    )
    lineage_stats = (
        cleaned.groupBy(entity.key)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("source_file").alias("file_count"),
            F.count_distinct("ingestion_timestamp").alias("load_count"),
        )
        .filter("row_count > 1")
    )
    return lineage_stats.join(version_stats, entity.key)


def reconciliation(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Count the rejected, superseded, quarantined and kept rows for each source file."""
    has_amount = "amount" in entity.fields
    is_rejected = F.isnotnull(cleaning.rejection_reason(entity, entity.cleaned))
    ingested = bronze.select("source_file", is_rejected.alias("rejected"))

    recency_columns = entity.recency_for(
        {entity.time_column, "amount"} & set(entity.fields)
    )
    accepted = cleaning.kept(cleaning.clean(bronze, entity)).select(
        entity.key, *recency_columns
    )
    is_valid = F.isnull(cleaning.quarantine_reason(entity))
    latest_records = deduplicate_by_key(accepted, [entity.key], recency_columns).select(
        "source_file",
        is_valid.alias("kept"),
        F.when(is_valid, F.col("amount") if has_amount else None).alias("amount"),
    )
    valid_amount = (
        money_or_zero(F.sum("amount")) if has_amount else F.lit(None).cast(MONEY)
    )
    return (
        union_by_name([ingested, latest_records])
        .groupBy(F.lit(entity.name).alias("entity"), "source_file")
        .agg(
            F.expr("count(rejected) AS bronze_rows"),
            F.expr("count_if(rejected) AS rejected_rows"),
            F.expr("count_if(NOT rejected) - count(kept) AS superseded_rows"),
            F.expr("count_if(NOT kept) AS quarantined_rows"),
            F.expr("count_if(kept) AS kept_rows"),
            valid_amount.alias("kept_amount"),
        )
    )


def arrival_delays(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Compute the cumulative distribution of days from a record's date to its first ingestion."""
    arrival = F.struct(
        "ingestion_timestamp", F.to_date(entity.time_column).alias("day")
    )
    valid_rows = cleaning.valid_rows(bronze, entity)
    first_arrivals = valid_rows.groupBy(entity.key).agg(F.min(arrival).alias("first"))
    delay = F.datediff(F.to_date("first.ingestion_timestamp"), "first.day").alias(
        "delay_days"
    )
    # The window partition has one row per distinct delay, regardless of the record count.
    window = Window.partitionBy("entity")
    running_count = F.sum("record_count").over(window.orderBy("delay_days"))
    return (
        first_arrivals.groupBy(F.lit(entity.name).alias("entity"), delay)
        .agg(F.count("*").alias("record_count"))
        .withColumn(
            "share_arrived",
            safe_divide(running_count, F.sum("record_count").over(window)),
        )
    )
