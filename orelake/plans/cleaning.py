"""Transform bronze rows into silver candidates: clean, reject, deduplicate, quarantine.

The order matters. Keys are cleaned before deduplication so that 'A1' and 'A1 ' are the same record.
Rejection also runs before deduplication so that a malformed redelivery cannot replace a valid row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelake.entities import Entity
from orelake.functions.parsing import prevent_filter_pushdown
from orelake.operators.dedupe import deduplicate_by_key, repeat_rows
from orelake.operators.quality import require_columns
from orelake.operators.sifting import split_duplicate_candidates
from orelake.schemas import LINEAGE

REASON = "reason"
RAW = "raw"


def clean(bronze_df: DataFrame, entity: Entity) -> DataFrame:
    """Return every bronze row with cleaned fields, lineage, and the REASON and RAW columns.

    REASON is the first applicable rejection reason, if any. RAW holds the original field values,
    but only for invalid rows: omitting it from valid rows halves the shuffle size.
    """
    _require_fields(bronze_df, entity)

    def clean_field(name: str) -> Column:
        value = entity.cleaned(name)
        return (
            value if entity.fields[name] == "string" else prevent_filter_pushdown(value)
        ).alias(name)

    # When all cleaned values are equal, the unparseable raw timestamp is the first tiebreaker.
    raw = F.struct(*dict.fromkeys([entity.time_column, *entity.fields]))
    return (
        bronze_df.select(*map(clean_field, entity.fields), *LINEAGE, raw.alias(RAW))
        .withColumn(REASON, rejection_reason(entity, F.col))
        .withColumn(RAW, F.when(F.isnotnull(invalid_reason(entity)), F.col(RAW)))
    )


def rejection_reason(entity: Entity, get_value: Callable[[str], Column]) -> Column:
    """Return a row's first rejection reason, using `get_value` to get each cleaned field."""
    rules = entity.rejections
    return F.coalesce(
        *[F.when(~rule.holds(get_value(rule.column)), rule.reason) for rule in rules]
    )


def quarantine_reason(entity: Entity) -> Column:
    """Return the reason to quarantine a cleaned row if it is the latest version, or null."""
    rule = entity.quarantine
    return F.when(~rule.holds(F.col(rule.column)), rule.reason)


def invalid_reason(entity: Entity) -> Column:
    """Return the rejection or quarantine reason for a row from `clean`, or null if it is valid."""
    return F.coalesce(REASON, quarantine_reason(entity))


def valid_rows(bronze_df: DataFrame, entity: Entity) -> DataFrame:
    """Return all record versions that pass validation, cleaned and with their lineage."""
    return (
        clean(bronze_df, entity)
        .filter(F.isnull(invalid_reason(entity)))
        .drop(RAW, REASON)
    )


def get_latest_records(df: DataFrame, entity: Entity, *extra_keys: str) -> DataFrame:
    """Return the latest record for each combination of the entity key and `extra_keys`."""
    return deduplicate_by_key(df, [entity.key, *extra_keys], entity.recency)


def validate_and_deduplicate(
    bronze_df: DataFrame, entity: Entity, *extra_keys: str
) -> DataFrame:
    """Return the silver candidates (null REASON) along with all rejected and quarantined rows.

    Deduplicates on the entity key and `extra_keys`. To clean rows only once, rejected rows pass
    through the same aggregation, grouped only with exact duplicates in the same Spark partition.
    For large bronze tables, rows with a unique key bypass the aggregation.
    """
    _require_fields(bronze_df, entity)
    candidates_df, unique_df = split_duplicate_candidates(
        bronze_df, entity.cleaned(entity.key), *map(entity.cleaned, extra_keys)
    )
    cleaned_df = clean(candidates_df, entity)
    is_rejected = F.isnotnull(REASON)
    rejected_key = F.when(is_rejected, F.struct(F.spark_partition_id(), RAW, *LINEAGE))
    keys = [entity.key, *extra_keys, "_own_group"]
    deduped_df = deduplicate_by_key(
        cleaned_df.withColumn(keys[-1], rejected_key), keys, entity.recency, "_copies"
    )
    copies = F.when(is_rejected, F.col("_copies")).otherwise(1)
    result_df = repeat_rows(
        deduped_df.drop(keys[-1]).withColumn("_copies", copies), "_copies"
    )
    if unique_df is not None:
        result_df = result_df.unionByName(clean(unique_df, entity))
    return result_df.withColumn(REASON, invalid_reason(entity))


def kept(validated_df: DataFrame) -> DataFrame:
    """Return rows with a null REASON and their lineage; one per record for deduplicated input."""
    return validated_df.filter(F.isnull(REASON)).drop(RAW, REASON)


def get_quarantine_rows(validated_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the rows that failed validation, in the quarantine table's schema."""
    record_id = F.col(entity.key).alias("record_id")
    return validated_df.filter(F.isnotnull(REASON)).select(
        f"{RAW}.*", *LINEAGE, record_id, REASON
    )


def get_silver_candidates(bronze_df: DataFrame, entity: Entity) -> DataFrame:
    """Return only the silver candidates, for callers that do not need the invalid rows."""
    return get_latest_records(kept(clean(bronze_df, entity)), entity).filter(
        F.isnull(quarantine_reason(entity))
    )


def _require_fields(bronze_df: DataFrame, entity: Entity) -> None:
    require_columns(bronze_df, [*entity.fields, *LINEAGE], f"bronze {entity.name}")
