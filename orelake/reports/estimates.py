"""Approximate metrics from mergeable sketches, for when exact ones are too costly to maintain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelake.functions.text import trim_to_null
from orelake.operators.bloom import with_membership
from orelake.plans.aggregates import completed
from orelake.schemas import MONEY

USER_SKETCHES_SCHEMA = {
    "event_date": "date",
    "event_type": "string",
    "event_count": "bigint",
    "users": "binary",
}

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14
# A KLL sketch of this size has a normalized rank error of about 0.01%.
_QUANTILE_SKETCH_SIZE = 32_768
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _explode_periods(date_column: str) -> Column:
    return F.explode(F.array(F.date_format(date_column, "yyyy-MM"), F.lit("all")))


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the users for each day and event type."""
    # The sketch skips empty strings, so hash the IDs to ensure an empty ID is counted.
    user_sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _SKETCH_BITS)
    return events.groupBy(
        F.to_date("event_timestamp").alias("event_date"), "event_type"
    ).agg(F.count("*").alias("event_count"), user_sketch.alias("users"))


def users_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into monthly and overall event counts and user estimates per type."""
    return (
        sketches.withColumn("period", _explode_periods("event_date"))
        .groupBy("event_type", "period")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of completed order amounts, by month and overall."""
    # Use integer cents because a double cannot represent every amount exactly.
    sketch = F.kll_sketch_agg_bigint(
        (100 * F.col("amount")).cast("bigint"), _QUANTILE_SKETCH_SIZE
    )
    quantile_exprs = [
        f"CAST(kll_sketch_get_quantile_bigint(cents, {rank}D) * 0.01 AS {MONEY}) AS {name}"
        for name, rank in _QUANTILES.items()
    ]
    return (
        completed(orders)
        .withColumn("period", _explode_periods("order_date"))
        .groupBy("period")
        .agg(F.count("*").alias("order_count"), sketch.alias("cents"))
        .selectExpr("period", "order_count", *quantile_exprs)
    )


def check_event_id_membership(bronze: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Check each incoming event ID for possible membership in a Bloom filter of stored IDs."""
    incoming_ids = (
        bronze.select(trim_to_null("event_id").alias("event_id"))
        .filter("event_id IS NOT NULL")
        .groupBy("event_id")
        .agg(F.count("*").alias("row_count"))
    )
    return with_membership(incoming_ids, "event_id", bloom_filter, "maybe_stored")
