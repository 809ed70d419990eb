"""Predict from a session's first few events whether it will end in a purchase."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orelake.functions.times import seconds_between, time_literal
from orelake.functions.web import campaign_of
from orelake.models.logistic import LogisticModel
from orelake.operators.ranking import top_per_group
from orelake.reports.sessions import EVENT_ORDER, get_session_events, is_type
from orelake.scratch import materialize

INITIAL_EVENT_COUNT = 3

_COUNTED_TYPES = ("product_view", "add_to_cart", "checkout", "bounce")
# Cap the time spanned by the initial events: more indicates idle time or clock skew, not intent.
_MAX_DURATION_SECONDS = 600
FEATURES = (*_COUNTED_TYPES, "ends_on_product", "from_campaign", "log_seconds")


def build_session_features(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Build features and labels for sessions that reach INITIAL_EVENT_COUNT without a purchase.

    Sessions that start before `cutoff` are flagged `is_past` and use only pre-cutoff events.
    """
    is_past = F.col("event_timestamp") < time_literal(cutoff)
    events_df = get_session_events(events).withColumn("is_past", is_past)
    keys = ["session_id", "is_past"]
    projected_df = events_df.select(
        *keys,
        *EVENT_ORDER,
        "event_type",
        F.isnotnull(campaign_of("page_url")).alias("is_touch"),
    )
    features_df = (
        top_per_group(projected_df, ["session_id"], INITIAL_EVENT_COUNT, *EVENT_ORDER)
        .withColumn(
            "starts_in_past", F.max("is_past").over(Window.partitionBy("session_id"))
        )
        .filter("is_past = starts_in_past")
        .groupBy(*keys)
        .agg(
            F.min("event_timestamp").alias("started_at"),
            F.max("event_timestamp").alias("opened_at"),
            F.count_if(~is_type("purchase")).alias("undecided_events"),
            *[F.count_if(is_type(name)).alias(name) for name in _COUNTED_TYPES],
            F.max_by(is_type("product_view"), "place").alias("ends_on_product"),
            F.bool_or("is_touch").alias("from_campaign"),
        )
        .filter(F.col("undecided_events") == INITIAL_EVENT_COUNT)
    )
    labels = (
        events_df.filter(is_type("purchase"))
        .groupBy(*keys)
        .agg(F.lit(True).alias("purchased"))
    )
    duration = F.least(
        seconds_between("started_at", "opened_at"), F.lit(_MAX_DURATION_SECONDS)
    )
    return materialize(
        features_df.join(labels, keys, "left")
        .fillna({"purchased": False})
        .withColumn("log_seconds", F.log1p(duration))
    )


def train(features_df: DataFrame) -> LogisticModel:
    """Train on the sessions from `build_session_features` that start before the cutoff."""
    return LogisticModel.fit(features_df.filter("is_past"), FEATURES, "purchased")


def score(model: LogisticModel, features_df: DataFrame) -> DataFrame:
    """Return the purchase probability and actual outcome for sessions from the cutoff onward."""
    return features_df.filter("NOT is_past").select(
        "session_id",
        "started_at",
        "purchased",
        model.probability().alias("purchase_probability"),
    )
