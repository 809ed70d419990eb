"""Churn model: predict which customers will place no orders in the coming months.

The model is trained on the latest period with known labels. Features are computed as of one
horizon before the cutoff, and the label depends on whether the customer ordered in that horizon.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orelake.models.logistic import LogisticModel
from orelake.scratch import materialize

# Cap the lookback window so that features are comparable whether there are months or years of
# order history before the cutoff.
_LOOKBACK_DAYS = 60
_RECENT_DAYS = 21
FEATURES = ("log_orders", "log_recent_orders", "quiet_share")


def build_churn_features(
    orders: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build features as of `cutoff` and the `churned` label for customers with earlier orders."""
    age_days = F.datediff(F.lit(cutoff), "order_date")
    recency = F.min(F.when(age_days > 0, age_days))
    return (
        orders.filter(F.col("order_date") < cutoff + timedelta(days=horizon_days))
        .groupBy("customer_id")
        .agg(
            F.count_if(age_days > 0).alias("past_orders"),
            recency.alias("recency_days"),
            F.bool_and(age_days > 0).alias("churned"),
            F.log1p(F.count_if(age_days.between(1, _LOOKBACK_DAYS))).alias(
                "log_orders"
            ),
            F.log1p(F.count_if(age_days.between(1, _RECENT_DAYS))).alias(
                "log_recent_orders"
            ),
            F.least(recency / _LOOKBACK_DAYS, F.lit(1.0)).alias("quiet_share"),
        )
        .filter("past_orders > 0")
    )


def train(orders: DataFrame, cutoff: date, horizon_days: int) -> LogisticModel:
    """Train the model using only orders dated before `cutoff`."""
    training_df = build_churn_features(
        orders, cutoff - timedelta(days=horizon_days), horizon_days
    )
    return LogisticModel.fit(materialize(training_df), FEATURES, "churned")


def score(
    model: LogisticModel, orders: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Return each customer's probability of churning after `cutoff`, with the actual outcome."""
    return build_churn_features(orders, cutoff, horizon_days).select(
        "customer_id",
        "past_orders",
        "recency_days",
        "churned",
        model.probability().alias("churn_probability"),
    )
