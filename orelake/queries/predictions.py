"""Queries that train models up to a cutoff and return predictions alongside actual outcomes."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orelake.models import churn, purchase_intent, recommendations
from orelake.models.forecast import forecast_orders
from orelake.models.logistic import LogisticModel
from orelake.models.returns import ReturnModel, settled_orders
from orelake.models.segments import SegmentModel
from orelake.reports.customers import recency_frequency_spend
from orelake.scratch import materialize, scratch_folder
from orelake.sources.dataset import read_table, read_tables


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    report_date: date = date(2024, 6, 30),
    segments: int = 5,
) -> DataFrame:
    """Fit and save a recency, frequency and spend (RFM) model, then assign customer segments."""
    orders = read_table(spark, data_dir, "stored_orders").filter("amount > 0")
    customers = materialize(recency_frequency_spend(orders, report_date))
    path = _model_path(spark, "segments.json")
    SegmentModel.fit(customers, segments).save(spark, path)
    return customers.withColumn("segment", SegmentModel.load(spark, path).segment())


def customer_churn_scores(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 5, 1),
    horizon_days: int = 61,
) -> DataFrame:
    """Predict each customer's probability of not ordering in the `horizon_days` from the cutoff."""
    orders = read_table(spark, data_dir, "stored_orders")
    path = _model_path(spark, "churn.json")
    churn.train(orders, cutoff, horizon_days).save(spark, path)
    return churn.score(LogisticModel.load(spark, path), orders, cutoff, horizon_days)


def order_return_risk(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 6, 1)
) -> DataFrame:
    """Predict return probability for orders on or after the cutoff, training on earlier orders."""
    orders = settled_orders(
        *read_tables(spark, data_dir, "stored_orders", "product_catalog")
    )
    is_training = F.col("order_date") < cutoff
    model = ReturnModel(spark, _model_path(spark, "returns"))
    model.train(orders.filter(is_training))
    predictions = model.score(orders.filter(~is_training))
    return predictions.select("order_id", "was_returned", "return_probability")


def category_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    history_start: date = date(2024, 1, 1),
    first: date = date(2024, 6, 17),
    last: date = date(2024, 6, 30),
) -> DataFrame:
    """Forecast daily completed orders per category, with a constant baseline for comparison."""
    orders, catalog = read_tables(spark, data_dir, "stored_orders", "product_catalog")
    return forecast_orders(orders, catalog, history_start, first, last)


def session_purchase_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 6, 1)
) -> DataFrame:
    """Predict purchase probability from the first events of each session on or after the cutoff."""
    events = read_table(spark, data_dir, "stored_events")
    session_features = purchase_intent.build_session_features(events, cutoff)
    path = _model_path(spark, "purchase_intent.json")
    purchase_intent.train(session_features).save(spark, path)
    return purchase_intent.score(LogisticModel.load(spark, path), session_features)


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 6, 1),
    places: int = 10,
) -> DataFrame:
    """Recommend products for each customer as of the cutoff and flag those purchased later."""
    orders, catalog = read_tables(spark, data_dir, "stored_orders", "product_catalog")
    purchases = materialize(recommendations.get_first_purchases(orders, catalog))
    prior_purchases = purchases.filter(F.col("first_bought") < cutoff)
    recommended_products = recommendations.recommend(prior_purchases, catalog, places)
    return recommended_products.join(
        purchases, ["customer_id", "product_name"], "left"
    ).select(
        "customer_id",
        "place",
        "product_name",
        F.isnotnull("first_bought").alias("bought_later"),
    )


def _model_path(spark: SparkSession, name: str) -> str:
    return f"{scratch_folder(spark, 'models')}/{name}"
