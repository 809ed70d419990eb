"""Product recommendations for each customer.

The model assumes a customer picks a category by affinity, then a product by its popularity within
that category. Affinity is the customer's purchase count, smoothed with one pseudo-purchase
distributed according to global popularity. A product's score is therefore

    customer's product count in the category * product's category share + product's global share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orelake.entities import GUEST_CUSTOMER
from orelake.operators.joins import lookup_join
from orelake.operators.ranking import top_per_group
from orelake.plans.aggregates import completed

_ALL_CATEGORIES = ""


def get_first_purchases(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the first purchase date and category per non-guest customer and catalog product."""
    purchases = (
        completed(orders)
        .filter(F.col("customer_id") != GUEST_CUSTOMER)
        .groupBy("customer_id", "product_name")
        .agg(F.min("order_date").alias("first_bought"))
    )
    return lookup_join(
        purchases, catalog.select("product_name", "category"), "product_name", "inner"
    )


def recommend(purchases: DataFrame, catalog: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the `top_k` highest-scoring products that each customer has not yet purchased.

    `purchases` is the output of `get_first_purchases`. Customers are not scored against the whole
    catalog: all customers rank products the same way within a category, and likewise across
    categories they have never bought from. The candidates can therefore be limited to the `top_k`
    unpurchased products in each of the customer's categories and in the global ranking.
    """
    affinity = (
        purchases.select("customer_id", _ranking_scopes())
        .groupBy("customer_id", "shelf")
        .count()
    )
    max_rank = (F.col("count") + top_k).cast("int")
    candidates = affinity.withColumn("rank", F.explode(F.sequence(F.lit(1), max_rank)))
    category_score = F.when(
        F.col("shelf") != _ALL_CATEGORIES, F.col("count") * F.col("shelf_share")
    )
    scores = (
        lookup_join(
            candidates,
            _rank_by_popularity(purchases, catalog),
            ["shelf", "rank"],
            "inner",
        )
        .groupBy("customer_id", "product_name")
        .agg(F.max(category_score.otherwise(0) + F.col("shop_share")).alias("score"))
        .join(purchases, ["customer_id", "product_name"], "left_anti")
    )
    top_products = top_per_group(
        scores, ["customer_id"], top_k, F.desc("score"), "product_name"
    )
    return top_products.select("customer_id", "place", "product_name")


def _ranking_scopes() -> Column:
    """Explode each product into two ranking scopes (`shelf`): its category and the full catalog."""
    category_scope = F.concat_ws(":", F.lit("category"), "category")
    return F.explode(F.array(category_scope, F.lit(_ALL_CATEGORIES))).alias("shelf")


def _rank_by_popularity(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank products by popularity per scope. Window partitions are bounded by the catalog size."""
    buyer_counts = catalog.join(
        purchases.groupBy("product_name").count(), "product_name", "left"
    )
    weight = F.coalesce("count", F.lit(0)) + 1
    total_weight = purchases.count() + catalog.count()
    scope_window = Window.partitionBy("shelf")
    return buyer_counts.select(
        "product_name", weight.alias("weight"), _ranking_scopes()
    ).select(
        "shelf",
        F.row_number()
        .over(scope_window.orderBy(F.desc("weight"), "product_name"))
        .alias("rank"),
        "product_name",
        (F.col("weight") / F.sum("weight").over(scope_window)).alias("shelf_share"),
        F.try_divide("weight", F.lit(total_weight)).alias("shop_share"),
    )
