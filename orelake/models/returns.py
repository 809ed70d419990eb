"""Predict the probability that an order is returned.

The risk is the global return rate times one factor each for the order's category, product and
customer. Each factor is the ratio of observed returns to those predicted by the coarser levels,
smoothed by adding a pseudo-count to both. Factors stay near 1 for sparse groups and are exactly 1
for unseen groups.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orelake.entities import COMPLETED, RETURNED
from orelake.operators.joins import lookup_join
from orelake.sources.table import Table

# Pseudo-counts per level, from coarse to fine. Levels whose groups vary widely get a weaker prior.
_PRIOR_RETURNS = {"category": 3.0, "product_name": 20.0, "customer_id": 2.0}


def settled_orders(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Select completed and returned orders, with their category and a `was_returned` label."""
    settled_df = orders.filter(F.col("status").isin(COMPLETED, RETURNED)).select(
        "order_id",
        "order_date",
        "customer_id",
        "product_name",
        (F.col("status") == RETURNED).alias("was_returned"),
    )
    return lookup_join(
        settled_df, catalog.select("product_name", "category"), "product_name"
    )


@dataclass(frozen=True)
class ReturnModel:
    """Return-risk factors, stored as tables under `path` because there is one per customer."""

    spark: SparkSession
    path: str

    def train(self, settled_df: DataFrame) -> None:
        """Fit and save the factors from `settled_orders` output, with one aggregation per level."""
        rate = (F.count_if("was_returned") + 0.5) / (F.count("*") + 1)
        self._base_rate().replace(settled_df.agg(rate.alias("rate")), keep_layout=True)
        df = self._with_base_risk(settled_df)
        for level, prior in _PRIOR_RETURNS.items():
            factor = (F.count_if("was_returned") + prior) / (F.sum("risk") + prior)
            factors = df.groupBy(level).agg(factor.alias("factor"))
            self._factors(level).replace(factors, keep_layout=True)
            df = self._apply(df, level)

    def score(self, orders: DataFrame) -> DataFrame:
        """Add `return_probability` to orders. Requires category, product and customer columns."""
        df = self._with_base_risk(orders)
        for level in _PRIOR_RETURNS:
            df = self._apply(df, level)
        return df.select(
            *orders.columns, F.least("risk", F.lit(1.0)).alias("return_probability")
        )

    def _base_rate(self) -> Table:
        return Table(self.spark, f"{self.path}/base_rate", {"rate": "double"})

    def _factors(self, level: str) -> Table:
        return Table(
            self.spark, f"{self.path}/{level}", {level: "string", "factor": "double"}
        )

    def _with_base_risk(self, df: DataFrame) -> DataFrame:
        return df.withColumn("risk", F.lit(self._base_rate().read().first().rate))

    def _apply(self, df: DataFrame, level: str) -> DataFrame:
        joined_df = lookup_join(df, self._factors(level).read(), level)
        return joined_df.withColumn("risk", F.expr("risk * coalesce(factor, 1)")).drop(
            "factor"
        )
