"""Streaming jobs that incrementally update tables from bronze orders.

Each order stores the lineage of its current version, and only a newer version replaces it.
The result is therefore the same however the input is batched, ordered or duplicated.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orelake.entities import ORDERS, Entity
from orelake.lake import Lake
from orelake.operators.layout import append_tidily
from orelake.operators.merge import (
    BEFORE_COLUMN,
    UPDATED,
    apply_merge,
    plan_merge,
    get_affected_values,
)
from orelake.plans import cleaning
from orelake.plans.aggregates import daily_sales
from orelake.schemas import DAILY_SALES, LINEAGE
from orelake.scratch import materialize
from orelake.session import run_concurrently
from orelake.sources.table import Table
from orelake.streaming.runner import catch_up


@dataclass(frozen=True)
class LiveOrders:
    """Upsert the latest valid version of each order. Invalid rows go to `quarantine`."""

    lake: Lake
    name: str = "live_orders"

    entity: ClassVar[Entity] = ORDERS

    @property
    def orders(self) -> Table:
        columns = {**ORDERS.fields, **LINEAGE}
        return self.lake.table(
            "silver", self.name, columns, partition_by=ORDERS.partition_by
        )

    @property
    def quarantine(self) -> Table:
        return self.lake.table(
            "quarantine", self.name, self.lake.quarantine(ORDERS).columns
        )

    def start_from(self, existing_df: DataFrame) -> None:
        """Seed the table with existing orders. Their lineage is null, so any incoming row is newer."""
        self.orders.replace(
            existing_df.withColumns(dict.fromkeys(LINEAGE, F.lit(None)))
        )

    def catch_up(self, bronze_stream: DataFrame) -> None:
        """Process the data that has arrived in `bronze_stream` since the last call."""
        catch_up(
            bronze_stream,
            self.lake.path("control", f"checkpoints/{self.name}"),
            self.absorb,
        )

    def absorb(self, batch_df: DataFrame, write_id: str) -> None:
        """Process one micro-batch of bronze rows."""
        invalid_reason = cleaning.invalid_reason(ORDERS)
        cleaned_df = cleaning.clean(batch_df, ORDERS).withColumn(
            cleaning.REASON, invalid_reason
        )
        invalid_df = cleaning.get_quarantine_rows(cleaned_df, ORDERS)
        run_concurrently(
            self.lake.spark,
            lambda: append_tidily(self.quarantine, invalid_df, write_id=write_id),
            lambda: self._apply(self._plan(cleaning.kept(cleaned_df)), write_id),
        )

    def _plan(self, valid_df: DataFrame) -> DataFrame:
        source_df = materialize(
            cleaning.get_latest_records(valid_df, ORDERS), read_with=self.lake.spark
        )
        recency_columns = ORDERS.recency
        is_newer = F.struct(*recency_columns) > F.struct(
            *[f"{BEFORE_COLUMN}.{name}" for name in recency_columns]
        )
        action = F.when(is_newer, UPDATED).otherwise("stale")
        return plan_merge(
            self.orders,
            source_df,
            ORDERS.key,
            recall=recency_columns,
            when_matched=action,
        )

    def _apply(self, merge_plan_df: DataFrame, write_id: str) -> None:
        apply_merge(self.orders, merge_plan_df, ORDERS.key, write_id)


@dataclass(frozen=True)
class LiveDailySales(LiveOrders):
    """Maintain the latest orders and the daily sales aggregated from them.

    A maximum or a distinct count cannot be retracted when an order is cancelled or changes date,
    so the days affected by a batch are recomputed, reading only their partitions.
    """

    name: str = "live_daily_sales"

    @property
    def sales(self) -> Table:
        return self.lake.table("gold", self.name, DAILY_SALES)

    def _apply(self, merge_plan_df: DataFrame, write_id: str) -> None:
        # Persist the affected days first: a batch replayed after the merge cannot see the old dates.
        columns = {"order_date": "date", "write_id": "string"}
        control_table = self.lake.table(
            "control", f"{self.name}_days", columns, partition_by="write_id"
        )
        affected_days_df = get_affected_values(merge_plan_df, "order_date").withColumn(
            "write_id", F.lit(write_id)
        )
        control_table.append(affected_days_df, write_id=write_id, keep_layout=True)
        super()._apply(merge_plan_df, write_id)

        days_df = control_table.read([write_id]).select("order_date")
        recomputed_df = daily_sales(self.orders.read(self.orders.labels_of(days_df)))
        self.sales.recover()
        unchanged_df = self.sales.read().join(
            days_df.toDF("sales_date"), "sales_date", "left_anti"
        )
        self.sales.replace(unchanged_df.unionByName(recomputed_df), write_id=write_id)
