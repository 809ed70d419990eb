"""Erase customers and their web accounts from a lake to comply with data protection law."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelake.entities import (
    ENTITIES,
    EVENTS,
    GUEST_CUSTOMER,
    GUEST_USER,
    ORDERS,
    Entity,
)
from orelake.functions.text import trim_to_null
from orelake.functions.times import as_utc, time_literal
from orelake.lake import Lake
from orelake.operators.frames import union_by_name
from orelake.operators.layout import append_tidily
from orelake.operators.merge import delete_matching, filter_by_keys
from orelake.plans import gold
from orelake.plans.registry import BronzeUnion, Registration
from orelake.schemas import MONEY, TIME
from orelake.scratch import materialize, scratch_scope
from orelake.session import map_concurrently
from orelake.sources.raw import FORMATS, get_source_field
from orelake.sources.table import Table

LOOKUP = "customer_lookup"
ERASURE_COUNTS_SCHEMA = {
    "run_time": TIME,
    "is_after": "boolean",
    "table_name": "string",
    "row_count": "bigint",
    "record_count": "bigint",
    "money_total": MONEY,
}


@dataclass(frozen=True)
class ErasureTarget:
    """A table to erase an entity's rows from. `feeds_gold` is true for the silver table."""

    name: str
    table: Table
    entity: Entity
    feeds_gold: bool = False


def get_erasure_targets(
    lake: Lake, sources: Sequence[Registration]
) -> list[ErasureTarget]:
    """Return the bronze, silver and quarantine tables the nightly run maintains for `sources`."""
    targets = {}
    for entity in ENTITIES:
        bronze_union = BronzeUnion(
            lake, entity, [entry for entry in sources if entry.source_format in FORMATS]
        )
        bronze_tables = [
            bronze_union.adopted,
            *[entry.table(lake) for entry in bronze_union.sources],
        ]
        for table in (*bronze_tables, lake.quarantine(entity), lake.silver(entity)):
            targets[table.path] = ErasureTarget(
                table.path, table, entity, table == lake.silver(entity)
            )
    return list(targets.values())


@dataclass(frozen=True)
class ErasureRequest:
    """A request to erase customers, identified across restarts by its `run_time`.

    IDs are trimmed and uppercased before comparison. Guest accounts and web accounts shared with
    a remaining customer are never erased.

    Only files containing erased rows are rewritten. All superseded files of the affected tables,
    including those from earlier writes, are then moved to the `to_purge` folder, outside any table.
    The library never deletes files from earlier runs, so the lake operator must purge that folder.
    """

    lake: Lake
    lookup: Table
    holdings: Sequence[ErasureTarget]
    run_time: datetime

    @property
    def to_purge(self) -> str:
        return self.lake.path("quarantine", f"to_purge/{self._name}")

    def execute(self, customers_df: DataFrame) -> None:
        """Erase each `customer_id` in a DataFrame of any size. Rerun to resume if interrupted."""
        lake, spark = self.lake, self.lake.spark
        self._count(is_after=False)
        with scratch_scope():
            ids_to_erase = self._doomed(customers_df)
            map_concurrently(
                spark, lambda target: self._erase(target, ids_to_erase), self.holdings
            )
            # Delete from the lookup table last, because a restart needs it to find the accounts.
            delete_matching(
                self.lookup, _normalize_id("customer_id"), ids_to_erase[ORDERS.name]
            )
        stale_group_tables = [table.stale_groups(lake) for table in gold.GOLD_TABLES]
        withheld_tables = [table.withheld(lake) for table in gold.GOLD_TABLES]
        for table in [*self._tables().values(), *stale_group_tables, *withheld_tables]:
            table.hand_over_unused(self.to_purge)
        self._count(is_after=True)

    def record(self) -> DataFrame:
        """Return each table's stored metrics from before and after erasure. They contain no IDs."""

        def get_metric(is_after: bool, metric: str) -> Column:
            return F.max(F.when(F.col("is_after") == is_after, F.col(metric)))

        counts_df = self._counts.read().filter(
            F.col("run_time") == time_literal(self.run_time)
        )
        return counts_df.groupBy("table_name").agg(
            get_metric(False, "row_count").alias("rows_before"),
            get_metric(True, "row_count").alias("rows_after"),
            get_metric(True, "record_count").alias("records_after"),
            get_metric(True, "money_total").alias("money_after"),
        )

    @property
    def _name(self) -> str:
        return f"erasure-{as_utc(self.run_time):%Y%m%dT%H%M%S.%f}"

    @property
    def _counts(self) -> Table:
        return self.lake.table("control", "erasures", ERASURE_COUNTS_SCHEMA)

    def _tables(self) -> dict[str, Table]:
        return {
            LOOKUP: self.lookup,
            **{target.name: target.table for target in self.holdings},
            **{table.name: table.table(self.lake) for table in gold.GOLD_TABLES},
        }

    def _doomed(self, customers_df: DataFrame) -> dict[str, DataFrame]:
        """Return the customer or user IDs to erase, keyed by entity name."""
        ids_df = customers_df.select(
            _normalize_id("customer_id").alias("customer_id")
        ).distinct()
        ids_df = materialize(ids_df.filter(F.col("customer_id") != GUEST_CUSTOMER))
        self.lookup.recover()
        accounts_df = (
            self.lookup.read()
            .select(
                *[
                    _normalize_id(name).alias(name)
                    for name in ("customer_id", "user_id")
                ]
            )
            .filter(F.col("user_id") != GUEST_USER)
            .join(ids_df.withColumn("is_erased", F.lit(True)), "customer_id", "left")
            .groupBy("user_id")
            .agg(F.bool_and(F.isnotnull("is_erased")).alias("is_unshared"))
        )
        unshared_users_df = materialize(
            accounts_df.filter("is_unshared").select("user_id")
        )
        return {ORDERS.name: ids_df, EVENTS.name: unshared_users_df}

    def _erase(
        self, target: ErasureTarget, ids_to_erase: Mapping[str, DataFrame]
    ) -> None:
        table = target.table
        entity = target.entity
        ids_df = ids_to_erase[target.entity.name]
        owner_id = _normalize_id(get_source_field(table.columns, entity.owner))
        table.recover()
        if target.feeds_gold:
            gold.mark_stale(
                self.lake, entity, filter_by_keys(table.read(), owner_id, ids_df).select
            )
        delete_matching(table, owner_id, ids_df)
        for gold_table in gold.tables_of(entity) if target.feeds_gold else []:
            records = None if table == self.lake.silver(entity) else table.read()
            gold.catch_up(self.lake, gold_table, self.run_time, records)

    def _count(self, is_after: bool) -> None:
        metrics_by_table = {table.name: table.headline for table in gold.GOLD_TABLES}

        def compute_metrics(name: str, table: Table) -> DataFrame:
            sums = [
                F.zeroifnull(F.sum(column)).alias(metric)
                for metric, column in metrics_by_table.get(name, {}).items()
                if metric in ERASURE_COUNTS_SCHEMA
            ]
            metrics_df = table.read().agg(F.count("*").alias("row_count"), *sums)
            return metrics_df.withColumn("table_name", F.lit(name))

        run_columns = {
            "run_time": time_literal(self.run_time),
            "is_after": F.lit(is_after),
        }
        counts_df = union_by_name(
            compute_metrics(*item) for item in self._tables().items()
        ).withColumns(run_columns)
        write_id = f"{self._name}-{'after' if is_after else 'before'}"
        append_tidily(self._counts, counts_df, write_id=write_id)


def _normalize_id(raw_id: Column | str) -> Column:
    return F.upper(trim_to_null(raw_id))
