"""Nightly job that loads raw files through bronze, silver and gold. Works with any scheduler."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cache, partial
from threading import Lock

from pyspark.sql import Column, DataFrame

from orelake.entities import ENTITIES, EVENTS, ORDERS, Entity
from orelake.functions.times import utc_now
from orelake.lake import Lake
from orelake.plans import bronze, gold, silver
from orelake.plans.registry import BronzeUnion, Registration
from orelake.plans.run_log import RunLog
from orelake.scratch import scratch_scope
from orelake.session import map_concurrently
from orelake.sources.raw import Source, full_path
from orelake.sources.table import Table

LAYERS = ("bronze", "silver", "gold")
MAIN_FEEDS = {
    entity.name: Registration(
        entity.name, entity.name, fmt, None, entity.key, (*entity.fields,)
    )
    for entity, fmt in ((ORDERS, "csv"), (EVENTS, "json"))
}


class BlockedLayerError(RuntimeError):
    """Raised when a layer is requested before its upstream steps have succeeded in the same run."""


def feed(
    lake: Lake, entity: Entity, name_file: Callable[[Column], Column] = full_path
) -> Source:
    """Return the entity's main feed, read from the raw zone folder of the same name."""
    return MAIN_FEEDS[entity.name].source(lake, name_file)


def feed_table(lake: Lake, entity: Entity) -> Table:
    """Return the bronze table for the entity's main feed."""
    return MAIN_FEEDS[entity.name].table(lake)


@dataclass(frozen=True)
class _Step:
    """A pipeline step for one table. `work` updates the table and returns its total row count."""

    number: int
    layer: str
    entity: str
    work: Callable[[], int]


@dataclass(frozen=True)
class DailyRun:
    """A nightly run. `run_time` timestamps every layer and identifies the run across restarts.

    A layer starts only after all upstream steps have succeeded, in this or an earlier attempt of
    the same run. Steps within a layer are independent and run concurrently.

    strict: fail on records without a parseable timestamp instead of quarantining them, and run
        steps sequentially so that nothing is written after the first failure.
    incremental: merge only new loads and refresh only the affected gold rows.
        Otherwise silver is derived from all of bronze, which also applies changed cleaning rules
        to old records, and gold from all of silver.
    sources: the sources to load. All sources of an entity feed the same silver table.
    landings: per-file ingestion timestamp overrides, given as `file_path` and `landed_at`.
    all_remaining: in an incremental run, also merge loads timestamped after `run_time`.
    """

    lake: Lake
    run_time: datetime
    job_name: str = "daily_run"
    strict: bool = False
    incremental: bool = False
    sources: Sequence[Registration] = (*MAIN_FEEDS.values(),)
    name_file: Callable[[Column], Column] = full_path
    landings: DataFrame | None = None
    all_remaining: bool = False

    def execute(self, layers: Collection[str] = LAYERS) -> None:
        """Run and log the pending steps of `layers`. Call it again to resume after a failure."""
        if unknown := set(layers) - set(LAYERS):
            raise ValueError(f"Unknown layers {sorted(unknown)}; use some of {LAYERS}")
        log = RunLog(self.lake, self.job_name, self.run_time)
        attempts, completed = log.progress()
        run_step = partial(self._attempt, log, attempts + 1)
        pending = [
            step for step in self._steps() if (step.layer, step.entity) not in completed
        ]
        for layer in sorted(set(layers), key=LAYERS.index):
            if pending and LAYERS.index(pending[0].layer) < LAYERS.index(layer):
                raise BlockedLayerError(
                    f"{layer} must wait for {pending[0].layer} {pending[0].entity}"
                )
            steps = [step for step in pending if step.layer == layer]
            with scratch_scope():
                if self.strict:
                    for step in steps:
                        run_step(step)
                else:
                    map_concurrently(self.lake.spark, run_step, steps)
            pending = pending[len(steps) :]

    def _steps(self) -> list[_Step]:
        publish = partial(
            self._publish, _memoize(partial(gold.stale_orders, self.lake))
        )
        steps = [
            *[
                ("bronze", source.name, partial(self._ingest, source))
                for source in self.sources
            ],
            *[
                ("silver", entity.name, partial(self._refine, entity))
                for entity in ENTITIES
            ],
            *[
                ("gold", table.name, partial(publish, table))
                for table in gold.GOLD_TABLES
            ],
        ]
        return [_Step(number, *step) for number, step in enumerate(steps, 1)]

    @staticmethod
    def _attempt(log: RunLog, attempt: int, step: _Step) -> None:
        entry = {
            "attempt": attempt,
            "step_no": step.number,
            "layer": step.layer,
            "entity": step.entity,
            "run_start": utc_now(),
        }
        try:
            row_count = step.work()
        except Exception as error:
            log.record(entry, error)
            raise
        log.record(entry, row_count)

    def _ingest(self, entry: Registration) -> int:
        source = entry.source(self.lake, self.name_file)
        table = entry.table(self.lake)
        bronze_unions = [BronzeUnion(self.lake, entity, [entry]) for entity in ENTITIES]
        legacy_tables = [union.adopted for union in bronze_unions if union.sources]
        bronze.ingest(
            source, table, self.run_time, self.landings, also_loaded_in=legacy_tables
        )
        return table.read().count()

    def _refine(self, entity: Entity) -> int:
        lake = self.lake
        bronze_union = BronzeUnion(self.lake, entity, self.sources)
        args = lake, entity, bronze_union.rows(), self.run_time, self.strict
        group_columns = [table.grouped_by for table in gold.tables_of(entity)]
        merge_kwargs = {
            "recall": group_columns,
            "on_plan": gold.marking_stale(lake, entity),
        }
        if self.incremental:
            silver.upsert_new_loads(
                *args, self.all_remaining, bronze_union.files(), **merge_kwargs
            )
        elif entity is ORDERS:
            silver.upsert(*args, **merge_kwargs)
        else:
            # A rebuild can affect any group present in silver before or after it, so mark both.
            gold.mark_stale(
                lake, entity, lambda column: lake.silver(entity).read().select(column)
            )
            silver.rebuild(*args)
            gold.mark_stale(
                lake, entity, lambda column: lake.silver(entity).read().select(column)
            )
        return silver.log_row_count(lake, entity)

    def _publish(
        self, get_stale_orders: Callable[[], DataFrame], table: gold.GoldTable
    ) -> int:
        lake = self.lake
        if not self.incremental:
            return gold.publish(
                lake, table, lake.silver(table.entity).read(), self.run_time
            )
        records = get_stale_orders() if table in gold.ORDER_TABLES else None
        return gold.catch_up(lake, table, self.run_time, records)


def _memoize(compute: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    """Memoize `compute` across threads: the first caller evaluates it while the others block."""
    lock, cached_compute = Lock(), cache(compute)

    def wrapper() -> DataFrame:
        with lock:
            return cached_compute()

    return wrapper
