"""End-to-end nightly pipeline runs, from landing files to the gold layer."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orelake.entities import ENTITIES, EVENTS, ORDERS, Entity
from orelake.functions.times import time_literal
from orelake.lake import Lake, served_scratch_lake
from orelake.operators.quality import QualityError
from orelake.plans import bronze, gold, silver
from orelake.plans.daily_run import DailyRun, feed_table
from orelake.plans.registry import BronzeUnion
from orelake.plans.run_log import log_table
from orelake.queries.ingestion import land_files, get_text_sources
from orelake.queries.silver import adopt_stored
from orelake.session import map_concurrently, run_concurrently
from orelake.sources.dataset import read_bronze, read_silver_snapshot, read_table
from orelake.sources.landing import delivered_path, unpack

RUN_TIME = datetime(2024, 8, 5, 1)
FIRST_BUILD = datetime(2024, 7, 1, 1)
NIGHTLY_RUN_TIMES = (datetime(2024, 8, 3, 1), datetime(2024, 8, 4, 1), RUN_TIME)


def medallion_daily_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run all layers on top of the existing tables and return the key gold metrics."""
    with served_scratch_lake(spark) as lake:
        run_concurrently(
            spark,
            lambda: land_files(lake, data_dir, ORDERS.name, EVENTS.name),
            lambda: bronze.bootstrap_table(
                read_bronze(spark, data_dir, ORDERS), feed_table(lake, ORDERS)
            ),
            lambda: bronze.bootstrap_table(
                read_bronze(spark, data_dir, EVENTS), feed_table(lake, EVENTS)
            ),
            lambda: silver.adopt(
                lake, ORDERS, read_silver_snapshot(spark, data_dir, ORDERS)
            ),
        )
        DailyRun(lake, run_time, name_file=delivered_path).execute()
        return gold.headline_figures(lambda table: table.table(lake).read())


def medallion_run_restart(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the pipeline in strict mode on an empty lake and return the run log.

    If a data quality check fails, resume the run with invalid rows quarantined.
    """
    with served_scratch_lake(spark) as lake:
        land_files(lake, data_dir, ORDERS.name, EVENTS.name)
        strict_run = DailyRun(lake, run_time, strict=True, name_file=delivered_path)
        try:
            strict_run.execute()
        except QualityError:
            replace(strict_run, strict=False).execute()
        result_cols = ["status", "rows_processed", "error_message"]
        return (
            log_table(lake)
            .read()
            .select("attempt", "step_no", "layer", "entity", *result_cols)
        )


def medallion_incremental_run(
    spark: SparkSession,
    data_dir: str,
    nights: Sequence[datetime] = NIGHTLY_RUN_TIMES,
    first_build: datetime = FIRST_BUILD,
) -> DataFrame:
    """Load all sources incrementally each night; return gold rows with their last refresh time."""
    files = pending_files = read_table(spark, data_dir, "landing_files")
    with served_scratch_lake(spark) as lake:
        _bootstrap_from_snapshot(lake, data_dir, first_build)
        sources = get_text_sources(lake, data_dir)
        subfolders = {source.folder: source.name for source in sources}
        settings = {"sources": sources, "name_file": delivered_path, "landings": files}
        for run_time in nights:
            is_last = run_time == nights[-1]
            has_landed = F.lit(is_last) | (F.col("landed_at") <= time_literal(run_time))
            unpack(pending_files.filter(has_landed), lake.folders["raw"], subfolders)
            pending_files = pending_files.filter(~has_landed)
            DailyRun(
                lake, run_time, incremental=True, all_remaining=is_last, **settings
            ).execute()
        gold_time = F.col("gold_timestamp").alias("gold_time")
        return gold.headline_figures(lambda table: table.table(lake).read(), gold_time)


def _bootstrap_from_snapshot(lake: Lake, data_dir: str, build_time: datetime) -> None:
    """Bootstrap bronze and silver from the snapshot, and build gold from the silver tables."""
    spark = lake.spark

    def bootstrap_bronze(entity: Entity) -> None:
        bronze.bootstrap_table(
            read_bronze(spark, data_dir, entity), BronzeUnion(lake, entity, []).adopted
        )

    def bootstrap_silver_and_gold() -> None:
        adopt_stored(lake, data_dir)
        map_concurrently(
            spark,
            lambda table: gold.catch_up(lake, table, build_time),
            gold.GOLD_TABLES,
        )

    run_concurrently(
        spark,
        bootstrap_silver_and_gold,
        lambda: map_concurrently(spark, bootstrap_bronze, ENTITIES),
    )
