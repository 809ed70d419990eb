"""The command line. Every command is one Spark application, for any scheduler to start."""

from __future__ import annotations

import inspect
import logging
import pkgutil
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from orelake import queries
from orelake.entities import EVENTS, ORDERS
from orelake.functions.times import utc_now
from orelake.lake import Lake
from orelake.operators.layout import cluster, compact
from orelake.plans import gold
from orelake.plans.daily_run import LAYERS, MAIN_FEEDS, DailyRun, feed_table
from orelake.plans.erasure import ErasureRequest, get_erasure_targets
from orelake.plans.registry import all_sources, enabled_sources, ingest_registered
from orelake.plans.run_log import FAILED
from orelake.session import build_session
from orelake.sources.table import Table
from orelake.streaming.events import (
    CheckoutMatches,
    HourlyFunnel,
    UniqueEvents,
    UserVisits,
)
from orelake.streaming.orders import LiveDailySales, LiveOrders
from orelake.streaming.runner import read_bronze_stream

logger = logging.getLogger(__name__)

STREAMING_JOBS = {
    job.name: job
    for job in (
        LiveOrders,
        LiveDailySales,
        UniqueEvents,
        HourlyFunnel,
        UserVisits,
        CheckoutMatches,
    )
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that `arguments` name, by default those of the process."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orelake").setLevel(logging.INFO)
    options.command(build_session(), options)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of (spark, data_dir) in `orelake.queries`, by name."""
    listed = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    modules = [import_module(module.name) for module in listed]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _run(spark: SparkSession, options: Namespace) -> None:
    """Take the landed order and event files through bronze, silver and gold."""
    lake = Lake.from_file(spark, options.settings)
    run_time = options.run_time or utc_now()
    logger.info("If this run fails, resume it with --run-time %s", run_time.isoformat())
    run = DailyRun(
        lake, run_time, options.job_name, options.strict, options.incremental
    )
    if options.registry:
        run = replace(
            run, sources=enabled_sources(spark.read.parquet(options.registry))
        )
    run.execute(options.layers)


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Load every enabled source of a registry table into bronze."""
    sources = enabled_sources(spark.read.parquet(options.registry))
    report = ingest_registered(
        Lake.from_file(spark, options.settings), sources, utc_now()
    )
    report.show(len(sources), truncate=False)
    if not report.filter(report.load_status == FAILED).isEmpty():
        raise SystemExit("Some sources failed to load")


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Rebuild all gold tables from silver, and mirror them to the serving database."""
    lake = Lake.from_file(spark, options.settings)
    gold.publish_all(
        lake, lake.silver(ORDERS).read(), lake.silver(EVENTS).read(), utc_now()
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Let a streaming job take in what bronze has gained since its last start, then stop."""
    job = STREAMING_JOBS[options.name](Lake.from_file(spark, options.settings))
    bronze = feed_table(job.lake, job.entity)
    if not bronze.exists():
        raise SystemExit(f"There is no table at {bronze.path}")
    job.catch_up(read_bronze_stream(spark, bronze.path, job.entity))


def _serve(spark: SparkSession, options: Namespace) -> None:
    """Refill the serving database from the stored gold tables."""
    lake = Lake.from_file(spark, options.settings)
    if lake.serving is None:
        raise SystemExit(f"{options.settings} names no serving database")
    gold.deliver_all(lake)


def _erase(spark: SparkSession, options: Namespace) -> None:
    """Erase each customer_id of a table, and their web accounts, from all layers and the lookup."""
    lake = Lake.from_file(spark, options.settings)
    sources = list(MAIN_FEEDS.values())
    if options.registry:
        sources += all_sources(spark.read.parquet(options.registry))
    lookup = _load_existing_table(spark, options.lookup)
    erasure = ErasureRequest(
        lake, lookup, get_erasure_targets(lake, sources), options.run_time or utc_now()
    )
    logger.info(
        "If this fails, resume it with --run-time %s", erasure.run_time.isoformat()
    )
    erasure.execute(spark.read.parquet(options.customers))
    erasure.record().show(100, truncate=False)
    print(
        f"To finish, purge {erasure.to_purge} and the customers' rows in the raw zone."
    )


def _optimize(spark: SparkSession, options: Namespace) -> None:
    """Compact a table's small files, or rewrite it clustered on some columns."""
    table = _load_existing_table(spark, options.table)
    if options.cluster_by:
        cluster(table, options.cluster_by)
    else:
        compact(table)


def _expired(spark: SparkSession, options: Namespace) -> None:
    """List the folders of a table's replaced and abandoned files that are past their retention."""
    for path in _load_existing_table(spark, options.table).expired(
        timedelta(hours=options.hours)
    ):
        print(path)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a report, or a dry run of a job, on a snapshot of the tables."""
    result = available_queries()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _load_existing_table(spark: SparkSession, path: str) -> Table:
    if not Table(spark, path, {}).exists():
        raise SystemExit(f"There is no table at {path}")
    return Table.existing(spark, path)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="orelake", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(action: Callable[[SparkSession, Namespace], None], *required: str):
        purpose = action.__doc__
        subparser = commands.add_parser(
            action.__name__[1:], help=purpose, description=purpose
        )
        subparser.set_defaults(command=action)
        for name in required:
            subparser.add_argument(name)
        return subparser

    run = command(_run, "settings")
    run.add_argument("--layers", nargs="+", choices=LAYERS, default=LAYERS)
    run.add_argument(
        "--run-time", type=datetime.fromisoformat, help="ISO 8601; now by default"
    )
    run.add_argument("--job-name", default=DailyRun.job_name)
    run.add_argument(
        "--strict", action="store_true", help="fail instead of quarantining"
    )
    run.add_argument(
        "--incremental", action="store_true", help="merge only the new loads"
    )
    run.add_argument(
        "--registry", help="a table of sources to load instead of the two main feeds"
    )
    command(_ingest, "settings", "registry")
    command(_publish, "settings")
    command(_serve, "settings")
    command(_stream, "settings").add_argument("name", choices=STREAMING_JOBS)
    erase = command(_erase, "settings", "customers", "lookup")
    erase.add_argument(
        "--run-time", type=datetime.fromisoformat, help="resumes that erasure"
    )
    erase.add_argument(
        "--registry", help="a table of sources, whose bronze tables are included"
    )
    command(_optimize, "table").add_argument(
        "--cluster-by", nargs="+", metavar="COLUMN"
    )
    command(_expired, "table").add_argument("--hours", type=int, default=7 * 24)
    query = command(_query)
    purposes = {
        name: function.__doc__ for name, function in sorted(available_queries().items())
    }
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {purpose}" for name, purpose in purposes.items()
    )
    query.add_argument(
        "name", choices=purposes, metavar="name", help="one of those listed below"
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="a new folder to write the whole result to, as Parquet"
    )
    return parser
