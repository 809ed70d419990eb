"""Streaming queries that replay the snapshot in batches, resuming from a checkpoint for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orelake.entities import EVENTS, ORDERS
from orelake.lake import create_scratch_lake
from orelake.plans.daily_run import feed, feed_table
from orelake.sources.dataset import read_silver_snapshot, read_table
from orelake.sources.landing import delivered_path
from orelake.streaming.events import (
    CheckoutMatches,
    EventStream,
    HourlyFunnel,
    UniqueEvents,
    UserVisits,
)
from orelake.streaming.ingest import ingest_new_files
from orelake.streaming.orders import LiveDailySales, LiveOrders
from orelake.streaming.replay import replay_files, replay_loads
from orelake.streaming.runner import read_bronze_stream

NUM_REPLAY_BATCHES = 3


def stream_bronze_file_ingest(
    spark: SparkSession, data_dir: str, waves: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Ingest each new event file into bronze exactly once and return row counts per file."""
    lake = create_scratch_lake(spark)
    source = feed(lake, EVENTS, delivered_path)
    table = feed_table(lake, EVENTS)
    landing_files = read_table(spark, data_dir, "landing_files").filter(
        F.col("folder") == EVENTS.name
    )
    for _ in replay_files(landing_files, source.path, waves):
        ingest_new_files(
            source, table, lake.path("control", "checkpoints/bronze_events")
        )
    by_file = table.read().groupBy("source_file")
    return by_file.agg(
        F.count("*").alias("row_count"),
        F.count_if("is_corrupt").alias("corrupt_count"),
        F.count_distinct("event_id").alias("distinct_event_ids"),
    )


def stream_silver_orders_upsert(
    spark: SparkSession, data_dir: str, waves: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Upsert streaming orders into silver; older versions never overwrite newer ones."""
    job = LiveOrders(create_scratch_lake(spark))
    job.start_from(read_silver_snapshot(spark, data_dir, ORDERS))
    _replay_into_stream(job, data_dir, waves)
    last_ingested_at = F.col("ingestion_timestamp").alias("last_ingested_at")
    return job.orders.read().select(*ORDERS.fields, last_ingested_at)


def stream_daily_sales(
    spark: SparkSession, data_dir: str, waves: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Update daily sales, retracting orders later cancelled, returned or moved to another date."""
    job = LiveDailySales(create_scratch_lake(spark))
    _replay_into_stream(job, data_dir, waves)
    return job.sales.read()


def stream_event_dedup(
    spark: SparkSession, data_dir: str, waves: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Deduplicate valid events, keeping the first ingested row however late duplicates arrive."""
    job = UniqueEvents(create_scratch_lake(spark))
    _replay_into_stream(job, data_dir, waves)
    return job.events.read()


def stream_hourly_event_funnel(
    spark: SparkSession, data_dir: str, waves: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Count events and users by hour and type; count events over three days late separately."""
    job = HourlyFunnel(create_scratch_lake(spark))
    _replay_into_stream(job, data_dir, waves)
    return job.counts.read().drop("day")


def stream_user_visits(
    spark: SparkSession, data_dir: str, waves: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Sessionize events per user with a 30-minute inactivity gap; late events can merge visits."""
    job = UserVisits(create_scratch_lake(spark))
    _replay_into_stream(job, data_dir, waves)
    return job.visits.read().drop("day")


def stream_checkout_purchase_match(
    spark: SparkSession, data_dir: str, waves: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Match each checkout with the purchase that completes it, regardless of arrival order."""
    job = CheckoutMatches(create_scratch_lake(spark))
    _replay_into_stream(job, data_dir, waves)
    return job.matches.read().drop("session_id", "day")


def _replay_into_stream(
    job: LiveOrders | EventStream, data_dir: str, waves: int
) -> None:
    spark, entity = job.lake.spark, job.entity
    input_dir = job.lake.path("bronze", entity.name)
    bronze = read_table(spark, data_dir, f"bronze_{entity.name}")
    for _ in replay_loads(bronze, input_dir, waves):
        job.catch_up(read_bronze_stream(spark, input_dir, entity))
