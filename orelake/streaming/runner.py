"""Run a stream until all available data is processed, with exactly-once writes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orelake.entities import Entity
from orelake.schemas import LINEAGE, as_text, ddl
from orelake.scratch import scratch_scope

BatchHandler = Callable[[DataFrame, str], None]


def read_bronze_stream(spark: SparkSession, path: str, entity: Entity) -> DataFrame:
    """Read the bronze Parquet files under `path` as a stream."""
    schema = ddl({**as_text(entity.fields), **LINEAGE})
    return spark.readStream.schema(schema).parquet(path, recursiveFileLookup=True)


def catch_up(stream: DataFrame, checkpoint_path: str, handler: BatchHandler) -> None:
    """Process all data that has arrived since the checkpoint at `checkpoint_path`, then stop.

    `handler` receives each micro-batch and a write id. Spark replays an interrupted batch with
    the same id, so passing it to each table write makes that write idempotent.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope():
            handler(batch_df, f"stream-{query_id}-{batch_id}")

    writer = stream.writeStream.foreachBatch(process_batch).trigger(availableNow=True)
    query = writer.start(checkpointLocation=checkpoint_path)
    try:
        query.awaitTermination()
    finally:
        query.stop()
