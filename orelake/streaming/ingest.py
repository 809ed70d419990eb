"""Streaming ingestion of newly landed files into bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orelake.functions.times import utc_now
from orelake.operators.layout import append_tidily
from orelake.plans.bronze import rows_per_file, with_lineage
from orelake.sources.json_records import JSON_PARSERS
from orelake.sources.location import limit_listing_parallelism
from orelake.sources.raw import Source
from orelake.sources.table import Table
from orelake.streaming.runner import catch_up


def ingest_new_files(source: Source, table: Table, checkpoint_path: str) -> None:
    """Append the JSON files that have landed since the last call, each exactly once.

    The stream's checkpoint tracks processed files, so the bronze table is not scanned for them.
    """
    if source.format not in JSON_PARSERS:
        raise ValueError(f"Only JSON can be streamed; load {source.format} in batches")

    def append_batch(batch_df: DataFrame, write_id: str) -> None:
        now = utc_now()
        bronze_df = with_lineage(batch_df, now)
        partition_labels = [now.date().isoformat()]
        append_tidily(
            table, bronze_df, partition_labels, write_id=write_id, receipt=rows_per_file
        )

    with limit_listing_parallelism(table.spark):
        file_stream = source.scan(table.spark.readStream.schema("value string"))
        catch_up(
            JSON_PARSERS[source.format](file_stream, source),
            checkpoint_path,
            append_batch,
        )
