"""Table maintenance queries: customer erasure and small-file compaction."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orelake.entities import ENTITIES, EVENTS, ORDERS
from orelake.functions.times import utc_now
from orelake.lake import create_scratch_lake
from orelake.operators.frames import union_by_name
from orelake.operators.joins import lookup_join
from orelake.operators.layout import append_tidily, small_files
from orelake.operators.ordered import with_running_sums
from orelake.plans import bronze, gold, silver
from orelake.plans.daily_run import feed_table
from orelake.plans.erasure import LOOKUP, ErasureRequest, ErasureTarget
from orelake.schemas import CUSTOMER_LOOKUP
from orelake.scratch import materialize, scratch_folder
from orelake.session import get_compression_codec, map_concurrently, run_concurrently
from orelake.sources.dataset import TABLE_COLUMNS, read_table
from orelake.sources.table import FILE_PATH_COLUMN, Table, get_parent_folder
from orelake.streaming.runner import read_bronze_stream, catch_up

NUM_APPENDS = 10

_AppendFn = Callable[[Table, DataFrame], object]


def customer_erasure(
    spark: SparkSession, data_dir: str, sales_area: str = "far isles"
) -> DataFrame:
    """Erase a sales area's customers from all layers and return row counts per table."""
    lake = create_scratch_lake(spark)
    lookup_table = lake.table("silver", LOOKUP, CUSTOMER_LOOKUP)
    # Partition by day: partitioning by event type would conflate empty strings with nulls.
    columns = {**TABLE_COLUMNS["stored_events"], "day": "date"}
    events_table = lake.table("silver", "events_by_day", columns, partition_by="day")
    targets = [
        ErasureTarget("stored_orders", lake.silver(ORDERS), ORDERS, feeds_gold=True),
        ErasureTarget("stored_events", events_table, EVENTS, feeds_gold=True),
        *[
            ErasureTarget(f"bronze_{entity.name}", feed_table(lake, entity), entity)
            for entity in ENTITIES
        ],
    ]

    def load_target(target: ErasureTarget) -> None:
        df = read_table(spark, data_dir, target.name)
        if not target.feeds_gold:
            return bronze.bootstrap_table(df, target.table)
        if target.entity is ORDERS:
            silver.adopt(lake, ORDERS, df)
        else:
            events_table.replace(df.withColumn("day", F.to_date("event_timestamp")))
        for table in gold.tables_of(target.entity):
            gold.catch_up(lake, table, utc_now(), df)

    customers = read_table(spark, data_dir, LOOKUP)
    run_concurrently(
        spark,
        lambda: lookup_table.replace(customers),
        lambda: map_concurrently(spark, load_target, targets),
    )
    erasure = ErasureRequest(lake, lookup_table, targets, utc_now())
    erasure.execute(customers.filter(F.col("sales_area") == sales_area))
    return erasure.record()


def lake_auto_compaction(
    spark: SparkSession, data_dir: str, num_appends: int = NUM_APPENDS
) -> DataFrame:
    """Append to three tables (one streamed) with auto-compaction and report small-file counts."""
    lake = create_scratch_lake(spark)
    input_dir = scratch_folder(spark, "deliveries")

    def append_from_stream(table: Table, df: DataFrame) -> None:
        df.write.mode("append").parquet(
            input_dir, compression=get_compression_codec(spark)
        )
        catch_up(
            read_bronze_stream(spark, input_dir, EVENTS),
            lake.path("control", "checkpoints/bronze_events"),
            lambda batch, write_id: append_tidily(table, batch, write_id=write_id),
        )

    def load_and_profile(
        zone: str, name: str, id_column: str, append_fn: _AppendFn, **table_options
    ) -> DataFrame:
        table = lake.table(zone, name, TABLE_COLUMNS[name], **table_options)
        file_stats = _append_in_batches(
            table, read_table(spark, data_dir, name), num_appends, append_fn
        )
        partition_value = (
            F.col(table.partition_by)
            if table.partition_by
            else F.lit(None).cast("string")
        )
        loaded = table.read(with_file=True)
        # Join folders after aggregating so the distinct count does not store a path for every ID.
        folders = loaded.select(
            partition_value.alias("_value"),
            get_parent_folder(FILE_PATH_COLUMN).alias("folder"),
        )
        return (
            loaded.groupBy(partition_value.alias("partition_value"))
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct(id_column).alias("distinct_ids"),
            )
            .join(materialize(folders.distinct()), F.expr("partition_value <=> _value"))
            .join(file_stats, "folder")
            .select(F.lit(name).alias("table_name"), "*")
            .drop("folder", "_value")
        )

    return union_by_name(
        run_concurrently(
            spark,
            lambda: load_and_profile(
                "bronze", "bronze_events", "event_id", append_from_stream
            ),
            lambda: load_and_profile(
                "silver",
                "stored_events",
                "event_id",
                append_tidily,
                partition_by="event_type",
            ),
            lambda: load_and_profile("control", "run_log", "log_id", append_tidily),
        )
    )


def _append_in_batches(
    table: Table, df: DataFrame, num_batches: int, append_fn: _AppendFn
) -> DataFrame:
    """Append a file scan in round-robin batches; return final and peak `small_files` per folder."""
    indexed = df.selectExpr(
        "*", "_metadata.file_path AS _path", "_metadata.row_index AS _index"
    )
    # Derive a global row number from the in-file row index and the row counts of preceding files.
    rows_per_file = materialize(indexed.groupBy("_path").count())
    end_offsets = with_running_sums(
        rows_per_file, [], ["_path"], {"rows": F.col("count")}
    )
    start_offsets = materialize(
        end_offsets.selectExpr("_path", "running_rows - count + 1 AS _first")
    )
    assigned_batch = (F.col("_first") + F.col("_index")) % num_batches
    with_offsets = lookup_join(indexed, start_offsets, "_path")
    batch_stats = []
    for batch_index in range(num_batches):
        append_fn(
            table,
            with_offsets.filter(assigned_batch == batch_index).select(*df.columns),
        )
        batch_stats.append(
            materialize(small_files(table).withColumn("part", F.lit(batch_index)))
        )
    return (
        union_by_name(batch_stats)
        .groupBy("folder")
        .agg(
            F.max_by("small_files", "part").alias("small_files"),
            F.max("small_files").alias("peak_small_files"),
        )
    )
