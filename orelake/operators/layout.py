"""File layout operations: file sizing, small-file compaction, and Z-order clustering."""

from __future__ import annotations

import logging
import math
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from orelake.operators.frames import estimated_bytes, from_records, union_by_name
from orelake.operators.joins import lookup_join, row_hash
from orelake.operators.ordered import find_cuts
from orelake.operators.quality import QualityError
from orelake.scratch import materialize
from orelake.session import map_concurrently, task_count
from orelake.sources.table import (
    FILE_METADATA_COLUMN,
    FILE_PATH_COLUMN,
    FileGroup,
    Table,
    get_parent_folder,
)

logger = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024
MAX_SMALL_FILES = 4

_MAX_RANK_BITS = 12
_ENTRIES_WORTH_A_JOB = 32
_LEAST_DIRECT_BYTES = 1024 * 1024
_MOST_DIRECT_RUNS = 128


@dataclass(frozen=True)
class CompactionResult:
    """File and folder counts from a `compact` run."""

    files_before: int
    files_after: int
    folders_rewritten: int


def write_sized(
    table: Table,
    rows: DataFrame,
    max_rows_per_file: int,
    apart_by: Sequence[str] = (),
    identity: Sequence[str] = (),
) -> None:
    """Overwrite `table` with files of at most `max_rows_per_file` rows, handling partition skew.

    Each partition gets one writer task per file it needs, and each task writes at most one
    partial file, so no partition has more than twice the minimum number of files. Rows with
    different `apart_by` values never share a file. Rows are assigned to tasks by hashing the
    `identity` columns (default: all columns), which should distinguish even duplicate rows.
    """
    batch_key = F.struct(table.partition_label().alias("label"), *apart_by)
    distribution_hash = F.xxhash64(*identity) if identity else row_hash(rows)
    rows = rows.withColumns({"_batch": batch_key, "_spread": distribution_hash})
    num_writers = F.least(
        F.ceil(F.count("*") / max_rows_per_file), F.lit(task_count(table.spark))
    )
    writer_counts_df = materialize(
        rows.groupBy("_batch").agg(num_writers.alias("_writers"))
    )
    repartitioned_df = _distribute_to_writers(rows, writer_counts_df)
    table.replace(
        repartitioned_df, keep_layout=True, max_rows_per_file=max_rows_per_file
    )


def compact(
    table: Table, target_file_bytes: int = TARGET_FILE_BYTES, tolerated_surplus: int = 0
) -> CompactionResult:
    """Compact each folder's small files in place, without reading well-sized files.

    A folder is skipped unless compaction reduces its file count by more than `tolerated_surplus`.
    Merged files compress better, so output files that are still too small are compacted again.
    """
    file_size = F.col("file_bytes")
    fits_one_file = F.sum(file_size).over(_folder_window()) <= target_file_bytes
    is_candidate = (2 * file_size < target_file_bytes) | fits_one_file

    def flag_files(files_df: DataFrame) -> DataFrame:
        target_count = F.ceil(
            F.sum("fragment_bytes").over(_folder_window()) / target_file_bytes
        )
        needs_compaction = (
            F.count("fragment_bytes").over(_folder_window())
            > target_count + tolerated_surplus
        )
        files_df = files_df.withColumn(
            "fragment_bytes", F.when(is_candidate, file_size)
        )
        return files_df.withColumn(
            "is_chosen", F.isnotnull("fragment_bytes") & needs_compaction
        )

    return _compact(table, flag_files, target_file_bytes)


def auto_compact(
    table: Table,
    labels: Collection[str] | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact the small files in each folder that has more than MAX_SMALL_FILES of them.

    A file is small if it is under half the target size. Other files and folders are unchanged.
    Pass the partitions that may have grown as `labels` to avoid listing the whole table.
    """
    is_small = 2 * F.col("file_bytes") < target_file_bytes

    def flag_files(files_df: DataFrame) -> DataFrame:
        needs_compaction = F.count_if(is_small).over(_folder_window()) > MAX_SMALL_FILES
        return files_df.withColumn("is_chosen", is_small & needs_compaction)

    with table.exclusively():
        table.recover()
        while entries := _try_list_files_to_compact(table, labels, target_file_bytes):
            _rewrite_files(
                table,
                FileGroup(entries, is_first=True, is_last=True),
                target_file_bytes,
            )
        if entries is None:
            _compact(table, flag_files, target_file_bytes, labels)


def append_tidily(
    table: Table, rows: DataFrame, labels: Collection[str] | None = None, **options
) -> object:
    """Run `Table.append`, then `auto_compact`, so the table needs no separate compaction job."""
    result = table.append(rows, few_files=True, **options)
    auto_compact(table, labels)
    return result


def small_files(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Return the `small_files` count per `folder`, using the same threshold as `auto_compact`."""
    is_small = 2 * F.col("file_bytes") < target_file_bytes
    small_file_count = F.count_if(is_small).cast("int").alias("small_files")
    return table.files().groupBy("folder").agg(small_file_count)


def write_clustered(
    table: Table,
    rows: DataFrame,
    columns: Sequence[str],
    min_files: int = 1,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Overwrite `table` with `rows` in Z-order to enable data skipping on any of `columns`.

    The Z-order curve interleaves column ranks rather than raw values. This supports any data
    type and prevents outliers and skewed values from dominating a dimension.
    """
    if not columns:
        raise ValueError("Name at least one column to cluster on")
    row_count = rows.count()
    num_files = max(min_files, math.ceil(estimated_bytes(rows) / target_file_bytes))
    bits_needed = math.ceil(math.log2(num_files) / len(columns)) + 3
    bits = min(bits_needed, _MAX_RANK_BITS, 62 // len(columns))

    ranked_df = rows.withColumn("_tie_break", row_hash(rows))
    find_bounds = partial(find_cuts, ranked_df, [], slices=2**bits, row_count=row_count)
    column_bounds = map_concurrently(
        table.spark, find_bounds, [[name, "_tie_break"] for name in columns]
    )
    ranks = {}
    for axis, boundaries in enumerate(column_bounds):
        rank_column = f"_rank_{axis}"
        ranked_df = boundaries.number(ranked_df, rank_column)
        ranks[rank_column] = F.floor(
            F.col(rank_column) * 2**bits / (len(boundaries.rows) + 1)
        )
    partition_columns = [table.partition_by] if table.partition_by else []
    sort_columns = [*partition_columns, "_position", columns[0], "_tie_break"]
    clustered_df = (
        ranked_df.withColumns(ranks)
        .withColumn("_position", _interleave_bits(list(ranks), bits))
        .repartitionByRange(num_files, *sort_columns)
        .sortWithinPartitions(*sort_columns)
        .drop("_position", "_tie_break", *ranks)
    )
    check_row_count = partial(_require_row_count, expected=row_count)
    table.replace(clustered_df, keep_layout=True, audit=check_row_count)


def cluster(table: Table, columns: Sequence[str], **sizing_options) -> None:
    """Rewrite `table` in place in Z-order using `write_clustered`."""
    table.recover()
    write_clustered(
        table, table.read(all_columns=table.evolving), columns, **sizing_options
    )


def read_with_file_numbers(table: Table) -> DataFrame:
    """Read the table and add `file_no`, the 1-based index of each row's file within its folder."""
    df = table.read(with_file=True).withColumn("file_path", F.col(FILE_PATH_COLUMN))
    file_no = F.row_number().over(
        Window.partitionBy(get_parent_folder("file_path")).orderBy("file_path")
    )
    file_numbers_df = df.select("file_path").distinct().withColumn("file_no", file_no)
    return lookup_join(df, file_numbers_df, "file_path").select(
        *table.columns, "file_no"
    )


def file_statistics(table: Table) -> DataFrame:
    """Return row_count, file_count and largest_file_rows for each partition."""
    per_file_df = (
        table.read(with_file=True).groupBy(table.partition_by, FILE_PATH_COLUMN).count()
    )
    return per_file_df.groupBy(table.partition_by).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("file_count"),
        F.max("count").alias("largest_file_rows"),
    )


def _folder_window() -> WindowSpec:
    return Window.partitionBy("folder")


def _try_list_files_to_compact(
    table: Table, labels: Collection[str] | None, target_file_bytes: int
) -> set[str] | None:
    """List the files for `auto_compact` on the driver, or return None if a Spark job is needed."""
    folders, entries = table.folders(labels), set()
    if len(folders) > _ENTRIES_WORTH_A_JOB:
        return None
    for folder in folders:
        names = folder.names()
        if len(names) > _ENTRIES_WORTH_A_JOB:
            return None
        files = (
            [folder / name for name in names] if len(names) > MAX_SMALL_FILES else []
        )
        small_file_paths = [
            file.path for file in files if 2 * file.size() < target_file_bytes
        ]
        if len(small_file_paths) > MAX_SMALL_FILES:
            entries.update(
                path.removeprefix(f"{table.location.path}/")
                for path in small_file_paths
            )
    return entries


def _compact(
    table: Table,
    flag_files: Callable[[DataFrame], DataFrame],
    target_file_bytes: int,
    labels: Collection[str] | None = None,
) -> CompactionResult:
    """Compact the files that `flag_files` marks as `is_chosen`, repeating until none are marked."""
    file_counts, rewritten_folders = [], set()
    with table.exclusively():
        table.recover()
        while True:
            files_df = flag_files(table.files(labels))
            folder_stats = (
                files_df.groupBy("folder")
                .agg(F.count("*"), F.bool_or("is_chosen"))
                .collect()
            )
            file_counts.append(sum(count for _, count, _ in folder_stats))
            folders_to_compact = {
                folder for folder, _, has_flagged in folder_stats if has_flagged
            }
            if not folders_to_compact:
                break
            for file_group in table.portions(files_df):
                _rewrite_files(table, file_group, target_file_bytes)
            rewritten_folders |= folders_to_compact
    logger.info(
        "Compacted %s from %d files to %d", table.path, file_counts[0], file_counts[-1]
    )
    return CompactionResult(file_counts[0], file_counts[-1], len(rewritten_folders))


def _rewrite_files(table: Table, file_group: FileGroup, target_file_bytes: int) -> None:
    """Rewrite a file group, replacing the original files only if the row counts match.

    In larger folders, each task coalesces a range of input files into one output file without a
    shuffle. Each range adds a scan to the query plan, so the other folders are shuffled instead.
    """
    df, path = table.read_portion(file_group, with_file=True), F.col(FILE_PATH_COLUMN)
    groups = _plan_file_groups(table, df, target_file_bytes)
    coalesce_folders = {
        group.folder for group in groups if group.folder_bytes >= _LEAST_DIRECT_BYTES
    }
    coalesce_folders -= {group.folder for group in groups[_MOST_DIRECT_RUNS:]}
    output_dfs = [
        df.filter(path.between(group.first, group.last))
        .drop(FILE_METADATA_COLUMN)
        .coalesce(1)
        for group in groups
        if group.folder in coalesce_folders
    ]
    if output_dfs:
        # Add an empty scan so Spark does not run a union of single-partition inputs as one task.
        output_dfs.append(df.filter(path == "").drop(FILE_METADATA_COLUMN))
        df = df.filter(~get_parent_folder(path).isin(sorted(coalesce_folders)))
    writer_counts = Counter(
        group.label for group in groups if group.folder not in coalesce_folders
    )
    if writer_counts or not output_dfs:
        output_dfs.append(_repartition_by_folder(table, df, writer_counts))
    check_row_count = partial(
        _require_row_count, expected=sum(group.rows for group in groups)
    )
    table.replace_portion(
        union_by_name(output_dfs), file_group, keep_layout=True, audit=check_row_count
    )


def _plan_file_groups(
    table: Table, rows: DataFrame, target_file_bytes: int
) -> list[Row]:
    """Split each folder's files into balanced groups, one per output file, largest folder first."""
    label = table.partition_label().alias("label")
    size = F.col("file_size")
    per_file_df = rows.groupBy(
        label, FILE_PATH_COLUMN, f"{FILE_METADATA_COLUMN}.file_size"
    ).count()
    folder_bytes = F.sum(size).over(_folder_window())
    midpoint_offset = F.sum(size).over(_folder_window().orderBy("file_path")) - size / 2
    group_id = F.floor(
        midpoint_offset / folder_bytes * F.ceil(folder_bytes / target_file_bytes)
    )
    path_bounds = F.min("file_path").alias("first"), F.max("file_path").alias("last")
    groups_df = (
        per_file_df.withColumn("folder", get_parent_folder("file_path"))
        .withColumns({"folder_bytes": folder_bytes, "run": group_id})
        .groupBy("folder", "label", "folder_bytes", "run")
        .agg(*path_bounds, F.sum("count").alias("rows"))
    )
    return sorted(
        groups_df.collect(), key=lambda group: (-group.folder_bytes, group.first)
    )


def _repartition_by_folder(
    table: Table, rows: DataFrame, writer_counts: Mapping[str, int]
) -> DataFrame:
    """Shuffle each table partition's rows across the number of tasks given in `writer_counts`."""
    rows = rows.withColumn("_batch", F.struct(table.partition_label().alias("label")))
    if all(count == 1 for count in writer_counts.values()):
        num_tasks = min(len(writer_counts) or 1, task_count(table.spark))
        return (
            rows.drop(FILE_METADATA_COLUMN)
            .repartition(num_tasks, "_batch")
            .drop("_batch")
        )
    records = [
        {"_batch": {"label": label}, "_writers": count}
        for label, count in writer_counts.items()
    ]
    schema = {"_batch": "struct<label: string>", "_writers": "int"}
    rows = rows.withColumn("_spread", F.xxhash64(FILE_METADATA_COLUMN)).drop(
        FILE_METADATA_COLUMN
    )
    return _distribute_to_writers(rows, from_records(table.spark, records, schema))


def _distribute_to_writers(rows: DataFrame, writer_counts_df: DataFrame) -> DataFrame:
    """Distribute each `_batch` of rows across its `_writers` tasks using the `_spread` hash.

    A folder's writers get consecutive partition IDs. With hash partitioning, two writers could
    collide and have their output files merged.
    """
    per_folder_df = writer_counts_df.groupBy("_batch.label").agg(
        F.sum("_writers").alias("writers")
    )
    max_writers, total_writers = per_folder_df.agg(
        F.max("writers"), F.sum("writers")
    ).first()
    num_tasks = max(
        max_writers or 1, min(total_writers or 1, task_count(rows.sparkSession))
    )

    folder_window = Window.partitionBy("_batch.label").orderBy("_batch")
    last_writer = F.pmod(F.xxhash64("_batch.label"), num_tasks) + F.sum(
        "_writers"
    ).over(folder_window)
    partition_id = F.pmod(
        F.col("_last_writer") - F.pmod("_spread", "_writers"), num_tasks
    )
    return (
        lookup_join(
            rows, writer_counts_df.withColumn("_last_writer", last_writer), "_batch"
        )
        .repartitionById(num_tasks, partition_id.cast("int"))
        .drop("_batch", "_spread", "_writers", "_last_writer")
    )


def _interleave_bits(column_names: Sequence[str], bits: int) -> Column:
    terms = [
        f"shiftleft(shiftright({name}, {bit}) & 1, {bit * len(column_names) + axis})"
        for bit in range(bits)
        for axis, name in enumerate(reversed(column_names))
    ]
    return F.expr(" | ".join(terms))


def _require_row_count(written: DataFrame, expected: int) -> None:
    actual = written.count()
    if actual != expected:
        raise QualityError(
            f"Row count check FAILED: rewrote {expected} rows as {actual}"
        )
