"""A Parquet table with a declared schema, whose writes are staged, audited and then committed."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orelake.functions.text import quoted
from orelake.functions.times import utc_now
from orelake.operators.frames import (
    conform_to_schema,
    estimated_bytes,
    is_large,
    no_rows,
    union_by_name,
)
from orelake.operators.joins import row_hash
from orelake.operators.quality import make_row_count_audit
from orelake.schemas import Columns, ddl
from orelake.scratch import materialize
from orelake.session import get_compression_codec, in_own_session, run_concurrently
from orelake.sources import partitions, staging
from orelake.sources.location import Location, limit_listing_parallelism

FILE_METADATA_COLUMN = "_file"
FILE_PATH_COLUMN = f"{FILE_METADATA_COLUMN}.file_path"
UNPARTITIONED_LABEL = ""
ENTRIES_PER_WRITE = 20_000

_FILE_LISTING_SCHEMA = {
    "folder": "string",
    "file_path": "string",
    "file_bytes": "bigint",
}
_FILE_METADATA_FIELDS = {
    "file_path": "string",
    "file_size": "bigint",
    "row_index": "bigint",
}
_MIN_TASK_BYTES = 2 * 1024 * 1024
_ADAPTIVE_TASK_BYTES = 32 * 1024 * 1024
_FILES_PER_TASK = 32
_LEAST_FILE_ROWS = 5_000
# Without this, a task sorts all its rows by partition before writing, even for a single partition.
_CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": _FILES_PER_TASK + 1
}


@dataclass(frozen=True)
class WriteOptions:
    """Keyword options for `Table.append` and the `Table.replace` methods.

    audit: called with the rows read back from staging; if it raises, the table is unchanged.
    receipt: summarizes the staged rows into a few metadata rows. These are committed to
        `Table.receipts` atomically with the write, and survive any rewrite of its files.
    write_id: idempotency key. A write whose id is already committed to the table is skipped.
    keep_layout: keep the DataFrame's partitioning instead of repartitioning to size the files.
    few_files: avoid splitting the partitions of a medium-sized write, even if cores stay idle.
    max_rows_per_file: start a new file after this many rows; 0 means no limit.
    """

    audit: Callable[[DataFrame], object] | None = None
    receipt: Callable[[DataFrame], DataFrame] | None = None
    write_id: str | None = None
    keep_layout: bool = False
    few_files: bool = False
    max_rows_per_file: int = 0


@dataclass(frozen=True)
class FileGroup:
    """The files replaced by one write in a series. A folder entry covers all of its files."""

    entries: set[str]
    is_first: bool
    is_last: bool


@dataclass(frozen=True)
class Table:
    """A table stored as a plain Parquet folder. A table that was never written reads as empty.

    Partitions are addressed by their labels (see `sources.partitions`); an unpartitioned table
    has the single label UNPARTITIONED_LABEL. An `evolving` table allows schema evolution: it
    also stores undeclared columns. Writes return the result of their audit.
    """

    spark: SparkSession
    path: str
    columns: Columns
    partition_by: str | None = None
    evolving: bool = False

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> Table:
        """Open a table for maintenance, inferring its schema and partitioning from its files."""
        location = Location(spark, path)
        staging.finish(location)
        partition_folders = [name for name in location.names() if "=" in name]
        if partition_folders and any(
            "=" in name for name in (location / partition_folders[0]).names()
        ):
            raise ValueError(f"{path} is partitioned by more than one column")
        partition_by = (
            partition_folders[0].partition("=")[0] if partition_folders else None
        )
        partition_schema = {partition_by: "string"} if partition_by else {}
        stored_df = cls(spark, path, partition_schema, partition_by).read(
            all_columns=True
        )
        return cls(spark, path, dict(stored_df.dtypes), partition_by)

    @cached_property
    def location(self) -> Location:
        return Location(self.spark, self.path)

    def exists(self) -> bool:
        return self.location.has_data() or bool(
            staging.get_pending_commit_entries(self.location)
        )

    def partition_label(self) -> Column:
        """Return an expression for each row's partition label."""
        if self.partition_by is None:
            return F.lit(UNPARTITIONED_LABEL)
        return partitions.get_row_partition_label(
            self.partition_by, self._has_text_partitions
        )

    def labels_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition labels of `rows`: one short string per partition."""
        partition_values_df = rows.select(
            self.partition_by or F.lit(UNPARTITIONED_LABEL)
        ).distinct()
        return {
            label
            for (label,) in partition_values_df.select(self.partition_label()).collect()
        }

    def read(
        self,
        labels: Collection[str] | None = None,
        *,
        all_columns: bool = False,
        with_file: bool = False,
    ) -> DataFrame:
        """Read the table, or only the given partitions without listing the others.

        `all_columns` adds undeclared columns, at the cost of reading every file's footer.
        `with_file` adds the FILE_METADATA_COLUMN struct: file_path, file_size and row_index.
        """
        listings = staging.get_pending_commit_entries(self.location)
        if not listings and labels is None and self.location.exists():
            return self._scan(self.location, None, all_columns, with_file)
        listings = listings or [(self.location, self.location.names())]
        return union_by_name(
            self._scan(folder, self._among(entries, labels), all_columns, with_file)
            for folder, entries in listings
        )

    def read_portion(self, file_group: FileGroup, with_file: bool = False) -> DataFrame:
        """Read only the files in `file_group`."""
        return self._scan(self.location, file_group.entries, self.evolving, with_file)

    def folders(self, labels: Collection[str] | None = None) -> list[Location]:
        """Return the data folders of the table, or of the given partitions."""
        if self.partition_by is None:
            return [self.location] if self.location.has_data() else []
        return [
            self.location / name for name in self._among(self.location.names(), labels)
        ]

    def files(self, labels: Collection[str] | None = None) -> DataFrame:
        """List each file's folder, file_path and file_bytes without opening it."""
        if not (paths := [folder.path for folder in self.folders(labels)]):
            return no_rows(self.spark, _FILE_LISTING_SCHEMA)
        with limit_listing_parallelism(self.spark):
            roots = self.path if labels is None else paths
            listing_df = self.spark.read.load(
                roots, "binaryFile", recursiveFileLookup=True
            )
        folder = get_parent_folder("_metadata.file_path")
        return listing_df.select(folder, "_metadata.file_path", "length").toDF(
            *_FILE_LISTING_SCHEMA
        )

    def portions(self, files_df: DataFrame) -> Iterator[FileGroup]:
        """Split the rows of `files()` flagged by an `is_chosen` column into one or more file groups.

        A fully selected partition collapses to one entry. The driver holds only one group of up
        to ENTRIES_PER_WRITE entries at a time, regardless of the number of files.
        """
        entry = F.substring_index("file_path", "/", -2 if self.partition_by else -1)
        if self.partition_by:
            is_fully_selected = F.bool_and("is_chosen").over(
                Window.partitionBy("folder")
            )
            entry = F.when(
                is_fully_selected, F.substring_index(entry, "/", 1)
            ).otherwise(entry)
        entries_df = (
            files_df.withColumn("entry", entry)
            .filter("is_chosen")
            .select("entry")
            .distinct()
        )

        def fetch_page(start_entry: str) -> list[str]:
            remaining_df = entries_df.filter(F.col("entry") >= start_entry).orderBy(
                "entry"
            )
            return [
                name for (name,) in remaining_df.limit(ENTRIES_PER_WRITE + 1).collect()
            ]

        page, is_first = fetch_page(""), True
        if len(page) > ENTRIES_PER_WRITE:
            entries_df = materialize(entries_df)
        while len(page) > ENTRIES_PER_WRITE:
            yield FileGroup(set(map(unquote, page[:-1])), is_first, is_last=False)
            page, is_first = fetch_page(page[-1]), False
        yield FileGroup(set(map(unquote, page)), is_first, is_last=True)

    def portions_with(self, rows: DataFrame) -> Iterator[FileGroup]:
        """Return file groups for the files listed in the `file_path` column of `rows`."""
        selected_files_df = rows.selectExpr("file_path", "true AS is_chosen").distinct()
        return self.portions(
            self.files().join(selected_files_df, "file_path", "left").fillna(False)
        )

    def receipts(self, columns: Columns) -> DataFrame | None:
        """Read the receipts of all completed writes, or return None if there are none."""
        pattern = staging.receipts(self.location)
        if not pattern.has_matches():
            return None
        with limit_listing_parallelism(self.spark):
            return self.spark.read.schema(ddl(columns)).parquet(pattern.path)

    def exclusively(self) -> AbstractContextManager:
        """Return a lock that prevents the application's other threads from modifying the table."""
        return staging.get_table_lock(self.location)

    def recover(self) -> None:
        """Complete an interrupted write. Call this before a read-modify-write."""
        staging.finish(self.location)

    def expired(self, retention: timedelta = timedelta(days=7)) -> list[str]:
        """List folders replaced or abandoned more than `retention` ago, which may be deleted."""
        cutoff = utc_now() - retention
        replaced_folders = staging.list_replaced_folders(self.location, cutoff)
        return replaced_folders + staging.list_abandoned_writes(self.location, cutoff)

    def laid_out(self, rows: DataFrame) -> DataFrame:
        """Repartition `rows`, which must be cheap to read twice, for a write with `keep_layout`.

        The shuffle is skipped if tasks already write many rows to only a few partitions each.
        """
        rows = conform_to_schema(rows, self.columns, keep_others=self.evolving)
        if is_large(rows):
            partition_columns = [self.partition_by] if self.partition_by else []
            grouped_by_file = rows.withColumn("_task", F.spark_partition_id()).groupBy(
                "_task", *partition_columns
            )
            aggregates = F.count_distinct("_task"), F.count("*"), F.avg("_rows")
            num_tasks, num_files, avg_file_rows = (
                grouped_by_file.agg(F.count("*").alias("_rows"))
                .agg(*aggregates)
                .first()
            )
            if (
                0 < num_files <= num_tasks * _FILES_PER_TASK
                and avg_file_rows >= _LEAST_FILE_ROWS
            ):
                return rows
        return _repartition_for_write(rows, self.partition_by, few_files=False)

    def append(self, rows: DataFrame, **options):
        """Append `rows` to the table."""
        self.recover()
        return self._write(rows, set(), WriteOptions(**options))

    def replace(self, rows: DataFrame, **options):
        """Overwrite the whole table with `rows`, which may be derived from the table itself."""
        self.recover()
        return self._write(rows, self.location.names(), WriteOptions(**options))

    def replace_partitions(self, rows: DataFrame, labels: Collection[str], **options):
        """Overwrite the given partitions with `rows`, dropping any that receive no rows."""
        self.recover()
        entries_to_replace = self._among(self.location.names(), labels)
        return self._write(
            rows, entries_to_replace, WriteOptions(**options), confined_to=labels
        )

    def replace_portion(self, rows: DataFrame, file_group: FileGroup, **options):
        """Replace the files in `file_group` with `rows`, which may belong to any partition."""
        self.recover()
        return self._write(rows, file_group.entries, WriteOptions(**options))

    def replace_where(self, rows: DataFrame, condition: Column, **options) -> None:
        """Replace the rows matching `condition` with `rows`, rewriting only the affected files.

        If the rewrite spans several file groups, `rows` are written with the last one. Retry
        the call if it is interrupted.
        """
        self.recover()
        matching_files_df = (
            self.read(with_file=True).filter(condition).select(FILE_PATH_COLUMN)
        )
        for file_group in self.portions_with(matching_files_df):
            retained_df = self.read_portion(file_group).filter(
                ~condition.eqNullSafe(True)
            )
            output_df = (
                union_by_name([retained_df, rows])
                if file_group.is_last
                else retained_df
            )
            self.replace_portion(
                output_df,
                file_group,
                audit=make_row_count_audit(output_df.count()),
                **options,
            )

    def hand_over_unused(self, folder: str) -> None:
        """Move replaced and abandoned files to `folder`, leaving only live data in the table."""
        self.recover()
        staging.hand_over_unused(self.location, Location(self.spark, folder))

    @property
    def _has_text_partitions(self) -> bool:
        return self.columns.get(self.partition_by) == "string"

    @staticmethod
    def _among(entries: set[str], labels: Collection[str] | None) -> set[str]:
        if labels is None:
            return entries
        return {
            entry
            for entry in entries
            if partitions.parse_partition_label(entry) in labels
        }

    def _scan(
        self,
        folder: Location,
        entries: set[str] | None,
        all_columns: bool = False,
        with_file: bool = False,
    ) -> DataFrame:
        columns = dict(self.columns)
        paths = (
            [folder.path]
            if entries is None
            else [(folder / entry).path for entry in sorted(entries)]
        )
        if entries is None and (all_columns or self._has_text_partitions):
            entries = folder.names()
        if entries is not None and not entries:
            metadata_type = f"struct<{ddl(_FILE_METADATA_FIELDS)}>"
            return no_rows(
                self.spark,
                (
                    {**columns, FILE_METADATA_COLUMN: metadata_type}
                    if with_file
                    else columns
                ),
            )

        has_hashed_partitions = self._has_text_partitions and any(
            map(partitions.is_under_digest, entries)
        )
        with limit_listing_parallelism(self.spark):
            reader = self.spark.read.option("basePath", folder.path)
            if all_columns:
                stored_df = reader.parquet(*paths, mergeSchema=True).drop(
                    partitions.FULL_VALUE_COLUMN
                )
                columns.update(
                    {
                        name: dtype
                        for name, dtype in stored_df.dtypes
                        if name not in columns
                    }
                )
            if has_hashed_partitions:
                columns[partitions.FULL_VALUE_COLUMN] = "string"
            df = reader.schema(ddl(columns)).parquet(*paths)

        projection = [quoted(name) for name in columns]
        if with_file:
            projection.append(
                F.struct(
                    *[f"_metadata.{name}" for name in _FILE_METADATA_FIELDS]
                ).alias(FILE_METADATA_COLUMN)
            )
        df = df.select(*projection)
        return (
            partitions.decode_partition_values(df, self.partition_by)
            if has_hashed_partitions
            else df
        )

    def _write(
        self,
        rows: DataFrame,
        entries_to_replace: set[str],
        options: WriteOptions,
        confined_to: Collection[str] | None = None,
    ):
        if options.write_id and staging.is_write_committed(
            self.location, options.write_id
        ):
            return None
        stage = staging.new_staging_location(self.location)
        staged_files = stage / staging.NEW_FILES_DIR
        self._write_files(rows, staged_files.path, options)
        if confined_to is not None:
            staged_entries = staged_files.names()
            if unexpected_partitions := staged_entries - self._among(
                staged_entries, confined_to
            ):
                raise ValueError(
                    f"Rows lie outside the partitions to replace: {sorted(unexpected_partitions)}"
                )
        audit_result = (
            self._inspect(stage, options) if options.audit or options.receipt else None
        )

        write_id = options.write_id or stage.path.rpartition("/")[2]
        staging.commit(self.location, stage, write_id, entries_to_replace)
        return audit_result

    def _inspect(self, stage: Location, options: WriteOptions):
        staged_df = self._scan(stage / staging.NEW_FILES_DIR, None)
        receipt_path = stage / staging.RECEIPT
        audit_result, _ = run_concurrently(
            self.spark,
            lambda: options.audit and options.audit(staged_df),
            lambda: options.receipt
            and options.receipt(staged_df).write.parquet(receipt_path.path),
        )
        return audit_result

    def _write_files(self, rows: DataFrame, path: str, options: WriteOptions) -> None:
        rows = conform_to_schema(rows, self.columns, keep_others=self.evolving)
        if not options.keep_layout:
            rows = _repartition_for_write(rows, self.partition_by, options.few_files)
        if self._has_text_partitions:
            rows = partitions.encode_partition_values(rows, self.partition_by)
        use_concurrent_writers = self.partition_by and is_large(rows)
        with (
            in_own_session(rows, _CONCURRENT_WRITER_SETTINGS)
            if use_concurrent_writers
            else nullcontext(rows)
        ) as rows:
            writer = rows.write.option("maxRecordsPerFile", options.max_rows_per_file)
            writer.parquet(
                path,
                partitionBy=self.partition_by,
                compression=get_compression_codec(self.spark),
            )


def get_parent_folder(file_path: Column | str) -> Column:
    return F.regexp_extract(file_path, "^.*/", 0)


def _repartition_for_write(
    rows: DataFrame, folder: str | None, few_files: bool
) -> DataFrame:
    """Size output files in the query plan, so that concurrent writes share no session config.

    Adaptive query execution coalesces small partitions and splits skewed ones. However, it would
    run a medium-sized write in one or two tasks, where opening files costs more than writing rows.
    """
    if folder is None:
        return rows.hint("rebalance")
    size_bytes = estimated_bytes(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if size_bytes <= 2 * _MIN_TASK_BYTES:
        return rows.repartition(num_cores, folder)
    if size_bytes <= num_cores * _ADAPTIVE_TASK_BYTES and not few_files:
        num_tasks = min(num_cores, size_bytes // _MIN_TASK_BYTES + 1)
        return rows.repartitionByRange(num_tasks, folder, row_hash(rows))
    return rows.hint("rebalance", folder)
