"""Read and write a tokenized corpus as seekable token files, for random access in training jobs.

The folder also contains a Parquet table, `manifest`, with one row per file: `file_name`,
`first_id`, `last_id`, `n_documents`, `n_tokens` and `start`, the file's token offset in the corpus.
The manifest is written last, so its presence marks the output as complete. Executors access the
folder through PyArrow's file systems (a shared mount, HDFS, S3, GCS or Azure).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orelake.functions.text import quoted
from orelake.llm.pieces import ID_TYPE, PiecewiseTokenizer, pack_token_ids
from orelake.llm.seekable import FrameReader, FrameWriter
from orelake.llm.vocabularies import JsonTokenizer, encoder
from orelake.llm.workers import (
    batch_by_size,
    cache_per_worker,
    prepare_workers,
    sanitize_text,
)
from orelake.operators.frames import estimated_bytes
from orelake.operators.ordered import with_running_sums
from orelake.scratch import materialize
from orelake.sources.location import Location

INPUT_BYTES_PER_TASK = 16 * 1024 * 1024
DOCUMENTS_PER_FILE = 1_000_000

_MANIFEST = "manifest"
_MAX_TASKS = 200_000
_TOKENS_PER_BATCH = 1_000_000
_FILE_SCHEMA = "file_name string, first_id bigint, last_id bigint, n_documents bigint, n_tokens bigint"
_FRAME_SCHEMA = "file_name string, start bigint, number bigint, doc_id bigint"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    input_bytes_per_task: int = INPUT_BYTES_PER_TASK,
    documents_per_file: int = DOCUMENTS_PER_FILE,
) -> DataFrame:
    """Tokenize each full text, append `end_id`, write to a new folder and return the manifest.

    Documents are stored in ascending order of their integer ids, and file names sort in the same
    order. Texts are range-partitioned by id in a single shuffle, then streamed through the
    tokenizer into the files. Each task attempt uses unique file names, so files orphaned by a lost
    executor never appear in the manifest.

    Null and empty texts are written as just `end_id`. Duplicate rows are all written.
    Rows with the same id are ordered by text hash, and null ids sort last.
    Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    target = Location(docs.sparkSession, folder)
    if target.has_data():
        raise FileExistsError(f"{folder} is not empty")
    target.make_folder()
    prepare_workers(spark)
    tokenizer_json = Path(tokenizer_path).read_bytes()
    write_partition = partial(
        _write_files,
        uri=target.arrow_uri,
        tokenizer=cache_per_worker(spark, encoder, tokenizer_json),
        end_id=end_id,
        id_bytes=(
            2 if max(JsonTokenizer(tokenizer_json).greatest_id(), end_id) < 2**16 else 4
        ),
        documents_per_file=documents_per_file,
    )

    n_partitions = math.ceil(estimated_bytes(docs) / input_bytes_per_task)
    n_partitions = max(
        min(n_partitions, docs.count(), _MAX_TASKS),
        spark.sparkContext.defaultParallelism,
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    file_stats = materialize(
        docs.select(F.col(quoted(id_column)).cast("bigint"), sanitize_text(text_column))
        .toDF("doc_id", "text")
        .repartitionByRange(n_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _FILE_SCHEMA)
    )
    running_totals = with_running_sums(
        file_stats, [], ["file_name"], {"tokens": F.col("n_tokens")}
    )
    manifest = running_totals.selectExpr(
        *file_stats.columns, "running_tokens - n_tokens AS start"
    )
    manifest.write.parquet((target / _MANIFEST).path)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    path = (Location(spark, folder) / _MANIFEST).path
    return spark.read.schema(f"{_FILE_SCHEMA}, start bigint").parquet(path)


def read_token_files(
    spark: SparkSession,
    folder: str,
    requested_ids: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read each document's `doc_id`, `token_ids` and `start`, its token offset in the corpus.

    If `requested_ids` is given (a DataFrame of any size with a `doc_id` column), only the frames
    of those documents are read and decompressed. A frame checksum mismatch fails the job.
    `token_ids` is an array, or little-endian uint32 bytes if `packed` is true.
    """
    prepare_workers(spark)
    uri = Location(spark, folder).arrow_uri
    manifest = read_manifest(spark, folder)
    if requested_ids is not None:
        min_id, max_id = requested_ids.agg(F.min("doc_id"), F.max("doc_id")).first()
        manifest = manifest.filter(
            (F.col("last_id") >= min_id) & (F.col("first_id") <= max_id)
        )
    n_partitions = min(max(manifest.count(), 1), _MAX_TASKS)
    requests = manifest.select("file_name", "start").repartitionByRange(
        n_partitions, "file_name"
    )
    if requested_ids is not None:
        frames = requests.mapInArrow(partial(_list_frames, uri=uri), _FRAME_SCHEMA)
        requests = frames.join(
            requested_ids.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        requests = requests.repartition("file_name").sortWithinPartitions(
            "file_name", "number"
        )
    schema = (
        f"doc_id bigint, start bigint, token_ids {'binary' if packed else 'array<int>'}"
    )
    return requests.mapInArrow(partial(_read_frames, uri=uri, packed=packed), schema)


def _write_files(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    tokenizer: Callable[[], PiecewiseTokenizer],
    end_id: int,
    id_bytes: int,
    documents_per_file: int,
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(uri)
    documents = chain.from_iterable(
        zip(batch["doc_id"].to_pylist(), tokenizer().token_ids(batch["text"]))
        for batch in batches
    )
    for file_index, first_doc in enumerate(documents):
        name = f"tokens-{TaskContext.get().partitionId():06}-{file_index:06}-{uuid4().hex[:12]}.zst"
        with file_system.open_output_stream(
            f"{folder}/{name}", compression=None
        ) as stream:
            writer = FrameWriter(stream, id_bytes)
            for doc_id, token_ids in chain(
                [first_doc], islice(documents, documents_per_file - 1)
            ):
                writer.add(doc_id, np.append(token_ids.values.to_numpy(), end_id))
            writer.finish()
        non_null_ids = [doc_id for doc_id in writer.doc_ids if doc_id is not None] or [
            None
        ]
        yield pa.record_batch(
            {
                "file_name": [name],
                "first_id": pa.array(non_null_ids[:1], pa.int64()),
                "last_id": pa.array(non_null_ids[-1:], pa.int64()),
                "n_documents": [len(writer.doc_ids)],
                "n_tokens": [writer.n_tokens],
            }
        )


def _iter_requests_with_readers(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[tuple[FrameReader, dict[str, object]]]:
    """Yield (reader, request) pairs, reusing the reader for consecutive requests to a file."""
    file_system, folder = FileSystem.from_uri(uri)
    requests = chain.from_iterable(batch.to_pylist() for batch in batches)
    for name, file_requests in groupby(requests, itemgetter("file_name")):
        with file_system.open_input_file(f"{folder}/{name}") as file:
            reader = FrameReader(file)
            yield from ((reader, request) for request in file_requests)


def _list_frames(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    for reader, request in _iter_requests_with_readers(batches, uri):
        n_frames = len(reader.doc_ids)
        file_columns = {
            name: pa.repeat(value, n_frames) for name, value in request.items()
        }
        yield pa.record_batch(
            {**file_columns, "number": np.arange(n_frames), "doc_id": reader.doc_ids}
        )


def _read_frames(
    batches: Iterator[pa.RecordBatch], uri: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    """Read the frame at each request's `number`, or the whole file if `number` is absent."""
    documents = (
        (
            reader.doc_ids[i].as_py(),
            request["start"] + reader.starts[i],
            reader.token_ids(i),
        )
        for reader, request in _iter_requests_with_readers(batches, uri)
        for i in (
            [request["number"]] if "number" in request else range(len(reader.doc_ids))
        )
    )
    for batch in batch_by_size(
        documents, _TOKENS_PER_BATCH, lambda document: len(document[2])
    ):
        doc_ids, offsets, token_ids = zip(*batch)
        flat_ids = np.concatenate(token_ids).astype(ID_TYPE)
        id_lists = pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, token_ids)]), flat_ids
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "start": np.array(offsets),
                "token_ids": pack_token_ids(id_lists) if packed else id_lists,
            }
        )
