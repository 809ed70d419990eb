"""Readers for the tables of a corpus snapshot, each stored as NAME.parquet.

documents    doc_id, text, lang, source, n_chars
labels       doc_id, quality, toxic; binary labels for a subset of documents
benchmark    item_id, text; test items that must be excluded from training
embeddings   vec_id, embedding, label
pages        page_id, url, html
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orelake.operators.frames import estimated_bytes
from orelake.sources.dataset import table_path

# Spark's minimum split size for a scan task. This much text takes many seconds to process.
_MIN_SCAN_BYTES = 4 * 1024 * 1024
_MIN_BYTES_PER_TASK = 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if the scan is too small to use all cores."""
    docs = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(docs)
    if 2 * _MIN_BYTES_PER_TASK <= size_bytes < parallelism * _MIN_SCAN_BYTES:
        return docs.repartition(min(parallelism, size_bytes // _MIN_BYTES_PER_TASK))
    return docs
