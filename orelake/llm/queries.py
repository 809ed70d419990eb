"""Queries that run each corpus operator on a full snapshot table, given (spark, data_dir).

Large outputs, such as token ids, are returned as digests so that runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orelake.llm import bpe
from orelake.llm.decontamination import find_contamination
from orelake.llm.embeddings import find_near_duplicate_vectors
from orelake.llm.language import identify_languages, train_identifier
from orelake.llm.quality import score_quality
from orelake.llm.secret_scan import SECRET_PATTERNS, find_secrets
from orelake.llm.simhash import find_near_duplicate_groups
from orelake.llm.tables import read_documents, read_table
from orelake.llm.token_counts import count_tokens
from orelake.llm.token_files import read_token_files, write_token_files
from orelake.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from orelake.llm.vocabularies import resolve_tokenizer_path
from orelake.scratch import scratch_folder

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest doc_id in its near-duplicate group."""
    return find_near_duplicate_groups(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% `held_out` split from training."""
    docs = read_documents(spark, data_dir)
    held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    predictions = identify_languages(docs, train_identifier(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of secret pattern matches, plus all `spans`."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        parts = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ],
        F.sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link near-duplicate vectors with the same label and flag the one to keep in each group."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), within="label"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded bytes."""
    docs = read_documents(spark, data_dir)
    ranks_path = resolve_tokenizer_path(MULTILINGUAL_RANKS)
    return bpe.round_trip(docs, ranks_path, packed=True).selectExpr(
        "doc_id",
        "length(token_ids) div 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, and read back each one's offset, length and checksum."""
    output_dir = scratch_folder(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(TRAINING_TOKENIZER)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer_path,
        END_OF_DOCUMENT,
    )
    return read_token_files(spark, output_dir, packed=True).selectExpr(
        "doc_id",
        "start",
        "length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and summarize the matched items."""
    docs = read_documents(spark, data_dir)
    items = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, items).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the URL rules, falling back to host reputation."""
    classified_pages = classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and toxicity, and flag whether to keep it.

    Documents have no URL, so `source` is used as the host and `lang` as the path.
    """
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    return score_quality(
        docs, labels, "source", "lang", ["quality", "toxic"]
    ).selectExpr(
        "*",
        "quality_score >= 0.5 AS is_good",
        "toxic_score > 0.5 AS is_toxic",
        "quality_score >= 0.5 AND toxic_score <= 0.5 AS kept",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag whether it exceeds the context window."""
    token_counts = count_tokens(
        read_documents(spark, data_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return token_counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


QUERIES = (
    simhash_groups,
    document_languages,
    secret_findings,
    embedding_groups,
    bpe_round_trip,
    token_file_round_trip,
    benchmark_overlap,
    url_verdicts,
    document_quality,
    document_token_counts,
)
