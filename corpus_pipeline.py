"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage takes (spark, docs, sf_dir), where `sf_dir` holds the tables of `orelake.llm.tables`, and
processes the full output of the previous stage. All stages except the last preserve the columns of
`docs`, including any extra ones; a stage that modifies the text also updates `n_chars`. Empty input
produces empty output.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orelake.functions.text import quoted
from orelake.llm import bpe
from orelake.llm.decontamination import decontaminate
from orelake.llm.language import identify_languages, train_identifier
from orelake.llm.queries import MULTILINGUAL_RANKS
from orelake.llm.secret_scan import redact_secrets
from orelake.llm.simhash import drop_near_duplicates
from orelake.llm.tables import read_documents, read_table
from orelake.llm.vocabularies import resolve_tokenizer_path
from orelake.llm.workers import sanitize_text
from orelake.scratch import materialize
from orelake.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and filter out unknown languages.

    Null texts and texts with no letters are dropped. Unlabelled documents are classified as usual.
    """
    identified = identify_languages(_packed(docs), train_identifier(docs))
    return identified.filter("NOT rejected").select("row.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap and remove long matches from the rest."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return _apply_transform(docs, lambda df: decontaminate(df, benchmark_df))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a redaction marker. No documents are dropped."""
    return _apply_transform(docs, redact_secrets)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids`, `n_tokens` and whether the ids decode back to the text.

    A null text produces no token ids.
    """
    return bpe.round_trip(
        docs.select("doc_id", "text"), resolve_tokenizer_path(MULTILINGUAL_RANKS)
    ).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == sanitize_text("text").cast("binary")).alias(
            "decodes_to_text"
        ),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("secret_scan", mask_secrets),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _packed(docs: DataFrame) -> DataFrame:
    """Select `text` and a `row` struct of all columns, avoiding name collisions with operators."""
    return docs.select("text", F.struct(*map(quoted, docs.columns)).alias("row"))


def _apply_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.expr("if(text <=> row.text, row.n_chars, length(text))")
        )
    return transform(_packed(docs)).select(row.alias("row")).select("row.*")


def main() -> None:
    parser = ArgumentParser(
        description="Turn a snapshot's documents into token ids for training."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_dir", help="a new folder for the result, as Parquet")
    options = parser.parse_args()
    run(build_session("orelake-corpus"), options.data_dir).write.parquet(
        options.output_dir
    )


if __name__ == "__main__":
    main()
