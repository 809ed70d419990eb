"""Interpolated Kneser-Ney character models (Chen and Goodman 1998), estimated with Spark.

    P(c | context) = weight(context + c) + backoff(context) * P(c | shorter context)

`weight` is the n-gram's discounted count divided by its context's total count, and `backoff` is
the context's remaining probability mass. Lower orders use continuation counts: the number of
distinct symbols that precede the n-gram. The base case is a uniform distribution over all code
points.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orelake.llm.letter_grams import (
    ALPHABET_SIZE,
    code_points,
    iter_ngram_blocks,
    hash_ngrams,
)
from orelake.llm.lookups import join_lookup_table
from orelake.llm.workers import as_list, batch_by_size, prepare_workers
from orelake.scratch import materialize

_COUNTS_PER_BATCH = 500_000
_BANDS_PER_DOUBLING = 8


@dataclass(frozen=True)
class HashArray:
    """A mapping from n-gram hash to value, using binary search and 12 bytes per entry."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, values: np.ndarray) -> HashArray:
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """A character n-gram model for one language. `symbols` is its vocabulary size."""

    weights: HashArray
    backoffs: HashArray
    symbols: int

    @classmethod
    def of(cls, entries: pa.Table) -> CharacterModel:
        """Build a model from the `gram` and `weight` columns of n-grams of all orders."""
        lengths = pc.utf8_length(entries["gram"]).to_numpy()
        ngram_hashes, context_hashes = np.empty((2, len(entries)), np.uint64)
        for length in np.unique(lengths):
            concatenated = "".join(
                entries["gram"].filter(lengths == length).to_pylist()
            )
            codes = code_points(concatenated).reshape(-1, length)
            ngram_hashes[lengths == length] = hash_ngrams(codes)
            context_hashes[lengths == length] = hash_ngrams(codes[:, :-1])
        weights = entries["weight"].to_numpy()
        context_hashes, context_indices = np.unique(context_hashes, return_inverse=True)
        backoffs = np.maximum(
            1 - np.bincount(context_indices, weights), np.finfo(float).eps
        )
        vocab_size = int((lengths == 1).sum())
        return cls(
            HashArray.of(ngram_hashes, weights),
            HashArray.of(context_hashes, backoffs),
            vocab_size,
        )


def ngram_probabilities(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, for each model, the probability of every n-gram's last symbol given its context."""
    hashes_by_order = []
    for start in reversed(range(ngrams.shape[1])):
        hashes, first_indices, inverse = np.unique(
            hash_ngrams(ngrams[:, start:]), return_index=True, return_inverse=True
        )
        hashes_by_order.append(
            (hashes, hash_ngrams(ngrams[first_indices, start:-1]), inverse)
        )
    for model in models:
        probs = np.full(len(ngrams), 1 / ALPHABET_SIZE)
        for hashes, context_hashes, inverse in hashes_by_order:
            probs *= model.backoffs.get(context_hashes, 1)[inverse]
            probs += model.weights.get(hashes, 0)[inverse]
        yield probs


def cross_entropies(
    models: Sequence[CharacterModel], texts: Sequence[str], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return full-text cross-entropies in bits per symbol (texts x models) and per-text symbol counts."""
    total_bits = np.zeros((len(models), len(texts)))
    symbol_counts = np.zeros(len(texts), np.int64)
    for block in iter_ngram_blocks(texts, order):
        np.add.at(symbol_counts, block.owners, block.lengths)
        offsets = block.lengths.cumsum() - block.lengths
        for model_bits, probs in zip(
            total_bits, ngram_probabilities(models, block.grams)
        ):
            surprisals = (-np.log2(probs)).take(block.occurrences)
            np.add.at(model_bits, block.owners, np.add.reduceat(surprisals, offsets))
    return (total_bits / np.maximum(symbol_counts, 1)).T, symbol_counts


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Return partial `frequency` counts by `model` and `gram` from string columns `model` and `text`."""
    prepare_workers(texts.sparkSession)
    return texts.select("model", "text").mapInArrow(
        partial(_count, order=order), "model string, gram string, frequency bigint"
    )


def estimate_models(
    counts: DataFrame, order: int, max_entries: int
) -> dict[str, CharacterModel]:
    """Estimate models from `count_ngrams` output, keeping at most `max_entries` n-grams in total.

    Totals and discounts are computed before pruning. A model that exceeds its equal share of the
    entries has its rarest n-grams pruned, and their probability mass goes to the next lower order.
    """
    ngrams = materialize(_count_all_orders(counts, order))
    band = F.floor(_BANDS_PER_DOUBLING * F.log2("frequency")).alias("band")
    ngrams = ngrams.select("*", F.length("gram").alias("length"), band)
    joined = join_lookup_table(
        ngrams, _discounts_and_cutoffs(ngrams, max_entries), ["model", "length", "band"]
    )
    # Window partitions are bounded: a context has at most one n-gram per code point.
    context_window = Window.partitionBy("model", F.expr("left(gram, length - 1)"))
    weight = (F.col("count") - F.col("discount")) / F.sum("count").over(context_window)
    entries = (
        joined.withColumn("weight", weight)
        .filter("fits")
        .select("model", "gram", "weight")
    )
    entries = entries.toArrow()
    return {
        model: CharacterModel.of(
            entries.filter(pc.field("model") == model).sort_by("gram")
        )
        for model in sorted(entries["model"].unique().to_pylist())
    }


def _count(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    def iter_block_counts() -> Iterator[pa.Table]:
        for batch in batches:
            texts_by_model = defaultdict(list)
            for model, text in zip(*map(as_list, batch.columns)):
                texts_by_model[model].append(text)
            for model, texts in texts_by_model.items():
                for block in iter_ngram_blocks(texts, order):
                    ngrams = pa.array(block.grams.ravel().view(f"<U{order}"))
                    columns = [
                        pa.repeat(model, len(ngrams)),
                        ngrams,
                        np.bincount(block.occurrences),
                    ]
                    yield pa.table(columns, ["model", "gram", "frequency"])

    for tables in batch_by_size(iter_block_counts(), _COUNTS_PER_BATCH):
        grouped = pa.concat_tables(tables).group_by(
            ["model", "gram"], use_threads=False
        )
        totals = grouped.aggregate([("frequency", "sum")])
        yield from totals.rename_columns({"frequency_sum": "frequency"}).to_batches()


def _count_all_orders(counts: DataFrame, order: int) -> DataFrame:
    """Return n-grams of all orders with their raw `frequency` and the `count` used for smoothing."""
    suffixes = F.array(
        *[F.substring("gram", 1 + offset, order) for offset in range(order)]
    )
    ngrams = (
        counts.select("model", F.explode(suffixes).alias("gram"), "frequency")
        .groupBy("model", "gram")
        .agg(F.sum("frequency").alias("frequency"))
    )
    ngram_row = f"gram, frequency, if(length(gram) = {order}, frequency, 0L)"
    continuation_row = "substr(gram, 2), 0L, 1L"
    return (
        ngrams.selectExpr(
            "model",
            f"stack(2, {ngram_row}, {continuation_row}) AS (gram, frequency, count)",
        )
        .filter("gram != ''")
        .groupBy("model", "gram")
        .agg(F.sum("frequency").alias("frequency"), F.sum("count").alias("count"))
    )


def _discounts_and_cutoffs(ngrams: DataFrame, max_entries: int) -> DataFrame:
    """Compute the `discount` per model, length and frequency band, and whether it `fits` the budget."""
    band_stats = materialize(
        ngrams.groupBy("model", "length", "band").agg(
            F.count("*").alias("entries"),
            F.expr("count_if(count = 1) AS once"),
            F.expr("count_if(count = 2) AS twice"),
        )
    )
    model_budget = max_entries // max(band_stats.select("model").distinct().count(), 1)
    # Add one to both counts to keep the discount strictly between 0 and 1 on small corpora.
    singletons, doubletons = (
        1 + F.sum(column).over(Window.partitionBy("model", "length"))
        for column in ("once", "twice")
    )
    frequency_window = Window.partitionBy("model").orderBy(F.desc("band"), "length")
    return band_stats.withColumn(
        "fits", F.sum("entries").over(frequency_window) <= model_budget
    ).select(
        "model",
        "length",
        "band",
        "fits",
        (singletons / (singletons + 2 * doubletons)).alias("discount"),
    )
