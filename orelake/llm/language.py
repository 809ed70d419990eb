"""Language identification using per-language character n-gram models."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orelake.functions.text import quoted
from orelake.llm.kneser_ney import (
    CharacterModel,
    count_ngrams,
    cross_entropies,
    estimate_models,
)
from orelake.llm.workers import (
    as_list,
    make_batch_udf,
    sanitize_text,
    with_struct_fields,
)

UNDETERMINED = "und"
ORDER = 4
MAX_ENTRIES = 4_000_000
FALSE_REJECTION_RATE = 0.001

_FOLDS = 10
_FINAL, _TRIAL = "F", "T"
# Noise margin for short texts: about two standard deviations of a single symbol's surprisal.
_NOISE_BITS = 4
_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "cross_entropy": pa.float64(),
        "rejected": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models and their rejection thresholds in bits per symbol."""

    languages: list[str]
    models: list[CharacterModel]
    limits: np.ndarray
    order: int

    def predict(self, texts: list[str]) -> pa.Array:
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts], bool)
        if not self.models:
            return pa.array(
                [(UNDETERMINED, 0.0, None, not valid) for valid in has_letter],
                _PREDICTION_TYPE,
            )
        entropies, symbol_counts = cross_entropies(self.models, texts, self.order)
        best_index = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        threshold = self.limits[best_index] + _NOISE_BITS / np.sqrt(
            np.maximum(symbol_counts, 1)
        )
        # Include an "unknown language" class scored at the best model's threshold. Symbols in a
        # text are highly correlated, so scale the evidence by the square root of their count.
        margins = np.column_stack([entropies, threshold]) - min_entropy[:, None]
        score = np.exp2(
            -np.logaddexp2.reduce(-np.sqrt(symbol_counts)[:, None] * margins, axis=1)
        )
        columns = [
            np.where(
                has_letter, np.array(self.languages, object)[best_index], UNDETERMINED
            ),
            np.where(has_letter, score, 0),
            pa.array(min_entropy, mask=~has_letter),
            ~has_letter | (min_entropy > threshold),
        ]
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, _PREDICTION_TYPE)
        ]
        return pa.StructArray.from_arrays(arrays, _PREDICTION_TYPE.names)


def train_identifier(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    order: int = ORDER,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
    max_entries: int = MAX_ENTRIES,
) -> LanguageIdentifier:
    """Train a language identifier on the full text of every labelled row, including duplicates.

    `max_entries` caps the n-grams that are collected and broadcast, however many were counted.
    Rejection thresholds are calibrated on a 10% holdout set, using calibration models trained on
    the remaining texts. Identical texts fall in the same fold, and the final and calibration models
    are trained in a single pass over the corpus.
    """
    labelled = docs.select(
        F.col(quoted(language_column)).cast("string").alias("lang"),
        sanitize_text(text_column).alias("text"),
    ).filter("lang IS NOT NULL")
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_FOLDS)) == 0
    model_key = F.concat(F.when(is_holdout, _FINAL).otherwise(_TRIAL), "lang")
    counts = count_ngrams(labelled.withColumn("model", model_key), order)
    model_keys_expr = (
        f"explode(array_distinct(array(model, overlay(model, '{_FINAL}', 1))))"
    )
    models = estimate_models(
        counts.withColumn("model", F.expr(model_keys_expr)), order, max_entries
    )

    def build_identifier(prefix: str) -> LanguageIdentifier:
        models_by_lang = {
            name[1:]: model for name, model in models.items() if name[0] == prefix
        }
        # The uncalibrated threshold is the entropy of a uniform distribution over all models' symbols.
        uniform_entropy = np.log2(
            sum(model.symbols for model in models_by_lang.values()) or 1
        )
        thresholds = np.full(len(models_by_lang), uniform_entropy)
        return LanguageIdentifier(
            list(models_by_lang), list(models_by_lang.values()), thresholds, order
        )

    final = build_identifier(_FINAL)
    calibration = build_identifier(_TRIAL)
    thresholds = _calibrate_thresholds(
        calibration, labelled.filter(is_holdout), false_rejection_rate
    )
    return replace(
        final, limits=np.array(list(map(thresholds.get, final.languages, final.limits)))
    )


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred`, `score`, `cross_entropy` and `rejected`, based only on each row's full text.

    `lang_pred` is the language with the lowest `cross_entropy` in bits per symbol, with ties broken
    alphabetically. A text is `rejected` if that value exceeds the language's threshold, as with
    gibberish and unknown languages. `score` is the confidence in `lang_pred`, from 0 to 1.

    Null texts and texts without letters are labelled "und", score 0 and are rejected. If the
    identifier has no models, all other texts are also labelled "und" but are not rejected.
    Duplicate rows get identical results, added columns overwrite existing columns of the same name,
    and empty input produces empty output.
    """
    identifier_bc = docs.sparkSession.sparkContext.broadcast(identifier)
    return with_struct_fields(
        docs,
        lambda texts: identifier_bc.value.predict(as_list(texts)),
        _PREDICTION_TYPE,
        sanitize_text(text_column),
    )


def _calibrate_thresholds(
    identifier: LanguageIdentifier, holdout: DataFrame, false_rejection_rate: float
) -> dict[str, float]:
    """Return each language's cross-entropy threshold, exceeded by `false_rejection_rate` of its texts.

    A small or homogeneous holdout set would make the threshold too strict, so it is floored at the
    midpoint between the median in-language and out-of-language cross-entropies.
    """
    if not identifier.models:
        return {}
    spark = holdout.sparkSession
    models_bc = spark.sparkContext.broadcast(identifier.models)
    order = identifier.order

    def score_batch(texts: pa.Array) -> pa.Array:
        entropies, symbol_counts = cross_entropies(
            models_bc.value, as_list(texts), order
        )
        return pa.array(
            list(entropies), pa.list_(pa.float64()), mask=symbol_counts == 0
        )

    model_entropies = make_batch_udf(spark, score_batch, pa.list_(pa.float64()))("text")
    is_same_lang = F.col("lang") == F.get(F.lit(identifier.languages), "model")
    quantiles = (
        holdout.select("lang", F.posexplode(model_entropies).alias("model", "bits"))
        .groupBy("model")
        .agg(
            F.percentile_approx(
                F.when(is_same_lang, F.col("bits")), [0.5, 1 - false_rejection_rate]
            ),
            F.percentile_approx(F.when(~is_same_lang, F.col("bits")), 0.5),
        )
    )
    return {
        identifier.languages[model]: max(
            in_lang[1], (in_lang[0] + (out_of_lang or identifier.limits[model])) / 2
        )
        for model, in_lang, out_of_lang in quantiles.collect()
        if in_lang
    }
