"""Score document quality from text and source using hierarchical empirical Bayes.

    document log-odds = text log-likelihood ratio + prior log-odds of its host and path

Path rates are shrunk toward their host's rate, and host rates toward the corpus rate, as
beta-binomial posteriors. The shrinkage at each level is estimated from the between-group variance,
so a site with three pages stays near the global prior while a large site's own data dominates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelake.functions.text import empty_to_null, quoted
from orelake.llm.link_graph import extract_host, extract_path
from orelake.llm.lookups import join_lookup_table
from orelake.llm.text_evidence import TextClassifier
from orelake.llm.workers import sanitize_text
from orelake.scratch import materialize

MAX_EXAMPLES = 40_000
LEVELS = ("host", "path")

_LEAST_STRENGTH, _MOST_STRENGTH = 2.0, 1e6
_BLANK_PATTERN = r"\A\s*\z"


def extract_host_and_path_prefix(url: Column | str) -> tuple[Column, Column]:
    """Extract a URL's host and first path directory, in the form `score_quality` expects."""
    return empty_to_null(extract_host(url)), F.regexp_extract(
        extract_path(url), "^/[^/]*/", 0
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    aspects: Sequence[str] = ("quality",),
    id_column: str = "doc_id",
    text_column: str = "text",
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Score each input row, returning `doc_id`, `host`, `path` and three columns per aspect.

    `labels` covers a subset of documents, keyed by `id_column`, with one 0/1 column per aspect.
    ASPECT_evidence is the log-likelihood ratio of the whole text, ASPECT_prior the posterior rate
    of the document's path, and ASPECT_score the probability that combines them.

    The text classifier is fitted on at most `max_examples` labelled documents, sampled by id hash.
    Host and path rates are computed over all documents, using the label where available and the
    classifier's probability otherwise. These rates are leave-one-out, so that a document's text
    is not counted twice.

    A null host falls back to the global prior, and a null path to the host prior. Null or blank
    text scores 0. Multiple labels for a document are averaged; null labels and labels with a null
    id are ignored. The text contributes no evidence unless both classes have labels. Duplicate
    rows are counted separately, other columns are ignored, and empty input gives empty output.
    """
    spark = docs.sparkSession
    aspect_indices = range(len(aspects))
    doc_id = F.col(quoted(id_column)).alias("doc_id")
    prepared_docs = docs.select(doc_id, host, path, sanitize_text(text_column)).toDF(
        "doc_id", *LEVELS, "text"
    )
    mean_labels = F.array(
        *[F.avg(F.col(quoted(aspect)).cast("double")) for aspect in aspects]
    )
    doc_labels = (
        labels.groupBy(doc_id)
        .agg(mean_labels.alias("labels"))
        .filter("doc_id IS NOT NULL")
    )
    doc_labels = materialize(doc_labels)
    classifier = TextClassifier.fit(
        _sample_training_examples(prepared_docs, doc_labels, max_examples), len(aspects)
    )

    label_columns = [F.col("labels")[i] for i in aspect_indices]
    base_rates = doc_labels.agg(
        *[_smoothed_rate(F.sum(label), F.count(label)) for label in label_columns]
    ).first()
    evidence = classifier.evidence_of(spark, F.col("text").cast("binary")).alias(
        "evidence"
    )
    soft_labels = {
        f"value_{i}": F.coalesce(
            label_columns[i], _posterior_probability(F.lit(base_rates[i]), i)
        )
        for i in aspect_indices
    }
    scored_docs = materialize(
        prepared_docs.select(
            "doc_id",
            *LEVELS,
            evidence,
            F.col("text").rlike(_BLANK_PATTERN).alias("is_blank"),
        )
        .join(doc_labels, "doc_id", "left")
        .withColumns(soft_labels)
        .drop("labels")
    )

    docs_with_totals, priors = with_priors(scored_docs, list(soft_labels))
    output_columns = [
        column.alias(f"{aspect}_{name}")
        for i, (aspect, prior) in enumerate(zip(aspects, priors))
        for name, column in (
            ("evidence", F.col("evidence")[i]),
            ("prior", prior),
            ("score", _posterior_probability(prior, i)),
        )
    ]
    return docs_with_totals.select("doc_id", *LEVELS, *output_columns)


def with_priors(
    df: DataFrame, value_columns: Sequence[str]
) -> tuple[DataFrame, list[Column]]:
    """Return `df` joined with its group totals, and a leave-one-out prior per value column.

    Values must be between 0 and 1. Only partial sums per task and path are shuffled for the totals.
    """

    def aggregate_totals(source: DataFrame, keys: Sequence[str]) -> DataFrame:
        sum_columns = [
            "size",
            *value_columns,
            *[f"{value}_squared" for value in value_columns],
        ]
        return source.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in sum_columns]
        )

    squares = {f"{value}_squared": F.col(value) ** 2 for value in value_columns}
    path_totals = materialize(
        aggregate_totals(df.withColumns({"size": F.lit(1.0), **squares}), LEVELS)
    )
    global_rates = path_totals.agg(
        *[_smoothed_rate(F.sum(value), F.sum("size")) for value in value_columns]
    ).first()
    priors = parent_rates = [F.lit(rate) for rate in global_rates]

    parent_totals = None
    for depth, level in enumerate(LEVELS, 1):
        groups = aggregate_totals(path_totals, LEVELS[:depth]).dropna(
            subset=list(LEVELS[:depth])
        )
        if parent_totals is not None:
            groups = join_lookup_table(groups, parent_totals, LEVELS[: depth - 1])
        strengths = groups.agg(
            *map(_estimate_prior_strength, value_columns, parent_rates)
        ).first()

        totals_struct = F.struct("size", *value_columns).alias(f"of_{level}")
        parent_totals = groups.select(*LEVELS[:depth], totals_struct)
        df = join_lookup_table(df, parent_totals, LEVELS[:depth])
        group = F.col(f"of_{level}")
        parent_rates = [
            (group[value] + strength * rate) / (group["size"] + strength)
            for value, strength, rate in zip(value_columns, strengths, parent_rates)
        ]
        priors = [
            F.coalesce(
                (group[value] - F.col(value) + strength * prior)
                / (group["size"] - 1 + strength),
                prior,
            )
            for value, strength, prior in zip(value_columns, strengths, priors)
        ]
    return df, priors


def _estimate_prior_strength(value: str, parent_rate: Column) -> Column:
    """Estimate a level's prior strength, as a document pseudo-count, by the method of moments.

    Under a beta prior of strength k, the intraclass correlation is 1 / (k + 1). It is estimated as
    the size-weighted mean within-group covariance divided by the per-document variance.
    """
    size, total = F.col("size"), F.col(value)
    deviation = total - size * parent_rate
    sum_of_squares = (
        F.col(f"{value}_squared") - 2 * parent_rate * total + size * parent_rate**2
    )
    covariance = F.sum(F.when(size > 1, (deviation**2 - sum_of_squares) / (size - 1)))
    variance = F.sum(F.when(size > 1, sum_of_squares))
    strength = F.when(covariance > 0, variance / covariance - 1)
    return F.greatest(F.least(strength, F.lit(_MOST_STRENGTH)), F.lit(_LEAST_STRENGTH))


def _sample_training_examples(
    docs: DataFrame, doc_labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample distinct examples, with one text per id so duplicates cannot inflate the sample."""
    # Pre-filter so that each task does not send its own top `max_examples` rows to the final task.
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = doc_labels.filter(sample_key * doc_labels.count() <= 2 * max_examples)
    sampled_labels = candidates.orderBy(sample_key, "doc_id").limit(max_examples)
    return materialize(
        docs.filter(~F.col("text").rlike(_BLANK_PATTERN))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(
            "doc_id",
            F.transform("labels", lambda label: F.round(label)).alias("outcomes"),
        )
        .agg(F.min("text").cast("binary").alias("text"))
        .select("text", "outcomes")
        .distinct()
    )


def _smoothed_rate(total: Column, size: Column) -> Column:
    return (F.coalesce(total, F.lit(0)) + 0.5) / (F.coalesce(size, F.lit(0)) + 1)


def _posterior_probability(prior: Column, aspect_index: int) -> Column:
    negative_weight = (1 - prior) * F.exp(-F.col("evidence")[aspect_index])
    return F.when(F.col("is_blank"), 0.0).otherwise(prior / (prior + negative_weight))
