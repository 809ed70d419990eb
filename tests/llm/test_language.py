import math
import re
from collections import Counter

import numpy as np
import pytest

from orelake.llm import letter_grams
from orelake.llm.kneser_ney import (
    count_ngrams,
    cross_entropies,
    estimate_models,
    ngram_probabilities,
)
from orelake.llm.language import identify_languages, train_identifier
from orelake.llm.letter_grams import ALPHABET_SIZE, code_points
from tests.building import create_df
from tests.llm.corpus import (
    SYLLABLES,
    collect_ordered_by_id,
    create_documents_df,
    generate_text,
)

ORDER = 3
TRAINING_TEXTS = [generate_text(seed, 30) for seed in range(6)]


def extract_ngrams(text: str) -> list[str]:
    padded = " " * (ORDER - 1) + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text)
    )
    return [padded[i : i + ORDER].lower() for i in range(len(padded) - ORDER + 1)]


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / ALPHABET_SIZE
    backoff_prob = reference_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    successor_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return backoff_prob
    n1, n2 = (1 + list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * backoff_prob
    ) / sum(successor_counts)


def fit(spark, max_entries: int):
    training_df = create_df(
        spark, "model string, text string", [("ka", text) for text in TRAINING_TEXTS]
    )
    return estimate_models(count_ngrams(training_df, ORDER), ORDER, max_entries)["ka"]


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (generate_text(seed, 5 + seed, lang), lang)
        for lang in SYLLABLES
        for seed in range(90)
    ]
    rows += [
        (None, "ka"),
        ("123", "digits"),
        ("Words without a label.", None),
        *rows[:5],
    ]
    return train_identifier(create_df(spark, "text string, lang string", rows))


def test_cross_entropy_matches_reference_for_any_block_size(spark, monkeypatch):
    model = fit(spark, 10**6)
    texts = [generate_text("new", 12), "Xyz, 12 -- kaki!", "k"]
    counts = Counter(ngram for text in TRAINING_TEXTS for ngram in extract_ngrams(text))
    expected = [
        np.mean(
            [
                -math.log2(reference_probability(counts, ngram))
                for ngram in extract_ngrams(text)
            ]
        )
        for text in texts
    ]
    for block_size in (1_000, 7, 1):
        monkeypatch.setattr(letter_grams, "_SYMBOLS_AT_ONCE", block_size)
        assert cross_entropies([model], texts, ORDER)[0].ravel() == pytest.approx(
            expected, 1e-5
        )


def test_pruned_model_respects_max_entries_and_sums_to_one(spark):
    model, symbols = fit(spark, 30), "kaiutoshnrm ?"
    assert 15 < len(model.weights.hashes) <= 30
    assert (model.weights.hashes[1:] > model.weights.hashes[:-1]).all()
    for context in ("ka", "  ", "xx"):
        ngrams = code_points("".join(context + symbol for symbol in symbols)).reshape(
            -1, ORDER
        )
        *known_probs, unknown_prob = next(ngram_probabilities([model], ngrams))
        assert sum(known_probs) + unknown_prob * (
            ALPHABET_SIZE - len(known_probs)
        ) == pytest.approx(1)


def test_identifies_and_accepts_unseen_texts(spark, identifier):
    cases = [
        (lang, num_words) for lang in SYLLABLES for num_words in (2, 3, 10, 50, 20_000)
    ]
    texts = [
        generate_text(("unseen", num_words), num_words, lang).upper()
        for lang, num_words in cases
    ]
    docs_df = create_documents_df(spark, texts).selectExpr(
        "*", "'wrong' AS lang", "7 AS SCORE"
    )
    actual = collect_ordered_by_id(
        identify_languages(docs_df, identifier), "lang_pred", "rejected", "score"
    )
    assert [row[:2] for row in actual] == [(lang, False) for lang, _ in cases]
    assert all(0.9 < score <= 1 for *_, score in actual)


def test_prediction_uses_full_text(identifier):
    text = generate_text(1, 400, "ol") + generate_text(1, 4_000, "ka")
    assert identifier.predict([text]).field("lang_pred").to_pylist() == ["ka"]


def test_rejects_gibberish_unknown_languages_and_non_alphabetic_texts(
    spark, identifier
):
    unknown_texts = [
        "Qwxv jjfp zzqx vvwq pfqj xqwz.",
        "Αυτό είναι ένα κείμενο.",
        "Plain English words.",
    ]
    non_alpha_texts = [None, "", "12 + 3 = 15", "\N{COMBINING ACUTE ACCENT}"]
    result_df = identify_languages(
        create_documents_df(spark, unknown_texts + non_alpha_texts), identifier
    )
    actual = collect_ordered_by_id(result_df, "lang_pred", "score", "rejected")
    assert all(
        lang in SYLLABLES and score < 0.1 and rejected
        for lang, score, rejected in actual[:3]
    )
    assert actual[3:] == [("und", 0, True)] * 4


def test_trains_on_one_text_per_language_and_breaks_ties_by_first_label(spark):
    rows = [(generate_text(i // 2, 20), f"l{i:02}") for i in range(40)]
    model = train_identifier(create_df(spark, "text string, lang string", rows))
    predicted = model.predict([text for text, _ in rows]).field("lang_pred").to_pylist()
    assert predicted == [f"l{i // 2 * 2:02}" for i in range(40)]


def test_accepts_alphabetic_text_when_trained_without_labels(spark):
    docs_df = create_documents_df(spark, ["Words.", None]).selectExpr(
        "*", "string(NULL) AS lang"
    )
    result_df = identify_languages(docs_df, train_identifier(docs_df))
    assert collect_ordered_by_id(result_df, "lang_pred", "rejected") == [
        ("und", False),
        ("und", True),
    ]
