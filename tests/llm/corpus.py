"""Helpers for building small test corpora. All languages, words and edge-case texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.building import create_df

DOCUMENT_COLUMNS = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "ka": ["ka", "ki", "ku", "to", "shi", "no", "ra", "mi"],
    "ol": ["öl", "ber", "sch", "ung", "ge", "tz", "ei", "ach"],
    "zh": ["жа", "ло", "ни", "ст", "во", "ре"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "it's  they'LL 12345 ... 3,14\n\n\n end ",
    "naïve ΣΟΦΟΣ İ 日本語のテキスト \U0001f642\U0001f642 e\N{COMBINING ACUTE ACCENT}",
    "no\N{NO-BREAK SPACE} break\N{IDEOGRAPHIC SPACE} \nand\x00null\x1c x\x85 y",
    "a <|endoftext|> b<|startoftext|>c, <|ENDOFTEXT|>",
    "ab" * 3_000,
    "many short words, again and again. " * 3_000,
]


def generate_text(seed: object, num_words: int, language: str = "ka") -> str:
    rng = Random(str(seed))
    syllables = SYLLABLES[language]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, num_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", enumerate(texts))


def collect_ordered_by_id(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, ordered by the DataFrame's first column."""
    rows = df.orderBy(df.columns[0]).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def brute_force_components(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component, using brute force."""
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
