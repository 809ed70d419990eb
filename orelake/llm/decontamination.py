"""Remove test set contamination from a training corpus.

Documents and test items are compared as word sequences. A word is a run of digits, ASCII letters
and non-ASCII characters, so matching ignores ASCII case, punctuation and line breaks.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelake.functions.text import quoted
from orelake.llm.lookups import add_lookup_columns
from orelake.llm.spans import Span, merged, replace_spans
from orelake.llm.suffix_automaton import ItemAutomaton
from orelake.llm.words import Words
from orelake.llm.workers import (
    as_list,
    make_batch_udf,
    columns_except,
    cache_per_worker,
    sanitize_text,
    unique_column_name,
)
from orelake.operators.frames import union_by_name
from orelake.scratch import materialize

WINDOW_WORDS = 13
MAX_COVERAGE = 0.05
# The automaton uses about 80 bytes of worker memory per byte of test items.
ITEM_BYTES_PER_PASS = 4 * 1024 * 1024

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else 0x20 for byte in range(256)
).lower()
_BYTES_PER_ITEM = 16
_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "hit_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "contaminated": pa.bool_(),
        "trimmed_text": pa.string(),
    }
)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    text_column: str = "text",
    window: int = WINDOW_WORDS,
    max_coverage: float = MAX_COVERAGE,
    item_bytes_per_pass: int = ITEM_BYTES_PER_PASS,
) -> DataFrame:
    """Add columns describing each full text's overlap with the test `items` (`item_id`, `text`).

    A word is a hit if it is part of a sequence matching `window` consecutive words of an item, or
    an entire shorter item. The added columns are:

    - `n_words`: the number of words in the text.
    - `n_hit`: the number of words that are hits.
    - `item_ids`: the IDs of the matched items, as sorted strings.
    - `hit_spans`: the matched spans, as zero-based word offsets with exclusive ends.
    - `contaminated`: whether there are hits and they cover at least `max_coverage` of the words.
    - `trimmed_text`: the text with hit spans of at least `window` words removed, or null if there
      are no such spans.

    Each worker scans its texts with an automaton built from the items. If the items exceed
    `item_bytes_per_pass`, they are split into partitions of about that size and the corpus is
    scanned once per partition.

    Null texts have no words, and items without words never match. Item IDs are deduplicated, and
    a null ID is treated as the empty string. Duplicate rows get identical results, added columns
    overwrite existing columns of the same name, and empty input produces empty output.
    """
    df, overlap = _compute_overlap(
        docs, items, text_column, window, max_coverage, item_bytes_per_pass
    )
    return df.select(
        *columns_except(docs, _OVERLAP_TYPE.names), F.inline(F.array(overlap))
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    text_column: str = "text",
    window: int = WINDOW_WORDS,
    max_coverage: float = MAX_COVERAGE,
    item_bytes_per_pass: int = ITEM_BYTES_PER_PASS,
) -> DataFrame:
    """Remove contamination as defined by `find_contamination`, preserving the columns of `docs`.

    Contaminated rows are dropped. The remaining rows have hit spans of at least `window` words
    removed and are otherwise unchanged. Null texts stay null.
    """
    df, overlap = _compute_overlap(
        docs, items, text_column, window, max_coverage, item_bytes_per_pass
    )
    overlap_column = unique_column_name(df, "_found")
    return (
        df.withColumn(overlap_column, F.explode(F.array(overlap)))
        .filter(f"NOT {overlap_column}.contaminated")
        .withColumn(
            text_column,
            F.coalesce(f"{overlap_column}.trimmed_text", quoted(text_column)),
        )
        .select(*map(quoted, docs.columns))
    )


def tokenize_words(text: bytes) -> Words:
    return Words(text.translate(_NORMALIZATION_TABLE))


def _compute_overlap(
    docs: DataFrame,
    items: DataFrame,
    text_column: str,
    window: int,
    max_coverage: float,
    item_bytes_per_pass: int,
) -> tuple[DataFrame, Column]:
    """Return `docs` joined with any hits from prior passes, and the expression for the final pass."""
    spark = docs.sparkSession
    text = sanitize_text(text_column).cast("binary")
    items = items.select(
        sanitize_text("item_id"), sanitize_text("text").cast("binary")
    ).toDF("id", "text")
    size_df = items.agg(
        F.sum(F.octet_length("id") + F.octet_length("text") + _BYTES_PER_ITEM)
    )
    num_passes = math.ceil((size_df.first()[0] or 1) / item_bytes_per_pass)

    def build_scan(partition: int, *prior_columns: Column) -> Column:
        pass_items = items.filter(
            F.pmod(F.xxhash64("id", "text"), F.lit(num_passes)) == partition
        ).distinct()
        get_automaton = cache_per_worker(
            spark, _build_automaton, list(map(tuple, pass_items.collect())), window
        )

        def score_batch(texts: pa.Array, *prior_hits: pa.Array) -> pa.Array:
            rows = zip(as_list(texts), *(hits.to_pylist() for hits in prior_hits))
            overlaps = [
                _score_contamination(get_automaton(), window, max_coverage, *row)
                for row in rows
            ]
            return pa.array(overlaps, _OVERLAP_TYPE)

        return make_batch_udf(spark, score_batch, _OVERLAP_TYPE)(text, *prior_columns)

    if num_passes == 1:
        return docs, build_scan(0)

    def find_hits_by_digest(partition: int) -> DataFrame:
        overlaps = docs.select(
            F.sha2(text, 256).alias("digest"), F.inline(F.array(build_scan(partition)))
        )
        hits = overlaps.filter("n_hit > 0").selectExpr(
            "digest", "struct(hit_spans, item_ids) AS hits"
        )
        return materialize(hits.distinct())

    # Each text has at most one row of hits per pass, which bounds the collected list.
    hits_column = unique_column_name(docs, "_earlier")
    grouped_hits = union_by_name(
        map(find_hits_by_digest, range(1, num_passes))
    ).groupBy("digest")
    df = add_lookup_columns(
        docs,
        F.sha2(text, 256),
        grouped_hits.agg(F.collect_list("hits").alias(hits_column)),
    )
    return df, build_scan(0, F.col(hits_column))


def _build_automaton(items: list[tuple[str, bytes]], window: int) -> ItemAutomaton:
    return ItemAutomaton(
        [(item_id, [*tokenize_words(bytes(text))]) for item_id, text in items], window
    )


def _score_contamination(
    automaton: ItemAutomaton,
    window: int,
    max_coverage: float,
    text: bytes,
    prior_hits: list[dict] | None = None,
) -> tuple:
    words = tokenize_words(text)
    spans, item_ids = automaton.hits(words)
    for hits in prior_hits or []:
        spans += [(span["start"], span["end"]) for span in hits["hit_spans"]]
        item_ids.update(hits["item_ids"])
    spans = merged(sorted(spans))
    n_hit = sum(end - start for start, end in spans)
    is_contaminated = n_hit > 0 and n_hit / words.count >= max_coverage
    trimmed = None
    if spans_to_remove := [
        (start, end) for start, end in spans if end - start >= window
    ]:
        original = text.decode()
        trimmed = replace_spans(
            original, _to_character_spans(original, spans_to_remove), ""
        )
    return words.count, n_hit, sorted(item_ids), spans, is_contaminated, trimmed


def _to_character_spans(text: str, word_spans: list[Span]) -> Iterator[Span]:
    first_indices = {start for start, _ in word_spans}
    last_indices = {end - 1 for _, end in word_spans}
    start = 0
    for index, word in enumerate(_WORD.finditer(text)):
        if index in first_indices:
            start = word.start()
        if index in last_indices:
            yield start, word.end()
