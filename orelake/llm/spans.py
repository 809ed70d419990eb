"""Utilities for text spans, represented as half-open (start, end) intervals."""

from __future__ import annotations

from collections.abc import Iterable

Span = tuple[int, int]


def merged(sorted_spans: Iterable[Span], gap: int = 0) -> list[Span]:
    """Merge spans that overlap or are at most `gap` apart. The input must be sorted by start."""
    merged_spans = []
    for start, end in sorted_spans:
        if merged_spans and start <= merged_spans[-1][1] + gap:
            merged_spans[-1] = merged_spans[-1][0], max(merged_spans[-1][1], end)
        else:
            merged_spans.append((start, end))
    return merged_spans


def replace_spans(text: str, spans: Iterable[Span], replacement: str) -> str:
    """Replace each span in `text` with `replacement`. Spans must be sorted and non-overlapping."""
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return replacement.join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
