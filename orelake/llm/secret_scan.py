"""Detect and redact credentials in text using known patterns and Shannon entropy."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orelake.functions.text import quoted
from orelake.llm.spans import Span, merged, replace_spans
from orelake.llm.workers import (
    as_list,
    make_batch_udf,
    sanitize_text,
    with_struct_fields,
)

# Credential patterns by kind: a value assigned to a sensitive name, a cloud access key and a long
# hexadecimal string. Each entry is (regex, minimum length of the last capture group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(?=[psta])(password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
ENTROPY_KIND = "entropy"
FINDING_KINDS = (*SECRET_PATTERNS, ENTROPY_KIND)

# High-entropy false positives: UUIDs, documentation placeholders, integrity hashes,
# and words, identifiers or paths made of words and short numbers.
ALLOWLIST_PATTERNS = (
    r"(?i:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})",
    r"(?i:.*(example|sample|dummy|placeholder|changeme|xxxxx).*)",
    r"sha(1|256|384|512)-.*",
    r"((?>[A-Z]?[a-z]{2,}|[A-Z]{2,}(?![a-z])){1,8}+[0-9]{0,4}([+/_=-]+|$)"
    r"|[A-Za-z]?[0-9]{0,8}([+/_=-]+|$))++",
)
REDACTED = "[REDACTED]"

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_FINDINGS_TYPE = pa.struct({"secrets": pa.list_(_SPAN_TYPE)})

Finding = tuple[str, int, int]


@dataclass(frozen=True)
class CharacterClass:
    """A character set used in keys, with its sliding window size and entropy threshold.

    `min_bits` is slightly below the typical entropy of a random window of that length.
    """

    characters: str
    window: int
    min_bits: float

    def entropies(self, text: str) -> Iterator[float]:
        """Yield the Shannon entropy of each sliding window of ASCII text, in O(1) per step.

        Entropy is log2(window) - sum(count * log2(count)) / window; each step updates two counts.
        """
        counts = [0] * 128
        total = 0.0
        deltas = self._growth
        window = self.window
        codes = text.encode("ascii")
        for i, incoming in enumerate(codes):
            total += deltas[counts[incoming]]
            counts[incoming] += 1
            if i >= window - 1:
                yield math.log2(window) - total / window
                outgoing = codes[i - window + 1]
                counts[outgoing] -= 1
                total -= deltas[counts[outgoing]]

    def random_windows(self, candidate: re.Match) -> Iterator[Span]:
        """Yield spans of windows that reach `min_bits` within a candidate's runs of this class."""
        for run in self._runs.finditer(candidate.string, *candidate.span()):
            for start, entropy in enumerate(self.entropies(run[0]), run.start()):
                if entropy >= self.min_bits:
                    yield start, start + self.window

    @cached_property
    def _runs(self) -> re.Pattern:
        return re.compile(f"[{self.characters}]{{{self.window},}}")

    @cached_property
    def _growth(self) -> list[float]:
        terms = [count * math.log2(count or 1) for count in range(self.window + 1)]
        return [curr - prev for prev, curr in pairwise(terms)]


CHARACTER_CLASSES = (
    CharacterClass("0-9a-fA-F", window=24, min_bits=3.33),
    CharacterClass("0-9A-Z", window=20, min_bits=3.6),
    CharacterClass("0-9a-z", window=20, min_bits=3.6),
    CharacterClass(r"0-9A-Za-z+/_=\-", window=20, min_bits=3.85),
)


@dataclass(frozen=True)
class SecretScanner:
    """Scans text for secrets. Allowlists suppress only entropy findings, never pattern matches."""

    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allowed_values: frozenset[str] = frozenset()
    allowed_patterns: Sequence[str] = ALLOWLIST_PATTERNS

    def spans(self, text: str) -> list[Finding]:
        """Return (kind, start, end) findings in code points, ordered by start, then FINDING_KINDS."""
        pattern_findings = [
            (kind, *match.span())
            for kind, (pattern, min_length) in SECRET_PATTERNS.items()
            for match in re.finditer(pattern, text)
            if len(match[match.lastindex]) >= min_length
        ]
        is_covered = bytearray(len(text))
        for _, start, end in pattern_findings:
            is_covered[start:end] = b"\1" * (end - start)
        entropy_findings = [
            (ENTROPY_KIND, *span)
            for span in self._random(text)
            if is_covered.find(0, *span) >= 0
        ]
        return sorted(pattern_findings + entropy_findings, key=lambda span: span[1])

    def redacted(self, text: str, replacement: str = REDACTED) -> str | None:
        """Return the redacted text, merging overlapping findings, or None if there are none."""
        merged_spans = merged(span[1:] for span in self.spans(text))
        return replace_spans(text, merged_spans, replacement) if merged_spans else None

    def _random(self, text: str) -> Iterator[Span]:
        for candidate in self._candidates.finditer(text):
            if self._is_allowed(candidate[0]):
                continue
            spans_by_class = [
                merged(char_class.random_windows(candidate))
                for char_class in self.classes
            ]
            spans = sorted(
                span for class_spans in spans_by_class for span in class_spans
            )
            # Extend each span over any adjacent remainder that is too short to score on its own.
            for start, end in merged(spans, gap=self._shortest_window - 1):
                candidate_start, candidate_end = candidate.span()
                start = (
                    candidate_start
                    if start - candidate_start < self._shortest_window
                    else start
                )
                end = (
                    candidate_end
                    if candidate_end - end < self._shortest_window
                    else end
                )
                if not self._is_allowed(text[start:end]):
                    yield start, end

    def _is_allowed(self, candidate: str) -> bool:
        """Check if a string is mostly sequential, or allowlisted whole or as `name=value` parts."""
        name, _, value = candidate.partition("=")
        variants = (
            [candidate, value]
            if value.strip("=") and self._is_listed(name)
            else [candidate]
        )
        n_sequential = sum(
            ord(curr) - ord(prev) == 1 for prev, curr in pairwise(candidate)
        )
        return any(map(self._is_listed, variants)) or 2 * n_sequential > len(candidate)

    def _is_listed(self, value: str) -> bool:
        matches = (re.fullmatch(pattern, value) for pattern in self.allowed_patterns)
        return value in self.allowed_values or any(matches)

    @cached_property
    def _shortest_window(self) -> int:
        return min(char_class.window for char_class in self.classes)

    @cached_property
    def _candidates(self) -> re.Pattern:
        characters = "".join(char_class.characters for char_class in self.classes)
        return re.compile(f"[{characters}]{{{self._shortest_window},}}")


def find_secrets(
    docs: DataFrame, text_column: str = "text", scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and `end` of each finding in the full text.

    Offsets are zero-based code points, and `end` is exclusive. Findings of the same kind never
    overlap, and an "entropy" finding always covers some text outside all pattern matches.
    Null or empty text has no findings. Duplicate rows get identical results, an existing `secrets`
    column is overwritten, and empty input gives empty output.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [(scanner.spans(text),) for text in as_list(texts)], _FINDINGS_TYPE
        )

    return with_struct_fields(
        docs, scan_batch, _FINDINGS_TYPE, sanitize_text(text_column)
    )


def redact_secrets(
    docs: DataFrame,
    text_column: str = "text",
    scanner: SecretScanner = SecretScanner(),
    replacement: str = REDACTED,
) -> DataFrame:
    """Redact the spans `find_secrets` detects. Nulls and texts without findings are unchanged."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.redacted(text, replacement) for text in as_list(texts)], "string"
        )

    redacted_text = make_batch_udf(docs.sparkSession, redact_batch, pa.string())(
        sanitize_text(text_column)
    )
    return docs.withColumn(text_column, F.coalesce(redacted_text, quoted(text_column)))
