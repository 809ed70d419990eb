"""Character n-gram extraction for language model training and scoring.

Text is normalized to lowercase letters and combining marks, with one space after each word.
Digits, punctuation and formatting are dropped because they add noise and little language signal.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import regex
from numpy.lib.stride_tricks import sliding_window_view

from orelake.llm.workers import batch_by_size

ALPHABET_SIZE = sys.maxunicode + 1

_SPACE = ord(" ")
_SYMBOLS_AT_ONCE = 1_000_000
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class NgramBlock:
    """Dictionary-encoded n-grams of consecutive text chunks. A long text spans multiple blocks.

    `grams` has one row of code points per distinct n-gram, and `occurrences` maps each position to
    its row index. Chunk i belongs to text `owners[i]` and has `lengths[i]` positions.
    """

    grams: np.ndarray
    occurrences: np.ndarray
    owners: np.ndarray
    lengths: np.ndarray


def iter_ngram_blocks(texts: Iterable[str], order: int) -> Iterator[NgramBlock]:
    """Yield all n-grams of `texts` in blocks of bounded size. Each text is left-padded with spaces."""
    indexed_chunks = (
        (i, codes)
        for i, text in enumerate(texts)
        for codes in _iter_symbol_chunks(text, order)
    )
    for batch in batch_by_size(
        indexed_chunks, _SYMBOLS_AT_ONCE, lambda item: len(item[1])
    ):
        text_indices, chunks = zip(*batch)
        sizes = np.array([len(chunk) for chunk in chunks])
        windows = sliding_window_view(np.concatenate(chunks), order)
        is_within_chunk = np.ones(len(windows), bool)
        is_within_chunk[sizes.cumsum()[:-1, None] - np.arange(1, order)] = False
        occurrences, unique_hashes = pd.factorize(hash_ngrams(windows)[is_within_chunk])
        unique_indices = np.empty(len(unique_hashes), np.intp)
        unique_indices[occurrences] = np.flatnonzero(is_within_chunk)
        yield NgramBlock(
            windows[unique_indices],
            occurrences,
            np.array(text_indices),
            sizes - order + 1,
        )


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash for each row of code points. Rows of different lengths hash differently."""
    hashes = np.full(len(ngrams), _HASH_FACTOR)
    for codes in ngrams.T:
        hashes += codes
        hashes *= _HASH_FACTOR
    return hashes


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _iter_symbol_chunks(text: str, order: int) -> Iterator[np.ndarray]:
    """Yield chunks of normalized symbols, each prefixed with the previous `order` - 1 symbols."""
    text = text + " "
    context = np.full(order, _SPACE, "<u4")
    for start in range(0, len(text), _SYMBOLS_AT_ONCE):
        symbols = _symbol_table().take(
            code_points(text[start : start + _SYMBOLS_AT_ONCE])
        )
        symbols = np.concatenate([context, symbols])
        keep_mask = symbols != _SPACE
        keep_mask[order:] |= keep_mask[order - 1 : -1]
        keep_mask[:order] = True
        symbols = symbols[keep_mask]
        context = symbols[-order:]
        if len(symbols) > order:
            yield symbols[1:]


@cache
def _symbol_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps the rest to a space."""
    all_chars = str(np.arange(ALPHABET_SIZE, dtype="<u4"), "utf-32-le", "surrogatepass")
    word_chars = "".join(regex.findall(r"[\p{L}\p{M}]+", all_chars))
    table = np.full(ALPHABET_SIZE, _SPACE, "<u4")
    table[code_points(word_chars)] = [ord(char.lower()[0]) for char in word_chars]
    return table
