"""Split texts at boundaries no token can span, so each distinct piece is tokenized only once.

The split patterns of word-based tokenizers always end a match between a visible character and
whitespace, and between a letter and a punctuation mark. Tokenizing the pieces between these safe
boundaries independently gives the same tokens as tokenizing the whole text. This bounds memory use
for long texts and, since most pieces are common words, lets a cache avoid most tokenizer work.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orelake.llm.workers import BATCH_BYTES

TOKEN_IDS = pa.list_(pa.int32())
ID_TYPE = np.dtype("<i4")
MAX_CACHE_BYTES = 64 * 1024 * 1024

_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

_AT_SPACE, _AT_MARK = 1, 2
_PIECE_END_FLAGS = bytes(
    _AT_SPACE * (byte > 0x20) | _AT_MARK * (chr(byte) in string.ascii_letters)
    for byte in range(256)
)
_PIECE_START_FLAGS = bytes(
    _AT_SPACE * (chr(byte) in " \t\r\n") | _AT_MARK * (chr(byte) in ",.;:!?")
    for byte in range(256)
)
# Non-ASCII characters that at least one regex engine treats as whitespace.
_MULTIBYTE_SPACES = [
    *filter(str.isspace, map(chr, range(0x80, 0x3001))),
    chr(0x180E),
    chr(0xFEFF),
]
_MULTIBYTE_SPACE_CODES = [int.from_bytes(space.encode()) for space in _MULTIBYTE_SPACES]


def find_safe_boundaries(text: bytes) -> np.ndarray:
    """Return a mask of known safe split points over UTF-8 byte offsets 0 through len(text)."""
    end_flags = np.frombuffer(text.translate(_PIECE_END_FLAGS), np.uint8)
    start_flags = np.frombuffer(text.translate(_PIECE_START_FLAGS), np.uint8)
    is_safe = np.zeros(len(text) + 1, bool)
    is_safe[1:-1] = end_flags[:-1] & start_flags[1:]

    data = np.frombuffer(text, np.uint8)
    multibyte_ends = 1 + np.flatnonzero(is_safe[1:] & (data >= 0x80))
    tail = sum(data[multibyte_ends - 1 - i].astype(np.int32) << 8 * i for i in range(3))
    follows_space = np.isin(tail, _MULTIBYTE_SPACE_CODES) | np.isin(
        tail & 0xFFFF, _MULTIBYTE_SPACE_CODES
    )
    is_safe[multibyte_ends[follows_space]] = False
    return is_safe


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the start offsets of a large string or binary array, plus the final end offset."""
    return np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )


def concat_with_offsets(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of a large string array and the string offsets within them."""
    offsets = get_offsets(strings)
    return (
        strings.buffers()[2][offsets[0] : offsets[-1]].to_pybytes(),
        offsets - offsets[0],
    )


def array_from_offsets(
    offsets: np.ndarray, data, dtype: pa.DataType = pa.large_string()
) -> pa.Array:
    """Build a zero-copy large string or binary array from 64-bit offsets and a data buffer."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def pack_token_ids(id_lists: pa.Array) -> pa.Array:
    """Pack each list of token ids into a binary value of little-endian 32-bit integers."""
    offsets = ID_TYPE.itemsize * id_lists.offsets.to_numpy().astype(np.int64)
    ids = id_lists.values.to_numpy().astype(ID_TYPE, copy=False)
    return array_from_offsets(offsets, ids, pa.large_binary()).cast(pa.binary())


class BatchCache:
    """Memoizes a batch function over strings in a size-bounded, Arrow-backed cache."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], most_bytes: int = MAX_CACHE_BYTES
    ):
        self._compute = compute
        self._most_bytes = most_bytes
        self._keys = pa.array([""], pa.large_string())
        self._results = compute(self._keys)
        self._sorted_hashes = _hash_strings(self._keys)
        self._rows = np.zeros(1, np.int32)

    @property
    def size(self) -> int:
        arrays = self._keys, self._results, self._sorted_hashes, self._rows
        return sum(array.nbytes for array in arrays)

    def __call__(self, keys: pa.Array) -> pa.Array:
        encoded = keys.dictionary_encode()
        unique_keys = encoded.dictionary
        hashes = _hash_strings(encoded.dictionary)
        hash_order = np.argsort(hashes)
        slots = np.empty(len(unique_keys), np.intp)
        slots[hash_order] = np.searchsorted(self._sorted_hashes, hashes[hash_order])
        rows = self._rows.take(slots, mode="clip")
        is_miss = pc.not_equal(self._keys.take(rows), unique_keys).to_numpy(
            zero_copy_only=False
        )

        misses = hash_order[is_miss[hash_order]]
        missing_keys = unique_keys.take(misses)
        computed = self._compute(missing_keys)
        results = pa.concat_arrays([self._results.take(rows), computed])
        result_indices = np.arange(len(unique_keys))
        result_indices[misses] = len(unique_keys) + np.arange(len(misses))

        self._sorted_hashes = np.insert(
            self._sorted_hashes, slots[misses], hashes[misses]
        )
        self._rows = np.insert(
            self._rows, slots[misses], len(self._keys) + np.arange(len(misses))
        )
        self._keys = pa.concat_arrays([self._keys, missing_keys])
        self._results = pa.concat_arrays([self._results, computed])
        while self.size > self._most_bytes and len(self._keys) > 1:
            self._forget_latest()
        return results.take(result_indices.take(encoded.indices.to_numpy()))

    def _forget_latest(self) -> None:
        """Evict the newest quarter of the entries, since frequent keys tend to be cached early."""
        n_retained = 3 * len(self._keys) // 4
        keep_mask = self._rows < n_retained
        self._sorted_hashes, self._rows = (
            self._sorted_hashes[keep_mask],
            self._rows[keep_mask],
        )
        self._keys, self._results = self._keys[:n_retained], self._results[:n_retained]


class PiecewiseTokenizer:
    """Tokenizes texts piece by piece, caching the result for each distinct piece.

    `tokenize` takes an array of pieces. For `counts`, it must return each piece's token count; for
    `token_ids`, a large binary array of ids packed as ID_TYPE. Texts are split only if `may_cut`.
    """

    def __init__(
        self,
        tokenize: Callable[[pa.Array], pa.Array],
        may_cut: bool,
        batch_bytes: int = BATCH_BYTES,
    ):
        self._tokenize = BatchCache(tokenize)
        self._may_cut = may_cut
        self._batch_bytes = batch_bytes

    def counts(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        token_offsets = np.zeros(len(texts) + 1, np.int64)
        for pieces, piece_offsets in self._batches(texts):
            token_offsets += np.append(0, self._tokenize(pieces).to_numpy().cumsum())[
                piece_offsets
            ]
        return pa.array(np.diff(token_offsets))

    def token_ids(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        byte_offsets = np.zeros(len(texts) + 1, np.int64)
        chunks = []
        for pieces, piece_offsets in self._batches(texts):
            packed = self._tokenize(pieces)
            offsets = get_offsets(packed)
            byte_offsets += offsets[piece_offsets]
            chunks.append(packed.buffers()[2][: offsets[-1]])
        ids = np.frombuffer(b"".join(chunks), ID_TYPE)
        return pa.ListArray.from_arrays(byte_offsets // ID_TYPE.itemsize, ids)

    def _batches(self, texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield batches of similar byte size as (pieces, number of pieces before each text).

        A long text spans several batches. A batch grows only if it contains no split boundary.
        """
        texts = texts.cast(pa.large_string())
        offsets = get_offsets(texts)
        data = texts.buffers()[2]
        start = offsets[0]
        window_bytes = self._batch_bytes
        while start < offsets[-1]:
            stop = min(start + window_bytes, offsets[-1])
            if self._may_cut:
                is_boundary = find_safe_boundaries(data[start:stop].to_pybytes())
            else:
                is_boundary = np.zeros(stop - start + 1, bool)
            is_boundary[np.maximum(offsets[offsets <= stop] - start, 0)] = True
            splits = start + np.flatnonzero(is_boundary)
            if len(splits) == 1:
                window_bytes *= 2
                continue
            yield array_from_offsets(splits, data), np.searchsorted(
                splits, np.minimum(offsets, splits[-1])
            )
            start = splits[-1]
            window_bytes = self._batch_bytes


def _hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string by its length and its first and last eight bytes."""
    text, offsets = concat_with_offsets(strings)
    uint64_windows = np.ndarray(len(text) + 1, "<u8", text + bytes(8), strides=1)
    lengths = np.diff(offsets)
    n_bytes = np.minimum(lengths, 8)
    prefix, suffix = (
        uint64_windows[pos] & _LOW_BYTE_MASKS[n_bytes]
        for pos in (offsets[:-1], offsets[1:] - n_bytes)
    )
    return (prefix * _HASH_FACTOR + suffix) * _HASH_FACTOR + lengths.astype(np.uint64)
