"""Loaders and wrappers for pretrained Hugging Face and SentencePiece tokenizers."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Encoding, Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from orelake.llm.pieces import (
    ID_TYPE,
    PiecewiseTokenizer,
    array_from_offsets,
    concat_with_offsets,
    find_safe_boundaries,
)
from orelake.llm.workers import BATCH_BYTES, as_list, batch_by_size

# The library holds a few hundred bytes per token and per text until a call's results are freed.
_BYTES_PER_CALL = 16 * 1024
_PIECES_PER_LINE = 32

# Tokenizer pipeline steps that never depend on context across a safe boundary.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_SPLITTERS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of `name` in `folder`, defaulting to the TOKENIZER_DIR env variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def splits_into_words(config: dict) -> bool:
    """Return whether a `tokenizers` config is known to end a token at every safe boundary."""

    def get_steps(section: str, sequence_key: str) -> list[dict]:
        step = config.get(section)
        return step.get(sequence_key, [step]) if step else []

    def is_split_safe(token: dict) -> bool:
        is_context_sensitive = any(
            map(token.get, ("lstrip", "rstrip", "single_word", "normalized"))
        )
        return (
            not is_context_sensitive
            and not find_safe_boundaries(token["content"].encode()).any()
        )

    first_step, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    return (
        any(splitter.items() <= first_step.items() for splitter in _WORD_SPLITTERS)
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(map(is_split_safe, config.get("added_tokens", [])))
    )


class JsonTokenizer:
    """Wraps a `tokenizers` JSON file. Does not add special tokens, truncate or pad."""

    def __init__(self, content: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.may_cut = splits_into_words(json.loads(content))
        self._library = Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()

    def greatest_id(self) -> int:
        return max(self._library.get_vocab().values())

    def lengths(self, pieces: pa.Array) -> pa.Array:
        return pa.array(map(len, self._encodings(pieces)), pa.int64())

    def packed_ids(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece, packed as bytes.

        Encoding words individually takes twice as long as encoding them as one string. Pieces are
        therefore concatenated at safe boundaries when token byte lengths can be used to map the
        ids back to their pieces.
        """
        if self._token_bytes is None:
            ids, token_offsets = self._flat_ids(pieces)
        else:
            text, byte_offsets = concat_with_offsets(pieces)
            split_mask = ~find_safe_boundaries(text)[byte_offsets]
            split_mask[::_PIECES_PER_LINE] = True
            ids, _ = self._flat_ids(array_from_offsets(byte_offsets[split_mask], text))
            token_offsets = np.searchsorted(
                self._token_bytes[ids].cumsum(), byte_offsets, "right"
            )
        return array_from_offsets(
            ID_TYPE.itemsize * token_offsets, ids, pa.large_binary()
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray | None:
        """Byte length per token id, or None if tokens may not reproduce the input bytes exactly."""
        tokenizer = self._library
        vocab = self._library.get_vocab()
        if not (
            self.may_cut
            and tokenizer.normalizer is None
            and isinstance(tokenizer.pre_tokenizer, ByteLevel)
            and isinstance(tokenizer.model, BPE)
            and not (
                tokenizer.model.end_of_word_suffix
                or tokenizer.model.continuing_subword_prefix
            )
            and vocab.keys() >= set(ByteLevel.alphabet())
        ):
            return None
        byte_lengths = np.zeros(max(vocab.values()) + 1, np.int64)
        byte_lengths[list(vocab.values())] = list(map(len, vocab))
        for added_id, token in tokenizer.get_added_tokens_decoder().items():
            byte_lengths[added_id] = _utf8_length(token.content)
        return byte_lengths

    def _flat_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = array("i"), [0]
        for encoding in self._encodings(texts):
            ids.extend(encoding.ids)
            offsets.append(len(ids))
        return np.array(ids, ID_TYPE), np.array(offsets)

    def _encodings(self, texts: pa.Array) -> Iterator[Encoding]:
        for batch in batch_by_size(as_list(texts), _BYTES_PER_CALL, _utf8_length):
            yield from self._library.encode_batch_fast(batch, add_special_tokens=False)


class SentencePieceTokenizer:
    """Wraps a SentencePiece model. Texts are never split, as the model may add a dummy prefix."""

    may_cut = False

    def __init__(self, content: bytes):
        self._library = SentencePieceProcessor(model_proto=content)

    def lengths(self, texts: pa.Array) -> pa.Array:
        batches = batch_by_size(as_list(texts), _BYTES_PER_CALL, _utf8_length)
        encoded = (
            ids
            for batch in batches
            for ids in self._library.encode(batch, num_threads=1)
        )
        return pa.array(map(len, encoded), pa.int64())


TOKENIZER_FORMATS = {".json": JsonTokenizer, ".model": SentencePieceTokenizer}


def counter(
    suffix: str, content: bytes, batch_bytes: int = BATCH_BYTES
) -> PiecewiseTokenizer:
    """Build a token counter from a tokenizer file's suffix and content."""
    tokenizer = TOKENIZER_FORMATS[suffix](content)
    return PiecewiseTokenizer(tokenizer.lengths, tokenizer.may_cut, batch_bytes)


def encoder(content: bytes, batch_bytes: int = BATCH_BYTES) -> PiecewiseTokenizer:
    """Build a token id encoder from the content of a `tokenizers` JSON file."""
    tokenizer = JsonTokenizer(content)
    return PiecewiseTokenizer(tokenizer.packed_ids, tokenizer.may_cut, batch_bytes)


def _utf8_length(text: str) -> int:
    return len(text.encode())
