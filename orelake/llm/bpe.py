"""Byte-level BPE encoding and decoding from a ranks file, matching tiktoken's output."""

from __future__ import annotations

from base64 import b64decode
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession

from orelake.llm.merge_trees import PairMerger
from orelake.llm.pieces import ID_TYPE, TOKEN_IDS, PiecewiseTokenizer, pack_token_ids
from orelake.llm.workers import (
    BATCH_BYTES,
    as_list,
    make_batch_udf,
    batch_by_size,
    cache_per_worker,
    sanitize_text,
    with_struct_fields,
)

# Pre-tokenization regex of the published byte-level vocabularies. No token spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ENCODED_TYPE = pa.struct({"token_ids": TOKEN_IDS})
_CHARACTERS_PER_BATCH = 256 * 1024


def encode(
    docs: DataFrame,
    ranks_path: str | Path,
    text_column: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add `token_ids` for the full text of each row, without special tokens or a shuffle.

    `ranks_path` points to a .tiktoken file with one base64 token and its rank per line. Each match
    of `pattern` is encoded independently. A null or empty text produces no token ids.
    Duplicate rows get identical results, added columns overwrite columns of the same name, and
    empty input produces empty output.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, rank_encoder, read_ranks(ranks_path), pattern
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [get_encoder().token_ids(texts)], _ENCODED_TYPE.names
        )

    return with_struct_fields(
        docs, encode_batch, _ENCODED_TYPE, sanitize_text(text_column)
    )


def decoded(
    spark: SparkSession, token_ids: Column | str, ranks_path: str | Path
) -> Column:
    """Decode a list of token ids to bytes. A partial sequence may not be valid UTF-8.

    Return null if the list is null or contains a null or out-of-vocabulary id.
    """
    get_vocab = cache_per_worker(spark, _tokens_by_id, read_ranks(ranks_path))
    return make_batch_udf(
        spark, lambda id_lists: _decode_token_ids(id_lists, get_vocab()), pa.binary()
    )(token_ids)


def round_trip(
    docs: DataFrame,
    ranks_path: str | Path,
    text_column: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Add `token_ids` as in `encode` and their `decoded` bytes, using one worker per task for both.

    The ids are an array or, if `packed` is set, binary little-endian unsigned 32-bit integers.
    """
    get_codec = cache_per_worker(
        docs.sparkSession, _build_encoder_and_vocab, read_ranks(ranks_path)
    )
    schema = pa.struct(
        {"token_ids": pa.binary() if packed else TOKEN_IDS, "decoded": pa.binary()}
    )

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        encoder, vocab = get_codec()
        ids = encoder.token_ids(texts)
        columns = [
            pack_token_ids(ids) if packed else ids,
            _decode_token_ids(ids, vocab),
        ]
        return pa.StructArray.from_arrays(columns, schema.names)

    return with_struct_fields(
        docs, encode_and_decode, schema, sanitize_text(text_column)
    )


def read_ranks(path: str | Path) -> dict[bytes, int]:
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some bytes")
    return ranks


def rank_encoder(
    ranks: dict[bytes, int],
    pattern: str = SPLIT_PATTERN,
    batch_bytes: int = BATCH_BYTES,
) -> PiecewiseTokenizer:
    """Build the tokenizer used on workers. Words already in the vocabulary skip BPE merging."""
    merger = PairMerger(ranks)
    find_words = regex.compile(pattern).finditer
    token_to_id = {
        token: rank.to_bytes(ID_TYPE.itemsize, "little")
        for token, rank in ranks.items()
    }

    def encode_pieces(pieces: pa.Array) -> pa.Array:
        packed = []
        for batch in batch_by_size(as_list(pieces), _CHARACTERS_PER_BATCH):
            word_lists = [
                [match[0].encode() for match in find_words(piece)] for piece in batch
            ]
            merged = merger.merge(
                {
                    word
                    for words in word_lists
                    for word in words
                    if word not in token_to_id
                }
            )
            for words in word_lists:
                packed.append(
                    b"".join([token_to_id.get(word) or merged[word] for word in words])
                )
        return pa.array(packed, pa.large_binary())

    return PiecewiseTokenizer(encode_pieces, pattern == SPLIT_PATTERN, batch_bytes)


def _build_encoder_and_vocab(
    ranks: dict[bytes, int],
) -> tuple[PiecewiseTokenizer, pa.Array]:
    return rank_encoder(ranks), _tokens_by_id(ranks)


def _tokens_by_id(ranks: dict[bytes, int]) -> pa.Array:
    """Return the tokens indexed by id, with a trailing null as the sentinel for unknown ids."""
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [tokens.get(rank) for rank in range(max(tokens) + 2)], pa.large_binary()
    )


def _decode_token_ids(id_lists: pa.Array, vocab: pa.Array) -> pa.Array:
    unknown_id = len(vocab) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    token_bytes = vocab.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    row_ends = id_lists.value_lengths().fill_null(0).to_numpy().cumsum()
    per_row = pa.ListArray.from_arrays(
        np.append(0, row_ends), token_bytes, mask=id_lists.is_null()
    )
    return pc.binary_join(per_row, pa.scalar(b"", vocab.type)).cast(pa.binary())
