"""Compare BPE encoding and token counts with reference libraries run on unsplit texts."""

import json
from functools import cache
from random import Random

import pyarrow as pa
import pyarrow.compute as pc
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orelake.llm import bpe
from orelake.llm.merge_trees import PairMerger
from orelake.llm.pieces import BatchCache, PiecewiseTokenizer
from orelake.llm.token_counts import count_tokens
from orelake.llm.vocabularies import (
    counter,
    encoder,
    splits_into_words,
    resolve_tokenizer_path,
)
from tests.building import create_df, get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    create_documents_df,
    generate_text,
)

BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
FRAGMENTS = [
    *"aZ7 \t\n\r,.!?'<=é語Σ",
    "'s",
    "'ll",
    "the",
    "  ",
    "<|endoftext|>",
    "\U0001f642",
]
FRAGMENTS += map(
    chr, [0, 0x1C, 0x85, 0xA0, 0x301, 0x338, 0x180E, 0x2003, 0x2028, 0x3000, 0xFEFF]
)
TRICKY_TEXTS = st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))


@cache
def ranks() -> dict[bytes, int]:
    return bpe.read_ranks(resolve_tokenizer_path(BPE_RANKS_FILE))


@cache
def tiktoken_encoding(pattern: str = bpe.SPLIT_PATTERN) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks(), special_tokens={}
    )


@cache
def library(name: str):
    path = str(resolve_tokenizer_path(name))
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def in_tiny_batches():
    return (
        bpe.rank_encoder(ranks(), batch_bytes=16),
        encoder(resolve_tokenizer_path(BYTE_LEVEL).read_bytes(), batch_bytes=16),
        counter(
            ".json", resolve_tokenizer_path(WORD_LEVEL).read_bytes(), batch_bytes=16
        ),
        encoder(resolve_tokenizer_path(WORD_LEVEL).read_bytes(), batch_bytes=16),
    )


@settings(deadline=None, max_examples=150)
@given(texts=TRICKY_TEXTS)
def test_splitting_at_safe_boundaries_preserves_tokens(in_tiny_batches, texts):
    rank_encoder, byte_encoder, word_counter, word_encoder = in_tiny_batches
    column = pa.array(["skipped", *texts])[1:]
    assert rank_encoder.token_ids(column).to_pylist() == [
        *map(tiktoken_encoding().encode_ordinary, texts)
    ]
    assert byte_encoder.token_ids(column).to_pylist() == [
        *map(library(BYTE_LEVEL), texts)
    ]
    assert word_counter.counts(column).to_pylist() == [
        *map(len, map(library(WORD_LEVEL), texts))
    ]
    assert word_encoder.token_ids(column).to_pylist() == [
        *map(library(WORD_LEVEL), texts)
    ]


@pytest.mark.parametrize("count", [3, 400], ids=["one by one", "in step"])
def test_merges_leftmost_lowest_rank_pair_first(count):
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        b"aa",
        b"ba",
        b"aab",
        b"ab",
        b"aaaa",
        b"bb",
    ]
    rank_by_token = {token: rank for rank, token in enumerate(tokens)}

    def naive_merge(word: bytes) -> bytes:
        parts = [word[i : i + 1] for i in range(len(word))]
        while pairs := [
            (rank_by_token[pair], i)
            for i in range(len(parts) - 1)
            if (pair := parts[i] + parts[i + 1]) in rank_by_token
        ]:
            rank, i = min(pairs)
            parts[i : i + 2] = [tokens[rank]]
        return b"".join(rank_by_token[part].to_bytes(4, "little") for part in parts)

    rng = Random(count)
    words = {
        bytes(rng.choices(b"aab", k=size))
        for size in range(1, 34)
        for _ in range(count)
    }
    assert PairMerger(rank_by_token).merge(words) == {
        word: naive_merge(word) for word in words
    }


def test_encoding_matches_tiktoken_and_round_trips(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 3_000, "ol"), *EDGE_CASE_TEXTS[:4]]
    path = resolve_tokenizer_path(BPE_RANKS_FILE)
    encoded_df = bpe.encode(
        create_documents_df(spark, texts).selectExpr("*", "'old' AS token_ids"), path
    )
    decoded_df = encoded_df.withColumn("bytes", bpe.decoded(spark, "token_ids", path))
    assert collect_ordered_by_id(decoded_df, "token_ids", "bytes") == [
        (tiktoken_encoding().encode_ordinary(text or ""), (text or "").encode())
        for text in texts
    ]


def test_custom_pattern_is_applied_to_unsplit_texts():
    pattern = r"(?s).{1,9}"
    text = "words, that span; the usual cuts"
    ids = bpe.rank_encoder(ranks(), pattern, batch_bytes=4).token_ids(pa.array([text]))
    assert ids.to_pylist() == [tiktoken_encoding(pattern).encode_ordinary(text)]


def test_unknown_ids_decode_to_null(spark):
    token_id_lists = [[ranks()[b"\xff"]], [], None, [None], [-1], [0, 10**9]]
    df = create_df(spark, "id int, ids array<int>", enumerate(token_id_lists))
    decoded_df = df.withColumn(
        "bytes", bpe.decoded(spark, "ids", resolve_tokenizer_path(BPE_RANKS_FILE))
    )
    assert collect_ordered_by_id(decoded_df, "bytes") == [
        b"\xff",
        b"",
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL, "piece_bpe_32k.model"])
def test_token_counts_match_reference_without_shuffle(spark, name):
    docs_df = create_documents_df(spark, EDGE_CASE_TEXTS * 2).selectExpr(
        "*", "-1 AS N_TOKENS"
    )
    counts_df = count_tokens(docs_df, resolve_tokenizer_path(name), batch_bytes=1_000)
    assert "Exchange" not in get_query_plan(counts_df)
    assert collect_ordered_by_id(counts_df, "n_bytes", "n_tokens") == [
        (len((text or "").encode()), len(library(name)(text or "")))
        for text in EDGE_CASE_TEXTS * 2
    ]


@pytest.mark.parametrize(
    "change",
    [
        {"pre_tokenizer": None},
        {
            "pre_tokenizer": {
                "type": "ByteLevel",
                "add_prefix_space": True,
                "use_regex": True,
            }
        },
        {"normalizer": {"type": "Strip"}},
        {"added_tokens": [{"content": "two words"}]},
        {"added_tokens": [{"content": "<mask>", "rstrip": True}]},
    ],
)
def test_splitting_is_disabled_when_tokenizer_crosses_word_boundaries(change):
    tokenizer_config = json.loads(resolve_tokenizer_path(BYTE_LEVEL).read_bytes())
    assert splits_into_words(tokenizer_config)
    assert not splits_into_words(tokenizer_config | change)


def test_long_text_is_tokenized_in_bounded_batches():
    batch_sizes = []

    def count_one_token_per_word(words: pa.Array) -> pa.Array:
        batch_sizes.append(sum(map(len, words.to_pylist())))
        return pa.repeat(1, len(words))

    tokenizer = PiecewiseTokenizer(
        count_one_token_per_word, may_cut=True, batch_bytes=100
    )
    assert tokenizer.counts(
        pa.array([" ".join(map(str, range(5_000)))])
    ).to_pylist() == [5_000]
    assert max(batch_sizes) <= 100


def test_cache_stays_bounded_retains_hot_keys_and_handles_hash_collisions():
    cache_misses = []

    def to_upper(keys: pa.Array) -> pa.Array:
        cache_misses.extend(keys.to_pylist())
        return pc.utf8_upper(keys)

    batch_cache = BatchCache(to_upper, most_bytes=2_000)
    for i in range(100):
        keys = ["common", f"same start {i:03} same ending", "", f"rare{i}", "common"]
        assert batch_cache(pa.array(keys, pa.large_string())).to_pylist() == [
            *map(str.upper, keys)
        ]
        assert batch_cache.size <= 2_000
    assert cache_misses.count("common") == 1
