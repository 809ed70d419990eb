"""Byte-pair encoding (BPE) merges using a segment tree over the byte positions of a word.

Each leaf stores `rank * width + position`, where `rank` is the rank of the pair starting at that
position, and each internal node stores the minimum of its children. The root therefore identifies
the leftmost lowest-ranked pair. A merge updates three leaves: the merged position, the removed
right token and the previous active token. A word of n bytes takes O(n log n) steps.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterable, Mapping
from itertools import pairwise

import numpy as np
import pandas as pd

from orelake.llm.pieces import ID_TYPE

_LEAVES_PER_BATCH = 2**16
_MIN_VECTORIZED_BATCH = 24


class PairMerger:
    """Applies BPE merges to the bytes of words, using token ranks as token ids."""

    def __init__(self, ranks: Mapping[bytes, int]):
        # Sentinel for both the token at an inactive position and the rank of an unmergeable pair.
        self._none = max(ranks.values()) + 1
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._rank_of_pair = {
            self._pair(ranks[token[:split]], ranks[token[split:]]): rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(self._rank_of_pair), dtype=np.int64)
        self._pair_ranks = np.array([*self._rank_of_pair.values(), self._none])

    def merge(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """Return the token ids of each word, packed as ID_TYPE.

        Large batches of words with the same tree width are vectorized, with one merge per word
        per step. Small batches and long words are merged one word at a time, since the array
        overhead at each step would outweigh the gain.
        """
        words_by_width = defaultdict(list)
        ids_by_word = {}
        for word in words:
            words_by_width[1 << (len(word) - 1).bit_length()].append(word)
        for width, bucket in words_by_width.items():
            batch_size = max(1, _LEAVES_PER_BATCH // width)
            for start in range(0, len(bucket), batch_size):
                batch = bucket[start : start + batch_size]
                tokens, trees = self._plant(batch, width)
                if len(batch) >= _MIN_VECTORIZED_BATCH:
                    self._merge_in_step(tokens, trees, width)
                else:
                    for row in range(len(batch)):
                        self._merge_one(
                            memoryview(tokens[row]), memoryview(trees[row]), width
                        )
                ids_by_word.update(zip(batch, self._packed(tokens)))
        return ids_by_word

    def _pair(self, left, right):
        return left * (self._none + 1) + right

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_indices = self._pairs.get_indexer(self._pair(left, right).ravel())
        return self._pair_ranks[pair_indices].reshape(left.shape)

    def _plant(self, words: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """Build a token row and a segment tree per word. Rows end with at least one sentinel."""
        lengths = np.array([len(word) for word in words])
        tokens = np.full((len(words), width + 1), self._none)
        is_active = np.arange(width + 1) < lengths[:, None]
        tokens[is_active] = self._byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        trees = np.empty((len(words), 2 * width), np.int64)
        trees[:, width:] = self._ranks(
            tokens[:, :-1], tokens[:, 1:]
        ) * width + np.arange(width)
        level = width
        while level := level // 2:
            children = trees[:, 2 * level : 4 * level]
            trees[:, level : 2 * level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        return tokens, trees

    def _merge_one(self, tokens: memoryview, tree: memoryview, width: int) -> None:
        next_pos = array("q", range(1, width + 2))
        prev_pos = array("q", range(-1, width))
        while tree[1] < self._none * width:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            tokens[left], tokens[right] = rank, self._none
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            for pos in (right, left, max(prev_pos[left], 0)):
                pair = self._pair(tokens[pos], tokens[next_pos[pos]])
                min_key = self._rank_of_pair.get(pair, self._none) * width + pos
                node = width + pos
                while node and tree[node] != min_key:
                    tree[node] = min_key
                    min_key = min(min_key, tree[node ^ 1])
                    node = node // 2

    def _merge_in_step(self, tokens: np.ndarray, trees: np.ndarray, width: int) -> None:
        next_pos = np.tile(np.arange(1, width + 2), (len(tokens), 1))
        prev_pos = np.maximum(next_pos - 2, 0)
        rows = np.arange(len(tokens))
        while len(rows := rows[trees[rows, 1] < self._none * width]):
            rank, left = np.divmod(trees[rows, 1], width)
            right = next_pos[rows, left]
            tokens[rows, left], tokens[rows, right] = rank, self._none
            next_pos[rows, left] = successor = next_pos[rows, right]
            prev_pos[rows, successor] = left
            for pos in (right, left, prev_pos[rows, left]):
                ranks = self._ranks(
                    tokens[rows, pos], tokens[rows, next_pos[rows, pos]]
                )
                min_key, node = ranks * width + pos, width + pos
                for _ in range(width.bit_length()):
                    trees[rows, node] = min_key
                    min_key = np.minimum(min_key, trees[rows, node ^ 1])
                    node = node >> 1

    def _packed(self, tokens: np.ndarray) -> list[bytes]:
        is_active = tokens != self._none
        packed = tokens[is_active].astype(ID_TYPE).tobytes()
        end_offsets = ID_TYPE.itemsize * is_active.sum(axis=1).cumsum()
        return [
            packed[start:end] for start, end in pairwise([0, *end_offsets.tolist()])
        ]
