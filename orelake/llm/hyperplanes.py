"""Random-hyperplane locality-sensitive hashing (LSH) for vectors (Charikar 2002).

Each signature bit records which side of a random hyperplane a vector lies on. Two vectors differ
in each bit with probability angle / pi. The leading bits determine the vector's bucket in each
hash table, and the full signatures can estimate the angle without the original vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SIGNATURE_TYPE = pa.struct({"signature": pa.binary(), "buckets": pa.list_(pa.int32())})

_LEAST_BITS, _MOST_BITS = 6, 31
_ROWS_PER_BUCKET = 256
_EXTRA_BITS = 160


@dataclass(frozen=True)
class LshTables:
    """An LSH scheme with `count` hash tables of `bits` hyperplanes each and `width`-bit signatures.

    Two vectors are candidates if they share a bucket and the Hamming distance between their
    signatures is at most `most_flips`.
    """

    bits: int
    count: int
    width: int
    most_flips: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_vectors: int, min_cosine: float, miss_rate: float
    ) -> LshTables:
        """Choose parameters that keep buckets small and the false negative rate within `miss_rate`.

        The error budget is split 90% to pairs that share no bucket and 10% to the Hamming filter.
        """
        flip_prob = math.acos(min_cosine) / math.pi
        bits = min(
            max((num_vectors // _ROWS_PER_BUCKET).bit_length(), _LEAST_BITS), _MOST_BITS
        )
        table_miss_prob = 1 - (1 - flip_prob) ** bits
        num_tables = (
            math.ceil(math.log(0.9 * miss_rate, table_miss_prob))
            if table_miss_prob
            else 1
        )
        width = 64 * math.ceil((bits * num_tables + _EXTRA_BITS) / 64)
        distance_probs = np.polynomial.polynomial.polypow(
            [1 - flip_prob, flip_prob], width
        )
        max_distance = int((distance_probs[::-1].cumsum() > 0.1 * miss_rate).sum()) - 1
        return cls(bits, num_tables, width, max_distance)

    def sign(self, vectors: pa.Array) -> pa.Array:
        """Compute each vector's `signature` and its bucket in every hash table."""
        dims = vectors.value_lengths().to_numpy()
        signs = np.empty((len(vectors), self.width), bool)
        for dim in np.unique(dims):
            planes = np.random.default_rng(self.seed).normal(size=(dim, self.width))
            signs[dims == dim] = (
                normalize_rows(vectors.filter(dims == dim)) @ planes > 0
            )
        signatures = np.packbits(signs, axis=1)
        offsets = self.count * np.arange(len(vectors) + 1)
        buckets = pa.ListArray.from_arrays(offsets, self.buckets(signatures).ravel())
        return pa.StructArray.from_arrays(
            [pa.array(map(bytes, signatures)), buckets], SIGNATURE_TYPE.names
        )

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return the bucket in every hash table for each row of signature bytes."""
        signs = np.unpackbits(signatures, axis=1, count=self.count * self.bits)
        place_values = 1 << np.arange(self.bits, dtype=np.int32)
        return signs.reshape(-1, self.count, self.bits) @ place_values

    def are_candidates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a pairwise mask of the `left` and `right` signatures within the Hamming threshold."""
        distances = np.zeros((len(left), len(right)), np.uint16)
        for left_words, right_words in zip(
            left.view(np.uint64).T, right.view(np.uint64).T
        ):
            distances += np.bitwise_count(left_words[:, None] ^ right_words)
        return distances <= self.most_flips


def normalize_rows(vectors: pa.Array) -> np.ndarray:
    """L2-normalize vectors into the rows of a float64 matrix. All must be nonzero and of equal dimension."""
    matrix = vectors.flatten().cast(pa.float64()).to_numpy().reshape(len(vectors), -1)
    # Scale first to avoid overflow or underflow when squaring extreme values.
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
