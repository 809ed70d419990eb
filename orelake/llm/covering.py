"""Exact Hamming-distance join of 64-bit fingerprints using anchor points.

The anchors are the codewords of a Hamming code, which has covering radius 1: every word is within
one bit of exactly one anchor, its home anchor. A fingerprint within d bits of another is therefore
within 1 + d bits of the other's home anchor. Indexing each fingerprint by its home anchor and
replicating it to probe all anchors within 1 + d bits thus finds every matching pair
(Afrati et al., "Fuzzy Joins Using MapReduce", 2012).

Fingerprints are first XOR-folded to the code length, which never increases a distance.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from math import comb
from operator import xor

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelake.llm.lookups import join_lookup_table
from orelake.scratch import materialize

COVERING_RADIUS = 1
INDEX_ROWS_PER_BLOCK = 2048

_FINGERPRINT_BITS = 64
_MAX_OFFSETS = 1_000_000
_REPLICATION_COST_IN_COMPARISONS = 200


@dataclass(frozen=True)
class HammingCode:
    """A perfect code in which the 1-based positions of a codeword's set bits XOR to zero."""

    check_bits: int

    @classmethod
    def cheapest(cls, num_fingerprints: int, max_distance: int) -> HammingCode:
        """Choose the 31- or 63-bit code, whichever has lower replication plus comparison cost."""

        def estimate_cost(code: HammingCode) -> float:
            replication_factor = (
                code.ball_size(COVERING_RADIUS + max_distance) / 2**code.check_bits
            )
            rows_per_anchor = num_fingerprints / 2 ** (code.length - code.check_bits)
            return replication_factor * (
                _REPLICATION_COST_IN_COMPARISONS + rows_per_anchor
            )

        return min(cls(5), cls(6), key=estimate_cost)

    @property
    def length(self) -> int:
        return 2**self.check_bits - 1

    def ball_size(self, radius: int) -> int:
        return sum(comb(self.length, flips) for flips in range(radius + 1))

    def fold(self, fingerprint: Column) -> Column:
        starts = range(0, _FINGERPRINT_BITS, self.length)
        parts = [F.shiftrightunsigned(fingerprint, start) for start in starts]
        return reduce(Column.bitwiseXOR, parts).bitwiseAND(2**self.length - 1)

    def syndrome(self, word: Column) -> Column:
        """Return the 1-based bit position where `word` and its home anchor differ; 0 if equal."""

        def compute_parity(check_bit: int) -> Column:
            mask = sum(
                1 << bit for bit in range(self.length) if (bit + 1) >> check_bit & 1
            )
            return F.shiftleft(
                F.bit_count(word.bitwiseAND(mask)).bitwiseAND(1), check_bit
            )

        return reduce(Column.bitwiseOR, map(compute_parity, range(self.check_bits)))

    def offsets(self, radius: int) -> pa.Table:
        """Return all XOR masks with up to `radius` set bits.

        Each mask is paired with the syndrome of the words that it maps to anchors.
        """
        if self.ball_size(radius) > _MAX_OFFSETS:
            raise ValueError(
                f"Too many anchors lie within {radius} of {self.length} bits"
            )
        positions = range(self.length)
        flips = [
            bits
            for count in range(radius + 1)
            for bits in combinations(positions, count)
        ]
        return pa.table(
            {
                "syndrome": [
                    reduce(xor, (bit + 1 for bit in bits), 0) for bits in flips
                ],
                "offset": [sum(1 << bit for bit in bits) for bits in flips],
            }
        )


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    code: HammingCode | None = None,
    block_residents: int = INDEX_ROWS_PER_BLOCK,
) -> DataFrame:
    """Find all pairs within `max_distance` bits among the distinct values in `fingerprint`.

    Each pair is returned once, as `fingerprint` and `neighbour`. The input is read several times.
    To mitigate skew, an anchor with more than `block_residents` indexed fingerprints is split into
    blocks of about that size, which go to different tasks. Like `code`, this affects only
    performance, not the result.
    """
    code = code or HammingCode.cheapest(fingerprints.count(), max_distance)
    spark = fingerprints.sparkSession
    offsets = spark.createDataFrame(code.offsets(COVERING_RADIUS + max_distance))
    anchored_df = (
        fingerprints.select(
            "fingerprint", code.fold(F.col("fingerprint")).alias("word")
        )
        .withColumn("syndrome", code.syndrome(F.col("word")))
        .withColumn(
            "home", F.expr("word ^ shiftrightunsigned(shiftleft(1L, syndrome), 1)")
        )
    )
    index_df = anchored_df.selectExpr("home AS anchor", "fingerprint AS neighbour")
    probe_df = anchored_df.join(F.broadcast(offsets), "syndrome").selectExpr(
        "word ^ offset AS anchor", "home", "fingerprint"
    )
    # A pair would match at both home anchors. Compare only at the greater one to avoid duplicates.
    probe_df = probe_df.filter("anchor >= home").selectExpr(
        "anchor", "fingerprint", "anchor > home AS is_away"
    )
    return (
        _join_on_anchor(probe_df, index_df, block_residents)
        .filter(F.expr("bit_count(fingerprint ^ neighbour)") <= max_distance)
        .filter("is_away OR fingerprint < neighbour")
        .select("fingerprint", "neighbour")
    )


def _join_on_anchor(
    probe_df: DataFrame, index_df: DataFrame, block_residents: int
) -> DataFrame:
    """Join on `anchor`, salting skewed keys.

    For a skewed anchor, each index row is hashed to one block and probe rows are replicated to all.
    """
    num_blocks = F.ceil(F.count("*") / block_residents).alias("blocks")
    skewed_anchors = materialize(
        index_df.groupBy("anchor").agg(num_blocks).filter("blocks > 1")
    )
    join_keys = ["anchor"]
    if skewed_anchors.count():
        join_keys.append("block")
        index_df = join_lookup_table(index_df, skewed_anchors, "anchor").selectExpr(
            *index_df.columns, "pmod(xxhash64(neighbour), coalesce(blocks, 1)) AS block"
        )
        probe_df = join_lookup_table(probe_df, skewed_anchors, "anchor").selectExpr(
            *probe_df.columns, "explode(sequence(0, coalesce(blocks, 1) - 1)) AS block"
        )
    return probe_df.join(index_df.hint("shuffle_hash"), join_keys)
