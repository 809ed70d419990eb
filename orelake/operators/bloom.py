"""A Bloom filter stored as a DataFrame, so it can scale beyond a single machine.

Spark's built-in filter is a single in-memory object. This one is register-blocked (Putze et al.,
"Cache-, Hash- and Space-Efficient Bloom Filters", 2007): all bits of a key fall in one 64-bit
word, so building it takes one aggregation and probing it takes one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelake.operators.joins import fits_broadcast

FILTER_COLUMNS = {
    "first_word": "bigint",
    "words": "array<bigint>",
    "word_count": "bigint",
}

# Allocating 16 bits per key and setting five gives a false positive rate of about 0.5%.
BITS_PER_KEY = 16
_BITS_SET_PER_KEY = 5
_WORDS_PER_ROW = 1024


def build_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter over `column`, using two bytes per value."""
    word_count = df.count() * BITS_PER_KEY // 64 + 1
    masks = df.select(_word_no(column, word_count), _bit_mask(column)).toDF(
        "word_no", "bits"
    )
    zero_words = df.sparkSession.range(word_count).selectExpr("id", "0L")
    words = (
        masks.union(zero_words).groupBy("word_no").agg(F.bit_or("bits").alias("bits"))
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("word_no", "bits")))
    return words.groupBy(
        F.expr(f"word_no - word_no % {_WORDS_PER_ROW}").alias("first_word")
    ).agg(sorted_words["bits"].alias("words"), F.lit(word_count).alias("word_count"))


def with_membership(
    df: DataFrame, column: str, bloom_df: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col`, false if the value is definitely absent. Values should be distinct."""
    word_count = bloom_df.select("word_count").first()[0]
    words = bloom_df.select("first_word", F.posexplode("words"))
    words = words.selectExpr("first_word + pos AS _word_no", "col AS _bits")
    probe_df = df.withColumn("_word_no", _word_no(column, word_count))
    might_contain = _bit_mask(column).bitwiseAND(F.bitwise_not("_bits")) == 0
    words = F.broadcast(words) if fits_broadcast(words) else words
    return probe_df.join(words, "_word_no").select(
        *df.columns, might_contain.alias(output_col)
    )


def split_by_membership(
    df: DataFrame, column: str, bloom_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches. The filter is broadcast."""
    word_index = _word_no(column, bloom_df.select("word_count").first()[0])
    offset = (word_index % _WORDS_PER_ROW).cast("int")
    words = F.broadcast(
        bloom_df.selectExpr("first_word AS _first_word", "words AS _words")
    )
    missing_bits = _bit_mask(column).bitwiseAND(F.bitwise_not(F.get("_words", offset)))
    might_contain = (F.col("_first_word") == word_index - offset) & (missing_bits == 0)
    return df.join(words, might_contain, "left_semi"), df.join(
        words, might_contain, "left_anti"
    )


def _word_no(column: str, word_count: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(word_count))


def _bit_mask(column: str) -> Column:
    """Build the key's 64-bit mask, taking each bit position from six bits of a second hash."""
    positions = (
        f"int(shiftright(xxhash64({column}, 1), {6 * i}) & 63)"
        for i in range(_BITS_SET_PER_KEY)
    )
    return F.expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))
