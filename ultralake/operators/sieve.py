"""Single-hash Bloom filters that restrict a shuffle to the few rows that need it.

Each filter is a bitmap of hashes, small enough to broadcast regardless of table size. It allows
false positives but no false negatives, so matches must still be compared exactly. A saturated
filter hurts performance but never changes a result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    zeroifnull,
)

# Maximum number of rows in a filter, each holding one 64-bit word.
WORDS = 2**20


def of(rows: DataFrame, key_hash: Column) -> DataFrame:
    """Build a Bloom filter from the 64-bit hashes of `rows`."""
    word_index, bit_mask = _bit_position(key_hash)
    return rows.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))


def build_duplicate_filter(rows: DataFrame, key_hash: Column) -> DataFrame:
    """Build a Bloom filter of hashes that occur more than once. Only the hashes are shuffled."""
    counts = rows.groupBy(key_hash.alias("hash")).count()
    return of(counts.filter(col("count") > 1), col("hash"))


def split(
    rows: DataFrame, key_hash: Column, bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches against the Bloom filter."""
    word_index, bit_mask = _bit_position(key_hash)
    is_match = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    bitmap = broadcast(bloom_filter)
    return rows.join(bitmap, is_match, "left_semi"), rows.join(
        bitmap, is_match, "left_anti"
    )


def flag_matches(
    rows: DataFrame, key_hash: Column, bloom_filter: DataFrame
) -> DataFrame:
    """Add an `is_caught` column marking possible matches, as a single-pass alternative to `split`."""
    word_index, bit_mask = _bit_position(key_hash)
    joined = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    is_match = bit_mask.bitwiseAND(zeroifnull("_bits")) != 0
    return joined.withColumn("is_caught", is_match).drop("_word", "_bits")


def _bit_position(key_hash: Column) -> tuple[Column, Column]:
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    return shiftright(key_hash, 6).bitwiseAND(WORDS - 1), bit_mask
