"""Bloom filtering of duplicate keys, so that only candidate duplicates need a shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
)

# A filter has at most this many rows, each a 64-bit word, so it can always be broadcast.
FILTER_WORDS = 2**20

_BITS_PER_KEY = 3


def build_duplicate_bloom_filter(df: DataFrame, key_hash: Column) -> DataFrame:
    """Build a Bloom filter of the duplicated 64-bit key hashes. Only hashes are shuffled."""
    hash_counts = df.groupBy(key_hash.alias("hash")).count()
    word_index, mask = _bloom_word_and_mask(col("hash"))
    duplicate_hashes = hash_counts.filter(col("count") > 1)
    return duplicate_hashes.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )


def split_by_bloom_filter(
    df: DataFrame, key_hash: Column, bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be in the filter and those whose key is not.

    ``bloom_filter`` is the materialized result of :func:`build_duplicate_bloom_filter`. The first
    DataFrame includes false positives, and contains most rows once the number of duplicate keys
    approaches the filter's size in bits, so it must still be matched on the actual keys.
    """
    word_index, mask = _bloom_word_and_mask(col("_sought"))
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    hashed_df = df.withColumn("_sought", key_hash)
    splits = [
        hashed_df.join(broadcast(bloom_filter), might_contain, how)
        for how in ("left_semi", "left_anti")
    ]
    return splits[0].drop("_sought"), splits[1].drop("_sought")


def _bloom_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bitmask for a key hash."""
    bit_positions = [
        shiftright(key_hash, 6 * n).bitwiseAND(63) for n in range(_BITS_PER_KEY)
    ]
    one = lit(1).cast("bigint")
    bits = [
        call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    ]
    word_index = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), FILTER_WORDS)
    return word_index, reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
