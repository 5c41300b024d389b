"""A distributed Bloom filter stored as a table, so it doesn't have to fit in one machine's memory.

It is a split-block filter (Putze, Sanders and Singler, 2007): a key hashes to one row of eight 64-bit words and sets
one bit in each. Building the filter is an aggregation and probing it is a join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    expr,
    least,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from gevel.operators.joins import broadcast_if_small, is_broadcastable

WORD_COLUMNS = tuple(f"word_{index}" for index in range(8))

# 16 bits per key, which gives a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter on ``key``, with columns ``block``, ``blocks`` (the block count) and ``WORD_COLUMNS``."""
    return _build_filter_blocks(df, key, df.count() // KEYS_PER_BLOCK + 1)


def filter_definitely_absent(
    df: DataFrame, key: str, bloom_filter: DataFrame
) -> DataFrame:
    """Return the rows whose key is definitely not in the Bloom filter."""
    first_block = bloom_filter.select("blocks").first()
    if first_block is None:
        return df
    filter_df = broadcast_if_small(bloom_filter, first_block.blocks)
    return df.join(
        filter_df, _might_contain(df[key], filter_df, first_block.blocks), "left_anti"
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, max_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split wide rows into possible matches and definite non-matches before a join with single-column ``keys_df``.

    A Bloom filter of the keys is broadcast so that non-matches can skip the join: ``df`` is scanned twice instead of
    shuffled. All rows are returned as possible matches if ``max_keys``, an upper bound on the key count, is small enough
    to broadcast the keys themselves or too large to broadcast even the filter. Null is treated as a regular key.
    """
    if is_broadcastable(max_keys) or not is_broadcastable(max_keys // KEYS_PER_BLOCK):
        return df, df.limit(0)
    (key_field,), num_blocks = keys_df.schema, max_keys // KEYS_PER_BLOCK + 1
    filter_df = broadcast(_build_filter_blocks(keys_df, key_field.name, num_blocks))
    # Cast to the key's type, because equal numbers of different types hash differently.
    may_match = _might_contain(
        df[key_field.name].try_cast(key_field.dataType), filter_df, num_blocks
    )
    return df.join(filter_df, may_match, "left_semi"), df.join(
        filter_df, may_match, "left_anti"
    )


def _build_filter_blocks(df: DataFrame, key: str, num_blocks: int) -> DataFrame:
    words = (
        bit_or(call_function("shiftleft", expr("1L"), bit)).alias(word)
        for word, bit in _bit_positions(key).items()
    )
    return df.groupBy(_block(key, num_blocks).alias("block")).agg(
        lit(num_blocks).alias("blocks"), *words
    )


def _might_contain(key: Column, bloom_filter: DataFrame, num_blocks: int) -> Column:
    all_bits_set = (
        least(
            *(
                bit_get(bloom_filter[word], bit)
                for word, bit in _bit_positions(key).items()
            )
        )
        == 1
    )
    return (_block(key, num_blocks) == bloom_filter["block"]) & all_bits_set


def _block(key: Column | str, num_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(num_blocks))


def _bit_positions(key: Column | str) -> dict[str, Column]:
    second_hash = xxhash64(key, lit(1))
    return {
        word: shiftright(second_hash, 6 * index).bitwiseAND(63).cast("int")
        for index, word in enumerate(WORD_COLUMNS)
    }
