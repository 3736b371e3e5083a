"""A Bloom filter stored as a table, so it scales with the key count and does not need to fit on one machine.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): each key hashes to one row of eight
64-bit words and sets one bit in each. At 40 keys per row (under 2 bytes per key), the false positive
rate is about 0.3% regardless of size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_BLOCK = 40
WORD_COLUMNS = tuple(f"word_{index}" for index in range(8))


def _block_index(key_col: str, block_count: int) -> Column:
    return F.pmod(F.xxhash64(key_col), F.lit(block_count))


def _bit_mask(key_col: str, word_col: str) -> Column:
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.hash(F.lit(word_col), key_col).bitwiseAND(63),
    )


def build_bloom_filter(df: DataFrame, key_col: str) -> DataFrame:
    """Build a Bloom filter over ``key_col`` as rows of ``block``, ``block_count`` and the eight word columns."""
    block_count = df.count() // KEYS_PER_BLOCK + 1
    word_aggs = [
        F.bit_or(_bit_mask(key_col, word_col)).alias(word_col)
        for word_col in WORD_COLUMNS
    ]
    blocks = df.groupBy(_block_index(key_col, block_count).alias("block")).agg(
        *word_aggs
    )
    return blocks.withColumn("block_count", F.lit(block_count).cast("long"))


def probe_bloom_filter(
    df: DataFrame, key_col: str, blocks: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: false if the key is definitely not in the filter, true if it might be."""
    first_block = blocks.select("block_count").first()
    if first_block is None:
        return df.withColumn(output_col, F.lit(False))
    joined_df = df.withColumn(
        "block", _block_index(key_col, first_block.block_count)
    ).join(blocks, "block", "left")
    all_bits_set = F.least(
        *[
            F.zeroifnull(word_col).bitwiseAND(_bit_mask(key_col, word_col)) != 0
            for word_col in WORD_COLUMNS
        ]
    )
    return joined_df.select(*df.columns, all_bits_set.alias(output_col))
