"""A split-block Bloom filter stored as a DataFrame, so its size is not limited.

Each key hashes to one block of eight 64-bit words and one bit per word (Putze, Sanders and Singler,
"Cache-, Hash- and Space-Efficient Bloom Filters", 2007). At 32 keys per block the filter takes
about 2.3 bytes per key and has a false positive rate of about 0.1%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayhouse.operators.joins import join_lookup

KEYS_PER_BLOCK = 32
_WORD_INDEXES = range(8)


def _block_index(key: str, num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(key), num_blocks).alias("block")


def _bit_mask_sql(key: str, word_index: int) -> str:
    return (
        f"shiftleft(1L, int(shiftright(xxhash64(`{key}`, 1), {6 * word_index}) & 63))"
    )


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter of the non-null keys: one row per non-empty block, with the block count in `blocks`."""
    keys_df = df.select(key).dropna()
    num_blocks = F.lit(
        keys_df.agg(F.approx_count_distinct(key)).first()[0] // KEYS_PER_BLOCK + 1
    )
    word_aggs = (
        F.expr(f"bit_or({_bit_mask_sql(key, i)}) AS word_{i}") for i in _WORD_INDEXES
    )
    return keys_df.groupBy(_block_index(key, num_blocks)).agg(
        num_blocks.cast("bigint").alias("blocks"), *word_aggs
    )


def might_contain(
    df: DataFrame, key: str, bloom_df: DataFrame, output_col: str
) -> DataFrame:
    """Add the boolean `output_col`, which is false only for keys that are definitely not in the filter."""
    hashed_df = df.select(
        "*", _block_index(key, bloom_df.select("blocks").limit(1).scalar())
    )
    all_bits_set = " AND ".join(
        f"word_{i} & {_bit_mask_sql(key, i)} <> 0" for i in _WORD_INDEXES
    )
    return join_lookup(hashed_df, bloom_df, ["block"]).select(
        *df.columns, F.expr(f"coalesce({all_bits_set}, false)").alias(output_col)
    )
