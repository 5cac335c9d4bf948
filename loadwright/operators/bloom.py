"""A Bloom filter stored as a table so that it scales with the data.

This is a split block Bloom filter: a key's hash selects one block of eight 64-bit words and sets
one bit in each word. Each block is a row, so building is an aggregation, probing is a join, and the
filter never has to fit on one machine. At 12 bits per key, the false positive rate is about 0.5%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS_PER_BLOCK = 8


def build_filter(df: DataFrame, key: str, bits_per_key: int = 12) -> DataFrame:
    """Build a Bloom filter over the integer column `key`, with one row per non-empty block."""
    block_count = 1 + df.count() * bits_per_key // (64 * WORDS_PER_BLOCK)
    return (
        df.groupBy(F.expr(_block_index(key, block_count)))
        .agg(
            *(
                F.expr(f"bit_or({_bit_mask(key, word)}) AS word_{word}")
                for word in range(WORDS_PER_BLOCK)
            )
        )
        .withColumn("block_count", F.lit(block_count).cast("long"))
    )


def probe_filter(
    df: DataFrame, key: str, blocks: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean `output_col` that is false only if the key is definitely not in the filter."""
    (block_count,) = blocks.select("block_count").first() or (1,)
    all_bits_set = " AND ".join(
        f"word_{word} & {_bit_mask(key, word)} != 0" for word in range(WORDS_PER_BLOCK)
    )
    return (
        df.selectExpr("*", _block_index(key, block_count))
        .join(blocks, "block", "left")
        .select(
            *df.columns, F.expr(f"coalesce({all_bits_set}, false)").alias(output_col)
        )
    )


def _block_index(key: str, block_count: int) -> str:
    return f"pmod(xxhash64(bigint(`{key}`)), {block_count}) AS block"


def _bit_mask(key: str, word: int) -> str:
    """Return SQL for the key's bit mask in one word, using six bits of a second, independent hash."""
    return (
        f"shiftleft(1L, int(shiftright(xxhash64(bigint(`{key}`), 1), {6 * word}) & 63))"
    )
