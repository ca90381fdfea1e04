"""A Bloom filter stored as a table so that it can scale beyond a single machine.

The filter is split into 512-bit blocks (Putze, Sanders and Singler, 2007), one per row. Each key
sets one bit in each of the eight words of a single block, so building the filter is an aggregation
and probing it is an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from runwatch import schemas
from runwatch.operators.runs import filter_not_null

WORDS_PER_BLOCK = 8
BLOOM_FILTER = schemas.build_schema(
    block_count=schemas.LONG, block=schemas.LONG, words=ArrayType(schemas.LONG)
)


def _block_index(key_col: str, block_count: Column) -> Column:
    return F.pmod(F.xxhash64(key_col), block_count)


def _bit_masks(key_col: str) -> list[Column]:
    """Return a single-bit mask per word in the block, each selected by six bits of a second hash."""
    hash_bits = F.xxhash64(F.lit("bits"), key_col)
    return [
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), position.bitwiseAND(63).cast("int")
        )
        for position in (
            F.shiftright(hash_bits, 6 * word_index)
            for word_index in range(WORDS_PER_BLOCK)
        )
    ]


def build_filter(df: DataFrame, key_col: str, bits_per_key: int = 16) -> DataFrame:
    """Build a Bloom filter of the non-null keys. The false positive rate is about 0.1% at 16 bits per key."""
    keys = filter_not_null(df, key_col)
    key_count = keys.agg(F.approx_count_distinct(key_col)).first()[0]
    block_count = F.lit(key_count * bits_per_key // (64 * WORDS_PER_BLOCK) + 1).cast(
        "long"
    )
    return (
        keys.groupBy(_block_index(key_col, block_count).alias("block"))
        .agg(F.array(*[F.bit_or(mask) for mask in _bit_masks(key_col)]).alias("words"))
        .withColumn("block_count", block_count)
    )


def probe_filter(
    df: DataFrame, key_col: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: false if the key is definitely not in the filter, true if it might be."""
    block_count = bloom_filter.select(F.max("block_count")).scalar()
    masks = F.array(*_bit_masks(key_col))
    all_bits_set = (
        F.zip_with("words", masks, lambda word, mask: word.bitwiseAND(mask)) == masks
    )
    return (
        df.withColumn("block", _block_index(key_col, block_count))
        .join(bloom_filter.select("block", "words"), "block", "left")
        .withColumn(output_col, F.coalesce(all_bits_set, F.lit(False)))
        .drop("block", "words")
    )
