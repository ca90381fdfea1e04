"""Joins optimized for skewed keys or a small batch on one side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Equivalent to 16 MB of 64-bit hashes.
MAX_BROADCAST_KEYS = 2_000_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` that has few rows per key, using null-safe equality.

    Spark broadcasts the lookup table if it is small enough. Otherwise AQE splits a skewed key across
    tasks, but only if both sides are shuffled solely for the join, which is not true of a plain
    equi-join to a just-aggregated table. These join keys differ from any grouping keys, so this join
    always qualifies. The leading hash key lets the sort skip most comparisons of long strings.
    """
    if not set(on) <= {name for name, _ in set(df.dtypes) & set(lookup_df.dtypes)}:
        raise TypeError(
            f"both sides must have the keys {list(on)}, with the same types"
        )
    key_aliases = {name: f"_other_{name}" for name in on}
    hash_condition = f"xxhash64({', '.join(key_aliases)}) = xxhash64({', '.join(key_aliases.values())})"
    join_condition = " AND ".join(
        [
            hash_condition,
            *(f"{name} <=> {alias}" for name, alias in key_aliases.items()),
        ]
    )
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    ).drop(*key_aliases.values())


def prefilter_by_keys(
    df: DataFrame, batch: DataFrame, on: Sequence[str], batch_size: int
) -> DataFrame:
    """Prefilter a large table to the join keys in ``batch`` during its scan, using a broadcast semi join.

    Only key hashes are broadcast, so callers must still join on the keys. If ``batch_size`` is too
    large to broadcast, shuffling the table is worth the cost and it is returned unfiltered.
    """
    if batch_size > MAX_BROADCAST_KEYS:
        return df
    key_hashes = F.broadcast(batch.select(F.xxhash64(*on).alias("_key_hash")))
    return df.join(key_hashes, F.xxhash64(*on) == F.col("_key_hash"), "left_semi")
