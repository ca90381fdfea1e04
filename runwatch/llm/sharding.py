"""Uniform shuffling into exact-size shards using a hypergeometric communication matrix.

Under a uniform permutation, the row counts sent from each input partition to each output bucket form
a random matrix with fixed row and column sums. Sampling that matrix first, then permuting each
partition, exchanging the sampled numbers of rows and permuting each bucket produces a uniform
permutation with one exchange and no global sort (Gustedt, J. Discrete Algorithms 2008).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from runwatch.llm.arrays import lengths_to_offsets
from runwatch.llm.tasks import distribute_package
from runwatch.storage.scratch import snapshot

# NumPy's hypergeometric sampler requires a population smaller than this.
_NUMPY_POPULATION_LIMIT = 10**9


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a random ``shard`` and a zero-based ``slot``. Shard sizes differ by at most one row.

    Assignment ignores column values, so nulls, ties and duplicates need no special handling and there is
    no key skew. Existing ``shard`` and ``slot`` columns are replaced. Empty input gives empty output.
    The shuffle is reproducible for the same ``seed`` and input partitions. The input is checkpointed
    first, so that a retried task sees the same rows that were counted.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    checkpointed = snapshot(
        df.drop("shard", "slot").select(F.struct("*").alias("row"))
    ).withColumns(
        {"sender": F.spark_partition_id(), "number": F.monotonically_increasing_id()}
    )
    row_counts = dict(checkpointed.groupBy("sender").count().collect())
    sent = np.array(
        [
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts, default=0) + 1)
        ]
    )

    # Split each shard into buckets, so there are more buckets than tasks even with few shards.
    num_tasks = max(
        len(sent), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    buckets_per_shard = math.ceil(4 * num_tasks / num_shards)
    received = np.array(
        [
            _split_evenly(size, buckets_per_shard)
            for size in _split_evenly(sent.sum(), num_shards)
        ]
    )

    distribute_package(df.sparkSession)
    bucket_fields = [
        StructField("shard", IntegerType()),
        StructField("first_slot", LongType()),
    ]
    bucketed = checkpointed.sortWithinPartitions(
        F.xxhash64(F.lit(seed), F.lit("send"), "number")
    ).mapInArrow(
        partial(_assign_rows_to_shards, sent=sent, received=received, seed=seed),
        StructType([*checkpointed.schema, *bucket_fields]),
    )
    bucket_window = Window.partitionBy("shard", "first_slot").orderBy(
        F.xxhash64(F.lit(seed), F.lit("receive"), "number")
    )
    slot = F.col("first_slot") + F.row_number().over(bucket_window) - 1
    return bucketed.select("row.*", "shard", slot.alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet directory per shard. Reading its files in name order yields rows in slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def sample_transfer_counts(
    partition_id: int, sent: np.ndarray, received: np.ndarray, seed: int
) -> np.ndarray:
    """Sample how many rows input partition ``partition_id`` sends to each output bucket.

    ``sent`` and ``received`` hold the row totals per partition and per bucket. The partition range is
    bisected repeatedly, and a multivariate hypergeometric sample splits the bucket capacities between
    the halves. Each sample is seeded by its partition range, so all tasks get consistent results
    without materialising the full matrix.
    """
    low, high, capacities = 0, len(sent), received
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed % (1 << 64), low, high])
        lower_counts = _sample_multivariate_hypergeometric(
            rng, capacities, int(sent[low:middle].sum())
        )
        if partition_id < middle:
            high, capacities = middle, lower_counts
        else:
            low = middle
            capacities = capacities - lower_counts
    return capacities


def sample_hypergeometric(
    rng: np.random.Generator, num_good: int, num_bad: int, sample_size: int
) -> int:
    """Draw a hypergeometric variate for any population size using inverse transform sampling."""
    if not (num_good and sample_size):
        return 0
    mean = sample_size * num_good / (num_good + num_bad)
    # Truncate the tails: the probability mass further from the mean is negligible in double precision.
    max_deviation = 10 * math.sqrt(mean) + 40
    low = max(0, sample_size - num_bad, int(mean - max_deviation))
    high = min(num_good, sample_size, int(mean + max_deviation))
    k = np.arange(low, high, dtype=np.float64)
    log_ratios = np.log(
        (num_good - k) * (sample_size - k) / ((k + 1) * (num_bad - sample_size + k + 1))
    )
    log_masses = np.concatenate([[0.0], np.cumsum(log_ratios)])
    cumulative = np.cumsum(np.exp(log_masses - log_masses.max()))
    return low + int(np.searchsorted(cumulative, rng.random() * cumulative[-1]))


def _sample_multivariate_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    remaining = int(counts.sum())
    if remaining < _NUMPY_POPULATION_LIMIT:
        return rng.multivariate_hypergeometric(counts, sample_size)
    sampled_counts = []
    for count in counts.tolist():
        remaining -= count
        sampled_counts.append(sample_hypergeometric(rng, count, remaining, sample_size))
        sample_size -= sampled_counts[-1]
    return np.array(sampled_counts)


def _split_evenly(total: int, num_parts: int) -> np.ndarray:
    return total // num_parts + (np.arange(num_parts) < total % num_parts)


def _assign_rows_to_shards(
    batches: Iterator[pa.RecordBatch], sent: np.ndarray, received: np.ndarray, seed: int
) -> Iterator[pa.RecordBatch]:
    """Assign a partition's permuted rows to shard buckets using its row of the communication matrix."""
    first_slots = (np.cumsum(received, axis=1) - received).ravel()
    bounds, row_offset = None, 0
    for batch in batches:
        if bounds is None:
            bounds = lengths_to_offsets(
                sample_transfer_counts(
                    batch["sender"][0].as_py(), sent, received.ravel(), seed
                )
            )
        bucket_ids = (
            np.searchsorted(
                bounds, np.arange(row_offset, row_offset + len(batch)), side="right"
            )
            - 1
        )
        row_offset += len(batch)
        batch = batch.append_column(
            "shard", pa.array(bucket_ids // received.shape[1], pa.int32())
        )
        yield batch.append_column(
            "first_slot", pa.array(first_slots[bucket_ids], pa.int64())
        )
