from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from runwatch.llm.queries import shard_assignment
from runwatch.llm.sharding import (
    sample_hypergeometric,
    sample_transfer_counts,
    shuffle_into_shards,
    write_shards,
)
from tests.comparison import values
from tests.llm.corpora import (
    documents,
    build_edge_case_rows,
    read_sample_table,
    with_conflicting_columns,
)


def assert_exact_shards(sharded_df, num_rows: int, num_shards: int) -> None:
    assert values(sharded_df, "shard", "slot") == sorted(
        (n % num_shards, n // num_shards) for n in range(num_rows)
    )


@pytest.mark.parametrize("scale", [1, 10**9])
def test_separately_sampled_transfer_counts_match_marginal_totals(scale):
    row_sums = scale * np.array([5, 0, 17, 1, 7])
    column_sums = scale * np.array([8, 8, 7, 7, 0])
    matrix = np.array(
        [
            sample_transfer_counts(sender, row_sums, column_sums, seed=3)
            for sender in range(len(row_sums))
        ]
    )
    assert matrix.min() >= 0
    assert np.array_equal(matrix.sum(axis=1), row_sums) and np.array_equal(
        matrix.sum(axis=0), column_sums
    )


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    transfer_histogram = Counter(
        sample_transfer_counts(2, np.array([3, 3, 4]), np.array([5, 5]), seed)[0]
        for seed in range(4000)
    )
    sampler_histogram = Counter(
        sample_hypergeometric(rng, 5, 5, 4) for _ in range(4000)
    )
    expected_pmf = [
        math.comb(5, k) * math.comb(5, 4 - k) / math.comb(10, 4) for k in range(5)
    ]
    for histogram in (transfer_histogram, sampler_histogram):
        assert [histogram[k] / 4000 for k in range(5)] == pytest.approx(
            expected_pmf, abs=0.025
        )


def test_sorted_and_skewed_input_is_shuffled_uniformly(spark):
    skewed_df = spark.range(0, 15_000, numPartitions=1).union(
        spark.range(15_000, 20_003, numPartitions=6)
    )
    sharded_df = shuffle_into_shards(skewed_df, 5)
    assert_exact_shards(sharded_df, 20_003, 5)
    ids, shards, slots = np.array(values(sharded_df, "id", "shard", "slot")).T
    assert np.array_equal(ids, np.arange(20_003))

    # Chi-square test of input deciles against the quartiles of each shard (171 degrees of freedom).
    observed = np.histogram2d(ids, shards * 4001 + slots, bins=(10, 20))[0]
    assert 110 < ((observed - observed.mean()) ** 2 / observed.mean()).sum() < 245
    assert np.mean(shards[1:] == shards[:-1]) == pytest.approx(0.2, abs=0.015)


def test_seed_determines_shuffle_order(spark):
    baseline, same_seed_rows, other_seed_rows = (
        values(shuffle_into_shards(spark.range(99), 4, seed), "id", "shard", "slot")
        for seed in (1, 1, -2)
    )
    assert baseline == same_seed_rows != other_seed_rows


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(shuffle_into_shards(spark.range(300), 3), str(tmp_path / "out"))
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(100))


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(documents(spark, build_edge_case_rows()))
    sharded_df = shuffle_into_shards(docs_df.withColumn("shard", F.lit("old")), 16)
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    assert values(sharded_df, "doc_id", "text") == values(docs_df, "doc_id", "text")
    assert_exact_shards(sharded_df, len(build_edge_case_rows()), 16)
    assert shuffle_into_shards(documents(spark, []), 16).isEmpty()


def test_report_computes_checksums_after_shuffle(spark, tmp_path, monkeypatch):
    def shuffle_and_corrupt(df, num_shards):
        # Simulate data corruption in the shuffle output.
        return shuffle_into_shards(df, num_shards).withColumn(
            "text", F.concat("text", F.lit("!"))
        )

    documents(spark, ["one", "three"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    monkeypatch.setattr("runwatch.llm.queries.shuffle_into_shards", shuffle_and_corrupt)
    assert values(
        shard_assignment(spark, str(tmp_path)), "doc_id", "size", "text_crc32"
    ) == [
        (0, 5, zlib.crc32(b"one!")),
        (1, 7, zlib.crc32(b"three!")),
    ]


def test_report_on_sample_data(spark, small_folder):
    content_by_id = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_table(small_folder, "documents")
    }
    sharded_df = shard_assignment(spark, small_folder)
    assert_exact_shards(sharded_df, len(content_by_id), 16)
    assert values(sharded_df, "doc_id", "size", "text_crc32", "law", "grown_shard") == [
        (doc_id, len(content) + 1, zlib.crc32(content), "rows", None)
        for doc_id, content in content_by_id.items()
    ]
