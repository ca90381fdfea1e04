"""Candidate bucketing for a chosen-path similarity join (Christiani, Pagh and Sivertsen, ICDE 2018).

Each *repetition* starts with all sets in one bucket. A bucket samples ``1 / threshold`` MinHash positions
on average and, for each, partitions its sets by the value at that position. A pair at the threshold thus
collides in one child bucket in expectation, while less similar pairs separate quickly. Splitting continues
until a bucket is small enough for brute-force comparison. The probability that one repetition finds a
similar pair decreases with its depth, so repetitions are added until the target recall is reached.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.llm.shingles import NUM_MINHASHES
from runwatch.operators.joins import lookup_join, prefilter_by_keys
from runwatch.storage.scratch import ScratchDir

# Tree depth assumed when choosing the initial number of repetitions.
_EXPECTED_DEPTH = 3

# A bucket is dense if the mean similarity of its sampled pairs reaches this fraction of the threshold.
# Splitting such a bucket would barely reduce its size.
_DENSE_SHARE = 0.75
_SAMPLED_PAIRS = 4


@dataclass(frozen=True)
class ChosenPaths:
    """Chosen-path bucketing with a target recall.

    ``recall`` is the minimum probability of finding a pair whose similarity equals ``threshold``.
    More similar pairs are found with higher probability.
    """

    threshold: float = 0.8
    recall: float = 0.999
    max_bucket: int = 2000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.max_bucket >= 2
        ):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, and a bucket hold two sets"
            )
        if self.expected_recall([1] * 1000) < self.recall:
            raise ValueError(
                f"{NUM_MINHASHES} tokens are too few for this recall at so low a threshold"
            )

    @property
    def min_agreement(self) -> int:
        """Minimum matching MinHashes for a pair to be verified. Uses a quarter of the false negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), (1 - self.recall) / 4)
        )

    def expected_recall(self, depths: list[int]) -> float:
        """Return the probability that a pair at the threshold is verified, given each repetition's depth."""
        miss_prob = np.ones(NUM_MINHASHES + 1)
        for depth, repetitions in zip(*np.unique(depths, return_counts=True)):
            miss_prob *= (1 - self._survival(depth)) ** repetitions
        return float(
            (self._agreement_odds() * (1 - miss_prob))[self.min_agreement :].sum()
        )

    def buckets(self, sets: DataFrame, scratch: ScratchDir) -> DataFrame:
        """Assign rows of ``set``, ``digest`` and ``tokens`` to buckets, returning ``bucket``, ``set`` and ``dense``.

        A bucket has at most ``max_bucket`` sets unless it is ``dense``, meaning its sets are too similar to split.
        """
        leaves: list[DataFrame] = []
        depths: list[int] = []
        while self.expected_recall(depths) < self.recall:
            expected_depth = max(depths, default=_EXPECTED_DEPTH)
            repetitions = next(
                n
                for n in count(1)
                if self.expected_recall(depths + n * [expected_depth]) >= self.recall
            )
            roots = [
                F.xxhash64(F.lit(self.seed), F.lit(len(depths) + i))
                for i in range(repetitions)
            ]
            new_leaves, depth = self._descend(
                sets.withColumn("bucket", F.explode(F.array(*roots))), sets, scratch
            )
            leaves += new_leaves
            depths += repetitions * [depth]
        return reduce(
            DataFrame.union, [leaf.select("bucket", "set", "dense") for leaf in leaves]
        )

    def _descend(
        self, members: DataFrame, sets: DataFrame, scratch: ScratchDir
    ) -> tuple[list[DataFrame], int]:
        """Split buckets level by level, and return the leaf buckets and the depth reached."""
        leaves = []
        for depth in count(1):
            children = members.select(
                "set", F.explode(self._children()).alias("bucket")
            ).dropna()
            bucket_sizes = (
                children.groupBy("bucket")
                .agg(F.count("*").alias("sets"))
                .filter("sets > 1")
            )
            assignments = scratch.keep(lookup_join(children, bucket_sizes, ["bucket"]))
            is_small = F.col("sets") <= self.max_bucket
            leaves.append(
                assignments.filter(is_small).withColumn("dense", F.lit(False))
            )
            oversized_df = assignments.filter(~is_small)
            if not (oversized_count := oversized_df.count()):
                return leaves, depth

            signatures = prefilter_by_keys(
                sets.select("set", "digest", "tokens"),
                oversized_df,
                ["set"],
                oversized_count,
            )
            members = scratch.keep(oversized_df.join(signatures, "set"))
            dense_flags = scratch.keep(
                members.groupBy("bucket").agg(self._is_dense().alias("dense"))
            )
            members = lookup_join(members, dense_flags, ["bucket"])
            leaves.append(members.filter("dense"))
            if dense_flags.filter("NOT dense").isEmpty():
                return leaves, depth
            members = members.filter("NOT dense")

    def _children(self) -> Column:
        """Return a set's child bucket ids. The sampled positions depend only on the parent bucket."""
        children = []
        for branch in range(math.ceil(1 / self.threshold)):
            branch_hash = F.xxhash64("bucket", F.lit(branch))
            is_sampled = F.pmod(F.xxhash64(branch_hash), 1 << 20) < (
                1 / self.threshold - branch
            ) * (1 << 20)
            children.append(
                F.when(
                    is_sampled,
                    F.xxhash64(
                        branch_hash,
                        _token_at(F.col("tokens"), F.pmod(branch_hash, NUM_MINHASHES)),
                    ),
                )
            )
        return F.array(*children)

    def _is_dense(self) -> Column:
        samples = [
            F.min_by("tokens", F.xxhash64("bucket", "digest", F.lit(n)))
            for n in range(2 * _SAMPLED_PAIRS)
        ]

        def count_matches(left: Column, right: Column) -> Column:
            positions = F.sequence(F.lit(0), F.lit(NUM_MINHASHES - 1))
            return F.size(
                F.filter(
                    positions,
                    lambda position: _token_at(left, position)
                    == _token_at(right, position),
                )
            )

        mean_similarity = sum(map(count_matches, samples[::2], samples[1::2])) / (
            _SAMPLED_PAIRS * NUM_MINHASHES
        )
        return mean_similarity >= _DENSE_SHARE * self.threshold

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching MinHashes for a pair at the threshold."""
        p, q = self.threshold, 1 - self.threshold
        return np.array(
            [
                math.comb(NUM_MINHASHES, k) * p**k * q ** (NUM_MINHASHES - k)
                for k in range(NUM_MINHASHES + 1)
            ]
        )

    def _survival(self, depth: int) -> np.ndarray:
        """Return the probability that a pair still shares a bucket at ``depth``, by number of matching MinHashes."""
        min_branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        survival_prob = np.ones(NUM_MINHASHES + 1)
        for _ in range(depth):
            child_prob = survival_prob * np.arange(NUM_MINHASHES + 1) / NUM_MINHASHES
            survival_prob = 1 - (1 - child_prob) ** min_branches * (
                1 - extra_branch_prob * child_prob
            )
        return survival_prob


def _token_at(tokens: Column, position: Column) -> Column:
    return F.substring(tokens, (4 * position + 1).cast("int"), F.lit(4))
