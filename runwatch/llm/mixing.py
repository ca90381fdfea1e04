"""Source mixing to target weights using entropy balancing (Hainmueller, Political Analysis 2012).

Entropy balancing finds the sampling rates that meet each group's token target while minimising the KL
divergence from a uniform rate of 1. Each rate has the form ``exp(sum of the multipliers of the
document's groups)``, where the Lagrange multipliers minimise a convex dual. Documents with the same
group values form a *stratum* and share one rate, so the solver iterates over one row per stratum. The
multipliers are never collected to the driver, so there is no limit on the number of groups.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runwatch.llm.columns import word_count
from runwatch.operators.joins import lookup_join
from runwatch.operators.ordered import number_rows
from runwatch.storage.scratch import ScratchDir, snapshot_to_parquet

MAX_RATE = 3.0
MAX_ITERATIONS = 200
TOLERANCE = 1e-6


def compute_source_mix(
    docs: DataFrame,
    weights: Sequence[float] | DataFrame,
    max_rate: float = MAX_RATE,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each document so each ``source`` gets its target share of words.

    ``weights`` is either a DataFrame of ``source`` and ``weight``, where missing sources default to 0, or
    a sequence assigned round-robin to the sources in code point order. Null is treated as a separate
    source and sorts last. No document is sampled more than ``ceil(max_rate)`` times.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` in words, ``source_size``, the
    source's ``target``, ``rate``, ``copies`` and ``taken`` (words sampled). Null or empty text has size 0.
    Rows with the same ID, source and size, including nulls, are counted separately and get the same
    number of copies. Empty input gives empty output. The result depends only on the rows and ``seed``.
    """
    doc_sizes = snapshot_to_parquet(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = compute_capped_targets(
        snapshot_to_parquet(_with_source_weights(sources, weights)), max_rate
    )
    sampling_plan = balance_sampling_rates(
        doc_sizes, {"source": targets}, max_rate, seed
    )
    return lookup_join(sampling_plan, targets.drop("weight"), ["source"]).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
        (F.col("size") * F.col("copies")).alias("taken"),
    )


def resample_documents(
    docs: DataFrame,
    weights: Sequence[float] | DataFrame,
    max_rate: float = MAX_RATE,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, by its copy count from :func:`compute_source_mix`.

    Copy counts follow from each source's rate and the largest sort key that gets an extra copy. The texts
    are therefore joined to one row per source, and shuffled only if that table is too large to broadcast.
    """
    base_copies = F.floor("rate").cast("int")
    sort_key_cutoff = F.max(
        F.when(F.col("copies") > base_copies, _random_sort_key(seed))
    ).alias("last_draw")
    quotas = snapshot_to_parquet(
        compute_source_mix(docs, weights, max_rate, seed)
        .groupBy("source", "rate")
        .agg(sort_key_cutoff)
    )
    packed_docs = docs.select(
        "doc_id", "source", word_count("text").alias("size"), F.struct("*").alias("row")
    )
    copies = base_copies + F.when(
        _random_sort_key(seed) <= F.col("last_draw"), 1
    ).otherwise(0)
    return (
        lookup_join(packed_docs, quotas, ["source"])
        .select("row", F.explode(F.array_repeat(F.lit(0), copies)))
        .select("row.*")
    )


def compute_capped_targets(sources: DataFrame, max_rate: float = MAX_RATE) -> DataFrame:
    """Add a ``target`` column that allocates the total ``source_size`` in proportion to ``weight``.

    Each target is capped at ``max_rate`` times its source's size, and the excess is redistributed
    among the uncapped sources.
    """
    cap = max_rate * F.col("source_size")
    weight = F.col("weight")
    size_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * size_per_weight >= cap)
        num_capped, remaining_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.col("source_size") - F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * size_per_weight))
        size_per_weight = remaining_size / uncapped_weight
        prev_num_capped = num_capped


def balance_sampling_rates(
    doc_sizes: DataFrame,
    targets: Mapping[str, DataFrame],
    max_rate: float = MAX_RATE,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, the group columns, ``size``, ``rate`` and ``copies`` for each input row.

    ``targets`` maps each group column, such as source or language, to a DataFrame of that column's values
    and their ``target``. Values without a target are unconstrained. Raises ``ValueError`` if the targets
    cannot all be met.
    """
    group_cols = list(targets)
    doc_sizes = doc_sizes.select("doc_id", *group_cols, "size")
    strata = doc_sizes.groupBy(*group_cols).agg(
        F.sum("size").alias("cell_size"), F.count("*").alias("documents")
    )
    return _round_rates_to_copies(
        lookup_join(doc_sizes, _solve_dual(strata, targets, max_rate), group_cols),
        group_cols,
        seed,
    )


def _with_source_weights(
    sources: DataFrame, weights: Sequence[float] | DataFrame
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy("source").agg(
            F.sum("weight").cast("double").alias("weight")
        )
        return lookup_join(sources, source_weights, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    ranked = number_rows(sources, [], [F.asc_nulls_last("source")], "rank")
    weight = F.lit([float(weight) for weight in weights])[
        (F.col("rank") - 1) % len(weights)
    ]
    return ranked.select(*sources.columns, weight.alias("weight"))


def _solve_dual(
    strata: DataFrame, targets: Mapping[str, DataFrame], max_rate: float
) -> DataFrame:
    """Solve for each stratum's ``rate`` with damped Newton steps on one column's multipliers at a time.

    A multiplier's gradient is its group's expected token count minus the target. Groups within a column
    are disjoint, so the Hessian is a diagonal matrix of the expected token counts. Each stratum stores
    only ``tilt``, the sum of its multipliers.
    """
    rate = F.least(F.exp("tilt"), F.lit(float(max_rate)))
    expected = F.col("expected")
    target = F.col("target")
    newton_step = F.when(expected > 0, (target - expected) / expected)
    # Increasing a multiplier has no effect once all of its strata have reached the rate cap.
    max_step = F.least(F.lit(1.0), math.log(max_rate) - F.col("least_tilt"))
    step = (
        F.when(target == 0, -math.inf)
        .when(newton_step.isNotNull(), F.least(newton_step, max_step))
        .otherwise(0.0)
    )

    with ScratchDir(strata.sparkSession) as scratch:
        strata = scratch.keep(
            strata.withColumns({"tilt": F.lit(0.0), "gap": F.lit(0.0)})
        )
        for _ in range(MAX_ITERATIONS):
            residuals = []
            for group_col, group_targets in targets.items():
                group_totals = strata.groupBy(group_col).agg(
                    F.sum(F.col("cell_size") * rate).alias("expected"),
                    F.min("tilt").alias("least_tilt"),
                )
                group_totals = lookup_join(
                    group_totals,
                    group_targets.select(group_col, "target"),
                    [group_col],
                    "left",
                )
                updated = lookup_join(strata, group_totals, [group_col]).withColumns(
                    {"tilt": F.col("tilt") + step, "gap": newton_step}
                )
                prev_strata, strata = strata, scratch.keep(
                    updated.select(*strata.columns)
                )
                scratch.release(prev_strata)
                residuals.append(strata.agg(F.max(F.abs("gap"))).first()[0] or 0.0)
            # Newton steps converge quadratically, unless another column's update interferes.
            if max(residuals) ** (2 if len(targets) == 1 else 1) <= TOLERANCE:
                return snapshot_to_parquet(
                    strata.withColumn("rate", F.round(rate, 9)).drop("tilt", "gap")
                )
    raise ValueError(f"the targets cannot all be met with rates of at most {max_rate}")


def _round_rates_to_copies(
    doc_rates: DataFrame, group_cols: Sequence[str], seed: int
) -> DataFrame:
    """Round rates to integer ``copies``, keeping each stratum within half a document of its token target.

    Every document gets ``floor(rate)`` copies. Documents then get one extra copy in seeded random order
    until the fractional part is covered. A stratum of n documents is split into about sqrt(n) buckets,
    with a prefix sum over the bucket totals, so a large stratum is spread across many tasks.
    """
    sort_key = _random_sort_key(seed)
    num_buckets = F.ceil(F.sqrt("documents"))
    bucketed = doc_rates.withColumns(
        {"draw": sort_key, "slice": F.floor(sort_key * num_buckets)}
    )

    preceding_size = F.sum("slice_size").over(
        Window.partitionBy(*group_cols).orderBy("slice")
    ) - F.col("slice_size")
    bucket_offsets = (
        bucketed.groupBy(*group_cols, "slice")
        .agg(F.sum("size").alias("slice_size"))
        .select(*group_cols, "slice", preceding_size.alias("earlier"))
    )
    bucket_window = Window.partitionBy(*group_cols, "slice").orderBy("draw")
    tie_window = bucket_window.rangeBetween(Window.currentRow, Window.currentRow)
    midpoint = (
        F.col("earlier")
        + F.sum("size").over(bucket_window)
        - F.sum("size").over(tie_window) / 2
    )
    has_extra_copy = midpoint < (F.col("rate") - F.floor("rate")) * F.col("cell_size")
    return lookup_join(bucketed, bucket_offsets, [*group_cols, "slice"]).select(
        "doc_id",
        *group_cols,
        "size",
        "rate",
        (F.floor("rate") + has_extra_copy.cast("long")).alias("copies"),
    )


def _random_sort_key(seed: int) -> Column:
    """Return a deterministic pseudorandom sort key in [0, 1) for each document."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 11) / float(
        1 << 53
    )
