"""Document-level and host-level quality filters, implemented entirely in Spark SQL.

A host where most documents fail a rule is likely to be spam, so its remaining documents are rejected
too. A raw failure rate would reject a small host over a single bad page, so each rate is shrunk
towards the global rate using a beta prior fitted to all hosts (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.functions import ColumnOrName, as_column
from runwatch.llm.columns import WORD_PATTERN, null_to_empty, extract_words
from runwatch.operators.joins import lookup_join
from runwatch.storage.scratch import snapshot_to_parquet

SYMBOL_PATTERN = r"[#*$%&|<>]"

# Bounds on the prior's pseudo-count, in documents. The maximum applies when hosts differ only by chance.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts. A value below a minimum or above a maximum fails.

    The first two are the base rules, which reject a document. The next two only contribute to its
    host's failure rate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.3
    max_host_failure_rate: float = 0.5


def evaluate_document_quality(
    docs: DataFrame, host: ColumnOrName, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's :func:`compute_document_metrics`, host failure rate and ``kept`` flag.

    ``host`` is a column such as ``extract_host("url")``. A document is kept if it passes the base rules
    and its host is not rejected. If the host is null, only the base rules apply. Null or empty text has
    no words and fails. IDs are passed through, so duplicate rows are counted separately. Empty input
    gives empty output.
    """
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    any_failed = (
        base_failed
        | (F.col("n_symbols") > rules.max_symbols_per_word * F.col("n_words"))
        | (F.col("n_dup_lines") > rules.max_dup_line_share * F.col("n_lines"))
    )
    metrics = snapshot_to_parquet(compute_document_metrics(docs, host))
    rule_results = metrics.withColumns(
        {"base_failed": base_failed, "any_failed": any_failed}
    )
    hosts = evaluate_host_quality(rule_results, rules.max_host_failure_rate).select(
        "host", "host_rate", "host_rejected"
    )
    return (
        lookup_join(rule_results, hosts, ["host"], "left")
        .fillna({"host_rejected": False})
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))
    )


def compute_document_metrics(docs: DataFrame, host: ColumnOrName) -> DataFrame:
    """Compute the per-row metrics used by the quality rules.

    ``word_chars`` counts code points in words, ``n_lines`` counts lines containing a word, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts words covered
    by a word trigram that occurs more than once in the text.
    """
    text = null_to_empty("text")
    tokenised = docs.select(
        "doc_id",
        as_column(host).alias("host"),
        extract_words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.col("n_symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.when(
            F.size("words") > 3, _count_repeated_words(F.col("words"))
        ).otherwise(0),
    }
    return tokenised.select(
        "doc_id",
        "host",
        *[metric.cast("long").alias(name) for name, metric in metrics.items()],
    )


def evaluate_host_quality(
    rule_results: DataFrame, max_failure_rate: float
) -> DataFrame:
    """Compute ``host_rate`` (the posterior mean of ``any_failed``) and ``host_rejected`` per ``host``."""
    host_stats = snapshot_to_parquet(
        rule_results.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"), F.count_if("any_failed").alias("failures")
        )
    )
    alpha, beta = fit_beta_prior(host_stats)
    rate = (F.col("failures") + alpha) / (F.col("documents") + alpha + beta)
    return host_stats.withColumns(
        {"host_rate": rate, "host_rejected": rate > max_failure_rate}
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta distribution to the hosts' true failure rates by the method of moments.

    The overdispersion of the observed rates gives the intraclass correlation between documents from
    the same host, which equals ``1 / (alpha + beta + 1)`` (Kleinman, JASA 1973).
    """
    size = F.col("documents").cast("double")
    failures = F.col("failures").cast("double")
    num_hosts, total_docs, total_failures, sum_squared_sizes, weighted_squared_rates = (
        host_stats.agg(
            F.count("*"),
            F.sum(size),
            F.sum(failures),
            F.sum(size * size),
            F.sum(failures * failures / size),
        ).first()
    )
    if not num_hosts:
        return 1.0, 1.0
    mean = total_failures / total_docs
    variance = mean * (1 - mean)
    overdispersion = (
        weighted_squared_rates - total_docs * mean**2 - variance * (num_hosts - 1)
    )
    scale = variance * (total_docs - sum_squared_sizes / total_docs - (num_hosts - 1))
    if scale <= 0:
        prior_strength = MIN_PRIOR_STRENGTH
    else:
        correlation = max(overdispersion / scale, 1 / (MAX_PRIOR_STRENGTH + 1))
        prior_strength = max(1 / correlation - 1, MIN_PRIOR_STRENGTH)
    return mean * prior_strength, (1 - mean) * prior_strength


def _count_repeated_words(words: Column) -> Column:
    """Count the word positions covered by duplicate trigrams, sorting to make duplicates adjacent."""
    num_trigrams = F.size(words) - 2
    trigrams = F.arrays_zip(
        *[
            F.slice(words, offset + 1, num_trigrams).alias(name)
            for offset, name in enumerate("abc")
        ],
        F.sequence(F.lit(1), num_trigrams).alias("place"),
    )

    def count_covered_positions(sorted_trigrams: Column) -> Column:
        def equals_previous(i: Column) -> Column:
            current = sorted_trigrams[i]
            previous = sorted_trigrams[i - 1]
            return (
                (current["c"] == previous["c"])
                & (current["b"] == previous["b"])
                & (current["a"] == previous["a"])
            )

        def get_word_positions(i: Column) -> Column:
            return F.array(
                *[
                    sorted_trigrams[i - lag]["place"] + offset
                    for lag in (0, 1)
                    for offset in range(3)
                ]
            )

        duplicate_indices = F.filter(
            F.sequence(F.lit(1), num_trigrams - 1), equals_previous
        )
        return F.size(
            F.array_distinct(
                F.flatten(F.transform(duplicate_indices, get_word_positions))
            )
        )

    return _evaluate_once(F.sort_array(trigrams), count_covered_positions)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without re-evaluating ``value`` per element when it is used inside a lambda."""
    return F.transform(F.array(value), func)[0]
