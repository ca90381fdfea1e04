from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from runwatch.llm import mixing
from runwatch.llm.mixing import (
    balance_sampling_rates,
    compute_capped_targets,
    resample_documents,
    compute_source_mix,
)
from runwatch.llm.queries import source_mix
from tests.builders import frame
from tests.comparison import records, values
from tests.llm.corpora import documents, build_edge_case_rows, with_conflicting_columns


def build_corpus(spark, **counts: int):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return documents(
        spark,
        [(n, "word " * (1 + n % 19), None, source) for n, source in enumerate(sources)],
    )


def assert_targets_are_met(mix_df) -> None:
    deviations_df = mix_df.groupBy("source").agg(
        (F.sum("taken") - F.max("target")).alias("miss"), F.max("size").alias("largest")
    )
    assert all(
        abs(row["miss"]) <= row["largest"] / 2 + 0.1 for row in records(deviations_df)
    )
    assert mix_df.filter("taken > 3 * size OR taken != size * copies").isEmpty()


def test_redistributes_excess_until_no_target_exceeds_cap(spark):
    sources_df = frame(
        spark,
        "source string, source_size long, weight double",
        [
            ("a", 10, 5.0),
            ("b", 100, 2.0),
            ("c", 890, 1.0),
            ("d", 0, 5.0),
            ("e", 50, 0.0),
        ],
    )
    assert values(compute_capped_targets(sources_df), "source", "target") == [
        ("a", 30.0),
        ("b", 300.0),
        ("c", 720.0),
        ("d", 0.0),
        ("e", 0.0),
    ]


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "￿", "😀", None]
    docs_df = documents(
        spark,
        [(n, "one\ttwo two three", None, source) for n, source in enumerate(sources)],
    )
    assert values(
        compute_source_mix(docs_df, [5, 2, 1]), "doc_id", "size", "target"
    ) == [
        (0, 3, 5.0),
        (1, 3, 2.0),
        (2, 3, 1.0),
        (3, 3, 5.0),
        (4, 3, 2.0),
    ]


def test_skewed_mix_meets_targets_and_is_independent_of_partitioning(spark):
    docs_df = build_corpus(spark, a=30, b=3000, c=400, d=700)
    mix_df = compute_source_mix(docs_df, [5, 2, 1])
    assert_targets_are_met(mix_df)
    assert values(
        compute_source_mix(docs_df.repartition(3), [5, 2, 1]), "doc_id", "copies"
    ) == values(mix_df, "doc_id", "copies")


def test_resampling_matches_planned_copy_counts_without_shuffle(spark, capsys):
    docs_df = build_corpus(spark, a=30, b=3000, c=400, d=700)
    resampled_df = resample_documents(docs_df, [5, 2, 1], seed=7)
    resampled_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    expected_counts = Counter(
        dict(values(compute_source_mix(docs_df, [5, 2, 1], seed=7), "doc_id", "copies"))
    )
    assert set(expected_counts.values()) == {0, 1, 2, 3}
    assert Counter(values(resampled_df, "doc_id")) == expected_counts


def test_excludes_source_without_weight(spark):
    weights_df = frame(
        spark,
        "source string, weight double",
        [("a", 1.0), ("b", 1.0), ("unknown", 9.0)],
    )
    mix_df = compute_source_mix(build_corpus(spark, a=100, b=200, c=100), weights_df)
    assert_targets_are_met(mix_df)
    assert set(values(mix_df.filter("copies > 0"), "source")) == {"a", "b"}


def test_targets_on_two_dimensions_yield_multiplicative_rates(spark):
    sizes = {("a", "x"): 400, ("a", "y"): 200, ("b", "x"): 200, ("b", "y"): 200}
    rows = [(0, *cell, size) for cell, size in sizes.items()]
    sizes_df = frame(spark, "doc_id long, source string, lang string, size long", rows)
    targets = {
        "source": frame(
            spark, "source string, target double", [("a", 500.0), ("b", 500.0)]
        ),
        "lang": frame(spark, "lang string, target double", [("x", 400.0)]),
    }
    rates = {
        (source, lang): rate
        for source, lang, rate in values(
            balance_sampling_rates(sizes_df, targets), "source", "lang", "rate"
        )
    }
    for group, target in (("a", 500), ("b", 500), ("x", 400)):
        assert sum(
            rates[cell] * n for cell, n in sizes.items() if group in cell
        ) == pytest.approx(target, rel=1e-5)
    assert rates["a", "x"] * rates["b", "y"] == pytest.approx(
        rates["a", "y"] * rates["b", "x"]
    )


def test_rejects_target_above_cap(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_ITERATIONS", 4)
    sizes_df = frame(spark, "doc_id long, source string, size long", [(0, "a", 10)])
    with pytest.raises(ValueError, match="cannot all be met"):
        balance_sampling_rates(
            sizes_df,
            {"source": frame(spark, "source string, target double", [("a", 40.0)])},
        )


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(documents(spark, build_edge_case_rows()))
    mix_df = compute_source_mix(docs_df, [5, 2, 1])
    assert (
        mix_df.count() == docs_df.count()
        and mix_df.filter("copies IS NULL OR taken > 3 * size").isEmpty()
    )
    resampled_df = resample_documents(docs_df, [5, 2, 1])
    assert resampled_df.columns == docs_df.columns
    expected_counts = Counter(
        doc_id
        for doc_id, copies in values(mix_df, "doc_id", "copies")
        for _ in range(copies)
    )
    assert Counter(values(resampled_df, "doc_id")) == expected_counts
    assert compute_source_mix(documents(spark, []), [1]).isEmpty()


def test_report_on_sample_data(spark, medium_folder):
    mix_df = source_mix(spark, medium_folder)
    assert_targets_are_met(mix_df)
    sources = values(
        mix_df.select("source", "source_size", "target").distinct(),
        "source_size",
        "target",
    )
    assert sum(target for _, target in sources) == pytest.approx(
        sum(size for size, _ in sources)
    )
