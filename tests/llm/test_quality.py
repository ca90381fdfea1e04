from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from runwatch.llm.columns import extract_host
from runwatch.llm.quality import (
    fit_beta_prior,
    evaluate_document_quality,
    compute_document_metrics,
)
from runwatch.llm.queries import quality_verdicts
from tests.builders import frame
from tests.comparison import values
from tests.llm.corpora import (
    documents,
    build_edge_case_rows,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_brute_force_on_random_and_edge_case_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A ", "a", "\n", "\r\n", "#", "😀", " ", "\x0b"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n % 200))) for n in range(100, 700)
    ] + build_edge_case_rows()
    quality_df = evaluate_document_quality(
        with_conflicting_columns(documents(spark, rows)), "source"
    )
    assert Counter(values(quality_df, "doc_id", *METRIC_COLUMNS)) == Counter(
        (row[0], *brute_force_quality_metrics(row[1])) for row in rows
    )
    assert evaluate_document_quality(documents(spark, []), "source").isEmpty()


def test_base_rules_at_boundary_values(spark):
    unique_words = [f"w{n}" for n in range(50)]
    texts = [
        unique_words[:49],
        unique_words,
        unique_words + ["x"] * 50,
        unique_words + ["x"] * 51,
    ]
    quality_df = evaluate_document_quality(
        documents(spark, map(" ".join, texts)), "source"
    )
    assert values(quality_df, "doc_id", "kept") == [
        (0, False),
        (1, True),
        (2, True),
        (3, False),
    ]


def test_host_filter_drops_large_low_quality_host_but_not_small_one(spark):
    hosts = {f"site{n}": (40, 2 + n % 5) for n in range(30)} | {
        "spam": (40, 36),
        "tiny": (3, 2),
        None: (20, 19),
    }
    rows = [
        (n, "short" if n < num_failures else generate_text(n, 60), None, host)
        for host, (num_docs, num_failures) in hosts.items()
        for n in range(num_docs)
    ]
    quality_df = evaluate_document_quality(documents(spark, rows), "source")
    assert set(values(quality_df.where("NOT base_failed AND NOT kept"), "host")) == {
        "spam"
    }
    assert quality_df.where("kept AND (base_failed OR host = 'spam')").isEmpty()


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 4000)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    hosts_df = frame(
        spark,
        "documents long, failures long",
        zip(doc_counts.tolist(), failure_counts.tolist()),
    )
    assert fit_beta_prior(hosts_df) == pytest.approx((2, 8), rel=0.1)


def test_extracts_host_from_url(spark):
    urls = [
        "https://me@WWW.Example.com:8080/a?b#c",
        "example.org/path",
        "//example.net?x",
        "/relative",
        "",
        None,
    ]
    hosts_df = frame(spark, "url string", zip(urls)).select(
        extract_host("url").alias("host")
    )
    assert values(hosts_df, "host") == [
        "example.net",
        "example.org",
        "www.example.com",
        None,
        None,
        None,
    ]


def test_metrics_plan_has_no_python_udfs_or_shuffle(spark, small_folder, capsys):
    compute_document_metrics(
        spark.read.parquet(f"{small_folder}/documents.parquet"), "source"
    ).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_report_on_sample_data(spark, small_folder):
    expected = [
        (row["doc_id"], *brute_force_quality_metrics(row["text"]))
        for row in read_sample_table(small_folder, "documents")
    ]
    assert (
        values(quality_verdicts(spark, small_folder), "doc_id", *METRIC_COLUMNS)
        == expected
    )
