"""Tests for secret scanning. All keys, tokens and passwords are synthetic, not real credentials."""

from __future__ import annotations

import base64
import hashlib
import random
import re

import pytest

from runwatch.llm.queries import secret_spans
from runwatch.llm.secret_scan import (
    find_secrets,
    generate_synthetic_samples,
    train_scanner,
)
from tests.builders import frame
from tests.comparison import records, values
from tests.llm.corpora import (
    documents,
    build_edge_case_rows,
    read_sample_table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def scanner(spark):
    return train_scanner(generate_synthetic_samples(spark))


def brute_force_secret_scan(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_match_brute_force(scanner):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
    ]
    fragments += ["AKIA", "AB12CD34", "0a1b2c", "f" * 17]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(3000)]
    actual = [
        [span[:3] for span in spans if span[0] != "random"]
        for spans in scanner.spans(texts)
    ]
    assert actual == [brute_force_secret_scan(text) for text in texts]
    assert {kind for spans in actual for kind, *_ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_assignment_span_covers_full_match_and_scores_only_value(scanner):
    key = "0a1b2c" * 4
    (spans,) = scanner.spans([f"😀 API_key = '{key}' token=short"])
    assert [span[:3] for span in spans] == [("assign", 2, 37), ("hex", 13, 37)]
    assert spans[0][3] == scanner.score([key])[0]


def test_detects_unprefixed_keys_by_randomness(scanner):
    rng = random.Random(1)
    keys = [
        encode(rng.randbytes(30)).decode()
        for encode in [base64.b64encode, base64.b32encode] * 300
    ]
    detections = scanner.spans([f"é see {key} here" for key in keys])
    assert (
        sum(
            [span[:3] for span in spans] == [("random", 6, 6 + len(key))]
            for key, spans in zip(keys, detections)
        )
        >= 594
    )


def test_unseen_identifiers_have_low_false_positive_rate(scanner):
    modules = map(
        __import__,
        ["os", "socket", "ssl", "typing", "inspect", "numpy", "pyarrow", "unittest"],
    )
    names = sorted(
        {name for module in modules for name in dir(module) if len(name) >= 16}
    )
    assert len(names) > 200 and sum(map(bool, scanner.spans(names))) <= 0.01 * len(
        names
    )
    assert not any(
        scanner.spans(
            [
                "internationalization",
                "-" * 60,
                "_" * 40,
                "2024-12-03-2024-12-04",
                "z" * 50,
            ]
        )
    )


def test_randomness_scores_follow_training_labels(spark):
    rows = [
        ("abcdefgh" * 20, True),
        ("stuvwxyz" * 20, False),
        (None, True),
        ("zzzz", None),
        ("é😀", False),
    ]
    scores = train_scanner(frame(spark, "text string, is_random boolean", rows)).score(
        ["abcdefgh" * 2, "stuvwxyz" * 2]
    )
    assert scores[0] > 12 and scores[1] < -12


def test_handles_edge_case_rows(spark, scanner):
    rows = [*build_edge_case_rows(), (9, "word " * 200_000 + "secret=hunter22")]
    actual = records(
        find_secrets(with_conflicting_columns(documents(spark, rows)), scanner)
    )
    assert len(actual) == len(rows)
    assert [
        (row["doc_id"], span["start"]) for row in actual for span in row["spans"]
    ] == [(9, 1_000_000)]
    untrained_scanner = train_scanner(
        frame(spark, "text string, is_random boolean", [])
    )
    assert find_secrets(documents(spark, []), untrained_scanner).isEmpty()


def test_report_on_sample_data(spark, medium_folder):
    expected = []
    for row in read_sample_table(medium_folder, "documents"):
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in brute_force_secret_scan(row["text"])
        )
        counts = [serialized_spans.count(kind) for kind in ("assign", "access", "hex")]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    report_df = secret_spans(spark, medium_folder)
    assert (
        values(report_df, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256")
        == expected
    )
