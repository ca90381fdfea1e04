from __future__ import annotations

import math
import re

import numpy as np
import pytest

from runwatch.llm.bm25 import InvertedIndex, compute_bm25_impacts
from runwatch.llm.decontamination import drop_leaks, find_leaks, split_items
from runwatch.llm.queries import benchmark_leaks
from tests.builders import frame
from tests.comparison import records, values
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    build_edge_case_rows,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"


def benchmark(num_items: int) -> list[tuple[int, str, str]]:
    return [
        (n, generate_text(1000 + n, 20 + n % 30), generate_text(2000 + n, 6))
        for n in range(num_items)
    ]


def find_leaked_item_ids(spark, texts, items, **options) -> list[list[int]]:
    leaks_df = find_leaks(
        documents(spark, texts), frame(spark, ITEMS_SCHEMA, items), **options
    )
    return [
        [leak["item_id"] for leak in row["leaks"]]
        for row in records(leaks_df.orderBy("doc_id"))
    ]


@pytest.mark.parametrize("threshold", [0.05, 0.4, 0.7, 1.0])
def test_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(0)
    impacts = rng.random((90, 60)) * (
        rng.random((90, 60)) < 1 / np.arange(1, 61) ** 0.7
    )
    impacts /= impacts.sum(axis=1, keepdims=True)
    queries = rng.random((150, 60)) < rng.random((150, 1))
    entries, terms = np.nonzero(impacts)
    index = InvertedIndex(terms.astype(np.uint64), entries, impacts[entries, terms])

    query_ids, query_terms = np.nonzero(queries)
    query_terms = index.term_numbers(query_terms.astype(np.uint64))
    actual = {
        match[:2]: match[2]
        for match in index.search(
            query_ids[query_terms >= 0], query_terms[query_terms >= 0], threshold
        )
    }
    scores = queries @ impacts.T
    expected = {
        pair: scores[pair] for pair in zip(*np.nonzero(scores >= threshold - 1e-9))
    }
    assert actual and actual == pytest.approx(expected)


def test_impacts_are_normalized_bm25_term_scores(spark):
    frequencies_df = frame(
        spark,
        "entry long, term long, frequency long",
        [(0, 1, 2), (0, 2, 1), (1, 2, 1)],
    )
    length_norm = 1.2 * (0.25 + 0.75 * 3 / 2)
    rare_score = math.log(2) * 2 * 2.2 / (2 + length_norm)
    common_score = math.log(1.2) * 2.2 / (1 + length_norm)
    expected = [
        common_score / (rare_score + common_score),
        rare_score / (rare_score + common_score),
        1.0,
    ]
    assert values(compute_bm25_impacts(frequencies_df), "impact") == pytest.approx(
        expected
    )


def test_detects_item_at_every_offset(spark):
    items = [
        *benchmark(40),
        (40, generate_text(0, 58), generate_text(1, 6)),
        (41, generate_text(2, 300), generate_text(3, 40)),
    ]
    texts = [
        f"{generate_text(-n, n)} {' '.join(items[n % 42][1:])} {generate_text(-n - 500, n % 3 * 40)}"
        for n in range(260)
    ]
    assert find_leaked_item_ids(spark, texts, items) == [[n % 42] for n in range(260)]


@pytest.mark.parametrize("max_index_words", [10**6, 500])
def test_verification_requires_matching_word_order(spark, max_index_words):
    items = benchmark(30)
    _, question, answer = items[20]
    cases = {
        f"{question}? {answer}".upper().replace(" ", ", "): [20],
        f"{apply_random_edits(question, 0, 3)} {answer}": [20],
        question: [20],
        f"{question} {generate_text(0, 500)} {items[3][1]}": [3, 20],
        answer: [],
        " ".join(sorted(f"{question} {answer}".split())): [],
        " ".join(question.split()[:12]): [],
    }
    assert find_leaked_item_ids(
        spark, cases, items, max_index_words=max_index_words
    ) == list(cases.values())


def test_reports_question_and_answer_overlap_separately(spark):
    items = benchmark(5)
    (row,) = records(
        find_leaks(documents(spark, [items[4][1]]), frame(spark, ITEMS_SCHEMA, items))
    )
    assert [
        (leak["question_overlap"], leak["answer_overlap"]) for leak in row["leaks"]
    ] == [(1.0, 0.0)]


def test_detects_standalone_question_or_answer_of_at_least_13_words(spark):
    lengths = [(13, 45), (45, 13), (20, 20), (12, 45), (6, 6)]
    items = [
        (100 + n, generate_text(n, question_len), generate_text(50 + n, answer_len))
        for n, (question_len, answer_len) in enumerate(lengths)
    ]
    texts = [
        f"{generate_text(-n, 70)} {part} {generate_text(-n - 50, 70)}"
        for n, *parts in items
        for part in parts
    ]
    assert find_leaked_item_ids(spark, texts, benchmark(20) + items) == [
        [100],
        [100],
        [101],
        [101],
        [102],
        [102],
        [],
        [103],
        [],
        [],
    ]


def test_detects_long_verbatim_span_regardless_of_overlap_ratio(spark):
    short_question = generate_text(0, 52).split()
    long_question = generate_text(1, 300).split()
    items = [
        (100, " ".join(short_question), generate_text(2, 6)),
        (101, " ".join(long_question), generate_text(3, 6)),
    ]
    spans = [
        short_question[8:44],
        long_question[50:250],
        long_question[55:68],
        long_question[55:67],
    ]
    texts = [
        f"{generate_text(-10, 70)} {' '.join(span)} {generate_text(-11, 70)}"
        for span in spans
    ]
    assert find_leaked_item_ids(spark, texts, benchmark(20) + items) == [
        [100],
        [101],
        [101],
        [],
    ]


def test_detects_short_items_by_exact_character_match(spark, caplog):
    # These items and texts are synthetic.
    items = [
        (100, "小明有五个苹果，吃了两个以后还剩几个？", "三个。"),
        (101, "Which harbour shelters Velmora's fleet?", "Ostrand"),
        (102, "Is it?", "Yes"),
    ]
    cases = {
        "老师问小明有五个苹果,吃了两个以后还剩几个?三个就对了": [100],
        "请问小明有五个苹果，吃了两个以后还剩几个呢": [100],
        "小明有五个苹果，都给了妹妹": [],
        f"Quiz: WHICH harbour shelters Velmora’s fleet - Ostrand! {benchmark(3)[2][1]}": [
            2,
            101,
        ],
        "Which harbour shelters the fleet? Ostrand": [],
        "Is it? Yes": [],
        None: [],
    }
    assert find_leaked_item_ids(spark, cases, benchmark(3) + items) == list(
        cases.values()
    )
    assert "too short to look for: 1" in caplog.text


def test_split_items_uses_last_sentence_as_answer(spark):
    texts = ["One. Is it 1.5? It is. ", "no end", "line\nline two", None]
    items_df = split_items(frame(spark, "item_id long, text string", enumerate(texts)))
    assert values(items_df, "item_id", "question", "answer") == [
        (0, "One. Is it 1.5? ", "It is."),
        (1, "", "no end"),
        (2, "line\n", "line two"),
        (3, "", ""),
    ]


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(documents(spark, build_edge_case_rows()))
    suffix_item = (1, generate_text(3, 60_000)[-200:], None)
    items_df = frame(
        spark,
        ITEMS_SCHEMA,
        [
            suffix_item,
            suffix_item,
            (None, None, generate_text(5, 30)),
            (2, None, None),
            (3, "", "text with"),
        ],
    )
    clean_df = drop_leaks(docs_df, with_conflicting_columns(items_df))
    assert clean_df.columns == docs_df.columns
    assert values(clean_df, "doc_id") == [-(2**63), 0, 1, 2, 4, 6, 6, None, None]
    assert drop_leaks(docs_df, items_df.limit(0)).count() == docs_df.count()
    assert find_leaks(documents(spark, []), items_df).isEmpty()


def test_report_on_sample_data(spark, medium_folder):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize_text(item["text"])
        for item in read_sample_table(medium_folder, "benchmark")
    ]
    texts = {
        row["doc_id"]: normalize_text(row["text"])
        for row in read_sample_table(medium_folder, "documents")
    }
    expected = [
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    ]
    assert (
        expected
        and values(
            benchmark_leaks(spark, medium_folder).filter("contaminated"), "doc_id"
        )
        == expected
    )
