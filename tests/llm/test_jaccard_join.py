from __future__ import annotations

from itertools import combinations

import pytest

from runwatch.llm import dense_groups
from runwatch.llm import jaccard_join as module
from runwatch.llm.chosen_path import ChosenPaths
from runwatch.llm.jaccard_join import drop_near_duplicates, jaccard_join
from runwatch.llm.queries import near_duplicate_classes
from tests.comparison import values
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    build_edge_case_rows,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.measures import work_of

NEAR_PERFECT_RECALL = 1 - 1e-6


def brute_force_jaccard_join(
    texts: list[str], threshold: float = 0.8
) -> list[tuple[int, int, int]]:
    tokenized_texts = [text.lower().split() for text in texts]
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        for tokens in tokenized_texts
    ]
    class_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        if (
            intersection_size
            / (len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size)
            >= threshold
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            min_id, max_id = sorted([class_ids[a], class_ids[b]])
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return list(zip(range(len(texts)), class_ids, link_counts))


def outcome(joined_df) -> list[tuple]:
    return values(joined_df, "doc_id", "class_id", "n_links")


def test_threshold_is_inclusive_and_classes_are_transitive(spark):
    words = [f"w{n}" for n in range(200)]
    # Sets of 100, 80, 64 and 51 shingles, each a subset of the previous. Of adjacent pairs, only 51/64 is below 0.8.
    texts = [" ".join(words[: size + 4]) for size in (100, 80, 64, 51)]
    texts += [
        texts[1].upper().replace(" ", "\n "),
        "two words",
        "Two  words",
        "two other words",
    ]
    assert outcome(jaccard_join(documents(spark, texts))) == [
        (0, 0, 2),
        (1, 0, 3),
        (2, 0, 2),
        (3, 3, 0),
        (4, 0, 3),
        (5, 5, 1),
        (6, 5, 1),
        (7, 7, 0),
    ]


@pytest.mark.parametrize("threshold, max_bucket", [(0.8, 2000), (0.8, 30), (0.5, 2000)])
def test_matches_brute_force_with_dense_groups_and_shared_passage(
    spark, monkeypatch, threshold, max_bucket
):
    monkeypatch.setattr(module, "_SLICE_SETS", 20)
    monkeypatch.setattr(dense_groups, "_SLICE_FORMS", 20)
    base_text = generate_text(0, 150)
    shared_passage = generate_text(1, 30)
    texts = [apply_random_edits(base_text, n, n % 4) for n in range(120)]
    texts += [f"{generate_text(n, 60)} {shared_passage}" for n in range(200, 320)]
    texts += [apply_random_edits(text, 0, 1) for text in texts[-20:]]
    joined_df = jaccard_join(
        documents(spark, texts), ChosenPaths(threshold, NEAR_PERFECT_RECALL, max_bucket)
    )
    assert outcome(joined_df) == brute_force_jaccard_join(texts, threshold)


@pytest.mark.parametrize("recall", [0.5, 0.99])
def test_meets_target_recall_for_pairs_at_threshold(spark, recall):
    texts = [
        " ".join(f"p{pair}w{n}" for n in range(size + 4))
        for pair in range(1500)
        for size in (50, 40)
    ]
    joined_df = jaccard_join(documents(spark, texts), ChosenPaths(recall=recall))
    assert joined_df.filter("n_links = 1").count() / len(texts) >= recall


def test_expected_recall_decreases_with_depth():
    paths = ChosenPaths()
    assert (
        paths.expected_recall([9, 9])
        < paths.expected_recall([1, 1])
        < paths.expected_recall([1, 1, 9])
    )
    with pytest.raises(ValueError):
        ChosenPaths(recall=1.0)


def test_counts_many_exact_duplicates_without_enumerating_pairs(spark):
    text = generate_text(0, 100)
    joined_df = jaccard_join(
        documents(spark, [apply_random_edits(text, 0, 1), *[text] * 20_000])
    )
    assert values(joined_df, "class_id", "n_links") == [(0, 20_000)] * 20_001


def test_scales_linearly_with_many_near_duplicates(spark):
    text = generate_text(0, 100)
    with work_of(spark) as metrics:
        joined_df = jaccard_join(
            documents(spark, [f"{text} page{n}" for n in range(10_000)])
        )
    assert values(joined_df, "class_id", "n_links") == [(0, 9_999)] * 10_000
    assert metrics.shuffled + metrics.written < 200 * 10_000


def test_interchangeable_sets_share_class_only_when_linked(spark):
    base_a, base_b = (" ".join(f"{letter}{n}" for n in range(84)) for letter in "ab")
    # Two variants with 12 unique words each have Jaccard similarity 80/104, and each has 80/92 with the base text.
    texts = [
        f"{base} " + " ".join(f"x{n}y{i}" for i in range(12))
        for base in (base_a, base_b)
        for n in range(40)
    ]
    texts.append(base_a)
    joined_df = jaccard_join(documents(spark, texts), ChosenPaths(max_bucket=20))
    assert (
        outcome(joined_df) == brute_force_jaccard_join(texts)
        and joined_df.select("class_id").distinct().count() == 41
    )


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(documents(spark, build_edge_case_rows()))
    min_long = -(2**63)
    assert outcome(jaccard_join(docs_df)) == [
        (min_long, min_long, 0),
        (0, 0, 3),
        (1, 0, 3),
        (2, 0, 3),
        (3, 3, 0),
        (4, 4, 0),
        (5, 5, 1),
        (5, 5, 1),
        (6, 6, 0),
        (6, 6, 0),
        (None, 0, 3),
        (None, None, 0),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id") == [min_long, 0, 3, 4, 5, 6, 6, None]
    assert jaccard_join(documents(spark, [])).isEmpty()


def test_report_on_sample_data(spark, medium_folder):
    texts = [row["text"] for row in read_sample_table(medium_folder, "documents")]
    assert outcome(
        near_duplicate_classes(spark, medium_folder)
    ) == brute_force_jaccard_join(texts)
