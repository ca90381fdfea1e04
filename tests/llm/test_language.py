from __future__ import annotations

import numpy as np
import pytest

from runwatch.llm.language import (
    bundle_trigrams,
    identify_languages,
    learn_profiles,
    letter_vectors,
    extract_trigrams,
)
from runwatch.llm.queries import predicted_languages
from tests.comparison import values
from tests.llm.corpora import (
    documents,
    build_edge_case_rows,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)

# The first two languages share an alphabet, so only letter order distinguishes them.
SYLLABLES = {
    "forth": "abc def ghi",
    "back": "cba fed ihg",
    "greek": "λο γος κα τι",
    "han": "中 文 字 的",
}


def build_trigram_profile(text: str) -> np.ndarray:
    return bundle_trigrams(*extract_trigrams([text]), 1, 2048)[0]


def test_profile_is_sum_of_products_of_rotated_letter_vectors():
    def encode_letter(letter: str, shift: int) -> np.ndarray:
        return np.roll(
            letter_vectors(np.array([0 if letter == " " else ord(letter) + 1]), 2048)[
                0
            ],
            shift,
        )

    expected = sum(
        encode_letter(a, 2) * encode_letter(b, 1) * encode_letter(c, 0)
        for a, b, c in [" éa", "éa ", " éa", "éa ", " b "]
    )
    assert np.array_equal(build_trigram_profile("Éa, éA 12 b"), expected)


def test_reversed_words_are_nearly_orthogonal():
    forward = build_trigram_profile("abcdef")
    backward = build_trigram_profile("fedcba")
    assert abs(forward @ backward) < 0.1 * (forward @ forward)


def test_identifies_short_texts_across_scripts_regardless_of_partitioning(spark):
    train_df = documents(
        spark,
        [
            (n, generate_text(n, 50, syllables), lang)
            for lang, syllables in SYLLABLES.items()
            for n in range(9)
        ],
    )
    profiles = learn_profiles(train_df)
    assert profiles.nearest(
        [generate_text(99, 3, syllables).upper() for syllables in SYLLABLES.values()]
    )[0] == list(SYLLABLES)
    assert np.array_equal(
        profiles.prototypes, learn_profiles(train_df.coalesce(1)).prototypes
    )


def test_breaks_ties_by_language_sort_order(spark):
    profiles = learn_profiles(
        documents(
            spark, [(0, "same text", "zz"), (1, "same text", "aa"), (2, "123", "nn")]
        )
    )
    assert profiles.languages == ["aa", "zz"]
    languages, scores = profiles.nearest(["same text"])
    assert (languages, scores.tolist()) == (["aa"], [1.0])


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [*build_edge_case_rows(), (9, "12 + 3 = 😀", "aa")])
    )
    predictions_df = identify_languages(docs_df, learn_profiles(docs_df))
    assert predictions_df.filter("score BETWEEN 0 AND 1").count() == docs_df.count()
    assert values(predictions_df.filter("lang_pred = 'und'"), "doc_id", "score") == [
        (n, 0.0) for n in (0, 1, 2, 9, None)
    ]
    empty_profiles = learn_profiles(documents(spark, []))
    assert set(values(identify_languages(docs_df, empty_profiles), "lang_pred")) == {
        "und"
    }
    assert identify_languages(documents(spark, []), empty_profiles).isEmpty()


def test_held_out_accuracy_on_sample_data(spark, medium_folder):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_sample_table(medium_folder, "documents")
    }
    held_out = values(
        predicted_languages(spark, medium_folder).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert len(held_out) == pytest.approx(len(labels) / 3, rel=0.2)
    assert sum(
        labels[doc_id] == prediction for doc_id, prediction in held_out
    ) >= 0.98 * len(held_out)
