from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
import pytest

from runwatch.llm.crf import forward_backward
from runwatch.llm.queries import fit_toxicity_model, toxicity_scores
from runwatch.llm.toxicity import (
    SampleLimits,
    drop_toxic,
    score_toxicity,
    train_on_documents,
    train_on_spans,
)
from tests.builders import frame
from tests.comparison import records, values
from tests.llm.corpora import (
    documents,
    build_edge_case_rows,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)

# Nonsense words used as placeholders for real insults.
INSULTS = ["grumplewort", "snarflebag", "blatherskunk"]


def generate_labelled_texts(count: int) -> list[tuple[str, int]]:
    def build_text(seed: int) -> str:
        insult = random.Random(seed).choice(INSULTS) if seed % 4 == 0 else ""
        return f"{generate_text(seed, 20)} {insult} {generate_text(seed + 10**6, 20)}"

    return [(build_text(seed), int(seed % 4 == 0)) for seed in range(count)]


def tables(spark, rows):
    labels_df = frame(
        spark, "doc_id long, toxic int", enumerate(label for _, label in rows)
    )
    return documents(spark, [text for text, _ in rows]), labels_df


@pytest.fixture(scope="module")
def model(spark):
    return train_on_documents(*tables(spark, generate_labelled_texts(300)))


@pytest.mark.parametrize("length", [0, 1, 2, 7, 10])
@pytest.mark.parametrize("coupling", [-2.0, 0.0, 3.0])
def test_forward_backward_matches_brute_force(length, coupling):
    emissions = np.random.default_rng(length).normal(0, 3, length)
    transition_mask = np.arange(length) % 6 != 0
    tag_sequences = np.array(list(product([0, 1], repeat=length))).reshape(
        2**length, length
    )
    pair_counts = (tag_sequences[:, 1:] * tag_sequences[:, :-1]) @ transition_mask[1:]
    weights = np.exp(tag_sequences @ emissions + coupling * pair_counts)
    posterior = forward_backward(emissions, transition_mask, coupling)
    assert posterior.marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert posterior.expected_pairs == pytest.approx(
        weights @ pair_counts / weights.sum()
    )
    assert posterior.log_partition == pytest.approx(np.log(weights.sum()))


def test_forward_backward_is_stable_on_long_chain_with_extreme_emissions():
    emissions = np.random.default_rng(0).choice([-500.0, 500.0], 500_000)
    marginals = forward_backward(
        emissions, np.arange(len(emissions)) > 0, 5.0
    ).marginals
    assert np.allclose(marginals, emissions > 0, atol=1e-6)


def test_span_offsets_match_toxic_words(spark, model):
    texts = [
        f"😀é {generate_text(-1, 15)} SNARFLEBAG, {generate_text(-2, 15)} grumplewort",
        generate_text(-3, 40),
    ]
    toxic_row, clean_row = records(
        score_toxicity(documents(spark, texts), model).orderBy("doc_id")
    )
    assert [texts[0][span["start"] : span["end"]] for span in toxic_row["spans"]] == [
        "SNARFLEBAG",
        "grumplewort",
    ]
    assert clean_row["score"] < 0.5 <= toxic_row["score"] and not clean_row["spans"]


def test_detects_toxic_span_at_end_of_long_text(model):
    text = f"{generate_text(-4, 100_000)} blatherskunk"
    assert [span[:2] for span in model.tag([text])[1][0]] == [
        (len(text) - 12, len(text))
    ]


def test_span_training_flags_phrase_but_not_individual_words(spark):
    phrases = ["rotten turnip", "rotten ba", "ba turnip", "ba ba"]
    texts = [
        f"{generate_text(n, 8)} {phrases[n % 4]} {generate_text(-n, 8)}"
        for n in range(400)
    ]
    rows = [
        (n, text, [match.span() for match in re.finditer(phrases[0], text)])
        for n, text in enumerate(texts)
    ]
    annotated_df = frame(
        spark, "doc_id long, text string, spans array<struct<start:int,end:int>>", rows
    )
    scores, spans_per_text = train_on_spans(annotated_df).tag(
        [f"de fi {phrase} go" for phrase in phrases]
    )
    assert [[span[:2] for span in spans] for spans in spans_per_text] == [
        [(6, 19)],
        [],
        [],
        [],
    ]
    assert (scores >= 0.5).tolist() == [True, False, False, False]


def test_model_is_independent_of_held_out_labels_and_partitioning(spark):
    docs_df, labels_df = tables(spark, generate_labelled_texts(200))
    flipped_df = labels_df.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    )
    baseline = fit_toxicity_model(docs_df, labels_df)
    retrained = fit_toxicity_model(docs_df.repartition(3), flipped_df)
    assert np.array_equal(baseline.weights, retrained.weights) and np.array_equal(
        baseline.calibration, retrained.calibration
    )


def test_model_trained_on_small_sample_detects_toxicity(spark):
    sampled_model = train_on_documents(
        *tables(spark, generate_labelled_texts(400)),
        SampleLimits(documents=80, characters=15_000),
    )
    assert (
        sampled_model.tag([f"{generate_text(-1, 30)} {insult}" for insult in INSULTS])[
            0
        ]
        >= 0.5
    ).all()


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(3, 0), (5, None), (None, 1)],
        [(0, 1), (5, 1)],
        [(0, 1), (5, 1), (5, 0), (6, 0)],
    ],
)
def test_degenerate_labels_drop_no_documents(spark, labels):
    docs_df = with_conflicting_columns(documents(spark, build_edge_case_rows()))
    filtered_df = drop_toxic(
        docs_df,
        train_on_documents(docs_df, frame(spark, "doc_id long, toxic int", labels)),
    )
    assert (
        filtered_df.columns == docs_df.columns
        and filtered_df.count() == docs_df.count()
    )


def test_handles_edge_case_rows(spark, model):
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, build_edge_case_rows())), model
    )
    scores = values(scored_df, "score")
    assert (
        len(scores) == len(build_edge_case_rows())
        and scores.count(0.0) == 4
        and max(scores) < 0.5
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_held_out_accuracy_on_sample_data(spark, medium_folder):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_sample_table(medium_folder, "labels")
    }
    held_out = values(
        toxicity_scores(spark, medium_folder).filter("held_out"), "doc_id", "predicted"
    )
    label_pairs = [
        (labels[doc_id], predicted)
        for doc_id, predicted in held_out
        if doc_id in labels
    ]
    assert sum(label == predicted for label, predicted in label_pairs) >= 0.93 * len(
        label_pairs
    )
    assert label_pairs.count((1, 1)) > label_pairs.count((1, 0)) + label_pairs.count(
        (0, 1)
    )
