"""Toxic span detection and document scoring with a word-level conditional random field (CRF).

The CRF is trained on binary word labels. These come from annotated spans or, when only document
labels are available, from the features that distinguish toxic documents. Forward-backward computes
each word's marginal probability of being toxic. Consecutive words predicted toxic form the spans,
and the document score is derived from the expected count and density of toxic words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runwatch.functions import ColumnOrName
from runwatch.llm.arrays import distinct, lengths_to_offsets
from runwatch.llm.columns import null_to_empty
from runwatch.llm.crf import forward_backward, minimise_lbfgs
from runwatch.llm.tasks import (
    Columns,
    iter_chunk_slices,
    apply_text_udf,
    decode_strings,
)
from runwatch.llm.words import Words

THRESHOLD = 0.5

_SLOT_BITS = 22
_PREFIX_LENGTHS = (3, 4, 5, 7)
_REGULARIZATION_STRENGTH = 0.1
_ITERATIONS = 60

# Minimum ratio of a selected feature's frequency in toxic documents to its frequency in clean ones.
_MIN_LIFT = 8.0
# Minimum log-likelihood ratio for a feature that covers documents no stronger feature covers.
_MIN_EVIDENCE = 6.0

# Prior weights for the document score: one toxic word flags a document of up to 600 words.
_PRIOR_CALIBRATION = np.array([2.0, 1.0, 1.0, -1.0])


@dataclass(frozen=True)
class SampleLimits:
    """Per-label limits on the number of documents and total characters in the training sample.

    Documents larger than a tenth of the character limit are excluded, not truncated.
    """

    documents: int = 2000
    characters: int = 5_000_000


class _TokenFeatures(NamedTuple):
    """Hashed token features for a batch: a row of weight indices per feature, and each token's text index."""

    slots: np.ndarray
    texts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, words: Words) -> _TokenFeatures:
        starts, ends = words.starts, words.ends
        features = [words.fingerprints()]
        features += [
            words.fingerprints_of(starts, np.minimum(starts + n, ends))
            for n in _PREFIX_LENGTHS
        ]
        features.append(features[1] + (ends - starts).astype(np.uint64))
        factors = (
            np.random.default_rng(0).integers(
                1 << 63, size=len(features), dtype=np.uint64
            )
            * 2
            + 1
        )
        slots = [
            feature * factor >> np.uint64(64 - _SLOT_BITS)
            for feature, factor in zip(features, factors)
        ]
        return cls(
            np.array(slots, np.int32),
            words.text_numbers().astype(np.int32),
            words.counts,
        )

    def linked(self) -> np.ndarray:
        return np.diff(self.texts, prepend=-1) == 0


@dataclass(frozen=True)
class ToxicityModel:
    """CRF weights for word, prefix and length features, plus calibration weights for the document score."""

    weights: np.ndarray
    bias: float
    coupling: float
    calibration: np.ndarray

    def assess(self, text: ColumnOrName) -> Column:
        """Return a struct of ``score`` and ``spans``. Span offsets are in code points, end-exclusive."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        def tag_batch(texts: list[str]) -> Columns:
            return broadcast_model.value.tag(texts)

        return apply_text_udf(
            text,
            tag_batch,
            "score double, spans array<struct<start:int,end:int,probability:double>>",
        )

    def tag(
        self, texts: list[str]
    ) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
        words = Words(texts)
        tokens = _TokenFeatures.of(words)
        marginals = self._marginals(tokens)
        scores = _sigmoid(
            _compute_document_features(tokens, marginals) @ self.calibration
        ) * (tokens.counts > 0)

        is_toxic = marginals >= THRESHOLD
        continues_span = is_toxic & np.roll(is_toxic, 1) & tokens.linked()
        spans: list[list[tuple[int, int, float]]] = [[] for _ in texts]
        for first, last in zip(
            np.flatnonzero(is_toxic & ~continues_span),
            np.flatnonzero(is_toxic & ~np.roll(continues_span, -1)),
        ):
            offset = words.origins[tokens.texts[first]]
            start = int(words.starts[first] - offset)
            end = int(words.ends[last] - offset)
            spans[tokens.texts[first]].append(
                (start, end, round(marginals[first : last + 1].mean(), 9))
            )
        return scores.round(9), spans

    def _marginals(self, tokens: _TokenFeatures) -> np.ndarray:
        emissions = self.weights.take(tokens.slots).sum(axis=0) + self.bias
        return forward_backward(emissions, tokens.linked(), self.coupling).marginals


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``spans`` for each row of ``docs``, without a shuffle.

    Texts with no words, including null and empty texts, score 0. Null and duplicate ids are passed
    through. Empty input produces empty output.
    """
    return docs.select("doc_id", model.assess("text").alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    return docs.filter(model.assess("text")["score"] < threshold)


def train_on_spans(
    annotated_docs: DataFrame, limits: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Train on rows of ``doc_id``, ``text`` and ``spans``, an array of ``start``/``end`` structs.

    A word is labelled toxic if it overlaps a span. Rows with null spans are skipped as unannotated.
    """
    labels = annotated_docs.filter(F.col("spans").isNotNull()).select(
        "doc_id", (F.size("spans") > 0).alias("toxic")
    )
    sample, toxic_rate = _sample_by_label(
        annotated_docs.select("doc_id", "text", "spans"), labels, limits
    )
    chunks, tags = [], []
    for row_slice, words in _iter_tokenized_chunks(sample):
        chunk_tags = np.zeros(len(words), bool)
        for doc_index, spans in enumerate(sample["spans"][row_slice].to_pylist()):
            word_slice = slice(*words.bounds[doc_index : doc_index + 2])
            offset = words.origins[doc_index]
            for span in spans or []:
                chunk_tags[word_slice] |= (
                    words.ends[word_slice] > offset + span["start"]
                ) & (words.starts[word_slice] < offset + span["end"])
        chunks.append(_TokenFeatures.of(words))
        tags.append(chunk_tags)
    return _fit(chunks, tags, sample["toxic"].to_numpy(), toxic_rate)


def train_on_documents(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a non-null ``toxic`` value (0 or 1) in ``labels``.

    A document with conflicting labels is treated as toxic. If no toxic words can be learned, for example
    from an empty table, the model scores every text close to 0.
    """
    sample, toxic_rate = _sample_by_label(docs.select("doc_id", "text"), labels, limits)
    is_toxic = sample["toxic"].to_numpy()
    chunks = [_TokenFeatures.of(words) for _, words in _iter_tokenized_chunks(sample)]
    chunk_offsets = lengths_to_offsets([len(tokens.counts) for tokens in chunks])
    is_selected = _select_toxic_features(chunks, chunk_offsets, is_toxic)
    tags = [
        is_selected[tokens.slots].any(axis=0) & is_toxic[offset + tokens.texts]
        for tokens, offset in zip(chunks, chunk_offsets)
    ]
    return _fit(chunks, tags, is_toxic, toxic_rate)


def _sample_by_label(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> tuple[pa.Table, float]:
    """Return a stratified sample within ``limits``, deduplicated per label, and the toxic rate before sampling."""
    labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    toxic_labels, clean_labels = (
        labels.filter(predicate).orderBy("draw").limit(limits.documents)
        for predicate in ("toxic", "NOT toxic")
    )
    cumulative_chars = F.sum(F.length(null_to_empty("text"))).over(
        Window.partitionBy("toxic").orderBy("draw", "text")
    )
    duplicate_rank = F.row_number().over(
        Window.partitionBy("toxic", F.xxhash64("text")).orderBy("draw")
    )
    sample = (
        docs.join(F.broadcast(toxic_labels.unionByName(clean_labels)), "doc_id")
        .filter(F.octet_length(null_to_empty("text")) <= limits.characters // 10)
        .withColumn("copy_number", duplicate_rank)
        .filter("copy_number = 1")
        .withColumn("characters", cumulative_chars)
        .filter(F.col("characters") <= limits.characters)
    )
    toxic_rate = labels.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
    return (
        sample.toArrow().sort_by([("draw", "ascending"), ("text", "ascending")]),
        toxic_rate or 0.0,
    )


def _iter_tokenized_chunks(sample: pa.Table) -> Iterator[tuple[slice, Words]]:
    return (
        (row_slice, Words(decode_strings(sample["text"][row_slice])))
        for row_slice in iter_chunk_slices(sample["text"])
    )


def _select_toxic_features(
    chunks: list[_TokenFeatures], chunk_offsets: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the features that explain the toxic labels.

    First select all features significantly associated with toxic documents, correcting for multiple testing.
    Then greedily add the feature that best distinguishes the toxic documents not yet covered.
    """
    is_selected = np.zeros(1 << _SLOT_BITS, bool)
    if is_toxic.all() or not is_toxic.any():
        return is_selected
    clean_doc_freq = np.zeros(len(is_selected), np.int32)
    toxic_postings = []
    for tokens, offset in zip(chunks, chunk_offsets):
        pairs, term_freq = np.unique(
            (offset + tokens.texts) << _SLOT_BITS | tokens.slots, return_counts=True
        )
        doc_indices, slots = np.divmod(pairs, len(is_selected))
        np.add.at(clean_doc_freq, slots[~is_toxic[doc_indices]], np.int32(1))
        toxic_postings.append(
            np.array([doc_indices, slots, term_freq], np.int32)[
                :, is_toxic[doc_indices]
            ]
        )
    doc_indices, slots, term_freq = np.hstack(toxic_postings)
    clean_pair_count = clean_doc_freq.sum()

    while len(slots):
        candidates, inverse, toxic_counts = np.unique(
            slots, return_inverse=True, return_counts=True
        )
        clean_counts = clean_doc_freq[candidates]
        base_rate = len(slots) / (len(slots) + clean_pair_count + 1)
        precision = toxic_counts / (toxic_counts + clean_counts)
        llr = toxic_counts * np.log(precision / base_rate) + clean_counts * np.log(
            np.maximum(1 - precision, 1e-9) / (1 - base_rate)
        )
        llr[
            (toxic_counts < 2)
            | (
                toxic_counts / is_toxic.sum()
                < _MIN_LIFT * clean_counts / (~is_toxic).sum()
            )
        ] = 0
        if llr.max() < _MIN_EVIDENCE:
            break
        if not is_selected.any():
            is_selected[candidates[llr >= np.log(len(candidates)) + 1]] = True
        # In small samples many features correlate by chance, but those rarely repeat within a document.
        repetition_bonus = np.bincount(inverse, np.log(term_freq))
        is_selected[
            candidates[np.argmax((llr + repetition_bonus) * (llr >= _MIN_EVIDENCE))]
        ] = True
        uncovered = ~np.isin(doc_indices, doc_indices[is_selected[slots]])
        doc_indices = doc_indices[uncovered]
        slots = slots[uncovered]
        term_freq = term_freq[uncovered]
    return is_selected


def _fit(
    chunks: list[_TokenFeatures],
    tags: list[np.ndarray],
    is_toxic: np.ndarray,
    toxic_rate: float,
) -> ToxicityModel:
    if not any(chunk_tags.any() for chunk_tags in tags):
        return ToxicityModel(
            np.zeros(1 << _SLOT_BITS, np.float32), -np.inf, 0.0, _PRIOR_CALIBRATION
        )
    model = _fit_crf(chunks, tags)
    doc_features = np.concatenate(
        [
            _compute_document_features(tokens, model._marginals(tokens))
            for tokens in chunks
        ]
    )
    return replace(model, calibration=_calibrate(doc_features, is_toxic, toxic_rate))


def _fit_crf(chunks: list[_TokenFeatures], tags: list[np.ndarray]) -> ToxicityModel:
    """Maximise the L2-regularised likelihood of the tags. The parameter vector is ``[bias, coupling, *weights]``."""
    active_slots = distinct(
        np.concatenate([distinct(tokens.slots) for tokens in chunks])
    )
    param_indices = [
        np.searchsorted(active_slots, tokens.slots).astype(np.int32) + 2
        for tokens in chunks
    ]
    transition_masks = [tokens.linked() for tokens in chunks]

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        bias, coupling = parameters[:2]
        loss = _REGULARIZATION_STRENGTH / 2 * parameters @ parameters
        gradient = _REGULARIZATION_STRENGTH * parameters
        for indices, transition_mask, chunk_tags in zip(
            param_indices, transition_masks, tags
        ):
            emissions = parameters.take(indices).sum(axis=0) + bias
            posterior = forward_backward(emissions, transition_mask, coupling)
            observed_pairs = np.count_nonzero(
                chunk_tags[1:] & chunk_tags[:-1] & transition_mask[1:]
            )
            loss += (
                posterior.log_partition
                - emissions[chunk_tags].sum()
                - coupling * observed_pairs
            )
            residuals = posterior.marginals - chunk_tags
            gradient[:2] += residuals.sum(), posterior.expected_pairs - observed_pairs
            for feature_indices in indices:
                np.add.at(gradient, feature_indices, residuals)
        return loss, gradient

    initial_params = np.zeros(len(active_slots) + 2)
    initial_params[0] = np.log(np.concatenate(tags).mean())
    fitted_params = minimise_lbfgs(objective, initial_params, _ITERATIONS)
    weights = np.zeros(1 << _SLOT_BITS, np.float32)
    weights[active_slots] = fitted_params[2:]
    return ToxicityModel(
        weights, float(fitted_params[0]), float(fitted_params[1]), _PRIOR_CALIBRATION
    )


def _compute_document_features(
    tokens: _TokenFeatures, marginals: np.ndarray
) -> np.ndarray:
    """Return an intercept and the log-scaled toxic, distinct toxic and total word counts for each text.

    Marginals are squared so that the small probabilities of harmless words do not accumulate in long texts.
    """
    doc_count = len(tokens.counts)
    toxic_counts = np.bincount(tokens.texts, marginals**2, doc_count)
    candidates = np.flatnonzero(marginals > 0.01)
    doc_word_keys = (
        tokens.texts[candidates].astype(np.int64) << _SLOT_BITS
        | tokens.slots[0, candidates]
    )
    first_occurrences = candidates[np.unique(doc_word_keys, return_index=True)[1]]
    distinct_counts = np.bincount(
        tokens.texts[first_occurrences], marginals[first_occurrences] ** 2, doc_count
    )
    return np.column_stack(
        [
            np.ones(doc_count),
            *np.log(
                [toxic_counts + 0.05, distinct_counts + 0.05, tokens.counts / 100 + 1]
            ),
        ]
    )


def _calibrate(
    doc_features: np.ndarray, is_toxic: np.ndarray, toxic_rate: float
) -> np.ndarray:
    """Fit a logistic regression on the sample, reweighted to match the original class distribution."""
    if is_toxic.all():
        return _PRIOR_CALIBRATION
    sample_weights = np.where(
        is_toxic, toxic_rate / is_toxic.mean(), (1 - toxic_rate) / (1 - is_toxic.mean())
    )

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        logits = doc_features @ parameters
        prior_delta = parameters - _PRIOR_CALIBRATION
        loss = (
            sample_weights @ (np.logaddexp(0, logits) - is_toxic * logits)
            + prior_delta @ prior_delta / 2
        )
        return (
            loss,
            doc_features.T @ (sample_weights * (_sigmoid(logits) - is_toxic))
            + prior_delta,
        )

    return minimise_lbfgs(objective, _PRIOR_CALIBRATION, _ITERATIONS)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
