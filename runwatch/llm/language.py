"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, QI 2016).

Each letter maps to a fixed random bipolar vector. A trigram is encoded by *binding*: rotating each
letter vector by its position and multiplying them elementwise, so distinct trigrams are nearly
orthogonal. A text is encoded by *bundling*: summing its trigram vectors. Each language prototype
bundles all of that language's training texts, and a text is assigned the language whose prototype has
the highest cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runwatch.functions import ColumnOrName
from runwatch.llm.arrays import scramble
from runwatch.llm.tasks import (
    Columns,
    map_batches,
    apply_text_udf,
    decode_strings,
    iter_text_chunks,
)
from runwatch.llm.words import WordChars, fold

UNDETERMINED = "und"
DIMENSIONS = 2048

# Prototypes are broadcast, so cap their number. A column with more labels is not a language column.
MAX_LANGUAGES = 8192

# Bits per character code. A trigram packs three codes into one integer.
_CODE_BITS = 21
_TRIGRAMS_PER_BATCH = 1024
_CHUNK_BYTES = 1 << 19


@dataclass(frozen=True)
class LanguageProfiles:
    """One L2-normalised prototype per language, with ``languages`` sorted in ascending order."""

    languages: list[str]
    prototypes: np.ndarray

    def identify(self, text: ColumnOrName) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, the cosine similarity clipped to [0, 1]."""
        broadcast_profiles = SparkSession.active().sparkContext.broadcast(self)

        def identify(texts: list[str]) -> Columns:
            return broadcast_profiles.value.nearest(texts)

        return apply_text_udf(
            text, identify, "lang_pred string, score double", _CHUNK_BYTES
        )

    def nearest(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Return the predicted language and similarity score for each text."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        text_indices, trigrams = extract_trigrams(texts)
        profiles = bundle_trigrams(
            text_indices, trigrams, len(texts), self.prototypes.shape[1]
        )
        norms = np.linalg.norm(profiles, axis=1)
        similarities = profiles @ self.prototypes.T / np.maximum(norms, 1)[:, None]
        similarities = similarities.round(9)
        predictions = np.where(
            norms > 0,
            np.array(self.languages, object)[similarities.argmax(axis=1)],
            UNDETERMINED,
        )
        return predictions.tolist(), similarities.max(axis=1).clip(0, 1)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row of ``docs``, without a shuffle.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if ``profiles`` is
    empty. Ties go to the first language in sort order. Null and duplicate IDs are passed through.
    """
    return docs.select("doc_id", profiles.identify("text").alias("found")).select(
        "doc_id", "found.*"
    )


def learn_profiles(
    labelled_docs: DataFrame, dimensions: int = DIMENSIONS
) -> LanguageProfiles:
    """Train one prototype per ``lang`` from the ``text`` column, ignoring rows with a null label.

    Trigrams are weighted by the square root of their count, so that a language's most frequent words do
    not dominate the rarer ones needed to classify short texts.
    """
    training_docs = labelled_docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), "text"
    )
    trigram_weights = (
        map_batches(
            training_docs, _count_trigrams, "lang string, gram long, count long"
        )
        .groupBy("lang", "gram")
        .agg(F.round(F.sqrt(F.sum("count"))).alias("weight"))
    )
    vector_sums = (
        map_batches(
            trigram_weights,
            partial(_bundle_languages, dimensions=dimensions),
            "lang string, part array<double>",
        )
        .groupBy("lang")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector("part"))).alias("prototype")
        )
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(vector_sums) > MAX_LANGUAGES:
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    prototypes = (
        vector_sums["prototype"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .round()
        .reshape(-1, dimensions)
    )
    return LanguageProfiles(
        vector_sums["lang"].to_pylist(),
        prototypes / np.linalg.norm(prototypes, axis=1)[:, None],
    )


def extract_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each letter's text index and the trigram centred on it. Non-letters are treated as spaces."""
    codes, text_offsets = fold(texts, WordChars.LETTERS)
    padded = np.pad(codes, 1).astype(np.int64)
    trigrams = padded[:-2] << 2 * _CODE_BITS | padded[1:-1] << _CODE_BITS | padded[2:]
    is_letter = codes > 0
    return (
        np.repeat(np.arange(len(texts)), np.diff(text_offsets))[is_letter],
        trigrams[is_letter],
    )


def letter_vectors(codes: np.ndarray, dimensions: int) -> np.ndarray:
    """Hash each letter to a bipolar vector, so no alphabet needs to be predefined or shared."""
    hash_keys = codes.astype(np.uint64)[:, None] << np.uint64(32) | np.arange(
        1, dimensions + 1, dtype=np.uint64
    )
    return (scramble(hash_keys) >> np.uint64(63)).astype(np.int8) * 2 - 1


def bind_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode each trigram as the product of its letter vectors, rotated by 2, 1 and 0 positions."""
    codes = [
        trigrams >> shift * _CODE_BITS & (1 << _CODE_BITS) - 1 for shift in range(3)
    ]
    alphabet, letter_indices = np.unique(codes, return_inverse=True)
    vectors = letter_vectors(alphabet, dimensions)
    last, middle, first = (
        np.roll(vectors, shift, axis=1)[letter_indices[shift]] for shift in range(3)
    )
    return first * middle * last


def bundle_trigrams(
    group_ids: np.ndarray,
    trigrams: np.ndarray,
    num_groups: int,
    dimensions: int,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """Sum the trigram vectors, optionally weighted, for each of ``num_groups`` groups."""
    vocabulary, trigram_ids, group_ids, totals = _aggregate_trigram_counts(
        group_ids, trigrams, num_groups, weights
    )
    # float32 is twice as fast and represents integers exactly up to 2**24.
    dtype = np.float32 if totals.sum() < 1 << 24 else np.float64
    vector_sums = np.zeros((num_groups, dimensions))
    for start in range(0, len(vocabulary), _TRIGRAMS_PER_BATCH):
        vectors = bind_trigrams(
            vocabulary[start : start + _TRIGRAMS_PER_BATCH], dimensions
        ).astype(dtype)
        batch_slice = slice(
            *np.searchsorted(trigram_ids, [start, start + len(vectors)])
        )
        count_matrix = np.zeros((num_groups, len(vectors)), dtype)
        count_matrix[group_ids[batch_slice], trigram_ids[batch_slice] - start] = totals[
            batch_slice
        ]
        vector_sums += count_matrix @ vectors
    return vector_sums


def _aggregate_trigram_counts(
    group_ids: np.ndarray,
    trigrams: np.ndarray,
    num_groups: int,
    weights: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary, plus the vocabulary index, group ID and total of each (trigram, group) pair."""
    encoded = pa.array(trigrams).dictionary_encode()
    pair_keys = encoded.indices.to_numpy().astype(np.int64) * num_groups + group_ids
    if weights is None:
        pair_keys, totals = np.unique(pair_keys, return_counts=True)
    else:
        pair_keys, inverse_indices = np.unique(pair_keys, return_inverse=True)
        totals = np.bincount(inverse_indices, weights)
    return encoded.dictionary.to_numpy(), *np.divmod(pair_keys, num_groups), totals


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk in iter_text_chunks(batches, 4 * _CHUNK_BYTES):
        labels = chunk["lang"].dictionary_encode()
        text_indices, trigrams = extract_trigrams(decode_strings(chunk["text"]))
        vocabulary, trigram_ids, label_ids, counts = _aggregate_trigram_counts(
            labels.indices.to_numpy()[text_indices], trigrams, len(labels.dictionary)
        )
        yield labels.dictionary.take(label_ids), vocabulary[trigram_ids], counts


def _bundle_languages(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[Columns]:
    """Compute one partial prototype per language within a partition."""
    partial_sums: dict[str, np.ndarray] = {}
    for batch in batches:
        labels = batch["lang"].dictionary_encode()
        languages = labels.dictionary.to_pylist()
        trigrams = batch["gram"].to_numpy()
        weights = batch["weight"].to_numpy()
        for lang, vector in zip(
            languages,
            bundle_trigrams(
                labels.indices.to_numpy(), trigrams, len(languages), dimensions, weights
            ),
        ):
            partial_sums[lang] = partial_sums.get(lang, 0) + vector
    yield list(partial_sums), list(partial_sums.values())
