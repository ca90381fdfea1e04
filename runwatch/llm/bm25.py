"""A BM25 inverted index that uses block-max WAND to find all entries reaching a score threshold.

Follows Ding and Suel (SIGIR 2011). Each posting stores an *impact*, the term's precomputed contribution
to the entry's score. Entries are numbered and split into blocks, and the index stores each term's maximum
impact overall and per block. An entry is scored only if these upper bounds reach the threshold.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runwatch.llm.arrays import distinct, concat_ranges, run_starts
from runwatch.operators.joins import lookup_join

# Standard BM25 parameters: term frequency saturation and length normalisation.
K1, B = 1.2, 0.75

BLOCK_ENTRIES = 4

# Tolerance for threshold comparisons, so floating-point rounding cannot prune a matching entry.
_SCORE_TOLERANCE = 1e-9
_MAX_CELLS_PER_BATCH = 1 << 17
_END_OF_POSTINGS = 1 << 62


def compute_bm25_impacts(term_freqs: DataFrame) -> DataFrame:
    """Add an ``impact`` column to rows of ``entry``, ``term`` and ``frequency``.

    The impact is the term's BM25 weight divided by the entry's self-score. A query containing all of
    an entry's terms therefore scores 1, so a single threshold works for entries of any length.
    """
    num_entries, total_words = term_freqs.agg(
        F.count_distinct("entry"), F.sum("frequency")
    ).first()
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("holders"))
    entry_window = Window.partitionBy("entry")
    tf = F.col("frequency")
    idf = F.log1p((num_entries - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    relative_length = F.sum(tf).over(entry_window) * num_entries / (total_words or 1)
    weight = idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * relative_length))
    weighted_df = lookup_join(term_freqs, doc_freqs, ["term"]).withColumn(
        "weight", weight
    )
    return weighted_df.select(
        *term_freqs.columns,
        (F.col("weight") / F.sum("weight").over(entry_window)).alias("impact"),
    )


@dataclass(slots=True)
class _PostingsCursor:
    """A cursor over one term's postings list."""

    entry: int
    place: int
    end: int
    greatest: float


class InvertedIndex:
    """An inverted index built from parallel arrays of 64-bit ``terms``, zero-based ``entries`` and ``impacts``."""

    def __init__(self, terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray):
        order = np.lexsort((entries, terms))
        terms = terms[order]
        self._entries = entries[order].astype(np.int64)
        self._impacts = impacts[order]
        starts = run_starts(terms)
        self.vocabulary = terms[starts]
        self._lists = np.append(starts, len(terms))
        self._list_maxima = np.maximum.reduceat(self._impacts, starts)

        blocks = self._entries // BLOCK_ENTRIES
        block_starts = np.union1d(starts, run_starts(blocks))
        self._block_count = int(blocks.max()) + 1
        self._blocks = blocks[block_starts]
        self._block_maxima = np.maximum.reduceat(self._impacts, block_starts)
        self._block_lists = np.searchsorted(block_starts, self._lists)
        self._block_maximum_at = np.repeat(
            self._block_maxima, np.diff(block_starts, append=len(terms))
        )

    def term_numbers(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's id (its vocabulary index), or -1 if it is out of vocabulary."""
        encoded = pc.dictionary_encode(pa.array(terms))
        unique_terms = encoded.dictionary.to_numpy()
        positions = np.searchsorted(self.vocabulary, unique_terms).clip(
            max=len(self.vocabulary) - 1
        )
        return np.where(self.vocabulary[positions] == unique_terms, positions, -1)[
            encoded.indices.to_numpy()
        ]

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(query_id, entry, score)`` for every match, given parallel arrays of query and term ids.

        The threshold is fixed, so block maxima can be summed for a batch of queries at once. Cursors are
        then opened only for queries with a candidate block, one whose upper bound reaches the threshold.
        """
        vocab_size = len(self.vocabulary)
        query_ids, term_ids = np.divmod(
            distinct(query_ids * vocab_size + term_ids), vocab_size
        )
        batch_size = max(_MAX_CELLS_PER_BATCH // self._block_count, 1)
        for batch_start in range(0, int(query_ids.max(initial=-1)) + 1, batch_size):
            offsets = np.searchsorted(
                query_ids,
                np.arange(
                    batch_start, min(batch_start + batch_size, query_ids[-1] + 1) + 1
                ),
            )
            batch = slice(offsets[0], offsets[-1])
            is_candidate = (
                self._block_bounds(
                    query_ids[batch] - batch_start, term_ids[batch], len(offsets) - 1
                )
                >= threshold - _SCORE_TOLERANCE
            )
            for query in np.flatnonzero(is_candidate.any(axis=1)).tolist():
                query_terms = term_ids[offsets[query] : offsets[query + 1]]
                candidate_blocks = np.flatnonzero(is_candidate[query])
                for entry, score in self._wand(
                    query_terms, candidate_blocks.tolist(), threshold
                ):
                    yield batch_start + query, entry, score

    def _block_bounds(
        self, query_ids: np.ndarray, term_ids: np.ndarray, num_queries: int
    ) -> np.ndarray:
        starts = self._block_lists[term_ids]
        lengths = self._block_lists[term_ids + 1] - starts
        positions = concat_ranges(starts, lengths)
        cells = (
            np.repeat(query_ids * self._block_count, lengths) + self._blocks[positions]
        )
        return np.bincount(
            cells, self._block_maxima[positions], num_queries * self._block_count
        ).reshape(num_queries, -1)

    def _wand(
        self, term_ids: np.ndarray, candidate_blocks: list[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        entries, impacts, block_maxima = map(
            memoryview, (self._entries, self._impacts, self._block_maximum_at)
        )
        postings_lists = (
            self._lists[term_ids].tolist(),
            self._lists[term_ids + 1].tolist(),
            self._list_maxima[term_ids].tolist(),
        )
        cursors = [
            _PostingsCursor(entries[start], start, end, max_impact)
            for start, end, max_impact in zip(*postings_lists)
        ]

        def advance(target: int) -> None:
            for cursor in cursors:
                if cursor.entry < target:
                    cursor.place = bisect_left(
                        entries, target, cursor.place, cursor.end
                    )
                    cursor.entry = (
                        entries[cursor.place]
                        if cursor.place < cursor.end
                        else _END_OF_POSTINGS
                    )
            cursors.sort(key=lambda cursor: cursor.entry)

        for block in candidate_blocks:
            advance(block * BLOCK_ENTRIES)
            while (pivot := _find_pivot(cursors, threshold)) < (
                block + 1
            ) * BLOCK_ENTRIES:
                active_cursors = [cursor for cursor in cursors if cursor.entry <= pivot]
                if (
                    sum(block_maxima[cursor.place] for cursor in active_cursors)
                    >= threshold - _SCORE_TOLERANCE
                ):
                    advance(pivot)
                    score = sum(
                        impacts[cursor.place]
                        for cursor in active_cursors
                        if cursor.entry == pivot
                    )
                    if score >= threshold - _SCORE_TOLERANCE:
                        yield pivot, score
                advance(pivot + 1)


def _find_pivot(cursors: list[_PostingsCursor], threshold: float) -> int:
    """Return the WAND pivot: the first entry at which the cumulative maximum impact reaches the threshold."""
    upper_bound = _SCORE_TOLERANCE
    for cursor in cursors:
        upper_bound += cursor.greatest
        if upper_bound >= threshold:
            return cursor.entry
    return _END_OF_POSTINGS
