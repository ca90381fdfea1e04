"""Detect training documents that contain benchmark items.

Questions and answers are indexed with BM25, with long ones split into chunks. Every passage of every
document is a query, and passages overlap enough for each chunk to fit entirely within one. Retrieval is
bag-of-words, so each candidate item is then verified by the n-gram overlap of its question and answer with
the document. A long verbatim match can cover too little of an item to pass either step, so long n-grams
are also looked up directly. Items with few words, which can still be long in scripts without spaces, use
exact substring matching. Case and punctuation are ignored throughout.
"""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.llm.arrays import distinct, lengths_to_offsets, concat_ranges, run_starts
from runwatch.llm.bm25 import InvertedIndex, compute_bm25_impacts
from runwatch.llm.columns import null_to_empty
from runwatch.llm.tasks import Columns, map_batches, apply_text_udf, decode_strings
from runwatch.llm.words import Words, hash_ngrams
from runwatch.storage.scratch import ScratchDir, snapshot_to_parquet

_LEAKS_TYPE = "array<struct<item_id:long,score:double,question_overlap:double,answer_overlap:double>>"
_ITEM_WORDS_SCHEMA = (
    "item_id long, words array<long>, question_words int, letters array<string>"
)
_SEPARATORS = re.compile(r"[\W_]+")

Leak = tuple[int | None, float, float, float]


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for deciding whether a document contains a benchmark item.

    A passage must score at least ``min_score`` of a chunk's self-score, where a chunk has at most
    ``piece_words`` words. The *overlap* of a part (question or answer) is the fraction of its words covered
    by n-grams of length ``ngram`` that also occur in the document. Both parts must reach ``min_overlap``, or
    just one if it has at least ``min_words_alone`` words. A verbatim match of ``min_run_words`` consecutive
    words is a leak regardless of score and overlap.

    Items with fewer than ``min_words`` words need an exact match on their alphanumeric characters: either
    the whole item, or a part of at least ``min_bytes_alone`` UTF-8 bytes. The score is then 1 and each overlap
    is 1 or 0. Those shorter than ``min_bytes`` could match by chance, so they are skipped and the count is logged.
    """

    min_score: float = 0.6
    piece_words: int = 64
    ngram: int = 4
    min_overlap: float = 0.7
    min_words: int = 8
    min_words_alone: int = 13
    min_run_words: int = 13
    # Equivalent to the word limits above, counting one three-byte Chinese or Japanese character per word.
    min_bytes: int = 24
    min_bytes_alone: int = 39


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` into an ``answer`` (the last sentence) and a ``question`` (the rest)."""
    text = F.regexp_replace(null_to_empty("text"), r"\s+$", "")
    question = F.regexp_extract(text, r"(?s)^.*(?:[.?!:]\s|\n)", 0)
    answer = F.substr(text, F.length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    max_index_words: int = 2_000_000,
) -> DataFrame:
    """Return ``doc_id`` and ``leaks`` for each document, given items with ``item_id``, ``question`` and ``answer``.

    ``leaks`` lists ``item_id``, the best passage's ``score``, ``question_overlap`` and ``answer_overlap``,
    sorted by id. Null texts, questions and answers are treated as empty, and an empty part has overlap 1.
    Items are deduplicated. Ids from both tables pass through unchanged, even if null or duplicated.
    If ``items`` is empty, every list is empty; if ``docs`` is empty, so is the result.

    The documents are not shuffled. An index of about ``max_index_words`` words is broadcast. A larger
    benchmark is sharded and takes one pass over the documents per shard, with the same result.
    """
    return _with_leaks(
        docs.select("doc_id", "text"), items, rules, max_index_words
    ).select("row.doc_id", "leaks")


def drop_leaks(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    max_index_words: int = 2_000_000,
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`, leaving the remaining rows unchanged."""
    return (
        _with_leaks(docs, items, rules, max_index_words)
        .filter(F.size("leaks") == 0)
        .select("row.*")
    )


def _with_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules, max_index_words: int
) -> DataFrame:
    df = docs.select(
        F.struct("*").alias("row"), F.array().cast(_LEAKS_TYPE).alias("leaks")
    )
    broadcast_matchers: Broadcast | None = None
    for matchers in _build_matchers(items, rules, max_index_words):
        if broadcast_matchers is not None:
            df = snapshot_to_parquet(df)
            broadcast_matchers.destroy()
        broadcast_matchers = docs.sparkSession.sparkContext.broadcast(matchers)
        df = df.withColumn(
            "leaks",
            F.sort_array(
                F.concat("leaks", _leaks_column(F.col("row.text"), broadcast_matchers))
            ),
        )
    return df


def _leaks_column(text: Column, broadcast_matchers: Broadcast) -> Column:
    def find_items(texts: list[str]) -> Columns:
        results_by_text = zip(
            *[matcher.find(texts) for matcher in broadcast_matchers.value]
        )
        return [
            [
                [leak for leaks in results for leak in leaks]
                for results in results_by_text
            ]
        ]

    return apply_text_udf(text, find_items, f"leaks {_LEAKS_TYPE}")["leaks"]


def _build_matchers(
    items: DataFrame, rules: LeakRules, max_index_words: int
) -> Iterator[list[_BM25Matcher | _ExactMatcher]]:
    """Yield the matchers for each shard of the items. Term weights are computed across all shards."""
    items = items.select(
        "item_id",
        null_to_empty("question").alias("question"),
        null_to_empty("answer").alias("answer"),
    )
    with ScratchDir(items.sparkSession) as scratch:
        tokenized_df = map_batches(
            items.distinct(),
            partial(_tokenize_items, min_words=max(rules.min_words, 1)),
            _ITEM_WORDS_SCHEMA,
        )
        items = scratch.keep(
            tokenized_df.withColumn("item", F.monotonically_increasing_id())
        )
        use_bm25 = F.col("letters").isNull()
        num_bytes = F.octet_length(F.concat_ws("", "letters"))
        use_exact = ~use_bm25 & (num_bytes >= max(rules.min_bytes, 1))
        index_size, num_skipped = items.agg(
            F.sum(F.size("words") + num_bytes / 8), F.count_if(~use_bm25 & ~use_exact)
        ).first()
        if num_skipped:
            logging.getLogger(__name__).warning(
                "Benchmark items too short to look for: %d", num_skipped
            )

        # Split into equal-length chunks to avoid a short trailing chunk that any text would match.
        chunk = F.floor(
            F.col("place")
            * F.ceil(F.col("length") / rules.piece_words)
            / F.col("length")
        )
        term_freqs = (
            items.filter(use_bm25)
            .select("item", F.posexplode(_indexed_parts(rules)).alias("part", "words"))
            .select(
                "item",
                "part",
                F.size("words").alias("length"),
                F.posexplode("words").alias("place", "term"),
            )
            .groupBy(
                F.struct("item", (2 * chunk + F.col("part")).alias("piece")).alias(
                    "entry"
                ),
                "term",
            )
            .agg(F.count("*").alias("frequency"))
        )
        postings = scratch.keep(
            compute_bm25_impacts(scratch.keep(term_freqs)).select(
                "entry.*", "term", "impact"
            )
        )
        num_shards = math.ceil((index_size or 0) / max_index_words)
        for shard in range(num_shards):
            in_shard = F.pmod(F.xxhash64("item"), num_shards) == shard
            matchers: list[_BM25Matcher | _ExactMatcher] = []
            if len(shard_items := items.filter(in_shard & use_bm25).toArrow()):
                matchers.append(
                    _BM25Matcher(
                        shard_items.sort_by("item"),
                        postings.filter(in_shard).toArrow(),
                        rules,
                    )
                )
            if len(shard_items := items.filter(in_shard & use_exact).toArrow()):
                matchers.append(_ExactMatcher(shard_items, rules))
            if matchers:
                yield matchers


def _indexed_parts(rules: LeakRules) -> Column:
    """Return the parts (question, answer) long enough to match on their own, or the whole item if neither is.

    A question indexed together with a longer answer could not reach the threshold by itself.
    """
    words = F.col("words")
    question_length = F.col("question_words")
    parts = F.array(
        F.slice(words, 1, question_length),
        F.slice(words, question_length + 1, F.size(words)),
    )
    standalone_parts = F.filter(
        parts, lambda part: F.size(part) >= rules.min_words_alone
    )
    return F.when(F.size(standalone_parts) > 0, standalone_parts).otherwise(
        F.array(words)
    )


def _tokenize_items(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[Columns]:
    """Yield each item's word fingerprints and, for short items, the question and answer with separators removed."""
    for batch in batches:
        items = list(
            zip(decode_strings(batch["question"]), decode_strings(batch["answer"]))
        )
        words = Words([part for item in items for part in item])
        fingerprints = pa.ListArray.from_arrays(
            words.bounds[::2].astype(np.int32), words.fingerprints().view(np.int64)
        )
        short_mask = np.diff(words.bounds[::2]) < min_words
        stripped_parts = [
            _strip_separators(item) if is_short else None
            for item, is_short in zip(items, short_mask)
        ]
        yield batch["item_id"], fingerprints, words.counts[::2], stripped_parts


def _strip_separators(texts: Iterable[str]) -> list[str]:
    return [_SEPARATORS.sub("", text) for text in texts]


class _ExactMatcher:
    """Substring matcher for short items. Matches may start or end mid-word, to support scripts without spaces."""

    def __init__(self, items: pa.Table, rules: LeakRules):
        self._item_ids = items["item_id"].to_pylist()
        patterns = []
        for item, (question, answer) in enumerate(items["letters"].to_pylist()):
            patterns.append((question + answer, (item, 1.0, 1.0)))
            parts = (question, (item, 1.0, 0.0)), (answer, (item, 0.0, 1.0))
            patterns += [
                (part, match)
                for part, match in parts
                if len(part.encode()) >= max(rules.min_bytes_alone, 1)
            ]
        texts, self._matches = zip(*patterns)
        self._lengths = sorted(set(map(len, texts)))
        chars = Words(list(texts))
        starts = chars.origins[:-1]
        ends = chars.origins[1:] - 1
        self._beginnings = _FingerprintIndex(
            chars.fingerprints_of(starts, starts + self._lengths[0]),
            np.zeros_like(starts),
        )
        self._wholes = _FingerprintIndex(
            chars.fingerprints_of(starts, ends), np.arange(len(texts))
        )

    def find(self, texts: list[str]) -> list[list[Leak]]:
        chars = Words(_strip_separators(texts))
        prefix_length = self._lengths[0]
        starts = np.arange(chars.origins[-1] - prefix_length)
        candidates, _ = self._beginnings.find(
            chars.fingerprints_of(starts, starts + prefix_length)
        )
        overlaps_by_text: list[dict[int, list[float]]] = [{} for _ in texts]
        for length in self._lengths:
            text_indices, in_bounds = _locate_ngrams(candidates, length, chars.origins)
            positions, matches = self._wholes.find(
                chars.fingerprints_of(
                    candidates[in_bounds], candidates[in_bounds] + length
                )
            )
            for text_idx, match in set(
                zip(text_indices[in_bounds][positions].tolist(), matches.tolist())
            ):
                item, *overlaps = self._matches[match]
                overlaps_by_text[text_idx][item] = list(
                    map(max, overlaps, overlaps_by_text[text_idx].get(item, overlaps))
                )
        return [
            [(self._item_ids[item], 1.0, *overlaps) for item, overlaps in items.items()]
            for items in overlaps_by_text
        ]


class _BM25Matcher:
    """Retrieves candidate items from a BM25 index and verifies them by n-gram overlap."""

    def __init__(self, items: pa.Table, postings: pa.Table, rules: LeakRules):
        self._rules = rules
        self._item_ids = items["item_id"].to_pylist()
        words = items["words"].combine_chunks()
        self._words = words.flatten().to_numpy().view(np.uint64)
        self._bounds = lengths_to_offsets(words.value_lengths().to_numpy())
        self._answer_starts = self._bounds[:-1] + items["question_words"].to_numpy()

        item_indices = np.searchsorted(
            items["item"].to_numpy(), postings["item"].to_numpy()
        )
        chunk_keys, entries = np.unique(
            item_indices << 32 | postings["piece"].to_numpy(), return_inverse=True
        )
        self._item_of_entry = chunk_keys >> 32
        terms = postings["term"].to_numpy().view(np.uint64)
        impacts = postings["impact"].to_numpy()
        self._index = InvertedIndex(terms, entries, impacts)
        item_order = np.argsort(entries)
        self._postings = terms[item_order], entries[item_order], impacts[item_order]
        self._posting_bounds = lengths_to_offsets(
            np.bincount(item_indices, minlength=len(items))
        )

        ngram_hashes = hash_ngrams(self._words, rules.min_run_words)
        ngram_items, in_bounds = _locate_ngrams(
            np.arange(len(ngram_hashes)), rules.min_run_words, self._bounds
        )
        self._items_by_run = _FingerprintIndex(
            ngram_hashes[in_bounds], ngram_items[in_bounds]
        )

    def find(self, texts: list[str]) -> list[list[Leak]]:
        words = Words(texts)
        fingerprints = words.fingerprints()
        leaks: list[list[Leak]] = [[] for _ in texts]
        scores_by_text = self._retrieve(words, fingerprints)
        verbatim_by_text = self._quoted(words, fingerprints)
        for text_idx in scores_by_text.keys() | verbatim_by_text.keys():
            text_words = fingerprints[slice(*words.bounds[text_idx : text_idx + 2])]
            scores = scores_by_text.get(text_idx, {})
            verbatim_items = verbatim_by_text.get(text_idx, set())
            compute_overlap = partial(
                _ngram_overlap, _NgramFingerprints(text_words), self._rules.ngram
            )
            for item in scores.keys() | verbatim_items:
                start = self._bounds[item]
                answer_start = self._answer_starts[item]
                end = self._bounds[item + 1]
                parts = self._words[start:answer_start], self._words[answer_start:end]
                overlaps = [compute_overlap(part) for part in parts]
                matched_lengths = [
                    len(part)
                    for part, overlap in zip(parts, overlaps)
                    if overlap >= self._rules.min_overlap
                ]
                if (
                    item in verbatim_items
                    or len(matched_lengths) == len(parts)
                    or sum(matched_lengths) >= self._rules.min_words_alone
                ):
                    score = (
                        scores[item]
                        if item in scores
                        else self._best_score(item, text_words)
                    )
                    leaks[text_idx].append(
                        (self._item_ids[item], round(score, 9), *overlaps)
                    )
        return leaks

    def _quoted(self, words: Words, fingerprints: np.ndarray) -> dict[int, set[int]]:
        """Return the items with a verbatim match of at least ``min_run_words`` words, keyed by text index."""
        positions, items = self._items_by_run.find(
            hash_ngrams(fingerprints, self._rules.min_run_words)
        )
        text_indices, in_bounds = _locate_ngrams(
            positions, self._rules.min_run_words, words.bounds
        )
        verbatim_by_text: dict[int, set[int]] = {}
        for pair in distinct(text_indices[in_bounds] << 32 | items[in_bounds]).tolist():
            text_idx, item = divmod(pair, 1 << 32)
            verbatim_by_text.setdefault(text_idx, set()).add(item)
        return verbatim_by_text

    def _best_score(self, item: int, words: np.ndarray) -> float:
        """Compute the best passage score for an item that fell below the retrieval threshold."""
        terms, entries, impacts = (
            column[slice(*self._posting_bounds[item : item + 2])]
            for column in self._postings
        )
        stride = self._rules.piece_words
        chunk_indices = entries - entries[0]
        passages = (
            words[start : start + 2 * stride]
            for start in range(0, max(len(words) - stride, 1), stride)
        )
        return float(
            max(
                np.bincount(chunk_indices, impacts * np.isin(terms, passage)).max()
                for passage in passages
            )
        )

    def _retrieve(
        self, words: Words, fingerprints: np.ndarray
    ) -> dict[int, dict[int, float]]:
        """Return the best score of each retrieved item, keyed by text index.

        Passages are sliding windows of ``2 * piece_words`` words with a stride of ``piece_words``.
        """
        stride = self._rules.piece_words
        passage_counts = np.maximum(-(-words.counts // stride) - 1, 1)
        passage_offsets = lengths_to_offsets(passage_counts)
        term_ids = self._index.term_numbers(fingerprints)
        in_vocab_positions = np.flatnonzero(term_ids >= 0)
        text_indices = words.text_numbers()[in_vocab_positions]
        stride_indices = (in_vocab_positions - words.bounds[text_indices]) // stride
        query_ids = passage_offsets[text_indices] + [
            np.maximum(stride_indices - 1, 0),
            np.minimum(stride_indices, passage_counts[text_indices] - 1),
        ]

        scores_by_text: dict[int, dict[int, float]] = {}
        for query_id, entry, score in self._index.search(
            query_ids.ravel(),
            np.tile(term_ids[in_vocab_positions], 2),
            self._rules.min_score,
        ):
            scores = scores_by_text.setdefault(
                int(np.searchsorted(passage_offsets, query_id, side="right")) - 1, {}
            )
            item = int(self._item_of_entry[entry])
            scores[item] = max(score, scores.get(item, 0.0))
        return scores_by_text


class _FingerprintIndex:
    """A multimap from fingerprints to integer ids."""

    def __init__(self, fingerprints: np.ndarray, ids: np.ndarray):
        order = np.lexsort((ids, fingerprints))
        unique_indices = order[
            np.union1d(run_starts(fingerprints[order]), run_starts(ids[order]))
        ]
        self._fingerprints = fingerprints[unique_indices]
        self._owners = ids[unique_indices]
        # Prefilter on the leading bits to reject most fingerprints without a binary search.
        prefix_bits = min(len(unique_indices).bit_length() + 5, 24)
        self._shift = np.uint64(64 - prefix_bits)
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[self._fingerprints >> self._shift] = True

    def find(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input position and stored id of each match."""
        positions = np.flatnonzero(self._occupied[fingerprints >> self._shift])
        starts, ends = (
            np.searchsorted(self._fingerprints, fingerprints[positions], side)
            for side in ("left", "right")
        )
        return (
            np.repeat(positions, ends - starts),
            self._owners[concat_ranges(starts, ends - starts)],
        )


def _locate_ngrams(
    starts: np.ndarray, length: int, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the text each n-gram starts in, and whether it ends within that text."""
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    return text_indices, starts + length <= offsets[text_indices + 1]


class _NgramFingerprints(dict):
    """A lazy cache of a text's sorted n-gram fingerprints, keyed by n-gram length."""

    def __init__(self, words: np.ndarray):
        super().__init__()
        self._words = words

    def __missing__(self, length: int) -> np.ndarray:
        return self.setdefault(length, np.sort(hash_ngrams(self._words, length)))


def _ngram_overlap(runs: _NgramFingerprints, ngram: int, part: np.ndarray) -> float:
    if not len(part):
        return 1.0
    length = min(ngram, len(part))
    ngram_hashes = hash_ngrams(part, length)
    is_match = np.searchsorted(runs[length], ngram_hashes, "left") < np.searchsorted(
        runs[length], ngram_hashes, "right"
    )
    return float(np.convolve(is_match, np.ones(length)).astype(bool).mean())
