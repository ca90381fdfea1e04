"""Exact substring deduplication of long passages in a corpus (based on Lee et al., ACL 2022)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runwatch.llm.arrays import lengths_to_offsets, concat_ranges, find_true_runs
from runwatch.llm.columns import DOCUMENT_KEY_COLUMNS, document_key, null_to_empty
from runwatch.llm.suffix_index import SuffixIndex
from runwatch.llm.tasks import STEP_SETTINGS, Columns, map_batches, iter_text_chunks
from runwatch.session import using_settings
from runwatch.storage.scratch import snapshot_to_parquet


def remove_repeats(
    docs_df: DataFrame, width: int = 100, batches: int = 4, max_run: int = 20_000
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``width``-byte window that also occurs earlier in the corpus.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same document. Occurrences may
    overlap, never span documents, and are matched against the original input. The corpus is loaded into
    a :class:`SuffixIndex` in ``batches`` id ranges. The batch count does not affect the result.

    Returns one row per row of ``docs_df``: ``doc_id``, ``n_bytes``, the maximal ``removed`` spans
    (end-exclusive), and the ``kept`` bytes. Removal can split a multi-byte character. Null text is treated
    as empty, and null ids sort last. Rows with the same id and text count as one document and get identical
    results. Different texts with the same id are ordered by hash. Empty input produces empty output.
    """
    *earlier_dfs, last_df = [
        _with_document_key(docs_df.filter(predicate))
        for predicate in _id_range_predicates(docs_df, batches)
    ]
    with SuffixIndex(docs_df.sparkSession, width, max_run=max_run) as index:
        run_dfs = [
            index.add(batch_df, batch_id)
            for batch_id, batch_df in enumerate(earlier_dfs)
        ]
        first_occurrences_df = _merge_runs_per_document(
            reduce(DataFrame.union, run_dfs, index.look_up(last_df))
        )
    return _strip_repeats(docs_df, first_occurrences_df, width)


def remove_new_repeats(
    docs_df: DataFrame, index: SuffixIndex, batch_id: int
) -> DataFrame:
    """Add batch ``batch_id`` to the index and deduplicate it. This is the incremental form of :func:`remove_repeats`."""
    return _strip_repeats(
        docs_df,
        _merge_runs_per_document(index.add(_with_document_key(docs_df), batch_id)),
        index.width,
    )


def _merge_runs_per_document(runs_df: DataFrame) -> DataFrame:
    # A document's runs are scattered across buckets, so map-side aggregation would not help.
    grouped_df = (
        runs_df.repartition(*DOCUMENT_KEY_COLUMNS)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    )
    with using_settings(runs_df.sparkSession, STEP_SETTINGS):
        return snapshot_to_parquet(
            map_batches(
                grouped_df, _merge_adjacent_runs, "id long, variant int, runs binary"
            )
        )


def _strip_repeats(
    docs_df: DataFrame, first_occurrences_df: DataFrame, width: int
) -> DataFrame:
    return map_batches(
        _with_document_key(docs_df)
        .join(first_occurrences_df, DOCUMENT_KEY_COLUMNS, "left")
        .select("doc_id", "text", "runs"),
        partial(_remove_repeated_bytes, width=width),
        "doc_id long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary",
    )


def _with_document_key(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        F.col("doc_id").cast("long"),
        *document_key(),
        null_to_empty("text").alias("text"),
    )


def _id_range_predicates(docs_df: DataFrame, num_ranges: int) -> list[Column]:
    """Return predicates that split the rows into ascending id ranges with similar row counts."""
    doc_id = F.col("doc_id")
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    boundaries = sorted(
        set(
            quantiles
            and docs_df.agg(F.approx_percentile(doc_id, quantiles, 1000)).first()[0]
            or []
        )
    )
    if not boundaries:
        return [F.lit(True)]
    inner_ranges = [
        (doc_id > low) & (doc_id <= high) for low, high in pairwise(boundaries)
    ]
    return [
        doc_id <= boundaries[0],
        *inner_ranges,
        (doc_id > boundaries[-1]) | doc_id.isNull(),
    ]


def _merge_adjacent_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Merge each document's adjacent runs. A text without duplicates ends up with a single run."""

    def merge_and_encode(starts: np.ndarray, ends: np.ndarray) -> bytes:
        starts, ends = np.sort(starts), np.sort(ends)
        has_gap = starts[1:] > ends[:-1]
        starts = starts[np.append(True, has_gap)]
        ends = ends[np.append(has_gap, True)]
        return np.concatenate([starts, ends - starts], dtype="<i4").tobytes()

    for batch in batches:
        starts, counts = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        doc_slices = [
            slice(*bounds)
            for bounds in pairwise(
                lengths_to_offsets(batch["runs"].value_lengths()).tolist()
            )
        ]
        yield batch["id"], batch["variant"], [
            merge_and_encode(starts[doc_slice], starts[doc_slice] + counts[doc_slice])
            for doc_slice in doc_slices
        ]


def _remove_repeated_bytes(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[Columns]:
    def deduplicate_text(
        content: bytes, runs: bytes | None
    ) -> tuple[int, list[tuple[int, int]], bytes]:
        is_duplicate = np.ones(max(len(content) - width + 1, 0), bool)
        is_duplicate[
            concat_ranges(*np.frombuffer(runs or b"", "<i4").reshape(2, -1))
        ] = False
        removed_spans: list[tuple[int, int]] = []
        for start, end in zip(
            *[positions.tolist() for positions in find_true_runs(is_duplicate)]
        ):
            if removed_spans and start <= removed_spans[-1][1]:
                start = removed_spans.pop()[0]
            removed_spans.append((start, end - 1 + width))
        retained_spans = zip(
            [0, *[end for _, end in removed_spans]],
            [*[start for start, _ in removed_spans], len(content)],
        )
        return (
            len(content),
            removed_spans,
            b"".join(content[start:end] for start, end in retained_spans),
        )

    for chunk in iter_text_chunks(batches, 1 << 22):
        results = map(
            deduplicate_text,
            chunk["text"].cast(pa.binary()).to_pylist(),
            chunk["runs"].to_pylist(),
        )
        yield chunk["doc_id"], *map(list, zip(*results))
