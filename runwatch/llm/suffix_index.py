"""An incremental index of byte windows, stored as a logarithmic number of suffix arrays.

Each batch of documents gets a sparse suffix array (see :mod:`runwatch.llm.suffixes`), which is
merge-scanned against the arrays of earlier batches. Two arrays covering the same number of batches are
then merged (Bentley and Saxe, J. Algorithms 1980). After ``n`` batches there are about ``log n`` *levels*
to scan, and each suffix has been rewritten at most that many times.

A level is a bucketed, sorted Parquet table with one row per suffix, so scans and merges need no shuffle.
Each row stores its fragment, split at the anchor into ``before``, ``head`` and ``after``. This allows
exact matching without rereading the documents of earlier batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwatch.llm.arrays import lengths_to_offsets, run_starts
from runwatch.llm.columns import DOCUMENT_KEY_COLUMNS
from runwatch.llm.suffix_levels import SUFFIX_SCHEMA, LevelStore
from runwatch.llm.suffixes import find_anchors, find_first_occurrence_runs
from runwatch.llm.tasks import (
    CHUNK_BYTES,
    STEP_SETTINGS,
    Columns,
    iter_chunk_slices,
    get_bytes_and_offsets,
    map_batches,
    iter_text_chunks,
)
from runwatch.session import using_settings
from runwatch.storage.scratch import ScratchDir

# Input chunk size for map-side fragment deduplication and detection of skewed heads.
_COMBINE_CHUNK_BYTES = 1 << 23
_SUFFIXES_PER_BATCH = 1500
_ROUTES_PER_BUCKET = 64

_SCAN_RESULT_SCHEMA = (
    "id long, variant int, start int, count int, is_new boolean, fragment binary"
)
_SETTINGS = {
    **STEP_SETTINGS,
    # Each bucket is a single sorted file, so a merge join can read it without re-sorting.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.sources.bucketing.enabled": "true",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.unionOutputPartitioning": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


class SuffixIndex:
    """An index of the ``width``-byte windows in all batches added so far. Use it as a context manager.

    If ``folder`` is set, the index resumes from the batches that earlier jobs stored there. Otherwise it
    is discarded on exit. ``buckets`` is the number of tasks in every scan and merge. It is fixed by the
    first batch and defaults to the session's shuffle partition count.

    A head is *skewed* (``crowded`` in the schema) if it has more than ``max_run`` suffixes, or more than a
    twentieth of that in one input chunk. Its suffixes are distributed across all tasks by window instead
    of being compared in a single task. The result is the same.
    """

    def __init__(
        self,
        spark: SparkSession,
        width: int = 100,
        folder: str | None = None,
        buckets: int | None = None,
        max_run: int = 20_000,
    ):
        if width < 2:
            raise ValueError("a window has at least two bytes")
        self.spark = spark
        self.width = width
        self.max_run = max_run
        self.levels = LevelStore(spark, folder, width, buckets)
        self._results = ScratchDir(spark)

    def __enter__(self) -> SuffixIndex:
        return self

    def __exit__(self, *_: object) -> None:
        self.levels.close()
        self._results.close()

    def add(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Index rows of ``id``, ``variant`` and ``text``, ordering them after all previous batches.

        Returns the windows that first occur in this batch, as rows of document key, ``start`` and the
        ``count`` of consecutive windows. Batch ids start at 0. The latest batch can be retried, e.g. if
        a job stopped before using the result, in which case it is only rescanned.
        """
        if batch_id < 0 or self.levels.batch_count - batch_id not in (0, 1):
            raise ValueError(
                f"the next batch has the number {self.levels.batch_count}, not {batch_id}"
            )
        with using_settings(self.spark, _SETTINGS):
            if batch_id == self.levels.batch_count:
                # Compaction is deferred until the next batch arrives, so the latest batch stays in its own level.
                while self.levels.last_two_are_equal():
                    self.levels.replace_last_two(
                        self._side_by_side(self.levels.tables()[-2:])
                    )
                self.levels.append(self._suffixes(batch_df))
            *earlier_dfs, new_df = self.levels.tables()
            return self._scan(new_df, earlier_dfs)

    def look_up(self, batch_df: DataFrame) -> DataFrame:
        """Return the same result as :meth:`add` without indexing the batch, so later batches cannot match it."""
        with using_settings(self.spark, _SETTINGS):
            return self._scan(self._suffixes(batch_df), self.levels.tables())

    def _suffixes(self, batch_df: DataFrame) -> DataFrame:
        sample_func = partial(
            _sample_suffixes, width=self.width, max_run=max(self.max_run // 20, 1)
        )
        suffixes_df = map_batches(
            batch_df.select(*DOCUMENT_KEY_COLUMNS, "text"),
            sample_func,
            f"{SUFFIX_SCHEMA}, moved boolean",
        )
        # Suffixes with the same head share a route (the bucketing key). Those moved off a skewed head get negative routes.
        num_routes = _ROUTES_PER_BUCKET * self.levels.buckets
        skew_route = -1 - F.pmod(F.hash("before", "after"), num_routes)
        route = F.when(F.col("moved"), skew_route).otherwise(
            F.pmod(F.hash("head"), num_routes)
        )
        return (
            suffixes_df.withColumn("route", route)
            .drop("moved")
            .repartition(self.levels.buckets, "route")
        )

    def _scan(self, new_df: DataFrame, earlier_dfs: list[DataFrame]) -> DataFrame:
        """Merge-join each level with the new heads and compare the matching suffixes within each bucket."""
        heads_df = new_df.select("route", "head").hint("merge")
        matched_dfs = [
            level_df.join(heads_df, ["route", "head"], "left_semi").select(
                *new_df.columns
            )
            for level_df in earlier_dfs
        ]
        suffixes_df = self._side_by_side(
            [
                new_df.withColumn("is_new", F.lit(True)),
                *[df.withColumn("is_new", F.lit(False)) for df in matched_dfs],
            ]
        )
        scan_func = partial(_scan_runs, width=self.width, max_run=self.max_run)
        sorted_df = suffixes_df.sortWithinPartitions("route", "head").drop("route")
        scanned_df = self._results.keep(
            map_batches(sorted_df, scan_func, _SCAN_RESULT_SCHEMA)
        )
        fragment = F.concat("before", "head", "after").alias("fragment")
        skewed_dfs = [
            scanned_df.filter(F.col("fragment").isNotNull()).drop("count"),
            *[
                df.filter("route < 0").select(
                    *DOCUMENT_KEY_COLUMNS, "start", F.lit(False), fragment
                )
                for df in earlier_dfs
            ],
        ]
        skewed_runs_df = self._results.keep(
            self._first_of_crowded(reduce(DataFrame.union, skewed_dfs))
        )
        return (
            scanned_df.filter(F.col("count").isNotNull())
            .select(*skewed_runs_df.columns)
            .union(skewed_runs_df)
        )

    def _first_of_crowded(self, fragments_df: DataFrame) -> DataFrame:
        """Find first occurrences for skewed heads. Grouping by window allows map-side aggregation and avoids hot keys."""
        offset = F.explode(F.sequence(F.lit(0), F.length("fragment") - self.width))
        position = F.struct(
            "is_new",
            *DOCUMENT_KEY_COLUMNS,
            (F.col("start") + F.col("offset")).alias("start"),
        )
        return (
            fragments_df.hint("rebalance")
            .withColumn("offset", offset)
            .groupBy(F.substring("fragment", F.col("offset") + 1, F.lit(self.width)))
            .agg(F.min(position).alias("first"))
            .filter("first.is_new")
            .select("first.id", "first.variant", "first.start", F.lit(1).alias("count"))
        )

    def _side_by_side(self, dfs: list[DataFrame]) -> DataFrame:
        """Union ``dfs`` and partition the result by route. Identically bucketed inputs need no shuffle."""
        # Spark only preserves bucketing across a union if its inputs are projections with the same key name.
        renamed_dfs = [df.withColumnRenamed("route", "lane") for df in dfs]
        union_df = reduce(DataFrame.unionByName, renamed_dfs).repartition(
            self.levels.buckets, "lane"
        )
        return union_df.withColumnRenamed("lane", "route")


def _sample_suffixes(
    batches: Iterator[pa.RecordBatch], width: int, max_run: int
) -> Iterator[Columns]:
    for chunk in iter_text_chunks(batches, _COMBINE_CHUNK_BYTES):
        chunk = chunk.sort_by([(name, "ascending") for name in DOCUMENT_KEY_COLUMNS])
        row_indices, segment_offsets, segments = _pieces(chunk["text"], width)
        if not len(segments):
            continue
        suffixes = pa.concat_batches(
            [
                _extract_fragments(
                    segments[part], row_indices[part], segment_offsets[part], width
                )
                for part in iter_chunk_slices(segments)
            ]
        )
        # Deduplicate fragments. Only the first copy can contain a first occurrence, and it represents the rest in the index.
        fragment_ids = (
            _reassemble_fragments(suffixes).dictionary_encode().indices.to_numpy()
        )
        suffixes = suffixes.take(run_starts(np.maximum.accumulate(fragment_ids)))

        # Leave one suffix of each skewed head on its original route, to flag the skew for other suffixes routed there.
        head_ids = suffixes["head"].dictionary_encode().indices.to_numpy()
        is_skewed = np.bincount(head_ids)[head_ids] > max_run
        is_rerouted = is_skewed.copy()
        is_rerouted[run_starts(np.maximum.accumulate(head_ids))] = False
        doc_keys = chunk.select(DOCUMENT_KEY_COLUMNS).take(suffixes["row"])
        yield *doc_keys.columns, *suffixes.drop_columns(
            "row"
        ).columns, is_skewed, is_rerouted


def _pieces(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, pa.BinaryArray]:
    """Split long texts into overlapping segments, with each window in exactly one. Return row indices, offsets and bytes."""
    contents = [content or b"" for content in texts.cast(pa.binary()).to_pylist()]
    splits = [
        (row, offset)
        for row, content in enumerate(contents)
        for offset in range(0, len(content) - width + 1, CHUNK_BYTES)
    ]
    segments = pa.array(
        [
            contents[row][offset : offset + CHUNK_BYTES + width - 1]
            for row, offset in splits
        ],
        pa.binary(),
    )
    return *np.array(splits, np.int64).reshape(-1, 2).T, segments


def _extract_fragments(
    segments: pa.BinaryArray,
    row_indices: np.ndarray,
    segment_offsets: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    data, offsets = get_bytes_and_offsets(segments)
    head_length = max(width // 6, 1)
    anchors = find_anchors(data, offsets, width, head_length)
    windows = sliding_window_view(np.pad(data, (0, width)), width)

    def slice_bytes(starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        lengths = (ends - starts).astype(np.int32)
        positions = np.arange(lengths.max(), dtype=np.int32)
        content = windows[:, : len(positions)][starts][positions < lengths[:, None]]
        buffers = map(
            pa.py_buffer, (lengths_to_offsets(lengths).astype(np.int32), content)
        )
        return pa.Array.from_buffers(pa.binary(), len(starts), [None, *buffers])

    return pa.record_batch(
        {
            "row": row_indices[anchors.texts],
            "start": (
                anchors.starts - offsets[anchors.texts] + segment_offsets[anchors.texts]
            ).astype(np.int32),
            "before": slice_bytes(anchors.starts, anchors.positions),
            "head": slice_bytes(anchors.positions, anchors.positions + head_length),
            "after": slice_bytes(anchors.positions + head_length, anchors.ends),
        }
    )


def _reassemble_fragments(suffixes: pa.RecordBatch) -> pa.BinaryArray:
    separator = pa.scalar(b"", suffixes["head"].type)
    return pc.binary_join_element_wise(
        suffixes["before"], suffixes["head"], suffixes["after"], separator
    )


def _scan_runs(
    batches: Iterator[pa.RecordBatch], width: int, max_run: int
) -> Iterator[Columns]:
    """Scan a bucket, yielding rows with a ``count`` for first occurrences or a ``fragment`` for skewed heads."""
    for suffixes, starts in _iter_complete_runs(batches, max_run):
        lengths = np.diff(starts, append=len(suffixes))
        is_new = suffixes["is_new"].to_numpy(zero_copy_only=False)
        has_skew_flag = np.logical_or.reduceat(
            suffixes["crowded"].to_numpy(zero_copy_only=False), starts
        )
        is_skewed = np.repeat(has_skew_flag | (lengths > max_run), lengths)
        if is_skewed.any():
            rows = suffixes.filter(is_skewed)
            yield *rows.select([*DOCUMENT_KEY_COLUMNS, "start"]).columns, pa.nulls(
                len(rows)
            ), rows["is_new"], _reassemble_fragments(rows)

        is_singleton = np.repeat(lengths == 1, lengths)
        rows = suffixes.filter(is_singleton & is_new & ~is_skewed)
        needs_comparison = ~is_singleton & ~is_skewed
        unmatched_runs = _build_run_batch(
            rows,
            0,
            pc.binary_length(_reassemble_fragments(rows)).to_numpy() - width + 1,
        )
        compared_runs = _find_first_windows(
            suffixes.filter(needs_comparison),
            np.repeat(starts, lengths)[needs_comparison],
            width,
        )
        first_occurrences = pa.concat_batches([unmatched_runs, *compared_runs])
        yield *first_occurrences.columns, pa.nulls(len(first_occurrences)), pa.nulls(
            len(first_occurrences)
        )


def _iter_complete_runs(
    batches: Iterator[pa.RecordBatch], max_run: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield sorted suffixes with the start index of each run of equal heads. Only skewed runs can span batches."""

    def find_head_starts(suffixes: pa.RecordBatch) -> np.ndarray:
        head_changed = pc.not_equal(
            suffixes["head"][1:], suffixes["head"][:-1]
        ).to_numpy(zero_copy_only=False)
        return np.flatnonzero(np.append(True, head_changed))

    pending = None
    for batch in batches:
        suffixes = batch if pending is None else pa.concat_batches([pending, batch])
        starts = find_head_starts(suffixes)
        if len(starts) > 1:
            yield suffixes[: starts[-1]], starts[:-1]
        pending = suffixes[starts[-1] :]
        if len(pending) > max_run:
            column_index = pending.schema.get_field_index("crowded")
            pending = pending.set_column(
                column_index,
                pending.schema.field(column_index),
                pa.repeat(True, len(pending)),
            )
            yield pending[:-1], starts[:1]
            pending = pending[-1:]
    if pending is not None:
        yield pending, np.zeros(1, np.int64)


def _find_first_windows(
    suffixes: pa.RecordBatch, run_ids: np.ndarray, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the first-occurrence windows of new suffixes with a shared head, in batches of complete runs."""
    starts = run_starts(run_ids)
    batch_starts = starts[run_starts(starts // _SUFFIXES_PER_BATCH)].tolist()
    for start, end in zip(batch_starts, [*batch_starts[1:], len(run_ids)]):
        rows = suffixes[start:end].sort_by(
            [(name, "ascending") for name in ("is_new", *DOCUMENT_KEY_COLUMNS, "start")]
        )
        fragment_indices, offsets, counts = find_first_occurrence_runs(
            *get_bytes_and_offsets(_reassemble_fragments(rows)), width
        )
        rows = rows.select([*DOCUMENT_KEY_COLUMNS, "start", "is_new"]).take(
            fragment_indices
        )
        yield _build_run_batch(rows, offsets, counts).filter(rows["is_new"])


def _build_run_batch(
    suffixes: pa.RecordBatch, offsets: np.ndarray | int, counts: np.ndarray
) -> pa.RecordBatch:
    starts = (suffixes["start"].to_numpy() + offsets).astype(np.int32)
    columns = [
        *suffixes.select(DOCUMENT_KEY_COLUMNS).columns,
        starts,
        counts.astype(np.int32),
    ]
    return pa.record_batch(columns, [*DOCUMENT_KEY_COLUMNS, "start", "count"])
