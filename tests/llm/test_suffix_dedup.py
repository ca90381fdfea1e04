from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runwatch.llm import suffixes
from runwatch.llm.arrays import lengths_to_offsets
from runwatch.llm.queries import repeated_passages
from runwatch.llm.suffix_dedup import remove_new_repeats, remove_repeats
from runwatch.llm.suffix_index import SuffixIndex
from tests.builders import frame
from tests.comparison import records
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    build_edge_case_rows,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)


def brute_force_suffix_dedup(
    texts: list[str | None], width: int
) -> list[tuple[bytes, int]]:
    """Return the deduplicated bytes and the number of removed spans for each text."""
    seen, results = set(), []
    for content in ((text or "").encode() for text in texts):
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - width + 1):
            if content[start : start + width] in seen:
                duplicate_mask[start : start + width] = b"\1" * width
            seen.add(content[start : start + width])
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        results.append((deduplicated, (b"\0" + duplicate_mask).count(b"\0\1")))
    return results


def outcome(spark, texts, **dedup_options) -> list[tuple[bytes, int]]:
    rows = records(
        remove_repeats(documents(spark, texts), **dedup_options).orderBy("doc_id")
    )
    return [(row["kept"], len(row["removed"])) for row in rows]


def concatenate_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer("".join(texts).encode(), np.uint8), lengths_to_offsets(
        [len(text) for text in texts]
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=12, max_size=60), min_size=1, max_size=5),
    st.integers(1, 9),
)
def test_fragments_cover_each_window_once_with_consistent_anchors(texts, anchor_length):
    data, offsets = concatenate_texts(texts)
    positions, anchor_by_window = [], {}
    for _, anchor, start, end in zip(
        *suffixes.find_anchors(data, offsets, 12, anchor_length)
    ):
        for pos in range(start, end - 11):
            positions.append(pos)
            assert (
                anchor_by_window.setdefault(
                    data[pos : pos + 12].tobytes(), anchor - pos
                )
                == anchor - pos
            )
    assert positions == [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - 11)
    ]


def test_hash_collisions_are_resolved_by_byte_comparison(monkeypatch):
    rng = random.Random(0)
    fragments = concatenate_texts(["".join(rng.choices("ab", k=30)) for _ in range(20)])
    expected = suffixes.find_first_occurrence_runs(*fragments, 6)
    monkeypatch.setattr(suffixes, "scramble", lambda hashes: hashes << np.uint64(63))
    assert np.array_equal(suffixes.find_first_occurrence_runs(*fragments, 6), expected)


def test_minimum_duplicate_length_is_100_bytes(spark):
    passage = generate_text(0, 40)[:100]
    texts = [
        f"<{passage}>",
        f"[{passage[:99]}]",
        f"({passage})",
        passage[:50],
        passage[50:],
        "a" * 101,
        "é" * 300,
    ]
    actual = outcome(spark, texts, batches=2)
    assert actual == brute_force_suffix_dedup(texts, 100)
    assert [deduplicated for deduplicated, _ in actual[1:3]] == [
        texts[1].encode(),
        b"()",
    ]


@pytest.mark.parametrize(
    "batches, max_run", [(1, 20_000), (5, 20_000), (3, 3), (2, 40)]
)
def test_matches_brute_force_regardless_of_batching_or_skew(
    spark, configure, batches, max_run
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    base_text = generate_text(0, 120)
    shared_line = generate_text(1, 5)
    texts = [
        random.Random(n).choice(
            [
                base_text,
                apply_random_edits(base_text, n, 4),
                f"{generate_text(n, 9)} {shared_line} {generate_text(-n, 9, 'a b')}",
            ]
        )
        for n in range(300)
    ]
    assert outcome(
        spark, texts, width=30, batches=batches, max_run=max_run
    ) == brute_force_suffix_dedup(texts, 30)


def test_index_levels_merge_in_powers_of_two_and_are_dropped_on_exit(spark):
    level_sizes = []
    with SuffixIndex(spark, width=20) as index:
        for batch_id in range(5):
            index.add(
                frame(
                    spark,
                    "id long, variant int, text string",
                    [(batch_id, 0, generate_text(batch_id, 20))],
                ),
                batch_id,
            )
            level_sizes.append([len(level.batches) for level in index.levels.current])
    assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("suffixes")
    ]


def test_persisted_index_resumes_across_jobs_and_can_replay_latest_batch(
    spark, tmp_path
):
    texts = [apply_random_edits(generate_text(0, 150), n, 3) for n in range(8)]
    expected = brute_force_suffix_dedup(texts, 100)
    index_dir = str(tmp_path / "it's an index")
    for batch_id in (0, 1, 2, 2, 3):
        with SuffixIndex(
            spark, folder=index_dir, buckets=None if batch_id else 3
        ) as index:
            batch_slice = slice(2 * batch_id, 2 * batch_id + 2)
            rows = records(
                remove_new_repeats(
                    documents(spark, texts[batch_slice]), index, batch_id
                ).orderBy("doc_id")
            )
        assert [(row["kept"], len(row["removed"])) for row in rows] == expected[
            batch_slice
        ]
    with SuffixIndex(spark, folder=index_dir) as index, pytest.raises(
        ValueError, match="number 4"
    ):
        remove_new_repeats(documents(spark, texts), index, 2)
    with pytest.raises(ValueError, match="windows of 100 bytes"):
        SuffixIndex(spark, 50, index_dir)


def test_handles_edge_case_rows(spark):
    rows = build_edge_case_rows()
    actual = records(
        remove_repeats(with_conflicting_columns(documents(spark, rows)), batches=2)
    )
    # These documents share no passages, and duplicate rows count as a single document.
    expected = [
        (doc_id, brute_force_suffix_dedup([text], 100)[0][0])
        for doc_id, text, *_ in rows
    ]
    assert sorted(((row["doc_id"], row["kept"]) for row in actual), key=repr) == sorted(
        expected, key=repr
    )
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_removes_duplicates_across_chunks_of_long_text(spark):
    long_text = generate_text(0, 50_000)
    texts = [long_text + long_text[1000:], long_text[262_000:262_400]]
    assert outcome(spark, texts, batches=1) == brute_force_suffix_dedup(texts, 100)


def test_report_on_sample_data(spark, small_folder):
    texts = [row["text"] for row in read_sample_table(small_folder, "documents")]
    actual = records(
        repeated_passages(spark, small_folder).orderBy("doc_id").drop("doc_id")
    )
    assert [tuple(row.values()) for row in actual] == [
        (
            len(text.encode()),
            len(text.encode()) - len(deduplicated),
            span_count,
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for text, (deduplicated, span_count) in zip(
            texts, brute_force_suffix_dedup(texts, 100)
        )
    ]
