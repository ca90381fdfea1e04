"""Near-duplicate document detection using a Jaccard similarity self-join on word shingles.

Documents with identical shingle sets are first deduplicated into one *set*. The sets are assigned to
small buckets with the Chosen Path algorithm (:mod:`runwatch.llm.chosen_path`). Within each bucket, an
all-pairs comparison of MinHash sketches generates candidate pairs, and each candidate is verified once
against the full sets. Pairs are only materialized as packed arrays. Large buckets of near-duplicates
would still produce too many pairs, so :mod:`runwatch.llm.dense_groups` links them as a group. Both
approaches output link counts and a spanning tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from runwatch.llm.arrays import (
    distinct,
    connected_component_roots,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    scramble,
)
from runwatch.llm.chosen_path import ChosenPaths
from runwatch.llm.columns import DOCUMENT_KEY_COLUMNS, document_key
from runwatch.llm.dense_groups import find_links_within_groups
from runwatch.llm.shingles import NUM_MINHASHES, minhash_signatures, shingle_sets
from runwatch.llm.tasks import (
    STEP_SETTINGS,
    Columns,
    iter_groups,
    get_bytes_and_offsets,
    map_batches,
    decode_strings,
    iter_text_chunks,
    rebatch_by_group,
)
from runwatch.operators.components import connected_components
from runwatch.operators.joins import lookup_join, prefilter_by_keys
from runwatch.session import using_settings
from runwatch.storage.scratch import ScratchDir, snapshot_to_parquet

SHINGLE_WORDS = 5

# Approximate limits on the number of sets and shingles on each side of a verification tile.
_SLICE_SETS = 400
_SLICE_SHINGLES = 500_000
_PAIRS_PER_BATCH = 500_000


def jaccard_join(
    docs: DataFrame, paths: ChosenPaths = ChosenPaths(), words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``n_links`` for each row of ``docs``.

    Two rows are linked if the Jaccard similarity of their ``words``-word shingle sets is at least
    ``paths.threshold``. There are no false positives, and each link is found with probability at least
    ``paths.recall``. A class is a connected component of the links, identified by its minimum ``doc_id``.

    Texts shorter than one shingle are linked if they have the same words. Null and empty texts are
    linked to other texts with no words. Repeated rows are treated like any other duplicates. A class
    with only null ids has a null ``class_id``. Empty input produces an empty result.
    """
    return _cluster_documents(docs, paths, words).select(
        "doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, paths: ChosenPaths = ChosenPaths(), words: int = SHINGLE_WORDS
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one row with the minimum id per :func:`jaccard_join` class."""
    min_key = F.min(F.struct(*DOCUMENT_KEY_COLUMNS)).alias("first")
    representative_keys = (
        _cluster_documents(docs, paths, words)
        .groupBy("component")
        .agg(min_key)
        .select("first.*")
    )
    keyed_docs = docs.select(
        *document_key(), F.struct("*").alias("row")
    ).dropDuplicates(DOCUMENT_KEY_COLUMNS)
    return keyed_docs.join(
        representative_keys, DOCUMENT_KEY_COLUMNS, "left_semi"
    ).select("row.*")


def _cluster_documents(docs: DataFrame, paths: ChosenPaths, words: int) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long"), *document_key(), "text")
    with ScratchDir(docs.sparkSession) as scratch, using_settings(
        docs.sparkSession, STEP_SETTINGS
    ):
        schema = "doc_id long, id long, variant int, digest binary, size int, tokens binary, sketch binary"
        signatures = scratch.keep(
            map_batches(texts, partial(_compute_signatures, words=words), schema)
        )
        sets = scratch.keep(_distinct_sets(signatures))
        links = _find_links(sets, texts, paths, words, scratch)

        link_counts = links.groupBy(F.col("set").alias("node")).agg(
            F.sum("links").alias("links")
        )
        components = connected_components(
            link_counts, links.selectExpr("set AS source", "root AS target")
        )
        labeled_sets = scratch.keep(
            sets.join(components, F.col("set") == F.col("node"), "left").select(
                "digest",
                "least_id",
                F.coalesce("component", "set").alias("component"),
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            )
        )
        labeled_sets = lookup_join(
            labeled_sets,
            labeled_sets.groupBy("component").agg(F.min("least_id").alias("class_id")),
            ["component"],
        )
        labeled_docs = lookup_join(
            signatures.select("doc_id", *DOCUMENT_KEY_COLUMNS, "digest"),
            labeled_sets,
            ["digest"],
        )
        return snapshot_to_parquet(labeled_docs.drop("digest", "least_id"))


def _distinct_sets(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct set, with a unique id, a representative document and a *family*.

    A family groups sets by their first MinHash token for verification, so it contains most of each
    set's matches. Each family is split into ``slices`` of bounded size.
    """
    family = F.xxhash64(F.substring("tokens", 1, 4)).alias("family")
    sets = (
        signatures.withColumn("family", family)
        .groupBy("digest", "size", "family")
        .agg(
            F.count("*").alias("copies"),
            F.min("doc_id").alias("least_id"),
            F.min(F.struct(*DOCUMENT_KEY_COLUMNS)).alias("document"),
            *[F.any_value(name).alias(name) for name in ("tokens", "sketch")],
        )
    )
    num_slices = F.ceil(
        F.greatest(F.count("*") / _SLICE_SETS, F.sum("size") / _SLICE_SHINGLES)
    )
    large_families = (
        sets.groupBy("family").agg(num_slices.alias("slices")).filter("slices > 1")
    )
    sets_with_slices = lookup_join(
        sets, snapshot_to_parquet(large_families), ["family"], "left"
    ).fillna({"slices": 1})
    return sets_with_slices.withColumn("set", F.monotonically_increasing_id())


def _find_links(
    sets: DataFrame,
    texts: DataFrame,
    paths: ChosenPaths,
    words: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return rows of ``set``, a partial count of its ``links`` to other sets' documents, and a connected ``root``."""
    buckets = paths.buckets(sets, scratch)
    members = sets.select(
        "set", "size", "family", "slices", "sketch", F.col("set").alias("group")
    )
    dense_links = []
    if not buckets.filter("dense").isEmpty():
        groups = scratch.keep(_group_overlapping_buckets(buckets.filter("dense")))
        dense_links.append(
            find_links_within_groups(
                _with_texts(groups, sets, texts, scratch),
                paths.threshold,
                words,
                scratch,
            )
        )
        members = (
            members.drop("group")
            .join(groups, "set", "left")
            .withColumn("group", F.coalesce("group", "set"))
        )

    small_buckets = (
        buckets.filter("NOT dense")
        .join(members, "set")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    generate_candidates = partial(
        _generate_candidate_pairs,
        threshold=paths.threshold,
        min_agreement=paths.min_agreement,
    )
    candidates = scratch.keep(
        map_batches(
            small_buckets,
            generate_candidates,
            "tile long, sets array<long>, pairs binary",
        )
    )

    tile_sets = candidates.groupBy("tile").agg(
        F.explode(F.array_distinct(F.flatten(F.collect_set("sets")))).alias("set")
    )
    tiles = _with_texts(tile_sets, sets, texts, scratch).unionByName(
        candidates, allowMissingColumns=True
    )
    verified_links = map_batches(
        tiles.repartition("tile").sortWithinPartitions("tile"),
        partial(_verify_candidate_pairs, threshold=paths.threshold, words=words),
        "set long, links long, root long",
    )
    return scratch.keep(reduce(DataFrame.union, dense_links, verified_links))


def _group_overlapping_buckets(dense_buckets: DataFrame) -> DataFrame:
    """Merge overlapping dense buckets and return the ``group`` of each ``set``.

    All runs find largely the same dense buckets, so merging avoids linking them more than once.
    """
    buckets_by_set = dense_buckets.groupBy("set").agg(
        F.min("bucket").alias("node"), F.collect_list("bucket").alias("buckets")
    )
    overlaps = buckets_by_set.selectExpr("node AS source", "explode(buckets) AS target")
    return connected_components(buckets_by_set, overlaps).selectExpr(
        "set", "component AS group"
    )


def _with_texts(
    rows: DataFrame, sets: DataFrame, texts: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Add the document count (``copies``) and a representative ``text`` for each row's ``set``."""
    keyed_rows = scratch.keep(
        rows.join(sets.select("set", "copies", "document.*"), "set")
    )
    texts = prefilter_by_keys(
        texts.drop("doc_id"), keyed_rows, DOCUMENT_KEY_COLUMNS, keyed_rows.count()
    )
    return keyed_rows.join(
        texts.dropDuplicates(DOCUMENT_KEY_COLUMNS), DOCUMENT_KEY_COLUMNS
    ).drop(*DOCUMENT_KEY_COLUMNS)


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[Columns]:
    """Compute each document's 128-bit set digest, set size, MinHash tokens and *sketch* (one byte per token)."""
    for chunk in iter_text_chunks(batches, 1 << 19):
        sets = shingle_sets(decode_strings(chunk["text"]), words)
        minhashes = minhash_signatures(sets)
        sketches = scramble(minhashes.astype(np.uint64)).astype(np.uint8)
        yield (
            *chunk.drop_columns("text").columns,
            [xxh3_128_digest(shingles) for shingles in sets],
            [len(shingles) for shingles in sets],
            [row.tobytes() for row in minhashes],
            [row.tobytes() for row in sketches],
        )


def _generate_candidate_pairs(
    batches: Iterator[pa.RecordBatch], threshold: float, min_agreement: int
) -> Iterator[Columns]:
    for members in rebatch_by_group(batches, "bucket"):
        bucket_starts = run_starts(members["bucket"].to_numpy())
        pair_counts = np.diff(bucket_starts, append=len(members)) ** 2 // 2
        batch_starts = bucket_starts[
            run_starts(np.cumsum(pair_counts) // _PAIRS_PER_BATCH)
        ].tolist()
        for start, end in pairwise([*batch_starts, len(members)]):
            left, right = _compare_bucket_pairs(
                members[start:end], threshold, min_agreement
            )
            if len(left):
                yield _pack_pairs_by_tile(members[start:end], left, right)


def _compare_bucket_pairs(
    members: pa.RecordBatch, threshold: float, min_agreement: int
) -> np.ndarray:
    """Return the row indices of same-bucket pairs that pass the size and sketch filters.

    The comparison is vectorized across buckets: each row is compared with the row at offset 1, then 2, and so on.
    """
    buckets, groups, sizes = (
        members[name].to_numpy() for name in ("bucket", "group", "size")
    )
    sketches = get_bytes_and_offsets(members["sketch"])[0].reshape(-1, NUM_MINHASHES)
    starts = run_starts(buckets)
    ends = np.repeat(
        np.append(starts[1:], len(buckets)), np.diff(starts, append=len(buckets))
    )
    candidates = [np.zeros((2, 0), np.int32)]
    rows = np.arange(len(buckets), dtype=np.int32)
    offset = 1
    while len(rows := rows[rows + offset < ends[rows]]):
        left, right = rows, rows + offset
        passes_size_filter = (
            np.minimum(sizes[left], sizes[right])
            / np.maximum(sizes[left], sizes[right])
            >= threshold
        )
        left = left[passes_size_filter & (groups[left] != groups[right])]
        sketch_matches = sketches.take(left, axis=0) == sketches.take(
            left + offset, axis=0
        )
        left = left[
            sketch_matches.view(np.uint8).sum(axis=1, dtype=np.uint8) >= min_agreement
        ]
        candidates.append(np.stack([left, left + offset]))
        offset += 1
    return np.concatenate(candidates, axis=1)


def _pack_pairs_by_tile(
    members: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> Columns:
    """Group pairs by verification tile and pack them as delta-encoded indices into a list of ``sets``.

    A pair's tile depends only on its two sets, so a pair generated by several runs is still counted
    once. The tile is determined by the larger family and the two slices the sets hash to within it.
    """
    set_ids, families, num_slices = (
        members[name].to_numpy() for name in ("set", "family", "slices")
    )
    rank = np.argsort(np.lexsort((set_ids, families, num_slices)))
    build_idx, probe_idx = np.where(
        rank[left] > rank[right], [left, right], [right, left]
    )
    hashes = (scramble(set_ids.view(np.uint64)) >> np.uint64(1)).view(np.int64)
    low_slice, high_slice = np.sort(
        [
            hashes[build_idx] % num_slices[build_idx],
            hashes[probe_idx] % num_slices[build_idx],
        ],
        axis=0,
    )
    tiles = families[build_idx] + low_slice * num_slices[build_idx] + high_slice

    order = np.argsort(tiles)
    starts = run_starts(tiles[order])
    tile_sets, packed_pairs = [], []
    for pair_idx in np.split(order, starts[1:]):
        unique_ids, indices = np.unique(
            [set_ids[build_idx[pair_idx]], set_ids[probe_idx[pair_idx]]],
            return_inverse=True,
        )
        tile_sets.append(unique_ids)
        packed_pairs.append(
            np.diff(
                distinct(indices[0] * len(unique_ids) + indices[1]), prepend=0
            ).tobytes()
        )
    return tiles[order[starts]], tile_sets, packed_pairs


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], threshold: float, words: int
) -> Iterator[Columns]:
    for rows in rebatch_by_group(batches, "tile"):
        yield list(
            np.hstack(
                [
                    _verify_tile(tile, threshold, words)
                    for tile in iter_groups([rows], "tile")
                ]
            )
        )


def _verify_tile(rows: pa.RecordBatch, threshold: float, words: int) -> np.ndarray:
    members = (
        rows.select(["set", "copies", "text"])
        .filter(rows["set"].is_valid())
        .sort_by("set")
    )
    set_ids = members["set"].to_numpy()
    copies = members["copies"].to_numpy()
    pairs = []
    for candidate_ids, packed_pairs in zip(
        rows["sets"].drop_null(), rows["pairs"].drop_null()
    ):
        indices = np.searchsorted(set_ids, candidate_ids.values.to_numpy())
        build_idx, probe_idx = np.divmod(
            np.cumsum(np.frombuffer(packed_pairs.as_py(), np.int64)), len(indices)
        )
        pairs.append(indices[build_idx] * len(set_ids) + indices[probe_idx])
    build_idx, probe_idx = np.divmod(distinct(np.concatenate(pairs)), len(set_ids))

    sets = [
        shingles
        for chunk in iter_text_chunks([members])
        for shingles in shingle_sets(decode_strings(chunk["text"]), words)
    ]
    is_link = _jaccard_similarities(sets, build_idx, probe_idx) >= threshold
    build_idx = build_idx[is_link]
    probe_idx = probe_idx[is_link]
    link_counts = np.zeros(len(set_ids), np.int64)
    np.add.at(link_counts, build_idx, copies[probe_idx])
    np.add.at(link_counts, probe_idx, copies[build_idx])
    return np.stack(
        [
            set_ids,
            link_counts,
            set_ids[connected_component_roots(len(set_ids), build_idx, probe_idx)],
        ]
    )[:, link_counts > 0]


def _jaccard_similarities(
    sets: list[np.ndarray], build_idx: np.ndarray, probe_idx: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each pair. Pairs are expected to be sorted by ``build_idx``."""
    sizes = np.array([len(shingles) for shingles in sets])
    offsets = lengths_to_offsets(sizes)
    shingles = pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
    in_build_set = np.zeros(len(shingles), bool)
    intersection_sizes = np.zeros(len(build_idx), np.int64)
    for start, end in pairwise([*run_starts(build_idx).tolist(), len(build_idx)]):
        build_shingles = shingles[
            offsets[build_idx[start]] : offsets[build_idx[start] + 1]
        ]
        probes = probe_idx[start:end]
        in_build_set[build_shingles] = True
        hits = in_build_set.take(
            shingles.take(concat_ranges(offsets[probes], sizes[probes]))
        )
        intersection_sizes[start:end] = np.add.reduceat(
            hits, lengths_to_offsets(sizes[probes])[:-1], dtype=np.int32
        )
        in_build_set[build_shingles] = False
    return intersection_sizes / (
        sizes[build_idx] + sizes[probe_idx] - intersection_sizes
    )
