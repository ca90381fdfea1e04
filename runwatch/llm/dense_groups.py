"""Exact Jaccard links within large near-duplicate groups, where almost every pair is a candidate.

A shingle that occurs in only one set of a group never contributes to an intersection, only to that
set's size. Sets with the same size and shared shingles are therefore equivalent, and are collapsed into
one representative, called a *form*. Many pages that differ only in a date or a few random words reduce
to a few forms. Forms are compared by matrix multiplication in bounded-size tiles, so candidate pairs
are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.llm.arrays import connected_component_roots
from runwatch.llm.shingles import shingle_sets
from runwatch.llm.tasks import (
    Columns,
    iter_groups,
    map_batches,
    decode_strings,
    iter_text_chunks,
)
from runwatch.operators.joins import lookup_join
from runwatch.storage.scratch import ScratchDir

# Approximate maximum number of forms and shingles per slice (one side of a tile).
_SLICE_FORMS = 500
_SLICE_SHINGLES = 1_000_000
_SHINGLES_PER_BATCH = 4096


def find_links_within_groups(
    members: DataFrame, threshold: float, words: int, scratch: ScratchDir
) -> DataFrame:
    """Link the sets within each group whose Jaccard similarity is at least ``threshold``.

    ``members`` has columns ``group``, ``set``, ``copies`` and ``text``. The result has ``set``, ``links``
    and ``root``, possibly with several rows per set. A set's ``links`` sum to the total ``copies`` of the
    other matching sets in its group, and each ``root`` is a set in the same connected component.
    """
    schema = "group long, set long, copies long, shingles array<long>"
    sets = scratch.keep(
        map_batches(members, partial(_compute_shingles, words=words), schema)
    )
    pruned_sets = scratch.keep(_drop_unshared_shingles(sets))
    forms = scratch.keep(
        pruned_sets.groupBy("group", "digest", "size").agg(
            F.min("set").alias("form"),
            F.sum("copies").alias("weight"),
            F.any_value("shared").alias("shared"),
        )
    )
    compare = partial(_compare_tiles, threshold=threshold)
    form_links = scratch.keep(
        map_batches(
            _replicate_to_tiles(forms), compare, "form long, links long, root long"
        )
    )

    matches_within_form = (
        F.size("shared") / (2 * F.col("size") - F.size("shared")) >= threshold
    )
    form_totals = forms.join(
        form_links.groupBy("form").agg(F.sum("links").alias("links")), "form", "left"
    ).select(
        "group",
        "digest",
        "size",
        "form",
        "links",
        F.when(matches_within_form, F.col("weight")).alias("twins"),
    )
    link_count = F.zeroifnull("links") + F.zeroifnull(F.col("twins") - F.col("copies"))
    set_links = lookup_join(
        pruned_sets, form_totals, ["group", "digest", "size"]
    ).select("set", link_count.alias("links"), "form")
    return (
        set_links.filter("links > 0")
        .union(form_links.withColumn("links", F.lit(0)))
        .toDF("set", "links", "root")
    )


def _drop_unshared_shingles(sets: DataFrame) -> DataFrame:
    unshared = (
        sets.select("group", "set", F.explode("shingles").alias("shingle"))
        .groupBy("group", "shingle")
        .agg(F.min("set").alias("set"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("set")
        .agg(F.collect_list("shingle").alias("private"))
    )
    shared = F.coalesce(F.array_except("shingles", "private"), "shingles")
    return (
        sets.join(unshared, "set", "left")
        .select(
            "group",
            "set",
            "copies",
            F.size("shingles").alias("size"),
            shared.alias("shared"),
        )
        .withColumn(
            "digest", F.struct(F.xxhash64("shared"), F.xxhash64("size", "shared"))
        )
    )


def _replicate_to_tiles(forms: DataFrame) -> DataFrame:
    """Replicate each form to every tile that pairs its own slice with a slice of the same group."""
    num_slices = F.ceil(
        F.greatest(F.count("*") / _SLICE_FORMS, F.sum("size") / _SLICE_SHINGLES)
    )
    own_slice = F.pmod(F.xxhash64("form"), F.col("slices"))
    other_slice = F.col("other")
    tile_id = F.xxhash64(
        "group", F.least(own_slice, other_slice), F.greatest(own_slice, other_slice)
    )
    return (
        lookup_join(
            forms, forms.groupBy("group").agg(num_slices.alias("slices")), ["group"]
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .select(
            tile_id.alias("tile"),
            (own_slice - other_slice).alias("side"),
            "form",
            "weight",
            "size",
            "shared",
        )
        .repartition("tile")
        .sortWithinPartitions("tile")
    )


def _compute_shingles(
    batches: Iterator[pa.RecordBatch], words: int
) -> Iterator[Columns]:
    for chunk in iter_text_chunks(batches):
        shingles = [
            hashes.view(np.int64)
            for hashes in shingle_sets(decode_strings(chunk["text"]), words)
        ]
        yield chunk["group"], chunk["set"], chunk["copies"], shingles


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[Columns]:
    for tile in iter_groups(batches, "tile"):
        forms, weights, sizes, sides = (
            tile[name].to_numpy() for name in ("form", "weight", "size", "side")
        )
        left = np.flatnonzero(sides <= 0)
        right = np.flatnonzero(sides >= 0)
        intersections = _intersection_sizes(tile["shared"], left, right)
        is_link = (
            intersections / (sizes[left, None] + sizes[right] - intersections)
            >= threshold
        )
        # Diagonal tiles compare a slice with itself, so keep the upper triangle to count each pair once.
        is_link &= (sides[left, None] != 0) | (left[:, None] < right)

        link_counts = np.zeros(len(forms), np.int64)
        link_counts[left] += is_link @ weights[right]
        link_counts[right] += weights[left] @ is_link
        rows, columns = np.nonzero(is_link)
        roots = forms[connected_component_roots(len(forms), left[rows], right[columns])]
        yield forms[link_counts > 0], link_counts[link_counts > 0], roots[
            link_counts > 0
        ]


def _intersection_sizes(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the matrix of intersection sizes between the sets indexed by ``left`` and ``right``."""
    set_indices = sets.value_parent_indices().to_numpy()
    encoded = sets.flatten().dictionary_encode()
    batch_ids, columns = np.divmod(encoded.indices.to_numpy(), _SHINGLES_PER_BATCH)
    counts = np.zeros((len(left), len(right)))
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        membership = np.zeros(
            (len(sets), min(len(encoded.dictionary), _SHINGLES_PER_BATCH)), np.float32
        )
        membership[
            set_indices[batch_ids == batch_id], columns[batch_ids == batch_id]
        ] = 1
        counts += membership[left] @ membership[right].T
    return counts
