"""Running NumPy code on the rows of a Spark task, a bounded chunk at a time."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runwatch.functions import ColumnOrName
from runwatch.llm.arrays import run_starts

# The arrays made from so much text stay in the processor's cache.
CHUNK_BYTES = 1 << 18

# For steps that end in a table. Their shuffle files are of no use afterwards, and as tasks work in
# chunks, larger Arrow batches would only take memory.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# The columns of a result in the order of its schema, each a list or a NumPy or Arrow array.
Columns = Sequence[Sequence]


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Cut a column of texts into chunks of about ``chunk_bytes``, never within a text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 64
    starts = run_starts((np.cumsum(sizes) - sizes) // chunk_bytes).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows of a task in chunks with about ``chunk_bytes`` in their column ``text``."""
    for batch in batches:
        for rows in iter_chunk_slices(batch["text"], chunk_bytes):
            yield batch[rows]


def decode_strings(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Null becomes empty. Spark lets bytes that are not UTF-8 into a string, and they become U+FFFD."""
    return [
        (content or b"").decode(errors="replace")
        for content in texts.cast(pa.large_binary()).to_pylist()
    ]


def get_bytes_and_offsets(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, without a copy, and where each value starts and the last ends."""
    _, bounds, data = values.buffers()
    kind = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    bounds = np.frombuffer(
        bounds, kind, len(values) + 1, values.offset * kind().itemsize
    ).astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut rows that are sorted by ``key``, so that no group lies in two batches."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        last_group = run_starts(rows[key].to_numpy())[-1]
        if last_group:
            yield rows[:last_group]
        pending = rows[last_group:]
    if pending is not None:
        yield pending


def iter_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """The groups of rows that are sorted by ``key``, one at a time."""
    for rows in rebatch_by_group(batches, key):
        for start, end in pairwise(
            [*run_starts(rows[key].to_numpy()).tolist(), len(rows)]
        ):
            yield rows[start:end]


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` for a function that yields plain columns."""
    distribute_package(rows.sparkSession)
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, fields) for columns in function(batches))

    run.__name__ = getattr(function, "func", function).__name__
    return rows.mapInArrow(run, schema)


def apply_text_udf(
    text: ColumnOrName,
    function: Callable[[list[str]], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """A struct column with a value for each text, from a function of a chunk of texts."""
    distribute_package(SparkSession.active())
    struct = StructType.fromDDL(schema)
    fields = to_arrow_schema(struct)

    def run(texts: pa.Array) -> pa.Array:
        results = (
            function(decode_strings(texts[rows]))
            for rows in iter_chunk_slices(texts, chunk_bytes)
        )
        return pa.concat_arrays(
            [_to_record_batch(columns, fields).to_struct_array() for columns in results]
        )

    run.__name__ = getattr(function, "func", function).__name__
    return F.arrow_udf(run, struct)(text)


def distribute_package(spark: SparkSession) -> None:
    """Let Python workers import this package from a checkout. A cluster gets it by ``--py-files``."""
    root = str(Path(__file__).resolve().parents[2])
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def _to_record_batch(columns: Columns, fields: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, fields, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=fields)
