"""Distributed listing, reading and writing of large numbers of small files.

Spark's readers keep every file status on the driver, and its writers commit directories sequentially on
the driver. This module avoids both bottlenecks by processing paths as DataFrame rows. The task functions
are self-contained, so executors do not need to import this package.
"""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runwatch.storage.files import resolve
from runwatch.storage.scratch import snapshot_with_metrics

FILES_PER_TASK = 50_000

_BATCH_ROWS = 10_000
_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class SmallFileStore:
    """Provides access to the files under a root directory. A file's ``name`` is its relative path."""

    spark: SparkSession
    path: str
    address: str

    @classmethod
    def at(cls, spark: SparkSession, directory: str) -> SmallFileStore | None:
        """Open a store, or return ``None`` if the directory is missing or accessible to Hadoop but not Arrow."""
        hadoop_fs, path = resolve(spark, directory)
        qualified_path = hadoop_fs.makeQualified(path)
        uri = qualified_path.toUri().toASCIIString()
        try:
            fs, root = FileSystem.from_uri(uri)
            is_dir = fs.get_file_info(root).type == FileType.Directory
        except (OSError, pa.ArrowException):
            return None
        return cls(spark, qualified_path.toString(), uri) if is_dir else None

    def location(self) -> Column:
        """Return the fully qualified path for the ``name`` column, as reported by Spark's readers."""
        return F.concat(F.lit(f"{self.path}/"), "name")

    def names(
        self, within: Sequence[str] = ("",), without: Sequence[str] = ()
    ) -> tuple[DataFrame, int]:
        """List files recursively and return a snapshot of their names along with the file count.

        The directories at each depth are listed in parallel. Paths that Spark treats as hidden are skipped.
        """
        uri, excluded_dirs = self.address, set(without)

        def list_children(fs: FileSystem, directory: str) -> Iterator[tuple[str, bool]]:
            if isinstance(fs, LocalFileSystem):
                # os.scandir yields entries lazily, whereas Arrow loads the whole listing at once.
                with os.scandir(directory) as entries:
                    yield from (
                        (entry.name, entry.is_dir())
                        for entry in entries
                        if entry.is_file() or entry.is_dir()
                    )
            else:
                yield from (
                    (entry.base_name, not entry.is_file)
                    for entry in fs.get_file_info(FileSelector(directory))
                )

        def is_hidden(name: str) -> bool:
            return (
                name.startswith(".")
                or (name.startswith("_") and "=" not in name)
                or name.endswith("._COPYING_")
            )

        def list_directories(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            entries = (
                {
                    "name": f"{directory}/{child}" if directory else child,
                    "is_folder": is_dir,
                }
                for batch in batches
                for directory in batch["name"].to_pylist()
                if directory not in excluded_dirs
                for child, is_dir in list_children(fs, f"{root}/{directory}")
                if not is_hidden(child)
            )
            while chunk := list(islice(entries, _BATCH_ROWS)):
                yield pa.RecordBatch.from_pylist(chunk)

        dirs = self.spark.createDataFrame(
            pa.table({"name": pa.array(within, pa.string())})
        )
        files_by_level = [dirs.limit(0)]
        dir_count = len(within)
        file_count = 0
        while dir_count:
            listing = self._spread(dirs, dir_count).mapInArrow(
                list_directories, "name string, is_folder boolean"
            )
            level_df, metrics = snapshot_with_metrics(
                listing, entries=F.count("*"), folders=F.count_if("is_folder")
            )
            files_by_level.append(level_df.filter("NOT is_folder").select("name"))
            file_count += metrics.entries - metrics.folders
            dirs = level_df.filter("is_folder").select("name")
            dir_count = metrics.folders
        return reduce(DataFrame.union, files_by_level), file_count

    def read(
        self, names: DataFrame, file_count: int, uncompress: bool = False
    ) -> DataFrame:
        """Return the ``name``, ``written_time`` and ``content`` of each non-empty file.

        ``file_count`` only determines the number of partitions, so an estimate is enough.
        """
        uri = self.address
        compression = "detect" if uncompress else None
        arrow_schema = pa.schema(
            {"name": pa.string(), "millis": pa.int64(), "content": pa.binary()}
        )

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            for batch in batches:
                records, buffered_bytes, file_names = [], 0, batch["name"].to_pylist()
                for name, status in zip(
                    file_names,
                    fs.get_file_info([f"{root}/{name}" for name in file_names]),
                ):
                    with fs.open_input_stream(status.path, compression) as file:
                        records.append(
                            {
                                "name": name,
                                "millis": status.mtime_ns // 10**6,
                                "content": file.read(),
                            }
                        )
                    buffered_bytes += len(records[-1]["content"])
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, arrow_schema)
                        records, buffered_bytes = [], 0
                if records:
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)

        return (
            self._spread(names.select("name"), file_count)
            .mapInArrow(read_files, "name string, millis long, content binary")
            .filter(F.length("content") > 0)
            .select(
                "name", F.timestamp_millis("millis").alias("written_time"), "content"
            )
        )

    def write_lines(self, lines: DataFrame) -> None:
        """Write each ``line`` to the file given by ``name``, inferring compression from the extension.

        Files are written to a temporary path and renamed when complete, so concurrent attempts of a task
        cannot corrupt each other's output.
        """
        uri = self.address

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            attempt_id = uuid.uuid4().hex
            for name, rows in groupby(
                (row for batch in batches for row in batch.to_pylist()),
                itemgetter("name"),
            ):
                directory, _, file_name = f"{root}/{name}".rpartition("/")
                fs.create_dir(directory)
                with fs.open_output_stream(
                    temp_path := f"{directory}/.{attempt_id}.{file_name}"
                ) as stream:
                    for row in rows:
                        stream.write(row["line"] + b"\n")
                fs.move(temp_path, f"{directory}/{file_name}")
            yield from ()

        sorted_df = lines.repartition(
            self.spark.sparkContext.defaultParallelism, "name"
        ).sortWithinPartitions("name")
        write_df = sorted_df.select("name", F.col("line").cast("binary")).mapInArrow(
            write_files, "name string"
        )
        write_df.write.format("noop").mode("append").save()

    def _spread(self, names: DataFrame, path_count: int) -> DataFrame:
        """Repartition by name. The rows are small, so Spark would otherwise run the file I/O in very few tasks."""
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(path_count / FILES_PER_TASK),
        )
        return names.repartition(max(1, min(num_partitions, path_count)), "name")
