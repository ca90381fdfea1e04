"""Atomic, idempotent writes to a folder on any Hadoop file system.

Each write goes to a subfolder ``commit=<number>.<mode>.<label>`` and is committed once Spark creates its
``_SUCCESS`` marker. Partial writes are therefore never read, and a write whose label is already
committed is skipped, which makes it safe to rerun a job or replay a micro-batch. Concurrent writers
to the same folder are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from runwatch.schemas import STRING, build_schema
from runwatch.storage.files import exists, find_paths

APPEND = "append"
REPLACE = "replace"

_LABEL = re.compile(r"[\w.-]+", re.ASCII)
_COMMIT_PATH = re.compile(rf".*/commit=(\d+)\.({APPEND}|{REPLACE})\.({_LABEL.pattern})")


class Commit(NamedTuple):
    number: int
    mode: str
    label: str
    path: str

    @classmethod
    def at(cls, path: str) -> Commit:
        number, mode, label = _COMMIT_PATH.fullmatch(path).groups()
        return cls(int(number), mode, label, path)


class CommitFolder:
    """Manages the commits under a base path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._listing: list[Commit] | None = None
        self._finished: set[Commit] = set()

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        return list(filter(self._is_finished, self._attempts()))

    def newest_first(self) -> Iterator[Commit]:
        """Iterate over the completed commits, newest first. ``_SUCCESS`` markers are checked lazily."""
        return filter(self._is_finished, reversed(self._attempts()))

    def unfinished(self) -> list[Commit]:
        """Return the writes that are in progress or were interrupted."""
        return [
            attempt for attempt in self._attempts() if not self._is_finished(attempt)
        ]

    def has(self, label: str) -> bool:
        return any(
            attempt.label == label and self._is_finished(attempt)
            for attempt in self._attempts()
        )

    @contextmanager
    def listed_once(self) -> Iterator[None]:
        """Cache the listing for all reads and writes in a ``with`` block. Intended for the folder's writer."""
        is_outermost, self._listing = self._listing is None, self._attempts()
        try:
            yield
        finally:
            if is_outermost:
                self._listing = None

    def _attempts(self) -> list[Commit]:
        if self._listing is not None:
            return self._listing
        return sorted(map(Commit.at, find_paths(self.spark, f"{self.path}/commit=*")))

    def _is_finished(self, attempt: Commit) -> bool:
        if attempt not in self._finished and exists(
            self.spark, f"{attempt.path}/_SUCCESS"
        ):
            self._finished.add(attempt)
        return attempt in self._finished

    def _load(
        self, paths: list[str], file_format: str, schema: StructType, **options: str
    ) -> DataFrame:
        """Read ``paths``, including the ``commit`` partition column, which sorts in commit order."""
        reader = self.spark.read.schema(build_schema(schema, commit=STRING))
        return (
            reader.load(paths, file_format, basePath=self.path, **options)
            if paths
            else reader.parquet()
        )

    def _commit(self, writer: DataFrameWriter, mode: str, label: str) -> None:
        writer_with_marker = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        self._commit_by(
            lambda path: writer_with_marker.save(path, mode="errorifexists"),
            mode,
            label,
        )

    def _commit_by(
        self, write_fn: Callable[[str], None], mode: str, label: str
    ) -> None:
        """Write the next commit with ``write_fn``, which must create the folder and write ``_SUCCESS`` last."""
        if not _LABEL.fullmatch(label):
            raise ValueError(
                f"a label holds only letters, digits, '_', '.' and '-': {label!r}"
            )
        with self.listed_once():
            if self.has(label):
                return
            next_number = (
                max((attempt.number for attempt in self._listing), default=0) + 1
            )
            self._listing.append(
                Commit.at(f"{self.path}/commit={next_number:09d}.{mode}.{label}")
            )
            write_fn(self._listing[-1].path)
