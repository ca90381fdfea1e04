"""Storage for suffix index levels: bucketed, sorted Parquet tables that each cover a range of batches."""

from __future__ import annotations

import re
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from runwatch.storage.files import find_paths
from runwatch.storage.scratch import ScratchDir

SUFFIX_SCHEMA = "id long, variant int, start int, before binary, head binary, after binary, crowded boolean"

_SORT_COLUMNS = ["route", "head", "after"]
_SUCCESS_MARKER_PATTERN = re.compile(
    r"(.*/batches=(\d+)-(\d+)\.width=(\d+)\.buckets=(\d+)\.\w+)/_SUCCESS"
)
# Each sorted suffix shares a prefix with the previous one, and front coding stores only the remainder.
_FRONT_CODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
}


class Level(NamedTuple):
    batches: range
    table: str
    temporary_files: ScratchDir | None


class LevelStore:
    """Stores levels in ``folder``, or in scratch space if it is unset. ``current`` lists the active ones, oldest first.

    Files in ``folder`` are never deleted. Levels that were merged into a larger one or only partially
    written are ignored.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None, width: int, buckets: int | None
    ):
        self._spark = spark
        self._folder = folder
        self._width = width
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.current: list[Level] = []

        success_markers = (
            find_paths(spark, f"{folder}/batches=*/_SUCCESS") if folder else []
        )
        stored_levels = [
            (*map(int, match.groups()[1:]), match[1])
            for match in map(_SUCCESS_MARKER_PATTERN.fullmatch, success_markers)
        ]
        for start, stop, stored_width, stored_buckets, path in sorted(
            stored_levels, key=lambda level: (level[0], -level[1])
        ):
            if (stored_width, stored_buckets) != (width, buckets or stored_buckets):
                raise ValueError(
                    f"{folder} has windows of {stored_width} bytes in {stored_buckets} buckets"
                )
            if start == self.batch_count:
                self.buckets = stored_buckets
                self.current.append(self._open(path, range(start, stop)))

    @property
    def batch_count(self) -> int:
        return self.current[-1].batches.stop if self.current else 0

    def tables(self) -> list[DataFrame]:
        return [self._spark.table(level.table) for level in self.current]

    def append(self, suffixes_df: DataFrame) -> None:
        self.current.append(
            self._write(suffixes_df, range(self.batch_count, self.batch_count + 1))
        )

    def last_two_are_equal(self) -> bool:
        return len(self.current) > 1 and len(self.current[-1].batches) == len(
            self.current[-2].batches
        )

    def replace_last_two(self, merged_df: DataFrame) -> None:
        older, newer = self.current[-2:]
        self.current[-2:] = [
            self._write(merged_df, range(older.batches.start, newer.batches.stop))
        ]
        self._drop(older)
        self._drop(newer)

    def close(self) -> None:
        while self.current:
            self._drop(self.current.pop())

    def _write(self, suffixes_df: DataFrame, batch_range: range) -> Level:
        level = Level(
            batch_range,
            _new_table_name(),
            None if self._folder else ScratchDir(self._spark),
        )
        dir_name = f"batches={batch_range.start}-{batch_range.stop}.width={self._width}.buckets={self.buckets}.{level.table}"
        writer = (
            suffixes_df.write.bucketBy(self.buckets, "route")
            .sortBy(*_SORT_COLUMNS)
            .options(**_FRONT_CODING_OPTIONS)
        )
        writer.saveAsTable(
            level.table,
            "parquet",
            path=f"{self._folder or level.temporary_files.new_path()}/{dir_name}",
        )
        return level

    def _open(self, path: str, batch_range: range) -> Level:
        level = Level(batch_range, _new_table_name(), None)
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"""CREATE TABLE {level.table} ({SUFFIX_SCHEMA}, route int) USING parquet
            CLUSTERED BY (route) SORTED BY ({", ".join(_SORT_COLUMNS)}) INTO {self.buckets} BUCKETS LOCATION '{location}'"""
        )
        return level

    def _drop(self, level: Level) -> None:
        # The tables are external, so DROP TABLE does not delete their files.
        self._spark.sql(f"DROP TABLE {level.table}")
        if level.temporary_files:
            level.temporary_files.close()


def _new_table_name() -> str:
    return f"suffixes_{uuid.uuid4().hex}"
