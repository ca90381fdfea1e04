"""Parquet tables with atomic, idempotent writes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runwatch.storage.commits import APPEND, REPLACE, Commit, CommitFolder
from runwatch.storage.files import find_paths


class StoredTable(CommitFolder):
    """A table with a declared schema. Reads return an empty DataFrame until the first write."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path)
        self.schema = schema

    def append(self, df: DataFrame, label: str) -> None:
        """Append ``df``, unless a write with this label has already been committed."""
        self._commit(self._writer(df), APPEND, label)

    def replace(self, df: DataFrame, label: str) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._commit(self._writer(df), REPLACE, label)

    def read(
        self, label_filter: Callable[[str], bool] = lambda label: True
    ) -> DataFrame:
        """Return the rows as of this call, optionally filtered by commit label."""
        return self._scan(label_filter).to(self.schema)

    def live_writes(self) -> int:
        """Return the number of directories a read scans. A ``replace`` resets it to one."""
        return len(self._live())

    def superseded(self) -> list[str]:
        """Return the directories whose data files are no longer read and may be expired by a retention policy."""
        return sorted(
            {commit.path for commit in self._parts()}
            - {commit.path for commit in self._live()}
        )

    def _parts(self) -> list[Commit]:
        """Return the committed data directories, oldest first."""
        return self.commits()

    def _live(self) -> list[Commit]:
        return _commits_since_last_replace(self.newest_first())

    def _scan(self, label_filter: Callable[[str], bool]) -> DataFrame:
        paths = [commit.path for commit in self._live() if label_filter(commit.label)]
        return self._load(paths, "parquet", self.schema)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.select(*self.schema.names).to(self.schema).write.format("parquet")


class PartitionedTable(StoredTable):
    """A table partitioned by a date column to enable partition pruning.

    ``replace`` overwrites only the partitions present in its input.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_by: str
    ):
        super().__init__(spark, path, schema)
        self.partition_by = partition_by

    def read_partitions(self, dates: Iterable[date]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        pattern = ",".join(map(str, dates))
        commits = self._live(f"{{{pattern}}}") if pattern else []
        return self._load(
            [commit.path for commit in commits], "parquet", self.schema
        ).to(self.schema)

    def _parts(self, partition_glob: str = "*") -> list[Commit]:
        paths = find_paths(
            self.spark, f"{self.path}/commit=*/{self.partition_by}={partition_glob}"
        )
        commits = (Commit.at(path.rpartition("/")[0]) for path in paths)
        return sorted(
            commit._replace(path=path)
            for commit, path in zip(commits, paths)
            if self._is_finished(commit)
        )

    def _live(self, partition_glob: str = "*") -> list[Commit]:
        partitions: dict[str, list[Commit]] = {}
        for commit in self._parts(partition_glob):
            partitions.setdefault(commit.path.rpartition("/")[2], []).append(commit)
        return [
            commit
            for commits in partitions.values()
            for commit in _commits_since_last_replace(reversed(commits))
        ]

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Rebalance so that small partitions produce one file and large ones are split across tasks.
        rebalanced_df = df.hint("rebalance", self.partition_by)
        return super()._writer(rebalanced_df).partitionBy(self.partition_by)


class KeyedTable(StoredTable):
    """A merge-on-read table with one current row per key, for streams that update their results.

    An upsert writes only the changed rows, and a read returns the latest version of each key. Once there
    are more than ``fold_after`` commits, they are compacted into one to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        fold_after: int = 30,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.fold_after = fold_after

    def upsert(self, df: DataFrame, label: str) -> None:
        """Insert or update the rows of ``df``, which must contain at most one row per key."""
        with self.listed_once():
            self.append(df, label)
            if self.live_writes() > self.fold_after:
                self.replace(self.read(), f"{label}.folded")

    def read(
        self, label_filter: Callable[[str], bool] = lambda label: True
    ) -> DataFrame:
        return self._newest(self._scan(label_filter))

    def read_keys(self, key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return the latest row for each key selected by ``key_filter``. Other keys are not shuffled."""
        return self._newest(key_filter(self._scan(lambda label: True)))

    def _newest(self, versions: DataFrame) -> DataFrame:
        values = F.struct(*[name for name in self.schema.names if name not in self.key])
        return (
            versions.groupBy(*self.key)
            .agg(F.max_by(values, "commit").alias("newest"))
            .select(*self.key, "newest.*")
            .to(self.schema)
        )


def _commits_since_last_replace(commits_newest_first: Iterable[Commit]) -> list[Commit]:
    active_commits = []
    for commit in commits_newest_first:
        active_commits.append(commit)
        if commit.mode == REPLACE:
            break
    return active_commits[::-1]
