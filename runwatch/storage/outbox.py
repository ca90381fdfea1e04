"""Outbox folders of JSON messages consumed by a mail relay."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from runwatch import schemas
from runwatch.storage.commits import APPEND, CommitFolder
from runwatch.storage.files import make_empty_file, make_folder, move
from runwatch.storage.scratch import ScratchDir
from runwatch.storage.small_files import SmallFileStore

_FILE_EXTENSIONS = {"none": ".json", "gzip": ".json.gz"}
_JSON_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC"}

# The partition value Spark uses for nulls and empty strings.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Outbox(CommitFolder):
    """Stores messages of one kind as JSON Lines, with keys in schema order.

    With ``file_per_message``, each message is written to its own file, for relays triggered by new files.
    ``partition_schema`` columns are excluded from the payload and encoded in the path for traceability.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        compression: str = "none",
        file_per_message: bool = False,
        partition_schema: StructType = StructType(),
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.compression = compression
        self.file_per_message = file_per_message
        self.filed_by = partition_schema
        self._filed_texts = [
            field.name for field in partition_schema if field.dataType == schemas.STRING
        ]

    def send(self, messages: DataFrame, label: str) -> None:
        """Export ``messages`` atomically, raising on failure. A label that is already committed is skipped."""
        partition_columns = self.filed_by.names
        options = {"compression": self.compression}
        messages = messages.select(*partition_columns, *self.schema.names)
        if partition_columns:
            make_folder(self.spark, self.path)
            if self._small_files():
                self._commit_by(partial(self._file_in_tasks, messages), APPEND, label)
                return
            messages = messages.withColumns(
                {name: F.url_encode(name) for name in self._filed_texts}
            )
            messages = messages.repartition(
                self.spark.sparkContext.defaultParallelism, *partition_columns
            )
        elif self.file_per_message:
            # An unpartitioned write can produce an empty file, which a relay would treat as a message.
            messages = messages.withColumn("part", F.spark_partition_id())
            partition_columns = ["part"]
        if self.file_per_message:
            options["maxRecordsPerFile"] = 1
        writer = messages.write.format("json").partitionBy(*partition_columns)
        self._commit(writer.options(**_JSON_OPTIONS, **options), APPEND, label)

    def read(
        self, label_filter: Callable[[str], bool] = lambda label: True
    ) -> DataFrame:
        """Read committed messages with their partition columns, optionally filtered by commit label."""
        paths = [commit.path for commit in self.commits() if label_filter(commit.label)]
        if not self.filed_by:
            return self.spark.read.json(
                paths, self.schema, mode="FAILFAST", recursiveFileLookup=True
            )
        if store := self._small_files():
            return self._read_in_tasks(store, paths)
        full_schema = StructType([*self.filed_by, *self.schema])
        # Spark stores an empty string partition value as null.
        decoded = {
            name: F.url_decode(F.coalesce(name, F.lit("")))
            for name in self._filed_texts
        }
        return (
            self._load(paths, "json", full_schema, mode="FAILFAST")
            .withColumns(decoded)
            .select(*full_schema.names)
        )

    def _small_files(self) -> SmallFileStore | None:
        """Return the Arrow store, preferred as partitions may hold just one message, or ``None`` to use Spark I/O."""
        return (
            SmallFileStore.at(self.spark, self.path)
            if self.compression in _FILE_EXTENSIONS
            else None
        )

    def _file_in_tasks(self, messages: DataFrame, target: str) -> None:
        """Write all partitions to a hidden staging folder, then publish it with a single rename."""
        line = F.to_json(F.struct(*self.schema.names), _JSON_OPTIONS)
        partition_path = F.concat_ws(
            "/", *map(_partition_folder_name, self.filed_by.names)
        )
        folder_window = Window.partitionBy("folder").orderBy("line")
        part_number = (
            F.row_number().over(folder_window) if self.file_per_message else F.lit(1)
        )
        name = F.format_string(
            f"%s/part-%05d{_FILE_EXTENSIONS[self.compression]}", "folder", part_number
        )
        lines = messages.select(
            partition_path.alias("folder"), line.alias("line")
        ).select(name.alias("name"), "line")
        with ScratchDir(self.spark, self.path) as scratch:
            make_folder(self.spark, staging_path := scratch.new_path())
            SmallFileStore.at(self.spark, staging_path).write_lines(lines)
            move(self.spark, staging_path, target)
        make_empty_file(self.spark, f"{target}/_SUCCESS")

    def _read_in_tasks(
        self, store: SmallFileStore, commit_paths: list[str]
    ) -> DataFrame:
        names, count = store.names(
            within=[path.rpartition("/")[2] for path in commit_paths]
        )
        message = F.from_json("line", self.schema, {"mode": "FAILFAST"})
        return (
            store.read(names, count, uncompress=True)
            .select(
                "name",
                F.explode(F.split(F.col("content").cast("string"), r"[\r\n]")).alias(
                    "line"
                ),
            )
            .filter(F.col("line").rlike(r"\S"))
            .select(
                *map(_parse_partition_value, self.filed_by), message.alias("message")
            )
            .select(*self.filed_by.names, "message.*")
        )


def _parse_partition_value(field: StructField) -> Column:
    """Parse the value encoded by :func:`_partition_folder_name` from a file's ``name``. Null strings become empty."""
    escaped = F.nullif(
        F.regexp_extract("name", f"/{field.name}=([^/]*)/", 1),
        F.lit(_HIVE_DEFAULT_PARTITION),
    )
    value = F.url_decode(F.replace(escaped, F.lit("%25"), F.lit("%"))).cast(
        field.dataType
    )
    return (
        F.coalesce(value, F.lit("")) if field.dataType == schemas.STRING else value
    ).alias(field.name)


def _partition_folder_name(column: str) -> Column:
    """Build the partition folder name from the URL-encoded value, escaping ``%`` and ``*`` as Spark does."""
    encoded = F.url_encode(F.col(column).cast("string"))
    escaped = F.replace(
        F.replace(encoded, F.lit("%"), F.lit("%25")), F.lit("*"), F.lit("%2A")
    )
    return F.concat(
        F.lit(f"{column}="),
        F.coalesce(F.nullif(escaped, F.lit("")), F.lit(_HIVE_DEFAULT_PARTITION)),
    )


def failure_outbox(
    spark: SparkSession, path: str, file_per_message: bool = False
) -> Outbox:
    return Outbox(spark, path, schemas.FAILURE_MESSAGE, "none", file_per_message)


def success_outbox(
    spark: SparkSession, path: str, file_per_message: bool = False
) -> Outbox:
    partition_schema = schemas.build_schema(
        root_task_id=schemas.STRING, local_date=schemas.DATE
    )
    return Outbox(
        spark, path, schemas.SUCCESS_MESSAGE, "gzip", file_per_message, partition_schema
    )
