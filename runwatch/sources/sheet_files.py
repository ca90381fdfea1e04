"""Read and publish the mapping sheet as CSV files.

Files are read as raw lines and parsed afterwards. The sheet is maintained manually, and a CSV reader
would parse a line with an unclosed quote into a valid-looking row instead of rejecting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runwatch import schemas
from runwatch.config import CsvDialect
from runwatch.operators.mapping import get_latest_uploads, parse_sheet_lines
from runwatch.sources.tables import read_table
from runwatch.storage.commits import APPEND, CommitFolder
from runwatch.storage.files import find_paths
from runwatch.storage.tables import StoredTable

LINES_PER_PART = 1_000_000

_LINE = schemas.build_schema(value=schemas.STRING)
_NO_DELIMITER = "\x1c\x1d\x1e\x1f"


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("line_text").rlike(r"(?U)\S"))


def read_sheet_lines(
    spark: SparkSession, path: str, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Read ``file_name`` and ``line_text`` from the CSV files currently in a plain folder."""
    file_format, options = _get_line_reader_config(dialect)
    lines = spark.read.load(
        path, file_format, _LINE, recursiveFileLookup=True, **options
    )
    return drop_blank_lines(
        lines.select("_metadata.file_name", F.col("value").alias("line_text"))
    )


def mapping_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the cleaned mapping table written by the refresh job."""
    return StoredTable(spark, path, schemas.MAPPING)


def read_sheet(
    spark: SparkSession, path: str, file_format: str, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Read the current sheet as columns ``c1`` to ``c3`` from a refreshed mapping, a Parquet table or CSV files."""
    spark.catalog.refreshByPath(path)
    if file_format == "csv":
        return parse_sheet_lines(
            read_sheet_lines(spark, path, dialect), dialect.delimiter
        ).drop("file_name")
    if file_format != "parquet":
        raise ValueError(
            f"the mapping is kept as 'parquet' or 'csv', not {file_format!r}"
        )
    if latest_commit := next(mapping_table(spark, path).newest_first(), None):
        mapping = read_table(spark, latest_commit.path, schemas.MAPPING)
        return mapping.drop("file_name").toDF(*schemas.MAPPING_SHEET.names)
    return read_table(spark, path, schemas.MAPPING_SHEET)


def _get_line_reader_config(dialect: CsvDialect) -> tuple[str, dict[str, str]]:
    """Return the format and options for reading whole lines. Only the CSV reader can skip each file's header."""
    if dialect.header:
        return "csv", {"header": "true", "quote": "", "sep": _NO_DELIMITER}
    return "text", {}


class UploadFolder(CommitFolder):
    """CSV uploads partitioned as ``upload=<time>_<file name>``. Only the latest upload of each file is read."""

    def publish(self, uploads: DataFrame, label: str) -> None:
        """Write the latest upload of each file. ``uploads`` has one row per line.

        Values containing a line break cannot be written as a single line and are replaced with empty strings.
        """
        if uploads.isEmpty():
            return
        text = F.col("line_text")
        lines = get_latest_uploads(uploads).select(
            F.concat_ws(
                "_", F.unix_micros("uploaded_time"), F.url_encode("file_name")
            ).alias("upload"),
            "line_no",
            F.when(text.rlike(r"[\r\n]"), "").otherwise(text).alias("value"),
        )
        part_index = F.floor(F.col("line_no") / LINES_PER_PART)
        sorted_lines = (
            lines.repartition(
                self.spark.sparkContext.defaultParallelism, "upload", part_index
            )
            .sortWithinPartitions("upload", "line_no")
            .drop("line_no")
        )
        self._commit(
            sorted_lines.write.format("text").partitionBy("upload"), APPEND, label
        )

    def lines(self, dialect: CsvDialect = CsvDialect()) -> DataFrame:
        """Read ``file_name`` and ``line_text`` from each file's latest upload. Superseded uploads are not opened."""
        uploads = []
        for commit in self.commits():
            for path in find_paths(self.spark, f"{commit.path}/upload=*"):
                upload_time, name = path.rpartition("/upload=")[2].split("_", 1)
                uploads.append((int(upload_time), commit.number, name, path))
        # Deduplicate uploads that were published more than once, keeping the latest commit.
        latest_paths = {name: path for _, _, name, path in sorted(uploads)}

        file_format, options = _get_line_reader_config(dialect)
        lines = self._load(
            list(latest_paths.values()),
            file_format,
            schemas.build_schema(_LINE, upload=schemas.STRING),
            **options,
        )
        file_name = F.url_decode(F.split("upload", "_", 2)[1]).alias("file_name")
        return drop_blank_lines(
            lines.select(file_name, F.col("value").alias("line_text"))
        )
