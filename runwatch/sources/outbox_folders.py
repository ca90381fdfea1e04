"""Read outbox folders into DataFrames with one row per file, and restore folders from them.

Spark cannot decompress a column value or write a file without a trailing newline, so both steps run
in Python on batches of files. Their functions are self-contained and are serialized to the executors.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runwatch import schemas
from runwatch.storage.commits import CommitFolder
from runwatch.storage.files import exists, make_folder, resolve
from runwatch.storage.small_files import SmallFileStore

RAW_FILES = schemas.build_schema(
    file_path=schemas.STRING,
    kind=schemas.STRING,
    written_time=schemas.TIMESTAMP,
    content=schemas.BINARY,
)

# File extension for each message kind.
FILE_EXTENSIONS = {"failure": ".json", "success": ".json.gz"}


def list_outbox(
    spark: SparkSession, folder: str, kind: str, known_files: DataFrame | None = None
) -> DataFrame:
    """Recursively list outbox files with their binary content, skipping empty files and uncommitted exports.

    Files whose ``file_path`` is in ``known_files`` are also excluded, based on the listing alone.
    """
    if not exists(spark, folder):
        return spark.read.schema(RAW_FILES).parquet()
    uncommitted_paths = [
        commit.path for commit in CommitFolder(spark, folder).unfinished()
    ]
    if outbox := SmallFileStore.at(spark, folder):
        names, count = outbox.names(
            without=[path.rpartition("/")[2] for path in uncommitted_paths]
        )
        if known_files is not None:
            names = names.join(
                known_files, outbox.location() == F.col("file_path"), "left_anti"
            )
        files = outbox.read(names, count).withColumn("file_path", outbox.location())
    else:
        files = _list_with_hadoop(spark, folder, uncommitted_paths, known_files)
    return files.withColumn("kind", F.lit(kind)).select(*RAW_FILES.names)


def _list_with_hadoop(
    spark: SparkSession,
    folder: str,
    uncommitted_paths: list[str],
    known_files: DataFrame | None,
) -> DataFrame:
    """List outbox files on a file system that Arrow cannot open. The listing is held in Spark's file index."""
    files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    files = files.withColumnsRenamed(
        {"path": "file_path", "modificationTime": "written_time"}
    )
    for path in uncommitted_paths:
        files = files.filter(~F.col("file_path").startswith(f"{path}/"))
    if known_files is None:
        return files
    # Filter on modification time so that files older than the earliest new file are never opened.
    new_files = files.join(known_files, "file_path", "left_anti")
    min_written_micros = new_files.agg(F.min(F.unix_micros("written_time"))).first()[0]
    return new_files.filter(
        F.col("written_time")
        >= F.timestamp_micros(F.lit(min_written_micros).cast("long"))
    )


def decode_bodies(files: DataFrame) -> DataFrame:
    """Decode each file into ``body``, or null on failure. ``content`` is retained only where decoding fails."""

    def decode_content(content: bytes, is_compressed: bool) -> str | None:
        try:
            return (gzip.decompress(content) if is_compressed else content).decode(
                "utf-8"
            )
        except (gzip.BadGzipFile, EOFError, zlib.error, UnicodeDecodeError):
            return None

    @F.arrow_udf(schemas.STRING)
    def decode_content_udf(contents: pa.Array, is_compressed: pa.Array) -> pa.Array:
        return pa.array(
            map(decode_content, contents.to_pylist(), is_compressed.to_pylist()),
            pa.string(),
        )

    decoded = files.withColumn(
        "body", decode_content_udf("content", F.col("kind") == "success")
    )
    return decoded.withColumn("content", F.when(F.isnull("body"), F.col("content")))


def restored_name(kind: str) -> Column:
    """Return the file name used by :func:`restore_outbox`, derived from a hash of ``file_path``."""
    return F.concat(F.sha2("file_path", 256), F.lit(FILE_EXTENSIONS[kind]))


def restore_outbox(
    files: DataFrame, folder: str, kind: str, subfolders: bool = False
) -> None:
    """Write each non-empty body of the given kind verbatim to its own file in ``folder``.

    File names are derived from the original paths, so task retries are idempotent. With ``subfolders``,
    files are sharded across 256 subfolders by name prefix so that they can be listed in parallel.
    """
    make_folder(files.sparkSession, folder)
    file_system, path = resolve(files.sparkSession, folder)
    folder_uri = file_system.makeQualified(path).toUri().toASCIIString()

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = FileSystem.from_uri(folder_uri)
        for batch in batches:
            for subfolder in batch["subfolder"].unique().to_pylist():
                arrow_fs.create_dir(f"{root}/{subfolder}")
            for file in batch.to_pylist():
                # The output stream infers compression from the file extension.
                with arrow_fs.open_output_stream(
                    f"{root}/{file['subfolder']}{file['name']}"
                ) as stream:
                    stream.write(file["body"].encode("utf-8"))
            yield batch.select(["name"])

    files_to_restore = files.filter((F.col("kind") == kind) & (F.col("body") != ""))
    prefix = (
        F.concat(F.substring(restored_name(kind), 1, 2), F.lit("/"))
        if subfolders
        else F.lit("")
    )
    output_files = files_to_restore.select(
        prefix.alias("subfolder"), restored_name(kind).alias("name"), "body"
    )
    output_files.mapInArrow(write_batches, "name string").write.format("noop").mode(
        "append"
    ).save()
