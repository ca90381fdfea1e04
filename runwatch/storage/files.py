"""File system operations that Spark's readers and writers do not provide, for any Hadoop URI."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob. A missing folder gives an empty list; any other error is raised."""
    file_system, path = resolve(spark, pattern)
    matches = file_system.globStatus(path)
    if not matches:
        return []
    # Fetch all paths as a single string to avoid several Py4J calls per match.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
    serialized_paths = getattr(
        spark._jvm, "org.apache.commons.lang3.ArrayUtils"
    ).toString(paths)
    # The format is "{first,second}", and each path starts with its URI scheme.
    return re.split(r",(?=[\w+.-]+:/)", serialized_paths[1:-1])


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def read_stored_columns(df: DataFrame) -> set[str] | None:
    """Return the footer and partition columns of the first Parquet input file, or ``None`` if there are no files.

    Schema inference would give the same result, but triggers a Spark job.
    """
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not files:
        return None
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        getattr(spark._jvm, "java.net.URI")(files[0])
    )
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    fields = (
        reader.readFooter(spark._jsc.hadoopConfiguration(), path)
        .getFileMetaData()
        .getSchema()
        .getFields()
    )
    return {fields[i].getName() for i in range(len(fields))} | set(
        re.findall(r"/(\w+)=", files[0])
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = resolve(spark, folder)
    if not file_system.mkdirs(path):
        raise OSError(f"could not create {folder}")


def make_empty_file(spark: SparkSession, file_path: str) -> None:
    file_system, path = resolve(spark, file_path)
    file_system.create(path).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    file_system, path = resolve(spark, source)
    if not file_system.rename(path, resolve(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")
