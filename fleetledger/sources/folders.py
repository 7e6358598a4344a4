"""Minimal Hadoop FileSystem helpers that work on any storage Spark can access.

Delete operations are deliberately omitted. Only `scratch` deletes directories, and only its own.
"""

from __future__ import annotations

from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = get_filesystem_and_path(spark, location)
    return fs.exists(path)


def size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes. `uri` is percent-encoded, as returned by `DataFrame.inputFiles`."""
    fs, path = get_filesystem_and_path(spark, unquote(uri))
    return fs.getFileStatus(path).getLen()


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, path = get_filesystem_and_path(spark, location)
    fs.create(path, False).close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write `text` to a small file, overwriting any existing content."""
    fs, path = get_filesystem_and_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, path = get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def paths_overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two locations are equal or one contains the other, comparing fully qualified paths."""
    first_path, second_path = (
        _qualify_path(spark, location) for location in (first, second)
    )
    return first_path.startswith(second_path) or second_path.startswith(first_path)


def _qualify_path(spark: SparkSession, location: str) -> str:
    fs, path = get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString().rstrip("/") + "/"
