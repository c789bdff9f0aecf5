"""File utilities for any Hadoop-compatible file system, using the session's credentials."""

import re
import uuid

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a local path or a URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def resolve_existing_uri(spark: SparkSession, path: str) -> str:
    """Return the absolute URI of ``path``, or raise ``FileNotFoundError`` if it is missing."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"Input not found: {path}")
    hadoop_path = fs.makeQualified(hadoop_path)
    # Only Hadoop can read the ViewFs mount table, so resolve to the underlying file system.
    if hadoop_path.toUri().getScheme() == "viewfs":
        hadoop_path = fs.resolvePath(hadoop_path)
    return hadoop_path.toUri().toASCIIString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def write_new_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Write a small file. Fails if the file exists."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file by writing to a temporary path and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_new_file(spark, temp_path, content)
    fs, hadoop_path = resolve(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        resolve(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"Another job has written {path}")


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
