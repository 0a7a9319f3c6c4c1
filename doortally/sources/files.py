"""Directory listing and marker file utilities for any Hadoop-compatible file system (HDFS, S3, local, ...)."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

_SPARK_OUTPUT_PREFIXES = ("part-", "_")


def _resolve_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_path(spark, location)
    return file_system.exists(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in ``folder`` non-recursively, or return an empty list if it doesn't exist."""
    file_system, path = _resolve_path(spark, folder)
    if not file_system.exists(path):
        return []
    return [status.getPath().getName() for status in file_system.listStatus(path)]


def require_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise if ``folder`` contains anything other than Spark output files, so a wrong path can't cause data loss."""
    if unexpected_names := [
        name
        for name in list_folder(spark, folder)
        if not name.lstrip(".").startswith(_SPARK_OUTPUT_PREFIXES)
    ]:
        raise FileExistsError(
            f"{folder} is not replaced, because Spark did not write {unexpected_names[0]} in it."
        )


def get_qualified_uri(spark: SparkSession, location: str) -> str:
    """Qualify ``location`` with its scheme and authority, so it resolves to the same path outside this JVM."""
    file_system, path = _resolve_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def write_bytes(spark: SparkSession, location: str, data: bytes) -> None:
    file_system, path = _resolve_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(data)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file fully into memory."""
    file_system, path = _resolve_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_marker(spark: SparkSession, location: str, text: str) -> None:
    write_bytes(spark, location, text.encode())


def read_marker(spark: SparkSession, location: str) -> str:
    """Return the text of a marker file, or an empty string if it doesn't exist."""
    return read_bytes(spark, location).decode() if exists(spark, location) else ""


def make_temporary_folder(
    spark: SparkSession, parent: str
) -> tuple[str, Callable[[], None]]:
    """Create a unique directory that is deleted on application exit. Return its path and a callback to delete it early."""
    folder = f"{parent.rstrip('/')}/doortally-{uuid.uuid4().hex}"
    file_system, path = _resolve_path(spark, folder)
    if file_system.exists(path):
        raise FileExistsError(folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)

    def cleanup() -> None:
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)

    return folder, cleanup
