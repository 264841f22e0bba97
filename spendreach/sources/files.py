"""File utilities for any file system available through the session's Hadoop configuration."""

from __future__ import annotations

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = resolve_path(spark, location)
    return file_system.exists(path)


def matches(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a glob pattern."""
    file_system, path = resolve_path(spark, pattern)
    return bool(file_system.globStatus(path))


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location exists and is a file."""
    file_system, path = resolve_path(spark, location)
    return file_system.exists(path) and file_system.getFileStatus(path).isFile()


def list_file_sizes(spark: SparkSession, folder: str, suffix: str) -> dict[str, int]:
    """Map file names ending in ``suffix`` to sizes in bytes; empty if ``folder`` is missing."""
    file_system, path = resolve_path(spark, folder)
    if not file_system.exists(path):
        return {}
    sizes = (
        (status.getPath().getName(), status.getLen())
        for status in file_system.listStatus(path)
    )
    return {name: size for name, size in sizes if name.endswith(suffix)}


def move_into(spark: SparkSession, folder: str, pattern: str, target: str) -> None:
    """Move files matching a glob from ``folder`` to ``target``, preserving relative paths."""
    file_system, source = resolve_path(spark, folder)
    prefix_length = len(file_system.makeQualified(source).toString())
    for status in file_system.globStatus(source.suffix(f"/{pattern}")) or []:
        path = status.getPath()
        target_path = spark._jvm.org.apache.hadoop.fs.Path(
            target + path.toString()[prefix_length:]
        )
        if not (
            file_system.mkdirs(target_path.getParent())
            and file_system.rename(path, target_path)
        ):
            raise OSError(f"{path} could not be moved to {target_path}")


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    file_system, path = resolve_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file. The file must not already exist."""
    file_system, path = resolve_path(spark, location)
    temp_path = path.suffix(f".{uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(location)
