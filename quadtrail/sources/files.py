"""Helpers for file listings and small marker files on any Hadoop file system configured in Spark."""

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """Metadata that identifies one version of a file."""

    path: str
    size: int
    modified_ms: int


def escape_glob(path: str) -> str:
    """Escape glob characters in a literal path, since Spark readers treat every path as a pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and directories matching a glob pattern, sorted by code point."""
    fs, path = resolve_hadoop_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def find_last_sequence_number(
    spark: SparkSession, get_location: Callable[[int], str]
) -> int:
    """Count the files in a gapless sequence numbered from 1, using binary search instead of a listing."""
    upper_bound = 1
    while exists(spark, get_location(upper_bound)):
        upper_bound *= 2
    return bisect_left(
        range(1, upper_bound),
        True,
        upper_bound // 2,
        key=lambda number: not exists(spark, get_location(number)),
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raise `FileExistsError` if the target exists or the rename fails."""
    fs, path = resolve_hadoop_path(spark, target)
    if fs.exists(path) or not fs.rename(resolve_hadoop_path(spark, source)[1], path):
        raise FileExistsError(f"cannot move {source} to {target}")


def list_data_files(spark: SparkSession, location: str) -> list[FileInfo]:
    """List the file at `location`, or the non-hidden files in that directory, sorted by name."""
    fs, path = resolve_hadoop_path(spark, location)
    files = (
        FileInfo(
            status.getPath().toString(), status.getLen(), status.getModificationTime()
        )
        for status in fs.listStatus(path)
        if status.isFile()
    )
    return sorted(
        file
        for file in files
        if not file.path.rpartition("/")[2].startswith(("_", "."))
    )


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_head(spark: SparkSession, location: str, max_bytes: int = 2**16) -> bytes:
    """Read up to `max_bytes` from the start of a file, decompressing it if needed."""
    fs, path = resolve_hadoop_path(spark, location)
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        spark._jsc.hadoopConfiguration()
    )
    codec = codec_factory.getCodec(path)
    stream = codec.createInputStream(fs.open(path)) if codec else fs.open(path)
    try:
        return bytes(stream.readNBytes(max_bytes))
    finally:
        stream.close()


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
    temp_location = f"{location}.{uuid.uuid4().hex}.draft"
    fs, path = resolve_hadoop_path(spark, temp_location)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_location, location)


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
