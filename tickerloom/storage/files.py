"""File utilities for any file system that Spark can access (local, HDFS, object stores)."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and fully qualified `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file rather than a directory."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """List the names of the files and subdirectories directly under `directory`."""
    fs, hadoop_path = resolve_path(spark, directory)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace a file atomically, so that readers never see a partial write."""
    with replacing(spark, path) as stream:
        stream.write(text.encode())


def copy_to_stream(
    spark: SparkSession, source_path: str, output_stream: JavaObject, skip: int = 0
) -> int:
    """Copy a file to a stream, skipping the first `skip` bytes. Return the byte count copied."""
    fs, hadoop_path = resolve_path(spark, source_path)
    with closing(fs.open(hadoop_path)) as input_stream:
        input_stream.readNBytes(skip)
        return input_stream.transferTo(output_stream)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[JavaObject]:
    """Yield an output stream to a hidden temporary file, which is renamed to `path` on success."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, target_path = resolve_path(spark, path)
    temp_path = hadoop.Path(target_path.getParent(), f"_draft-{uuid4().hex}")
    with closing(fs.create(temp_path)) as stream:
        yield stream
    # `FileSystem.rename` overwrites an existing file only on the local file system.
    can_rename = target_path.toUri().getScheme() == "file" or not fs.exists(target_path)
    if can_rename and fs.rename(temp_path, target_path):
        return
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(target_path.toUri(), fs.getConf())
    context.rename(temp_path, target_path, options)
