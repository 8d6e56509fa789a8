"""File and directory operations on the Hadoop file system that Spark uses for a path."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import SparkSession

# Hex IDs make up most of the stored data. Zstandard halves their size, unlike Snappy, and the
# larger dictionary page fits all distinct athlete IDs in a file.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.dictionary.page.size": str(8 * 2**20),
}


@lru_cache(maxsize=1)
def _get_hadoop_handles(spark: SparkSession):
    return spark._jvm.org.apache.hadoop.fs.Path, spark._jsc.hadoopConfiguration()


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    path_class, hadoop_conf = _get_hadoop_handles(spark)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves identically on every node."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_arrow_path(spark: SparkSession, path: str) -> str:
    """Convert a path for PyArrow by stripping `file:` and mapping `s3a:` and `s3n:` to `s3:`."""
    return re.sub(r"^s3[an]:", "s3:", qualify_path(spark, path).removeprefix("file:"))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file rather than a directory."""
    fs, hadoop_path = resolve(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def has_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = resolve(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by path component."""
    fs, hadoop_path = resolve(spark, pattern)
    paths = [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]
    return sorted(paths, key=lambda path: path.split("/"))


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted basenames of the paths matching a glob pattern."""
    return sorted(path.rpartition("/")[2] for path in glob_paths(spark, pattern))


def copy(spark: SparkSession, path: str, target: str) -> None:
    """Copy a small directory, if it exists, within the same file system."""
    fs, source_path = resolve(spark, path)
    if fs.exists(source_path):
        file_util = spark._jvm.org.apache.hadoop.fs.FileUtil
        file_util.copy(
            fs,
            source_path,
            fs,
            resolve(spark, target)[1],
            False,
            _get_hadoop_handles(spark)[1],
        )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they are missing."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {path}")


def rename(spark: SparkSession, path: str, target: str) -> None:
    """Rename a directory in a single operation. `target` must not already exist."""
    fs, source_path = resolve(spark, path)
    _, target_path = resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} exists already; is another job writing there?")
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {path} to {target}")


@contextmanager
def publishing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging path hidden from Spark readers, then rename it to `target` on success."""
    staging_path = f"{target.rpartition('/')[0]}/_draft-{uuid4().hex}"
    yield staging_path
    rename(spark, staging_path, target)
