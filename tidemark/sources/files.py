"""File and directory utilities for any Hadoop-compatible file system."""

import re
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Writer options that overwrite the entire directory and add a _SUCCESS marker on commit.
STATIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def escape_glob(path: str) -> str:
    """Escape the characters that Spark readers and Hadoop interpret as glob syntax."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted full paths matching a glob ``pattern``, fetched from the JVM in a single Py4J call."""
    fs, glob_path = _resolve_hadoop_path(spark, pattern)
    if not (statuses := fs.globStatus(glob_path)):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return sorted(
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob ``pattern``, relative to ``folder``."""
    depth = pattern.count("/") + 1
    return [
        "/".join(path.split("/")[-depth:])
        for path in expand_glob(spark, f"{escape_glob(folder)}/{pattern}")
    ]


def list_committed_folders(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the subdirectories matching ``pattern`` that contain a ``_SUCCESS`` marker."""
    return [
        marker.removesuffix("/_SUCCESS")
        for marker in find(spark, folder, f"{pattern}/_SUCCESS")
    ]


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory within the same file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, using Spark's default scheme and authority if omitted."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, raising an error if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


class ManagedFolder:
    """A new, uniquely named directory under ``parent``. The library deletes nothing outside these directories."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self._spark = spark
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        """Recursively delete the directory."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
