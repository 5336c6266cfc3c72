"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_existing_subfolders(
    spark: SparkSession, root: str, subfolders: Sequence[str]
) -> list[str]:
    """Return the nested `subfolders` (e.g. `a/b`) that exist, without listing `root` itself."""
    return glob_paths(spark, f"{root}/{{{','.join(subfolders)}}}") if subfolders else []


def list_files_recursive(
    spark: SparkSession, folder: str, name_pattern: str
) -> list[str]:
    """Recursively list the files whose names match a glob pattern, in sorted order."""
    matches, dir_pattern = [], folder
    while glob_paths(spark, f"{dir_pattern}/*"):
        matches += glob_paths(spark, f"{dir_pattern}/{name_pattern}")
        dir_pattern += "/*"
    return sorted(matches)


def write_long(spark: SparkSession, path: str, number: int) -> None:
    """Write a 64-bit integer to a file, overwriting any existing content."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.writeLong(number)


def read_long(spark: SparkSession, path: str) -> int | None:
    """Read an integer written by `write_long`, or return None if the file does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readLong()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if the path already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.createNewFile(hadoop_path):
        raise FileExistsError(path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, failing if the path already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit, failing if the path already exists."""
    make_folder(spark, path)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this application made with `make_temporary_folder`; reject other paths."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.cancelDeleteOnExit(hadoop_path):
        raise ValueError(f"{path} is not a temporary folder of this application")
    fs.delete(hadoop_path, True)
