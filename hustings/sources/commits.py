"""Atomic commits to Parquet tables for incremental jobs.

A commit writes new `<table>/commit=<n>` folders, followed by a marker file. Readers see only
completed commits, so a failed job has no visible effect. Files are never overwritten or deleted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hustings import filesystem
from hustings.sources.partitions import create_empty_df
from hustings.workspace import stage


class CommitLog:
    """Tracks sequential commits to the tables under `root`. Assumes a single writer."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root

    def _marked(self, state: str) -> list[int]:
        markers = filesystem.glob_paths(self._spark, f"{self._root}/_commits/*.{state}")
        return sorted(int(PurePosixPath(marker).stem) for marker in markers)

    def completed(self) -> list[int]:
        """Return the ids of completed commits, oldest first."""
        return self._marked("completed")

    @contextmanager
    def update(self) -> Iterator[int]:
        """Yield a new commit id and mark it completed if the block succeeds."""
        commit_id = max(self._marked("started"), default=0) + 1
        filesystem.create_marker(
            self._spark, f"{self._root}/_commits/{commit_id}.started"
        )
        yield commit_id
        filesystem.create_marker(
            self._spark, f"{self._root}/_commits/{commit_id}.completed"
        )

    def folder(self, table: str, commit_id: int) -> str:
        """Return the output path for a table and commit."""
        return f"{self._root}/{table}/commit={commit_id}"

    def read(self, table: str, schema: str, commit_ids: Sequence[int]) -> DataFrame:
        """Read the rows that the given commits wrote to a table, with the commit id in `commit`."""
        schema = f"{schema}, commit int"
        if not commit_ids:
            return create_empty_df(self._spark, schema)
        reader = self._spark.read.schema(schema).option(
            "basePath", f"{self._root}/{table}"
        )
        return reader.parquet(
            *[self.folder(table, commit_id) for commit_id in commit_ids]
        )

    def newest_partitions(self, table: str, partition_col: str) -> dict[int, str]:
        """Map each value of an integer partition column to its most recently committed path."""
        completed = set(self.completed())
        partition_versions = []
        for path in filesystem.glob_paths(
            self._spark, f"{self._root}/{table}/commit=*/{partition_col}=*"
        ):
            commit_id, value = (
                int(segment.partition("=")[2]) for segment in path.split("/")[-2:]
            )
            if commit_id in completed:
                partition_versions.append((commit_id, value, path))
        return {value: path for _, value, path in sorted(partition_versions)}

    def read_all(self, table: str, schema: str) -> DataFrame:
        """Read all completed commits of an append-only table."""
        return self.read(table, schema, self.completed()).drop("commit")

    def read_latest(self, table: str, schema: str) -> DataFrame:
        """Read the latest snapshot of a table that each commit writes in full."""
        return self.read(table, schema, self.completed()[-1:]).drop("commit")


class FileTable:
    """A table of rows parsed from files, where reloading a file replaces that file's rows.

    Each load writes only its own rows and file manifest, regardless of table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._commits = CommitLog(spark, root)
        self._schema = schema
        self._columns = create_empty_df(spark, schema).columns
        self._partition_by = list(partition_by)

    def load(self, lines: DataFrame, rows: DataFrame) -> tuple[int, int]:
        """Commit the `rows` parsed from `lines` and return the line count and row count."""
        with self._commits.update() as commit_id:
            rows.write.parquet(
                self._commits.folder("rows", commit_id), partitionBy=self._partition_by
            )
            manifest = lines.groupBy("path").agg(F.count("*").alias("lines"))
            manifest.write.parquet(self._commits.folder("files", commit_id))
        committed_files = self._commits.read("files", "lines bigint", [commit_id])
        committed_rows = self._commits.read("rows", self._schema, [commit_id])
        return (
            committed_files.agg(F.sum("lines")).first()[0] or 0,
            committed_rows.count(),
        )

    def read(self) -> DataFrame:
        """Return the rows from each file's latest load."""
        commit_ids = self._commits.completed()
        rows = self._commits.read("rows", self._schema, commit_ids)
        if len(commit_ids) > 1:
            manifest = self._commits.read("files", "path string", commit_ids)
            file_versions = manifest.withColumn(
                "latest", F.max("commit").over(Window.partitionBy("path"))
            )
            superseded = stage(file_versions.filter(F.col("commit") < F.col("latest")))
            rows = rows.join(superseded, ["path", "commit"], "left_anti")
        return rows.select(self._columns)
