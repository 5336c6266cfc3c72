"""Monthly mention counts, updated incrementally without rereading processed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings import filesystem
from hustings.functions.expressions import string_table
from hustings.operators.filters import filter_community
from hustings.operators.mentions import monthly_mentions, tag_mentions
from hustings.sources.archive import parse_comments
from hustings.sources.commits import CommitLog
from hustings.sources.lines import read_lines
from hustings.workspace import stage


class MentionVolumeTable:
    """A community's `posts` per `candidate` and `month`, with a manifest of processed files.

    Totals and manifest are committed atomically, so a restart never skips or double-counts a file.
    """

    def __init__(
        self, spark: SparkSession, root: str, candidates: DataFrame, community: str
    ) -> None:
        self._spark = spark
        self._commits = CommitLog(spark, root)
        self._candidates = candidates
        self._community = community

    def totals(self) -> DataFrame:
        """Return the counts across all processed files."""
        return self._commits.read_latest(
            "totals", "candidate string, month date, posts bigint"
        )

    def add_lines(self, lines: DataFrame) -> None:
        """Update the totals from a DataFrame of archive lines, skipping processed files."""
        new_files = self._uncounted(lines.select("path").distinct())
        if not new_files.isEmpty():
            self._count(lines.join(new_files, "path", "left_semi"), new_files)

    def add_files(self, pattern: str) -> None:
        """Update the totals from archive files matching a glob. Processed files aren't opened."""
        listing = string_table(
            self._spark, "path", filesystem.glob_paths(self._spark, pattern)
        )
        new_files = self._uncounted(listing)
        paths = [row.path for row in new_files.collect()]
        if paths:
            self._count(read_lines(self._spark, paths), new_files)

    def _uncounted(self, files: DataFrame) -> DataFrame:
        processed_files = self._commits.read_all("files", "path string")
        return stage(files.join(processed_files, "path", "left_anti"))

    def _count(self, lines: DataFrame, files: DataFrame) -> None:
        comments = filter_community(parse_comments(lines), self._community)
        new_counts = monthly_mentions(tag_mentions(comments, self._candidates))
        grouped = self.totals().unionByName(new_counts).groupBy("candidate", "month")
        with self._commits.update() as version:
            merged = grouped.agg(F.sum("posts").alias("posts"))
            merged.write.parquet(self._commits.folder("totals", version))
            files.write.parquet(self._commits.folder("files", version))
