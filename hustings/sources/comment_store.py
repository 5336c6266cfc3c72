"""A comment table that upserts by id, keeping the most recently fetched version."""

from __future__ import annotations

from collections.abc import Container

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hustings.operators.ranking import top_k_per_group
from hustings.sources.archive import BLANK, RECORD, parse_lines
from hustings.sources.commits import CommitLog
from hustings.sources.partitions import create_empty_df
from hustings.sources.tables import COMMENT_SCHEMA
from hustings.workspace import StagingSlot, session_settings

STORED, ARCHIVE = "stored", "archive"
_SCHEMA = f"{COMMENT_SCHEMA}, source string"
# Tiebreakers between versions of a comment, applied in order after fetch time and source.
_CONTENT_COLUMNS = ("body", "created_utc", "subreddit", "author", "parent_id")
# Shuffle files are not reused after the comments are written, so they can be cleaned up.
_WRITE_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def _with_version_metadata(
    comments: DataFrame, source: Column, is_new: bool
) -> DataFrame:
    metadata_cols = source.alias("source"), F.lit(is_new).alias("is_new")
    return comments.select("id", "retrieved_on", *_CONTENT_COLUMNS, *metadata_cols)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the most recently fetched version per `id`.

    Ties prefer the archive source. If versions are identical, the existing row is kept.
    """
    content_order = map(F.desc_nulls_last, _CONTENT_COLUMNS)
    # ARCHIVE sorts before STORED. Ordering by plain columns lets all consumers reuse one shuffle.
    precedence = [F.desc_nulls_last("retrieved_on"), "source", *content_order, "is_new"]
    return top_k_per_group(versions, ["id"], precedence, 1).drop("rank")


def _get_versions_to_upsert(versions: DataFrame) -> DataFrame:
    """Return the latest versions that are not yet in the table."""
    return _get_latest_versions(versions).filter("is_new").drop("is_new")


class CommentStore:
    """Stores the latest version of each comment, with atomic merges.

    Ids are grouped into ranges of size `range_ids` and assigned round-robin to at most `partitions`
    partitions; both settings must stay fixed for a table. A merge rewrites only the partitions
    containing changed comments, and readers scan the latest version of each partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        range_ids: int = 1 << 20,
        partitions: int = 8192,
    ) -> None:
        self._spark = spark
        self._commits = CommitLog(spark, root)
        self._partition = F.expr(f"pmod(id DIV {range_ids}, {partitions})")

    def is_new(self) -> bool:
        """Return True if no merge has been committed yet."""
        return not self._commits.completed()

    def comments(self) -> DataFrame:
        """Return one row per id, with the `source` of its current version."""
        return self._read()

    def quarantine(self) -> DataFrame:
        """Return the distinct rejected lines, with `fault` set to `malformed` or `no_id`."""
        schema = "path string, line string, fault string"
        return self._commits.read_all("quarantine", schema)

    def add_stored(self, comments: DataFrame) -> None:
        """Upsert comments from another store."""
        empty_quarantine = self.quarantine().limit(0)
        self._commit(
            _with_version_metadata(comments, F.lit(STORED), is_new=True),
            empty_quarantine,
        )

    def merge(self, lines: DataFrame) -> None:
        """Upsert a batch of archive lines, quarantining those that are malformed or have no id."""
        is_invalid = F.col("id").isNull()
        failure_reason = F.when(F.col("status") == RECORD, "no_id").otherwise(
            "malformed"
        )
        with StagingSlot(self._spark) as slot:
            parsed = slot.stage(
                parse_lines(lines.select("path", "line"))
                .filter(F.col("status") != BLANK)
                .withColumn("line", F.when(is_invalid, F.col("line")))
            )
            incoming = _with_version_metadata(
                parsed.filter(~is_invalid), F.lit(ARCHIVE), is_new=True
            )
            invalid_lines = parsed.filter(is_invalid).select(
                "path", "line", failure_reason.alias("fault")
            )
            self._commit(incoming, invalid_lines.subtract(self.quarantine()))

    def _commit(self, incoming: DataFrame, invalid_lines: DataFrame) -> None:
        with self._commits.update() as commit_id:
            # A new table has no existing rows to compare against or preserve.
            rows = (
                _get_versions_to_upsert(incoming)
                if self.is_new()
                else self._merged(incoming)
            )
            rows = rows.select(
                *StructType.fromDDL(_SCHEMA).names, self._partition.alias("part")
            )
            writer = rows.hint("rebalance", "part").write.partitionBy("part")
            with session_settings(self._spark, _WRITE_SETTINGS):
                writer.parquet(self._commits.folder("comments", commit_id))
            invalid_lines.write.parquet(self._commits.folder("quarantine", commit_id))

    def _merged(self, incoming: DataFrame) -> DataFrame:
        """Return the merged contents of every partition with a new or updated comment."""
        # Spark infers this filter only for the semi join. Adding it lets both joins share a shuffle.
        existing = self._read(self._partitions_of(incoming)).filter(
            F.col("id").isNotNull()
        )
        # Deduplicate ids using the sort the joins already need. `distinct` would add a hash table.
        incoming_ids = top_k_per_group(incoming.select("id"), ["id"], ["id"], 1).drop(
            "rank"
        )
        matched = existing.join(incoming_ids, "id", "left_semi")
        unmatched = existing.join(incoming_ids, "id", "left_anti")
        versions = incoming.unionByName(
            _with_version_metadata(matched, F.col("source"), is_new=False)
        )
        rows = unmatched.unionByName(_get_latest_versions(versions).drop("is_new"))
        changed_partitions = (
            _get_versions_to_upsert(versions)
            .select(self._partition.alias("part"))
            .distinct()
        )
        # The broadcast side has at most one row per partition. Use an inner join because a semi
        # join would be pushed below the shared shuffles.
        return rows.withColumn("part", self._partition).join(
            F.broadcast(changed_partitions), "part"
        )

    def _partitions_of(self, comments: DataFrame) -> set[int]:
        return {
            part for (part,) in comments.select(self._partition).distinct().collect()
        }

    def _read(self, partitions: Container[int] | None = None) -> DataFrame:
        latest_paths = self._commits.newest_partitions("comments", "part")
        paths = [
            latest_paths[part]
            for part in latest_paths
            if partitions is None or part in partitions
        ]
        if not paths:
            return create_empty_df(self._spark, _SCHEMA)
        return self._spark.read.schema(_SCHEMA).parquet(*paths)
