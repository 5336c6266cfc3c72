"""A streaming job that keeps per-author state on disk in Spark's RocksDB state store."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hustings.functions.times import utc_midnight
from hustings.operators.filters import within_years
from hustings.operators.mentions import known_author, tag_mentions
from hustings.streaming.jobs import LiveTable
from hustings.workspace import session_settings

ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


@dataclass(kw_only=True)
class MentionTotals(LiveTable):
    """Running totals per candidate and year: posts, exact distinct authors and last-seen time.

    The state key includes the author, so popular candidates do not cause skew. Each batch updates
    only the state of its own authors, and first-time authors are added to the distinct count.
    """

    candidates: DataFrame
    years: Sequence[int]

    schema = (
        "candidate string, year int, posts bigint, authors bigint, last_seen timestamp"
    )
    pane_schema = f"{schema}, pane timestamp"

    def start(self, stream: DataFrame, trigger: str | None = None) -> StreamingQuery:
        """Start the query on a stream of comments, resuming from a checkpoint if one exists."""
        # Every comment is also counted under a null author, whose row holds the totals.
        author_keys = F.array_distinct(F.array(F.lit(None), known_author()))
        # In a stream, current_timestamp() is the batch timestamp, which is the same on replay.
        is_new = F.min("batch_time") == F.max("batch_time")
        per_author_df = (
            within_years(tag_mentions(stream, self.candidates), self.years)
            .withColumn("author", F.explode(author_keys))
            .withColumn("batch_time", F.current_timestamp())
            .groupBy("candidate", "year", "author")
            .agg(
                F.count("*").alias("posts"),
                F.max("ts").alias("last_seen"),
                is_new.alias("new"),
            )
        )
        with session_settings(stream.sparkSession, ROCKSDB_STATE):
            return super().start(per_author_df, trigger)

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        year_start = utc_midnight(F.make_date("year", F.lit(1), F.lit(1)))
        is_new_author = F.col("new") & F.col("author").isNotNull()
        return self.merge(
            batch_df.withColumns(
                {"pane": year_start, "authors": is_new_author.cast("int")}
            )
        )

    def merge(self, partial_aggs: DataFrame) -> DataFrame:
        return partial_aggs.groupBy("pane", "candidate", "year").agg(
            F.max("posts").alias("posts"),
            F.sum("authors").alias("authors"),
            F.max("last_seen").alias("last_seen"),
        )
