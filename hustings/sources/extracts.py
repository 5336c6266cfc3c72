"""Saved extracts of the archive: comment subsets and sentiment timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.times import epoch_seconds, utc_year
from hustings.operators.ordering import sort_with_balanced_partitions
from hustings.operators.sentiment import Lexicon, score_sentiment
from hustings.sources.partitions import read_table
from hustings.sources.tables import COMMENT_SCHEMA
from hustings.workspace import checkpoint


def materialize_subset(comments: DataFrame, folder: str) -> None:
    """Write comments under `folder`, partitioned by `year`, overwriting any previous subset."""
    # Rebalancing splits large years across tasks and coalesces small ones.
    rebalanced = comments.withColumn("year", utc_year("ts")).hint("rebalance", "year")
    rebalanced.write.parquet(f"{folder}/comments", mode="overwrite", partitionBy="year")


def read_subset(spark: SparkSession, folder: str) -> DataFrame:
    """Read the comments saved by `materialize_subset`. Filtering on `year` prunes partitions."""
    return read_table(
        spark, f"{folder}/comments", f"{COMMENT_SCHEMA}, ts timestamp, year int"
    )


def write_timeline(
    comments: DataFrame, lexicon: Lexicon, texts_folder: str, scores_folder: str
) -> DataFrame:
    """Score comments and write them as JSON Lines to two new folders, oldest first.

    `texts_folder` gets `created`, `body` and `score`; `scores_folder` omits `body`. `created`
    defaults to 0 if the timestamp is missing or invalid. Returns the scored comments.
    """
    created = F.coalesce(epoch_seconds("created_utc"), F.lit(0)).alias("created")
    # Sorting evaluates its input twice, so sort after checkpointing and before scoring.
    projected = checkpoint(comments.select("id", created, "body"))
    ordered = sort_with_balanced_partitions(projected, ["created", "id"])
    timeline = checkpoint(score_sentiment(ordered, "body", lexicon).drop("tone"))
    timeline.select("created", "body", "score").write.json(texts_folder)
    timeline.select("created", "score").write.json(scores_folder)
    return timeline
