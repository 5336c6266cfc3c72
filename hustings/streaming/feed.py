"""Streaming sources that read landing folders where a collector delivers complete files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.expressions import with_optimizer_barrier
from hustings.functions.predicates import contains_any_word
from hustings.functions.text import has_content
from hustings.sources.archive import parse_comments
from hustings.sources.lines import file_path, create_file_stream_reader, stream_lines
from hustings.sources.tables import TWEET_SCHEMA

MALFORMED = "malformed"


def read_post_stream(
    spark: SparkSession,
    folder: str,
    terms: Sequence[str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream tweets containing a tracked term from JSON Lines files with ISO 8601 timestamps.

    A non-blank line missing `id`, `ts` or `received_at` is malformed. It is passed downstream with
    its `path` and `line` in the `MALFORMED` column, and every job quarantines it.
    """
    reader = create_file_stream_reader(spark)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    origin = F.struct(file_path(), F.col("value").alias("line")).alias("origin")
    tweet = with_optimizer_barrier(
        F.from_json("value", TWEET_SCHEMA, {"timeZone": "UTC"})
    ).alias("tweet")
    is_malformed = (
        F.isnull("tweet.id") | F.isnull("tweet.ts") | F.isnull("tweet.received_at")
    )
    return (
        lines.filter(has_content("value"))
        .select(origin, tweet)
        .filter(is_malformed | contains_any_word("tweet.text", terms))
        .select("tweet.*", F.when(is_malformed, F.col("origin")).alias(MALFORMED))
    )


def read_comment_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream comments from archive files as they arrive."""
    return parse_comments(stream_lines(spark, folder))
