"""Input tables, each stored as a file or folder named `<name>.parquet` in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hustings.functions.times import comment_time
from hustings.sources.lines import create_file_stream_reader

LINES_SCHEMA = "path string, line_no bigint, line string"
COMMENT_SCHEMA = (
    "id bigint, parent_id bigint, author string, subreddit string, created_utc string, "
    "retrieved_on bigint, body string"
)
TWEET_SCHEMA = (
    "id bigint, ts timestamp, received_at timestamp, author string, text string, "
    "place_full_name string, place_country_code string"
)
SCHEMAS = {
    "forum_comments": COMMENT_SCHEMA,
    "tweets": TWEET_SCHEMA,
    "archive_lines": LINES_SCHEMA,
    "snapshot_lines": LINES_SCHEMA,
    "log_lines": LINES_SCHEMA,
    "corpus_files": "file_id string, text string, label string",
    "labeled_texts": "sample_id bigint, label double, polarity_code int, text string",
    "tagged_sentences": "sentence_id bigint, tokens array<struct<token: string, tag: string>>",
    "candidates": "candidate string",
    "stopwords": "word string",
    "stopword_lines": "line_no bigint, line string",
    "sentiment_lexicon": "word string, weight int, negator boolean",
    "tag_lexicon": "word string, tag string",
}


def with_comment_time(comments: DataFrame) -> DataFrame:
    """Add the comment timestamp `ts`, parsed from `created_utc` where valid."""
    return comments.withColumn("ts", comment_time())


class Tables:
    """Reader for the tables in a data folder, using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self._spark.read.schema(SCHEMAS[name]).parquet(
            f"{self._folder}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream, including files added later."""
        # The file source requires a directory or a glob; a glob also works for a single file.
        pattern = f"{self._folder}/{{{name}.parquet}}"
        return (
            create_file_stream_reader(self._spark)
            .schema(SCHEMAS[name])
            .parquet(pattern)
        )

    def comments(self) -> DataFrame:
        """Read the stored comments and add their timestamp `ts`."""
        return with_comment_time(self.read("forum_comments"))
