"""Jobs that work directly on raw files and live feeds instead of a data folder of tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hustings.operators.mentions import candidate_table
from hustings.operators.sentiment import Lexicon
from hustings.operators.trend_report import build_trend_digest
from hustings.operators.trends import Windows
from hustings.plans.study import COMMUNITY, TERMS, ZONE
from hustings.sources import sentiment_log, snapshots
from hustings.sources.archive import read_comments, validate_archive
from hustings.sources.comment_store import CommentStore
from hustings.sources.corpus import load_corpus
from hustings.sources.csv_files import load_labeled_csv
from hustings.sources.labeling_sheets import load_filled_sheet
from hustings.sources.lines import read_lines, read_numbered_lines
from hustings.sources.mention_volume import MentionVolumeTable
from hustings.sources.models import load_model
from hustings.sources.monthly_table import MonthlyTable
from hustings.sources.report_files import export_trend_report
from hustings.sources.stopwords import build_tweet_stopwords
from hustings.streaming.feed import read_post_stream
from hustings.streaming.rollups import TweetCapture
from hustings.streaming.trend_stream import TrendStream


def load_lines(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read text files as numbered lines, using the schema of the `*_lines` tables."""
    return read_numbered_lines(spark, files)


def load_comments(
    spark: SparkSession, files: Sequence[str], *, strict: bool = False
) -> DataFrame:
    """Read archive files as comments, using the schema of the `forum_comments` table."""
    return read_comments(spark, files, strict)


def ingest_archive(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    months: Sequence[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest monthly files missing from the target table and return a line count reconciliation."""
    table = MonthlyTable(spark, target)
    table.ingest_folder(source, months, strict)
    return table.summary()


def check_archive(spark: SparkSession, files: Sequence[str], output: str) -> DataFrame:
    """Quarantine and list the invalid lines in archive files."""
    return validate_archive(read_numbered_lines(spark, files), output)


def merge_delivery(spark: SparkSession, files: Sequence[str], store: str) -> DataFrame:
    """Upsert archive files into a table that holds the latest version of each comment."""
    comment_store = CommentStore(spark, store)
    comment_store.merge(read_lines(spark, files))
    return comment_store.comments()


def count_new_files(
    spark: SparkSession,
    pattern: str,
    output: str,
    candidates: Sequence[str],
    *,
    community: str = COMMUNITY,
) -> DataFrame:
    """Incrementally update the monthly mention counts from unprocessed archive files."""
    volume_table = MentionVolumeTable(
        spark, output, candidate_table(spark, candidates), community
    )
    volume_table.add_files(pattern)
    return volume_table.totals()


def load_documents(
    spark: SparkSession, root: str, output: str, *, pattern: str = "*.txt"
) -> DataFrame:
    """Load a folder of text files into one table, using each file's subfolder as its class."""
    return load_corpus(spark, root, output, pattern)


def load_labels(
    spark: SparkSession, sheet: str, *, report: str | None = None
) -> DataFrame:
    """Read an annotated CSV of labels and texts, keeping the rows with a valid label."""
    return load_labeled_csv(spark, sheet, report)


def load_annotated_sheet(
    spark: SparkSession, sheet: str, exported_to: str, *, report: str | None = None
) -> DataFrame:
    """Load a completed annotation sheet and map each label back to its text ID.

    `exported_to` is the output folder of the original export. The counts of rows with and without
    a valid label are written to `report`.
    """
    return load_filled_sheet(spark, sheet, exported_to, report)


def classify_texts(
    spark: SparkSession, model: str, table: str, *, text: str = "text"
) -> DataFrame:
    """Batch-score a Parquet table's texts with a saved model, deduplicating identical rows."""
    return load_model(spark, model).predict(spark.read.parquet(table), text)


def load_snapshot_files(
    spark: SparkSession, roots: Sequence[str], table: str
) -> DataFrame:
    """Recursively load the snapshot files under `roots` into a typed table."""
    snapshots.load_snapshots(read_lines(spark, roots), table)
    return snapshots.get_snapshot_table(spark, table).read()


def load_log_files(spark: SparkSession, files: Sequence[str], table: str) -> DataFrame:
    """Load the stream's log files into a table of timestamped sentiment scores."""
    sentiment_log.load_log(read_numbered_lines(spark, files), table)
    return sentiment_log.get_entry_table(spark, table).read()


def follow_trends(
    spark: SparkSession,
    feed: str,
    stop_file: str,
    output: str,
    *,
    terms: Sequence[str] = TERMS,
    length: int = Windows.length,
    slide: int = Windows.slide,
    trigger: str | None = None,
    lexicon: str | None = None,
) -> DataFrame:
    """Stream tweets from a JSON Lines feed and write each window's snapshot files as it closes.

    `length` and `slide` are in seconds. With a `trigger` interval such as `1 minute`, the job runs
    until stopped; otherwise it processes the available data and exits. Given the path of a
    `lexicon` table, it also logs each window's most frequent texts with their sentiment scores.
    """
    job = TrendStream(
        spark,
        output,
        windows=Windows(length, slide),
        stopwords=build_tweet_stopwords(read_lines(spark, stop_file), terms),
        lexicon=Lexicon(spark.read.parquet(lexicon)) if lexicon else None,
    )
    return job.refreshed(read_post_stream(spark, feed, terms), trigger)


def capture_tweets(
    spark: SparkSession,
    feed: str,
    output: str,
    *,
    terms: Sequence[str] = TERMS,
    trigger: str | None = None,
) -> DataFrame:
    """Stream tracked tweets from a JSON Lines feed into a deduplicated table."""
    return TweetCapture(spark, output).refreshed(
        read_post_stream(spark, feed, terms), trigger
    )


def report_trends(
    spark: SparkSession,
    snapshot_root: str,
    logs: str,
    output: str,
    *,
    zone: str = "UTC",
) -> DataFrame:
    """Export the trend report from the stream's snapshot folders and log files."""
    snapshots_df = snapshots.read_snapshots(spark, snapshot_root)
    return export_trend_report(
        snapshots_df, sentiment_log.read_sentiment_log(spark, logs), output, zone
    )


def digest_trends(
    spark: SparkSession, snapshot_root: str, logs: str, *, zone: str = ZONE
) -> DataFrame:
    """Summarize daily trends and notable hours in local time from the snapshots and logs."""
    snapshots_df = snapshots.read_snapshots(spark, snapshot_root)
    return build_trend_digest(
        snapshots_df, sentiment_log.read_sentiment_log(spark, logs), zone
    )
