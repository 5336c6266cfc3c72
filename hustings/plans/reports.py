"""Jobs that load and report on the snapshots and logs of earlier stream runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hustings.functions.text import clean_for_scoring
from hustings.operators import polarity, reports
from hustings.operators.external_scoring import MAX_BATCH_SIZE, Scorer
from hustings.operators.trend_report import build_trend_digest
from hustings.plans.study import ZONE, lexicon
from hustings.sources import sentiment_log, snapshots
from hustings.sources.models import load_model, save_model
from hustings.sources.report_files import export_trend_report
from hustings.sources.tables import Tables
from hustings.workspace import create_scratch_folder, repartition_small_scan


def _read_snapshots(spark: SparkSession, data: str) -> DataFrame:
    return snapshots.parse_snapshots(Tables(spark, data).read("snapshot_lines"))


def _entries(spark: SparkSession, data: str) -> DataFrame:
    return sentiment_log.parse_log(Tables(spark, data).read("log_lines"))


def snapshot_table_load(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Load the snapshot files into one typed table; reloading a file replaces its rows."""
    output_dir = output or create_scratch_folder(spark, "snapshots")
    snapshots.load_snapshots(Tables(spark, data).read("snapshot_lines"), output_dir)
    return snapshots.get_snapshot_table(spark, output_dir).read()


def sentiment_log_load(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Load the logs into a table of timestamped scores; reloading a log replaces its rows."""
    output_dir = output or create_scratch_folder(spark, "log")
    sentiment_log.load_log(Tables(spark, data).read("log_lines"), output_dir)
    return sentiment_log.get_entry_table(spark, output_dir).read()


def trend_report(
    spark: SparkSession, data: str, *, zone: str = "UTC", output: str | None = None
) -> DataFrame:
    """Export the daily keywords, notable hours and hourly overview, and return the overview."""
    output_dir = output or create_scratch_folder(spark, "report")
    return export_trend_report(
        _read_snapshots(spark, data), _entries(spark, data), output_dir, zone
    )


def local_trend_digest(
    spark: SparkSession, data: str, *, zone: str = ZONE
) -> DataFrame:
    """Summarize daily top keywords, peak hours and hourly sentiment extremes in local time."""
    return build_trend_digest(_read_snapshots(spark, data), _entries(spark, data), zone)


def daily_top_keywords(
    spark: SparkSession, data: str, *, k: int = 10, zone: str = "UTC"
) -> DataFrame:
    """Return the top `k` keywords per day."""
    return reports.daily_top_keywords(_read_snapshots(spark, data), k, zone)


def hourly_rankings(
    spark: SparkSession, data: str, *, k: int | None = None
) -> DataFrame:
    """Rank keywords, hashtags, texts and places within each hour."""
    return reports.hourly_rankings(_read_snapshots(spark, data), k)


def hourly_tweet_volume(spark: SparkSession, data: str) -> DataFrame:
    """Compute hourly tweet volume, including texts that are empty or contain tabs."""
    lines = Tables(spark, data).read("snapshot_lines")
    return reports.hourly_volume(snapshots.parse_counted_lines(lines))


def hourly_sentiment(spark: SparkSession, data: str) -> DataFrame:
    """Compute the hourly mean of the logged scores, weighted by each text's tweet count."""
    return reports.hourly_sentiment(_entries(spark, data))


def hourly_polarity(spark: SparkSession, data: str) -> DataFrame:
    """Rescore all snapshot texts with the lexicon and compute the hourly mean polarity."""
    tables = Tables(spark, data)
    texts = snapshots.parse_counted_lines(
        repartition_small_scan(tables.read("snapshot_lines"))
    )
    return reports.hourly_polarity(texts, lexicon(tables))


def bulk_polarity_report(
    spark: SparkSession,
    data: str,
    scorer: Scorer,
    *,
    batch_size: int = MAX_BATCH_SIZE,
    output: str | None = None,
) -> DataFrame:
    """Compare an external scorer and a trained model on the hourly polarity of all snapshot texts.

    `scorer` takes a list of texts and returns 0 (negative), 2 (neutral) or 4 (positive) for each.
    The model is trained on the annotators' labels and saved to `output`. Where the two polarity
    columns agree, the model can replace the scorer.
    """
    tables = Tables(spark, data)
    model_dir = output or create_scratch_folder(spark, "model")
    examples = polarity.prepare_polarity_examples(
        repartition_small_scan(tables.read("labeled_texts"))
    )
    cleaned = examples.withColumn("text", clean_for_scoring("text"))
    save_model(polarity.train_polarity_model(cleaned), model_dir)
    texts = snapshots.parse_counted_lines(
        repartition_small_scan(tables.read("snapshot_lines"))
    )
    return reports.compare_polarity(
        texts, scorer, load_model(spark, model_dir), batch_size
    )


def peak_hours(spark: SparkSession, data: str, *, k: int = 10) -> DataFrame:
    """Return the `k` busiest hours with their volume, sentiment, and top keywords and hashtags."""
    return reports.peak_hours(
        _read_snapshots(spark, data), hourly_sentiment(spark, data), k
    )


def most_positive_hours(spark: SparkSession, data: str, *, k: int = 5) -> DataFrame:
    """Return the `k` hours of highest logged sentiment, with their top keywords and hashtags."""
    sentiment = hourly_sentiment(spark, data)
    return reports.top_hours_by_sentiment(
        _read_snapshots(spark, data), sentiment, k, positive=True
    )


def most_negative_hours(spark: SparkSession, data: str, *, k: int = 5) -> DataFrame:
    """Return the `k` hours of lowest logged sentiment, with their top keywords and hashtags."""
    sentiment = hourly_sentiment(spark, data)
    return reports.top_hours_by_sentiment(
        _read_snapshots(spark, data), sentiment, k, positive=False
    )


def report_coverage_gaps(spark: SparkSession, data: str) -> DataFrame:
    """Find hour ranges without snapshots or logs, to distinguish missing data from low activity."""
    return reports.find_coverage_gaps(
        _read_snapshots(spark, data), _entries(spark, data)
    )
