"""Streaming jobs that process all available data in the input tables and then stop.

When rerun with the same `output`, a job resumes from its checkpoint and reads only new files.
To run a job continuously, start its class in `hustings.streaming`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hustings.functions.times import DAY, HOUR, MINUTE
from hustings.operators import reports, trends
from hustings.operators.filters import filter_by_tracked_terms
from hustings.operators.trends import Windows
from hustings.plans.study import TERMS, YEARS, lexicon
from hustings.sources.report_files import export_trend_report
from hustings.sources.stopwords import build_tweet_stopwords
from hustings.sources.tables import Tables, with_comment_time
from hustings.streaming import rollups, stateful, windows
from hustings.streaming.trend_stream import LOGGED_TEXTS, TrendLog, TrendStream
from hustings.workspace import create_scratch_folder, repartition_small_scan


def _stream_tracked_tweets(
    spark: SparkSession, data: str, terms: Sequence[str]
) -> DataFrame:
    return filter_by_tracked_terms(Tables(spark, data).stream("tweets"), terms)


def _read_stopwords(spark: SparkSession, data: str, terms: Sequence[str]) -> DataFrame:
    return build_tweet_stopwords(Tables(spark, data).read("stopword_lines"), terms)


def _folder(spark: SparkSession, output: str | None) -> str:
    return output or create_scratch_folder(spark, "stream")


def trend_stream(
    spark: SparkSession,
    data: str,
    *,
    terms: Sequence[str] = TERMS,
    length: int = Windows.length,
    slide: int = Windows.slide,
    trigger: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Count keywords, places, texts and hashtags in sliding windows, and save their snapshots."""
    job = TrendStream(
        spark,
        _folder(spark, output),
        windows=Windows(length, slide),
        stopwords=_read_stopwords(spark, data, terms),
    )
    return job.refreshed(_stream_tracked_tweets(spark, data, terms), trigger)


def trend_log_stream(
    spark: SparkSession,
    data: str,
    *,
    terms: Sequence[str] = TERMS,
    k: int = LOGGED_TEXTS,
    output: str | None = None,
) -> DataFrame:
    """Score each window's `k` most frequent texts and write them to the log."""
    job = TrendLog(
        spark,
        _folder(spark, output),
        stopwords=_read_stopwords(spark, data, terms),
        lexicon=lexicon(Tables(spark, data)),
        k=k,
    )
    return job.refreshed(_stream_tracked_tweets(spark, data, terms))


def stream_to_peak_hours(
    spark: SparkSession,
    data: str,
    *,
    terms: Sequence[str] = TERMS,
    k: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Stream tweets into hourly snapshots and return the busiest hours with their top hashtags."""
    job = TrendStream(
        spark,
        _folder(spark, output),
        windows=Windows(HOUR, HOUR),
        kinds=("tweets", "hashtags"),
    )
    job.run(_stream_tracked_tweets(spark, data, terms))
    snapshots = job.saved_snapshots()
    peaks = reports.with_hourly_top_items(
        reports.busiest_hours(snapshots, k), snapshots, k, ["hashtags"]
    )
    return peaks.withColumnRenamed("hour", "window_end")


def stream_to_trend_report(
    spark: SparkSession,
    data: str,
    *,
    terms: Sequence[str] = TERMS,
    output: str | None = None,
    report_output: str | None = None,
) -> DataFrame:
    """Stream tweets into snapshot and log files, then export the full trend report.

    For exact totals, uses one-hour tumbling windows and counts each tweet once, with or without
    hashtags.
    """
    job = TrendStream(
        spark,
        _folder(spark, output),
        windows=Windows(HOUR, HOUR),
        per_hashtag=False,
        stopwords=_read_stopwords(spark, data, terms),
        lexicon=lexicon(Tables(spark, data)),
    )
    job.run(_stream_tracked_tweets(spark, data, terms))
    report_dir = report_output or create_scratch_folder(spark, "report")
    return export_trend_report(job.saved_snapshots(), job.logged_entries(), report_dir)


def trend_backfill(
    spark: SparkSession,
    data: str,
    *,
    terms: Sequence[str] = TERMS,
    length: int = DAY,
    slide: int = 6 * HOUR,
) -> DataFrame:
    """Backfill trends from stored tweets in one batch by event time, counting each tweet once."""
    tweets = filter_by_tracked_terms(
        repartition_small_scan(Tables(spark, data).read("tweets")), terms
    )
    event_windows = Windows(length, slide, time="ts")
    panes = trends.pane_counts(
        tweets, event_windows, _read_stopwords(spark, data, terms), per_hashtag=False
    )
    return trends.window_counts(panes, event_windows)


def stream_top_hashtags(
    spark: SparkSession,
    data: str,
    *,
    terms: Sequence[str] = TERMS,
    k: int = 200,
    output: str | None = None,
) -> DataFrame:
    """Maintain the top `k` hashtags per event-time window, updating them as late tweets arrive."""
    job = windows.TopHashtags(
        spark, _folder(spark, output), windows=Windows(time="ts"), k=k
    )
    return job.refreshed(_stream_tracked_tweets(spark, data, terms))


def stream_top_places(
    spark: SparkSession,
    data: str,
    *,
    terms: Sequence[str] = TERMS,
    k: int = 200,
    output: str | None = None,
) -> DataFrame:
    """Return the top `k` places per window by tweet count, including tweets without hashtags."""
    job = windows.TopPlaces(spark, _folder(spark, output), k=k)
    return job.refreshed(_stream_tracked_tweets(spark, data, terms))


def stream_window_cardinalities(
    spark: SparkSession,
    data: str,
    *,
    terms: Sequence[str] = TERMS,
    output: str | None = None,
) -> DataFrame:
    """Compute exact distinct counts of hashtags, places, keywords and texts per window."""
    stopwords = _read_stopwords(spark, data, terms)
    job = windows.WindowCardinalities(
        spark, _folder(spark, output), stopwords=stopwords
    )
    return job.refreshed(_stream_tracked_tweets(spark, data, terms))


def approx_window_cardinalities(
    spark: SparkSession,
    data: str,
    *,
    terms: Sequence[str] = TERMS,
    output: str | None = None,
) -> DataFrame:
    """Estimate distinct counts of texts, hashtags and accounts per window in bounded memory."""
    job = windows.ApproxCardinalities(spark, _folder(spark, output))
    return job.refreshed(_stream_tracked_tweets(spark, data, terms))


def stream_closed_windows(
    spark: SparkSession,
    data: str,
    *,
    terms: Sequence[str] = TERMS,
    max_delay: int = 10 * MINUTE,
    output: str | None = None,
) -> DataFrame:
    """Write each window's final trend counts once, `max_delay` seconds after its end.

    Tweets that arrive after this cutoff are written to the `late` subfolder.
    """
    job = windows.FinalWindows(
        spark,
        _folder(spark, output),
        stopwords=_read_stopwords(spark, data, terms),
        max_delay=max_delay,
    )
    return job.refreshed(_stream_tracked_tweets(spark, data, terms))


def stream_hourly_keywords(
    spark: SparkSession,
    data: str,
    *,
    terms: Sequence[str] = TERMS,
    max_delay: int = 10 * MINUTE,
    output: str | None = None,
) -> DataFrame:
    """Compute exact keyword counts per event-time hour, storing late tweets separately."""
    job = rollups.HourlyKeywords(
        spark,
        _folder(spark, output),
        stopwords=_read_stopwords(spark, data, terms),
        max_delay=max_delay,
    )
    return job.refreshed(_stream_tracked_tweets(spark, data, terms))


def stream_tweet_capture(
    spark: SparkSession,
    data: str,
    *,
    terms: Sequence[str] = TERMS,
    output: str | None = None,
) -> DataFrame:
    """Write tracked tweets to a table, deduplicating redelivered tweets."""
    job = rollups.TweetCapture(spark, _folder(spark, output))
    return job.refreshed(_stream_tracked_tweets(spark, data, terms))


def stream_classified_tweets(
    spark: SparkSession,
    data: str,
    *,
    terms: Sequence[str] = TERMS,
    output: str | None = None,
) -> DataFrame:
    """Classify incoming tweets with a model trained on labeled texts, and count them by hour."""
    job = rollups.ClassifiedTweets(spark, _folder(spark, output))
    job.train_once(repartition_small_scan(Tables(spark, data).read("labeled_texts")))
    return job.refreshed(_stream_tracked_tweets(spark, data, terms))


def stream_daily_keyword_rollup(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Incrementally aggregate keyword snapshots into daily totals, regardless of arrival order."""
    job = rollups.DailyKeywords(spark, _folder(spark, output))
    return job.refreshed(Tables(spark, data).stream("snapshot_lines"))


def stream_candidate_mentions(
    spark: SparkSession,
    data: str,
    *,
    years: Sequence[int] = YEARS,
    output: str | None = None,
) -> DataFrame:
    """Maintain running mention and author counts per candidate and year as comments arrive."""
    tables = Tables(spark, data)
    job = stateful.MentionTotals(
        spark, _folder(spark, output), candidates=tables.read("candidates"), years=years
    )
    return job.refreshed(with_comment_time(tables.stream("forum_comments")))
