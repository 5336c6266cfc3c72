"""Build the trend report: an hourly overview and the rankings derived from it."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.times import hour_ending_label, local_day
from hustings.operators import reports
from hustings.operators.ranking import (
    descending_order,
    format_ranked_list,
    top_k,
    top_k_per_group,
)
from hustings.workspace import checkpoint

_TOP_ITEM_COLUMNS = {
    "keywords": "top_keyword",
    "hashtags": "top_hashtag",
    "places": "top_place",
}
_LISTED_KINDS = ("keywords", "hashtags")
_FILL_DEFAULTS = {"volume": 0, "sentiment": 0.0}


class TrendReport(NamedTuple):
    """The sections of the report, each sorted for display."""

    overview: DataFrame
    daily_top_keywords: DataFrame
    peak_hours: DataFrame
    most_positive_hours: DataFrame
    most_negative_hours: DataFrame


def _value_if_top_k(kind: str, k: int, value_col: str = "item") -> Column:
    return F.when((F.col("kind") == kind) & (F.col("rank") <= k), F.col(value_col))


def _top_lists_struct(k: int) -> Column:
    return F.struct(
        *[
            format_ranked_list(_value_if_top_k(kind, k)).alias(kind)
            for kind in _LISTED_KINDS
        ]
    )


def _build_hourly_summary(
    hourly_counts: DataFrame,
    log_entries: DataFrame,
    zone: str,
    top_n: int,
    sentiment_n: int,
) -> DataFrame:
    """Return one row per hour with all the metrics and top-item lists that the report needs."""
    return checkpoint(
        reports.hourly_rankings(hourly_counts, max(top_n, sentiment_n), zone)
        .groupBy("hour")
        .agg(
            F.max(_value_if_top_k("tweets", 1, "n")).alias("volume"),
            *[
                F.max(_value_if_top_k(kind, 1)).alias(name)
                for kind, name in _TOP_ITEM_COLUMNS.items()
            ],
            _top_lists_struct(top_n).alias("peak_lists"),
            _top_lists_struct(sentiment_n).alias("extreme_lists"),
        )
        .join(reports.hourly_sentiment(log_entries, zone), "hour", "full")
    )


def _rank_notable_hours(
    summary: DataFrame, label: Column, top_n: int, sentiment_n: int
) -> list[DataFrame]:
    """Return rankings of the busiest, most positive and most negative hours."""
    rankings = [
        (
            top_k(
                summary.dropna(subset="volume"),
                descending_order("volume", "hour"),
                top_n,
            ),
            "peak_lists.*",
        ),
        (
            reports.rank_by_sentiment(summary, sentiment_n, positive=True),
            "extreme_lists.*",
        ),
        (
            reports.rank_by_sentiment(summary, sentiment_n, positive=False),
            "extreme_lists.*",
        ),
    ]
    cols = ["rank", "hour", label.alias("label"), "volume", "sentiment"]
    return [
        ranked.select(*cols, list_cols).fillna(_FILL_DEFAULTS)
        for ranked, list_cols in rankings
    ]


def build_trend_report(
    snapshots: DataFrame,
    log_entries: DataFrame,
    zone: str = "UTC",
    top_n: int = 10,
    sentiment_n: int = 5,
) -> TrendReport:
    """Build the report for a time zone, scanning the snapshots and log entries once each.

    `top_n` is the length of the daily and peak-hour rankings, and `sentiment_n` is the length of
    the rankings for the most positive and most negative hours.
    """
    hourly_counts = reports.aggregate_snapshots_by_hour(snapshots, zone=zone)
    summary = _build_hourly_summary(
        hourly_counts, log_entries, zone, top_n, sentiment_n
    )
    overview = summary.select(
        "hour", "volume", "sentiment", *_TOP_ITEM_COLUMNS.values()
    )
    rankings = _rank_notable_hours(
        summary, hour_ending_label("hour", zone), top_n, sentiment_n
    )
    return TrendReport(
        overview.fillna(_FILL_DEFAULTS).orderBy("hour"),
        reports.daily_top_keywords(hourly_counts, top_n, zone).orderBy("day", "rank"),
        *(ranking.orderBy("rank") for ranking in rankings),
    )


def _build_daily_summary(hourly_counts: DataFrame, zone: str, top_n: int) -> DataFrame:
    """Return the top keywords and hashtags for each day that has keywords, ranked oldest first."""
    daily_counts = (
        hourly_counts.filter(F.col("kind").isin(*_LISTED_KINDS))
        .groupBy(local_day("window_end", zone).alias("day"), "kind", "item")
        .agg(F.sum("n").alias("n"))
    )
    top_items = top_k_per_group(
        daily_counts, ["day", "kind"], descending_order("n", "item"), top_n
    )
    summary = (
        top_items.groupBy("day")
        .agg(_top_lists_struct(top_n).alias("lists"))
        .filter("lists.keywords != ''")
    )
    # The unpartitioned window is safe because there is only one row per day.
    rank = F.row_number().over(Window.orderBy("day")).alias("rank")
    return summary.select(rank, F.col("day").cast("string").alias("label"), "lists.*")


def build_trend_digest(
    snapshots: DataFrame,
    log_entries: DataFrame,
    zone: str,
    top_n: int = 10,
    sentiment_n: int = 5,
) -> DataFrame:
    """Build the report for a time zone as a single DataFrame keyed by `section` and `rank`.

    The sections are `days` and the `busiest`, most `positive` and most `negative` hours. A row has
    a `label`, its volume or sentiment as `value`, and its top `keywords` and `hashtags`. Data
    saved in an hour describes the previous hour, so the hour starting at 01:00 is labelled
    `12am-1am`; the label uses the date on which the data was saved.
    """
    hourly_counts = reports.aggregate_snapshots_by_hour(
        snapshots, [*_LISTED_KINDS, "tweets"], zone
    )
    summary = _build_hourly_summary(
        hourly_counts, log_entries, zone, top_n, sentiment_n
    )
    label = hour_ending_label("hour", zone, dated_by_end=True)
    busiest, positive, negative = _rank_notable_hours(
        summary, label, top_n, sentiment_n
    )

    def build_section(name: str, df: DataFrame, value: Column) -> DataFrame:
        cols = (
            F.lit(name).alias("section"),
            "rank",
            "label",
            value.cast("double").alias("value"),
        )
        return df.select(*cols, *_LISTED_KINDS).fillna("", _LISTED_KINDS)

    sections = [
        build_section(
            "days", _build_daily_summary(hourly_counts, zone, top_n), F.lit(None)
        ),
        build_section("busiest", busiest, F.col("volume")),
        build_section("positive", positive, F.col("sentiment")),
        build_section("negative", negative, F.col("sentiment")),
    ]
    return reduce(DataFrame.unionByName, sections)
