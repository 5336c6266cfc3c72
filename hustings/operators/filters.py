"""Row filters for comments and tweets."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.predicates import contains_all, contains_any, contains_any_word
from hustings.functions.times import utc_year


def filter_community(
    comments: DataFrame, name: str, ignore_case: bool = False
) -> DataFrame:
    """Keep comments whose community name equals `name`."""
    if ignore_case:
        return comments.filter(F.lower("subreddit") == name.lower())
    return comments.filter(F.col("subreddit") == name)


def filter_community_like(comments: DataFrame, part: str) -> DataFrame:
    """Keep comments whose community name contains `part` (case-sensitive)."""
    return comments.filter(F.col("subreddit").contains(part))


def filter_phrase(comments: DataFrame, phrase: str) -> DataFrame:
    """Keep comments whose body contains `phrase` (case-sensitive)."""
    return comments.filter(F.col("body").contains(phrase))


def filter_terms(comments: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Keep comments whose body contains every term, in any order (case-insensitive)."""
    return comments.filter(contains_all("body", terms))


def filter_topic(comments: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Keep comments whose body contains every term or whose community name contains any term."""
    return comments.filter(
        contains_any("subreddit", terms) | contains_all("body", terms)
    )


def filter_by_tracked_terms(tweets: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Keep tweets that contain any of the terms as a whole word."""
    return tweets.filter(contains_any_word("text", terms))


def _timestamp_literal(bound: datetime) -> Column:
    return F.lit(bound if bound.tzinfo else bound.replace(tzinfo=UTC))


def filter_time_range(
    posts: DataFrame, start: datetime, end: datetime, include_start: bool = False
) -> DataFrame:
    """Keep posts with `ts` between the bounds, exclusive by default. Naive datetimes are UTC."""
    ts = F.col("ts")
    after_start = (
        ts >= _timestamp_literal(start)
        if include_start
        else ts > _timestamp_literal(start)
    )
    return posts.filter(after_start & (ts < _timestamp_literal(end)))


def within_years(posts: DataFrame, years: Sequence[int]) -> DataFrame:
    """Keep posts from the given calendar years and add a `year` column."""
    return posts.withColumn("year", utc_year("ts")).filter(
        F.col("year").isin(list(years))
    )
