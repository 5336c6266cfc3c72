"""Hashtag trend jobs and graph analysis of hashtags, replies and retweets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hustings.operators import hashtag_graph, retweet_graph, trends
from hustings.operators.filters import filter_by_tracked_terms
from hustings.operators.reply_graph import compute_reply_reach
from hustings.operators.retweet_spread import compute_retweet_spread
from hustings.plans.study import COMMUNITY, TERMS, community_mentions
from hustings.sources.tables import Tables


def hashtag_rows(spark: SparkSession, data: str) -> DataFrame:
    """Explode tweets into one row per hashtag, with the tweet's place and lowercased text."""
    return trends.explode_hashtags(Tables(spark, data).read("tweets"))


def rising_hashtags(
    spark: SparkSession, data: str, *, terms: Sequence[str] = TERMS, k: int = 10
) -> DataFrame:
    """Return the top `k` hashtags per hour by hour-over-hour increase in count."""
    return trends.rising_hashtags(
        filter_by_tracked_terms(Tables(spark, data).read("tweets"), terms), k
    )


def hashtag_clusters(spark: SparkSession, data: str) -> DataFrame:
    """Find the connected components of the hashtag co-occurrence graph."""
    return hashtag_graph.hashtag_clusters(Tables(spark, data).read("tweets"))


def retweet_influence(
    spark: SparkSession, data: str, *, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Rank accounts by PageRank on the retweet graph."""
    return retweet_graph.retweet_influence(
        Tables(spark, data).read("tweets"), damping, tolerance
    )


def retweet_spread(
    spark: SparkSession, data: str, *, terms: Sequence[str] = TERMS
) -> DataFrame:
    """Compute the retweet count, spread timing and peak hour of each retweeted on-topic text."""
    return compute_retweet_spread(
        filter_by_tracked_terms(Tables(spark, data).read("tweets"), terms)
    )


def mention_reply_reach(
    spark: SparkSession, data: str, *, community: str = COMMUNITY
) -> DataFrame:
    """Count the replies to each candidate's mentions at every thread depth."""
    tables = Tables(spark, data)
    return compute_reply_reach(tables.comments(), community_mentions(tables, community))
