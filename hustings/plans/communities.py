"""Jobs that analyze the forum's communities."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from hustings.functions.times import utc_month
from hustings.operators import communities
from hustings.operators.filters import filter_community, filter_time_range
from hustings.plans.study import COMMUNITY, FIRST_MONTH, LAST_MONTH, TERMS
from hustings.sources.extracts import materialize_subset, read_subset
from hustings.sources.tables import Tables
from hustings.workspace import create_scratch_folder


def community_ranking(spark: SparkSession, data: str, *, k: int = 100) -> DataFrame:
    """Return the `k` largest communities, with the overall comment and community counts."""
    return communities.community_ranking(Tables(spark, data).comments(), k)


def monthly_communities(spark: SparkSession, data: str) -> DataFrame:
    """Return exact comment and active community counts per month (null month if undated)."""
    comments = Tables(spark, data).comments().withColumn("month", utc_month("ts"))
    counts = communities.count_distinct_keys(comments, "subreddit", ["month"])
    return counts.withColumnRenamed("keys", "communities")


def topic_communities(
    spark: SparkSession, data: str, *, terms: Sequence[str] = TERMS, k: int = 100
) -> DataFrame:
    """Return the `k` communities with the most comments on a topic."""
    return communities.topic_communities(Tables(spark, data).comments(), terms, k)


def monthly_growth(
    spark: SparkSession,
    data: str,
    *,
    community: str = "datascience",
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
) -> DataFrame:
    """Compute a community's monthly comment volume and month-over-month growth."""
    comments = filter_community(Tables(spark, data).comments(), community)
    return communities.monthly_growth(comments, first_month, last_month)


def community_time_slice(
    spark: SparkSession,
    data: str,
    *,
    community: str = COMMUNITY,
    start: datetime = datetime(2012, 1, 1, tzinfo=UTC),
    end: datetime = datetime(2013, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Return comments in `community` (case-insensitive) strictly between `start` and `end`."""
    comments = filter_community(
        Tables(spark, data).comments(), community, ignore_case=True
    )
    return filter_time_range(comments, start, end).select(
        "id", "subreddit", "author", "ts", "body"
    )


def politics_subset_table(
    spark: SparkSession,
    data: str,
    *,
    community: str = COMMUNITY,
    output: str | None = None,
) -> DataFrame:
    """Save one community as a table partitioned by year, so later jobs avoid an archive scan."""
    folder = output or create_scratch_folder(spark, "subset")
    materialize_subset(
        filter_community(Tables(spark, data).comments(), community), folder
    )
    return read_subset(spark, folder).select(
        "id", "author", "created_utc", "body", "year"
    )
