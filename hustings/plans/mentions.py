"""Jobs that analyze candidate mentions by volume, community and author."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hustings.operators import mentions
from hustings.operators.filters import filter_community
from hustings.plans.study import COMMUNITY, YEARS, all_mentions, community_mentions
from hustings.sources.tables import Tables


def yearly_mentions(
    spark: SparkSession,
    data: str,
    *,
    community: str = COMMUNITY,
    years: Sequence[int] = YEARS,
) -> DataFrame:
    """Count a community's comments that mention each candidate, per year."""
    tables = Tables(spark, data)
    mentions_df = community_mentions(tables, community)
    volume = mentions.yearly_mentions(mentions_df, tables.read("candidates"), years)
    return volume.orderBy("year", "candidate")


def mention_trend(
    spark: SparkSession,
    data: str,
    *,
    community: str = COMMUNITY,
    years: Sequence[int] = YEARS,
    candidate: str | None = None,
) -> DataFrame:
    """Compute the year-over-year change in mentions, for all candidates or a single one."""
    trend = mentions.mention_trend(
        yearly_mentions(spark, data, community=community, years=years)
    )
    return trend if candidate is None else mentions.entity_series(trend, candidate)


def mention_share(
    spark: SparkSession, data: str, *, community: str = COMMUNITY
) -> DataFrame:
    """Return each candidate's all-time mention count and percentage of a community's comments."""
    tables = Tables(spark, data)
    comments = filter_community(tables.comments(), community)
    return mentions.mention_share(comments, tables.read("candidates"))


def yearly_unique_authors(
    spark: SparkSession,
    data: str,
    *,
    community: str = COMMUNITY,
    years: Sequence[int] = YEARS,
) -> DataFrame:
    """Count the distinct authors in a community who mention each candidate, per year."""
    tables = Tables(spark, data)
    mentions_df = community_mentions(tables, community)
    return mentions.yearly_unique_authors(mentions_df, tables.read("candidates"), years)


def candidate_author_retention(
    spark: SparkSession, data: str, *, years: Sequence[int] = YEARS
) -> DataFrame:
    """Count new and retained authors per candidate and year."""
    tables = Tables(spark, data)
    return mentions.author_retention(
        all_mentions(tables), tables.read("candidates"), years
    )


def candidate_co_mentions(
    spark: SparkSession,
    data: str,
    *,
    community: str = COMMUNITY,
    years: Sequence[int] = YEARS,
) -> DataFrame:
    """Count how often each pair of candidates is mentioned in the same comment, per year."""
    tables = Tables(spark, data)
    comments = filter_community(tables.comments(), community)
    return mentions.co_mentions(comments, tables.read("candidates"), years)


def candidate_top_communities(
    spark: SparkSession, data: str, *, k: int = 100
) -> DataFrame:
    """Return each candidate's top `k` communities by mentions, with the mention share in each."""
    tables = Tables(spark, data)
    return mentions.top_communities(tables.comments(), tables.read("candidates"), k)
