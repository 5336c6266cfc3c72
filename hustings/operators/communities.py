"""Community size and growth metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.expressions import literal_table
from hustings.functions.predicates import contains_all
from hustings.functions.times import utc_month
from hustings.operators.filters import filter_terms, filter_topic
from hustings.operators.ranking import descending_order, top_k, with_totals


def count_posts(posts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count rows as `posts`, overall or per group."""
    return posts.groupBy(*group_cols).agg(F.count("*").alias("posts"))


def count_distinct_keys(
    df: DataFrame, key_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the row count as `posts` and the exact distinct count of `key_col` as `keys`."""
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("posts"), F.count_distinct(key_col).alias("keys")
    )


def community_ranking(comments: DataFrame, k: int) -> DataFrame:
    """Return the `k` largest communities, with the total comment and community counts."""
    sizes = count_posts(comments, ["subreddit"])
    totals = sizes.agg(
        F.sum("posts").alias("total_posts"), F.count("subreddit").alias("communities")
    )
    # Sort the null subreddit last and drop it after the limit. Filtering it first would give
    # the ranking and the totals different query plans, and each would scan the comments.
    is_null = F.col("subreddit").isNull()
    largest = top_k(
        sizes, [is_null, *descending_order("posts", "subreddit")], k
    ).filter(~is_null)
    return with_totals(largest, totals)


def topic_communities(
    comments: DataFrame, terms: Sequence[str], k: int, match_community: bool = True
) -> DataFrame:
    """Return the top `k` communities by on-topic `posts`; `body_posts` counts those with all terms.

    With `match_community`, a comment is also on topic if its community name contains any term.
    """
    topic_filter = filter_topic if match_community else filter_terms
    counts = (
        topic_filter(comments.dropna(subset="subreddit"), terms)
        .groupBy("subreddit")
        .agg(
            F.count("*").alias("posts"),
            F.count_if(contains_all("body", terms)).alias("body_posts"),
        )
    )
    return top_k(counts, descending_order("posts", "subreddit"), k)


def monthly_growth(
    comments: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return `posts` and the month-over-month `growth` rate for every month in the range."""
    start = first_month.replace(day=1)
    end = last_month.replace(day=1)
    month_range = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 MONTH"))
    months = literal_table(comments.sparkSession, F.explode(month_range).alias("month"))
    volume = (
        comments.select("ts", utc_month("ts").alias("month"))
        .filter(F.col("month").between(start, end))
        .unionByName(months, allowMissingColumns=True)
        .groupBy("month")
        .agg(F.count("ts").alias("posts"))
    )
    # The unpartitioned window is safe because there is only one row per month.
    previous_posts = F.lag("posts").over(Window.orderBy("month"))
    growth = F.try_divide(F.col("posts") - previous_posts, previous_posts)
    return volume.withColumns({"previous_posts": previous_posts, "growth": growth})
