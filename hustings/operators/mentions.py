"""Candidate mention metrics by time period, subreddit and author.

`candidates` is a table with one row per name in the column `candidate`. A comment mentions a
candidate if its body contains the name (case-sensitive), and counts at most once per candidate.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hustings.functions.expressions import string_table
from hustings.functions.times import is_year_start, utc_month
from hustings.operators.filters import within_years
from hustings.operators.lookups import collect_if_small, require_small
from hustings.operators.ranking import descending_order, top_k_per_group

# Up to this many names, one substring search per name is cheaper than an Aho-Corasick automaton.
MAX_INLINE_NAMES = 64
ANONYMOUS_AUTHORS = ("", "[deleted]")


def candidate_table(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Create a deduplicated `candidates` table from a list of names."""
    return string_table(spark, "candidate", sorted(set(names)))


def known_author() -> Column:
    """Return the comment's author, or null if the account is missing or deleted."""
    return F.when(~F.col("author").isin(*ANONYMOUS_AUTHORS), F.col("author"))


def _aho_corasick_search(candidates: DataFrame) -> Column:
    """Match all candidate names in one pass over the body (Aho and Corasick, 1975)."""
    require_small(candidates, "candidate")
    names = {name for (name,) in candidates.select("candidate").collect()}
    automaton = ahocorasick.Automaton()
    always_matched = names & {""}
    for name in names:
        automaton.add_word(name, name)
    automaton.make_automaton()

    def match_names(body: str) -> list[str]:
        return sorted(always_matched.union(name for _, name in automaton.iter(body)))

    @F.arrow_udf("array<string>")
    def find_names(bodies: pa.Array) -> pa.Array:
        matches = [
            [] if body is None else match_names(body) for body in bodies.to_pylist()
        ]
        return pa.array(matches, pa.list_(pa.string()))

    return find_names(F.make_valid_utf8("body"))


def _build_name_search(candidates: DataFrame) -> tuple[Column, Column]:
    """Return the sorted names found in `body`, and a cheap prefilter with no false negatives."""
    rows = collect_if_small(candidates.select("candidate"), MAX_INLINE_NAMES)
    if rows is None:
        return _aho_corasick_search(candidates), F.col("body").isNotNull()
    conditions = {name: F.col("body").contains(name) for (name,) in sorted(rows)}
    names = F.array(
        *[F.when(condition, name) for name, condition in conditions.items()]
    ).cast("array<string>")
    return F.array_compact(names), reduce(
        operator.or_, conditions.values(), F.lit(False)
    )


def tag_mentions(comments: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row per comment and mentioned `candidate`. Supports streaming DataFrames."""
    names, prefilter = _build_name_search(candidates)
    # Most comments mention no candidate, so drop them at the scan, before any downstream filters.
    return comments.filter(prefilter).withColumn("candidate", F.explode(names))


def with_mentions(comments: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add `mentions`, a sorted and possibly empty array of the candidates a comment mentions."""
    names, _ = _build_name_search(candidates)
    return comments.withColumn("mentions", names)


def explode_mentions_with_total() -> Column:
    """Explode `mentions`, adding one null-candidate row per comment for computing totals."""
    return F.explode(F.array_append("mentions", F.lit(None).cast("string"))).alias(
        "candidate"
    )


def _aggregate_by_candidate_year(
    df: DataFrame, candidates: DataFrame, years: Sequence[int], *agg_exprs: Column
) -> DataFrame:
    """Aggregate by candidate and year, padding each group with a null row so empty ones count 0."""
    all_groups = candidates.select(
        "candidate", F.explode(F.lit(list(years))).alias("year")
    )
    padded = df.unionByName(all_groups, allowMissingColumns=True)
    return padded.groupBy("candidate", "year").agg(*agg_exprs)


def mention_totals(mentions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count all-time `posts` per candidate from `tag_mentions` output, including zero counts."""
    padded = mentions.unionByName(
        candidates.select("candidate"), allowMissingColumns=True
    )
    return padded.groupBy("candidate").agg(F.count("body").alias("posts"))


def yearly_mentions(
    mentions: DataFrame, candidates: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Count comments per year and candidate from `tag_mentions` output, including zero counts.

    `posts` excludes the first second of the year; `calendar_posts` includes it.
    """
    counts = _aggregate_by_candidate_year(
        within_years(mentions, years),
        candidates,
        years,
        F.count_if(~is_year_start("ts")).alias("posts"),
        F.count("ts").alias("calendar_posts"),
    )
    return counts.select("year", "candidate", "posts", "calendar_posts")


def monthly_mentions(mentions: DataFrame) -> DataFrame:
    """Count `posts` per candidate and month from `tag_mentions` output, omitting empty months."""
    timestamped = mentions.filter(F.col("ts").isNotNull())
    grouped = timestamped.groupBy("candidate", utc_month("ts").alias("month"))
    return grouped.agg(F.count("*").alias("posts"))


def entity_series(yearly_counts: DataFrame, candidate: str) -> DataFrame:
    """Filter a yearly table to one candidate, sorted by ascending year."""
    return yearly_counts.filter(F.col("candidate") == candidate).orderBy("year")


def mention_trend(yearly_counts: DataFrame) -> DataFrame:
    """Compute the year-over-year `change` and its `direction` from `yearly_mentions` output."""
    window = Window.partitionBy("candidate").orderBy("year")
    change = F.col("posts") - F.lag("posts").over(window)
    direction = (
        F.when(change > 0, "rising")
        .when(change < 0, "declining")
        .when(change == 0, "flat")
    )
    return yearly_counts.select(
        "candidate",
        "year",
        "posts",
        change.alias("change"),
        direction.alias("direction"),
    )


def _share_of_overall(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute `posts` as a percentage of the group total, stored in the null-candidate row.

    Each group has at most one row per candidate.
    """
    total_posts = F.max(
        F.when(F.col("candidate").isNull(), F.col("posts")).otherwise(0)
    )
    return (
        counts.withColumn(
            "community_posts", total_posts.over(Window.partitionBy(*group_cols))
        )
        .filter(F.col("candidate").isNotNull())
        .withColumn("percent", F.try_divide(100 * F.col("posts"), "community_posts"))
    )


def mention_share(comments: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute each candidate's `posts` and their `percent` of all `community_posts`."""
    exploded = with_mentions(comments, candidates).select(
        explode_mentions_with_total(), F.lit(1).alias("one")
    )
    padded = exploded.unionByName(
        candidates.select("candidate"), allowMissingColumns=True
    )
    return _share_of_overall(
        padded.groupBy("candidate").agg(F.count("one").alias("posts")), []
    )


def top_communities(comments: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return each candidate's top `k` subreddits by mentions, with the share of their posts."""
    counts = (
        with_mentions(comments.dropna(subset="subreddit"), candidates)
        .select("subreddit", explode_mentions_with_total())
        .groupBy("subreddit", "candidate")
        .agg(F.count("*").alias("posts"))
    )
    shares = _share_of_overall(counts, ["subreddit"])
    return top_k_per_group(
        shares, ["candidate"], descending_order("posts", "subreddit"), k
    )


def co_mentions(
    comments: DataFrame, candidates: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Count comments per year and candidate pair that mention both (`together`) or `either`."""
    # Pre-aggregate by mention set so that pairs are generated once per distinct set.
    mention_set_counts = (
        with_mentions(within_years(comments, years), candidates)
        .groupBy("year", "mentions")
        .count()
    )
    candidate_a = F.col("candidate_a")
    candidate_b = F.col("candidate_b")
    pairs = (
        mention_set_counts.withColumn("candidate_a", F.explode_outer("mentions"))
        .withColumn(
            "candidate_b",
            F.explode(F.filter("mentions", lambda name: name >= candidate_a)),
        )
        .groupBy("year", "candidate_a", "candidate_b")
        .agg(F.sum("count").alias("together"))
    )
    # Each self-pair holds that candidate's total mention count.
    candidate_total = F.max(F.when(candidate_a == candidate_b, F.col("together")))
    union_count = (
        candidate_total.over(Window.partitionBy("year", candidate_a))
        + candidate_total.over(Window.partitionBy("year", candidate_b))
        - F.col("together")
    )
    return (
        pairs.withColumn("either", union_count)
        .filter(candidate_a < candidate_b)
        .withColumn("overlap", F.col("together") / F.col("either"))
    )


def yearly_unique_authors(
    mentions: DataFrame, candidates: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Compute exact distinct counts of known `authors` per candidate and year, including zeros."""
    author_count = F.count_distinct(known_author()).alias("authors")
    return _aggregate_by_candidate_year(
        within_years(mentions, years), candidates, years, author_count
    )


def author_retention(
    mentions: DataFrame, candidates: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Count total, new and retained (active the previous year) authors per candidate and year."""
    author_years = (
        within_years(mentions, years)
        .filter(known_author().isNotNull())
        .groupBy("candidate", "author")
        .agg(F.collect_set("year").alias("active"))
        .withColumn("year", F.explode("active"))
    )
    return _aggregate_by_candidate_year(
        author_years,
        candidates,
        years,
        F.count("author").alias("authors"),
        F.count_if(F.array_min("active") == F.col("year")).alias("new_authors"),
        F.count_if(F.array_contains("active", F.col("year") - 1)).alias(
            "retained_authors"
        ),
    )
