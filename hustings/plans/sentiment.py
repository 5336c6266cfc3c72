"""Jobs that score the sentiment of comments and tweets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.text import clean_for_scoring
from hustings.functions.times import utc_day, utc_month
from hustings.functions.tweets import place_label
from hustings.operators.external_scoring import (
    MAX_BATCH_SIZE,
    Scorer,
    cue_word_scorer,
    score_externally,
)
from hustings.operators.filters import (
    filter_phrase,
    filter_terms,
    filter_by_tracked_terms,
    within_years,
)
from hustings.operators.sentiment import (
    score_sentiment,
    score_targeted,
    summarize_sentiment,
)
from hustings.plans.study import (
    COMMUNITY,
    TERMS,
    YEARS,
    all_mentions,
    community_mentions,
    lexicon,
)
from hustings.sources.extracts import write_timeline
from hustings.sources.snapshots import parse_counted_lines
from hustings.sources.tables import Tables
from hustings.workspace import create_scratch_folder, repartition_small_scan

_COUNTS = ("posts", "positive", "negative")


def comment_sentiment(spark: SparkSession, data: str) -> DataFrame:
    """Compute the polarity and sentiment score of every comment in the archive."""
    tables = Tables(spark, data)
    scored = score_sentiment(
        repartition_small_scan(tables.comments()), "body", lexicon(tables)
    )
    return scored.select("id", "polarity", "score")


def sentiment_timeline(
    spark: SparkSession,
    data: str,
    *,
    terms: Sequence[str] = TERMS,
    texts_output: str | None = None,
    scores_output: str | None = None,
) -> DataFrame:
    """Score on-topic comments and write them chronologically, with and without their text."""
    tables = Tables(spark, data)
    return write_timeline(
        filter_terms(tables.comments(), terms),
        lexicon(tables),
        texts_output or f"{create_scratch_folder(spark, 'timeline')}/texts",
        scores_output or f"{create_scratch_folder(spark, 'timeline')}/scores",
    )


def phrase_targeted_sentiment(
    spark: SparkSession, data: str, *, phrase: str = " linux "
) -> DataFrame:
    """Score targeted sentiment toward `phrase` in the comments that contain it."""
    tables = Tables(spark, data)
    comments = filter_phrase(tables.comments(), phrase)
    scored = score_targeted(comments, "body", phrase.strip(), lexicon(tables))
    return scored.select("id", "body", "sentiment", "score")


def candidate_targeted_sentiment(spark: SparkSession, data: str) -> DataFrame:
    """Score sentiment per comment and mentioned candidate, using sentences with the surname."""
    tables = Tables(spark, data)
    surname = F.substring_index("candidate", " ", -1)
    scored = score_targeted(all_mentions(tables), "body", surname, lexicon(tables))
    return scored.select("id", "candidate", "sentiment", "score")


def candidate_monthly_sentiment(
    spark: SparkSession, data: str, *, community: str = COMMUNITY
) -> DataFrame:
    """Aggregate a community's comment sentiment by mentioned candidate and month."""
    tables = Tables(spark, data)
    mentions = community_mentions(tables, community).dropna(subset="ts")
    scored = score_sentiment(mentions, "body", lexicon(tables))
    summary = summarize_sentiment(scored, ["candidate", utc_month("ts").alias("month")])
    return summary.select("candidate", "month", *_COUNTS, "mean_score")


def community_yearly_sentiment(
    spark: SparkSession, data: str, *, years: Sequence[int] = YEARS
) -> DataFrame:
    """Compute the mean polarity per community and year."""
    tables = Tables(spark, data)
    comments = within_years(repartition_small_scan(tables.comments()), years).dropna(
        subset="subreddit"
    )
    scored = score_sentiment(comments, "body", lexicon(tables))
    summary = summarize_sentiment(scored, ["subreddit", "year"])
    return summary.select("subreddit", "year", *_COUNTS, "mean_polarity")


def place_sentiment(
    spark: SparkSession, data: str, *, terms: Sequence[str] = TERMS
) -> DataFrame:
    """Compute the volume and mean polarity of tracked tweets per place and day."""
    tables = Tables(spark, data)
    tweets = filter_by_tracked_terms(
        repartition_small_scan(tables.read("tweets")), terms
    )
    scored = score_sentiment(tweets, "text", lexicon(tables))
    summary = summarize_sentiment(
        scored, [place_label().alias("place"), utc_day("ts").alias("day")]
    )
    return summary.select("place", "day", *_COUNTS, "mean_polarity")


def external_scorer_batches(
    spark: SparkSession,
    data: str,
    *,
    scorer: Scorer | None = None,
    batch_size: int = MAX_BATCH_SIZE,
    default: float = 0.0,
) -> DataFrame:
    """Score all comments and snapshot tweet texts in batches with a custom scorer.

    Returns each `text` as sent, its `source`, its `origin` (a comment ID, or file path and line
    number), the `score`, and whether the scorer returned a result (`scored`). Symbols are stripped
    from tweets before scoring. `scorer` defaults to the minimal `cue_word_scorer`.
    """
    tables = Tables(spark, data)
    comments = tables.comments().select(
        F.lit("comments").alias("source"),
        F.col("id").cast("string").alias("origin"),
        F.col("body").alias("text"),
    )
    tweets = (
        parse_counted_lines(tables.read("snapshot_lines"))
        .filter(F.col("kind") == "tweets")
        .select(
            F.lit("snapshots"),
            F.concat_ws(":", "path", "line_no"),
            clean_for_scoring("item"),
        )
    )
    texts = comments.union(tweets)
    return score_externally(
        texts, "text", scorer or cue_word_scorer(), batch_size, default
    )
