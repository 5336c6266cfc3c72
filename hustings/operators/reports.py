"""Hourly and daily reports over the saved output of the trend stream.

`snapshots` has `kind`, `window_end`, `item` and `n`. `log_entries` has `logged_at`, `n` and
`score`. Reports sum over all input windows: overlapping windows count a tweet multiple times,
while tumbling windows give exact totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.text import clean_for_scoring, cleaned_tokens
from hustings.functions.times import HOUR, local_day, local_hour, shift_time, utc_hour
from hustings.operators.external_scoring import (
    MAX_BATCH_SIZE,
    Scorer,
    classify_externally,
)
from hustings.operators.naive_bayes import NaiveBayes
from hustings.operators.ranking import (
    descending_order,
    format_ranked_list,
    top_k,
    top_k_per_group,
)
from hustings.operators.sentiment import Lexicon, score_sentiment, summarize_sentiment
from hustings.operators.trends import KINDS
from hustings.workspace import checkpoint, stage

# Mean scores are rounded to this many decimals so that summation order does not affect ties.
SENTIMENT_DECIMALS = 9


def _select_kinds_with_hour(
    snapshots: DataFrame, kinds: Sequence[str] = KINDS, zone: str = "UTC"
) -> DataFrame:
    filtered = snapshots.filter(F.col("kind").isin(*kinds))
    return filtered.withColumn("hour", local_hour("window_end", zone))


def aggregate_snapshots_by_hour(
    snapshots: DataFrame, kinds: Sequence[str] = KINDS, zone: str = "UTC"
) -> DataFrame:
    """Aggregate snapshots by hour, combining each hour's tweets into one row with a null `item`.

    The result is checkpointed so that the input is read only once.
    """
    item = F.when(F.col("kind") != "tweets", F.col("item")).alias("item")
    grouped = _select_kinds_with_hour(snapshots, kinds, zone).groupBy(
        "kind", F.col("hour").alias("window_end"), item
    )
    return checkpoint(grouped.agg(F.sum("n").alias("n")))


def daily_keywords(snapshots: DataFrame, zone: str = "UTC") -> DataFrame:
    """Sum `n` per `keyword` and `day` in the given time zone."""
    return (
        snapshots.filter(F.col("kind") == "keywords")
        .groupBy(
            local_day("window_end", zone).alias("day"), F.col("item").alias("keyword")
        )
        .agg(F.sum("n").alias("n"))
    )


def daily_top_keywords(snapshots: DataFrame, k: int, zone: str = "UTC") -> DataFrame:
    """Return the `k` most frequent keywords per day."""
    return top_k_per_group(
        daily_keywords(snapshots, zone), ["day"], descending_order("n", "keyword"), k
    )


def hourly_rankings(
    snapshots: DataFrame, k: int | None = None, zone: str = "UTC"
) -> DataFrame:
    """Rank items by total `n` within each `kind` and `hour`, keeping only the top `k` if given."""
    grouped = _select_kinds_with_hour(snapshots, zone=zone).groupBy(
        "kind", "hour", "item"
    )
    counts = grouped.agg(F.sum("n").alias("n"))
    ranked = top_k_per_group(counts, ["kind", "hour"], descending_order("n", "item"), k)
    return ranked.select("kind", "hour", "item", "n", "rank")


def hourly_volume(snapshots: DataFrame) -> DataFrame:
    """Compute tweet `volume` and the number of contributing `snapshots` per `hour`."""
    return (
        _select_kinds_with_hour(snapshots, ["tweets"])
        .groupBy("hour")
        .agg(
            F.sum("n").alias("volume"),
            F.count_distinct("window_end").alias("snapshots"),
        )
    )


def hourly_sentiment(log_entries: DataFrame, zone: str = "UTC") -> DataFrame:
    """Compute the count of `entries`, total `weight` and weighted mean `sentiment` per `hour`."""
    return log_entries.groupBy(local_hour("logged_at", zone).alias("hour")).agg(
        F.count("*").alias("entries"),
        F.sum("n").alias("weight"),
        F.try_divide(F.sum(F.col("n") * F.col("score")), F.sum("n")).alias("sentiment"),
    )


def hourly_polarity(snapshots: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Rescore all saved tweets and return class counts and mean `polarity` per `hour`."""
    scored = score_sentiment(
        _select_kinds_with_hour(snapshots, ["tweets"]), "item", lexicon, cleaned_tokens
    )
    return summarize_sentiment(scored, ["hour"], weight="n").select(
        "hour",
        "positive",
        "neutral",
        "negative",
        F.col("mean_polarity").alias("polarity"),
    )


def compare_polarity(
    snapshots: DataFrame,
    scorer: Scorer,
    model: NaiveBayes,
    batch_size: int = MAX_BATCH_SIZE,
) -> DataFrame:
    """Score tweets with a batch `scorer` and return class counts and mean `polarity` per `hour`.

    `model_polarity` is the corresponding mean from `model`, whose labels must be -1, 0 and 1. Both
    classifiers receive text preprocessed by `clean_for_scoring`.
    """
    texts = _select_kinds_with_hour(snapshots, ["tweets"]).groupBy(
        "hour", clean_for_scoring("item").alias("text")
    )
    texts = stage(texts.agg(F.sum("n").alias("n")))
    scored = classify_externally(texts, "text", scorer, batch_size).select(
        "hour", "n", "polarity"
    )
    predictions = model.predict(texts).select(
        "hour",
        (F.col("n") * F.col("copies") * F.col("predicted").cast("int")).alias(
            "balance"
        ),
    )
    class_counts = [
        F.sum(F.when(F.col("polarity") == sign, F.col("n")).otherwise(0)).alias(label)
        for label, sign in (("negative", -1), ("neutral", 0), ("positive", 1))
    ]
    return (
        scored.unionByName(predictions, allowMissingColumns=True)
        .groupBy("hour")
        .agg(
            *class_counts,
            F.try_divide(F.sum(F.col("n") * F.col("polarity")), F.sum("n")).alias(
                "polarity"
            ),
            F.try_divide(F.sum("balance"), F.sum("n")).alias("model_polarity"),
        )
    )


def with_hourly_top_items(
    hours: DataFrame,
    snapshots: DataFrame,
    k: int,
    kinds: Sequence[str] = ("keywords", "hashtags"),
) -> DataFrame:
    """Add a column named after each kind, with a formatted list of its top `k` items per `hour`."""
    matching_snapshots = _select_kinds_with_hour(snapshots, kinds).join(
        hours, "hour", "left_semi"
    )
    agg_exprs = [
        format_ranked_list(F.when(F.col("kind") == kind, F.col("item")))
        for kind in kinds
    ]
    top_items = (
        hourly_rankings(matching_snapshots, k)
        .groupBy("hour")
        .agg(*agg_exprs)
        .toDF("hour", *kinds)
    )
    return (
        hours.join(top_items, "hour", "left")
        .select(*hours.columns, *kinds)
        .fillna("", kinds)
    )


def busiest_hours(snapshots: DataFrame, k: int) -> DataFrame:
    """Return the top `k` hours by `volume`."""
    return top_k(
        hourly_volume(snapshots).drop("snapshots"),
        descending_order("volume", "hour"),
        k,
    )


def peak_hours(snapshots: DataFrame, sentiment: DataFrame, k: int) -> DataFrame:
    """Return the `k` busiest hours with `hourly_sentiment` (default 0), keywords and hashtags."""
    hourly_snapshots = aggregate_snapshots_by_hour(
        snapshots, ["hashtags", "keywords", "tweets"]
    )
    peaks = with_hourly_top_items(
        busiest_hours(hourly_snapshots, k), hourly_snapshots, k
    )
    return (
        peaks.join(sentiment, "hour", "left")
        .select("rank", "hour", "volume", "sentiment", "keywords", "hashtags")
        .fillna({"sentiment": 0.0})
    )


def rank_by_sentiment(hours: DataFrame, k: int, positive: bool) -> DataFrame:
    """Return the `k` hours with the highest (if `positive`) or lowest non-null `sentiment`."""
    rounded_score = F.round("sentiment", SENTIMENT_DECIMALS)
    return top_k(
        hours.dropna(subset="sentiment"),
        [rounded_score.desc() if positive else rounded_score, "hour"],
        k,
    )


def top_hours_by_sentiment(
    snapshots: DataFrame, sentiment: DataFrame, k: int, positive: bool
) -> DataFrame:
    """Return the top or bottom `k` hours by `hourly_sentiment`, with keywords and hashtags."""
    ranked_hours = rank_by_sentiment(sentiment.select("hour", "sentiment"), k, positive)
    return with_hourly_top_items(ranked_hours, snapshots, k)


def find_coverage_gaps(snapshots: DataFrame, log_entries: DataFrame) -> DataFrame:
    """Find runs of missing hours per `source`, within the combined time range of all sources.

    The sources are the four snapshot kinds and `log`.
    """
    snapshot_hours = snapshots.select(
        F.col("kind").alias("source"), utc_hour("window_end").alias("hour")
    )
    log_hours = log_entries.select(
        F.lit("log").alias("source"), utc_hour("logged_at").alias("hour")
    )
    covered_hours = checkpoint(snapshot_hours.unionByName(log_hours).distinct())

    # Add a sentinel hour just outside each end of the range to detect leading and trailing gaps.
    sentinel_hours = F.array(
        shift_time(F.min("hour"), -HOUR), shift_time(F.max("hour"), HOUR)
    )
    sentinel_rows = (
        covered_hours.agg(sentinel_hours.alias("hour"))
        .withColumn("hour", F.explode("hour"))
        .withColumn("source", F.explode(F.lit([*KINDS, "log"])))
    )
    next_hour = F.lead("hour").over(Window.partitionBy("source").orderBy("hour"))
    hours_apart = (F.unix_seconds(next_hour) - F.unix_seconds("hour")) / HOUR
    gaps = covered_hours.unionByName(sentinel_rows).select(
        "source",
        shift_time("hour", HOUR).alias("first_hour"),
        shift_time(next_hour, -HOUR).alias("last_hour"),
        (hours_apart - 1).cast("int").alias("hours"),
    )
    return gaps.filter(F.col("hours") > 0)
