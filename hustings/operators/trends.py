"""Counts of keywords, places, texts and hashtags in sliding windows.

Tweets are pre-aggregated into panes: the longest non-overlapping intervals that evenly divide all
windows. Window totals are summed from panes, so overlapping windows don't multiply the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.times import HOUR, floor_time, shift_time, utc_hour
from hustings.functions.tweets import hashtags, place_label, tweet_words
from hustings.operators.ranking import descending_order, top_k_per_group
from hustings.operators.sentiment import Lexicon, score_sentiment

KINDS = ("hashtags", "places", "keywords", "tweets")


@dataclass(frozen=True)
class Windows:
    """Sliding windows of `length` seconds over the column `time`, ending every `slide` seconds.

    A window is identified by its exclusive end time, a multiple of the slide since the epoch.
    """

    length: int = 12 * HOUR
    slide: int = HOUR
    time: str = "received_at"

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.length:
            raise ValueError(
                "A window's slide must be positive and no longer than its length"
            )

    @property
    def pane_length(self) -> int:
        """The pane duration in seconds."""
        return math.gcd(self.length, self.slide)

    def pane(self) -> Column:
        """Return the start time of each row's pane, aliased as `pane`."""
        return floor_time(self.time, self.pane_length).alias("pane")

    def assign(self, panes: DataFrame) -> DataFrame:
        """Explode each row into one row per window containing its `pane`, adding `window_end`."""
        return self._repeated(panes, *self._reach())

    def _reach(self) -> tuple[Column, Column]:
        """Return the first and last window containing a row's `pane`, in slides since the epoch."""
        start = F.unix_seconds("pane")
        return F.floor(start / self.slide) + 1, F.floor(
            (start + self.length) / self.slide
        )

    def _repeated(
        self, df: DataFrame, first: Column | str, last: Column | str
    ) -> DataFrame:
        exploded = df.withColumn("window_end", F.explode(F.sequence(first, last)))
        end = F.timestamp_seconds(F.col("window_end") * self.slide)
        return exploded.withColumn("window_end", end)

    def ends_between(self, after: int, until: int) -> range:
        """Return the window end times in the interval (`after`, `until`], in epoch seconds."""
        return range(after - after % self.slide + self.slide, until + 1, self.slide)

    def ends_holding(self, panes: Iterable[int]) -> set[int]:
        """Return the end times of windows containing any of `panes`, all in epoch seconds."""
        return {
            end for pane in panes for end in self.ends_between(pane, pane + self.length)
        }

    def panes_in(self, ends: Iterable[int]) -> set[int]:
        """Return the pane start times of the windows ending at `ends`, all in epoch seconds."""
        return {
            pane
            for end in ends
            for pane in range(end - self.length, end, self.pane_length)
        }

    def totals(
        self,
        panes: DataFrame,
        keys: Sequence[str],
        sum_cols: Sequence[str],
        top: int | None = None,
    ) -> DataFrame:
        """Sum pane counts per `window_end` and key.

        Pass `top` to allow early pruning of rows that can't reach that rank. This assumes the
        caller then ranks the last key by the first sum column using `descending_order`,
        partitioned by window and the remaining keys.
        """
        spans = self._spans(panes, keys, sum_cols)
        if top is not None:
            # A row outranked by `top` rows with the same span is outranked in all of its windows.
            group_cols = [*keys[:-1], "_first", "_last"]
            spans = top_k_per_group(
                spans, group_cols, descending_order(sum_cols[0], keys[-1]), top
            )
        # Explode per window only after aggregating, so no task has to buffer the exploded rows.
        return self._repeated(spans, "_first", "_last").select(
            "window_end", *keys, *sum_cols
        )

    def _spans(
        self, panes: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
    ) -> DataFrame:
        """Compute totals per key and window range (`_first` to `_last`) with unchanged panes.

        Uses running sums: a pane is added at its first window and subtracted after its last.
        """
        first, last = self._reach()
        boundaries = [
            F.struct(window.alias("_first"), F.lit(sign).alias("_sign"))
            for window, sign in ((first, 1), (last + 1, -1))
        ]
        deltas = panes.repartition(*keys).select(
            *keys, *sum_cols, F.inline(F.array(*boundaries))
        )
        # Skew is bounded: even a hot key has only two rows per pane.
        key_window = Window.partitionBy(*keys).orderBy("_first")
        cumulative_window = key_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

        def running_sum(amount: Column | int) -> Column:
            return F.sum(F.col("_sign") * amount).over(cumulative_window)

        totals = [
            F.when(
                running_sum(F.isnotnull(name).cast("int")) > 0, running_sum(F.col(name))
            ).alias(name)
            for name in sum_cols
        ]
        span_end = (F.lead("_first").over(key_window) - 1).alias("_last")
        spans = deltas.select(
            *keys, "_first", span_end, running_sum(1).alias("_panes"), *totals
        )
        return spans.filter("_panes > 0 AND _first <= _last").drop("_panes")


def explode_hashtags(tweets: DataFrame) -> DataFrame:
    """Return one row per hashtag occurrence: `id`, `hashtag`, `place` and lowercased `text`."""
    projected = tweets.select(
        "id", "text", place_label().alias("place"), F.lower("text").alias("lowered")
    )
    return projected.select(
        "id",
        F.explode(hashtags("text")).alias("hashtag"),
        "place",
        F.col("lowered").alias("text"),
    )


def explode_trend_items(
    tweets: DataFrame,
    time_col: Column | str,
    stopwords: DataFrame | None = None,
    kinds: Sequence[str] = KINDS,
    per_hashtag: bool = True,
) -> DataFrame:
    """Explode tweets into trend items with `time_col`, `kind`, `item` and the weight `n`.

    With `per_hashtag`, a tweet's place, text and keywords count once per hashtag, so tweets
    without hashtags are dropped. Otherwise they count once. Supports streaming DataFrames.
    """
    items_by_kind = {
        "hashtags": F.col("tags"),
        "places": F.array(place_label()),
        "keywords": tweet_words("text"),
        "tweets": F.array(F.lower("text")),
    }
    if per_hashtag:
        tweets = tweets.filter(
            F.col("text").startswith("#") | F.col("text").contains(" #")
        )
    weight = F.size("tags") if per_hashtag else F.lit(1)
    kind_structs = [
        F.struct(
            F.lit(kind).alias("kind"),
            items_by_kind[kind].alias("item"),
            (F.lit(1) if kind == "hashtags" else weight).alias("n"),
        )
        for kind in kinds
    ]
    exploded = (
        tweets.withColumn("tags", hashtags("text"))
        .select(time_col, F.inline(F.array(*kind_structs)))
        .withColumn("item", F.explode("item"))
    )
    if stopwords is None:
        return exploded
    is_stopword = (F.col("kind") == "keywords") & (F.col("item") == F.col("word"))
    return exploded.join(stopwords, is_stopword, "left_anti")


def pane_counts(
    tweets: DataFrame,
    windows: Windows,
    stopwords: DataFrame | None = None,
    kinds: Sequence[str] = KINDS,
    per_hashtag: bool = True,
) -> DataFrame:
    """Sum the weights `n` from `explode_trend_items` per `pane`, `kind` and `item`."""
    items = explode_trend_items(tweets, windows.pane(), stopwords, kinds, per_hashtag)
    return items.groupBy("pane", "kind", "item").agg(F.sum("n").alias("n"))


def window_counts(
    panes: DataFrame, windows: Windows, top: int | None = None
) -> DataFrame:
    """Aggregate `pane_counts` into snapshot rows: `window_end`, `kind`, `item` and `n`.

    With `top`, prune rows while keeping `window_top_items` exact up to that rank for each kind.
    """
    return windows.totals(panes, ["kind", "item"], ["n"], top)


def window_cardinalities(panes: DataFrame, windows: Windows) -> DataFrame:
    """Count distinct items per `window_end`, with one column named after each kind."""
    # Count an item only at its first pane in a window, i.e. when it has no previous pane inside it.
    # This way only aggregated counts are exploded per window, never the items themselves.
    previous_pane = F.lag("pane").over(
        Window.partitionBy("kind", "item").orderBy("pane")
    )
    item_counts = (
        panes.withColumn("previous", previous_pane)
        .groupBy("kind", "pane", "previous")
        .count()
    )
    start = shift_time("window_end", -windows.length)
    first_occurrences = windows.assign(item_counts).filter(
        F.col("previous").isNull() | (F.col("previous") < start)
    )
    distinct_counts = [
        F.sum(F.when(F.col("kind") == kind, F.col("count")).otherwise(0))
        for kind in KINDS
    ]
    return (
        first_occurrences.groupBy("window_end")
        .agg(*distinct_counts)
        .toDF("window_end", *KINDS)
    )


def window_top_items(snapshots: DataFrame, kind: str, k: int) -> DataFrame:
    """Return the `k` most frequent items of the given kind per window."""
    counts = snapshots.filter(F.col("kind") == kind).select("window_end", "item", "n")
    return top_k_per_group(counts, ["window_end"], descending_order("n", "item"), k)


def window_top_sentiment(snapshots: DataFrame, lexicon: Lexicon, k: int) -> DataFrame:
    """Return the `k` most frequent texts per window with their `polarity` and `score`."""
    texts = window_top_items(snapshots, "tweets", k).withColumnRenamed("item", "text")
    return score_sentiment(texts, "text", lexicon).drop("tone")


def rising_hashtags(tweets: DataFrame, k: int) -> DataFrame:
    """Return the top `k` hashtags per posting hour by count increase from `previous_n` to `n`."""
    counts = (
        tweets.select(
            utc_hour("ts").alias("hour"), F.explode(hashtags("text")).alias("hashtag")
        )
        .groupBy("hour", "hashtag")
        .agg(F.count("*").alias("n"))
    )
    # Skew is bounded: even a popular hashtag has only one row per hour in its partition.
    hashtag_window = Window.partitionBy("hashtag").orderBy("hour")
    is_consecutive = F.lag("hour").over(hashtag_window) == shift_time("hour", -HOUR)
    previous_count = F.when(is_consecutive, F.lag("n").over(hashtag_window)).otherwise(
        0
    )
    increase = F.col("n") - F.col("previous_n")
    rising = counts.withColumn("previous_n", previous_count).filter(increase > 0)
    return top_k_per_group(rising, ["hour"], descending_order(increase, "hashtag"), k)
