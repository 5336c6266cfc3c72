"""Live tables of sliding-window aggregations over the tweet stream."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.tweets import hashtags, place_label
from hustings.operators import trends
from hustings.operators.ranking import descending_order, top_k_per_group
from hustings.operators.sketches import distinct_sketch, merged_estimate
from hustings.operators.trends import KINDS, Windows
from hustings.sources.partitions import read_table
from hustings.sources.tables import TWEET_SCHEMA
from hustings.streaming.jobs import LiveTable
from hustings.streaming.saved_state import StreamClock


@dataclass(kw_only=True)
class WindowTable(LiveTable):
    """A live table keyed by `window_end`. A window is emitted on its first tweet, then updated."""

    windows: Windows = Windows()

    period_column = "window_end"

    def due_periods(
        self, batch_df: DataFrame, batch_id: int, changed_panes: set[int]
    ) -> set[int]:
        return self.windows.ends_holding(changed_panes)

    def panes_of(self, periods: set[int]) -> set[int]:
        return self.windows.panes_in(periods)


@dataclass(kw_only=True)
class WindowCounts(WindowTable):
    """Per-window counts of every item of the given `kinds`; see `explode_trend_items`."""

    stopwords: DataFrame | None = None
    kinds: Sequence[str] = KINDS
    per_hashtag: bool = True

    pane_schema = "pane timestamp, kind string, item string, n bigint"
    schema = "window_end timestamp, kind string, item string, n bigint"

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return trends.pane_counts(
            batch_df, self.windows, self.stopwords, self.kinds, self.per_hashtag
        )

    def merge(self, partial_aggs: DataFrame) -> DataFrame:
        return partial_aggs.groupBy("pane", "kind", "item").agg(F.sum("n").alias("n"))

    def finish(self, panes: DataFrame) -> DataFrame:
        return trends.window_counts(panes, self.windows)

    def late_tweets(self) -> DataFrame:
        """Read the tweets quarantined for arriving late, if the job enforces a lateness limit."""
        return read_table(self.spark, f"{self.folder}/late", TWEET_SCHEMA)


@dataclass(kw_only=True)
class ClosingWindows(WindowCounts):
    """Writes a window once stream time is `max_delay` seconds past its end.

    A closed window is rewritten only when late tweets arrive. Windows that are still open when
    `run` ends are flushed with their partial results.
    """

    max_delay: int = 0

    @property
    def clock(self) -> StreamClock:
        """The clock that tracks stream time."""
        return StreamClock(self.spark, f"{self.folder}/clock")

    def latest_time(self, batch_df: DataFrame) -> int | None:
        """Return the batch's latest timestamp in epoch seconds, used to advance the clock."""
        return batch_df.agg(F.max(F.unix_seconds(self.windows.time))).first()[0]

    def open_windows(self, stream_time: int | None) -> set[int]:
        """Return the end times of windows that may contain tweets and are open at `stream_time`."""
        if stream_time is None:
            return set()
        return set(
            self.windows.ends_between(
                stream_time - self.max_delay, stream_time + self.windows.length
            )
        )

    def due_periods(
        self, batch_df: DataFrame, batch_id: int, changed_panes: set[int]
    ) -> set[int]:
        previously_open = self.open_windows(self.clock.before(batch_id))
        stream_time = self.clock.advance(batch_id, self.latest_time(batch_df))
        return (
            previously_open | self.windows.ends_holding(changed_panes)
        ) - self.open_windows(stream_time)

    def run(self, stream: DataFrame, trigger: str | None = None) -> None:
        super().run(stream, trigger)
        self.flush()

    def flush(self) -> None:
        """Write the open windows. The stream must not be running."""
        if window_ends := self.open_windows(self.clock.now()):
            copies = self.saved_panes.newest(
                self.panes_of(window_ends), before_batch=sys.maxsize
            )
            self.publish(self.saved_panes.read(copies), window_ends)


@dataclass(kw_only=True)
class FinalWindows(ClosingWindows):
    """Writes each window once, when it closes, for consumers that require append-only output.

    Tweets that belong to a window closed by an earlier batch are routed to `late_tweets` instead.
    """

    def latest_time(self, batch_df: DataFrame) -> int | None:
        eligible_df = (
            batch_df.filter(F.size(hashtags("text")) > 0)
            if self.per_hashtag
            else batch_df
        )
        return super().latest_time(eligible_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if window_ends := self.open_windows(self.clock.before(batch_id)):
            last_closed_end = F.timestamp_seconds(
                F.lit(min(window_ends) - self.windows.slide)
            )
            is_late = F.col(self.windows.time) < last_closed_end
            self.set_aside(batch_df.filter(is_late), "late", batch_id)
            batch_df = batch_df.filter(~is_late)
        super().process(batch_df, batch_id)

    def flush(self) -> None:
        """Do nothing; open windows are left for a later run."""


@dataclass(kw_only=True)
class TopHashtags(WindowCounts):
    """The `k` most frequent hashtags in each window."""

    k: int
    kinds: Sequence[str] = ("hashtags",)

    schema = "window_end timestamp, rank int, hashtag string, n bigint"

    def finish(self, panes: DataFrame) -> DataFrame:
        counts = trends.window_counts(panes, self.windows, top=self.k)
        top_hashtags = trends.window_top_items(counts, "hashtags", self.k)
        return top_hashtags.withColumnRenamed("item", "hashtag")


@dataclass(kw_only=True)
class WindowCardinalities(WindowCounts):
    """Exact distinct counts of hashtags, places, keywords and texts in each window."""

    schema = "window_end timestamp, hashtags bigint, places bigint, keywords bigint, texts bigint"

    def finish(self, panes: DataFrame) -> DataFrame:
        return trends.window_cardinalities(panes, self.windows).withColumnRenamed(
            "tweets", "texts"
        )


@dataclass(kw_only=True)
class TopPlaces(WindowTable):
    """The top `k` places by `posts` in each window, with the number of hashtags in those posts."""

    k: int

    pane_schema = "pane timestamp, place string, posts bigint, hashtag_weight bigint"
    schema = "window_end timestamp, rank int, place string, posts bigint, hashtag_weight bigint"

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(self.windows.pane(), place_label().alias("place")).agg(
            F.count("*").alias("posts"),
            F.sum(F.size(hashtags("text"))).alias("hashtag_weight"),
        )

    def merge(self, partial_aggs: DataFrame) -> DataFrame:
        totals = [F.sum(name).alias(name) for name in ("posts", "hashtag_weight")]
        return partial_aggs.groupBy("pane", "place").agg(*totals)

    def finish(self, panes: DataFrame) -> DataFrame:
        totals = self.windows.totals(
            panes, ["place"], ["posts", "hashtag_weight"], top=self.k
        )
        return top_k_per_group(
            totals, ["window_end"], descending_order("posts", "place"), self.k
        )


@dataclass(kw_only=True)
class ApproxCardinalities(WindowTable):
    """Exact `posts` and approximate distinct counts of texts, hashtags and authors per window.

    Each pane is summarized by three fixed-size HyperLogLog sketches, regardless of tweet volume.
    """

    pane_schema = (
        "pane timestamp, posts bigint, texts binary, hashtags binary, authors binary"
    )
    schema = "window_end timestamp, posts bigint, texts bigint, hashtags bigint, authors bigint"

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        exploded_hashtags = F.posexplode_outer(hashtags("text")).alias(
            "index", "hashtag"
        )
        is_first_tweet_row = F.coalesce("index", F.lit(0)) == 0
        return (
            batch_df.select(self.windows.pane(), "author", "text", exploded_hashtags)
            .groupBy("pane")
            .agg(
                F.count_if(is_first_tweet_row).alias("posts"),
                distinct_sketch(F.when(is_first_tweet_row, F.lower("text"))).alias(
                    "texts"
                ),
                distinct_sketch(F.col("hashtag")).alias("hashtags"),
                distinct_sketch(F.col("author")).alias("authors"),
            )
        )

    def merge(self, partial_aggs: DataFrame) -> DataFrame:
        sketch_unions = [
            F.hll_union_agg(name).alias(name)
            for name in ("texts", "hashtags", "authors")
        ]
        return partial_aggs.groupBy("pane").agg(
            F.sum("posts").alias("posts"), *sketch_unions
        )

    def finish(self, panes: DataFrame) -> DataFrame:
        estimates = map(merged_estimate, ("texts", "hashtags", "authors"))
        grouped_by_window = self.windows.assign(panes).groupBy("window_end")
        return grouped_by_window.agg(F.sum("posts").alias("posts"), *estimates)
