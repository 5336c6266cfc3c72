"""Streaming jobs that turn tracked tweets into the snapshots and sentiment log used by reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from hustings import filesystem
from hustings.operators import trends
from hustings.operators.sentiment import Lexicon
from hustings.sources.partitions import create_empty_df
from hustings.sources.sentiment_log import (
    ENTRY_SCHEMA,
    read_sentiment_log,
    write_sentiment_log,
)
from hustings.sources.snapshots import SNAPSHOT_SCHEMA, read_snapshots, write_snapshots
from hustings.streaming.windows import ClosingWindows
from hustings.workspace import StagingSlot

LOGGED_TEXTS = 40


def _score_top_texts(
    job: ClosingWindows, panes: DataFrame, lexicon: Lexicon, k: int
) -> DataFrame:
    return trends.window_top_sentiment(
        trends.window_counts(panes, job.windows, top=k), lexicon, k
    )


def _write_log(
    job: ClosingWindows, panes: DataFrame, window_ends: set[int], top_texts: DataFrame
) -> None:
    cardinalities = job.within(
        trends.window_cardinalities(panes, job.windows), window_ends
    )
    write_sentiment_log(
        cardinalities, top_texts, f"{job.folder}/log", job.windows.slide
    )


@dataclass(kw_only=True)
class TrendLog(ClosingWindows):
    """Scores each window's `k` most frequent texts and writes them to the table and `log` files."""

    lexicon: Lexicon
    k: int = LOGGED_TEXTS

    schema = "window_end timestamp, rank int, text string, n bigint, polarity int, score double"

    def finish(self, panes: DataFrame) -> DataFrame:
        return _score_top_texts(self, panes, self.lexicon, self.k)

    def publish(self, panes: DataFrame, periods: set[int]) -> None:
        with StagingSlot(self.spark) as slot:
            top_texts = slot.stage(self.within(self.finish(panes), periods))
            self.replace(top_texts)
            _write_log(self, panes, periods, top_texts)


@dataclass(kw_only=True)
class TrendStream(ClosingWindows):
    """Writes each window's snapshot files, plus its sentiment log block if `lexicon` is set.

    The table holds the same counts, but preserves tabs and line breaks in the items.
    """

    lexicon: Lexicon | None = None

    @property
    def snapshot_root(self) -> str:
        """The root directory of the snapshot files."""
        return f"{self.folder}/snapshots"

    def publish(self, panes: DataFrame, periods: set[int]) -> None:
        with StagingSlot(self.spark) as slot:
            counts = slot.stage(self.within(self.finish(panes), periods))
            self.replace(counts)
            write_snapshots(counts, self.snapshot_root)
            if self.lexicon is not None:
                top_texts = _score_top_texts(self, panes, self.lexicon, LOGGED_TEXTS)
                _write_log(self, panes, periods, self.within(top_texts, periods))

    def saved_snapshots(self) -> DataFrame:
        """Read the snapshot files written so far."""
        if not filesystem.exists(self.spark, self.snapshot_root):
            return create_empty_df(self.spark, SNAPSHOT_SCHEMA)
        return read_snapshots(self.spark, self.snapshot_root)

    def logged_entries(self) -> DataFrame:
        """Read the sentiment log entries written so far."""
        if not filesystem.exists(self.spark, f"{self.folder}/log"):
            return create_empty_df(self.spark, ENTRY_SCHEMA)
        return read_sentiment_log(self.spark, f"{self.folder}/log")
