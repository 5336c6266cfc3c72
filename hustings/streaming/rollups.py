"""Streaming rollups in which each input row belongs to one hour, day or tweet."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.times import HOUR, MINUTE, shift_time, utc_hour, utc_midnight
from hustings.operators.naive_bayes import count_predictions_by_label
from hustings.operators.polarity import STANCES, train_stance_model
from hustings.operators.reports import daily_keywords
from hustings.operators.trends import Windows
from hustings.sources.models import has_model, load_model, save_model
from hustings.sources.snapshots import parse_snapshots
from hustings.streaming.jobs import LiveTable
from hustings.streaming.windows import WindowCounts


@dataclass(kw_only=True)
class TweetCapture(LiveTable):
    """Deduplicated tweets, regardless of how often or how late they are redelivered."""

    schema = "id bigint, ts timestamp, text string, first_received timestamp, deliveries bigint"
    pane_schema = f"{schema}, pane timestamp"

    def summarize(self, batch: DataFrame) -> DataFrame:
        deliveries = batch.withColumns(
            {
                "pane": utc_hour("ts"),
                "first_received": F.col("received_at"),
                "deliveries": F.lit(1),
            }
        )
        return self.merge(deliveries)

    def merge(self, aggregates: DataFrame) -> DataFrame:
        return aggregates.groupBy("pane", "id", "ts", "text").agg(
            F.min("first_received").alias("first_received"),
            F.sum("deliveries").alias("deliveries"),
        )


@dataclass(kw_only=True)
class HourlyKeywords(WindowCounts):
    """Exact keyword totals in hourly tumbling event-time windows, counting each tweet once.

    Tweets received more than `max_delay` seconds after they were posted go to the `late` folder
    instead. Unlike a watermark, this check doesn't depend on the order in which rows are read.
    """

    max_delay: int = 10 * MINUTE
    windows: Windows = Windows(HOUR, HOUR, "ts")
    kinds: tuple[str, ...] = ("keywords",)
    per_hashtag: bool = False

    schema = "window_end timestamp, keyword string, n bigint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_late = F.col("received_at") > shift_time("ts", self.max_delay)
        self.set_aside(batch.filter(is_late), "late", batch_id)
        super().process(batch.filter(~is_late), batch_id)

    def finish(self, panes: DataFrame) -> DataFrame:
        return (
            super()
            .finish(panes)
            .select("window_end", F.col("item").alias("keyword"), "n")
        )


@dataclass(kw_only=True)
class DailyKeywords(LiveTable):
    """Keyword totals per UTC day, aggregated from a stream of snapshot lines."""

    schema = "day date, keyword string, n bigint"
    pane_schema = f"{schema}, pane timestamp"

    def summarize(self, batch: DataFrame) -> DataFrame:
        return daily_keywords(parse_snapshots(batch)).withColumn(
            "pane", utc_midnight("day")
        )

    def merge(self, aggregates: DataFrame) -> DataFrame:
        return aggregates.groupBy("pane", "day", "keyword").agg(F.sum("n").alias("n"))


@dataclass(kw_only=True)
class ClassifiedTweets(LiveTable):
    """Tweet counts by event-time hour and predicted stance, using a model in the job's folder."""

    pane_schema = "pane timestamp, positive bigint, negative bigint"
    schema = "hour timestamp, positive bigint, negative bigint"

    def train_once(self, labeled_texts: DataFrame) -> None:
        """Train and save the model, unless a saved model already exists."""
        if not has_model(self.spark, f"{self.folder}/model"):
            save_model(train_stance_model(labeled_texts), f"{self.folder}/model")

    def summarize(self, batch: DataFrame) -> DataFrame:
        model = load_model(self.spark, f"{self.folder}/model")
        predictions = model.predict(batch.select(utc_hour("ts").alias("pane"), "text"))
        return predictions.groupBy("pane").agg(*count_predictions_by_label(STANCES))

    def merge(self, aggregates: DataFrame) -> DataFrame:
        return aggregates.groupBy("pane").agg(
            *[F.sum(stance).alias(stance) for stance in STANCES]
        )

    def finish(self, panes: DataFrame) -> DataFrame:
        return panes.withColumn("hour", F.col("pane"))
