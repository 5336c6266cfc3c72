"""Base classes for streaming jobs, with checkpointing and support for late-arriving data.

A watermark bounds Spark's state by dropping late rows; without one, state grows indefinitely.
These jobs must count every row however late, so they store their state in files instead, with one
merged aggregate per pane (time bucket). Each micro-batch is merged into the panes it affects, and
only the result partitions that depend on those panes are recomputed and overwritten.

A batch's cost is therefore independent of the number of earlier batches. A replayed batch starts
from the same state as its first attempt, so a job can stop at any time without losing or
double-counting rows.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hustings.sources.partitions import (
    read_table,
    overwrite_partitions,
    partition_overwrite_writer,
)
from hustings.streaming.feed import MALFORMED
from hustings.streaming.saved_state import PaneStore, isin_epoch_seconds
from hustings.workspace import StagingSlot, repartition_small_scan


@dataclass
class StreamJob(ABC):
    """A streaming job that stores its checkpoint, state and results under a dedicated `folder`."""

    spark: SparkSession
    folder: str

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def start(self, stream: DataFrame, trigger: str | None = None) -> StreamingQuery:
        """Start or resume from the checkpoint. `trigger` is an interval such as `1 minute`."""
        trigger_args = (
            {"processingTime": trigger} if trigger else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode("update").foreachBatch(self._receive)
        return writer.trigger(**trigger_args).start(
            checkpointLocation=f"{self.folder}/progress"
        )

    def run(self, stream: DataFrame, trigger: str | None = None) -> None:
        """Run the query, blocking until stopped or, without a trigger, until input is exhausted."""
        self.start(stream, trigger).awaitTermination()

    def refreshed(self, stream: DataFrame, trigger: str | None = None) -> DataFrame:
        """Run the query and return the updated result."""
        self.run(stream, trigger)
        return self.read()

    def set_aside(self, df: DataFrame, subfolder: str, batch_id: int) -> None:
        """Write excluded rows to `subfolder`, overwriting by batch so replays are idempotent."""
        with_batch_id = df.withColumn("batch", F.lit(batch_id))
        partition_overwrite_writer(with_batch_id, ["batch"]).parquet(
            f"{self.folder}/{subfolder}"
        )

    def quarantine(self) -> DataFrame:
        """Return the `path` and `line` of each malformed input line."""
        return read_table(
            self.spark, f"{self.folder}/quarantine", "path string, line string"
        )

    def _receive(self, batch: DataFrame, batch_id: int) -> None:
        if MALFORMED in batch.columns:
            malformed = batch.filter(F.col(MALFORMED).isNotNull()).select(
                f"{MALFORMED}.*"
            )
            self.set_aside(malformed, "quarantine", batch_id)
            batch = batch.filter(F.col(MALFORMED).isNull()).drop(MALFORMED)
        self.process(batch, batch_id)


@dataclass(kw_only=True)
class LiveTable(StreamJob):
    """A Parquet table partitioned by `period` and updated incrementally from a stream.

    Panes and periods are identified by epoch seconds. By default, each pane corresponds to one
    period; subclasses may override this.
    """

    pane_schema: ClassVar[str]
    schema: ClassVar[str]
    period_column: ClassVar[str] = "pane"

    @abstractmethod
    def summarize(self, batch: DataFrame) -> DataFrame:
        """Aggregate a batch into rows of `pane_schema`, which includes the `pane` timestamp."""

    @abstractmethod
    def merge(self, aggregates: DataFrame) -> DataFrame:
        """Merge the partial aggregates of several batches."""

    def finish(self, panes: DataFrame) -> DataFrame:
        """Convert fully merged panes to rows of `schema` with their `period_column`."""
        return panes

    def due_periods(
        self, batch: DataFrame, batch_id: int, changed_panes: set[int]
    ) -> set[int]:
        """Return the periods to write after a batch that updates `changed_panes`."""
        return changed_panes

    def panes_of(self, periods: set[int]) -> set[int]:
        """Return the panes that the given periods depend on."""
        return periods

    def publish(self, panes: DataFrame, periods: set[int]) -> None:
        """Write the results for `periods`, given all the panes they depend on."""
        self.replace(self.within(self.finish(panes), periods))

    @property
    def saved_panes(self) -> PaneStore:
        """The job's state store."""
        return PaneStore(self.spark, self.folder, self.pane_schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        store = self.saved_panes
        with StagingSlot(self.spark) as slot:
            panes = slot.stage(self.summarize(repartition_small_scan(batch)))
            # Only one value per pane is collected to the driver, regardless of the row count.
            pane_starts = panes.select(F.unix_seconds("pane")).distinct().collect()
            changed_panes = {start for (start,) in pane_starts}
            periods = self.due_periods(batch, batch_id, changed_panes)

            versions = store.newest(
                changed_panes | self.panes_of(periods), before_batch=batch_id
            )
            outdated = {
                pane: version
                for pane, version in versions.items()
                if pane in changed_panes
            }
            if outdated:
                panes = slot.stage(self.merge(panes.unionByName(store.read(outdated))))
            if changed_panes:
                store.write(panes, batch_id, spared=outdated)
            if periods:
                unchanged = {
                    pane: version
                    for pane, version in versions.items()
                    if pane not in changed_panes
                }
                self.publish(panes.unionByName(store.read(unchanged)), periods)

    def within(self, df: DataFrame, periods: set[int]) -> DataFrame:
        """Filter `df` to the given periods."""
        return df.filter(isin_epoch_seconds(self.period_column, periods))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the period partitions present in `df`."""
        with_period = df.withColumn("period", F.unix_seconds(self.period_column))
        overwrite_partitions(with_period, ["period"], f"{self.folder}/table")

    def read(self) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/table", self.schema)
