"""File-based state that a streaming job persists between micro-batches.

State is double-buffered. Each batch reads the newer copy and overwrites the older one, so a
replayed batch reads the same state as its first attempt, and storage does not grow with the
number of batches.

A job's first batch is its backlog, which can span any number of panes. It is written once,
partitioned by day, and a pane gets its own copies only when a later batch updates it.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings import filesystem
from hustings.functions.times import DAY
from hustings.sources.partitions import create_empty_df, overwrite_partitions

# Maps each pane's start (epoch seconds) to the location of its latest state: copy 0, 1 or BACKLOG.
Copies = dict[int, int]
BACKLOG = -1


def isin_epoch_seconds(time_col: str, seconds: Iterable[int]) -> Column:
    """Build an IN predicate on epoch seconds with a single JVM call instead of one per value."""
    in_list = ", ".join(str(int(second)) for second in sorted(seconds))
    return (
        F.expr(f"unix_seconds({time_col}) IN ({in_list})") if in_list else F.lit(False)
    )


@dataclass(frozen=True)
class PaneStore:
    """Stores aggregates with `schema` under a job's `folder`, keyed by their `pane` timestamp."""

    spark: SparkSession
    folder: str
    schema: str

    def newest(self, panes: set[int], before_batch: int) -> Copies:
        """Locate each pane's latest copy written before `before_batch`, omitting empty panes."""
        if before_batch == 0:
            return {}
        copies = self._own_copies(panes, before_batch)
        if (backlog_df := self._backlog(panes - copies.keys())) is not None:
            pane_starts = backlog_df.select(F.unix_seconds("pane")).distinct().collect()
            copies |= {start: BACKLOG for (start,) in pane_starts}
        return copies

    def read(self, copies: Copies) -> DataFrame:
        """Read the rows of the given pane copies."""
        pane_copies = {pane: copy for pane, copy in copies.items() if copy != BACKLOG}
        paths = [
            f"{self.folder}/panes/start={pane}/copy={copy}"
            for pane, copy in pane_copies.items()
        ]
        reader = self.spark.read.schema(self.schema)
        df = (
            reader.parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )
        backlog_df = self._backlog(copies.keys() - pane_copies.keys())
        return df if backlog_df is None else df.unionByName(backlog_df)

    def write(self, df: DataFrame, batch_id: int, spared: Copies) -> None:
        """Write complete panes without overwriting the copies listed in `spared`."""
        df = df.withColumn("start", F.unix_seconds("pane"))
        if batch_id == 0:
            backlog_df = df.withColumn("epoch_day", F.floor(F.col("start") / DAY))
            overwrite_partitions(
                backlog_df, ["epoch_day"], f"{self.folder}/backlog", order=["start"]
            )
            return
        use_second_copy = isin_epoch_seconds(
            "pane", (pane for pane, copy in spared.items() if copy == 0)
        )
        metadata_cols = {
            "batch": F.lit(batch_id).cast("bigint"),
            "copy": use_second_copy.cast("int"),
        }
        overwrite_partitions(
            df.withColumns(metadata_cols), ["start", "copy"], f"{self.folder}/panes"
        )

    def _own_copies(self, panes: set[int], before_batch: int) -> Copies:
        root = f"{self.folder}/panes"
        partitions = [f"start={pane}/copy={copy}" for pane in panes for copy in (0, 1)]
        if not (
            paths := filesystem.list_existing_subfolders(self.spark, root, partitions)
        ):
            return {}
        reader = self.spark.read.schema("batch bigint, start bigint, copy int")
        copies_df = reader.option("basePath", root).parquet(*paths)
        earlier_df = copies_df.filter(F.col("batch") < before_batch)
        return dict(
            earlier_df.groupBy("start").agg(F.max_by("copy", "batch")).collect()
        )

    def _backlog(self, panes: set[int]) -> DataFrame | None:
        """Read these panes from the backlog; return None if none of their day partitions exist."""
        partitions = [f"epoch_day={day}" for day in {pane // DAY for pane in panes}]
        if not (
            paths := filesystem.list_existing_subfolders(
                self.spark, f"{self.folder}/backlog", partitions
            )
        ):
            return None
        df = self.spark.read.schema(f"{self.schema}, start bigint").parquet(*paths)
        # The range predicate is pushed down to the scan, which skips other panes' row groups.
        in_range = F.col("start").between(min(panes), max(panes))
        return df.filter(in_range & isin_epoch_seconds("pane", panes)).drop("start")


@dataclass(frozen=True)
class StreamClock:
    """Tracks stream time: the latest timestamp seen, in epoch seconds, or None before any rows."""

    spark: SparkSession
    root: str

    def before(self, batch_id: int) -> int | None:
        """Return the stream time at the start of a batch, which must be the current or next one."""
        return filesystem.read_long(self.spark, f"{self.root}/{(batch_id - 1) % 2}")

    def advance(self, batch_id: int, batch_max_time: int | None) -> int | None:
        """Persist and return the stream time after a batch, given that batch's latest timestamp."""
        stream_time = max(
            {self.before(batch_id), batch_max_time} - {None}, default=None
        )
        if stream_time is not None:
            filesystem.write_long(
                self.spark, f"{self.root}/{batch_id % 2}", stream_time
            )
        return stream_time

    def now(self) -> int | None:
        """Return the stream time after the last batch. Only valid while no batch is running."""
        return max({self.before(0), self.before(1)} - {None}, default=None)
