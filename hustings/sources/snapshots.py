"""Snapshot files: tab-separated items and counts for one window and kind.

The reader supports two layouts, where the number is the window end in epoch milliseconds:

    keywords/k-1459903257000/part-00000
    kind=keywords/window_ms=1459903257000/part-00000-<id>.txt

The writer uses the second, Hive-style layout so Spark can overwrite partitions for late tweets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.expressions import with_optimizer_barrier, literal_table
from hustings.functions.text import extract_first_match, to_single_line
from hustings.operators.trends import KINDS
from hustings.sources.commits import FileTable
from hustings.sources.lines import Paths, read_lines
from hustings.sources.partitions import (
    disable_partition_coalescing,
    partition_overwrite_writer,
)

SNAPSHOT_SCHEMA = (
    "path string, kind string, window_end timestamp, item string, n bigint"
)

_KIND_PATTERN = f"(?:{'|'.join(KINDS)})"
_PLAIN_PATH_PATTERN = rf"/{_KIND_PATTERN}/[khtp]-([0-9]{{13}})/part-[0-9]+\z"
_PARTITION_PATH_PATTERN = (
    rf"/kind={_KIND_PATTERN}/window_ms=(-?[0-9]{{1,14}})/part-[^/]+\.txt\z"
)
# In the plain layout, a count with more digits than this indicates a corrupt line.
_MAX_PLAIN_DIGITS = 9


def parse_counted_lines(lines: DataFrame) -> DataFrame:
    """Replace `line` with `kind`, `window_end`, `n` and `item`, which may be empty or contain tabs.

    Drops files that match neither layout and lines that don't end in a valid count.
    """
    kind_folder = F.substring_index(F.substring_index("path", "/", -3), "/", 1)
    window_ms = F.coalesce(
        *[
            extract_first_match("path", pattern, 1)
            for pattern in (_PLAIN_PATH_PATTERN, _PARTITION_PATH_PATTERN)
        ]
    )
    last_field = F.substring_index("line", "\t", -1)
    fields = F.struct(
        F.timestamp_millis(window_ms.cast("bigint")).alias("window_end"),
        F.left("line", F.length("line") - F.length(last_field) - 1).alias("item"),
        extract_first_match(last_field, r"\A([0-9]{1,18}) *\z", 1).alias("n"),
    )
    is_valid_count = (F.length("n") <= _MAX_PLAIN_DIGITS) | F.col("path").rlike(
        _PARTITION_PATH_PATTERN
    )
    # Derive the cheap `kind` column first, so filtering on it skips the regexes for other kinds.
    return (
        lines.filter(F.col("line").contains("\t"))
        .withColumn("kind", F.substring_index(kind_folder, "=", -1))
        .withColumn("fields", with_optimizer_barrier(fields))
        .select(*lines.drop("line").columns, "kind", "fields.*")
        .filter(
            F.col("window_end").isNotNull() & F.col("n").isNotNull() & is_valid_count
        )
        .withColumn("n", F.col("n").cast("bigint"))
    )


def parse_snapshots(lines: DataFrame) -> DataFrame:
    """Parse snapshot lines with exactly one item and one count into `SNAPSHOT_SCHEMA` rows."""
    item = F.col("item")
    parsed = parse_counted_lines(lines.select("path", "line"))
    return parsed.filter((item != "") & ~item.contains("\t"))


def read_snapshots(spark: SparkSession, roots: Paths) -> DataFrame:
    """Read snapshot rows from one or more directory trees."""
    return parse_snapshots(read_lines(spark, roots))


def write_snapshots(snapshots: DataFrame, root: str) -> None:
    """Write or overwrite one partition per kind and window, sorted by descending count.

    Large windows are split into several files whose names preserve the sort order. Sorting
    evaluates `snapshots` twice, so materialize it first.
    """
    rows = snapshots.select(
        "kind", F.unix_millis("window_end").alias("window_ms"), "item", "n"
    )
    sort_keys = ["window_ms", "kind", F.desc("n"), "item"]
    suffix = F.when(F.col("kind") == "tweets", " ").otherwise("")
    line = F.concat(
        to_single_line("item"), F.lit("\t"), F.col("n").cast("string"), suffix
    )
    lines = (
        rows.repartitionByRange(*sort_keys)
        .sortWithinPartitions("kind", *sort_keys)
        .select("kind", "window_ms", line)
    )
    with disable_partition_coalescing(lines.sparkSession):
        partition_overwrite_writer(lines, ["kind", "window_ms"]).text(root)


def get_snapshot_table(spark: SparkSession, root: str) -> FileTable:
    """Return the typed snapshot table at `root`, partitioned by kind."""
    return FileTable(spark, root, SNAPSHOT_SCHEMA, partition_by=["kind"])


def load_snapshots(lines: DataFrame, root: str) -> int:
    """Load snapshot files into the snapshot table and return the number of skipped lines.

    Each load appends its `loaded` and `skipped` line counts to the `loads` table under `root`.
    """
    num_read, num_loaded = get_snapshot_table(lines.sparkSession, root).load(
        lines, parse_snapshots(lines)
    )
    counts = (
        F.lit(count).cast("bigint") for count in (num_loaded, num_read - num_loaded)
    )
    metrics = literal_table(lines.sparkSession, F.current_timestamp(), *counts)
    metrics.toDF("loaded_at", "loaded", "skipped").write.parquet(
        f"{root}/loads", mode="append"
    )
    return num_read - num_loaded
