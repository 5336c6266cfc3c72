"""Order-dependent operations that tolerate data skew by splitting groups across tasks.

A standard window function sorts each group in a single task, which fails when one class, hour
or file holds a large share of the rows. These operations process each group in chunks, then
combine the results through a small summary table with one row per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.workspace import checkpoint, stage

Order = Sequence[Column | str]


def sort_with_balanced_partitions(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort globally like `orderBy`, but allow rows with equal sort keys to span partitions."""
    salted = df.withColumn("_origin", F.spark_partition_id())
    return (
        salted.repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .drop("_origin")
    )


def number_presorted_rows(
    df: DataFrame, group_cols: Sequence[str], chunk_id: Column, output_col: str
) -> DataFrame:
    """Add 1-based row numbers within each group of an already sorted DataFrame.

    Each group consists of chunks ordered by `chunk_id`. The rows of a chunk must be contiguous
    within a single partition.
    """
    # Checkpoint to pin the partitioning: file splits and range boundaries can vary between reads.
    indexed = checkpoint(df).withColumns(
        {
            "_piece": F.struct(*group_cols, chunk_id.alias("_order")),
            "_slot": F.monotonically_increasing_id(),
        }
    )
    chunk_stats = indexed.groupBy("_piece").agg(
        F.count("*").alias("size"), F.max("_slot").alias("last")
    )
    cumulative_window = Window.partitionBy(
        *[f"_piece.{key}" for key in group_cols]
    ).orderBy("_piece._order")
    offsets = chunk_stats.select(
        "_piece",
        (F.sum("size").over(cumulative_window) - F.col("last")).alias("_offset"),
    )
    joined = indexed.join(stage(offsets), "_piece", "left")
    return joined.select(
        *df.columns, (F.col("_slot") + F.col("_offset")).alias(output_col)
    )


def add_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a bigint `row_number` within groups of any size, or globally if `group_cols` is empty."""
    return number_presorted_rows(
        sort_with_balanced_partitions(df, [*group_cols, *order_by]),
        group_cols,
        F.spark_partition_id(),
        output_col,
    )


def forward_fill(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    position_col: str,
    chunk_size: int = 10_000,
) -> DataFrame:
    """Fill nulls in `value_col` with the last preceding non-null value in the group.

    `position_col` is an integer column that orders rows within a group, such as a line number.
    Each window partition covers at most `chunk_size` consecutive positions of a group.
    """
    chunk_key = F.struct(
        *group_cols, F.floor(F.col(position_col) / chunk_size).alias("_order")
    )
    chunked = df.withColumn("_chunk", chunk_key)

    last_value = F.max_by(
        value_col, F.when(F.col(value_col).isNotNull(), F.col(position_col))
    )
    preceding_chunks_window = (
        Window.partitionBy(*[f"_chunk.{key}" for key in group_cols])
        .orderBy("_chunk._order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_values = (
        chunked.groupBy("_chunk")
        .agg(last_value.alias("last"))
        .select(
            "_chunk",
            F.last("last", ignorenulls=True)
            .over(preceding_chunks_window)
            .alias("_inherited"),
        )
    )

    within_chunk_window = (
        Window.partitionBy("_chunk")
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled_value = F.coalesce(
        F.last(value_col, ignorenulls=True).over(within_chunk_window), "_inherited"
    )
    return (
        chunked.join(carryover_values, "_chunk", "left")
        .withColumn(value_col, filled_value)
        .select(df.columns)
    )
