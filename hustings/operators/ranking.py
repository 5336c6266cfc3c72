"""Ranking and top-k helpers. Ranks are 1-based row numbers, so sort keys should break all ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.operators.ordering import Order, add_row_number


def descending_order(metric: Column | str, tiebreak_col: str) -> Order:
    """Return sort keys for `metric` descending, then `tiebreak_col` in code-point order."""
    return [F.desc(metric), tiebreak_col]


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top `k` rows, with `rank` as the first column."""
    top_rows = df.orderBy(*order_by).limit(k)
    # The unpartitioned window is safe because it holds at most k rows.
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int | None
) -> DataFrame:
    """Return the top `k` rows per group (all if `k` is None), with `rank` after the group keys."""
    group_limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k is not None and k <= group_limit_threshold:
        # Spark applies the group limit in each task before the shuffle, so skewed groups stay small.
        ranked = df.withColumn(
            "rank",
            F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
    else:
        ranked = add_row_number(df, group_cols, order_by, "rank")
    if k is not None:
        ranked = ranked.filter(F.col("rank") <= k)
    other_cols = [name for name in df.columns if name not in group_cols]
    return ranked.select(*group_cols, F.col("rank").cast("int"), *other_cols)


def format_ranked_list(item: Column | str) -> Column:
    """Aggregate rows into an `item:n item:n ...` string in rank order, skipping null items."""
    entry = F.concat(item, F.lit(":"), F.col("n").cast("string")).alias("entry")
    return F.array_join(
        F.sort_array(F.collect_list(F.struct("rank", entry)))["entry"], " "
    )


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Append the columns of the single-row aggregate `totals` to every row."""
    subquery = totals.select(F.struct("*")).scalar()
    return df.withColumn("_totals", subquery).select(*df.columns, "_totals.*")
