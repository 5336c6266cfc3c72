"""Ordered, stratified splits of labelled texts into training and test sets."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate, groupby
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.operators.ordering import sort_with_balanced_partitions
from hustings.workspace import checkpoint


def _collect_fold_boundaries(
    keys: DataFrame, num_folds: int
) -> list[tuple[str, int, Any]]:
    """Return ordered (label, fold, last key) tuples from a DataFrame of labels and keys.

    The driver collects only one row per class and partition, then one per class and fold.
    """
    sorted_keys = checkpoint(sort_with_balanced_partitions(keys, keys.columns)).toDF(
        "label", "key"
    )
    indexed = sorted_keys.withColumns(
        {"partition": F.spark_partition_id(), "slot": F.monotonically_increasing_id()}
    )
    id_bounds = (
        indexed.groupBy("label", "partition")
        .agg(F.min("slot"), F.max("slot"))
        .collect()
    )

    boundaries = []
    for label, label_bounds in groupby(sorted(id_bounds), lambda row: row.label):
        id_ranges = [range(min_id, max_id + 1) for _, _, min_id, max_id in label_bounds]
        cum_counts = list(accumulate(map(len, id_ranges)))
        for fold in range(1, num_folds + 1):
            if end_row := fold * cum_counts[-1] // num_folds:
                idx = bisect_left(cum_counts, end_row)
                boundaries.append(
                    (label, fold, id_ranges[idx][end_row - cum_counts[idx] - 1])
                )

    boundary_rows = indexed.filter(
        F.col("slot").isin([row_id for _, _, row_id in boundaries])
    )
    key_by_row_id = dict(boundary_rows.select("slot", "key").collect())
    return [(label, fold, key_by_row_id[row_id]) for label, fold, row_id in boundaries]


def assign_folds(
    examples: DataFrame, key_col: str, labels: Sequence[str], num_folds: int
) -> DataFrame:
    """Filter to `labels` and split each class into folds, ordered by the unique `key_col`.

    For a class of n rows, `fold` f (1-based) ends at row floor(f * n / num_folds). Only the keys
    are sorted. Rows are then compared with each fold's last key, so the texts are never shuffled.
    """
    labelled = examples.filter(F.col("label").isin(*labels))
    fold_cases = [
        F.when((F.col("label") == label) & (F.col(key_col) <= last_key), fold)
        for label, fold, last_key in _collect_fold_boundaries(
            labelled.select("label", key_col), num_folds
        )
    ]
    return labelled.withColumn("fold", F.coalesce(*fold_cases, F.lit(num_folds)))


def split_by_class(
    examples: DataFrame,
    key_col: str,
    labels: Sequence[str],
    train_folds: int = 3,
    num_folds: int = 4,
) -> DataFrame:
    """Filter to `labels` and add a stratified `subset` column of `train` or `test`.

    Of a class's n rows ordered by `key_col`, the first floor(n * train_folds / num_folds) are
    assigned to `train`.
    """
    subset = F.when(F.col("fold") <= train_folds, "train").otherwise("test")
    return (
        assign_folds(examples, key_col, labels, num_folds)
        .withColumn("subset", subset)
        .drop("fold")
    )


def get_train_test_subsets(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets from the output of `split_by_class`."""
    is_train = F.col("subset") == "train"
    return split_df.filter(is_train).drop("subset"), split_df.filter(~is_train).drop(
        "subset"
    )
