"""Tests for row numbering, ranking and forward fill on skewed data."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from hustings.operators.labeling import labeling_batches, labeling_sample
from hustings.operators.ordering import (
    forward_fill,
    add_row_number,
    sort_with_balanced_partitions,
)
from hustings.operators.ranking import (
    descending_order,
    format_ranked_list,
    top_k_per_group,
)
from hustings.sources.labeling_sheets import export_sheet
from tests.comparison import assert_rows
from tests.helpers import get_final_plan


@pytest.fixture
def skewed_rows():
    rng = Random(5)
    return [
        (rng.choice(["hot"] * 4 + ["a", None]), rng.randint(0, 40)) for _ in range(2000)
    ]


def compute_expected_row_numbers(rows):
    group_counts = Counter()
    for group, value in sorted(rows, key=lambda row: -row[1]):
        group_counts[group] += 1
        yield group, value, group_counts[group]


def test_group_row_numbers_are_consecutive_across_partitions(
    spark, as_if_large, skewed_rows
):
    df = spark.createDataFrame(skewed_rows, "group string, value int")
    result = add_row_number(df, ["group"], [F.desc("value")], "number")
    assert_rows(result, list(compute_expected_row_numbers(skewed_rows)))


@pytest.mark.parametrize("k", [3, 1100, None])
def test_top_k_per_group_with_small_large_and_unbounded_k(
    spark, as_if_large, skewed_rows, k
):
    df = spark.createDataFrame(skewed_rows, "group string, value int")
    expected = [
        (group, rank, value)
        for group, value, rank in compute_expected_row_numbers(skewed_rows)
    ]
    ranked = top_k_per_group(df, ["group"], [F.desc("value")], k)
    assert_rows(ranked, [row for row in expected if k is None or row[1] <= k])


def test_sort_balances_duplicate_rows_across_partitions(spark, as_if_large):
    df = spark.range(80_000, numPartitions=16).select((F.col("id") % 1).alias("value"))
    sizes = (
        sort_with_balanced_partitions(df, ["value"])
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert max(size for _, size in sizes) <= 80_000 / 4


def test_ties_are_broken_by_code_point(spark):
    rows = [(1, item, 2) for item in ("🙂", "\uffee", "a", "Z")] + [(1, "z", 3)]
    counts = spark.createDataFrame(rows, "group int, item string, n int")
    top_items = top_k_per_group(counts, ["group"], descending_order("n", "item"), 4)
    assert_rows(top_items.agg(format_ranked_list("item")), [("z:3 Z:2 a:2 \uffee:2",)])


def test_forward_fill_crosses_chunks_but_not_groups(spark, as_if_large):
    rng = Random(7)
    rows, expected = [], []
    for group in ("a", "b", None):
        last_value = None
        for position in sorted(rng.sample(range(-50, 900), 300)):
            value = rng.randint(0, 99) if rng.random() < 0.03 else None
            last_value = last_value if value is None else value
            rows.append((group, position, value))
            expected.append((group, position, last_value))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "group string, position int, value int")
    assert_rows(
        forward_fill(df, "value", ["group"], "position", chunk_size=16), expected
    )


def test_labeling_sheet_can_start_at_any_offset(spark, tmp_path):
    comments = spark.createDataFrame(
        [(2, "b"), (1, "z"), (2, "a"), (2, "a"), (3, "c")], "id bigint, body string"
    )
    offset_sheet = export_sheet(
        labeling_sample(comments, size=2, offset=2), str(tmp_path)
    )
    assert_rows(offset_sheet, [(2, "a", 0), (3, "b", 0)])
    sample = labeling_sample(comments, size=2)
    assert_rows(sample, [(0, 1, "z"), (1, 2, "a")])
    assert "TakeOrdered" in get_final_plan(
        sample
    ) and "rangepartitioning" not in get_final_plan(sample)
    assert_rows(
        labeling_batches(comments, size=2),
        [
            (0, 0, 1, "z"),
            (1, 0, 2, "a"),
            (2, 1, 2, "a"),
            (3, 1, 2, "b"),
            (4, 2, 3, "c"),
        ],
    )
