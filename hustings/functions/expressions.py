"""Helpers for building efficient query plans."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def nested_literal(value: Sequence | Mapping, data_type: DataType | str) -> Column:
    """Build a nested literal from JSON, avoiding the per-element JVM calls that `lit` makes."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def literal_table(spark: SparkSession, *columns: Column) -> DataFrame:
    """Build a DataFrame of literals, like a `SELECT` without `FROM`. Needs no Python workers."""
    return spark.range(1, numPartitions=1).select(*columns)


def string_table(spark: SparkSession, name: str, values: Sequence[str]) -> DataFrame:
    """Build a single-column DataFrame with one row per string."""
    return literal_table(
        spark, F.explode(nested_literal(list(values), "array<string>")).alias(name)
    )


def with_optimizer_barrier(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream operators do not re-evaluate it.

    Spark inlines projected expressions into subsequent filters and aggregates. It cannot inline
    across a generator, and this one yields exactly one row per input row.
    """
    return F.explode(F.array(expr))
