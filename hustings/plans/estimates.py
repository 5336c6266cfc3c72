"""Approximate jobs that trade a small, known error for bounded memory and minimal shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hustings.operators import sketches
from hustings.plans.study import YEARS, all_mentions
from hustings.sources.tables import Tables
from hustings.workspace import create_scratch_folder, repartition_small_scan


def approx_unique_authors(
    spark: SparkSession,
    data: str,
    *,
    years: Sequence[int] = YEARS,
    output: str | None = None,
) -> DataFrame:
    """Save monthly author sketches per candidate and estimate yearly and total distinct counts."""
    table_path = f"{output or create_scratch_folder(spark, 'sketches')}/monthly_authors"
    monthly_sketches = sketches.monthly_author_sketches(
        all_mentions(Tables(spark, data)), years
    )
    monthly_sketches.write.parquet(table_path)
    return sketches.estimate_authors_per_period(
        spark.read.schema(monthly_sketches.schema).parquet(table_path)
    )


def approx_vocabulary_size(
    spark: SparkSession, data: str, *, years: Sequence[int] = YEARS
) -> DataFrame:
    """Estimate the yearly growth of the archive's vocabulary size and community count."""
    tables = Tables(spark, data)
    return sketches.estimate_vocabulary_growth(
        repartition_small_scan(tables.comments()), tables.read("stopwords"), years
    )


def approx_frequent_keywords(
    spark: SparkSession, data: str, *, min_share: float = 0.001
) -> DataFrame:
    """Find the archive's frequent words without keeping a count for every word."""
    tables = Tables(spark, data)
    return sketches.estimate_frequent_words(
        repartition_small_scan(tables.comments()), tables.read("stopwords"), min_share
    )


def approx_comment_lengths(
    spark: SparkSession, data: str, *, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of comment length, in tokens, for each community."""
    return sketches.estimate_comment_length_percentiles(
        repartition_small_scan(Tables(spark, data).comments()), percentiles
    )
