"""Helpers for reading partitioned tables and writing them with dynamic partition overwrite."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hustings import filesystem
from hustings.workspace import session_settings

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def partition_overwrite_writer(
    df: DataFrame, partition_by: Sequence[str]
) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in `df`."""
    return (
        df.write.partitionBy(*partition_by)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )


def disable_partition_coalescing(spark: SparkSession) -> AbstractContextManager:
    """Prevent AQE from coalescing a small shuffle into one task that writes every partition."""
    return session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    )


def overwrite_partitions(
    df: DataFrame, partition_by: Sequence[str], path: str, order: Sequence[str] = ()
) -> None:
    """Overwrite Parquet partitions. Small ones get one file; large ones are split across tasks."""
    rebalanced = df.hint("rebalance", *partition_by).sortWithinPartitions(
        *partition_by, *order
    )
    with disable_partition_coalescing(df.sparkSession):
        partition_overwrite_writer(rebalanced, partition_by).parquet(path)


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(0).select(*null_columns).limit(0)


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the `schema` columns of a Parquet table, or an empty DataFrame if it doesn't exist."""
    if not filesystem.exists(spark, path):
        return create_empty_df(spark, schema)
    # Cap listing parallelism, or Spark would launch one listing task per partition.
    parallelism = str(spark.sparkContext.defaultParallelism)
    with session_settings(spark, {_LISTING_PARALLELISM_KEY: parallelism}):
        return (
            spark.read.schema(schema)
            .parquet(path)
            .select(StructType.fromDDL(schema).names)
        )
