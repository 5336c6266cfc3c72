"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from hustings import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_TASKS_PER_SPLIT = 8
_STAGING_CONF = {
    # Shuffle files are no longer needed once the result has been written to a table.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle, regardless of the session's own config.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside a `with` block and restore the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below `spark.checkpoint.dir`.

    Only a local session may leave the setting out. It then gets a temporary folder, which is
    removed when the application ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    active_dir = sc.getCheckpointDir()
    if configured_dir:
        if not active_dir or not active_dir.startswith(
            f"{filesystem.qualify_path(spark, configured_dir)}/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif not active_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = f"{tempfile.gettempdir()}/hustings-{uuid.uuid4().hex}"
        filesystem.make_temporary_folder(spark, folder)
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder on shared storage that is removed when the application ends."""
    folder = f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    filesystem.make_temporary_folder(spark, folder)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`, preserving its partitioning and the row order in each partition."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def _materialize(df: DataFrame, folder: str) -> DataFrame:
    with session_settings(df.sparkSession, _STAGING_CONF):
        df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def _materialize_bucketed(
    df: DataFrame, folder: str, key: str, num_buckets: int
) -> DataFrame:
    spark = df.sparkSession
    table_name = f"hustings_stage_{uuid.uuid4().hex}"
    # One shuffle partition per bucket avoids reshuffling rows that were just grouped by the key.
    with session_settings(
        spark, {**_STAGING_CONF, "spark.sql.shuffle.partitions": str(num_buckets)}
    ):
        writer = df.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
        writer.saveAsTable(table_name, format="parquet", path=f"{folder}/rows")
    # Bucketing metadata exists only in the catalog. Dropping the external table keeps its files.
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` as a scratch table. Use this for results that feed a join.

    Spark then has accurate size statistics: it broadcasts the table only below the broadcast
    threshold, and otherwise shuffles both sides, which lets AQE split skewed partitions.
    """
    return _materialize(df, create_scratch_folder(df.sparkSession, "stage"))


class StagingSlot:
    """Holds one staged table at a time, such as the state of an iterative algorithm.

    When used as a context manager, it also deletes its last table on exit.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder: str | None = None

    def stage(self, df: DataFrame) -> DataFrame:
        """Stage `df`, then delete the previous table. `df` may read from the previous table."""
        return self._fill(lambda folder: _materialize(df, folder))

    def stage_in_buckets(self, df: DataFrame, key: str, num_buckets: int) -> DataFrame:
        """Like `stage`, but bucketed. Equally bucketed tables join and group on `key` without a shuffle."""
        return self._fill(
            lambda folder: _materialize_bucketed(df, folder, key, num_buckets)
        )

    def _fill(self, write_fn: Callable[[str], DataFrame]) -> DataFrame:
        folder = create_scratch_folder(self._spark, "stage")
        staged_df = write_fn(folder)
        self._clear()
        self._folder = folder
        return staged_df

    def _clear(self) -> None:
        if self._folder:
            filesystem.remove_temporary_folder(self._spark, self._folder)
            self._folder = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._clear()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle. Larger scans are returned unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    if 0 < 2 * num_splits <= num_cores:
        return df.repartition(min(num_cores, MAX_TASKS_PER_SPLIT * num_splits))
    return df
