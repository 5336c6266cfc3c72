"""Incremental ingestion of the raw archive into a Parquet table, by month."""

from __future__ import annotations

import logging
import re
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings import filesystem
from hustings.functions.expressions import string_table
from hustings.functions.times import epoch_seconds
from hustings.sources.archive import (
    BLANK,
    MONTHLY_FILE_PATTERN,
    RECORD,
    REJECTED,
    file_month,
    parse_lines,
)
from hustings.sources.lines import read_lines
from hustings.sources.partitions import read_table, partition_overwrite_writer
from hustings.sources.tables import COMMENT_SCHEMA, with_comment_time

logger = logging.getLogger(__name__)

LINES_PER_CHUNK = 10_000


class MonthlyTable:
    """The archive, stored under `root` as `lines/status=<record|rejected|blank>/month=<YYYY-MM>`.

    A month is recorded in `loaded_months` only after all its lines are written, so an interrupted
    load is retried on the next run and its partial output is overwritten.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._lines = f"{root}/lines"
        self._loaded = f"{root}/loaded_months"

    def loaded_months(self) -> set[str]:
        """Return the months that are fully loaded."""
        manifest = read_table(self._spark, self._loaded, "month string")
        return {row.month for row in manifest.collect()}

    def ingest_folder(
        self, source: str, months: Collection[str] | None = None, strict: bool = False
    ) -> list[str]:
        """Recursively load the monthly files under `source` and return the newly loaded months.

        Only opens files for the requested `months` (all by default) that aren't loaded yet.
        If `strict`, a rejected line fails the load.
        """
        month_by_path = {
            path: match[1]
            for path in filesystem.list_files_recursive(self._spark, source, "*.json")
            if (match := re.search(f"{MONTHLY_FILE_PATTERN}$", path))
        }
        pending = self._pending(month_by_path.values(), months)
        if pending:
            files = [path for path, month in month_by_path.items() if month in pending]
            self._load(read_lines(self._spark, files), pending, strict)
        return pending

    def ingest_lines(
        self,
        lines: DataFrame,
        months: Collection[str] | None = None,
        strict: bool = False,
    ) -> list[str]:
        """Load new months like `ingest_folder`, but from a DataFrame of lines."""
        month_rows = lines.select(file_month()).distinct().collect()
        pending = self._pending([month for (month,) in month_rows if month], months)
        if pending:
            # Input rows are unordered. Repartition by file chunk so that each task writes few
            # months and a large month is spread across many tasks.
            chunk_id = F.floor(F.col("line_no") / LINES_PER_CHUNK)
            pending_lines = lines.filter(file_month().isin(pending))
            num_partitions = max(
                self._spark.sparkContext.defaultParallelism,
                lines.rdd.getNumPartitions(),
            )
            self._load(
                pending_lines.repartition(num_partitions, "path", chunk_id),
                pending,
                strict,
            )
        return pending

    def _pending(
        self, available: Iterable[str], requested: Collection[str] | None
    ) -> list[str]:
        missing = set(available) - self.loaded_months()
        return sorted(missing if requested is None else missing.intersection(requested))

    def _load(self, lines: DataFrame, months: list[str], strict: bool) -> None:
        parsed = parse_lines(lines.select("path", "line"), strict).withColumns(
            {
                "month": file_month(),
                "line": F.when(F.col("status") == REJECTED, F.col("line")),
            }
        )
        partition_overwrite_writer(parsed, ["status", "month"]).parquet(self._lines)
        string_table(self._spark, "month", months).write.mode("append").parquet(
            self._loaded
        )
        logger.info("Loaded %d months into %s", len(months), self._lines)

    def comments(self) -> DataFrame:
        """Return the loaded comments with their source `path` and `month` and timestamp `ts`."""
        schema = f"path string, {COMMENT_SCHEMA}, month string"
        return with_comment_time(
            read_table(self._spark, f"{self._lines}/status={RECORD}", schema)
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their `path` and `month`."""
        schema = "path string, line string, month string"
        return read_table(self._spark, f"{self._lines}/status={REJECTED}", schema)

    def summary(self) -> DataFrame:
        """Count lines by status, and records without a valid timestamp, for each `month`."""
        schema = "created_utc string, status string, month string"
        status = F.col("status")
        has_invalid_timestamp = (status == RECORD) & epoch_seconds(
            "created_utc"
        ).isNull()
        return (
            read_table(self._spark, self._lines, schema)
            .groupBy("month")
            .agg(
                F.count_if(status == RECORD).alias("records"),
                F.count_if(status == REJECTED).alias("rejected"),
                F.count_if(status == BLANK).alias("blank"),
                F.count_if(has_invalid_timestamp).alias("untimed"),
            )
        )
