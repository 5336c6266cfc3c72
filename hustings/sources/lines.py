"""Read text files into DataFrames of `path`, `line_no` and `line`, the input to all parsers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from hustings.operators.ordering import number_presorted_rows

Paths = str | Sequence[str]

# Split on line feeds only, since the text may contain carriage returns.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def file_path() -> Column:
    """Return the URL-decoded path of each row's source file."""
    return F.url_decode(
        F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
    ).alias("path")


def _read_text_files(spark: SparkSession, paths: Paths) -> DataFrame:
    return spark.read.options(**_TEXT_OPTIONS).text(
        paths if isinstance(paths, str) else [*paths]
    )


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read `path` and `line` from files, directory trees or glob patterns in a single scan."""
    return _read_text_files(spark, paths).select(
        file_path(), F.col("value").alias("line")
    )


def read_numbered_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read lines like `read_lines`, adding a 1-based `line_no` within each file.

    Large files are still read in parallel splits, with line numbers offset by per-split counts.
    """
    lines = _read_text_files(spark, paths).select(
        file_path(), "_metadata.file_block_start", F.col("value").alias("line")
    )
    numbered = number_presorted_rows(
        lines, ["path"], F.col("file_block_start"), "line_no"
    )
    return numbered.select("path", "line_no", "line")


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that accepts files of any age, overriding Spark's 7-day default."""
    return spark.readStream.option("maxFileAge", "36500d")


def stream_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stream `path` and `line` from files arriving at any depth under `root`."""
    lines = create_file_stream_reader(spark).options(**_TEXT_OPTIONS).text(root)
    return lines.select(file_path(), F.col("value").alias("line"))
