"""Read a corpus stored as a directory tree of UTF-8 text files, with one subfolder per class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings import filesystem


def read_corpus(spark: SparkSession, root: str, pattern: str = "*.txt") -> DataFrame:
    """Return one row per non-empty file under `root` whose name matches `pattern`.

    `file_id` is the path relative to `root`, `folder` its first segment (null for top-level
    files), `text` the raw content, and `n_chars` its length in code points.
    """
    prefix = filesystem.qualify_path(spark, root).rstrip("/") + "/"
    files = spark.read.load(
        root, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    file_id = F.substr("path", F.lit(len(prefix) + 1))
    text = F.col("content").cast("string")
    return files.filter(F.col("length") > 0).select(
        file_id.alias("file_id"),
        F.when(file_id.contains("/"), F.substring_index(file_id, "/", 1)).alias(
            "folder"
        ),
        text.alias("text"),
        F.length(text).alias("n_chars"),
    )


def load_corpus(
    spark: SparkSession, root: str, folder: str, pattern: str = "*.txt"
) -> DataFrame:
    """Load a corpus into a new Parquet table `documents` under `folder` and return the table."""
    documents = read_corpus(spark, root, pattern)
    documents.hint("rebalance").write.parquet(f"{folder}/documents")
    return spark.read.schema(documents.schema).parquet(f"{folder}/documents")
