"""Corpus tables, each stored as a `<name>.parquet` file or directory under a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "embeddings": ("vec_id", "embedding"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from `data_dir`, selecting the columns listed in `TABLE_COLUMNS`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet").select(
        *TABLE_COLUMNS[table_name]
    )
