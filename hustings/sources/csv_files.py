"""Read and write UTF-8 CSV files with headers, round-tripping text losslessly."""

from __future__ import annotations

import secrets
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hustings.operators.labeling import drop_unlabeled, has_label
from hustings.sources.lines import read_lines
from hustings.workspace import create_scratch_folder

# Spark's defaults trim fields, escape with backslashes and rewrite line endings inside quotes.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a folder of CSV files. If `df` is sorted, the part file names preserve its order."""
    df.write.options(**_CSV_OPTIONS).csv(path, mode=mode, lineSep="\n")


def read_csv(
    spark: SparkSession, path: str, schema: str | StructType, line_sep: str = "\n"
) -> DataFrame:
    """Read CSV files, applying `schema` by position and ignoring header names."""
    # Use a random null marker that matches no text, so only empty unquoted fields are null.
    reader = spark.read.options(**_CSV_OPTIONS, nullValue=secrets.token_hex(16))
    return reader.csv(path, schema=schema, multiLine=True, lineSep=line_sep)


def export_tables(
    tables: Mapping[str, DataFrame], folder: str, mode: str = "errorifexists"
) -> dict[str, DataFrame]:
    """Write each table as CSV to `<folder>/<name>` and return the tables read back from there."""
    for name, df in tables.items():
        write_csv(df, f"{folder}/{name}", mode)
    return {
        name: read_csv(df.sparkSession, f"{folder}/{name}", df.schema)
        for name, df in tables.items()
    }


def read_sheet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a manually edited CSV, raising `ValueError` if any row has the wrong column count."""
    # Spreadsheet applications often save CSV files with CRLF line endings.
    header = read_lines(spark, path).first()
    line_sep = "\r\n" if header and header.line.endswith("\r") else "\n"

    column_names = StructType.fromDDL(schema).names
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema=", ".join(f"{name} string" for name in [*column_names, "_misfit"]),
        header=False,
        multiLine=True,
        lineSep=line_sep,
        columnNameOfCorruptRecord="_misfit",
    )
    if corrupt_row := raw_df.dropna(subset="_misfit").first():
        raise ValueError(
            f"{path} must have the columns {column_names}, but has {corrupt_row[-1][:200]!r}"
        )
    return read_csv(spark, path, schema, line_sep)


def filter_valid_labels(df: DataFrame, report: str | None) -> DataFrame:
    """Keep rows with a finite label, writing total and usable counts to `<report>/row_counts`."""
    counts = df.agg(F.count("*").alias("rows"), F.count_if(has_label()).alias("usable"))
    counts.write.parquet(
        f"{report or create_scratch_folder(df.sparkSession, 'sheet')}/row_counts"
    )
    return drop_unlabeled(df)


def read_labeled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a two-column CSV of `label` and `text`, converting empty text to null."""
    df = read_sheet(spark, path, "label double, text string")
    return df.withColumn("text", F.nullif("text", F.lit("")))


def load_labeled_csv(
    spark: SparkSession, path: str, report: str | None = None
) -> DataFrame:
    """Read a CSV of `label` and `text` and apply `filter_valid_labels`."""
    return filter_valid_labels(read_labeled_csv(spark, path), report)
