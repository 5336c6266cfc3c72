"""Export and load annotation sheets with the columns `position`, `body` and `label`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.sources.csv_files import export_tables, read_sheet, filter_valid_labels
from hustings.workspace import StagingSlot

PLACEHOLDER_LABEL = 0


def export_sheet(texts: DataFrame, folder: str) -> DataFrame:
    """Write `texts` (`position`, `id`, `body`) to the CSV `sheet` in `folder`, and read it back.

    Ids are hidden from annotators. The `positions` table in `folder` maps positions back to ids.
    """
    with StagingSlot(texts.sparkSession) as slot:
        texts = slot.stage(texts)
        sheet = texts.select(
            "position", "body", F.lit(PLACEHOLDER_LABEL).alias("label")
        )
        exported = export_tables({"sheet": sheet.orderBy("position")}, folder)
        texts.select("position", "id").write.parquet(f"{folder}/positions")
    return exported["sheet"]


def load_filled_sheet(
    spark: SparkSession, path: str, export_folder: str, report: str | None = None
) -> DataFrame:
    """Load the annotated rows that have a finite label, looking up each `id` by `position`.

    `export_folder` is the folder written by `export_sheet`. Rows may be in any order, and a
    position that was never exported gets a null id.
    """
    sheet = read_sheet(spark, path, "position bigint, body string, label double")
    positions = spark.read.schema("position bigint, id bigint").parquet(
        f"{export_folder}/positions"
    )
    labeled = filter_valid_labels(sheet, report).join(positions, "position", "left")
    return labeled.select("position", "id", "body", "label")
