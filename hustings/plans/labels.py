"""Jobs that prepare texts for annotation and validate the labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators import labeling
from hustings.plans.study import COMMUNITY, TARGET, lexicon, target_comments
from hustings.sources.csv_files import export_tables, load_labeled_csv
from hustings.sources.labeling_sheets import export_sheet
from hustings.sources.tables import Tables
from hustings.workspace import create_scratch_folder, repartition_small_scan


def labeling_batches(
    spark: SparkSession,
    data: str,
    *,
    community: str = COMMUNITY,
    target: str = TARGET,
    size: int = 500,
) -> DataFrame:
    """Split comments about the target into consecutive batches, so labelling is resumable."""
    return labeling.labeling_batches(
        target_comments(Tables(spark, data), community, target), size
    )


def labeling_sample_export(
    spark: SparkSession,
    data: str,
    *,
    community: str = COMMUNITY,
    target: str = TARGET,
    size: int = 10_000,
    offset: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Export the first comments about the target as a CSV annotation sheet, and read it back."""
    comments = target_comments(Tables(spark, data), community, target)
    sample = labeling.labeling_sample(comments, size, offset)
    return export_sheet(sample, output or create_scratch_folder(spark, "labeling"))


def relabeling_export(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Export all annotated texts without their labels as a sheet for independent re-annotation."""
    annotated = Tables(spark, data).read("labeled_texts").filter(F.col("text") != "")
    texts = labeling.add_labeling_position(
        annotated.select("sample_id", "text").toDF("id", "body")
    )
    return export_sheet(texts, output or create_scratch_folder(spark, "labeling"))


def weak_label_export(
    spark: SparkSession,
    data: str,
    *,
    community: str = COMMUNITY,
    target: str = TARGET,
    output: str | None = None,
) -> DataFrame:
    """Label comments by sentiment toward the target, save them as CSV, and load the valid rows."""
    tables = Tables(spark, data)
    texts = target_comments(tables, community, target).withColumnRenamed("body", "text")
    labeled = labeling.weak_labels(texts, "text", target, lexicon(tables))
    folder = output or create_scratch_folder(spark, "labeling")
    export_tables({"weak_labels": labeled.select("label", "text")}, folder)
    return load_labeled_csv(spark, f"{folder}/weak_labels", report=folder)


def weak_label_agreement(
    spark: SparkSession, data: str, *, target: str = TARGET
) -> DataFrame:
    """Compare weak labels derived from targeted sentiment with the annotator's labels."""
    tables = Tables(spark, data)
    return labeling.label_agreement(
        repartition_small_scan(tables.read("labeled_texts")), target, lexicon(tables)
    )


def polarity_code_summary(
    spark: SparkSession, data: str, *, strict: bool = False, output: str | None = None
) -> DataFrame:
    """Summarize three-class polarity codes. Unknown codes are quarantined and raise if `strict`."""
    annotated = Tables(spark, data).read("labeled_texts")
    folder = output or create_scratch_folder(spark, "codes")
    invalid_rows = annotated.filter(labeling.has_unknown_code())
    invalid_rows.write.parquet(f"{folder}/unknown_codes")
    return labeling.polarity_code_summary(annotated, strict)
