"""Jobs that process the raw monthly files of the comment archive.

They read the `archive_lines` table, or the raw files directly if `files` is given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.operators import candidate_report as report
from hustings.operators.filters import filter_community_like
from hustings.operators.keywords import keyword_summary, top_keywords
from hustings.plans.study import COMMUNITY, YEARS
from hustings.sources.archive import parse_comments, validate_archive
from hustings.sources.comment_store import CommentStore
from hustings.sources.csv_files import export_tables
from hustings.sources.lines import read_lines
from hustings.sources.mention_volume import MentionVolumeTable
from hustings.sources.monthly_table import MonthlyTable
from hustings.sources.tables import Tables
from hustings.workspace import create_scratch_folder, repartition_small_scan


def _read_archive_comments(
    spark: SparkSession, data: str, files: Sequence[str] | None
) -> DataFrame:
    lines = (
        read_lines(spark, files) if files else Tables(spark, data).read("archive_lines")
    )
    return parse_comments(repartition_small_scan(lines))


def archive_records(
    spark: SparkSession, data: str, *, files: Sequence[str] | None = None
) -> DataFrame:
    """Parse the raw JSON lines into typed comment rows."""
    comments = _read_archive_comments(spark, data, files)
    return comments.select(
        "path", "id", "author", "subreddit", "created_utc", "ts", "body"
    )


def archive_validation(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine lines that would break or distort an analysis, and list their failure reasons."""
    lines = repartition_small_scan(Tables(spark, data).read("archive_lines"))
    quarantine = validate_archive(
        lines, output or create_scratch_folder(spark, "validation")
    )
    return quarantine.select("path", "line_no", "fault")


def archive_ingest(
    spark: SparkSession,
    data: str,
    *,
    months: Sequence[str] | None = None,
    strict: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Ingest the months missing from the `output` table and return line reconciliation counts."""
    table = MonthlyTable(spark, output or create_scratch_folder(spark, "archive"))
    table.ingest_lines(Tables(spark, data).read("archive_lines"), months, strict)
    return table.summary()


def comment_upsert(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Upsert archive comments into the store, keeping the latest retrieved version of each."""
    tables = Tables(spark, data)
    store = CommentStore(spark, output or create_scratch_folder(spark, "comments"))
    if store.is_new():
        store.add_stored(tables.read("forum_comments"))
    store.merge(repartition_small_scan(tables.read("archive_lines")))
    return store.comments().select("id", "source", "retrieved_on", "body")


def incremental_mention_volume(
    spark: SparkSession,
    data: str,
    *,
    community: str = COMMUNITY,
    output: str | None = None,
) -> DataFrame:
    """Update the monthly mention counts per candidate in `output` from unprocessed files."""
    tables = Tables(spark, data)
    folder = output or create_scratch_folder(spark, "volume")
    volume = MentionVolumeTable(spark, folder, tables.read("candidates"), community)
    volume.add_lines(tables.read("archive_lines"))
    return volume.totals()


def monthly_file_summary(
    spark: SparkSession,
    data: str,
    *,
    files: Sequence[str] | None = None,
    community: str = COMMUNITY,
    k: int = 10,
) -> DataFrame:
    """Summarize each monthly file: comment count, one community's vocabulary size and top words."""
    tables = Tables(spark, data)
    comments = _read_archive_comments(spark, data, files)
    community_body = F.when(F.col("subreddit") == community, F.col("body"))
    return keyword_summary(
        comments.withColumn("body", community_body),
        tables.read("stopwords"),
        ["path"],
        k,
    )


def candidate_csv_export(
    spark: SparkSession,
    data: str,
    *,
    files: Sequence[str] | None = None,
    community: str = COMMUNITY,
    years: Sequence[int] = YEARS,
    k: int = 15,
    output: str | None = None,
) -> DataFrame:
    """Export candidate volume and keywords as CSV for communities with `community` in the name."""
    tables = Tables(spark, data)
    candidates = tables.read("candidates")
    comments = _read_archive_comments(spark, data, files)
    mentions = report.materialize_mentions(
        filter_community_like(comments, community), candidates
    )
    volume = report.volume_with_totals(mentions, candidates, years)
    keywords = top_keywords(mentions, tables.read("stopwords"), ["candidate"], k)
    exported = export_tables(
        {
            "volume": volume.orderBy("year", "candidate"),
            "keywords": keywords.orderBy("candidate", "rank"),
        },
        output or create_scratch_folder(spark, "export"),
        mode="overwrite",
    )
    return report.to_report_section(
        exported["volume"], "volume", "year", "posts"
    ).unionByName(
        report.to_report_section(exported["keywords"], "keywords", "word", "n")
    )
