"""Export the trend report as CSV tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hustings.operators.trend_report import build_trend_report
from hustings.sources.csv_files import export_tables


def export_trend_report(
    snapshots: DataFrame, entries: DataFrame, folder: str, time_zone: str = "UTC"
) -> DataFrame:
    """Write each report table to a new subfolder and return the hourly overview."""
    report = build_trend_report(snapshots, entries, time_zone)
    export_tables(report._asdict(), folder)
    return report.overview
