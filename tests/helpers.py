"""Shared test utilities."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

# Simulate query plans for large data by disabling broadcast joins and partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def evaluate(
    spark: SparkSession, expression: Column, texts: Sequence[str | None]
) -> list:
    """Evaluate an expression over a `text` column and return the results in input order."""
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [value for (value,) in df.select(expression).collect()]


def parse_utc(text: str) -> datetime:
    """Parse an ISO timestamp as a timezone-aware UTC datetime, for use as test input."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def parse_naive_utc(text: str) -> datetime:
    """Parse an ISO timestamp as a naive UTC datetime, as returned by `collect_sorted_rows`."""
    return datetime.fromisoformat(text)


def write_files(root: Path, contents: Mapping[str, str]) -> str:
    """Write UTF-8 files under `root` and return its path."""
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content.encode())
    return str(root)


def read_part_lines(folder: Path) -> list[str]:
    """Read the lines of all part files under `folder`, in path order."""
    part_files = sorted(folder.rglob("part-*"))
    return [
        line
        for path in part_files
        for line in path.read_bytes().decode().split("\n")[:-1]
    ]


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan, omitting AQE's initial plans."""
    df.collect()
    lines, skip_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().split("\n"):
        depth = len(line) - len(line.lstrip(" :+-"))
        if skip_depth is not None and depth >= skip_depth:
            continue
        skip_depth = depth if "== Initial Plan ==" in line else None
        lines.append(line)
    return "\n".join(lines)


def measure_peak_memory(df: DataFrame) -> int:
    """Run a query and sum the peak memory of its sorts and aggregations across all tasks."""

    def sum_peak_memory(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_peak_memory(node.plan())
        peak_metric = node.metrics().get("peakMemory")
        children = node.children()
        node_peak = peak_metric.get().value() if peak_metric.isDefined() else 0
        return node_peak + sum(
            sum_peak_memory(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_peak_memory(df._jdf.queryExecution().executedPlan().executedPlan())
