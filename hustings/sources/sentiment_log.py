"""The streaming sentiment log: one block per window, with its most frequent texts and scores.

Fri Apr 08 09:10:11 CDT 2016
hashtags<TAB>2
places<TAB>1
keywords<TAB>5
tweets<TAB>3
great rally #vote<TAB>3<TAB>0.612372
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.text import (
    extract_first_match,
    extract_all_matches,
    to_single_line,
)
from hustings.functions.times import (
    DAY,
    HOUR,
    floor_time,
    shift_time,
    format_utc_time,
    utc_day,
)
from hustings.operators.ordering import forward_fill
from hustings.operators.trends import KINDS
from hustings.sources.commits import FileTable
from hustings.sources.lines import Paths, read_numbered_lines
from hustings.sources.partitions import partition_overwrite_writer
from hustings.workspace import checkpoint

ENTRY_SCHEMA = (
    "path string, line_no bigint, logged_at timestamp, n bigint, score double"
)

# Log format: the fixed time zone, the date lines, and each entry's count and score.
_ZONE, _ZONE_HOURS = "CDT", -5
_DATE_LINE_PATTERN = (
    r"\A\s*(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
    rf"([A-Z][a-z][a-z] \d\d \d\d:\d\d:\d\d {_ZONE} \d{{4}})\s*\z"
)
_DATE_FORMAT = f"MMM dd HH:mm:ss '{_ZONE}' yyyy X"
_ENTRY_PATTERN = r"[0-9]{1,9}\t-?[0-9]+\.[0-9]+"


def parse_log(lines: DataFrame) -> DataFrame:
    """Parse log entries, forward-filling timestamps from the date lines within each file.

    Uses the last count and decimal score on each line. Lines before the first date are dropped.
    """
    date_with_offset = F.concat(
        extract_first_match("line", _DATE_LINE_PATTERN, 1),
        F.lit(f" {_ZONE_HOURS:+03d}"),
    )
    fields = F.struct(
        F.try_to_timestamp(date_with_offset, F.lit(_DATE_FORMAT)).alias("logged_at"),
        F.try_element_at(extract_all_matches("line", _ENTRY_PATTERN), F.lit(-1)).alias(
            "entry"
        ),
    )
    parsed = lines.select("path", "line_no", F.inline(F.array(fields)))
    matched_lines = checkpoint(parsed.dropna(how="all", subset=["logged_at", "entry"]))
    entries = forward_fill(matched_lines, "logged_at", ["path"], "line_no").dropna()
    return entries.select(
        "path",
        "line_no",
        "logged_at",
        F.substring_index("entry", "\t", 1).cast("bigint").alias("n"),
        F.substring_index("entry", "\t", -1).cast("double").alias("score"),
    )


def read_sentiment_log(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read log entries from files or folders."""
    return parse_log(read_numbered_lines(spark, paths))


def _format_date_line(time_column: str) -> Column:
    local_ts = shift_time(time_column, _ZONE_HOURS * HOUR)
    day = utc_day(local_ts)
    parts = [
        F.date_format(day, "EEE MMM dd"),
        format_utc_time(local_ts),
        F.lit(_ZONE),
        F.year(day),
    ]
    return F.concat_ws(" ", *parts)


def write_sentiment_log(
    cardinalities: DataFrame, top_texts: DataFrame, root: str, period: int = DAY
) -> None:
    """Write or overwrite one log file per `period` seconds, with blocks in chronological order."""
    count_lines = [F.concat_ws("\t", F.lit(kind), kind) for kind in KINDS]
    header = F.concat_ws("\n", _format_date_line("window_end"), *count_lines)
    headers = cardinalities.select(
        "window_end", F.lit(0).alias("rank"), header.alias("line")
    )
    entry = F.format_string("%s\t%d\t%.6f", to_single_line("text"), "n", "score")
    entries = top_texts.select("window_end", "rank", entry.alias("line"))
    # Partition size is bounded by the fixed number of windows per period and lines per window.
    lines = (
        headers.unionByName(entries)
        .withColumn("period", F.unix_seconds(floor_time("window_end", period)))
        .repartition("period")
        .sortWithinPartitions("period", "window_end", "rank")
    )
    partition_overwrite_writer(lines.select("period", "line"), ["period"]).text(root)


def get_entry_table(spark: SparkSession, root: str) -> FileTable:
    """Return the log entry table at `root`."""
    return FileTable(spark, root, ENTRY_SCHEMA)


def load_log(lines: DataFrame, root: str) -> int:
    """Load log files into the entry table at `root` and return their entry count."""
    _, entry_count = get_entry_table(lines.sparkSession, root).load(
        lines, parse_log(lines)
    )
    return entry_count
