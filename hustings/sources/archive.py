"""Parse and validate the raw comment archive: monthly JSON Lines files named `RC_YYYY-MM.json`."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.expressions import with_optimizer_barrier
from hustings.functions.text import fingerprint, extract_first_match, has_content
from hustings.functions.times import utc_day
from hustings.sources.lines import Paths, read_lines
from hustings.sources.tables import with_comment_time
from hustings.workspace import stage

RECORD = "record"
REJECTED = "rejected"
BLANK = "blank"
MONTHLY_FILE_PATTERN = r"RC_([0-9]{4}-[0-9]{2})\.json"

_TEXT_FIELDS = ("author", "subreddit", "body")
_NUMBER_FIELDS = ("id", "parent_id", "created_utc", "retrieved_on")
# Read every field as a string so that a type mismatch affects only that field.
_RECORD_SCHEMA = ", ".join(
    f"{name} string" for name in (*_TEXT_FIELDS, *_NUMBER_FIELDS)
)
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
# Prefix for values that were originally JSON numbers. Randomized to avoid collisions with input.
_NUMBER_SENTINEL = f"n{secrets.token_hex(8)}n"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def file_month() -> Column:
    """Extract `YYYY-MM` from a monthly file's `path`, or null if the path doesn't match."""
    return extract_first_match("path", rf"{MONTHLY_FILE_PATTERN}\z", 1)


def _quote_numbers(line_col: str) -> Column:
    """Quote numeric fields with a sentinel prefix so that the parser doesn't reformat them."""
    key_patterns = (
        "".join(rf"(?:{c}|\\u(?i:{ord(c):04x}))" for c in name)
        for name in _NUMBER_FIELDS
    )
    field_pattern = rf'("(?:{"|".join(key_patterns)})"\s*:\s*)({_JSON_NUMBER})'
    return F.regexp_replace(line_col, field_pattern, f'$1"{_NUMBER_SENTINEL}$2"')


def _with_parsed_record(lines: DataFrame) -> DataFrame:
    """Add `record`: the parsed line if it is exactly one JSON object, otherwise null."""
    # Spark's parser ignores anything after the first value. Wrap the line in an envelope with
    # random keys: the end marker is the second element only if the line is one well-formed value.
    values_key, marker_key = (
        f"{key}_{secrets.token_hex(8)}" for key in ("values", "seal")
    )
    prefix = F.lit(f'{{"{values_key}":[')
    suffix = F.lit(f',{{"{marker_key}":true}}]}}')
    envelope = F.concat(prefix, _quote_numbers("line"), suffix)
    schema = f"{values_key} array<struct<{_RECORD_SCHEMA}, {marker_key} boolean>>, error string"
    parsed = with_optimizer_barrier(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS))
    payload, end_marker = (F.get(f"opened.{values_key}", index) for index in (0, 1))
    record = F.when(end_marker[marker_key] & F.col("opened.error").isNull(), payload)
    return lines.withColumn("opened", parsed).withColumn("record", record)


def _parse_integer_field(field: str) -> Column:
    value = F.col(f"record.{field}")
    number = F.when(
        value.startswith(_NUMBER_SENTINEL), F.replace(value, F.lit(_NUMBER_SENTINEL))
    )
    return number.try_cast("bigint").alias(field)


def _parse_text_field(field: str) -> Column:
    """Return a field as text: strings decoded, numbers verbatim, and other values as JSON."""
    value = F.col(f"record.{field}")
    return (
        F.when(~value.contains(_NUMBER_SENTINEL), value)
        .when(
            value.startswith(_NUMBER_SENTINEL),
            F.replace(value, F.lit(_NUMBER_SENTINEL)),
        )
        .otherwise(F.regexp_replace(value, f'"{_NUMBER_SENTINEL}([^"]*)"', "$1"))
        .alias(field)
    )


def parse_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Add each line's parse `status` and, for valid records, the comment fields.

    The status is `record` if the line is exactly one valid JSON object, `blank` if it contains only
    whitespace, and `rejected` otherwise. If `strict` is set, a rejected line fails the job.
    """
    parse_error = F.raise_error(
        F.format_string("Not a JSON object in %s: %.200s", "path", "line")
    )
    status = (
        F.when(F.col("record").isNotNull(), RECORD)
        .when(~has_content("line"), BLANK)
        .otherwise(parse_error if strict else REJECTED)
    )
    return _with_parsed_record(lines).select(
        *lines.columns,
        status.alias("status"),
        _parse_integer_field("id"),
        _parse_integer_field("parent_id"),
        _parse_text_field("author"),
        _parse_text_field("subreddit"),
        _parse_text_field("created_utc"),
        _parse_integer_field("retrieved_on"),
        _parse_text_field("body"),
    )


def parse_comments(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse valid archive lines into comments with their source `path` and timestamp `ts`."""
    records = parse_lines(lines, strict).filter(F.col("status") == RECORD)
    return with_comment_time(records.drop("status", "line"))


def read_comments(spark: SparkSession, paths: Paths, strict: bool = False) -> DataFrame:
    """Read comments from an archive file, a list of files, a folder or a glob pattern."""
    return parse_comments(read_lines(spark, paths), strict)


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that fail data quality checks, with the first failure in `fault`."""
    hashed_lines = lines.filter(has_content("line")).withColumn(
        "digest", fingerprint("line")
    )
    # Aggregate first to avoid skew: a heavily duplicated line would otherwise overload one task.
    duplicates = stage(
        hashed_lines.groupBy("path", "digest")
        .agg(F.min("line_no").alias("first_line_no"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    failure_reason = (
        F.when(F.col("status") == REJECTED, "malformed")
        .when(F.col("subreddit").isNull(), "no_subreddit")
        .when(F.col("body").isNull(), "no_body")
        .when(F.col("ts").isNull(), "bad_time")
        .when(
            ~file_month().eqNullSafe(F.date_format(utc_day("ts"), "yyyy-MM")),
            "wrong_month",
        )
        .when(F.col("line_no") > F.col("first_line_no"), "repeat")
    )
    parsed = with_comment_time(
        parse_lines(hashed_lines.join(duplicates, ["path", "digest"], "left"))
    )
    validated = parsed.select(
        "path", "line_no", "line", with_optimizer_barrier(failure_reason).alias("fault")
    )
    return validated.dropna(subset="fault")


def validate_archive(lines: DataFrame, folder: str) -> DataFrame:
    """Write the result of `find_invalid_lines` to `quarantine` in a new `folder` and read it back.

    Also writes `fault_counts`, with the number of invalid `lines` per file and failure reason.
    """
    invalid_lines = find_invalid_lines(lines)
    invalid_lines.write.parquet(f"{folder}/quarantine")
    quarantine = lines.sparkSession.read.schema(invalid_lines.schema).parquet(
        f"{folder}/quarantine"
    )
    counts = quarantine.groupBy("path", "fault").agg(F.count("*").alias("lines"))
    counts.write.parquet(f"{folder}/fault_counts")
    return quarantine
