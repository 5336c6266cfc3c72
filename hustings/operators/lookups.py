"""Strategies for joining a lookup table to a large table of texts or words.

Lookup tables that pass a size check are broadcast to every task, so the texts are never shuffled.
Tables that grow with the data use an equivalent join that works at any size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from hustings.functions.expressions import nested_literal
from hustings.functions.text import fingerprint
from hustings.workspace import stage

TEXT_KEY = "_text_key"
MAX_BROADCAST_ROWS = 500_000
BROADCAST_KEY_BYTES = 128
MAX_LIST_BYTES = 16 << 20


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect all rows of `df`, or return None if it has more than `max_rows`."""
    rows = df.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def require_small(df: DataFrame, key: str) -> int:
    """Return the row count of `df`, raising if its keys are too large to send to every task."""
    row_count, key_bytes = df.agg(F.count("*"), F.sum(F.octet_length(key))).first()
    if (key_bytes or 0) + row_count > MAX_LIST_BYTES:
        raise ValueError(
            f"The list of each {key} exceeds {MAX_LIST_BYTES} bytes; divide it"
        )
    return row_count


def inline_lookup(
    df: DataFrame, key: str, max_rows: int
) -> Callable[[Column], Column] | None:
    """Build a column function that maps a string key to a struct of the other columns of `df`.

    Unlike a join, it can be applied to array elements. Unknown keys map to null. Returns
    None if `df` has more than `max_rows`.
    """
    value_schema = df.drop(key).schema
    keyed = df.dropna(subset=key).select(
        F.hash(key), key, F.struct(*value_schema.names)
    )
    rows = collect_if_small(keyed, max_rows)
    if rows is None:
        return None
    # Spark map lookups are linear scans, so hash the entries into many small buckets.
    # With a low load factor, most unknown keys hit a null bucket.
    num_buckets = 3 * len(rows) + 1
    buckets = defaultdict(dict)
    for key_hash, word, value in rows:
        buckets[key_hash % num_buckets][word] = value.asDict()
    hash_table = nested_literal(
        [*map(buckets.get, range(num_buckets))],
        ArrayType(MapType(StringType(), value_schema)),
    )
    return lambda word: F.get(hash_table, F.pmod(F.hash(word), F.lit(num_buckets)))[
        word
    ]


def join_vocabulary(
    words: DataFrame, vocabulary: DataFrame, join_keys: list[str], frequency: Column
) -> DataFrame:
    """Left-join word occurrences to a vocabulary that grows with the data.

    A vocabulary with too many rows or bytes to broadcast is split by `frequency`. Short, common
    words (the hot keys, covering most occurrences) are broadcast; the rest use a shuffle join.
    """
    key_bytes = F.octet_length(F.concat_ws("", *join_keys))
    row_count, total_bytes, total_freq = vocabulary.agg(
        F.count("*"), F.sum(key_bytes), F.sum(frequency)
    ).first()
    if max(row_count, (total_bytes or 0) / BROADCAST_KEY_BYTES) <= MAX_BROADCAST_ROWS:
        return words.join(F.broadcast(vocabulary), join_keys, "left")
    # Fewer than n entries can each exceed 1/n of the total, which bounds the broadcast size.
    is_common = (frequency > total_freq / MAX_BROADCAST_ROWS) & (
        key_bytes <= BROADCAST_KEY_BYTES
    )
    common_vocab = F.broadcast(vocabulary.filter(is_common))
    rare_words = words.join(common_vocab, join_keys, "left_anti").join(
        vocabulary, join_keys, "left"
    )
    return words.join(common_vocab, join_keys).unionByName(rare_words)


def join_by_text(
    df: DataFrame, text: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add columns that depend only on the text, computing them once per distinct text.

    `transform` receives the distinct non-null texts with their `TEXT_KEY` and returns that key
    with the new columns, at most one row per key. Rows whose text it omits get nulls.
    """
    keyed = df.withColumn(TEXT_KEY, fingerprint(text))
    distinct_texts = keyed.select(TEXT_KEY, text).dropna(subset=text).distinct()
    return keyed.join(stage(transform(distinct_texts)), TEXT_KEY, "left").drop(TEXT_KEY)
