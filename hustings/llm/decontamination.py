"""Detect and remove benchmark contamination in training documents.

The normalised benchmark items are compiled into a suffix automaton that is sent to every task. If
the benchmark fits in one automaton, documents are matched map-side without a shuffle. A larger
benchmark is split into shards, whose automata are built inside the tasks. A Bloom filter then
selects candidate text segments, and each segment is routed to the shards that contain one of its
word windows, so the documents are scanned twice regardless of benchmark size.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.llm.suffix_automaton import WindowAutomaton
from hustings.llm.tasks import (
    map_rows,
    make_struct_udf,
    get_shuffle_partitions,
    to_utf8_bytes,
)
from hustings.llm.window_screen import WindowBloomFilter
from hustings.llm.words import ngram_hashes, merge_spans, word_hashes
from hustings.workspace import StagingSlot, stage

# A shard gets one task per this many bytes of candidate segments per byte of its automaton.
SEGMENT_BYTES_PER_ITEM_BYTE = 32
# Words are runs of ASCII letters, digits and non-ASCII bytes.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(bytes([byte])) else 32 for byte in range(256)
).lower()
_MATCHES_SCHEMA = "struct<spans: array<array<long>>, items: array<string>>"
_CONTAMINATION_SCHEMA = (
    "n_words long, n_hit long, items array<string>, contaminated boolean, "
    "spans array<struct<first: long, stop: long>>, cut_text string"
)


@dataclass(frozen=True)
class ContaminationThresholds:
    """Thresholds for flagging documents and removing matched spans.

    A document is contaminated if matching windows of `window_words` words cover at least
    `coverage_percent` of its words, in which case all its matched spans are removed. In other
    documents, only spans of at least `span_words` words are removed.
    """

    window_words: int = 13
    coverage_percent: int = 5
    span_words: int = 13


def normalize_words(text: bytes) -> list[bytes]:
    """Split text into words, lowercasing ASCII letters."""
    return text.translate(_NORMALIZATION_TABLE).split()


def _find_matches(
    automaton: WindowAutomaton, words: list[bytes]
) -> tuple[list[tuple], set]:
    spans, item_ids = [], set()
    for start, stop, matched_ids in automaton.occurrences(words):
        spans.append((start, stop))
        item_ids |= matched_ids
    return merge_spans(spans), item_ids - {None}


def _remove_spans(text: bytes, spans: Iterable[tuple[int, int]]) -> str:
    """Remove the given word spans from the original text."""
    offsets = [word.span() for word in _WORD.finditer(text)]
    byte_spans = [
        (0, 0),
        *((offsets[a][0], offsets[b - 1][1]) for a, b in spans),
        (len(text), len(text)),
    ]
    remaining = b"".join(
        text[start:stop] for (_, start), (stop, _) in pairwise(byte_spans)
    )
    return remaining.decode(errors="replace")


def _check_contamination(
    text: bytes,
    earlier: list | None,
    automaton: WindowAutomaton,
    limits: ContaminationThresholds,
) -> tuple:
    words = normalize_words(text)
    spans, item_ids = _find_matches(automaton, words)
    for shard_matches in earlier or ():
        spans = merge_spans([*spans, *map(tuple, shard_matches["spans"])])
        item_ids.update(shard_matches["items"])
    n_hit = sum(stop - start for start, stop in spans)
    contaminated = n_hit > 0 and 100 * n_hit >= limits.coverage_percent * len(words)
    spans_to_remove = [
        (a, b) for a, b in spans if contaminated or b - a >= limits.span_words
    ]
    cleaned_text = _remove_spans(text, spans_to_remove) if spans_to_remove else None
    return len(words), n_hit, sorted(item_ids), contaminated, spans, cleaned_text


def _tokenize_items(rows: Iterator[tuple]) -> Iterator[tuple]:
    return ((normalize_words(text),) for (text,) in rows)


def _find_candidate_segments(
    rows: Iterator[tuple], screen: WindowBloomFilter
) -> Iterator[tuple]:
    for digest, text in rows:
        words = normalize_words(text)
        for start, stop in screen.suspect_spans(words):
            yield digest, start, b" ".join(words[start:stop])


def _hash_shard_windows(rows: Iterator[tuple], window_words: int) -> Iterator[tuple]:
    for shard, text in rows:
        if words := normalize_words(text):
            keys = ngram_hashes(word_hashes(words), min(window_words, len(words)))
            yield shard, np.unique(keys.view(np.int64))


def _hash_segment_windows(
    rows: Iterator[tuple], widths: tuple[int, ...]
) -> Iterator[tuple]:
    for digest, offset, segment in rows:
        hashes = word_hashes(segment.split())
        for width in widths:
            yield digest, offset, np.unique(ngram_hashes(hashes, width).view(np.int64))


def _route_segments_to_shards(
    candidates: DataFrame, items: DataFrame, widths: tuple[int, ...], window_words: int
) -> DataFrame:
    """Pair each candidate segment with every shard (`share`) that has a matching window hash."""
    hash_items = partial(_hash_shard_windows, window_words=window_words)
    hash_segments = partial(_hash_segment_windows, widths=widths)
    join_key = F.explode("keys").alias("key")
    shard_keys = map_rows(
        items.select("share", "text"), hash_items, "share long, keys array<long>"
    )
    segment_keys = map_rows(
        candidates, hash_segments, "digest string, offset long, keys array<long>"
    )
    matches = segment_keys.select("digest", "offset", join_key).join(
        shard_keys.select("share", join_key).distinct(), "key"
    )
    return candidates.join(matches.drop("key").distinct(), ["digest", "offset"])


def _match_salted_groups(rows: Iterator[tuple], window_words: int) -> Iterator[tuple]:
    """Build an automaton from each salted group's items and match the segments that follow."""
    for (_, _, is_segment), group in groupby(rows, itemgetter(0, 1, 2)):
        if not is_segment:
            shard_items = (
                (item_id, normalize_words(text)) for *_, item_id, _, text in group
            )
            automaton = WindowAutomaton(shard_items, window_words)
            continue
        for *_, digest, offset, segment in group:
            spans, item_ids = _find_matches(automaton, segment.split())
            if spans:
                yield digest, (
                    [(offset + a, offset + b) for a, b in spans],
                    sorted(item_ids),
                )


def _build_salted_groups(
    items: DataFrame, segments: DataFrame, group_bytes: int
) -> DataFrame:
    """Salt each shard into groups of all its items followed by about `group_bytes` of segments."""
    n_salts = F.ceil(F.sum(F.octet_length("stretch")) / group_bytes).alias("n_lanes")
    salt_counts = segments.groupBy("share").agg(n_salts)
    sort_keys = ["share", "lane", "is_stretch"]
    all_salts = F.explode(F.sequence(F.lit(0), F.col("n_lanes") - 1))
    segment_salt = F.pmod(F.xxhash64("digest", "offset"), "n_lanes")
    items = items.join(salt_counts, "share")
    segments = segments.join(salt_counts, "share")
    return (
        items.select("share", all_salts, F.lit(False), "item_id", F.lit(0), "text")
        .toDF(*sort_keys, "name", "offset", "text")
        .union(
            segments.select(
                "share", segment_salt, F.lit(True), "digest", "offset", "stretch"
            )
        )
        .repartition(get_shuffle_partitions(items.sparkSession), "share", "lane")
        .sortWithinPartitions(sort_keys)
    )


def _find_sharded_matches(
    documents: DataFrame, items: DataFrame, window_words: int, group_bytes: int
) -> DataFrame:
    """Collect all shards' matches into `found`, with one row per matching text's `digest`."""
    item_words = map_rows(items.select("text"), _tokenize_items, "words array<binary>")
    bloom_filter = WindowBloomFilter.of(item_words, window_words)
    texts = documents.select(
        F.sha2(to_utf8_bytes("text"), 256).alias("digest"),
        to_utf8_bytes("text").alias("text"),
    )
    find_candidates = partial(_find_candidate_segments, screen=bloom_filter)
    match_groups = partial(_match_salted_groups, window_words=window_words)
    with StagingSlot(documents.sparkSession) as slot:
        candidates = map_rows(
            texts, find_candidates, "digest string, offset long, stretch binary"
        )
        candidates = slot.stage(candidates.distinct())
        routed = slot.stage(
            _route_segments_to_shards(
                candidates, items, bloom_filter.widths, window_words
            )
        )
        salted_groups = _build_salted_groups(items, routed, group_bytes)
        matches = map_rows(
            salted_groups, match_groups, f"digest string, found {_MATCHES_SCHEMA}"
        )
        return stage(
            matches.groupBy("digest").agg(F.collect_set("found").alias("found"))
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    limits: ContaminationThresholds | None = None,
    automaton_bytes: int = 1 << 20,
) -> DataFrame:
    """Match `documents` (`text`) against `benchmark` (`item_id`, `text`) and add `contamination`.

    The struct's fields are `n_words`; `n_hit`, the number of words covered by matching windows;
    `items`, the distinct matched item ids, sorted as strings; `contaminated`; `spans`, the matched
    word ranges; and `cut_text`, the text with the spans that meet the thresholds removed, or null
    if there are none.

    Null and empty documents have no words and are clean; null and empty items match nothing. An
    item with a null id can match but isn't listed. The coverage threshold is inclusive. Duplicate
    rows get the same result, texts are never truncated, and an empty benchmark yields no matches.
    Other columns are preserved, and an existing `contamination` column is replaced. Each automaton
    holds about `automaton_bytes` of item text.
    """
    limits = limits or ContaminationThresholds()
    items = benchmark.select(
        F.col("item_id").cast("string"), to_utf8_bytes("text").alias("text")
    )
    n_bytes = items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    fits_one_automaton = n_bytes <= automaton_bytes
    collected_items = items.collect() if fits_one_automaton else []
    item_words = (
        (row.item_id, normalize_words(bytes(row.text))) for row in collected_items
    )
    automaton = WindowAutomaton(item_words, limits.window_words)
    contamination_udf = make_struct_udf(
        partial(_check_contamination, automaton=automaton, limits=limits),
        _CONTAMINATION_SCHEMA,
    )

    text = to_utf8_bytes(documents["text"])
    if fits_one_automaton:
        null_matches = F.lit(None).cast(f"array<{_MATCHES_SCHEMA}>")
        return documents.withColumn(
            "contamination", contamination_udf(text, null_matches)
        )
    shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_bytes // automaton_bytes + 1))
    sharded_items = items.withColumn("share", shard)
    group_bytes = SEGMENT_BYTES_PER_ITEM_BYTE * automaton_bytes
    matches = _find_sharded_matches(
        documents, sharded_items, limits.window_words, group_bytes
    )
    joined = documents.join(matches, F.sha2(text, 256) == matches["digest"], "left")
    annotated = joined.withColumn(
        "contamination", contamination_udf(text, matches["found"])
    )
    return annotated.drop(matches["digest"], matches["found"])


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    limits: ContaminationThresholds | None = None,
) -> DataFrame:
    """Drop the rows flagged by `find_contamination` and return the rest unchanged."""
    wrapped = documents.select(F.struct("*").alias("row"), "text")
    annotated = find_contamination(wrapped, benchmark, limits)
    return annotated.filter(~F.col("contamination.contaminated")).select("row.*")


def remove_benchmark_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    limits: ContaminationThresholds | None = None,
) -> DataFrame:
    """Remove the spans selected by `find_contamination` from `text`, keeping all rows."""
    wrapped = documents.select(F.struct("*").alias("row"), "text")
    cleaned_row = F.col("row").withField(
        "text", F.coalesce("contamination.cut_text", "text")
    )
    return (
        find_contamination(wrapped, benchmark, limits)
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )
