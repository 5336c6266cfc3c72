"""Exact substring deduplication using super-k-mer partitioning (Li et al., 2013).

A window's minimiser is the smallest hash among its short n-grams, so identical windows have the
same minimiser. Consecutive windows usually share it and are shuffled to its bucket as a single
string, a super-k-mer. Each bucket sorts its windows to find those that also occur in an earlier
document.

Three measures limit skew caused by boilerplate. Frequent n-grams have the lowest priority as
minimisers. Identical super-k-mers are deduplicated map-side, before the shuffle. Buckets that are
still too large are processed in slices, and their remaining windows are compared in a second
shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.llm.crowding import NUM_CELLS, keys_to_cells, find_hot_cells
from hustings.llm.tasks import (
    to_record_batch,
    chunk_by_weight,
    map_rows,
    get_shuffle_partitions,
    to_utf8_bytes,
)
from hustings.llm.words import (
    ngram_hashes,
    merge_spans,
    mix_bits,
    sliding_minimum,
    word_hashes,
)
from hustings.workspace import StagingSlot, stage

MINIMISER_WORDS = 5
MAX_RUN_WINDOWS = 1024
CHUNK_BYTES = 24 << 20
# Average bytes of super-k-mer text that one window adds to a bucket.
WINDOW_BYTES = 20
# A run of consecutive windows starting at word offset `first`. Null `words` marks a run already
# known to duplicate an earlier document.
_RUN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "first": pa.int32(),
        "windows": pa.int32(),
        "words": pa.large_binary(),
    }
)


def _load(run_text: bytes | None, n_windows: int) -> int:
    return max(len(run_text), n_windows * WINDOW_BYTES) if run_text else WINDOW_BYTES


@dataclass(frozen=True)
class _SuperKmerSplitter:
    """Splits documents into super-k-mers and serialises them as compressed batches per bucket."""

    window_words: int
    gram_words: int
    crowded: np.ndarray
    n_buckets: int

    def runs(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        """Yield (bucket, document id, word offset, window count, text) for each super-k-mer."""
        for doc_id, text in rows:
            words = text.split()
            if len(words) < self.window_words:
                continue
            hashes = ngram_hashes(word_hashes(words), self.gram_words)
            ranks = (
                hashes >> 1
                | self.crowded[keys_to_cells(hashes)].astype(np.uint64) << 63
            )
            minimisers = sliding_minimum(ranks, self.window_words - self.gram_words + 1)
            is_run_start = np.concatenate(([True], minimisers[1:] != minimisers[:-1]))
            is_run_start[::MAX_RUN_WINDOWS] = True
            buckets = (
                mix_bits(minimisers[is_run_start]) % np.uint64(self.n_buckets)
            ).tolist()
            bounds = pairwise([*np.flatnonzero(is_run_start).tolist(), len(minimisers)])
            for bucket, (start, stop) in zip(buckets, bounds, strict=True):
                run_text = b" ".join(words[start : stop + self.window_words - 1])
                yield bucket, doc_id, start, stop - start, run_text

    def parcels(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        """Deduplicate runs map-side and yield (bucket, estimated bytes, compressed batch)."""
        for chunk in chunk_by_weight(
            self.runs(rows), lambda run: len(run[-1]) + 200, CHUNK_BYTES
        ):
            min_id_by_text, bucketed_runs = {}, []
            for bucket, doc_id, start, n_windows, run_text in sorted(
                chunk, key=itemgetter(1)
            ):
                if min_id_by_text.setdefault(run_text, doc_id) < doc_id:
                    bucket, run_text = (bucket + doc_id) % self.n_buckets, None
                bucketed_runs.append((bucket, doc_id, start, n_windows, run_text))
            for bucket, runs in groupby(
                sorted(bucketed_runs, key=itemgetter(0)), itemgetter(0)
            ):
                runs = [run[1:] for run in runs]
                estimated_bytes = sum(
                    _load(run_text, n_windows) for *_, n_windows, run_text in runs
                )
                yield bucket, estimated_bytes, _compress_batch(
                    to_record_batch(runs, _RUN_SCHEMA)
                )


def _compress_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _decompress_batches(batches: list[tuple]) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    streams = (pa.ipc.open_stream(payload, options=options) for *_, payload in batches)
    return pa.concat_tables(stream.read_all() for stream in streams)


def _count_ngrams(rows: Iterator[tuple], gram_words: int) -> Iterator[tuple]:
    counts = np.zeros(NUM_CELLS, np.int64)
    for _, text in rows:
        np.add.at(
            counts,
            keys_to_cells(ngram_hashes(word_hashes(text.split()), gram_words)),
            1,
        )
    if counts.any():
        yield (counts,)


def _flag_duplicate_windows(
    word_ids: np.ndarray, starts: np.ndarray, doc_ids: np.ndarray, width: int
) -> np.ndarray:
    """Flag each window of `word_ids` that also occurs in a document with a smaller id."""
    # A window with a unique hash cannot be a duplicate. Sort the rest by their exact words to
    # rule out hash collisions.
    hashes = ngram_hashes(mix_bits(word_ids.astype(np.uint64) + 1), width)[starts]
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    candidates = np.flatnonzero(counts[inverse] > 1)
    candidates = candidates[np.argsort(doc_ids[candidates], kind="stable")]
    windows = sliding_window_view(word_ids, width)[starts[candidates]]
    keys = windows.view(f"V{width * word_ids.itemsize}").ravel()
    _, first_indices, inverse = np.unique(keys, return_index=True, return_inverse=True)
    is_duplicate = np.zeros(len(starts), bool)
    is_duplicate[candidates] = (
        doc_ids[candidates] > doc_ids[candidates[first_indices[inverse]]]
    )
    return is_duplicate


def _find_slice_duplicates(
    runs: pa.Table, width: int, whole_bucket: bool
) -> Iterator[tuple]:
    """Yield (document id, word offset, window count, None) for each run of duplicate windows.

    If the slice is only part of its bucket, also yield each remaining window with its text, for
    comparison across slices.
    """
    known_duplicates = runs.filter(pc.is_null(runs["words"]))
    yield from zip(
        *(column.to_pylist() for column in known_duplicates.columns), strict=True
    )
    if not (runs := runs.drop_null()):
        return

    words = pc.split_pattern(runs["words"].combine_chunks(), b" ").flatten()
    counts = runs["windows"].to_numpy()
    run_ids = np.repeat(np.arange(len(runs)), counts)
    starts = np.arange(len(run_ids)) + run_ids * (width - 1)
    doc_ids = runs["doc_id"].to_numpy()[run_ids]
    doc_offsets = (
        np.arange(len(run_ids))
        + (runs["first"].to_numpy() - counts.cumsum() + counts)[run_ids]
    )
    is_duplicate = _flag_duplicate_windows(
        words.dictionary_encode().indices.to_numpy(), starts, doc_ids, width
    )

    continues_span = (
        is_duplicate[1:] & is_duplicate[:-1] & (run_ids[1:] == run_ids[:-1])
    )
    span_starts = np.flatnonzero(is_duplicate & ~np.append(False, continues_span))
    span_ends = np.flatnonzero(is_duplicate & ~np.append(continues_span, False))
    spans = np.column_stack(
        (doc_ids[span_starts], doc_offsets[span_starts], span_ends - span_starts + 1)
    )
    yield from ((*span, None) for span in spans.tolist())
    if not whole_bucket:
        words = words.to_pylist()
        for window_idx in np.flatnonzero(~is_duplicate):
            start = starts[window_idx]
            yield doc_ids[window_idx], doc_offsets[window_idx], 1, b" ".join(
                words[start : start + width]
            )


def _find_bucket_duplicates(
    rows: Iterator[tuple], width: int, slice_bytes: int
) -> Iterator[tuple]:
    for _, batches in groupby(rows, itemgetter(0)):
        slices = chunk_by_weight(batches, itemgetter(1), slice_bytes)
        lookahead = list(islice(slices, 2))
        for bucket_slice in chain(lookahead, slices):
            yield from _find_slice_duplicates(
                _decompress_batches(bucket_slice),
                width,
                whole_bucket=len(lookahead) == 1,
            )


def _find_duplicate_runs(
    texts: DataFrame, window_words: int, bucket_bytes: int
) -> DataFrame:
    """Return runs of duplicate windows as `doc_id`, `first` (word offset) and `windows` (count)."""
    spark = texts.sparkSession
    gram_words = min(MINIMISER_WORDS, window_words)
    with StagingSlot(spark) as slot:
        counts = map_rows(
            texts, partial(_count_ngrams, gram_words=gram_words), "n array<long>"
        )
        counts = slot.stage(counts).select(F.posexplode("n").alias("cell", "n"))
        n_windows = counts.agg(F.sum("n")).first()[0] or 1
        n_buckets = math.ceil(n_windows * WINDOW_BYTES / bucket_bytes)
        n_buckets = max(n_buckets, get_shuffle_partitions(spark))
        splitter = _SuperKmerSplitter(
            window_words, gram_words, find_hot_cells(counts), n_buckets
        )

    batches = map_rows(texts, splitter.parcels, "bucket long, load long, parcel binary")
    bucket_results = stage(
        map_rows(
            batches.repartition("bucket").sortWithinPartitions("bucket"),
            partial(
                _find_bucket_duplicates,
                width=window_words,
                slice_bytes=3 * bucket_bytes,
            ),
            "doc_id long, first int, windows int, words binary",
        )
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("words"))
    candidates = bucket_results.dropna(subset="words").withColumn(
        "earliest", min_doc_id
    )
    cross_slice_duplicates = candidates.filter("doc_id > earliest").drop("earliest")
    return (
        bucket_results.filter("words IS NULL")
        .union(cross_slice_duplicates)
        .drop("words")
    )


def _remove_duplicate_runs(rows: Iterator[tuple], window_words: int) -> Iterator[tuple]:
    for doc_id, text, runs in rows:
        words = text.split()
        spans = merge_spans(
            (start, start + n_windows + window_words - 1)
            for start, n_windows in runs or ()
        )
        gaps = pairwise([(0, 0), *spans, (len(words), len(words))])
        kept_words = list(
            chain.from_iterable(words[start:stop] for (_, start), (stop, _) in gaps)
        )
        kept_text = b" ".join(kept_words).decode(errors="replace")
        yield doc_id, len(words), len(words) - len(kept_words), spans, kept_text


def remove_repeated_passages(
    documents: DataFrame, window_words: int = 50, bucket_bytes: int = 6 << 20
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Returns one row per row of `documents` (`doc_id`, `text`), with `doc_id`, `n_words`,
    `n_removed`, `removed` (spans of word offsets) and `kept_text` (the remaining words joined by
    single spaces). Windows are matched against the original input, and passages repeated only
    within one document are kept.

    Null and empty texts have no words, and texts shorter than a window are kept. Rows with a null
    id are excluded from matching. Duplicate rows share an id, so they are not deduplicated against
    each other. Texts are never truncated, extra columns are ignored, and empty input returns no
    rows. Each bucket holds about `bucket_bytes` of super-k-mer text.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    runs = _find_duplicate_runs(
        texts.dropna(subset="doc_id"), window_words, bucket_bytes
    )
    runs_by_doc = runs.groupBy("doc_id").agg(F.collect_set(F.array("first", "windows")))
    return map_rows(
        texts.join(runs_by_doc, "doc_id", "left"),
        partial(_remove_duplicate_runs, window_words=window_words),
        "doc_id long, n_words long, n_removed long, "
        "removed array<struct<first: long, stop: long>>, kept_text string",
    )
