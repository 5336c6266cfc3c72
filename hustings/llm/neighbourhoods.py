"""Partition a corpus into neighbourhoods so that Jaccard-similar documents always share one.

Within a size band, the shingle hash space is split into more parts than the maximum number of
differences between two similar sets. Similar sets are therefore identical in a known minimum number
of parts (Deng, Li, Wen and Feng, 2015). If that number is k, a set can skip its k - 1 most frequent
parts, as in prefix filtering, and still share a remaining part with every similar set. This skips
boilerplate and leaves most documents with no candidate neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.llm.components import find_connected_components
from hustings.llm.crowding import key_to_cell, find_hot_cells, is_in_hot_cell
from hustings.llm.shingles import JaccardSimilarity, band_max_size
from hustings.llm.tasks import map_rows
from hustings.llm.words import mix_bits
from hustings.workspace import StagingSlot, stage

# Extra parts beyond the maximum that can differ. More parts let a set skip more boilerplate.
EXTRA_PARTS_RATIO = 0.25
EXTRA_PARTS = 16


def _part_signatures(shingles: np.ndarray, band: int, n_parts: int) -> np.ndarray:
    """Hash each part's band, index and shingles into a signature."""
    part_indices = np.arange(n_parts, dtype=np.uint64)
    signatures = mix_bits(part_indices + np.uint64(band << 48))
    np.add.at(signatures, (shingles % np.uint64(n_parts)).view(np.int64), shingles)
    return signatures.astype(np.int64)


def _profile_documents(
    rows: Iterator[tuple], similarity: JaccardSimilarity
) -> Iterator[tuple]:
    """Yield a row per document and size band. Only a document's last row has its set digest."""
    for doc_id, text in rows:
        shingles = similarity.shingles(text)
        size = len(shingles)
        digest = xxhash.xxh3_128_digest(shingles)
        if doc_id is None or not size:
            yield doc_id, size, digest, None, None
            continue
        bands = similarity.bands(size)
        for band in bands:
            max_size = band_max_size(band)
            n_parts = (
                int(similarity.most_differences(max_size) * (1 + EXTRA_PARTS_RATIO))
                + EXTRA_PARTS
            )
            min_matching_parts = n_parts - similarity.most_differences(
                min(size, max_size)
            )
            signatures = _part_signatures(shingles, band, n_parts)
            yield doc_id, size, digest if band == bands[-1] else None, (
                band,
                min_matching_parts,
            ), signatures


def _find_shared_parts(profiles: DataFrame) -> DataFrame:
    """Find parts shared by multiple sets, with their frequency (`holders`) and min id (`anchor`)."""
    parts = profiles.select(
        "doc_id", "place.*", F.explode("signatures").alias("signature")
    )
    signature = F.col("signature")
    hot_cells = find_hot_cells(
        parts.select(key_to_cell(signature).alias("cell"), F.lit(1).alias("n"))
    )
    frequency = F.count("*")
    min_doc_id = F.min("doc_id")

    # A window needs only one shuffle, but hot keys must be aggregated map-side to avoid skew.
    signature_window = Window.partitionBy(signature)
    cold_parts = parts.filter(~is_in_hot_cell(signature, hot_cells))
    cold_parts = cold_parts.withColumns(
        {
            "holders": frequency.over(signature_window),
            "anchor": min_doc_id.over(signature_window),
        }
    )
    hot_parts = parts.filter(is_in_hot_cell(signature, hot_cells))
    hot_counts = hot_parts.groupBy(signature).agg(
        frequency.alias("holders"), min_doc_id.alias("anchor")
    )
    hot_parts = hot_parts.join(stage(hot_counts.filter("holders > 1")), "signature")
    return cold_parts.filter("holders > 1").unionByName(hot_parts).drop("signature")


def _assign_set_ids(profiles: DataFrame) -> DataFrame:
    documents = profiles.dropna(subset="digest").select(
        "doc_id", "n_shingles", "digest"
    )
    duplicate_sets = (
        documents.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .filter("first < last")
    )
    set_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id"))
    sets = documents.join(stage(duplicate_sets), "digest", "left")
    return sets.select("doc_id", "n_shingles", set_id.alias("set_id"))


def group_shingle_sets(
    texts: DataFrame, similarity: JaccardSimilarity
) -> tuple[DataFrame, DataFrame]:
    """Return staged set and neighbourhood tables for rows of `doc_id` and text bytes.

    The first has one row per input row: `doc_id`, `n_shingles` and `set_id`, the smallest id with
    the same non-empty shingle set, or else the row's own id. The second assigns a `neighbourhood`
    to each `doc_id` that may have a near-duplicate.
    """
    schema = (
        "doc_id long, n_shingles long, digest binary, place struct<band: int, agreeing: int>, "
        "signatures array<long>"
    )
    with StagingSlot(texts.sparkSession) as slot:
        profiles = slot.stage(
            map_rows(texts, partial(_profile_documents, similarity=similarity), schema)
        )
        sets = stage(_assign_set_ids(profiles))

        # Tied parts have the same anchor, so signatures need not be shuffled as a tiebreaker.
        frequency_window = Window.partitionBy("doc_id", "band").orderBy(
            F.desc("holders"), "anchor"
        )
        candidate_edges = (
            slot.stage(_find_shared_parts(profiles))
            .withColumn("rank", F.row_number().over(frequency_window))
            .filter("rank >= agreeing AND doc_id != anchor")
        )
        neighbourhoods = find_connected_components(
            candidate_edges.select("doc_id", "anchor").distinct()
        )
    return sets, neighbourhoods.withColumnRenamed("component", "neighbourhood")
