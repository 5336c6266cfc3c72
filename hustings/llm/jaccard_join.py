"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated first. The distinct sets in each neighbourhood are grouped
into size bands, each band is split into blocks of bounded weight, and each pair of blocks forms a
tile. Within a tile, every set is hashed to a bitmap. The Hamming distance between two bitmaps gives
an upper bound on the sets' overlap (Sandes, Teodoro and Melo, 2020), and only pairs that pass this
filter are intersected as sorted arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.llm.components import find_connected_components
from hustings.llm.neighbourhoods import group_shingle_sets
from hustings.llm.shingles import JaccardSimilarity, band_max_size
from hustings.llm.tasks import map_rows, to_utf8_bytes
from hustings.workspace import stage

BITS_PER_SHINGLE = 4
BLOCK_SHINGLES = 1 << 20
_BAND_KEYS = ["neighbourhood", "band"]


def build_bitmaps(sets: list[np.ndarray], n_bits: int) -> np.ndarray:
    """Build one bitmap per set as a row of 64-bit words, setting a bit for each shingle."""
    bits = np.zeros((len(sets), -(-n_bits // 64) * 64), bool)
    for row, shingles in zip(bits, sets, strict=True):
        row[shingles % np.uint64(len(row))] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def overlap_upper_bounds(
    bitmap: np.ndarray, other_bitmaps: np.ndarray, size_sums: np.ndarray
) -> np.ndarray:
    """Return upper bounds on overlap: each differing bit implies a shingle unique to one set."""
    return (
        size_sums - np.bitwise_count(other_bitmaps ^ bitmap).sum(axis=1, dtype=np.int64)
    ) // 2


def _intersection_size(small: np.ndarray, large: np.ndarray) -> int:
    return np.count_nonzero(large.take(large.searchsorted(small), mode="clip") == small)


def _find_tile_edges(
    members: list[tuple], similarity: JaccardSimilarity, spanning: bool
) -> Iterator[tuple]:
    """Yield the similarity edges in one tile. `members` must be sorted by ascending size.

    With `spanning`, pairs that are already connected are skipped.
    """
    tiles, blocks, ids, labels, packed_sets = zip(*members, strict=True)
    max_size = band_max_size(tiles[0]["band"])
    is_diagonal = tiles[0]["low"] == tiles[0]["high"]
    sets = [np.frombuffer(shingles, np.uint64) for shingles in packed_sets]
    blocks = np.array(blocks)
    labels = np.array(labels)
    sizes = np.array([len(s) for s in sets])
    bitmaps = build_bitmaps(sets, BITS_PER_SHINGLE * max_size)
    candidate_stops = sizes.searchsorted(
        sizes * 100 // similarity.percent, side="right"
    )

    # A pair belongs to the band of its smaller set.
    for i in range(sizes.searchsorted(max_size, side="right")):
        candidates = np.arange(i + 1, candidate_stops[i])
        candidates = candidates[
            (labels[candidates] != labels[i])
            & (is_diagonal | (blocks[candidates] != blocks[i]))
        ]
        size_sums = sizes[candidates] + sizes[i]
        bounds = overlap_upper_bounds(bitmaps[i], bitmaps[candidates], size_sums)
        for j in candidates[similarity.links(bounds, size_sums)]:
            if labels[j] == labels[i]:
                continue
            overlap = _intersection_size(sets[i], sets[j])
            size_sum = sizes[i] + sizes[j]
            if similarity.links(overlap, size_sum):
                yield min(ids[i], ids[j]), max(ids[i], ids[j]), overlap / (
                    size_sum - overlap
                )
                if spanning:
                    labels[labels == labels[j]] = labels[i]


def _compare_tiles(
    rows: Iterator[tuple], similarity: JaccardSimilarity, spanning: bool
) -> Iterator:
    for _, members in groupby(rows, itemgetter(0)):
        yield from _find_tile_edges(list(members), similarity, spanning)


def _assign_size_bands(
    rows: Iterator[tuple], similarity: JaccardSimilarity
) -> Iterator[tuple]:
    for doc_id, text, neighbourhood in rows:
        shingles = similarity.shingles(text)
        for band in similarity.bands(len(shingles)) if len(shingles) else ():
            yield neighbourhood, band, doc_id, len(shingles), shingles.tobytes()


class JaccardJoin:
    """Find near-duplicates in `documents` (`doc_id`, `text`), as connected components or pairs.

    Texts that are null or have no words have an empty shingle set and never match. Rows with a null
    id never match either, and get a null `set_id` and `component_id`. Duplicate rows are preserved,
    the similarity threshold is inclusive, texts are never truncated, other columns are ignored, and
    empty input produces empty output. Shingles are compared as 64-bit hashes.

    A block holds about `block_sets` sets, or fewer if they are large.
    """

    def __init__(
        self,
        documents: DataFrame,
        similarity: JaccardSimilarity | None = None,
        block_sets: int = 128,
    ) -> None:
        self._similarity = similarity or JaccardSimilarity()
        self._least_weight = BLOCK_SHINGLES // block_sets
        texts = documents.select(
            F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
        )
        self._sets, neighbourhoods = group_shingle_sets(texts, self._similarity)

        distinct_sets = neighbourhoods.join(
            self._sets.filter("doc_id = set_id"), "doc_id", "semi"
        )
        non_singletons = (
            distinct_sets.groupBy("neighbourhood").count().filter("count > 1")
        )
        candidates = stage(
            distinct_sets.join(stage(non_singletons), "neighbourhood", "semi")
        )
        self._members = stage(
            map_rows(
                texts.join(candidates, "doc_id"),
                partial(_assign_size_bands, similarity=self._similarity),
                "neighbourhood long, band int, doc_id long, size long, shingles binary",
            )
        )

    def sets(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `set_id`, the smallest id with the same shingle set."""
        return self._sets

    def links(self) -> DataFrame:
        """Return all similar pairs of distinct sets: `set_id`, the larger `other_id`, `jaccard`."""
        blocked = self._in_blocks(self._unconnected())
        return self._compare(blocked, F.lit(0), F.col("blocks") - 1, spanning=False)

    def groups(self) -> DataFrame:
        """Return `sets` with `component_id`, the smallest id in each connected component.

        Only edges that merge components are needed. The first pass compares each block with itself
        and the next, which connects large near-duplicate clusters at linear cost. The second pass
        then skips all pairs within each band's largest component.
        """
        blocked = self._in_blocks(self._unconnected())
        block, n_blocks = F.col("block"), F.col("blocks")
        adjacent_range = F.greatest(block - 1, F.lit(0)), F.least(
            block + 1, n_blocks - 1
        )
        labels = find_connected_components(
            self._compare(blocked, *adjacent_range, spanning=True).drop("jaccard")
        )

        large_band_members = blocked.filter("blocks > 2").select(self._members.columns)
        if not large_band_members.isEmpty():
            blocked = self._in_blocks(
                self._with_labels(large_band_members, labels)
            ).filter("loose_blocks > 0")
            last_block = (
                F.when(F.col("settled"), F.col("loose_blocks")).otherwise(n_blocks) - 1
            )
            extra_edges = self._compare(
                blocked, F.lit(0), last_block, spanning=True
            ).drop("jaccard")
            labels = find_connected_components(extra_edges.union(labels))

        component = F.coalesce("component", "set_id").alias("component_id")
        labelled = self._sets.join(labels.toDF("set_id", "component"), "set_id", "left")
        return labelled.select("doc_id", "n_shingles", component, "set_id")

    def _unconnected(self) -> DataFrame:
        return self._members.withColumns(
            {"component": F.col("doc_id"), "settled": F.lit(False)}
        )

    @staticmethod
    def _with_labels(members: DataFrame, labels: DataFrame) -> DataFrame:
        """Add `component` and a `settled` flag marking members of the band's largest component."""
        labelled = members.join(labels, "doc_id", "left")
        labelled = stage(
            labelled.withColumn("component", F.coalesce("component", "doc_id"))
        )
        component_sizes = labelled.groupBy(*_BAND_KEYS, "component").count()
        largest = component_sizes.groupBy(_BAND_KEYS).agg(
            F.max_by("component", "count").alias("largest")
        )
        in_largest = F.col("component") == F.col("largest")
        return labelled.join(stage(largest), _BAND_KEYS).withColumn(
            "settled", in_largest
        )

    def _in_blocks(self, members: DataFrame) -> DataFrame:
        """Assign each set a `block` and add its band's block count, `blocks`.

        The first `loose_blocks` blocks hold the sets that are not flagged `settled`.
        """
        in_largest = F.col("settled")
        weight = F.greatest("size", F.lit(self._least_weight))

        def count_blocks(condition: Column) -> Column:
            return F.ceil(
                F.sum(F.when(condition, weight).otherwise(0)) / BLOCK_SHINGLES
            )

        block_counts = members.groupBy(_BAND_KEYS).agg(
            count_blocks(~in_largest).alias("loose_blocks"),
            (count_blocks(~in_largest) + count_blocks(in_largest)).alias("blocks"),
        )
        n_pending_blocks = F.col("loose_blocks")
        id_hash = F.xxhash64("doc_id")
        block = F.when(
            in_largest,
            n_pending_blocks + F.pmod(id_hash, F.col("blocks") - n_pending_blocks),
        )
        block = block.otherwise(F.pmod(id_hash, n_pending_blocks))
        return members.join(stage(block_counts), _BAND_KEYS).withColumn("block", block)

    def _compare(
        self,
        blocked: DataFrame,
        first_block: Column,
        last_block: Column,
        spanning: bool,
    ) -> DataFrame:
        """Find edges between each set's block and blocks `first_block` through `last_block`."""
        low = F.least("block", "partner")
        high = F.greatest("block", "partner")
        tiles = (
            blocked.withColumn(
                "partner", F.explode(F.sequence(first_block, last_block))
            )
            .withColumn(
                "tile", F.struct(*_BAND_KEYS, low.alias("low"), high.alias("high"))
            )
            .repartition("tile")
            .sortWithinPartitions("tile", "size")
            .select("tile", "block", "doc_id", "component", "shingles")
        )
        compare = partial(
            _compare_tiles, similarity=self._similarity, spanning=spanning
        )
        edges = map_rows(tiles, compare, "set_id long, other_id long, jaccard double")
        # Duplicate edges can only come from duplicate input rows.
        return edges if spanning else edges.distinct()


def drop_near_duplicates(
    documents: DataFrame, similarity: JaccardSimilarity | None = None
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows with that document's id and text are deduplicated to one. Rows with no words or a null id
    never match and are all kept. Different texts that share an id are kept or dropped together.
    """
    groups = (
        JaccardJoin(documents, similarity).groups().filter("n_shingles > 0").dropna()
    )
    is_near_duplicate = F.bool_and(F.col("doc_id") != F.col("component_id")).alias(
        "is_later"
    )
    duplicates = groups.groupBy("doc_id").agg(
        is_near_duplicate, F.count("*").alias("n_rows")
    )
    duplicates = stage(duplicates.filter("is_later OR n_rows > 1"))
    retained = documents.join(duplicates.select("doc_id"), "doc_id", "anti")
    if not (
        repeated_ids := duplicates.filter("NOT is_later").select("doc_id")
    ).isEmpty():
        deduplicated = documents.join(repeated_ids, "doc_id", "semi").dropDuplicates(
            ["doc_id", "text"]
        )
        retained = retained.unionByName(deduplicated)
    return retained.to(documents.schema.toNullable())
