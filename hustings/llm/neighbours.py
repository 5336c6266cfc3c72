"""Approximate nearest neighbour search by inner product, using a k-means tree.

The tree is fitted on a bounded sample, and every vector is then assigned to a leaf. The leaves
are concatenated and split into equal-sized shards, so a large leaf spans several shards. Each
query traverses the tree and is routed only to the shards of the leaves it probes. Hot shards are
salted: the shard is replicated per salt value (the `lane` column) and its queries are split
between the replicas.

Identical vectors have equal scores, and ties are broken by smallest id. Only the first few
duplicates of a vector can therefore appear in a result, so the search avoids comparing all pairs
of duplicates.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.expressions import nested_literal
from hustings.llm.kmeans_tree import KMeansTree
from hustings.llm.tasks import map_rows, get_shuffle_partitions
from hustings.operators.ranking import top_k_per_group
from hustings.workspace import stage

PROBE_GROWTH_FACTOR = 1.1
_VECTOR_BATCH_SIZE = 2048
_QUERY_BATCH_SIZE = 128
_NEAREST_SCHEMA = (
    "query_id long, nearest array<struct<vec_id: long, score: double, leaf: int>>"
)


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding` from rows with an id and a valid vector.

    A valid vector is non-zero and contains only finite, non-null values.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return embeddings.filter(is_valid).select(F.col("vec_id").cast("long"), vector)


def _to_matrix(vectors: list, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions))
    for row, vector in zip(matrix, vectors, strict=True):
        row[: len(vector)] = vector[:dimensions]
    return matrix


def _sample_vectors(
    vectors: DataFrame, n_rows: int, sample_size: int
) -> tuple[list[int], list[np.ndarray]]:
    """Return the ids and vectors of the `sample_size` rows with the smallest id hashes."""
    id_hash = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 53))
    candidates = vectors.filter(
        id_hash <= min(1.0, (2 * sample_size + 50) / max(n_rows, 1)) * (1 << 53)
    )
    rows = candidates.orderBy(id_hash, "vec_id").limit(sample_size).toArrow()
    return rows["vec_id"].to_pylist(), list(rows["embedding"].to_numpy())


class _VectorBlock:
    """An in-memory block of indexed vectors, built from rows ending in (id, leaves, vector bytes)."""

    def __init__(self, rows: Iterator[tuple]) -> None:
        by_id = {row[-3]: row[-2:] for row in rows}
        self.ids = np.array(list(by_id))
        self.leaves = np.array([leaves[0] for leaves, _ in by_id.values()])
        self.vectors = np.array([np.frombuffer(vector) for _, vector in by_id.values()])
        self._rounding = 1e-10 * np.abs(self.vectors).max()

    @cached_property
    def _members(self) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Row indices and vectors, keyed by leaf."""
        rows_by_leaf = {
            leaf: np.flatnonzero(self.leaves == leaf)
            for leaf in set(self.leaves.tolist())
        }
        return {leaf: (rows, self.vectors[rows]) for leaf, rows in rows_by_leaf.items()}

    def visit(
        self, queries: np.ndarray, leaves: Sequence[list[int]]
    ) -> Iterator[tuple]:
        """Yield (query index, row indices, inner products) for each query probing this block."""
        queries_by_leaf = defaultdict(list)
        results_by_query = defaultdict(list)
        for query_idx, probed_leaves in enumerate(leaves):
            for leaf in self._members.keys() & probed_leaves:
                queries_by_leaf[leaf].append(query_idx)
        for leaf, query_indices in queries_by_leaf.items():
            rows, vectors = self._members[leaf]
            for query_idx, products in zip(
                query_indices, queries[query_indices] @ vectors.T, strict=True
            ):
                results_by_query[query_idx].append((rows, products))
        for query_idx, leaf_results in results_by_query.items():
            yield query_idx, *map(np.concatenate, zip(*leaf_results, strict=True))

    def nearest(
        self,
        query_id: int,
        query: np.ndarray,
        rows: np.ndarray,
        products: np.ndarray,
        k: int,
    ) -> list[tuple]:
        """Return the top `k` of `rows` as (id, score, leaf), excluding the query's own id."""
        not_self = self.ids[rows] != query_id
        rows = rows[not_self]
        approx_scores = products[not_self]
        if len(rows) > k:
            rows = rows[
                approx_scores
                >= np.partition(approx_scores, -k)[-k]
                - self._rounding * np.abs(query).sum()
            ]
        # Rounding error in a matrix product depends on row position. Sum sequentially so that
        # identical vectors get exactly the same score.
        scores = np.cumsum(self.vectors[rows] * query, axis=1)[:, -1]
        top_k = np.lexsort((self.ids[rows], -scores))[:k]
        columns = self.ids[rows[top_k]], scores[top_k], self.leaves[rows[top_k]]
        return list(zip(*(column.tolist() for column in columns), strict=True))


def _assign_to_leaves(rows: Iterator[tuple], tree: KMeansTree) -> Iterator[tuple]:
    for batch in batched(rows, _VECTOR_BATCH_SIZE):
        ids, vectors = zip(*batch, strict=True)
        matrix = _to_matrix(vectors, tree.centres.shape[1])
        yield from zip(ids, tree.leaves_of(matrix), map(bytes, matrix), strict=True)


def _search_brute_force(
    rows: Iterator[tuple], queries: dict, k: int
) -> Iterator[tuple]:
    top_k = {query_id: [] for query_id in queries}
    for block in map(_VectorBlock, batched(rows, _VECTOR_BATCH_SIZE)):
        all_rows = np.arange(len(block.ids))
        for query_id, query in queries.items():
            nearest = block.nearest(query_id, query, all_rows, block.vectors @ query, k)
            candidates = {*top_k[query_id], *nearest}
            top_k[query_id] = sorted(
                candidates, key=lambda entry: (-entry[1], entry[0])
            )[:k]
    yield from top_k.items()


def _route_queries(
    rows: Iterator[tuple],
    tree: KMeansTree,
    layout: _LeafLayout,
    leaf_visits: int,
    k: int,
) -> Iterator[tuple]:
    """Yield each query with the leaves to probe, grouped by shard.

    Probing continues past `leaf_visits` until the selected leaves hold more than `k` vectors.
    """
    for query_id, vector in rows:
        (query,) = _to_matrix([vector], tree.centres.shape[1])
        leaves_by_shard = defaultdict(list)
        n_candidates = 0
        for n_probes, leaf in enumerate(tree.best_bins(query), start=1):
            for shard in layout.shards_of(leaf):
                leaves_by_shard[shard].append(leaf)
            n_candidates += layout.sizes[leaf]
            if n_probes >= leaf_visits and n_candidates > k:
                break
        yield query_id, bytes(query), list(leaves_by_shard.items())


def _search_salted_groups(rows: Iterator[tuple], k: int) -> Iterator[tuple]:
    """Load each salted group's vectors into memory and score its queries in batches.

    Rows must be sorted by shard and salt, with indexed vectors before queries.
    """
    loaded_key, block = None, None
    for (*group_key, is_query), group in groupby(rows, itemgetter(0, 1, 2)):
        if not is_query:
            loaded_key, block = group_key, _VectorBlock(group)
        elif group_key == loaded_key:
            for batch in batched(group, _QUERY_BATCH_SIZE):
                *_, ids, leaves, query_bytes = zip(*batch, strict=True)
                queries = np.array([np.frombuffer(query) for query in query_bytes])
                for i, candidate_rows, products in block.visit(queries, leaves):
                    yield ids[i], block.nearest(
                        ids[i], queries[i], candidate_rows, products, k
                    )


def _build_salted_groups(
    probes: DataFrame, entries: DataFrame, lane_queries: int
) -> DataFrame:
    """Salt each shard's probes into groups of about `lane_queries` queries.

    The shard's index entries are replicated for every salt value (`lane`).
    """
    salt_counts = stage(
        probes.groupBy("shard").agg(F.ceil(F.count("*") / lane_queries).alias("lanes"))
    )
    salt = F.pmod(F.xxhash64("vec_id", "shard"), "lanes")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    probes = probes.join(salt_counts, "shard").withColumns(
        {"lane": salt, "is_query": F.lit(True)}
    )
    entries = entries.join(salt_counts, "shard").withColumns(
        {"lane": all_salts, "is_query": F.lit(False)}
    )
    return probes.unionByName(entries)


def _merge_top_k(partial_results: DataFrame, k: int) -> DataFrame:
    """Merge partial results into the overall top `k` for each query."""
    candidates = partial_results.select("query_id", F.inline("nearest"))
    return top_k_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)


@dataclass(frozen=True)
class _LeafLayout:
    """The offset and vector count of each node when the leaves are concatenated."""

    starts: list[int]
    sizes: list[int]
    shard_rows: int

    def shards_of(self, leaf: int) -> range:
        start, size = self.starts[leaf], self.sizes[leaf]
        return range(
            start // self.shard_rows, (start + size - 1) // self.shard_rows + 1
        )

    def sharded(self, entries: DataFrame) -> DataFrame:
        """Assign each entry to one of its leaf's shards by hashing its id."""
        start = nested_literal(self.starts, "array<long>")[F.col("leaf")]
        size = nested_literal(self.sizes, "array<long>")[F.col("leaf")]
        shard = F.floor((start + F.pmod(F.xxhash64("vec_id"), size)) / self.shard_rows)
        leaves = F.array("leaf").alias("leaves")
        return entries.select(shard.alias("shard"), "vec_id", leaves, "vector")


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe per query, and the resulting recall on the sampled queries."""

    leaf_visits: int
    recall: float


class VectorIndex:
    """An approximate nearest neighbour index over `embeddings` (`vec_id`, `embedding`).

    Rows are excluded from both indexing and querying if the id is null, or if the vector is null,
    empty, all zeros or contains a null or non-finite value. Shorter vectors are zero-padded, rows
    are deduplicated, ties are broken by id, and extra columns are ignored. An empty index returns
    no results.

    The tree is fitted on a sample of at most `sample_values` scalar values, with at most
    `leaf_size` sampled vectors per leaf, which also bounds the tree size. Each task holds about
    `shard_rows` vectors in memory.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        branching: int = 32,
        leaf_size: int = 48,
        sample_values: int = 1 << 22,
        shard_rows: int = 8192,
    ) -> None:
        vectors = stage(filter_valid_vectors(embeddings).distinct())
        n_rows, dimensions = vectors.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        self._dimensions = dimensions or 1
        _, sample = _sample_vectors(
            vectors, n_rows, max(1, sample_values // self._dimensions)
        )
        sample = _to_matrix(sample or [[0.0]], self._dimensions)
        self._tree = KMeansTree.fit(sample, branching, leaf_size)

        assign_leaves = partial(_assign_to_leaves, tree=self._tree)
        self._entries = stage(
            map_rows(vectors, assign_leaves, "vec_id long, leaf int, vector binary")
        )
        self._shard_rows = shard_rows

    def calibrate(
        self, queries: DataFrame, k: int, target_recall: float = 0.95, trials: int = 256
    ) -> Calibration:
        """Increase the number of probed leaves until recall reaches `target_recall`.

        Recall is measured against brute-force search on a sample of `trials` queries, and must
        exceed the target by at least two standard errors.
        """
        queries = filter_valid_vectors(queries)
        ids, vectors = _sample_vectors(queries, queries.count(), trials)
        sampled_queries = dict(
            zip(ids, _to_matrix(vectors, self._dimensions), strict=True)
        )
        entries = self._entries.select("vec_id", F.array("leaf"), "vector")
        exact_results = map_rows(
            entries,
            partial(_search_brute_force, queries=sampled_queries, k=k),
            _NEAREST_SCHEMA,
        )
        true_leaves = (
            _merge_top_k(exact_results, k)
            .groupBy("query_id")
            .agg(F.collect_list("leaf"))
            .collect()
        )
        if not true_leaves:
            return Calibration(1, 1.0)

        probe_ranks = []
        for query_id, leaves in sorted(true_leaves):
            rank_by_leaf = {
                leaf: rank
                for rank, leaf in enumerate(
                    self._tree.best_bins(sampled_queries[query_id])
                )
            }
            probe_ranks.append(np.array([rank_by_leaf[leaf] for leaf in leaves]))
        n_probes = 1
        while True:
            recalls = np.array([np.mean(ranks < n_probes) for ranks in probe_ranks])
            if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= min(
                target_recall, 1.0
            ):
                return Calibration(n_probes, float(recalls.mean()))
            n_probes = math.ceil(n_probes * PROBE_GROWTH_FACTOR)

    def search(
        self, queries: DataFrame, k: int, leaf_visits: int, lane_queries: int = 1 << 15
    ) -> DataFrame:
        """Return the approximate `k` nearest neighbours of each query.

        The result has `query_id`, `rank`, `vec_id` and the exact `score`. `queries` has the same
        columns as the indexed table, and a query never matches its own id. Each salted group
        handles about `lane_queries` queries.
        """
        entries, layout = self._contenders(k)
        route = partial(
            _route_queries, tree=self._tree, layout=layout, leaf_visits=leaf_visits, k=k
        )
        # Query rows are small but expensive to process, so set an explicit partition count to
        # stop Spark from coalescing partitions by size.
        n_partitions = get_shuffle_partitions(queries.sparkSession)
        routes = map_rows(
            filter_valid_vectors(queries)
            .distinct()
            .repartition(n_partitions, "vec_id"),
            route,
            "vec_id long, vector binary, visits array<struct<shard: long, leaves: array<int>>>",
        )
        probes = stage(routes).select("vec_id", "vector", F.inline("visits"))
        salted_groups = (
            _build_salted_groups(probes, layout.sharded(entries), lane_queries)
            .repartition(n_partitions, "shard", "lane")
            .sortWithinPartitions("shard", "lane", "is_query")
            .select("shard", "lane", "is_query", "vec_id", "leaves", "vector")
        )
        partial_results = map_rows(
            salted_groups, partial(_search_salted_groups, k=k), _NEAREST_SCHEMA
        )
        return _merge_top_k(partial_results, k).drop("leaf")

    def _contenders(self, k: int) -> tuple[DataFrame, _LeafLayout]:
        """Return the entries that can appear in a top-`k` result, and their leaf layout.

        Keeps the `k + 1` smallest ids per distinct vector, since one may be the query itself.
        """
        entries = self._entries.withColumn("digest", F.unhex(F.sha2("vector", 256)))
        ranked = top_k_per_group(
            entries.select("digest", "vec_id"), ["digest"], ["vec_id"], k + 1
        )
        cutoffs = ranked.filter(F.col("rank") == k + 1).select(
            "digest", F.col("vec_id").alias("last")
        )
        entries = entries.join(stage(cutoffs), "digest", "left")
        entries = entries.filter("last IS NULL OR vec_id <= last")
        counts = dict(entries.groupBy("leaf").count().collect())
        sizes = [counts.get(node, 0) for node in range(len(self._tree.children))]
        return entries, _LeafLayout(
            np.cumsum([0, *sizes[:-1]]).tolist(), sizes, self._shard_rows
        )
