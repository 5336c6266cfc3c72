"""Connected components of a document graph.

Each task first reduces its own edges to local components. Only local components that share a
document then need to be merged (Lattanzi, Moseley, Suri and Vassilvitskii, 2011).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.llm.tasks import chunk_by_weight
from hustings.operators.hashtag_graph import connected_components
from hustings.workspace import StagingSlot, stage

# This many edges use less than 200 MB of memory per task.
EDGES_PER_TASK = 2_000_000


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Run union-find, linking each root to its smallest adjacent root until convergence."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_cross_edge = root[left] != root[right]
        left = root[left[is_cross_edge]]
        right = root[right[is_cross_edge]]
    return root


def _label_local_components(
    batches: Iterator[pa.RecordBatch], n_links: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_weight(batches, len, n_links):
        edges = np.concatenate([np.column_stack(batch.columns) for batch in chunk])
        nodes, node_indices = np.unique(edges.ravel(), return_inverse=True)
        root = _find_component_roots(node_indices[0::2], node_indices[1::2], len(nodes))
        yield pa.record_batch({"doc_id": nodes, "piece": nodes[root]})


def _find_local_components(edges: DataFrame, n_links: int) -> DataFrame:
    """Map `doc_id` to its component's minimum id (`piece`), per `n_links` edges of a partition."""
    return edges.mapInArrow(
        partial(_label_local_components, n_links=n_links), "doc_id long, piece long"
    )


def _merge_local_components(cross_edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Map each local component in the materialized `cross_edges` to the smallest reachable id."""
    if cross_edges.count() > edges_per_task:
        return connected_components(cross_edges).select("node", "component")
    return _find_local_components(cross_edges.coalesce(1), edges_per_task)


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `doc_id` in a two-column edge list with the smallest id in its `component`.

    Duplicate edges are allowed. Each partition is reduced in chunks of about `edges_per_task`
    edges. If at most that many edges remain between local components, a single task merges them.
    Otherwise they are contracted across the cluster, with the same result.
    """
    with StagingSlot(edges.sparkSession) as local_slot, StagingSlot(
        edges.sparkSession
    ) as merge_slot:
        # Edges often come from a Python step; stage them to avoid two Python workers per task.
        edges = local_slot.stage(edges)
        local_components = local_slot.stage(
            _find_local_components(edges, edges_per_task)
        )
        min_roots = local_components.groupBy("doc_id").agg(
            F.min("piece").alias("leader")
        )
        cross_edges = (
            local_components.join(min_roots, "doc_id")
            .filter("piece != leader")
            .drop("doc_id")
        )
        merged = _merge_local_components(
            merge_slot.stage(cross_edges.distinct()), edges_per_task
        )
        labels = min_roots.join(merged.toDF("leader", "component"), "leader", "left")
        return stage(
            labels.select(
                "doc_id", F.coalesce("component", "leader").alias("component")
            )
        )
