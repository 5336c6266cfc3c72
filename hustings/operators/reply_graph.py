"""Reply graph traversal for counting replies by depth below a candidate mention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.workspace import StagingSlot

SPAN_GROWTH_FACTOR = 4


def _build_thread_nodes(comments: DataFrame, mentions: DataFrame) -> DataFrame:
    """Build nodes with the parent ID in `beyond` and mentioned candidates mapped to 0 in `depths`.

    Sibling leaf comments with the same mentions are merged into one node and counted in `posts`.
    This reduces the fan-out of wide threads before any join on the parent ID.
    """
    parents = comments.groupBy("id").agg(F.min("parent_id").alias("beyond"))
    mentions_by_id = mentions.groupBy("id").agg(
        F.sort_array(F.collect_set("candidate")).alias("names")
    )
    non_leaf_ids = comments.select(F.col("parent_id").alias("answered_id")).distinct()
    initial_depths = F.map_from_arrays(
        "names", F.transform("names", lambda _: F.lit(0))
    )
    return (
        parents.join(mentions_by_id, "id", "left")
        .dropna(how="all", subset=["beyond", "names"])
        .join(non_leaf_ids, F.col("id") == F.col("answered_id"), "left")
        .groupBy("beyond", "names", "answered_id")
        .agg(F.min("id").alias("id"), F.count("*").alias("posts"))
        .select("id", "posts", "beyond", initial_depths.alias("depths"))
    )


def _expand_ancestor_span(nodes: DataFrame, span: int) -> DataFrame:
    """Extend each node's ancestor traversal from `span` to `span * SPAN_GROWTH_FACTOR` levels.

    `depths` maps the candidates found so far to their distance, and `beyond` points to the first
    unvisited ancestor. Nodes where both are null have nothing to propagate and are dropped.
    """
    ancestors = nodes.select("id", "beyond", "depths").toDF(
        "ancestor", "further", "inherited"
    )
    # Nodes with no remaining ancestor use their own ID as the join key to avoid null-key skew.
    join_condition = F.expr("coalesce(beyond, id) = ancestor AND beyond IS NOT NULL")
    for hop in range(1, SPAN_GROWTH_FACTOR):
        nearest_depth_sql = (
            f"(name, own, theirs) -> coalesce(own, theirs + {hop * span})"
        )
        merged_depths_sql = (
            f"map_zip_with(coalesce(depths, map()), inherited, {nearest_depth_sql})"
        )
        nodes = nodes.join(ancestors, join_condition, "left").selectExpr(
            "id",
            "posts",
            "further AS beyond",
            f"coalesce({merged_depths_sql}, depths) AS depths",
        )
    return nodes.dropna(how="all", subset=["beyond", "depths"])


def compute_reply_reach(comments: DataFrame, mentions: DataFrame) -> DataFrame:
    """Count `posts` per `candidate` and `depth` below the nearest comment that mentions them.

    `comments` provides `id` and `parent_id`; `mentions` provides the `id` and `candidate` of the
    comments at depth 0. Pointer jumping makes the number of passes logarithmic in the depth.
    """
    slot = StagingSlot(comments.sparkSession)
    nodes = slot.stage(_build_thread_nodes(comments, mentions))

    # Depths are contiguous: if no node is at depth span - 1, none is deeper. This check also
    # terminates the loop when parent links form a cycle.
    max_depth = F.max(F.array_max(F.map_values("depths")))
    span = 1
    while span == 1 or nodes.agg(max_depth).first()[0] == span - 1:
        nodes = slot.stage(_expand_ancestor_span(nodes, span))
        span *= SPAN_GROWTH_FACTOR

    candidate_depths = nodes.select(
        "posts", F.explode("depths").alias("candidate", "depth")
    )
    return candidate_depths.groupBy("candidate", "depth").agg(
        F.sum("posts").alias("posts")
    )
