"""Identify conversations as connected components of the hashtag co-occurrence graph."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.tweets import normalized_hashtags
from hustings.workspace import StagingSlot, stage

HOPS_PER_CONTRACTION = 4


def _find_local_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each `node` a `leader`: the node with the smallest seeded hash within a few hops."""
    endpoints = F.explode(F.array("node", "neighbour")).alias("end")
    labeled_edges = edges.withColumn(
        "leader", F.struct(F.xxhash64(F.lit(seed), "node"), "node")
    )
    for _ in range(HOPS_PER_CONTRACTION):
        messages = labeled_edges.select(endpoints, "leader")
        leaders = messages.groupBy("end").agg(F.min("leader").alias("leader"))
        # Wrap the join key in an array. Otherwise Spark would reuse the aggregation's partitioning
        # and couldn't split the edges of a high-degree node across tasks to handle skew.
        labeled_edges = edges.join(leaders, F.array("node") == F.array("end"))
    return leaders.select("end", "leader.node").toDF("node", "leader")


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Merge nodes that share a leader, dropping self-loops and duplicate edges."""
    for endpoint in ("node", "neighbour"):
        mapping = leaders.toDF(endpoint, "leader")
        edges = (
            edges.join(mapping, endpoint, "left")
            .withColumn(endpoint, F.col("leader"))
            .drop("leader")
        )
    return edges.filter(F.col("node") != F.col("neighbour")).distinct()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each `node` of a two-column edge list with its `component` and component `size`.

    A component is identified by its smallest node. Isolated nodes need a self-loop.

    Uses randomized contraction, following Bögeholz, Brand and Todor (2020). Each iteration
    shrinks the graph by a constant factor, so even a long chain takes a logarithmic number of
    iterations, and no node's adjacency list is ever collected in one place.
    """
    directed = edge_list.toDF("node", "neighbour")
    both_directions = F.stack(F.lit(2), "node", "neighbour", "neighbour", "node")
    with StagingSlot(edge_list.sparkSession) as slot:
        edges = slot.stage(
            directed.select(both_directions.alias("node", "neighbour")).distinct()
        )
        members = leaders = stage(_find_local_leaders(edges, seed=0))
        for seed in count(1):
            edges = slot.stage(_contract_edges(edges, leaders))
            if edges.isEmpty():
                break
            leaders = stage(_find_local_leaders(edges, seed))
            joined = members.join(leaders.toDF("leader", "higher"), "leader", "left")
            members = joined.select(
                "node", F.coalesce("higher", "leader").alias("leader")
            )

    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return members.join(stage(components), "leader", "left").drop("leader")


def hashtag_clusters(tweets: DataFrame) -> DataFrame:
    """Return each `hashtag`'s `cluster` and `cluster_size`, based on co-occurrence in tweets."""
    # Linking a tweet's hashtags to just one of them gives the same components as linking all pairs.
    edges = (
        tweets.select(normalized_hashtags("text").alias("tags"))
        .withColumn("first", F.array_min("tags"))
        .select("first", F.explode_outer("tags").alias("other"))
        .dropna(subset="other")
    )
    return connected_components(edges).toDF("hashtag", "cluster", "cluster_size")
