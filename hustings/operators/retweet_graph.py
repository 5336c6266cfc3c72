"""Compute account influence with PageRank on the retweet graph."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.tweets import retweeted_account
from hustings.workspace import StagingSlot, stage

CONVERGENCE_CHECK_INTERVAL = 7
MAX_EDGES_PER_SHARD = 1_000_000


def build_retweet_edges(tweets: DataFrame) -> DataFrame:
    """Return one edge from `source` to `target` per retweet, with lowercased account names."""
    edges = tweets.select(
        F.lower("author").alias("source"), retweeted_account("text").alias("target")
    )
    return edges.filter((F.col("source") != "") & F.col("target").isNotNull())


def _build_transitions(edges: DataFrame, links_per_shard: int) -> DataFrame:
    """Deduplicate edges and add each edge's transition probability as `share`.

    Every node gets a zero-weight self-loop so that it and its previous rank survive each iteration.
    A node's outgoing edges are hashed into enough `shards` to bound the shard size.
    """
    distinct_edges = stage(edges.filter(F.col("source") != F.col("target")).distinct())
    endpoints = distinct_edges.selectExpr(
        "stack(2, source, 1, target, 0) AS (source, outgoing)"
    )
    out_degrees = stage(
        endpoints.groupBy("source").agg(F.sum("outgoing").alias("degree"))
    )
    self_loops = out_degrees.withColumn("target", F.col("source"))
    num_shards = F.floor(F.col("degree") / links_per_shard) + 1
    return stage(
        distinct_edges.join(out_degrees, "source", "left")
        .unionByName(self_loops)
        .withColumns(
            {
                "share": F.expr("if(source = target, 0, 1 / degree)"),
                "shards": num_shards,
                "shard": F.pmod(F.xxhash64("target"), num_shards),
            }
        )
    )


def _propagate_ranks(
    ranks: DataFrame,
    transitions: DataFrame,
    base_rank: float,
    damping: float,
    sharded: bool,
) -> DataFrame:
    """Run one PageRank iteration."""
    join_keys = ["source"]
    if sharded:
        join_keys.append("shard")
        ranks = ranks.withColumn("shard", F.expr("explode(sequence(0, shards - 1))"))
    contributions = transitions.join(ranks.select(*join_keys, "rank"), join_keys)
    return contributions.groupBy(F.col("target").alias("source")).agg(
        F.expr(f"{base_rank!r}D + {damping!r}D * sum(share * rank) AS rank"),
        F.expr("max(rank) FILTER (WHERE source = target) AS last_rank"),
        F.expr("max(degree) FILTER (WHERE source = target) AS degree"),
        F.expr("max(shards) FILTER (WHERE source = target) AS shards"),
        F.expr("count(*) - 1 AS incoming"),
    )


def _error_bound_factor(num_nodes: int, damping: float) -> float:
    """Return a bound on any rank's relative error, as a multiple of the largest relative change.

    A change can recur in full in each later iteration, but only until damping has reduced the sum
    of all ranks to the size of the smallest rank. After that it decays geometrically.
    """
    return math.log((1 - damping) / num_nodes, damping) + 1 / (1 - damping)


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.01,
    links_per_shard: int = MAX_EDGES_PER_SHARD,
) -> DataFrame:
    """Return each `node` with its in-degree (`incoming`) and PageRank (`rank`); ranks sum to 1.

    Duplicate edges count once and self-loops are ignored. The rank of dangling nodes is spread
    across all nodes. Every rank is within the relative `tolerance` of its converged value.
    """
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError(
            "Damping must lie between 0 and 1, and the tolerance must be positive"
        )
    transitions = _build_transitions(edges.select("source", "target"), links_per_shard)
    ranks = transitions.filter("source = target").selectExpr(
        "source", "1D AS rank", "0D AS last_rank", "degree", "shards", "0L AS incoming"
    )
    slot = StagingSlot(edges.sparkSession)
    while True:
        num_nodes, total_rank, dangling_rank, max_change, max_shards = ranks.selectExpr(
            "count(*)",
            "sum(rank)",
            "sum(if(degree = 0, rank, 0))",
            "max(abs(rank - last_rank) / rank)",
            "max(shards)",
        ).first()
        # The final normalization can double the error.
        if not num_nodes or max_change * _error_bound_factor(
            num_nodes, damping
        ) <= tolerance / (2 + tolerance):
            break
        # Teleport term. Any positive value gives the same normalized ranks, so it can stay fixed
        # over several iterations; this one preserves the total rank and converges fastest.
        base_rank = ((1 - damping) * total_rank + damping * dangling_rank) / num_nodes
        for _ in range(CONVERGENCE_CHECK_INTERVAL):
            ranks = _propagate_ranks(
                ranks, transitions, base_rank, damping, sharded=max_shards > 1
            )
        ranks = slot.stage(ranks)
    normalized_rank = F.col("rank") / (total_rank or 1.0)
    return ranks.select(
        F.col("source").alias("node"), "incoming", normalized_rank.alias("rank")
    )


def retweet_influence(tweets: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Return each `account` in the graph with its `retweeters` count and PageRank `influence`."""
    ranks = page_rank(build_retweet_edges(tweets), damping, tolerance)
    return ranks.toDF("account", "retweeters", "influence")
