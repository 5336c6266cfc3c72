"""Tests comparing the iterative graph jobs with brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest
import regex

from hustings.operators.hashtag_graph import connected_components
from hustings.operators.reply_graph import compute_reply_reach
from hustings.operators.retweet_graph import page_rank
from hustings.plans import networks
from hustings.sources.tables import Tables
from tests.comparison import assert_rows, collect_sorted_rows


def compute_expected_components(groups):
    component_by_node = {}
    for group in groups:
        merged = set(group).union(*[component_by_node.get(node, ()) for node in group])
        component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    ]


def assert_page_rank(result, edges):
    edges = {(source, target) for source, target in edges if source != target}
    index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge})
    }
    matrix = np.zeros((len(index), len(index)))
    for source, target in edges:
        matrix[index[target], index[source]] = 1
    in_degrees = matrix.sum(axis=1)
    matrix[:, ~matrix.any(axis=0)] = 1
    coefficients = np.eye(len(index)) - 0.85 * matrix / matrix.sum(axis=0)
    exact_ranks = np.linalg.solve(coefficients, np.full(len(index), 0.15 / len(index)))

    rows = collect_sorted_rows(result)
    assert sorted(node for node, _, _ in rows) == sorted(index)
    assert sum(rank for _, _, rank in rows) == pytest.approx(1, abs=1e-9)
    for node, in_degree, rank in rows:
        assert (in_degree, rank) == (
            in_degrees[index[node]],
            pytest.approx(exact_ranks[index[node]], rel=0.01),
        )


def test_connected_components_with_long_chain_hub_and_isolated_nodes(
    spark, as_if_large
):
    edges = list(pairwise(Random(1).sample(range(1500), 1500)))
    edges += [(2000, spoke) for spoke in range(2001, 2500)]
    edges += [(3000, 3000), (3001, 3002), (3002, 3001), (3001, 3002)]
    components = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert_rows(components, compute_expected_components(edges))


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
def test_hashtag_clusters(spark, request, data):
    data_dir = request.getfixturevalue(data)
    texts = [row.text or "" for row in Tables(spark, data_dir).read("tweets").collect()]
    expected = compute_expected_components(
        regex.findall(r"#[\p{L}\p{N}_]+", text.lower()) for text in texts
    )
    assert_rows(networks.hashtag_clusters(spark, data_dir), expected)


def test_page_rank_with_sharded_hub_rank_sink_and_dangling_nodes(spark):
    edges = [(0, spoke) for spoke in range(1, 40)] + [
        (source, 50) for source in range(20, 48)
    ]
    edges += [(50, 51), (51, 50), (1, 0), (1, 0), (60, 60)]
    df = spark.createDataFrame(edges, "source int, target int")
    assert_page_rank(page_rank(df, links_per_shard=5), edges)


@pytest.mark.parametrize("data", ["sample_data", "odd_data"])
def test_retweet_influence(spark, request, as_if_large, data):
    data_dir = request.getfixturevalue(data)
    edges = [
        (row.author.lower(), match[1].lower())
        for row in Tables(spark, data_dir).read("tweets").collect()
        if row.author and (match := regex.match("RT @([A-Za-z0-9_]+):", row.text or ""))
    ]
    assert_page_rank(networks.retweet_influence(spark, data_dir), edges)


def test_reply_reach_in_deep_wide_and_cyclic_threads(spark, as_if_large):
    parent_by_id = {id_: id_ - 1 for id_ in range(1, 1100)}
    parent_by_id |= {id_: 5 for id_ in range(2000, 2400)}
    parent_by_id |= {3000: 3001, 3001: 3002, 3002: 3000, 3003: 3002}
    parent_by_id |= {4000: 4001, 4001: 4000, 5000: 5000}
    mentions = [(1, "a"), (700, "a"), (2, "b"), (3000, "a"), (5000, "b")]

    replies = defaultdict(list)
    for child, parent in parent_by_id.items():
        replies[parent].append(child)
    expected, frontier, depth = Counter(), mentions, 0
    while frontier:
        expected.update((candidate, depth) for _, candidate in frontier)
        children = [
            (child, candidate)
            for parent, candidate in frontier
            for child in replies[parent]
        ]
        frontier, depth = [
            reply for reply in children if reply not in mentions
        ], depth + 1

    comments = spark.createDataFrame(
        [*parent_by_id.items(), (9, None), (9, 500)], ["id", "parent_id"]
    )
    reach = compute_reply_reach(
        comments, spark.createDataFrame(mentions * 2, ["id", "candidate"])
    )
    assert_rows(reach, [(*key, post_count) for key, post_count in expected.items()])
