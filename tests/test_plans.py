"""Tests for the physical plan properties that jobs need to scale to a large archive."""

import pytest
from pyspark.sql import functions as F

from hustings.operators import hashtag_graph, lookups, reply_graph, sketches, trends
from hustings.operators.naive_bayes import NaiveBayes
from hustings.operators.sentiment import Lexicon, score_sentiment
from hustings.plans import (
    archive,
    communities,
    estimates,
    mentions,
    reports,
    sentiment,
    words,
)
from hustings.streaming.trend_stream import TrendLog
from hustings.workspace import stage
from tests.comparison import assert_rows, collect_sorted_rows
from tests.helpers import get_final_plan, measure_peak_memory


def find_file_scans(plan, column):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{column}#" in line
    ]


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (mentions.yearly_mentions, "body"),
        (mentions.mention_share, "body"),
        (mentions.candidate_top_communities, "body"),
        (mentions.candidate_co_mentions, "body"),
        (communities.community_ranking, "subreddit"),
        (words.topic_word_ranking, "body"),
        (words.topic_words_across_sources, "body"),
        (words.tokenizer_word_counts, "body"),
        (estimates.approx_vocabulary_size, "body"),
        (estimates.approx_frequent_keywords, "body"),
    ],
)
def test_scans_archive_once_without_python_udfs_or_cross_joins(
    spark, sample_data, job, column
):
    plan = get_final_plan(job(spark, sample_data))
    assert len(find_file_scans(plan, column)) == 1
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_data):
    (scan,) = find_file_scans(
        get_final_plan(mentions.yearly_mentions(spark, sample_data)), "body"
    )
    assert "EqualTo(subreddit,politics)" in scan
    assert "ReadSchema: struct<subreddit:string,created_utc:string,body:string>" in scan


@pytest.mark.parametrize("job", [sentiment.comment_sentiment, archive.archive_records])
def test_per_row_jobs_do_not_shuffle_with_enough_input_splits(
    spark, sample_data, configure, job
):
    configure("spark.sql.files.openCostInBytes", 1)
    assert "Exchange" not in get_final_plan(job(spark, sample_data))


@pytest.fixture
def hot_texts(spark, as_if_large, configure):
    """Return texts where a third are identical, and configure AQE to treat that as skew."""
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    text_expr = "if(id % 3 = 0, 'good', string(id % 1000)) AS text"
    return spark.range(60_000, numPartitions=16).selectExpr("id", text_expr)


@pytest.mark.parametrize("seen_in_training", [True, False])
def test_large_model_broadcasts_or_splits_skewed_feature(
    hot_texts, monkeypatch, seen_in_training
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 100)
    train_df = (
        hot_texts if seen_in_training else hot_texts.filter(F.col("text") != "good")
    )
    model = NaiveBayes.train(train_df.withColumn("label", F.lit("a")), ["a", "b"])
    plan = get_final_plan(model.predict(hot_texts))
    assert "SortMergeJoin" in plan
    assert ("skew=true" in plan) != seen_in_training


def test_sentiment_scoring_uses_skew_join_for_frequent_text(spark, hot_texts):
    lexicon_df = spark.createDataFrame(
        [("good", 2, False)], ["word", "weight", "negator"]
    )
    scored = score_sentiment(hot_texts, "text", Lexicon(lexicon_df, max_inline_words=0))
    assert "skew=true" in get_final_plan(scored)


def test_hashtag_and_reply_graphs_use_skew_join_for_hub_node(
    spark, hot_texts, configure
):
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", True)
    edges = stage(
        hot_texts.selectExpr("if(id % 3 = 0, 0, id) AS node", "id AS neighbour")
    )
    leaders = stage(hot_texts.selectExpr("id AS node", "id AS leader"))
    replies = edges.selectExpr(
        "neighbour id", "1 posts", "node beyond", "map('a', 0) depths"
    )
    assert "skew=true" in get_final_plan(
        hashtag_graph._find_local_leaders(edges, seed=0)
    )
    assert "skew=true" in get_final_plan(hashtag_graph._contract_edges(edges, leaders))
    assert "skew=true" in get_final_plan(
        reply_graph._expand_ancestor_span(stage(replies), span=1)
    )


def test_peak_hours_does_not_rescan_raw_lines(spark, sample_data):
    assert not find_file_scans(
        get_final_plan(reports.peak_hours(spark, sample_data)), "line"
    )


def test_word_sketches_are_merged_in_two_levels(
    spark, odd_data, monkeypatch, as_if_large
):
    expected = collect_sorted_rows(estimates.approx_frequent_keywords(spark, odd_data))
    monkeypatch.setattr(sketches, "SKETCHES_PER_MERGE", 1)
    result = estimates.approx_frequent_keywords(spark, odd_data)
    assert "hashpartitioning(merge" in get_final_plan(result)
    assert_rows(result, expected)


def test_json_lines_are_parsed_once(spark, sample_data):
    assert (
        get_final_plan(archive.archive_records(spark, sample_data)).count("from_json")
        == 1
    )


@pytest.mark.parametrize(
    "job", [words.community_yearly_keywords, reports.daily_top_keywords]
)
def test_top_k_applies_partial_group_limit_before_shuffle(spark, sample_data, job):
    lines = get_final_plan(job(spark, sample_data)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines)


@pytest.fixture
def long_items(spark):
    """Return a single pane containing 2 MB of distinct texts."""
    columns = (
        "timestamp_seconds(0) pane",
        "'tweets' kind",
        "rpad(string(id), 2000, '.') item",
    )
    return spark.range(1000, numPartitions=1).selectExpr(*columns, "1L n")


def test_counting_memory_is_bounded_when_windows_overlap(long_items):
    def measure_memory(length):
        counts = trends.window_counts(long_items, trends.Windows(length, slide=1))
        return measure_peak_memory(
            counts.agg(F.sum(F.octet_length("item") * F.col("n")))
        )

    assert 0 < measure_memory(length=200) < 1.5 * measure_memory(length=1)


def test_ranking_memory_is_bounded_when_windows_overlap(
    spark, long_items, lexicon, tmp_path
):
    def measure_memory(length):
        windows = trends.Windows(length, slide=1)
        job = TrendLog(spark, str(tmp_path), windows=windows, lexicon=lexicon, k=1)
        return measure_peak_memory(job.finish(long_items))

    assert 0 < measure_memory(length=200) < 1.5 * measure_memory(length=1)
