"""Tests that approximate aggregations stay within their error bounds of the exact results."""

import pytest

from hustings.operators import sketches
from hustings.plans import estimates, estimates_sql, streams, streams_sql
from tests.comparison import collect_sorted_rows, run_sql


@pytest.fixture(params=["large_sample_data", "odd_data"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (estimates.approx_unique_authors, estimates_sql.EXACT_UNIQUE_AUTHORS),
        (estimates.approx_vocabulary_size, estimates_sql.EXACT_VOCABULARY_SIZE),
        (streams.approx_window_cardinalities, streams_sql.EXACT_WINDOW_CARDINALITIES),
    ],
    ids=["authors", "vocabulary", "windows"],
)
def test_distinct_counts(spark, data, job, sql):
    exact_rows = collect_sorted_rows(run_sql(sql, data))
    for estimated, exact in zip(
        collect_sorted_rows(job(spark, data)), exact_rows, strict=True
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def assert_frequent_words(result, exact_counts):
    total = sum(exact_counts.values())
    rows_by_word = {row.word: row for row in result.collect()}
    assert {word for word, n in exact_counts.items() if n >= 0.001 * total} <= set(
        rows_by_word
    )
    for word, row in rows_by_word.items():
        assert row.total == total
        assert exact_counts[word] >= 0.0005 * total
        assert abs(row.n - exact_counts[word]) <= 0.0005 * total


def test_frequent_words(spark, data):
    exact_counts = dict(
        collect_sorted_rows(run_sql(estimates_sql.EXACT_WORD_COUNTS, data))
    )
    assert_frequent_words(estimates.approx_frequent_keywords(spark, data), exact_counts)


def test_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    body_expr = (
        "if(id % 1000 < 300, concat('edge', id % 1000), concat('rare', id)) AS body"
    )
    comments = spark.range(400_000, numPartitions=5).selectExpr(body_expr)
    result = sketches.estimate_frequent_words(
        comments, spark.createDataFrame([], "word string"), 0.001
    )
    assert_frequent_words(result, dict(comments.groupBy("body").count().collect()))


def test_length_percentiles(spark, data):
    lengths_by_community = dict(
        collect_sorted_rows(run_sql(estimates_sql.EXACT_COMMENT_LENGTHS, data))
    )
    rows = collect_sorted_rows(estimates.approx_comment_lengths(spark, data))
    assert len(rows) == len(lengths_by_community)
    for community, post_count, *percentiles in rows:
        lengths = lengths_by_community[community]
        assert post_count == len(lengths)
        assert percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert value in lengths
            assert (
                sum(length < value for length in lengths) / post_count
                <= quantile + 0.005
            )
            assert (
                sum(length <= value for length in lengths) / post_count
                >= quantile - 0.005
            )
