"""Tests for comment filters and candidate mention detection."""

from datetime import datetime

import pytest

from hustings.operators import communities, filters, mentions
from hustings.plans.mentions import mention_trend
from hustings.plans.words import candidate_report
from hustings.sources.tables import Tables, with_comment_time
from tests.comparison import assert_rows


@pytest.fixture
def comments(spark):
    rows = [
        (1, "politics", "1325375999", "Ann Lee, Ann Lee and Bo Ek, not cy oh"),
        (2, "Politics", "1325376000", "Ann Lee"),
        (3, "ukpolitics", "1325376001", "LEE (ann) is Ann Leeway"),
        (4, "The_Ann", None, None),
        (5, None, "soon", "lee"),
    ]
    schema = "id int, subreddit string, created_utc string, body string"
    return with_comment_time(spark.createDataFrame(rows, schema))


@pytest.mark.parametrize(
    ("select", "arguments", "ids"),
    [
        (filters.filter_community, ["politics"], [1]),
        (filters.filter_community, ["POLITICS", True], [1, 2]),
        (filters.filter_community_like, ["politics"], [1, 3]),
        (filters.filter_phrase, [" Lee "], [1]),
        (filters.filter_terms, [["lee", "Ann"]], [1, 2, 3]),
        (filters.filter_topic, [["lee", "ann"]], [1, 2, 3, 4]),
        (filters.filter_time_range, [datetime(2012, 1, 1), datetime(2013, 1, 1)], [3]),
        (
            filters.filter_time_range,
            [datetime(2012, 1, 1), datetime(2013, 1, 1), True],
            [2, 3],
        ),
        (filters.within_years, [[2011]], [1]),
    ],
)
def test_filters_return_matching_comments(comments, select, arguments, ids):
    assert sorted(row.id for row in select(comments, *arguments).collect()) == ids


def test_post_at_year_boundary_is_only_included_in_calendar_count(spark, comments):
    candidates = mentions.candidate_table(spark, ["Ann Lee", "Cy Oh"])
    tagged = mentions.tag_mentions(comments, candidates)
    assert_rows(
        mentions.mention_totals(tagged, candidates), [("Ann Lee", 3), ("Cy Oh", 0)]
    )
    assert_rows(
        mentions.yearly_mentions(tagged, candidates, [2011, 2012]),
        [
            (2011, "Ann Lee", 1, 1),
            (2012, "Ann Lee", 1, 2),
            (2011, "Cy Oh", 0, 0),
            (2012, "Cy Oh", 0, 0),
        ],
    )


def test_topic_matching_can_ignore_community_names(comments):
    ranking = communities.topic_communities(
        comments, ["ann", "lee"], 2, match_community=False
    )
    assert_rows(ranking, [(1, "Politics", 1, 1), (2, "politics", 1, 1)])


@pytest.mark.parametrize("strangers", [0, mentions.MAX_INLINE_NAMES])
def test_finds_same_mentions_below_and_above_inline_limit(spark, odd_data, strangers):
    names = ["Gask", "J.R. Osztévane", "Orvel Gask", "Orvel Gask's", "🙂 "]
    candidates = mentions.candidate_table(
        spark, names + [f"Orvel {i}x" for i in range(strangers)]
    )
    comments = Tables(spark, odd_data).comments().select("id", "body")
    expected = [
        (id_, [name for name in names if name in (body or "")])
        for id_, body in comments.collect()
    ]

    assert_rows(
        mentions.with_mentions(comments, candidates).select("id", "mentions"), expected
    )
    assert_rows(
        mentions.tag_mentions(comments, candidates).select("id", "candidate"),
        [(id_, name) for id_, matched_names in expected for name in matched_names],
    )


def test_mention_trend_is_zero_filled_for_unmentioned_candidate(spark, odd_data):
    series = mention_trend(
        spark, odd_data, years=[2011, 2012], candidate="Never Named"
    ).collect()
    assert [tuple(row) for row in series] == [
        ("Never Named", 2011, 0, None, None),
        ("Never Named", 2012, 0, 0, "flat"),
    ]


def test_candidate_report_respects_parameters(spark, odd_data):
    report = candidate_report(spark, odd_data, candidates=["Orvel"], years=[2012], k=1)
    sections = ("volume", "keywords", "nouns", "adjectives")
    assert_rows(
        report.select("candidate", "section"), [("Orvel", name) for name in sections]
    )
