"""Test jobs on small synthetic datasets against manually calculated results."""

import re

import pytest
from pyspark.errors import PySparkException

from hustings.operators.naive_bayes import cross_validate
from hustings.plans import classifiers, mentions, networks, raw_files, reports, words
from tests.comparison import assert_rows
from tests.helpers import parse_naive_utc, parse_utc, write_files
from tests.odd_tables import LOOKUPS, write_tables

EPOCH_SECONDS_BY_YEAR = {2011: "1300000000", 2012: "1336000000", 2014: "1400000000"}
# 15 April 2016 at 05:00 UTC, which is midnight in Chicago.
BASE_WINDOW_END_MS = 1460696400000


def at(clock):
    return parse_naive_utc(f"2016-04-15 {clock}")


def comments(*rows):
    return [
        (comment_id, None, author, "politics", EPOCH_SECONDS_BY_YEAR[year], None, body)
        for comment_id, (author, year, body) in enumerate(rows)
    ]


def tweets(*rows):
    timestamps = [parse_utc(f"2016-04-15 {clock}") for _, clock, _ in rows]
    return [
        (tweet_id, timestamp, timestamp, None, text, None, None)
        for (tweet_id, _, text), timestamp in zip(rows, timestamps, strict=True)
    ]


def build_snapshot_path(kind, offset_hours=0):
    return f"run/{kind}/{kind[0]}-{BASE_WINDOW_END_MS + offset_hours * 3_600_000}/part-00000"


def build_tweet_snapshot_lines(*lines):
    return [
        (build_snapshot_path("tweets"), line_no, line)
        for line_no, line in enumerate(lines)
    ]


@pytest.fixture
def folder(tmp_path):
    lookups = LOOKUPS | {"candidates": [("Ann",), ("Bo",)]}
    return lambda **tables: write_tables(tmp_path / "data", lookups | tables)


@pytest.fixture
def debate(folder):
    rows = comments(
        ("x", 2011, "Ann"),
        ("x", 2012, "Ann and Bo, Ann"),
        ("y", 2012, "Ann"),
        ("[deleted]", 2012, "Bo"),
        ("x", 2014, "Ann"),
        *[("z", 2012, "ann")] * 3,
    )
    return folder(forum_comments=rows)


def test_mention_share(spark, debate):
    assert_rows(
        mentions.mention_share(spark, debate), [("Ann", 4, 8, 50.0), ("Bo", 2, 8, 25.0)]
    )


def test_author_returning_after_gap_is_neither_new_nor_retained(spark, debate):
    retention_df = mentions.candidate_author_retention(spark, debate).filter(
        "authors > 0"
    )
    expected_ann = [
        ("Ann", 2011, 1, 1, 0),
        ("Ann", 2012, 2, 1, 1),
        ("Ann", 2014, 1, 0, 0),
    ]
    assert_rows(retention_df, [*expected_ann, ("Bo", 2012, 1, 1, 0)])


def test_co_mentions(spark, debate):
    assert_rows(
        mentions.candidate_co_mentions(spark, debate),
        [(2012, "Ann", "Bo", 1, 3, 1 / 3)],
    )


def test_distinctive_words(spark, debate):
    distinctive_df = words.candidate_distinctive_words(spark, debate).filter(
        "candidate = 'Bo'"
    )
    expected = [
        (1, "bo", 2, 0, 35 / 3),
        (2, "and", 1, 0, 7.0),
        (3, "ann", 1, 6, 7 / 13),
    ]
    assert_rows(distinctive_df.drop("candidate"), expected)


def test_rising_hashtags_resets_previous_count_after_missing_hour(spark, folder):
    rows = [
        (1, "01:00", "gask #a #a #b"),
        (2, "02:59", "gask #a #b #b"),
        (3, "04:00", "gask #b"),
    ]
    rising_df = networks.rising_hashtags(spark, folder(tweets=tweets(*rows)), k=1)
    assert_rows(
        rising_df.select("hour", "hashtag", "n", "previous_n"),
        [
            (at("01:00"), "#a", 2, 0),
            (at("02:00"), "#b", 2, 1),
            (at("04:00"), "#b", 1, 0),
        ],
    )


def test_retweet_spread(spark, folder):
    times = ["01:10", "02:00:01.000001", "02:00:01.000002", "03:00", "03:00", "05:00"]
    rows = [(tweet_id, clock, "RT @Desk: Gask") for tweet_id, clock in enumerate(times)]
    rows += [rows[4], rows[5], (9, "00:00", "rt @desk: gask")]
    expected_times = map(at, ["01:10", "02:00:01.000002", "05:00", "02:00"])
    spread_df = networks.retweet_spread(spark, folder(tweets=tweets(*rows)))
    assert_rows(spread_df, [("rt @desk: gask", "desk", 6, *expected_times, 2)])


def test_coverage_gaps(spark, folder):
    snapshots = [("tweets", 0), ("tweets", 3), ("keywords", 1)]
    data_dir = folder(
        snapshot_lines=[(build_snapshot_path(*s), 1, "a\t1") for s in snapshots]
    )
    assert_rows(
        reports.report_coverage_gaps(spark, data_dir),
        [
            ("tweets", at("06:00"), at("07:00"), 2),
            ("keywords", at("05:00"), at("05:00"), 1),
            ("keywords", at("07:00"), at("08:00"), 2),
            *[
                (source, at("05:00"), at("08:00"), 4)
                for source in ("hashtags", "places", "log")
            ],
        ],
    )


def test_hourly_polarity_with_lexicon(spark, folder):
    data_dir = folder(
        snapshot_lines=build_tweet_snapshot_lines(
            "#good\t3 ", "not great\t1 ", "so so\t4 "
        )
    )
    assert_rows(
        reports.hourly_polarity(spark, data_dir), [(at("05:00"), 3, 4, 1, 0.25)]
    )


def test_hourly_polarity_with_bulk_scorer_and_model(spark, folder):
    polarity_codes = {"a b": 4, "c": 0, "d": 2}
    data_dir = folder(
        snapshot_lines=build_tweet_snapshot_lines(
            "a\tb\t1 ", "a#b\t2 ", "c\t1 ", "d\t4 "
        ),
        labeled_texts=[(text_id, None, 0, "a b c d") for text_id in range(9)],
    )
    report_df = reports.bulk_polarity_report(
        spark, data_dir, lambda texts: [*map(polarity_codes.get, texts)]
    )
    assert_rows(report_df, [(at("05:00"), 1, 4, 3, 0.25, -1.0)])
    with pytest.raises(PySparkException, match="Unknown polarity code 3"):
        reports.bulk_polarity_report(
            spark, data_dir, lambda texts: [3] * len(texts)
        ).collect()


def test_hourly_model_polarity_correlates_with_lexicon_polarity(
    spark, large_sample_data
):
    lexicon_df = spark.read.parquet(f"{large_sample_data}/sentiment_lexicon.parquet")
    weights = dict(lexicon_df.select("word", "weight").collect())

    def get_polarity_code(text):
        score = sum(
            weights.get(word, 0) for word in re.findall("[0-9a-z]+", text.lower())
        )
        return 2 + 2 * (score > 0) - 2 * (score < 0)

    report_df = reports.bulk_polarity_report(
        spark, large_sample_data, lambda texts: [*map(get_polarity_code, texts)]
    )
    assert report_df.dropna().corr("polarity", "model_polarity") > 0.3


@pytest.mark.parametrize(
    ("zone", "days", "hour"),
    [
        (
            "America/Chicago",
            [("2016-04-14", "b:1"), ("2016-04-15", "a:2 b:2")],
            "Apr 15 11pm-12am",
        ),
        ("Asia/Kolkata", [("2016-04-15", "b:3 a:2")], "Apr 15 9am-10am"),
    ],
)
def test_digest_uses_requested_time_zone(spark, tmp_path, zone, days, hour):
    files = {
        build_snapshot_path("keywords", -1): "b\t1\n",
        build_snapshot_path("keywords"): "b\t2\na\t2\n",
        build_snapshot_path("tweets"): "x\t3 \ny\t4 \n",
        "log": "Fri Apr 15 00:10:00 CDT 2016\nx\t3\t1.0\ny\t1\t-1.0\n",
    }
    root = write_files(tmp_path, files)
    expected_values = {"busiest": 7.0, "positive": 0.5, "negative": 0.5}
    assert_rows(
        raw_files.digest_trends(spark, f"{root}/run", f"{root}/log", zone=zone),
        [
            ("days", rank, day, None, keywords, "")
            for rank, (day, keywords) in enumerate(days, 1)
        ]
        + [
            (section, 1, hour, value, "a:2 b:2", "")
            for section, value in expected_values.items()
        ],
    )


def test_cross_validate_evaluates_each_held_out_fold(spark):
    rows = [
        (fold, *example)
        for fold in (1, 2, 3)
        for example in (("pos", "a"), ("neg", "b"))
    ]
    rows += [(4, "pos", "b"), (4, "neg", "b")]
    examples_df = spark.createDataFrame(rows, "fold int, label string, text string")
    expected = [(1, 2, 2, 1.0), (2, 2, 2, 1.0), (3, 2, 2, 1.0), (4, 2, 1, 0.5)]
    assert_rows(cross_validate(examples_df, ["pos", "neg"], folds=4), expected)


def test_weak_supervision_predicts_stance_for_unlabeled_comments(spark, folder):
    bodies = ["gask good sunny", "gask bad rainy", "gask sunny", "gask rainy"]
    data_dir = folder(forum_comments=comments(*[("x", 2012, body) for body in bodies]))
    stances_df = classifiers.weakly_supervised_stance(spark, data_dir)
    assert_rows(stances_df, [(2, "positive"), (3, "negative")])
