"""Tests for lexicon-based sentiment, weak labels, polarity codes and external scorers."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hustings.operators.external_scoring import cue_word_scorer, score_externally
from hustings.operators.labeling import drop_unlabeled, weak_labels
from hustings.operators.sentiment import Lexicon, score_sentiment, score_targeted
from hustings.plans.labels import polarity_code_summary
from hustings.plans.sentiment import external_scorer_batches
from hustings.sources.tables import Tables
from tests.comparison import assert_rows, collect_sorted_rows


def create_text_df(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "text string")


def test_negation_scope_is_three_tokens(spark, lexicon):
    expected_tones = {
        "GOOD and great": 5,
        "isn't good": -2,
        "not a , good": -2,
        "not a b , good": 2,
        "not never good": -2,
        "not good bad": 0,
        "not hardly good": 1 - 2,
        "": 0,
        None: 0,
    }
    assert_rows(
        score_sentiment(create_text_df(spark, expected_tones), "text", lexicon),
        [
            (text, tone, (tone > 0) - (tone < 0), tone / math.sqrt(tone**2 + 15))
            for text, tone in expected_tones.items()
        ],
    )


def test_targeted_sentiment_scores_only_matching_sentences_independently(
    spark, lexicon
):
    expected = [
        ("GASK is good. The rain is awful.", 2, "positive", 2 / math.sqrt(19)),
        ("Gask? Not Gask! Bad Gask.", -2, "negative", -2 / math.sqrt(19)),
        ("Gask is here. Great!", 0, "neutral", None),
        ("Great!", 0, None, None),
        (None, 0, None, None),
    ]
    texts = create_text_df(spark, [row[0] for row in expected])
    assert_rows(score_targeted(texts, "text", "Gask", lexicon), expected)
    assert_rows(
        drop_unlabeled(weak_labels(texts, "text", "gask", lexicon)),
        [(expected[0][0], 1.0), (expected[1][0], 0.0)],
    )


def test_joined_and_inlined_lexicons_give_same_scores(spark, odd_data, lexicon):
    tables = Tables(spark, odd_data)
    comments = tables.comments().select("id", "body")
    joined_lexicon = Lexicon(tables.read("sentiment_lexicon"), max_inline_words=2)
    assert_rows(
        score_sentiment(comments, "body", joined_lexicon),
        collect_sorted_rows(score_sentiment(comments, "body", lexicon)),
    )
    assert_rows(
        score_targeted(comments, "body", "gask", joined_lexicon),
        collect_sorted_rows(score_targeted(comments, "body", "gask", lexicon)),
    )


def test_unknown_codes_are_quarantined_or_raise_in_strict_mode(
    spark, odd_data, tmp_path
):
    summary = polarity_code_summary(spark, odd_data, output=str(tmp_path)).first()
    codes = [
        row.polarity_code
        for row in spark.read.parquet(f"{tmp_path}/unknown_codes").collect()
    ]
    assert len(codes) == summary.invalid
    assert set(codes) == {1, -4}
    with pytest.raises(PySparkException, match="Unknown polarity code"):
        polarity_code_summary(spark, odd_data, strict=True).collect()


def test_scorer_receives_deduplicated_texts_in_bounded_batches(spark):
    sent_count = spark.sparkContext.accumulator(0)

    def score_by_batch_size(batch):
        sent_count.add(len(batch))
        return [len(batch)] * len(batch)

    texts = spark.range(40_000).select(
        (F.col("id") % 20_000).cast("string").alias("text")
    )
    scored = score_externally(texts, "text", score_by_batch_size, concurrency=1)
    assert_rows(scored.groupBy("score").count(), [(8000.0, 32_000), (4000.0, 8_000)])
    assert scored.count() == 40_000
    assert sent_count.value == 20_000


def test_failed_scorer_calls_retry_then_fall_back_to_default(spark):
    calls = []

    def flaky_scorer(batch):
        calls.append(batch)
        if batch == ["down"] or (batch == ["flaky"] and calls.count(batch) == 1):
            raise ConnectionError
        return {"short": [], "words": ["x"], "none": [None], "nan": [math.nan]}.get(
            batch[0], [0.5]
        )

    failing = ["down", "short", "words", "none", "nan", None]
    texts = create_text_df(spark, ["fine", "flaky", *failing])
    assert_rows(
        score_externally(texts, "text", flaky_scorer, batch_size=1, default=-9.0),
        [
            ("fine", 0.5, True),
            ("flaky", 0.5, True),
            *[(text, -9.0, False) for text in failing],
        ],
    )


def test_external_scores_map_back_to_correct_comments(spark, odd_data):
    scorer = cue_word_scorer()
    scored = external_scorer_batches(spark, odd_data, batch_size=7)
    expected = [
        (
            "comments",
            str(row.id),
            row.body,
            scorer([row.body or ""])[0],
            row.body is not None,
        )
        for row in Tables(spark, odd_data).comments().collect()
    ]
    assert_rows(scored.filter(F.col("source") == "comments"), expected)
    assert_rows(
        scored.filter(F.col("source") == "snapshots").select("scored").distinct(),
        [(True,)],
    )
