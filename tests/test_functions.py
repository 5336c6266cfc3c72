"""Tests for tokenizers, tweet parsing, predicates and date/time functions."""

from datetime import date
from random import Random

import pytest
import regex
from pyspark.sql import functions as F

from hustings.functions import predicates, text, times, tweets
from tests.helpers import evaluate
from tests.odd_tables import generate_edge_case_text

SENTENCE = "Don't stop, Gask's well-known plan is OK. Go!"


@pytest.mark.parametrize(
    ("tokenizer", "expected"),
    [
        (text.treebank_tokens, "Do n't stop , Gask 's well-known plan is OK . Go !"),
        (text.plain_words, "Do stop Gask plan is OK Go"),
        (text.loose_words, "don't stop gask's well-known plan is ok go!"),
        (text.alnum_words, "don t stop gask s well known plan is ok go"),
        (
            text.word_punct_tokens,
            "Don ' t stop , Gask ' s well - known plan is OK . Go !",
        ),
        (
            text.presence_features,
            "don ' t stop , gask s well - known plan is ok . go !",
        ),
        (text.cleaned_tokens, "Don t stop Gask s well known plan is OK . Go"),
    ],
)
def test_tokenizers(spark, tokenizer, expected):
    tokens = evaluate(spark, tokenizer("text"), [SENTENCE, " \n", None])
    assert tokens == [expected.split(), [], None]


def test_optimized_patterns_match_reference_implementations(spark):
    rng = Random(3)
    texts = ["".join(rng.choices("nNt's-./_ 1éİ🙂d#@ ", k=12)) for _ in range(3000)]
    texts += [generate_edge_case_text(rng) for _ in range(500)]
    clitic_re = regex.compile(r"(?i)(n't|'s|'re|'ve|'ll|'d|'m)([^\p{L}\p{N}]|$)")
    token_re = regex.compile(
        r"'[A-Za-z]+|[\p{L}\p{N}_/]+(?:[-.'][\p{L}\p{N}_/]+)*|[^ \t-\r]"
    )
    expected_tokens = [
        token_re.findall(clitic_re.sub(r" \1\2", sample)) for sample in texts
    ]

    assert evaluate(spark, text.treebank_tokens("text"), texts) == expected_tokens
    assert evaluate(spark, text.plain_words("text"), texts) == [
        [word for word in words if word.isascii() and word.isalnum()]
        for words in expected_tokens
    ]
    assert evaluate(spark, tweets.hashtags("text"), texts) == [
        [token for token in sample.split(" ") if token.startswith("#")]
        for sample in texts
    ]
    precleaned_tokens = text.cleaned_tokens(text.clean_for_scoring("text"))
    assert all(evaluate(spark, precleaned_tokens == text.cleaned_tokens("text"), texts))


@pytest.mark.parametrize(
    "tokenizer", [text.treebank_tokens, text.loose_words, text.alnum_words]
)
def test_tokenizing_space_delimited_chunks_matches_full_text(spark, tokenizer):
    rng = Random(9)
    texts = ["".join(rng.choices("as',-Σ🙂  \f\n", k=9)) for _ in range(3000)]
    chunk_tokens = F.flatten(F.transform(text.split_keeping_spaces("text"), tokenizer))
    assert evaluate(spark, chunk_tokens, texts) == evaluate(
        spark, tokenizer("text"), texts
    )


@pytest.mark.parametrize(
    "tokenizer", [text.treebank_tokens, text.plain_words, text.cleaned_tokens]
)
def test_very_long_token_does_not_truncate_output(spark, tokenizer):
    (tokens,) = evaluate(spark, tokenizer("text"), ["a." * 200_000 + "a end"])
    assert tokens[-1] == "end"


def test_sentences_split_only_on_ascii_whitespace_after_punctuation(spark):
    sentences = evaluate(spark, text.sentences("text"), ["A 3.5 b?!  C.\nD.\u00a0E"])
    assert sentences == [["A 3.5 b?!", "C.", "D.\u00a0E"]]


def test_hashtags(spark):
    texts = ["go #A #a, x\n#b #"]
    assert evaluate(spark, tweets.hashtags("text"), texts) == [["#A", "#a,", "#"]]
    assert evaluate(spark, tweets.normalized_hashtags("text"), texts) == [["#a", "#b"]]


def test_tweet_words_keep_trailing_url_segments(spark):
    texts = ["RT @desk: Gask wins #Vote https://t.example/ab12 a@b x"]
    words = evaluate(spark, tweets.tweet_words("text"), texts)
    assert words == [["rt", "gask", "wins", "example", "ab12", "a@b"]]


def test_tracked_terms_match_as_literal_whole_words(spark):
    texts = [
        "#Gask",
        "GASK!",
        "égask",
        "j.r. wins",
        "gasket",
        "#Gask2016",
        "jxrx",
        None,
    ]
    matches = evaluate(
        spark, predicates.contains_any_word("text", ["Gask", "J.R."]), texts
    )
    assert matches == [True, True, True, True, False, False, False, None]


@pytest.mark.parametrize("terms", ["gask", []])
def test_terms_must_be_a_non_empty_list(spark, terms):
    with pytest.raises(ValueError, match="one or more terms"):
        predicates.contains_all("text", terms)


def test_epoch_seconds_accepts_only_one_to_ten_ascii_digits(spark):
    valid = {"0": 0, "0012": 12, "9999999999": 9_999_999_999}
    invalid = ["", "-1", " 1", "1\n", "1.0", "12345678901", "١", None]
    seconds = evaluate(spark, times.epoch_seconds("text"), [*valid, *invalid])
    assert seconds == [*valid.values(), *[None] * len(invalid)]


def test_date_functions_ignore_session_time_zone(spark):
    timestamp = times.comment_time("text")
    parts = F.struct(
        times.utc_year(timestamp),
        times.utc_month(timestamp),
        times.format_utc_time(timestamp),
        times.is_year_start(timestamp),
        times.local_day(timestamp, "Asia/Tokyo"),
    )
    year_end, year_start = evaluate(spark, parts, ["1325375999", "1325376000"])
    assert tuple(year_end) == (
        2011,
        date(2011, 12, 1),
        "23:59:59",
        False,
        date(2012, 1, 1),
    )
    assert tuple(year_start) == (
        2012,
        date(2012, 1, 1),
        "00:00:00",
        True,
        date(2012, 1, 1),
    )


def test_hour_labels_at_noon_and_midnight(spark):
    label = times.hour_ending_label(times.comment_time("text"))
    labels = evaluate(spark, label, ["1460721600", "1460725200", "1460764800"])
    assert labels == ["Apr 15 11am-12pm", "Apr 15 12pm-1pm", "Apr 15 11pm-12am"]
