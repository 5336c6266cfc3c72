"""Tests for train/test splits, Naive Bayes, and the held-out accuracy of the sentiment models."""

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from hustings.operators import lookups, polarity
from hustings.operators.naive_bayes import NaiveBayes
from hustings.operators.splits import assign_folds, split_by_class
from hustings.plans import classifiers, raw_files
from hustings.sources.models import load_model, save_model
from tests.comparison import assert_rows, collect_sorted_rows
from tests.helpers import evaluate

EXAMPLE_SCHEMA = "label string, text string"


def test_stratified_split_assigns_first_three_quarters_to_train(spark):
    class_sizes = {"a": 5, "b": 4, "c": 1, "ignored": 2, None: 2}
    rows = [
        (label, f"{label}{i}")
        for label, size in class_sizes.items()
        for i in range(size)
    ]
    split_df = split_by_class(
        spark.createDataFrame(rows[::-1], EXAMPLE_SCHEMA), "text", ["a", "b", "c"]
    )
    assert_rows(
        split_df.select("text", "subset"),
        [(key, "train") for key in "a0 a1 a2 b0 b1 b2".split()]
        + [(key, "test") for key in "a3 a4 b3 c0".split()],
    )


def test_assign_folds_when_class_spans_multiple_partitions(spark, as_if_large):
    examples = spark.range(1, 1003).withColumn("label", F.lit("a"))
    folds = (
        assign_folds(examples, "id", ["a"], 4)
        .groupBy("fold")
        .agg(F.min("id"), F.max("id"))
    )
    assert_rows(folds, [(1, 1, 250), (2, 251, 501), (3, 502, 751), (4, 752, 1002)])


def test_reloaded_model_matches_hand_computed_values(spark, tmp_path):
    rows = [
        ("pos", "good fun"),
        ("pos", "Good good"),
        ("neg", "bad"),
        ("neg", "bad fun"),
    ]
    for train_rows in (rows[:1], rows):
        examples = spark.createDataFrame(train_rows, EXAMPLE_SCHEMA)
        save_model(NaiveBayes.train(examples, ["pos", "neg"]), str(tmp_path))
    model = load_model(spark, str(tmp_path))

    assert_rows(
        model.likelihoods().filter(F.col("feature") == "good"),
        [("pos", "good", 2, 5 / 6, 0.5), ("neg", "good", 0, 1 / 6, 0.5)],
    )
    assert_rows(
        model.informative_features(3),
        [(1, "bad", "neg", 5.0), (2, "good", "pos", 5.0), (3, "fun", "pos", 1.0)],
    )
    texts = [
        ("a", "good unseen"),
        ("b", "bad"),
        ("b", "bad"),
        ("c", "good bad"),
        ("d", None),
    ]
    predictions = model.predict(spark.createDataFrame(texts, "key string, text string"))
    assert_rows(
        predictions.select("key", "copies", "predicted", F.col("scores")[1]),
        [
            ("a", 1, "pos", -math.log(5)),
            ("b", 2, "neg", math.log(5)),
            ("c", 1, "pos", 0.0),
            ("d", 1, "pos", 0.0),
        ],
    )


@pytest.mark.parametrize("broadcast_rows", [3000, lookups.MAX_BROADCAST_ROWS])
def test_multiclass_scores_match_reference_formula(
    spark, as_if_large, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = Random(2)
    labels = ["x", "y", "z"]
    texts = [
        set(map(str, rng.choices(range(6000), k=size))) for size in [0, 5, 50, 3000] * 9
    ]
    train_rows = [(rng.choice("xxxyyz"), words) for words in texts[:28]]
    class_sizes = Counter(label for label, _ in train_rows)
    doc_freq = Counter((label, word) for label, words in train_rows for word in words)
    vocab = {word for _, word in doc_freq}

    def score(label, words):
        likelihoods = [
            (doc_freq[label, word] + 0.5) / (class_sizes[label] + 1)
            for word in words & vocab
        ]
        return math.log(class_sizes[label] + 0.5) + math.fsum(
            map(math.log, likelihoods)
        )

    train_df = spark.createDataFrame(
        [(label, " ".join(words)) for label, words in train_rows], EXAMPLE_SCHEMA
    )
    test_df = spark.createDataFrame(
        enumerate(map(" ".join, texts[28:])), "key int, text string"
    )
    predictions = (
        NaiveBayes.train(train_df, labels).predict(test_df).orderBy("key").collect()
    )
    for row, words in zip(predictions, texts[28:], strict=True):
        scores = [score(label, words) - score("x", words) for label in labels]
        assert row.scores == pytest.approx(scores, abs=1e-9)
        assert row.predicted == labels[scores.index(max(scores))]


def test_negated_words_are_separate_features(spark):
    text = "It ISN’T good. A good knot"
    (features,) = evaluate(spark, polarity.negation_features("text"), [text])
    assert set(features) == {"it", "is", "not good", ".", "a", "good", "knot"}


def test_polarity_model_on_held_out_texts(spark, large_sample_data, tmp_path):
    rows = collect_sorted_rows(
        classifiers.polarity_classifier(spark, large_sample_data, output=str(tmp_path))
    )
    majority_class_size = max(Counter(actual for _, actual, _ in rows).values())
    num_correct = sum(actual == predicted for _, actual, predicted in rows)
    assert len(rows) >= 1000
    assert (num_correct - majority_class_size) / len(rows) > 0.3
    report = spark.read.parquet(f"{tmp_path}/accuracy")
    assert_rows(report.select("tested", "correct"), [(len(rows), num_correct)])

    texts = spark.createDataFrame(
        [("1", "A great success"), ("-1", "A TERRIBLE mess")], EXAMPLE_SCHEMA
    )
    texts.write.parquet(f"{tmp_path}/texts")
    predictions = raw_files.classify_texts(spark, str(tmp_path), f"{tmp_path}/texts")
    assert_rows(predictions.select("label", "predicted"), [("1", "1"), ("-1", "-1")])


def test_polarity_model_is_deterministic_on_edge_cases(spark, odd_data):
    first_run = collect_sorted_rows(classifiers.polarity_classifier(spark, odd_data))
    assert {predicted for _, _, predicted in first_run} <= {-1, 0, 1}
    assert_rows(classifiers.polarity_classifier(spark, odd_data), first_run)


def test_review_classifier_reports_informative_features(spark, odd_data, tmp_path):
    classifiers.review_classifier(spark, odd_data, output=str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/informative_features").count() == 10
