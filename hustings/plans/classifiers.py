"""Jobs that train, evaluate and apply text classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.text import presence_features
from hustings.operators import polarity
from hustings.operators.filters import within_years
from hustings.operators.naive_bayes import (
    NaiveBayes,
    compute_accuracy,
    count_predictions_by_label,
    cross_validate,
)
from hustings.operators.splits import (
    assign_folds,
    split_by_class,
    get_train_test_subsets,
)
from hustings.plans.study import (
    COMMUNITY,
    TARGET,
    YEARS,
    all_mentions,
    lexicon,
    target_comments,
)
from hustings.sources.models import load_model, save_model
from hustings.sources.tables import Tables
from hustings.workspace import checkpoint, create_scratch_folder, repartition_small_scan

REVIEW_LABELS = ("pos", "neg")


def _split_reviews(spark: SparkSession, data: str) -> DataFrame:
    files = Tables(spark, data).read("corpus_files")
    return repartition_small_scan(split_by_class(files, "file_id", REVIEW_LABELS))


def _train_review_classifier(
    spark: SparkSession, data: str
) -> tuple[NaiveBayes, DataFrame]:
    """Train on the first 75% of each class and return the model and the held-out test set."""
    train, test = get_train_test_subsets(_split_reviews(spark, data))
    return NaiveBayes.train(train, REVIEW_LABELS), test


def _save_and_reload_model(
    spark: SparkSession, model: NaiveBayes, output: str | None
) -> NaiveBayes:
    folder = output or create_scratch_folder(spark, "model")
    save_model(model, folder)
    return load_model(spark, folder)


def training_examples(spark: SparkSession, data: str) -> DataFrame:
    """Return each labelled review's word-presence features and train/test assignment."""
    examples = _split_reviews(spark, data).withColumn(
        "present", presence_features("text")
    )
    return examples.select(
        "file_id",
        "label",
        "subset",
        F.size("present").alias("n_features"),
        F.array_join(F.sort_array("present"), " ").alias("features"),
    )


def review_classifier(
    spark: SparkSession, data: str, *, k: int = 10, output: str | None = None
) -> DataFrame:
    """Train and evaluate on a 75/25 review split, and save the `k` most informative features."""
    model, test = _train_review_classifier(spark, data)
    folder = output or create_scratch_folder(spark, "reviews")
    model.informative_features(k).write.parquet(f"{folder}/informative_features")
    return compute_accuracy(model.predict(test.drop("file_id"))).select(
        F.lit(sum(model.class_sizes())).cast("bigint").alias("train_files"),
        F.col("tested").alias("test_files"),
        model.features().agg(F.count("*")).scalar().alias("features"),
        "correct",
        "accuracy",
    )


def naive_bayes_model(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Train and save the review classifier, and return its priors and likelihoods."""
    model, _ = _train_review_classifier(spark, data)
    return (
        _save_and_reload_model(spark, model, output)
        .likelihoods()
        .withColumnRenamed("texts", "files")
    )


def naive_bayes_predictions(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Classify held-out and unlabelled files with the saved and reloaded review classifier."""
    model, test = _train_review_classifier(spark, data)
    label = F.col("label")
    files = Tables(spark, data).read("corpus_files")
    unseen = test.unionByName(
        files.filter(label.isNull() | ~label.isin(*REVIEW_LABELS))
    )
    log_odds = (F.col("scores")[0] - F.col("scores")[1]).alias("log_odds")
    predictions = _save_and_reload_model(spark, model, output).predict(unseen)
    return predictions.select("file_id", "label", "predicted", log_odds)


def informative_words(spark: SparkSession, data: str, *, k: int = 10) -> DataFrame:
    """Return the `k` features whose presence best separates positive from negative reviews."""
    model, _ = _train_review_classifier(spark, data)
    return model.informative_features(k)


def classifier_cross_validation(
    spark: SparkSession, data: str, *, folds: int = 4
) -> DataFrame:
    """Cross-validate the review classifier, returning per-fold accuracy to show its stability."""
    files = Tables(spark, data).read("corpus_files")
    examples = repartition_small_scan(
        assign_folds(files, "file_id", REVIEW_LABELS, folds)
    )
    return cross_validate(examples, REVIEW_LABELS, folds).withColumnRenamed(
        "tested", "test_files"
    )


def polarity_classifier(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Train and save a negative/neutral/positive classifier, and evaluate it on held-out texts.

    Each run appends its test set size and accuracy to the `accuracy` table in the model folder.
    """
    examples = polarity.prepare_polarity_examples(
        Tables(spark, data).read("labeled_texts")
    )
    train, test = get_train_test_subsets(
        repartition_small_scan(
            split_by_class(examples, "sample_id", polarity.POLARITIES)
        )
    )
    folder = output or create_scratch_folder(spark, "model")
    model = _save_and_reload_model(
        spark, polarity.train_polarity_model(checkpoint(train)), folder
    )
    predictions = checkpoint(model.predict(test))
    metrics = compute_accuracy(predictions).withColumn(
        "tested_at", F.current_timestamp()
    )
    metrics.write.parquet(f"{folder}/accuracy", mode="append")
    return predictions.select(
        "sample_id",
        F.col("label").cast("int").alias("actual"),
        F.col("predicted").cast("int"),
    )


def learned_candidate_sentiment(
    spark: SparkSession, data: str, *, years: Sequence[int] = YEARS
) -> DataFrame:
    """Train on annotated texts and count positive and negative comments per candidate and year."""
    tables = Tables(spark, data)
    model = polarity.train_stance_model(
        repartition_small_scan(tables.read("labeled_texts"))
    )
    mentions = within_years(all_mentions(tables), years).select(
        "candidate", "year", "body"
    )
    predictions = model.predict(mentions, "body")
    return predictions.groupBy("candidate", "year").agg(
        *count_predictions_by_label(model.labels)
    )


def weakly_supervised_stance(
    spark: SparkSession, data: str, *, community: str = COMMUNITY, target: str = TARGET
) -> DataFrame:
    """Train on comments the lexicon can label and predict the stance of the remaining ones."""
    tables = Tables(spark, data)
    comments = target_comments(tables, community, target)
    return polarity.predict_stance_with_weak_supervision(
        comments, target, lexicon(tables)
    )
