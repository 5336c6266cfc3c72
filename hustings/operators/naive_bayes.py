"""A word-presence Naive Bayes classifier that stores its model as a DataFrame.

For a class with m training texts, of which k contain a feature, the feature's likelihood is
(k + 0.5) / (m + 1), and the class prior is proportional to m + 0.5. Scoring uses only features
that are present in the text and were seen in training (Bird, Klein and Loper, 2009). MLlib's
Bernoulli model also scores absent features and holds the whole vocabulary in one process. This
model trains with an aggregation and predicts with a join, so it scales to any vocabulary size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.expressions import literal_table
from hustings.functions.text import (
    TEXT_MARKER,
    Tokenizer,
    presence_features,
    with_text_marker,
)
from hustings.operators.lookups import join_vocabulary
from hustings.operators.ranking import descending_order, top_k
from hustings.workspace import stage

TIE_TOLERANCE = 1e-9


def _explode_features(text: str, featurizer: Tokenizer) -> Column:
    """Explode a text's features plus `TEXT_MARKER`, a sentinel whose counts give class sizes."""
    return F.explode(with_text_marker(featurizer)(text)).alias("feature")


def _count_features(
    examples: DataFrame,
    text: str,
    featurizer: Tokenizer,
    group_index: Column,
    num_groups: int,
) -> DataFrame:
    """Count the examples containing each `feature` per 1-based group, as the array `texts`."""
    occurrences = (
        examples.select(group_index.alias("group"), text)
        .filter(F.col("group") > 0)
        .select("group", _explode_features(text, featurizer))
    )
    # Ensure the model has a class-size row even when the training set is empty.
    placeholder = literal_table(
        examples.sparkSession,
        F.lit(0).alias("group"),
        F.lit(TEXT_MARKER).alias("feature"),
    )
    counts = [F.count_if(F.col("group") == index + 1) for index in range(num_groups)]
    return (
        occurrences.unionByName(placeholder)
        .groupBy("feature")
        .agg(F.array(*counts).alias("texts"))
    )


def _class_index(labels: Sequence[str]) -> Column:
    return F.array_position(F.lit(list(labels)), F.col("label"))


def _classify(
    df: DataFrame,
    text: str,
    featurizer: Tokenizer,
    counts: DataFrame,
    labels: Sequence[str],
) -> DataFrame:
    """Predict labels from feature `counts`, whose extra columns are join keys selecting a model."""
    passthrough_cols = df.drop(text).columns
    # Identify rows by content hash, because generated row IDs can change when a task is retried.
    hash_cols = {"_high": F.xxhash64(text), "_low": F.xxhash64(F.lit(1), text)}
    features = df.withColumns(hash_cols).select(
        *passthrough_cols, *hash_cols, _explode_features(text, featurizer)
    )
    joined = join_vocabulary(
        features, counts, counts.drop("texts").columns, F.array_max("texts")
    )

    counts_by_class = [F.col("texts")[index] for index in range(len(labels))]
    num_copies = F.count_if(F.col("feature") == TEXT_MARKER)
    num_known_features = F.count("texts") / num_copies - 1

    def compute_log_odds(k: Column) -> Column:
        # The marker row adds the prior to the numerators. Its count, the class size, is the max.
        numerators = F.sum(F.log((k + 0.5) / (counts_by_class[0] + 0.5))) / num_copies
        return numerators - num_known_features * F.log(
            (F.max(k) + 1) / (F.max(counts_by_class[0]) + 1)
        )

    scores = F.array(F.lit(0.0), *map(compute_log_odds, counts_by_class[1:]))
    scored = joined.groupBy(*passthrough_cols, *hash_cols).agg(
        num_copies.alias("copies"), scores.alias("scores")
    )
    tie_threshold = F.array_max("scores") - TIE_TOLERANCE
    top_labels = [
        F.when(F.col("scores")[i] >= tie_threshold, label)
        for i, label in enumerate(labels)
    ]
    return scored.drop(*hash_cols).withColumn("predicted", F.coalesce(*top_labels))


@dataclass(frozen=True)
class NaiveBayes:
    """A trained model. `counts` maps each `feature` to per-label document frequencies (`texts`)."""

    labels: tuple[str, ...]
    counts: DataFrame
    featurizer: Tokenizer = presence_features

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        labels: Sequence[str],
        text: str = "text",
        featurizer: Tokenizer = presence_features,
    ) -> NaiveBayes:
        """Fit a model on rows whose `label` is in `labels`. Ties resolve to the earlier label.

        `featurizer` must return distinct, non-empty features for each text.
        """
        counts = _count_features(
            examples, text, featurizer, _class_index(labels), len(labels)
        )
        return cls(tuple(labels), stage(counts), featurizer)

    def class_sizes(self) -> list[int]:
        """Return the number of training texts per label."""
        return self.counts.filter(F.col("feature") == TEXT_MARKER).first().texts

    def features(self) -> DataFrame:
        """Return `counts` without the `TEXT_MARKER` row."""
        return self.counts.filter(F.col("feature") != TEXT_MARKER)

    def predict(self, df: DataFrame, text: str = "text") -> DataFrame:
        """Replace the `text` column with the `predicted` label and per-class `scores`.

        Scores are log odds relative to the first label. Identical rows are deduplicated and counted
        in `copies`, so even a heavily duplicated text costs only one row of shuffle.
        """
        return _classify(df, text, self.featurizer, self.counts, self.labels)

    def likelihoods(self) -> DataFrame:
        """Return the `texts` count, `likelihood` and class `prior` per `label` and `feature`."""
        sizes = self.class_sizes()
        smoothed_total = sum(sizes) + 0.5 * len(sizes)
        class_stats = [
            F.struct(
                F.lit(label).alias("label"),
                "feature",
                F.col("texts")[index].alias("texts"),
                ((F.col("texts")[index] + 0.5) / (size + 1)).alias("likelihood"),
                F.lit((size + 0.5) / smoothed_total).alias("prior"),
            )
            for index, (label, size) in enumerate(zip(self.labels, sizes, strict=True))
        ]
        return self.features().select(F.inline(F.array(*class_stats)))

    def informative_features(self, k: int) -> DataFrame:
        """Return the top `k` features by likelihood `ratio`, with the label each `favors`."""
        decimal_type = "decimal(20, 0)"
        fractions = []
        for index, size in enumerate(self.class_sizes()):
            numerator = 2 * F.col("texts")[index] + 1
            denominator = F.lit(2 * size + 2)
            fractions.append(
                F.struct(
                    (numerator / denominator).alias("likelihood"),
                    F.lit(-index).alias("preference"),
                    F.lit(self.labels[index]).alias("label"),
                    numerator.cast(decimal_type).alias("above"),
                    denominator.cast(decimal_type).alias("below"),
                )
            )
        highest = F.array_max(F.array(*fractions))
        lowest = F.array_min(F.array(*fractions))
        # Cross-multiply as decimals and divide once so that equal ratios tie exactly.
        ratio = (highest.above * lowest.below).cast(decimal_type) / (
            highest.below * lowest.above
        ).cast(decimal_type)
        ratios = self.features().select(
            "feature", highest.label.alias("favors"), ratio.alias("ratio")
        )
        top_features = top_k(ratios, descending_order("ratio", "feature"), k)
        return top_features.withColumn("ratio", F.col("ratio").cast("double"))

    def without_weak_features(self, min_chi_square: float) -> NaiveBayes:
        """Return a model without features whose chi-square statistic is below `min_chi_square`."""
        return replace(
            self, counts=self.counts.filter(self._is_telling(F.lit(min_chi_square)))
        )

    def accuracy_by_cut(
        self, examples: DataFrame, thresholds: Sequence[float]
    ) -> DataFrame:
        """Compute accuracy after `without_weak_features` at each threshold (`cut`), in one pass."""
        threshold = F.explode(F.lit(list(thresholds)))
        models = self.counts.withColumn("cut", threshold).filter(
            self._is_telling(F.col("cut"))
        )
        texts = examples.select("label", "text").withColumn("cut", threshold)
        predictions = _classify(texts, "text", self.featurizer, models, self.labels)
        return compute_accuracy(predictions, ["cut"])

    def _is_telling(self, min_chi_square: Column) -> Column:
        sizes = self.class_sizes()
        counts_by_class = [F.col("texts")[index] for index in range(len(sizes))]
        chi_square = F.lit(0.0)
        for observed, size in zip(counts_by_class, sizes, strict=True):
            if size:
                expected = sum(counts_by_class) * (size / sum(sizes))
                chi_square += (observed - expected) ** 2 / expected
        return (F.col("feature") == TEXT_MARKER) | (chi_square >= min_chi_square)


def count_predictions_by_label(labels: Sequence[str]) -> list[Column]:
    """Return one aggregate expression per label that counts its predictions, aliased to it."""
    return [
        F.sum(F.when(F.col("predicted") == label, F.col("copies")).otherwise(0)).alias(
            label
        )
        for label in labels
    ]


def compute_accuracy(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compare predictions with `label` and return `tested`, `correct` and `accuracy` per group."""
    num_tested = F.coalesce(F.sum("copies"), F.lit(0))
    correct_copies = F.when(F.col("predicted") == F.col("label"), F.col("copies"))
    num_correct = F.coalesce(F.sum(correct_copies), F.lit(0))
    return predictions.groupBy(*group_cols).agg(
        num_tested.alias("tested"),
        num_correct.alias("correct"),
        F.try_divide(num_correct, num_tested).alias("accuracy"),
    )


def cross_validate(
    examples: DataFrame,
    labels: Sequence[str],
    folds: int,
    text: str = "text",
    featurizer: Tokenizer = presence_features,
) -> DataFrame:
    """Run k-fold cross-validation and return `compute_accuracy` metrics per 1-based `fold`.

    Features are counted once per fold and class. Each model sums the counts of its training folds.
    """
    examples = examples.filter(F.col("label").isin(*labels)).select(
        "fold", "label", text
    )
    num_classes = len(labels)
    fold_class_index = (F.col("fold") - 1) * num_classes + _class_index(labels)
    feature_counts = _count_features(
        examples, text, featurizer, fold_class_index, folds * num_classes
    )

    def build_fold_model(test_fold: int) -> Column:
        train_folds = [fold for fold in range(folds) if fold != test_fold]
        train_counts = [
            sum(F.col("texts")[fold * num_classes + i] for fold in train_folds)
            for i in range(num_classes)
        ]
        return F.struct(
            F.lit(test_fold + 1).alias("fold"), F.array(*train_counts).alias("texts")
        )

    models = feature_counts.select(
        "feature", F.inline(F.array(*map(build_fold_model, range(folds))))
    )
    seen_features = models.filter(
        (F.array_max("texts") > 0) | (F.col("feature") == TEXT_MARKER)
    )
    predictions = _classify(examples, text, featurizer, stage(seen_features), labels)
    fold_ids = F.explode(F.sequence(F.lit(1), F.lit(folds))).alias("fold")
    all_folds = literal_table(examples.sparkSession, fold_ids)
    padded = predictions.unionByName(all_folds, allowMissingColumns=True)
    return compute_accuracy(padded, ["fold"])
