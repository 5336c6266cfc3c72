"""Sentiment classifiers trained on annotated or weakly labelled texts."""

from __future__ import annotations

from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.text import (
    Text,
    extract_all_matches,
    presence_features,
    word_punct_tokens,
)
from hustings.operators.labeling import label_name, recode_polarity, weak_labels
from hustings.operators.naive_bayes import NaiveBayes
from hustings.operators.sentiment import Lexicon
from hustings.workspace import checkpoint

STANCES = ("positive", "negative")
# Neutral is listed first, so ties resolve to neutral.
POLARITIES = ("0", "1", "-1")
# No feature selection, then the 5%, 1% and 0.1% chi-square critical values (2 degrees of freedom).
CHI_SQUARE_THRESHOLDS = (0.0, 5.99, 9.21, 13.82)
TUNING_FOLDS = 4
_NEGATION_PATTERN = (
    r"(?:\b(?:hardly|never|no|not|without)|n['’]t)((?:\s+[\p{L}\p{N}_]+){1,3})"
)


def negation_features(text: Text) -> Column:
    """Extract word-presence features, prefixing up to three words after a negation with "not "."""
    lowered = F.lower(text)
    negated_tokens = word_punct_tokens(
        F.array_join(extract_all_matches(lowered, _NEGATION_PATTERN, 1), "")
    )
    other_tokens = word_punct_tokens(F.regexp_replace(lowered, _NEGATION_PATTERN, " "))
    return F.array_union(
        other_tokens,
        F.transform(negated_tokens, lambda word: F.concat(F.lit("not "), word)),
    )


def prepare_polarity_examples(annotated: DataFrame) -> DataFrame:
    """Return non-null texts with a valid `polarity_code`, using their polarity as `label`."""
    recoded = recode_polarity(annotated).dropna(subset=["text", "polarity"])
    return recoded.select(
        "sample_id", F.col("polarity").cast("string").alias("label"), "text"
    )


def train_polarity_model(examples: DataFrame) -> NaiveBayes:
    """Fit a three-class model on `prepare_polarity_examples` output.

    Selects the featurizer and chi-square threshold by accuracy on a 25% validation split, then
    refits on all examples.
    """
    is_validation = F.pmod(F.xxhash64("sample_id"), F.lit(TUNING_FOLDS)) == 0
    trials = [(0, 0.0, negation_features)]
    for featurizer in (negation_features, presence_features):
        model = NaiveBayes.train(
            examples.filter(~is_validation), POLARITIES, featurizer=featurizer
        )
        results = model.accuracy_by_cut(
            examples.filter(is_validation), CHI_SQUARE_THRESHOLDS
        ).collect()
        trials += [(row.correct, row.cut, featurizer) for row in sorted(results)]
    _, threshold, featurizer = max(trials, key=itemgetter(0))
    return NaiveBayes.train(
        examples, POLARITIES, featurizer=featurizer
    ).without_weak_features(threshold)


def train_stance_model(annotated: DataFrame) -> NaiveBayes:
    """Fit a binary classifier on texts whose `label` is 1 (positive) or 0 (negative)."""
    examples = annotated.dropna(subset="text").withColumn("label", label_name("label"))
    return NaiveBayes.train(examples, STANCES)


def predict_stance_with_weak_supervision(
    comments: DataFrame, target: str, lexicon: Lexicon
) -> DataFrame:
    """Train on lexicon-labelled comments and predict the `stance` of the unlabelled ones."""
    labelled = weak_labels(comments.select("id", "body"), "body", target, lexicon)
    # Row IDs stop `predict` from merging duplicate comments. Checkpointing keeps the IDs stable.
    examples = checkpoint(
        labelled.withColumns(
            {"label": label_name("label"), "row": F.monotonically_increasing_id()}
        )
    )
    model = NaiveBayes.train(examples, STANCES, text="body")
    unlabelled = examples.filter(~F.col("label").isin(*STANCES)).drop("label")
    return model.predict(unlabelled, "body").select(
        "id", F.col("predicted").alias("stance")
    )
