"""Model persistence. Each save adds a version, so a model in use is never overwritten."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from hustings.functions.expressions import nested_literal, literal_table
from hustings.functions.text import presence_features
from hustings.operators.context_tagger import ContextTagger
from hustings.operators.naive_bayes import NaiveBayes
from hustings.operators.polarity import negation_features
from hustings.sources.commits import CommitLog

_FEATURIZERS = {
    function.__name__: function for function in (presence_features, negation_features)
}
_SCHEMA = "feature string, texts array<bigint>, labels array<string>, featurizer string"


def has_model(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains a committed model version."""
    return bool(CommitLog(spark, folder).completed())


def save_model(model: NaiveBayes, folder: str) -> None:
    """Save a model with its labels and the name of its featurizer."""
    featurizer_name = model.featurizer.__name__
    if featurizer_name not in _FEATURIZERS:
        raise ValueError(
            f"A saved model must use one of the featurizers {sorted(_FEATURIZERS)}"
        )
    metadata = {
        "labels": F.lit(list(model.labels)),
        "featurizer": F.lit(featurizer_name),
    }
    commits = CommitLog(model.counts.sparkSession, folder)
    with commits.update() as version:
        model.counts.withColumns(metadata).write.parquet(
            commits.folder("naive_bayes", version)
        )


def load_model(spark: SparkSession, folder: str) -> NaiveBayes:
    """Load the latest model version from `folder`."""
    model_df = CommitLog(spark, folder).read_latest("naive_bayes", _SCHEMA)
    metadata = model_df.select("labels", "featurizer").first()
    if metadata is None:
        raise FileNotFoundError(f"No model has been saved to {folder}")
    counts = model_df.select("feature", "texts")
    return NaiveBayes(tuple(metadata.labels), counts, _FEATURIZERS[metadata.featurizer])


def save_tagger(tagger: ContextTagger, folder: str) -> None:
    """Save a part-of-speech tagger."""
    spark = tagger.words.sparkSession
    tags = literal_table(
        spark, nested_literal(tagger.tags, "array<string>").alias("tags")
    )
    commits = CommitLog(spark, folder)
    with commits.update() as version:
        for name, table in {
            "tags": tags,
            "words": tagger.words,
            "clues": tagger.clues,
        }.items():
            table.write.parquet(commits.folder(name, version))


def load_tagger(spark: SparkSession, folder: str) -> ContextTagger:
    """Load the latest tagger version from `folder`."""
    commits = CommitLog(spark, folder)
    if not (latest := commits.completed()[-1:]):
        raise FileNotFoundError(f"No tagger has been saved to {folder}")
    tags, words, features = (
        spark.read.parquet(commits.folder(name, *latest))
        for name in ("tags", "words", "clues")
    )
    return ContextTagger(tuple(tags.first().tags), words, features)
