"""Split documents into paragraphs, sentences and tokens, with their positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.text import (
    has_content,
    paragraphs,
    sentences,
    word_punct_tokens,
)


def _explode_with_position(
    df: DataFrame, input_col: str, parts: Column, name: str
) -> DataFrame:
    """Replace `input_col` with one row per part, adding its 1-based position as `<name>_no`."""
    pos_col = f"{name}_no"
    exploded = df.select(
        *df.drop(input_col).columns, F.posexplode(parts).alias(pos_col, name)
    )
    return exploded.withColumn(pos_col, F.col(pos_col) + 1)


def split_paragraphs(documents: DataFrame) -> DataFrame:
    """Explode `text` into one row per non-blank `paragraph`."""
    return _explode_with_position(
        documents, "text", F.filter(paragraphs("text"), has_content), "paragraph"
    )


def split_sentences(documents: DataFrame) -> DataFrame:
    """Explode `text` into one row per `sentence`, numbered within its paragraph."""
    parts = F.filter(sentences("paragraph"), has_content)
    return _explode_with_position(
        split_paragraphs(documents), "paragraph", parts, "sentence"
    )


def split_tokens(documents: DataFrame) -> DataFrame:
    """Explode `text` into one row per `token`, numbered within its sentence."""
    return _explode_with_position(
        split_sentences(documents), "sentence", word_punct_tokens("sentence"), "token"
    )


def tokenized_sentences(documents: DataFrame) -> DataFrame:
    """Return one row per sentence, with `n_tokens` and its space-separated `tokens`."""
    tokenized = split_sentences(documents).withColumn(
        "sentence", word_punct_tokens("sentence")
    )
    token_cols = {
        "n_tokens": F.size("sentence"),
        "tokens": F.array_join("sentence", " "),
    }
    return tokenized.withColumns(token_cols).drop("sentence")


def segment_corpus(documents: DataFrame, level: str) -> DataFrame:
    """Explode `text` into one row per `paragraph`, tokenized `sentence` or `token`."""
    segmenters = {
        "paragraph": split_paragraphs,
        "sentence": tokenized_sentences,
        "token": split_tokens,
    }
    if level not in segmenters:
        raise ValueError(f"The level must be one of {list(segmenters)}, not {level!r}")
    return segmenters[level](documents)
