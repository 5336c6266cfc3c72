"""Load stopwords from Spark's default English list or from custom text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.expressions import string_table
from hustings.functions.predicates import normalize_terms
from hustings.functions.text import extract_all_matches
from hustings.operators.keywords import extend_stopwords
from hustings.sources.lines import read_lines


def load_english_stopwords(spark: SparkSession) -> DataFrame:
    """Load Spark's default English stopwords, for studies without a custom list."""
    return string_table(spark, "word", StopWordsRemover.loadDefaultStopWords("english"))


def parse_stopwords(lines: DataFrame) -> DataFrame:
    """Return the distinct lowercased words of a stopword file, allowing several per line."""
    return lines.select(
        F.explode(extract_all_matches(F.lower("line"), r"\S+")).alias("word")
    ).distinct()


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """Read a stopword file."""
    return parse_stopwords(read_lines(spark, path))


def build_tweet_stopwords(lines: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Parse stopwords and add the tracked terms, which would otherwise dominate every ranking."""
    return extend_stopwords(parse_stopwords(lines), normalize_terms(terms))
