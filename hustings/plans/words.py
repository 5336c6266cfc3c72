"""Word frequency, keyword and topic modeling jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.functions.predicates import normalize_terms
from hustings.functions.text import alnum_words, loose_words, plain_words
from hustings.operators import candidate_report as report
from hustings.operators import keywords
from hustings.operators.filters import (
    filter_community,
    filter_terms,
    filter_topic,
    filter_by_tracked_terms,
    within_years,
)
from hustings.operators.mentions import candidate_table, with_mentions
from hustings.operators.ranking import descending_order, top_k
from hustings.operators.themes import Themes
from hustings.plans.study import COMMUNITY, TERMS, YEARS, community_mentions
from hustings.sources.stopwords import build_tweet_stopwords
from hustings.sources.tables import Tables
from hustings.workspace import repartition_small_scan


def candidate_report(
    spark: SparkSession,
    data: str,
    *,
    community: str = COMMUNITY,
    candidates: Sequence[str] | None = None,
    years: Sequence[int] = YEARS,
    k: int = 15,
) -> DataFrame:
    """Report a community's yearly volume and top keywords, nouns and adjectives per candidate."""
    tables = Tables(spark, data)
    return report.candidate_report(
        filter_community(tables.comments(), community),
        (
            tables.read("candidates")
            if candidates is None
            else candidate_table(spark, candidates)
        ),
        tables.read("stopwords"),
        tables.read("tag_lexicon"),
        years,
        k,
    )


def candidate_yearly_keywords(
    spark: SparkSession,
    data: str,
    *,
    community: str = COMMUNITY,
    years: Sequence[int] = YEARS,
    k: int = 15,
) -> DataFrame:
    """Return the top keywords per year in the comments that mention each candidate."""
    tables = Tables(spark, data)
    mentions = within_years(community_mentions(tables, community), years)
    return keywords.top_keywords(
        mentions, tables.read("stopwords"), ["candidate", "year"], k
    )


def community_yearly_keywords(
    spark: SparkSession, data: str, *, years: Sequence[int] = YEARS, k: int = 10
) -> DataFrame:
    """Return the top keywords per community and year."""
    tables = Tables(spark, data)
    comments = within_years(repartition_small_scan(tables.comments()), years).dropna(
        subset="subreddit"
    )
    return keywords.top_keywords(
        comments, tables.read("stopwords"), ["subreddit", "year"], k
    )


def politics_word_ranking(
    spark: SparkSession, data: str, *, community: str = COMMUNITY, k: int = 100
) -> DataFrame:
    """Rank a community's most frequent words, splitting on non-alphanumeric characters."""
    tables = Tables(spark, data)
    comments = filter_community(tables.comments(), community)
    counts = keywords.keyword_counts(
        comments, tables.read("stopwords"), tokenizer=alnum_words
    )
    return top_k(counts, descending_order("n", "word"), k)


def topic_word_ranking(
    spark: SparkSession, data: str, *, terms: Sequence[str] = TERMS, k: int = 100
) -> DataFrame:
    """Rank a topic's most frequent words. The loose tokenizer keeps `well-known` as one token."""
    tables = Tables(spark, data)
    comments = filter_topic(tables.comments(), terms)
    counts = keywords.keyword_counts(
        comments, tables.read("stopwords"), tokenizer=loose_words
    )
    return keywords.word_ranking(counts, k)


def tokenizer_word_counts(spark: SparkSession, data: str) -> DataFrame:
    """Compare the archive's word frequencies across three tokenizers."""
    tables = Tables(spark, data)
    tokenizers = {"strict": plain_words, "loose": loose_words, "alnum": alnum_words}
    return keywords.compare_tokenizers(
        repartition_small_scan(tables.comments()), tables.read("stopwords"), tokenizers
    )


def candidate_distinctive_words(
    spark: SparkSession, data: str, *, community: str = COMMUNITY, k: int = 15
) -> DataFrame:
    """Return the most overrepresented words per candidate relative to the rest of a community."""
    tables = Tables(spark, data)
    comments = filter_community(tables.comments(), community)
    return keywords.distinctive_words(
        comments, tables.read("candidates"), tables.read("stopwords"), k
    )


def candidate_themes(
    spark: SparkSession, data: str, *, years: Sequence[int] = YEARS, themes: int = 8
) -> DataFrame:
    """Fit themes to comments mentioning candidates and return their shares per candidate and year.

    One topic model covers all candidates so that their shares are comparable. Candidate names
    are excluded from the vocabulary; otherwise the themes would just separate the candidates.
    """
    tables = Tables(spark, data)
    candidates = tables.read("candidates")
    comments = with_mentions(within_years(tables.comments(), years), candidates)
    documents = comments.filter(F.size("mentions") > 0).select(
        "mentions", "year", "body"
    )
    name_tokens = keywords.explode_words(candidates, alnum_words("candidate"))
    model = Themes.fit(
        documents, "body", tables.read("stopwords").unionByName(name_tokens), themes
    )
    return model.shares([F.explode("mentions").alias("candidate"), "year"])


def topic_words_across_sources(
    spark: SparkSession, data: str, *, terms: Sequence[str] = TERMS
) -> DataFrame:
    """Compare a topic's word frequencies between comments and tweets."""
    tables = Tables(spark, data)
    sources = {
        "comment": filter_terms(tables.comments(), terms).withColumnRenamed(
            "body", "text"
        ),
        "tweet": filter_by_tracked_terms(
            repartition_small_scan(tables.read("tweets")), terms
        ),
    }
    stopwords = keywords.extend_stopwords(
        tables.read("stopwords"), normalize_terms(terms)
    )
    return keywords.compare_sources(sources, stopwords)


def stop_list_union(
    spark: SparkSession,
    data: str,
    *,
    terms: Sequence[str] = TERMS,
    extra: Sequence[str] = ("like", "would", "http"),
) -> DataFrame:
    """Compare the streaming stop words (plus `terms`) with the batch stop words (plus `extra`)."""
    tables = Tables(spark, data)
    return keywords.compare_stop_lists(
        {
            "stream": build_tweet_stopwords(tables.read("stopword_lines"), terms),
            "batch": keywords.extend_stopwords(tables.read("stopwords"), extra),
        }
    )
