"""Build the candidate report: mention volume and top words in one long-format table.

The output columns are `candidate`, `section`, `item` and the count `n`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.functions.expressions import nested_literal
from hustings.operators.keywords import remove_stopwords
from hustings.operators.mentions import mention_totals, tag_mentions, yearly_mentions
from hustings.operators.pos import count_tagged_words
from hustings.operators.ranking import descending_order, top_k_per_group
from hustings.workspace import checkpoint

# Penn Treebank tag to report section. The adjectives section uses -ing forms ("winning").
TAG_TO_SECTION = {"NN": "nouns", "VBG": "adjectives"}
ALL_YEARS = "all"


def materialize_mentions(comments: DataFrame, candidates: DataFrame) -> DataFrame:
    """Checkpoint the output of `tag_mentions` so all sections share one scan of the archive."""
    return checkpoint(
        tag_mentions(comments, candidates).select("candidate", "ts", "body")
    )


def to_report_section(
    df: DataFrame, section: str, item_col: str, count_col: str
) -> DataFrame:
    """Convert per-candidate counts to the report schema."""
    return df.select(
        "candidate",
        F.lit(section).alias("section"),
        F.col(item_col).cast("string").alias("item"),
        F.col(count_col).alias("n"),
    )


def volume_with_totals(
    mentions: DataFrame, candidates: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Count `posts` per `year` and candidate, with all-time totals under the year `ALL_YEARS`."""
    yearly = yearly_mentions(mentions, candidates, years)
    totals = mention_totals(mentions, candidates).withColumn("year", F.lit(ALL_YEARS))
    return yearly.select(
        F.col("year").cast("string"), "candidate", "posts"
    ).unionByName(totals)


def word_sections(
    mentions: DataFrame,
    stopwords: DataFrame,
    tag_lexicon: DataFrame,
    k: int,
    tag_to_section: Mapping[str, str] = TAG_TO_SECTION,
) -> DataFrame:
    """Return each candidate's top `k` keywords (lowercased) and words per tag (original case)."""
    tag_section = nested_literal(dict(tag_to_section), "map<string, string>")[
        F.col("tag")
    ]
    entries = F.stack(F.lit(2), F.lit("keywords"), F.lower("word"), tag_section, "word")
    words = (
        count_tagged_words(mentions, tag_lexicon, ["candidate"])
        .select("candidate", "n", entries.alias("section", "word"))
        .dropna(subset="section")
    )
    counts = (
        remove_stopwords(words, stopwords)
        .groupBy("candidate", "section", F.col("word").alias("item"))
        .agg(F.sum("n").alias("n"))
    )
    top_words = top_k_per_group(
        counts, ["candidate", "section"], descending_order("n", "item"), k
    )
    return top_words.drop("rank")


def candidate_report(
    comments: DataFrame,
    candidates: DataFrame,
    stopwords: DataFrame,
    tag_lexicon: DataFrame,
    years: Sequence[int],
    k: int,
) -> DataFrame:
    """Build the `volume`, `keywords`, `nouns` and `adjectives` sections for every candidate."""
    mentions = materialize_mentions(comments, candidates)
    volume = to_report_section(
        yearly_mentions(mentions, candidates, years), "volume", "year", "posts"
    )
    return volume.unionByName(word_sections(mentions, stopwords, tag_lexicon, k))
