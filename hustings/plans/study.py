"""Default study parameters and shared input helpers for the jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from hustings.operators.filters import filter_community, filter_terms
from hustings.operators.mentions import tag_mentions
from hustings.operators.sentiment import Lexicon
from hustings.sources.tables import Tables

COMMUNITY = "politics"
FIRST_MONTH = date(2007, 10, 1)
LAST_MONTH = date(2015, 8, 1)
YEARS = tuple(range(FIRST_MONTH.year, LAST_MONTH.year + 1))
# The tracked candidate's names, and the name used as the sentiment target.
TERMS = ("orvel", "gask")
TARGET = "gask"
# Time zone of the digest's readers.
ZONE = "America/Chicago"


def community_mentions(tables: Tables, community: str) -> DataFrame:
    """Return one row per (comment, mentioned candidate) pair in a community."""
    return tag_mentions(
        filter_community(tables.comments(), community), tables.read("candidates")
    )


def all_mentions(tables: Tables) -> DataFrame:
    """Return one row per (comment, mentioned candidate) pair across all communities."""
    return tag_mentions(tables.comments(), tables.read("candidates"))


def target_comments(tables: Tables, community: str, target: str) -> DataFrame:
    """Return a community's comments that contain `target`, ignoring case."""
    return filter_terms(filter_community(tables.comments(), community), [target])


def lexicon(tables: Tables) -> Lexicon:
    """Load the sentiment lexicon from the data folder."""
    return Lexicon(tables.read("sentiment_lexicon"))
