"""Column expressions that extract tweet features for trend counting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hustings.functions.text import Text, extract_first_match, extract_all_matches

NO_PLACE = "None"


def hashtags(text: Text) -> Column:
    """Extract space-delimited tokens that start with `#`, verbatim and including duplicates."""
    return extract_all_matches(text, "#(?<![^ ]#)[^ ]*")


def normalized_hashtags(text: Text) -> Column:
    """Extract distinct hashtags at any position, lowercased and without trailing punctuation."""
    return F.array_distinct(extract_all_matches(F.lower(text), r"#[\p{L}\p{N}_]+"))


def tweet_words(text: Text) -> Column:
    """Extract lowercased words of 2+ characters, excluding hashtags, mentions and URL schemes."""
    return extract_all_matches(
        F.lower(text), "(?<![0-9a-z#@])(?![#@]|http)[0-9a-z#@]{2,}"
    )


def place_label() -> Column:
    """Concatenate the place name and country code, or return `NO_PLACE` if either is null."""
    return F.coalesce(
        F.concat("place_full_name", "place_country_code"), F.lit(NO_PLACE)
    )


def retweeted_account(text: Text) -> Column:
    """Extract the lowercased handle of the retweeted account; null if not a retweet."""
    return F.lower(extract_first_match(text, r"\ART @([A-Za-z0-9_]+):", 1))
