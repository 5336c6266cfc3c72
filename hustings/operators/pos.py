"""Part-of-speech tagging with a lexicon table mapping lowercase `word` to Penn Treebank `tag`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.text import plain_words, treebank_tokens
from hustings.operators.keywords import remove_stopwords
from hustings.operators.ranking import descending_order, top_k_per_group

# Penn Treebank tag for each reported term category.
TERM_TAGS = {"nouns": "NN", "gerunds": "VBG", "adjectives": "JJ"}
# Penn Treebank tags for non-word tokens. The first matching pattern takes precedence.
_SYMBOL_TAGS = (
    (r"\A[.!?]\z", "."),
    (r"\A,\z", ","),
    (r"\A[-:;–—…]\z", ":"),
    (r"\A\p{N}[-\p{N}./]*\z", "CD"),
    (r"\A[^\p{L}\p{N}]+\z", "SYM"),
)
# Tagging rules for English suffixes, based on the first pass of Brill (1992).
_SUFFIX_TAGS = (
    (r"(?i)ing\z", "VBG"),
    (r"(?i)ly\z", "RB"),
    (r"(?i)ed\z", "VBD"),
    (r"(?i)(?:ous|ful|ive|ble)\z", "JJ"),
    (r"(?i)[^s]s\z", "NNS"),
)


def _first_match(token: Column, rules: Sequence[tuple[str, str]]) -> Column:
    return F.coalesce(*[F.when(token.rlike(pattern), tag) for pattern, tag in rules])


def symbol_tag(token: Column) -> Column:
    """Return the tag for punctuation, symbols and numbers, or null for words."""
    return _first_match(token, _SYMBOL_TAGS)


def is_capitalized(token: Column) -> Column:
    """Check whether a token starts with an uppercase letter."""
    return token.rlike(r"\A\p{Lu}")


def is_sentence_start(previous_token: Column) -> Column:
    """Check whether a sentence starts after `previous_token`, so any word would be capitalized."""
    return previous_token.isNull() | ~previous_token.rlike(r"[\p{L}\p{N},]")


def with_lexicon_tag(
    df: DataFrame, token_col: str, lexicon: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col` with the lexicon tag of the lowercased token, or null if not found."""
    lookup = lexicon.select(
        F.col("word").alias("_entry"), F.col("tag").alias(output_col)
    )
    return df.join(lookup, F.lower(token_col) == F.col("_entry"), "left").drop("_entry")


def zip_with_neighbours(tokens: Column, *extra_arrays: Column) -> Column:
    """Zip tokens into structs of `token`, `previous`, `next` and elements of any `extra_arrays`."""
    # Zipping before exploding avoids copying the whole array into every token's row.
    num_tokens = F.array_size(tokens)
    return F.arrays_zip(
        tokens.alias("token"),
        F.slice(
            F.array_prepend(tokens, F.lit(None).cast("string")), 1, num_tokens
        ).alias("previous"),
        F.slice(tokens, 2, num_tokens).alias("next"),
        *extra_arrays,
    )


def explode_tokens(df: DataFrame, text_col: str) -> DataFrame:
    """Explode `text_col` into one row per `token`, with `position`, `n_words` and neighbours."""
    tokenized = df.withColumn("_tokens", treebank_tokens(text_col)).drop(text_col)
    zipped = zip_with_neighbours(F.col("_tokens"))
    num_tokens = F.size("_tokens")
    passthrough_cols = df.drop(text_col).columns
    return (
        tokenized.withColumn("n_words", num_tokens)
        .select(
            *passthrough_cols, "n_words", F.posexplode(zipped).alias("_index", "_entry")
        )
        .select(
            *passthrough_cols,
            (F.col("_index") + 1).alias("position"),
            "_entry.*",
            "n_words",
        )
    )


def tag_pos(df: DataFrame, text_col: str, lexicon: DataFrame) -> DataFrame:
    """Return one row per token with its lexicon `listed_tag` and a `tag` with rule fallbacks."""
    token = F.col("token")
    tag = F.coalesce(
        "listed_tag",
        symbol_tag(token),
        F.when(is_capitalized(token) & ~is_sentence_start(F.col("previous")), "NNP"),
        _first_match(token, _SUFFIX_TAGS),
        F.lit("NN"),
    )
    tagged = with_lexicon_tag(
        explode_tokens(df, text_col), "token", lexicon, "listed_tag"
    )
    return tagged.withColumn("tag", tag).drop("previous", "next")


def count_tagged_words(
    comments: DataFrame, lexicon: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the case-sensitive count `n` and lexicon `tag` of each plain `word` per group."""
    words = comments.select(*group_cols, F.explode(plain_words("body")).alias("word"))
    counts = words.groupBy(*group_cols, "word").agg(F.count("*").alias("n"))
    return with_lexicon_tag(counts, "word", lexicon, "tag").select(
        *group_cols, "tag", "word", "n"
    )


def filter_terms_by_pos(
    tagged: DataFrame, tags: Sequence[str], stopwords: DataFrame
) -> DataFrame:
    """Keep rows with one of `tags` whose `word` is not a stop word (case-sensitive)."""
    return remove_stopwords(tagged.filter(F.col("tag").isin(*tags)), stopwords)


def count_terms(
    tagged: DataFrame, stopwords: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count `occurrences` of each alphanumeric `word` per group, excluding stop words.

    Also adds one count column per `TERM_TAGS` category.
    """
    words = remove_stopwords(
        tagged.filter(F.col("word").rlike(r"\A\p{Alnum}+\z")), stopwords
    )
    tag_counts = [
        F.sum(F.when(F.col("tag") == tag, F.col("n")).otherwise(0)).alias(kind)
        for kind, tag in TERM_TAGS.items()
    ]
    return words.groupBy(*group_cols, "word").agg(
        F.sum("n").alias("occurrences"), *tag_counts
    )


def top_terms(terms: DataFrame, group_cols: Sequence[str], k: int) -> DataFrame:
    """Return the `k` most frequent words per group and `kind` from `count_terms` output."""
    counts = terms.unpivot([*group_cols, "word"], list(TERM_TAGS), "kind", "n").filter(
        F.col("n") > 0
    )
    return top_k_per_group(
        counts, [*group_cols, "kind"], descending_order("n", "word"), k
    )
