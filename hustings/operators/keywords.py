"""Word frequencies and keyword rankings. A stop list is a DataFrame with a `word` column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.expressions import string_table
from hustings.functions.text import (
    TEXT_MARKER,
    Tokenizer,
    alnum_words,
    plain_words,
    split_keeping_spaces,
    with_text_marker,
)
from hustings.operators.mentions import explode_mentions_with_total, with_mentions
from hustings.operators.ranking import (
    descending_order,
    format_ranked_list,
    top_k,
    top_k_per_group,
    with_totals,
)
from hustings.workspace import checkpoint


def extend_stopwords(stopwords: DataFrame, extra_words: Sequence[str]) -> DataFrame:
    """Add `extra_words` to a stop list and deduplicate it."""
    extra_df = string_table(stopwords.sparkSession, "word", extra_words)
    return stopwords.select("word").unionByName(extra_df).distinct()


def compare_stop_lists(stop_lists: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per distinct word, with an `in_<name>` flag for each stop list."""
    labeled_dfs = [
        words.select("word", F.lit(name).alias("list"))
        for name, words in stop_lists.items()
    ]
    flags = [
        F.bool_or(F.col("list") == name).alias(f"in_{name}") for name in stop_lists
    ]
    return reduce(DataFrame.unionByName, labeled_dfs).groupBy("word").agg(*flags)


def remove_stopwords(words: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Drop rows whose `word` is in the stop list (case-sensitive)."""
    return words.join(stopwords, "word", "left_anti").select(words.columns)


def explode_words(
    df: DataFrame, words: Column, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode an array into one row per lowercased `word`, retaining `keep_cols`."""
    return df.select(*keep_cols, F.explode(words).alias("word")).withColumn(
        "word", F.lower("word")
    )


def keyword_counts(
    df: DataFrame,
    stopwords: DataFrame,
    group_cols: Sequence[str] = (),
    tokenizer: Tokenizer = plain_words,
    text_col: str = "body",
) -> DataFrame:
    """Count occurrences (`n`) of each lowercased `word` per group, excluding stop words."""
    words = remove_stopwords(
        explode_words(df, tokenizer(text_col), group_cols), stopwords
    )
    return words.groupBy(*group_cols, "word").agg(F.count("*").alias("n"))


def top_keywords(
    df: DataFrame, stopwords: DataFrame, group_cols: Sequence[str], k: int
) -> DataFrame:
    """Return the `k` most frequent keywords per group, e.g. per candidate or community and year."""
    return top_k_per_group(
        keyword_counts(df, stopwords, group_cols),
        group_cols,
        descending_order("n", "word"),
        k,
    )


def word_ranking(counts: DataFrame, k: int) -> DataFrame:
    """Return the `k` most frequent words in `keyword_counts`, with the total `vocabulary` size."""
    # Counting via `n` lets both branches reuse the same shuffle, so texts are tokenized only once.
    vocabulary_size = counts.agg(F.count_if(F.col("n") > 0).alias("vocabulary"))
    return with_totals(top_k(counts, descending_order("n", "word"), k), vocabulary_size)


def keyword_summary(
    df: DataFrame, stopwords: DataFrame, group_cols: Sequence[str], k: int
) -> DataFrame:
    """Return each group's `posts` count, `vocabulary` size and formatted list of `k` `top_words`."""
    filtered_stopwords = stopwords.filter(F.col("word") != TEXT_MARKER)
    counts = checkpoint(
        keyword_counts(
            df, filtered_stopwords, group_cols, with_text_marker(plain_words)
        )
    )

    is_word = F.col("word") != TEXT_MARKER
    group_stats = counts.groupBy(*group_cols).agg(
        F.sum(F.when(~is_word, F.col("n"))).alias("posts"),
        F.count_if(is_word).alias("vocabulary"),
    )
    top_words = top_k_per_group(
        counts.filter(is_word), group_cols, descending_order("n", "word"), k
    )
    word_lists = top_words.groupBy(*group_cols).agg(
        format_ranked_list("word").alias("top_words")
    )
    return group_stats.join(word_lists, list(group_cols), "left").fillna(
        {"top_words": ""}
    )


def compare_tokenizers(
    df: DataFrame, stopwords: DataFrame, tokenizers: Mapping[str, Tokenizer]
) -> DataFrame:
    """Count each word's occurrences per tokenizer (`n_<name>`) in a single scan."""
    # Splitting on spaces is cheap and lets the tokenizers process each distinct chunk only once.
    chunks = (
        df.select(F.explode(split_keeping_spaces("body")).alias("piece"))
        .groupBy("piece")
        .count()
    )
    variants = F.array(*[tokenizer("piece") for tokenizer in tokenizers.values()])
    tokenized = chunks.select("count", F.posexplode(variants).alias("variant", "words"))
    words = explode_words(tokenized, F.col("words"), ["variant", "count"])
    count_exprs = [
        F.sum(F.when(F.col("variant") == index, F.col("count")).otherwise(0)).alias(
            f"n_{name}"
        )
        for index, name in enumerate(tokenizers)
    ]
    return remove_stopwords(words, stopwords).groupBy("word").agg(*count_exprs)


def compare_sources(
    sources: Mapping[str, DataFrame], stopwords: DataFrame
) -> DataFrame:
    """Return each word's count (`<name>_n`) and share (`<name>_share`) in each source's `text`."""
    texts = reduce(
        DataFrame.unionByName,
        [
            df.select("text", F.lit(name).alias("source"))
            for name, df in sources.items()
        ],
    )
    words = remove_stopwords(
        explode_words(texts, alnum_words("text"), ["source"]), stopwords
    )
    counts = words.groupBy("word").agg(
        *[F.count_if(F.col("source") == name).alias(f"{name}_n") for name in sources]
    )
    totals = counts.agg(
        *[F.sum(f"{name}_n").alias(f"{name}_total") for name in sources]
    )
    shares = [
        F.try_divide(f"{name}_n", f"{name}_total").alias(f"{name}_share")
        for name in sources
    ]
    return with_totals(counts, totals).select(*counts.columns, *shares)


def distinctive_words(
    comments: DataFrame, candidates: DataFrame, stopwords: DataFrame, k: int
) -> DataFrame:
    """Return the `k` words that best distinguish each candidate's comments from the rest.

    `ratio` is the smoothed share of the candidate's comments containing the word (`posts`)
    divided by the same share for all other comments (`other_posts`).
    """
    tokens = with_text_marker(alnum_words)("body")
    total_posts = F.max("posts").over(Window.partitionBy("word"))
    counts = checkpoint(
        with_mentions(comments, candidates)
        .select("mentions", F.explode(F.array_distinct(tokens)).alias("word"))
        .select("word", explode_mentions_with_total())
        .groupBy("candidate", "word")
        .agg(F.count("*").alias("posts"))
        .withColumn("other_posts", total_posts - F.col("posts"))
        .dropna(subset="candidate")
    )
    scales = counts.filter(F.col("word") == TEXT_MARKER).select(
        "candidate", ((F.col("other_posts") + 1) / (F.col("posts") + 1)).alias("scale")
    )
    # The scale is constant per candidate. Ranking without it takes a single division, so equal
    # fractions give identical floating-point values and tie exactly.
    odds = (F.col("posts") + 0.5) / (F.col("other_posts") + 0.5)
    words = remove_stopwords(counts.filter(F.col("word") != TEXT_MARKER), stopwords)
    top_words = top_k_per_group(words, ["candidate"], descending_order(odds, "word"), k)
    return (
        top_words.join(scales, "candidate")
        .withColumn("ratio", odds * F.col("scale"))
        .drop("scale")
    )
