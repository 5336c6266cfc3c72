"""Approximate aggregations using bounded-size sketches, to avoid tracking every distinct value."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hustings.functions.expressions import with_optimizer_barrier
from hustings.functions.text import alnum_words, treebank_tokens
from hustings.functions.times import utc_month
from hustings.operators.filters import within_years
from hustings.operators.keywords import remove_stopwords
from hustings.operators.mentions import known_author

# 2**14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14
# The quantile rank error is at most 0.1% of the row count.
QUANTILE_ACCURACY = 1000
# A frequent-items sketch with m counters has an error of at most 3.5 / m of the total count.
_FREQUENT_ITEMS_ERROR = 3.5
# Fan-in of the two-level merge: per-task sketches are first merged in groups of this size.
SKETCHES_PER_MERGE = 1000


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a mergeable distinct-count sketch."""
    # Hash the values first, because sketches ignore empty strings.
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS)


def merged_estimate(sketches: str) -> Column:
    """Merge a column of sketches and estimate the distinct count, keeping the column name."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketches)).alias(sketches)


def monthly_author_sketches(mentions: DataFrame, years: Sequence[int]) -> DataFrame:
    """Build a sketch of the known `authors` per `candidate` and `month`."""
    return (
        within_years(mentions, years)
        .filter(known_author().isNotNull())
        .groupBy("candidate", utc_month("ts").alias("month"))
        .agg(distinct_sketch(F.col("author")).alias("authors"))
    )


def estimate_authors_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate `authors` per candidate and `period` (a year or `all`) from monthly sketches."""
    periods = F.array(F.year("month").cast("string"), F.lit("all"))
    period_sketches = sketches.withColumn("period", F.explode(periods))
    return period_sketches.groupBy("candidate", "period").agg(
        merged_estimate("authors")
    )


def estimate_vocabulary_growth(
    comments: DataFrame, stopwords: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Count `posts` and estimate distinct `words`, `communities` and `words_so_far` per year."""
    # Append a null sentinel to each comment so that one scan counts both words and comments.
    sentinel = F.lit(None).cast("string")
    words = F.array_append(F.coalesce(alnum_words("body"), F.array()), sentinel)
    exploded = within_years(comments, years).select(
        "year", "subreddit", F.explode(words).alias("word")
    )
    is_comment = F.col("word").isNull()
    yearly = (
        remove_stopwords(exploded, stopwords)
        .groupBy("year")
        .agg(
            F.count_if(is_comment).alias("posts"),
            distinct_sketch(F.col("word")).alias("words"),
            distinct_sketch(F.when(is_comment, F.col("subreddit"))).alias(
                "communities"
            ),
        )
    )
    # The unpartitioned window is safe because there is only one row per year.
    cumulative_sketch = F.hll_union_agg("words").over(Window.orderBy("year"))
    return yearly.withColumn("words_so_far", cumulative_sketch).withColumns(
        {
            name: F.hll_sketch_estimate(name)
            for name in ("words", "communities", "words_so_far")
        }
    )


def estimate_frequent_words(
    comments: DataFrame, stopwords: DataFrame, min_share: float
) -> DataFrame:
    """Return every `word` that makes up at least `min_share` of the exact `total` word count.

    Words below half that share are never returned, and the counts `n` have an error of at most a
    quarter of it. Each task keeps a fixed number of counters regardless of word cardinality.
    """
    num_counters = 2 ** math.ceil(math.log2(_FREQUENT_ITEMS_ERROR / (min_share / 4)))
    max_words = math.ceil(2 / min_share)
    sketch = F.expr(f"approx_top_k_accumulate(word, {num_counters})").alias("sketch")
    combine_sql = f"approx_top_k_combine(sketch, {num_counters})"
    top_words = F.expr(f"approx_top_k_estimate({combine_sql}, {max_words})")
    words = comments.select(F.explode(alnum_words("body")).alias("word"))
    return (
        remove_stopwords(words, stopwords)
        .withColumn("merge", F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE))
        .groupBy("merge")
        .agg(sketch, F.count("*").alias("total"))
        # Without a grouping key, a task with no input would fail trying to combine zero sketches.
        .groupBy(F.lit("all"))
        .agg(top_words.alias("leaders"), F.sum("total").alias("total"))
        .select(F.inline("leaders").alias("word", "n"), "total")
        .filter(F.col("n") >= F.col("total") * (0.75 * min_share))
    )


def estimate_comment_length_percentiles(
    comments: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Count `posts` and estimate percentiles `p<q>` of comment length in tokens, per subreddit."""
    # With many groups Spark sorts the aggregate's input; the barrier keeps bodies out of that sort.
    length = with_optimizer_barrier(F.size(treebank_tokens("body")))
    estimates = F.percentile_approx(
        "length", [q / 100 for q in percentiles], QUANTILE_ACCURACY
    )
    percentile_cols = [
        F.col("lengths")[i].alias(f"p{q}") for i, q in enumerate(percentiles)
    ]
    return (
        comments.dropna(subset=["subreddit", "body"])
        .withColumn("length", length)
        .groupBy("subreddit")
        .agg(F.count("*").alias("posts"), estimates.alias("lengths"))
        .select("subreddit", "posts", *percentile_cols)
    )
