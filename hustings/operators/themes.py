"""Unsupervised topic modeling to find recurring themes in comments.

The model is a mixture of unigrams (Nigam et al., 2000): each comment has one theme, and each theme
is a distribution over words. This suits short texts better than LDA's per-text mixture of themes.

Each pass sums the texts' theme weights per word, then updates each text's weights from those sums,
excluding its own contribution, as in collapsed variational inference (Asuncion et al., 2009). This
stops rare words from locking a text into its current theme, so the vocabulary needs no pruning.
Weights and sums are both tables; only a few aggregates per theme are collected to the driver.

The texts are staged once in a bucketed table, and each pass stages their weights with the same
bucketing. A pass therefore shuffles only the per-word sums, provided that the shared vocabulary
can be broadcast.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hustings.functions.expressions import nested_literal
from hustings.functions.text import alnum_words, fingerprint
from hustings.operators.keywords import remove_stopwords
from hustings.operators.lookups import join_vocabulary
from hustings.operators.ranking import descending_order, top_k_per_group
from hustings.workspace import StagingSlot, repartition_small_scan

logger = logging.getLogger(__name__)

# Pseudocount of texts added to each word, split by each theme's share of all words.
SMOOTHING = 3.0
RANDOM_STARTS = 2
# Early passes only amplify initialization noise, so their small gains do not imply convergence.
LEAST_PASSES = 5
WORDS_PER_THEME = 8
# Each bucket is one task that shuffles its own partial sums, so a few large buckets are cheapest.
LEAST_BUCKET_WORDS = 50_000
MOST_BUCKET_WORDS = 8_000_000

# Theme weight column names for each mixture being fitted.
Mixtures = Sequence[Sequence[str]]


def _group_words_by_text(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each text's word count (`size`), words `shared` with others, and the rest (`own`)."""
    shared_vocabulary = vocabulary.filter(F.col("texts") > 1)
    joined = join_vocabulary(words, shared_vocabulary, ["word"], F.col("texts"))
    return joined.groupBy("key").agg(
        F.count("*").alias("size"),
        F.collect_list(F.when(F.isnotnull("texts"), F.col("word"))).alias("shared"),
        F.collect_list(F.when(F.isnull("texts"), F.col("word"))).alias("own"),
    )


def _bucket_count(words: int, num_cores: int) -> int:
    task_waves = math.ceil(words / (num_cores * MOST_BUCKET_WORDS))
    return max(1, min(task_waves * num_cores, words // LEAST_BUCKET_WORDS))


def _join_word_weights(texts: DataFrame, weights: DataFrame, word: Column) -> DataFrame:
    return texts.join(weights.hint("merge"), "key").select(
        *weights.columns, word.alias("word")
    )


def _init_random_weights(texts: DataFrame, mixtures: Mixtures, seed: int) -> DataFrame:
    weight_exprs = (
        f"double(pmod(xxhash64({seed}, {m}, key), {len(cols)}) = {t}) AS {name}"
        for m, cols in enumerate(mixtures)
        for t, name in enumerate(cols)
    )
    gain_exprs = (f"double('-inf') AS {cols[0]}_gain" for cols in mixtures)
    return texts.selectExpr("key", "size", *weight_exprs, *gain_exprs)


def _totals(weights: DataFrame, mixtures: Mixtures) -> Row:
    """Return each theme's fraction of texts (`prior`) and words (`share`), and mixture gains."""
    agg_exprs = [
        f"coalesce(sum({cols[0]}_gain), 0) AS {cols[0]}_gain" for cols in mixtures
    ]
    for cols in mixtures:
        for name in cols:
            for unit, suffix in (("1", "prior"), ("size", "share")):
                ratio = f"(sum({unit} * {name}) + 1) / (sum({unit}) + {len(cols)})"
                agg_exprs.append(
                    f"coalesce({ratio}, 1 / {len(cols)}) AS {name}_{suffix}"
                )
    return weights.selectExpr(*agg_exprs).first()


def _sum_weights_by_word(
    weighted_words: DataFrame, weight_cols: Sequence[str]
) -> DataFrame:
    sum_exprs = (F.expr(f"sum({name}) AS {name}_sum") for name in weight_cols)
    return weighted_words.groupBy("word").agg(F.count("*").alias("texts"), *sum_exprs)


def _reweighed(
    weighted_words: DataFrame, sums: DataFrame, totals: Row, mixtures: Mixtures
) -> DataFrame:
    """Update each text's weights and per-mixture log-likelihood `gain` over a no-theme baseline."""

    def log_joint(name: str) -> Column:
        leave_one_out = (
            f"greatest({name}_sum - {name}, 0) * {1 / totals[f'{name}_share']!r}D"
        )
        lift = f"({leave_one_out} + {SMOOTHING}D) / (texts - 1 + {SMOOTHING}D)"
        return F.expr(
            f"ln({totals[f'{name}_prior']!r}D) + coalesce(sum(ln({lift})), 0) AS {name}"
        )

    words_with_sums = join_vocabulary(weighted_words, sums, ["word"], F.col("texts"))
    size = F.max("size").alias("size")
    joint = words_with_sums.groupBy("key").agg(size, *map(log_joint, chain(*mixtures)))
    maxima = (
        f"array_max(array({', '.join(cols)})) AS {cols[0]}_top" for cols in mixtures
    )
    gains = (
        f"{cols[0]}_top + ln({' + '.join(f'exp({name} - {cols[0]}_top)' for name in cols)})"
        f" AS {cols[0]}_gain"
        for cols in mixtures
    )
    weights = {
        name: F.expr(f"exp({name} - {cols[0]}_gain)")
        for cols in mixtures
        for name in cols
    }
    return (
        joint.selectExpr("*", *maxima)
        .selectExpr(*joint.columns, *gains)
        .withColumns(weights)
    )


def _top_words(sums: DataFrame, totals: Row, cols: Sequence[str]) -> list[str]:
    """Return the words that contribute most to each theme's divergence from the corpus."""
    saliences = (
        F.expr(f"{name}_sum * ln({name}_sum / texts / {totals[f'{name}_share']!r}D)")
        for name in cols
    )
    words = sums.select(
        "word", F.posexplode(F.array(*saliences)).alias("theme", "salience")
    )
    order = descending_order(F.round("salience", 6), "word")
    top_rows = sorted(
        top_k_per_group(words, ["theme"], order, WORDS_PER_THEME).collect()
    )
    return [
        " ".join(row.word for row in top_rows if row.theme == n)
        for n in range(len(cols))
    ]


@dataclass(frozen=True)
class Themes:
    """A fitted theme model, with themes ordered from most to least common.

    `weighted_texts` holds the input columns other than the text, plus `weights`, an array of
    theme probabilities.
    """

    top_words: Sequence[str]
    weighted_texts: DataFrame
    passes: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        text: str,
        stopwords: DataFrame,
        themes: int,
        tolerance: float = 0.002,
        max_passes: int = 200,
        seed: int = 0,
    ) -> Themes:
        """Fit several random initializations together and keep the one with the best likelihood.

        Stop words are excluded. Fitting converges when no mixture's relative improvement in
        log-likelihood gain exceeds `tolerance`. Texts are deduplicated for training, and a text
        without words is assigned the theme priors.
        """
        if themes < 1 or max_passes < 1:
            raise ValueError("The numbers of themes and of passes must be at least 1")
        spark = df.sparkSession
        keyed = df.withColumn("key", fingerprint(text))
        mixtures = [[f"w{m}_{t}" for t in range(themes)] for m in range(RANDOM_STARTS)]
        weight_cols = list(chain(*mixtures))
        gain_cols = [f"{cols[0]}_gain" for cols in mixtures]

        deduped = repartition_small_scan(keyed.select("key", text).distinct())
        words = deduped.select(
            "key", F.explode(F.array_distinct(alnum_words(text))).alias("word")
        )
        weight_slot = StagingSlot(spark)
        with StagingSlot(spark) as word_slot, StagingSlot(spark) as sum_slot:
            words = word_slot.stage(remove_stopwords(words, stopwords))
            buckets = _bucket_count(
                words.count(), spark.sparkContext.defaultParallelism
            )
            vocabulary = sum_slot.stage(_sum_weights_by_word(words, []))
            texts = word_slot.stage_in_buckets(
                _group_words_by_text(words, vocabulary), "key", buckets
            )
            initial_weights, texts = _init_random_weights(
                texts, mixtures, seed
            ), texts.drop("size")
            weights = weight_slot.stage_in_buckets(initial_weights, "key", buckets)
            totals = _totals(weights, mixtures)
            for passes in range(1, max_passes + 1):
                # Skip words unique to one text: their lift is exactly 1 for every theme.
                weighted = _join_word_weights(texts, weights, F.explode_outer("shared"))
                sums = sum_slot.stage(
                    _sum_weights_by_word(weighted.dropna(subset="word"), weight_cols)
                )
                updated_weights = _reweighed(weighted, sums, totals, mixtures)
                weights = weight_slot.stage_in_buckets(updated_weights, "key", buckets)
                previous, totals = totals, _totals(weights, mixtures)
                converged = all(
                    totals[g] - previous[g] <= tolerance * max(totals[g], 1)
                    for g in gain_cols
                )
                if converged and passes >= LEAST_PASSES:
                    break
            else:
                logger.warning(
                    "The themes have not settled after %d passes", max_passes
                )

            best = max(mixtures, key=lambda cols: totals[f"{cols[0]}_gain"])
            best = sorted(best, key=lambda name: -totals[f"{name}_prior"])
            weighted = _join_word_weights(
                texts, weights, F.explode(F.concat("shared", "own"))
            )
            top_words = _top_words(_sum_weights_by_word(weighted, best), totals, best)

        priors = nested_literal(
            [totals[f"{name}_prior"] for name in best], "array<double>"
        )
        fitted = keyed.join(
            weights.select("key", F.array(*best).alias("weights")), "key", "left"
        )
        fitted = fitted.withColumn("weights", F.coalesce("weights", priors))
        return cls(top_words, fitted.drop("key", text), passes)

    def shares(self, by: Sequence[Column | str]) -> DataFrame:
        """Return `top_words`, `posts` and `share` for each group and `theme`.

        `posts` counts the posts for which the theme is most likely; `share` is its mean weight.
        """
        group_weights = self.weighted_texts.select(*by, "weights")
        group_cols = group_weights.columns[:-1]
        return (
            group_weights.withColumn(
                "likeliest", F.array_position("weights", F.array_max("weights"))
            )
            .select(
                *group_cols,
                "likeliest",
                F.posexplode_outer("weights").alias("index", "weight"),
            )
            .groupBy(
                *group_cols,
                (F.col("index") + 1).alias("theme"),
                F.get(F.lit(list(self.top_words)), "index").alias("top_words"),
            )
            .agg(
                F.count_if(F.col("likeliest") == F.col("index") + 1).alias("posts"),
                F.avg("weight").alias("share"),
            )
        )
