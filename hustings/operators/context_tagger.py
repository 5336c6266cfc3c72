"""A part-of-speech tagger trained on hand-tagged sentences and a lexicon.

Each token gets the tag that maximizes P(tag | word) * P(tag | neighbours) / P(tag). Both
estimates use a backoff chain of increasingly specific features, from word shape to exact spelling
and from one neighbour to both. Each feature's tag counts update the estimate from the coarser
features, so known words follow their observed tag distribution and unknown words are tagged by
suffix and context.

The model consists of two tables, built with aggregations and applied with joins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.expressions import nested_literal
from hustings.operators.lookups import TEXT_KEY, collect_if_small, join_by_text
from hustings.operators.pos import (
    explode_tokens,
    is_capitalized,
    symbol_tag,
    zip_with_neighbours,
)
from hustings.workspace import repartition_small_scan, stage

# Penn Treebank tags of words used verbatim as context features. Other words use their class.
FUNCTION_TAGS = "CC DT EX IN MD POS PRP PRP$ TO WDT WP WRB".split()
# Auxiliaries determine the form of the next verb, so they are also used verbatim.
AUXILIARIES = (
    "am are be been being is was were do does did had has have 'm 're 's 've".split()
)
DEFAULT_TAG = "NN"
MAX_TAGS = 500
# Weight of the estimate from coarser features, as a pseudo-count.
WORD_BACKOFF, CONTEXT_BACKOFF = 1.0, 10.0
# Fraction of occurrences whose context is uninformative, as in headlines and fragments.
CONTEXT_NOISE = 0.05
_EDGE, _ANY_TOKEN = "^", "token"


def _word_shape(token: Column) -> Column:
    return F.coalesce(
        symbol_tag(token),
        F.when(token.rlike("[/_]"), "link").when(
            token.rlike(r"\A\p{Lu}{2,}\z"), "upper"
        ),
        F.when(is_capitalized(token), "title").otherwise("lower"),
    )


def _clue(*parts: Column | str) -> Column:
    return F.concat_ws(" ", *map(F.lit, parts))


def _spelling_features() -> dict[str, Column]:
    shape, word = F.col("shape"), F.lower("token")
    suffixes = {
        f"last{n}": _clue(f"last{n}", shape, F.right(word, F.lit(n))) for n in (1, 2, 3)
    }
    return {"shaped": _clue("shaped", shape), **suffixes}


def _lexicon_features() -> dict[str, Column]:
    lexicon_tag = F.col("listed_tag")
    return {
        "listed": F.when(
            lexicon_tag.isNotNull(), _clue("listed", F.col("shape"), lexicon_tag)
        )
    }


def _word_features() -> dict[str, Column]:
    return {
        "lowered": _clue("lowered", F.lower("token")),
        "exact": _clue("exact", F.col("token")),
    }


def _context_features() -> dict[str, Column]:
    before, after = F.col("before"), F.col("after")
    return {
        "follows": _clue("follows", before),
        "precedes": _clue("precedes", after),
        "between": _clue("between", before, after),
    }


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _update_estimate(df: DataFrame, counts: Column, backoff: float) -> DataFrame:
    """Update the `estimate` distribution with tag counts. Null counts leave it unchanged."""
    total = F.col("_total") + backoff
    smoothed = F.zip_with(
        counts, "estimate", lambda n, prob: (n + backoff * prob) / total
    )
    # The generator forces Spark to evaluate each step once instead of once per tag.
    step = F.struct(_total(counts).alias("_total"), F.col("estimate").alias("_coarse"))
    df = df.select(*df.drop("estimate").columns, F.inline(F.array(step)))
    df = df.withColumnRenamed("_coarse", "estimate")
    return df.withColumn("estimate", F.coalesce(smoothed, "estimate")).drop("_total")


def _join_word_field(
    df: DataFrame, token_col: str, words: DataFrame, field: str, output_col: str
) -> DataFrame:
    lookup = words.select(F.col("word").alias("_word"), F.col(field).alias(output_col))
    return df.join(lookup, F.lower(token_col) == F.col("_word"), "left").drop("_word")


def _add_token_attributes(tokens: DataFrame, words: DataFrame) -> DataFrame:
    joined = _join_word_field(tokens, "token", words, "listed_tag", "listed_tag")
    return joined.withColumn("shape", _word_shape(F.col("token")))


def _add_context_classes(tokens: DataFrame, words: DataFrame) -> DataFrame:
    """Replace the `previous` and `next` tokens with their classes, `before` and `after`."""
    for neighbour_col, class_col in (("previous", "before"), ("next", "after")):
        token = F.col(neighbour_col)
        boundary = F.when(token.isNull() | token.isin(".", "!", "?"), _EDGE)
        tokens = _join_word_field(tokens, neighbour_col, words, "word_class", class_col)
        tokens = tokens.withColumn(
            class_col, F.coalesce(boundary, class_col, _word_shape(token))
        ).drop(neighbour_col)
    return tokens


def _word_classes(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return each known `word` with its `listed_tag` and its `word_class` for context features."""
    occurrences = tokens.select(
        F.lower("token").alias("word"), "tag", F.lit(False).alias("listed")
    )
    occurrences = occurrences.unionByName(
        lexicon.select("word", "tag", F.lit(True).alias("listed"))
    )
    tag_counts = occurrences.groupBy("word", "tag").agg(
        F.count("*").alias("n"), F.max("listed").alias("listed")
    )
    most_common_tag = F.max(F.struct("n", "listed", "tag"))["tag"]
    is_function_word = most_common_tag.isin(FUNCTION_TAGS) | F.col("word").isin(
        AUXILIARIES
    )
    return tag_counts.groupBy("word").agg(
        F.max(F.when(F.col("listed"), F.col("tag"))).alias("listed_tag"),
        F.when(is_function_word, F.col("word"))
        .otherwise(most_common_tag)
        .alias("word_class"),
    )


def _explode_observations(
    df: DataFrame, features: Mapping[str, Column], weight: Column
) -> DataFrame:
    return df.select(
        F.explode(F.array(*features.values())).alias("clue"), "tag", weight.alias("n")
    )


@dataclass(frozen=True)
class ContextTagger:
    """A trained part-of-speech tagging model.

    `words` holds each known `word` with its `listed_tag` and `word_class`. `clues` holds the tag
    `counts` for each feature (`clue`), in the order of `tags`.
    """

    tags: tuple[str, ...]
    words: DataFrame
    clues: DataFrame

    @classmethod
    def train(cls, sentences: DataFrame, lexicon: DataFrame) -> ContextTagger:
        """Train on `tokens` arrays of (`token`, `tag`). Untagged tokens serve only as context."""
        entries = zip_with_neighbours(
            F.col("tokens.token"), F.col("tokens.tag").alias("tag")
        )
        tokens = sentences.select(F.inline(entries)).dropna(subset=["token", "tag"])
        words = stage(_word_classes(tokens, lexicon))

        # Unknown words resemble rare ones, so spelling features give each word a total weight of 1.
        token_counts = tokens.groupBy("token", "tag").count()
        totals = token_counts.groupBy("token").agg(F.sum("count").alias("total"))
        word_forms = _add_token_attributes(token_counts.join(totals, "token"), words)
        weight = F.col("count") / F.col("total")
        lexicon_tokens = _add_token_attributes(
            lexicon.select(F.col("word").alias("token"), "tag"), words
        )
        token_features = (
            {"any": F.lit(_ANY_TOKEN)} | _word_features() | _context_features()
        )
        counts = stage(
            _explode_observations(
                _add_context_classes(tokens, words), token_features, F.lit(1.0)
            )
            .union(
                _explode_observations(
                    word_forms, _spelling_features() | _lexicon_features(), weight
                )
            )
            .union(
                _explode_observations(lexicon_tokens, _spelling_features(), F.lit(1.0))
            )
            .dropna(subset="clue")
            .groupBy("clue", "tag")
            .agg(F.round(F.sum("n"), 6).alias("n"))
        )

        tag_rows = collect_if_small(counts.select("tag").distinct(), MAX_TAGS)
        if tag_rows is None:
            raise ValueError(
                f"The sentences and the lexicon use more than {MAX_TAGS} tags"
            )
        tags = (DEFAULT_TAG, *sorted({row.tag for row in tag_rows} - {DEFAULT_TAG}))
        counts_by_tag = F.map_from_entries(F.collect_list(F.struct("tag", "n"))).alias(
            "by_tag"
        )
        count_vector = F.transform(
            nested_literal(tags, "array<string>"),
            lambda tag: F.coalesce(F.try_element_at("by_tag", tag), F.lit(0.0)),
        )
        feature_counts = (
            counts.groupBy("clue")
            .agg(counts_by_tag)
            .select("clue", count_vector.alias("counts"))
        )
        return cls(tags, words, feature_counts)

    def contexts(self, df: DataFrame, text_col: str) -> DataFrame:
        """Explode `text_col` into one row per `token`, with the classes `before` and `after` it."""
        return _add_context_classes(explode_tokens(df, text_col), self.words)

    def tag(self, contexts: DataFrame) -> DataFrame:
        """Add `listed_tag` and `tag` to `contexts`, whose rows may be individual or aggregated."""
        prior_row = self.clues.filter(F.col("clue") == _ANY_TOKEN).first()
        smoothed_counts = [
            n + 1 for n in (prior_row.counts if prior_row else [0] * len(self.tags))
        ]
        prior = nested_literal(
            [n / sum(smoothed_counts) for n in smoothed_counts], "array<double>"
        )

        df = contexts.withColumn("_around", F.to_json(F.struct("before", "after")))
        df = join_by_text(df, "token", lambda tokens: self._habits(tokens, prior))
        df = join_by_text(df, "_around", lambda pairs: self._fits(pairs, prior))
        scores = F.zip_with("_habits", "_fits", lambda prob, ratio: prob * ratio)
        best_index = F.array_position("_scores", F.array_max("_scores")).cast("int")
        tag = F.element_at(
            nested_literal(self.tags, "array<string>"), best_index
        ).alias("tag")
        return df.withColumn("_scores", scores).select(
            *contexts.columns, "listed_tag", tag
        )

    def tag_counts(
        self, df: DataFrame, text_col: str, group_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Count occurrences (`n`) per group, `tag`, case-sensitive `word` and `listed_tag`."""
        # Identical tokens in the same context get the same tag, so aggregate before tagging.
        contexts = self.contexts(df.select(*group_cols, text_col), text_col)
        context_counts = stage(
            contexts.groupBy(*group_cols, "token", "before", "after").count()
        )
        tagged = self.tag(repartition_small_scan(context_counts)).withColumnRenamed(
            "token", "word"
        )
        return tagged.groupBy(*group_cols, "tag", "word", "listed_tag").agg(
            F.sum("count").alias("n")
        )

    def _with_counts(self, df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
        for name, feature in features.items():
            counts = self.clues.toDF("_clue", name)
            df = df.join(counts, feature == F.col("_clue"), "left").drop("_clue")
        return df

    def _habits(self, tokens: DataFrame, prior: Column) -> DataFrame:
        """Estimate P(tag | word) for each distinct token."""
        features = _spelling_features() | _lexicon_features() | _word_features()
        df = self._with_counts(_add_token_attributes(tokens, self.words), features)
        # Count the lexicon tag, or a symbol's rule-based tag, as one extra observation.
        known_tag = F.coalesce(
            "listed_tag", F.when(F.col("shape").isin(*self.tags), F.col("shape"))
        )
        one_hot = F.transform(
            nested_literal(self.tags, "array<string>"),
            lambda tag: tag.eqNullSafe(known_tag).cast("double"),
        )
        df = df.withColumns({"estimate": prior, "entry": one_hot})
        for name in (
            *_spelling_features(),
            "entry",
            *_lexicon_features(),
            *_word_features(),
        ):
            df = _update_estimate(df, F.col(name), WORD_BACKOFF)
        return df.select(TEXT_KEY, "listed_tag", F.col("estimate").alias("_habits"))

    def _fits(self, pairs: DataFrame, prior: Column) -> DataFrame:
        """Estimate P(tag | neighbours) / P(tag) for each distinct pair of neighbouring classes."""
        context = F.from_json("_around", "before string, after string").alias("sides")
        df = pairs.select(TEXT_KEY, context).select(TEXT_KEY, "sides.*")
        df = self._with_counts(df, _context_features())
        for side in ("follows", "precedes"):
            df = _update_estimate(
                df.withColumn("estimate", prior), F.col(side), CONTEXT_BACKOFF
            )
            df = df.withColumn(side, F.col("estimate"))

        product = F.zip_with("follows", "precedes", lambda left, right: left * right)
        df = df.withColumn(
            "joint", F.zip_with(product, prior, lambda prod, p: prod / p)
        )
        df = _update_estimate(df, F.col("joint"), backoff=0.0)
        df = _update_estimate(df, F.col("between"), CONTEXT_BACKOFF)
        ratios = F.zip_with(
            "estimate", prior, lambda posterior, p: posterior / p + CONTEXT_NOISE
        )
        return df.select(TEXT_KEY, ratios.alias("_fits"))
