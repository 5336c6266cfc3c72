"""Annotation batches, sentiment-based weak labels, and validation of annotators' labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hustings.functions.expressions import string_table
from hustings.operators.ordering import add_row_number
from hustings.operators.ranking import top_k
from hustings.operators.sentiment import Lexicon, score_targeted
from hustings.workspace import checkpoint

# Maps the three-class annotation codes to polarity.
CODE_TO_POLARITY = {0: -1, 2: 0, 4: 1}
LABEL_NAMES = ("positive", "negative", "none")


def add_labeling_position(comments: DataFrame) -> DataFrame:
    """Assign each comment a zero-based `position`, ordered by `id` and `body`."""
    # Checkpoint because sorting reads its input twice and the selection is small compared to
    # the source archive.
    selection = checkpoint(comments.select("id", "body"))
    numbered = add_row_number(selection, [], ["id", "body"], "number")
    return numbered.select((F.col("number") - 1).alias("position"), "id", "body")


def labeling_batches(comments: DataFrame, size: int) -> DataFrame:
    """Assign each comment a zero-based `position`, by id and body, and a `batch` of `size` rows."""
    batch = F.floor(F.col("position") / size).alias("batch")
    return add_labeling_position(comments).select("position", batch, "id", "body")


def labeling_sample(comments: DataFrame, size: int, offset: int = 0) -> DataFrame:
    """Return `size` rows of `add_labeling_position` from `offset`. Offset 0 avoids a full sort."""
    if offset:
        return add_labeling_position(comments).filter(
            F.col("position").between(offset, offset + size - 1)
        )
    first_rows = top_k(comments.select("id", "body"), ["id", "body"], size)
    return first_rows.select(
        (F.col("rank") - 1).cast("bigint").alias("position"), "id", "body"
    )


def drop_unlabeled(df: DataFrame) -> DataFrame:
    """Keep the rows whose `label` is a finite number."""
    return df.filter(has_label())


def has_label() -> Column:
    """Check that `label` is finite. Spark orders NaN above infinity, so one test excludes both."""
    return F.abs("label") < float("inf")


def label_name(label_col: str) -> Column:
    """Map 1 to `positive`, 0 to `negative` and anything else to `none`."""
    value = F.col(label_col)
    return F.when(value == 1, "positive").when(value == 0, "negative").otherwise("none")


def weak_labels(
    df: DataFrame, text_col: str, target: str, lexicon: Lexicon
) -> DataFrame:
    """Derive `label` from the sentiment toward `target`: 1 positive, 0 negative, otherwise null."""
    label = F.when(F.col("tone") > 0, 1.0).when(F.col("tone") < 0, 0.0)
    keep_cols = df.drop("label").columns
    return score_targeted(df, text_col, target, lexicon).select(
        *keep_cols, label.alias("label")
    )


def label_agreement(annotated: DataFrame, target: str, lexicon: Lexicon) -> DataFrame:
    """Build the full confusion matrix of an annotator's `label` against the weak label of `text`."""
    texts = annotated.select(label_name("label").alias("annotated"), "text")
    pairs = weak_labels(texts, "text", target, lexicon).select(
        "annotated", label_name("label").alias("derived"), F.lit(1).alias("n")
    )
    empty_matrix = string_table(
        annotated.sparkSession, "annotated", LABEL_NAMES
    ).select(
        "annotated",
        F.explode(F.lit(list(LABEL_NAMES))).alias("derived"),
        F.lit(0).alias("n"),
    )
    matrix = pairs.unionByName(empty_matrix).groupBy("annotated", "derived")
    return matrix.agg(F.sum("n").alias("n"))


def has_unknown_code() -> Column:
    """Check whether `polarity_code` is non-null but missing from `CODE_TO_POLARITY`."""
    return ~F.col("polarity_code").isin(*CODE_TO_POLARITY)


def recode_polarity(df: DataFrame, strict: bool = False) -> DataFrame:
    """Map `polarity_code` to `polarity` -1, 0 or 1. Unknown codes give null, or raise if `strict`."""
    code = F.col("polarity_code")
    polarity_map = F.map_from_arrays(
        F.lit(list(CODE_TO_POLARITY)), F.lit(list(CODE_TO_POLARITY.values()))
    )
    polarity = polarity_map[code]
    if strict:
        error = F.raise_error(F.format_string("Unknown polarity code %s", code))
        polarity = F.when(has_unknown_code(), error).otherwise(polarity)
    return df.withColumn("polarity", polarity)


def polarity_code_summary(df: DataFrame, strict: bool = False) -> DataFrame:
    """Return one row with class counts, `invalid` and `uncoded` counts, and the mean polarity."""
    polarity = F.col("polarity")
    return recode_polarity(df, strict).agg(
        F.count_if(polarity == -1).alias("negative"),
        F.count_if(polarity == 0).alias("neutral"),
        F.count_if(polarity == 1).alias("positive"),
        F.count_if(has_unknown_code()).alias("invalid"),
        F.count_if(F.col("polarity_code").isNull()).alias("uncoded"),
        F.avg(polarity).alias("mean_polarity"),
    )
