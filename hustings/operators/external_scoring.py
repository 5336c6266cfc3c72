"""Sentiment scoring with a user-supplied scorer, such as a model or a web service."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.operators.labeling import CODE_TO_POLARITY
from hustings.operators.lookups import TEXT_KEY, join_by_text

Scorer = Callable[[list[str]], Sequence[float | None]]
MAX_BATCH_SIZE = 8000


def cue_word_scorer(
    positive: Collection[str] = ("excellent", "good", "great", "love", "win"),
    negative: Collection[str] = ("awful", "bad", "hate", "poor", "terrible"),
) -> Scorer:
    """Build a minimal scorer for trial runs: the mean polarity of a text's cue words, 0 if none."""
    word_to_polarity = {**dict.fromkeys(positive, 1), **dict.fromkeys(negative, -1)}

    def score(text: str) -> float:
        polarities = [
            word_to_polarity[word]
            for word in re.findall("[a-z]+", text.lower())
            if word in word_to_polarity
        ]
        return sum(polarities) / len(polarities) if polarities else 0.0

    return lambda texts: [score(text) for text in texts]


def score_externally(
    df: DataFrame,
    text_col: str,
    scorer: Scorer,
    batch_size: int = MAX_BATCH_SIZE,
    default: float = 0.0,
    max_attempts: int = 2,
    concurrency: int | None = None,
) -> DataFrame:
    """Add each text's `score` from `scorer`, and a `scored` flag that is false for defaulted rows.

    `scorer` runs on the executors. It takes a list of at most `batch_size` texts and returns
    one score or None per text. A call fails if it raises or returns a malformed result. After
    `max_attempts` failures, the texts in the batch get `default`, as do null texts.

    Texts are deduplicated before scoring and the results are materialized, so later actions
    don't call the scorer again. `concurrency` limits the number of concurrent calls.
    """
    if batch_size < 1 or max_attempts < 1:
        raise ValueError("The batch size and the number of attempts must be at least 1")

    def score_with_retries(texts: list[str]) -> pa.Array:
        for attempt in range(1, max_attempts + 1):
            try:
                scores = pa.array(scorer(texts), pa.float64(), from_pandas=True)
                if len(scores) != len(texts):
                    raise ValueError(f"Got {len(scores)} scores for {len(texts)} texts")
                return scores
            except Exception as error:
                logging.getLogger(__name__).warning(
                    "Scorer attempt %d failed: %r", attempt, error
                )
        return pa.nulls(len(texts), pa.float64())

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for request in batched(rows, batch_size):
            keys = pa.array([row[TEXT_KEY] for row in request], pa.binary())
            yield pa.record_batch(
                {
                    TEXT_KEY: keys,
                    "score": score_with_retries([row[text_col] for row in request]),
                }
            )

    def score_texts(texts: DataFrame) -> DataFrame:
        partitioned = texts.repartition(concurrency, TEXT_KEY) if concurrency else texts
        return partitioned.mapInArrow(
            score_partition, f"{TEXT_KEY} binary, score double"
        )

    scored_df = join_by_text(df.drop("score"), text_col, score_texts)
    return scored_df.withColumn("scored", F.col("score").isNotNull()).fillna(
        {"score": default}
    )


def classify_externally(
    df: DataFrame, text_col: str, scorer: Scorer, batch_size: int = MAX_BATCH_SIZE
) -> DataFrame:
    """Add `polarity` (-1, 0 or 1) using a `scorer` that returns the codes 0, 2 and 4.

    The scorer is called as in `score_externally`, but an unknown or missing code fails the job.
    """
    code = F.when(F.col("scored"), F.col("score"))
    cases = [
        F.when(code == value, polarity) for value, polarity in CODE_TO_POLARITY.items()
    ]
    error = F.raise_error(
        F.format_string("Unknown polarity code %s for: %.200s", code, text_col)
    )
    scored_df = score_externally(df, text_col, scorer, batch_size)
    return scored_df.withColumn("polarity", F.coalesce(*cases, error)).drop(
        "score", "scored"
    )
