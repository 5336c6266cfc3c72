"""Toxicity scoring based on the clauses matched by the abuse grammar.

Training learns two things from labels: abusive terms in the corpus's languages, and a logistic
regression that maps the total weight of a text's clauses to a probability.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hustings.functions.text import extract_all_matches
from hustings.llm.abuse_grammar import SUFFIX_WILDCARD, AbuseGrammar, AbusePatterns
from hustings.workspace import StagingSlot

STEM_LETTERS = range(3, 11)
# A candidate term must be this many times more frequent in toxic texts than in clean ones.
LEAST_LIFT = 6
# Number of terms collected to the driver per batch. Does not affect which terms are selected.
TERMS_PER_BATCH = 2000
# Decay factor applied to a toxic text's residual (unexplained) weight for each term match.
UNEXPLAINED = 0.7
LEAST_GAIN = 1.25
PRIOR_VARIANCE = 25.0
_CLAUSES = "array<struct<start: long, stop: long, kind: string, weight: double>>"


def _build_features(clauses: Column, text: Column) -> list[Column]:
    """Build the intercept, log total clause weight and log clause weight per 1000 characters."""
    total_weight = F.aggregate(
        clauses, F.lit(0.0), lambda acc, clause: acc + clause["weight"]
    )
    density = 1000 * total_weight / F.greatest(F.length(text), F.lit(200))
    return [F.lit(1.0), F.log1p(total_weight), F.log1p(density)]


@dataclass(frozen=True)
class ToxicityModel:
    """Learned abusive `terms` and regression `coefficients`. The defaults work without training."""

    terms: tuple[str, ...] = ()
    coefficients: tuple[float, ...] = (-4.0, 3.0, 1.0)
    patterns: AbusePatterns = field(default_factory=AbusePatterns)

    def clauses(self, text: Column) -> Column:
        """Return the clauses matched in the full text as (`start`, `stop`, `kind`, `weight`)."""
        grammar = AbuseGrammar(self.terms, self.patterns)
        result_type = DataType.fromDDL(_CLAUSES)
        trigger = grammar.trigger_pattern()
        arrow_type = to_arrow_type(result_type)

        def match_clauses(texts):
            has_trigger = pc.match_substring_regex(
                texts, trigger, ignore_case=True
            ).to_pylist()
            pairs = zip(texts, has_trigger, strict=True)
            matches = [
                grammar.clauses(doc.as_py()) if flagged else []
                for doc, flagged in pairs
            ]
            return pa.array(matches, arrow_type)

        return F.arrow_udf(match_clauses, result_type)(F.make_valid_utf8(text))

    def probability(self, clauses: Column, text: Column) -> Column:
        """Return the probability that a text is toxic, given its matched clauses."""
        pairs = zip(self.coefficients, _build_features(clauses, text), strict=True)
        return 1 / (
            1 + F.exp(-sum(coefficient * feature for coefficient, feature in pairs))
        )


def _extract_words(text: str) -> Column:
    return extract_all_matches(F.lower(text), r"\p{L}+")


def _expand_to_terms(word: str) -> Column:
    """Explode a word into the terms that match it: the word itself and its wildcard stems."""
    stems = (
        F.when(
            F.length(word) > n,
            F.concat(F.substring(word, 1, n), F.lit(SUFFIX_WILDCARD)),
        )
        for n in STEM_LETTERS
    )
    return F.explode(F.array(word, *stems)).alias("term")


def _candidate_terms(sample: DataFrame, n_toxic: int, n_clean: int) -> DataFrame:
    """Find terms overrepresented in toxic texts, with their `cost` and per-document `hits`."""
    term_costs = (
        sample.where("NOT toxic")
        .select(F.explode(F.array_distinct(_extract_words("text"))).alias("word"))
        .groupBy("word")
        .count()
        .select(_expand_to_terms("word"), "count")
        .dropna()
        .groupBy("term")
        .agg((F.sum("count") * LEAST_LIFT * n_toxic / n_clean).alias("cost"))
    )
    hits = (
        sample.where("toxic")
        .select("doc_id", F.explode(_extract_words("text")).alias("word"))
        .select("doc_id", _expand_to_terms("word"))
        .dropna()
        .groupBy("term", "doc_id")
        .count()
        .groupBy("term")
        .agg(F.sort_array(F.collect_list(F.struct("doc_id", "count"))).alias("hits"))
        .where(F.size("hits") >= max(2, n_toxic // 500))
    )
    term_stats = hits.join(term_costs, "term", "left").fillna(0.0, "cost")
    return term_stats.withColumn("margin", F.size("hits") - F.col("cost")).where(
        "margin > 0"
    )


def _coverage_gains(
    hits: pa.Array, doc_ids: np.ndarray, residuals: np.ndarray
) -> np.ndarray:
    """Compute the residual weight covered by each term's `hits`. `doc_ids` must be sorted."""
    hit_ids, counts = (column.to_numpy() for column in hits.flatten().flatten())
    hit_gains = residuals[np.searchsorted(doc_ids, hit_ids)] * (1 - UNEXPLAINED**counts)
    return np.bincount(pc.list_parent_indices(hits).to_numpy(), hit_gains, len(hits))


def _select_best_terms(
    candidates: DataFrame,
    selected: list[str],
    doc_ids: np.ndarray,
    residuals: np.ndarray,
) -> pa.Table:
    """Collect the top terms by current `gain`, excluding any that overlap a `selected` term."""

    def compute_coverage(hits):
        return pa.array(_coverage_gains(hits, doc_ids, residuals), pa.float64())

    def covers(term: Column, other: Column) -> Column:
        matches_stem = other.startswith(F.replace(term, F.lit(SUFFIX_WILDCARD)))
        return F.when(term.endswith(SUFFIX_WILDCARD), matches_stem).otherwise(
            other == term
        )

    term = F.col("term")
    selected_terms = F.lit(selected).cast("array<string>")
    # Break ties in favour of whole words, then longer stems.
    specificity = F.length(term) + F.when(term.endswith(SUFFIX_WILDCARD), 0).otherwise(
        100
    )
    return (
        candidates.where(
            ~F.exists(selected_terms, lambda x: covers(x, term) | covers(term, x))
        )
        .withColumn("cost", F.col("cost") * (1 - UNEXPLAINED) - 1e-9 * specificity)
        .withColumn(
            "gain", F.arrow_udf(compute_coverage, "double")("hits") - F.col("cost")
        )
        .orderBy(F.desc("gain"), F.desc("margin"), "term")
        .limit(TERMS_PER_BATCH)
        .toArrow()
        .sort_by([("margin", "descending"), ("term", "ascending")])
    )


def _select_covering_terms(
    candidates: DataFrame, doc_ids: np.ndarray
) -> tuple[str, ...]:
    """Greedily select the terms that cover the most residual weight of the toxic documents.

    This skips words that only appear incidentally in a heavily duplicated toxic text.

    Gains never increase, so a batch's best term is the global best as long as its gain exceeds the
    batch's initial minimum. After that, all candidates are re-ranked. Selection stops when no
    term's gain reaches `LEAST_GAIN`.
    """
    residuals, selected = np.ones(len(doc_ids)), []
    while len(batch := _select_best_terms(candidates, selected, doc_ids, residuals)):
        terms, hits = batch["term"].to_pylist(), batch["hits"].combine_chunks()
        gains = batch["gain"].to_numpy()
        cost = batch["cost"].to_numpy().copy()
        rerank_threshold = gains.min() if len(batch) == TERMS_PER_BATCH else -np.inf
        while True:
            if gains[best_idx := gains.argmax()] < LEAST_GAIN:
                return tuple(selected)
            selected.append(term := terms[best_idx])
            hit_ids, counts = (
                column.to_numpy() for column in hits[best_idx].values.flatten()
            )
            residuals[np.searchsorted(doc_ids, hit_ids)] *= UNEXPLAINED**counts
            cost[[_covers(term, other) or _covers(other, term) for other in terms]] = (
                np.inf
            )
            gains = _coverage_gains(hits, doc_ids, residuals) - cost
            if rerank_threshold >= max(gains.max(), LEAST_GAIN):
                break
    return tuple(selected)


def _covers(term: str, other: str) -> bool:
    return (
        other.startswith(term[:-1]) if term.endswith(SUFFIX_WILDCARD) else other == term
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression with a Gaussian prior, using Newton's method with clipped steps."""
    weights = prior.copy()
    for _ in range(200):
        predicted = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = (
            features.T @ (predicted - labels) + (weights - prior) / PRIOR_VARIANCE
        )
        hessian = features.T * (predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + np.eye(len(prior)) / PRIOR_VARIANCE, gradient)
        weights -= step / max(1.0, 2 * np.linalg.norm(step))
        if np.linalg.norm(step) < 1e-9:
            break
    return tuple(weights.round(6).tolist())


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    patterns: AbusePatterns | None = None,
) -> ToxicityModel:
    """Train on up to `sample_size` rows of `labels` (`doc_id`, `toxic`), sampled by ID hash.

    Labels other than 0 and 1 and labels without a text are ignored, and duplicate texts count
    once. Returns the default model unless the sample contains both classes.
    """
    model = ToxicityModel(patterns=patterns or AbusePatterns())
    valid_labels = labels.where(F.col("toxic").isin(0, 1)).select(
        "doc_id", F.col("toxic") == 1
    )
    sampled = (
        valid_labels.toDF("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_size)
    )
    examples = (
        documents.select("doc_id", "text").dropna().join(F.broadcast(sampled), "doc_id")
    )
    with (
        StagingSlot(documents.sparkSession) as slot,
        StagingSlot(documents.sparkSession) as term_slot,
    ):
        sample = slot.stage(
            examples.groupBy("text", "toxic").agg(F.min("doc_id").alias("doc_id"))
        )
        counts = dict(sample.groupBy("toxic").count().collect())
        if len(counts) < 2:
            return model
        candidates = term_slot.stage(
            _candidate_terms(sample, counts[True], counts[False])
        )
        toxic_ids = sample.where("toxic").select("doc_id").toArrow()["doc_id"]
        terms = _select_covering_terms(candidates, np.unique(toxic_ids.to_numpy()))
        model, text = replace(model, terms=terms), F.col("text")
        columns = F.col("toxic").cast("double"), *_build_features(
            model.clauses(text), text
        )
        rows = np.array(sorted(sample.select(*columns).collect()))
    coefficients = _fit_logistic_regression(
        rows[:, 1:], rows[:, 0], np.array(model.coefficients)
    )
    return replace(model, coefficients=coefficients)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the matched `clauses` and a `score` from 0 to 1, both derived only from `text`.

    Null and empty texts score the same as any other text with no clauses. Identical texts get
    identical scores, long texts are not truncated, and empty input returns no rows. Existing
    `clauses` and `score` columns are overwritten; all other columns are preserved.
    """
    matched = documents.withColumn("clauses", model.clauses(F.col("text")))
    return matched.withColumn(
        "score", model.probability(F.col("clauses"), F.col("text"))
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows with a toxicity score below `threshold`, unchanged."""
    text = F.col("text")
    return documents.where(model.probability(model.clauses(text), text) < threshold)
