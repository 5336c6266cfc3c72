"""DuckDB reference queries for the classifier jobs."""

from hustings.plans.sql_parts import (
    COMMENTS,
    TARGET_COMMENTS,
    mentions,
    target_sentences,
    with_rank,
    with_tone,
    word_punct,
)

_FEATURES = f"list_distinct({word_punct('lower(text)')})"
_REVIEWS = """(
    SELECT *, label = 'pos' AS positive,
        row_number() OVER (PARTITION BY label ORDER BY file_id) AS number,
        count(*) OVER (PARTITION BY label) AS size, number <= 3 * size // 4 AS trains
    FROM corpus_files WHERE label IN ('pos', 'neg'))"""
_TRAIN = f"(SELECT * FROM {_REVIEWS} WHERE trains)"
ANNOTATED = """(
    SELECT text, label = 1 AS positive FROM labeled_texts WHERE text NOTNULL AND label IN (0, 1))"""


def _model_ctes(train: str) -> str:
    """Build the `sizes` and `likelihoods` CTEs from texts with a boolean `positive` label."""
    return f"""train AS MATERIALIZED (SELECT * FROM {train}),
    sizes AS (
        SELECT count(*) FILTER (positive) AS m_pos, count(*) FILTER (NOT positive) AS m_neg
        FROM train),
    likelihoods AS (
        SELECT *, (k_pos + 0.5::DOUBLE) / (m_pos + 1) AS p_pos,
            (k_neg + 0.5::DOUBLE) / (m_neg + 1) AS p_neg
        FROM sizes, (
            SELECT feature, count(*) FILTER (positive) AS k_pos,
                count(*) FILTER (NOT positive) AS k_neg
            FROM (SELECT positive, unnest({_FEATURES}) AS feature FROM train) GROUP BY ALL))"""


def with_predictions(train: str, texts: str) -> str:
    """Build SQL that trains on `train` and adds `log_odds` and `is_positive` to `texts`."""
    return f"""(
    WITH {_model_ctes(train)},
    unseen AS MATERIALIZED (SELECT *, row_number() OVER () AS unseen_no FROM {texts}),
    evidence AS (
        SELECT unseen_no, sum(ln(p_pos) - ln(p_neg)) AS weight
        FROM (SELECT unseen_no, unnest({_FEATURES}) AS feature FROM unseen)
        JOIN likelihoods USING (feature) GROUP BY ALL)
    SELECT unseen.*, ln(m_pos + 0.5) - ln(m_neg + 0.5) + coalesce(weight, 0) AS log_odds,
        log_odds >= -1e-9 AS is_positive
    FROM unseen LEFT JOIN evidence USING (unseen_no), sizes)"""


def _fold_accuracy_query(fold: int) -> str:
    in_test_fold = f"number > {fold - 1} * size // 4 AND number <= {fold} * size // 4"
    train = f"(SELECT * FROM {_REVIEWS} WHERE NOT ({in_test_fold}))"
    test = f"(SELECT * FROM {_REVIEWS} WHERE {in_test_fold})"
    return f"""
SELECT {fold} AS fold, count(*) AS test_files, count(*) FILTER (is_positive = positive) AS correct,
    correct / nullif(test_files, 0) AS accuracy
FROM {with_predictions(train, test)}"""


TRAINING_EXAMPLES = f"""
SELECT file_id, label, if(trains, 'train', 'test') AS subset, len({_FEATURES})::INT AS n_features,
    coalesce(array_to_string(list_sort({_FEATURES}), ' '), '') AS features
FROM {_REVIEWS}"""

NAIVE_BAYES_MODEL = f"""
WITH {_model_ctes(_TRAIN)}
SELECT 'pos' AS label, feature, k_pos AS files, p_pos AS likelihood,
    (m_pos + 0.5::DOUBLE) / (m_pos + m_neg + 1) AS prior FROM likelihoods
UNION ALL
SELECT 'neg', feature, k_neg, p_neg, (m_neg + 0.5::DOUBLE) / (m_pos + m_neg + 1) FROM likelihoods"""

NAIVE_BAYES_PREDICTIONS = f"""
WITH others AS (SELECT * FROM corpus_files ANTI JOIN {_TRAIN} USING (file_id))
SELECT file_id, label, if(is_positive, 'pos', 'neg') AS predicted, log_odds
FROM {with_predictions(_TRAIN, "others")}"""

INFORMATIVE_WORDS = f"""
WITH {_model_ctes(_TRAIN)},
ratios AS (
    SELECT feature, if(a >= b, 'pos', 'neg') AS favors, greatest(a, b) / least(a, b) AS ratio
    FROM (SELECT feature, (2 * k_pos + 1) * (m_neg + 1) AS a, (2 * k_neg + 1) * (m_pos + 1) AS b
          FROM likelihoods))
SELECT rank, feature, favors, ratio FROM {with_rank("ratios", "ratio DESC, feature", 10)}"""

CLASSIFIER_CROSS_VALIDATION = " UNION ALL ".join(
    _fold_accuracy_query(fold) for fold in (1, 2, 3, 4)
)

REVIEW_CLASSIFIER = f"""
SELECT (SELECT count(*) FROM {_TRAIN}) AS train_files, test_files,
    (SELECT count(DISTINCT feature) FROM ({NAIVE_BAYES_MODEL})) AS features, correct, accuracy
FROM ({_fold_accuracy_query(4)})"""

LEARNED_CANDIDATE_SENTIMENT = f"""
WITH named AS (
    SELECT candidate, year, body AS text FROM {mentions(COMMENTS)} WHERE year BETWEEN 2007 AND 2015)
SELECT candidate, year, count(*) FILTER (is_positive) AS positive,
    count(*) FILTER (NOT is_positive) AS negative
FROM {with_predictions(ANNOTATED, "named")} GROUP BY ALL"""

WEAKLY_SUPERVISED_STANCE = f"""
WITH scored AS (SELECT id, body AS text, tone FROM {with_tone(TARGET_COMMENTS, target_sentences("body", "'gask'"))}),
decided AS (SELECT text, tone > 0 AS positive FROM scored WHERE tone <> 0),
undecided AS (SELECT * FROM scored WHERE tone = 0)
SELECT id, if(is_positive, 'positive', 'negative') AS stance
FROM {with_predictions("decided", "undecided")}"""
