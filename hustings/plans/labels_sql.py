"""DuckDB reference queries for the labelling jobs."""

from hustings.plans.sql_parts import TARGET_COMMENTS, target_sentences, with_tone

LABELING_BATCHES = f"""
SELECT row_number() OVER (ORDER BY id, body) - 1 AS position, position // 500 AS batch, id, body
FROM {TARGET_COMMENTS}"""

LABELING_SAMPLE_EXPORT = f"""
SELECT position, body, 0 AS label FROM ({LABELING_BATCHES}) WHERE position < 10000"""

WEAK_LABEL_EXPORT = f"""
SELECT (tone > 0)::DOUBLE AS label, body AS text
FROM {with_tone(TARGET_COMMENTS, target_sentences("body", "'gask'"))} WHERE tone <> 0"""

WEAK_LABEL_AGREEMENT = f"""
WITH names AS (SELECT unnest(['positive', 'negative', 'none']) AS name),
pairs AS (
    SELECT sample_id,
        CASE label WHEN 1 THEN 'positive' WHEN 0 THEN 'negative' ELSE 'none' END AS annotated,
        CASE sign(tone) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'none' END AS derived
    FROM {with_tone("labeled_texts", target_sentences("text", "'gask'"))})
SELECT annotated, derived, count(sample_id) AS n
FROM (SELECT a.name AS annotated, d.name AS derived FROM names a, names d)
LEFT JOIN pairs USING (annotated, derived) GROUP BY ALL"""

POLARITY_CODE_SUMMARY = """
SELECT count(*) FILTER (polarity_code = 0) AS negative,
    count(*) FILTER (polarity_code = 2) AS neutral,
    count(*) FILTER (polarity_code = 4) AS positive,
    count(*) FILTER (polarity_code NOT IN (0, 2, 4)) AS invalid,
    count(*) FILTER (polarity_code IS NULL) AS uncoded,
    avg(polarity_code / 2 - 1) FILTER (polarity_code IN (0, 2, 4)) AS mean_polarity
FROM labeled_texts"""

RELABELING_EXPORT = """
SELECT row_number() OVER (ORDER BY sample_id) - 1 AS position, text AS body, 0 AS label
FROM labeled_texts WHERE text <> ''"""
