"""DuckDB SQL equivalents of the sentence segmentation and part-of-speech tagging jobs."""

from hustings.plans.sql_parts import (
    TARGET_COMMENTS,
    POLITICS,
    mentions,
    plain_words,
    sentences,
    tokens,
    word_punct,
)

CORPUS_SEGMENTATION = rf"""
WITH paragraphs AS (
    SELECT file_id, unnest(parts) AS paragraph, generate_subscripts(parts, 1) AS p
    FROM (SELECT file_id, regexp_split_to_array(text, '\n[[:space:]]*\n') AS parts
          FROM corpus_files)),
sentences AS (
    SELECT file_id, p, unnest(parts) AS sentence, generate_subscripts(parts, 1) AS s
    FROM (SELECT *, {sentences("paragraph")} AS parts FROM paragraphs))
SELECT file_id, dense_rank() OVER (PARTITION BY file_id ORDER BY p)::INT AS paragraph_no,
    row_number() OVER (PARTITION BY file_id, p ORDER BY s)::INT AS sentence_no,
    len(parts)::INT AS n_tokens, array_to_string(parts, ' ') AS tokens
FROM (SELECT *, {word_punct("sentence")} AS parts FROM sentences) WHERE len(parts) > 0"""

COMMENT_POS_TAGGING = rf"""
WITH tokens AS (
    SELECT id, position, parts[position] AS token, len(parts)::INT AS n_words,
        parts[position - 1] AS previous
    FROM (SELECT *, generate_subscripts(parts, 1)::INT AS position
          FROM (SELECT id, {tokens("body")} AS parts FROM {TARGET_COMMENTS})))
SELECT id, position, token, n_words, listed.tag AS listed_tag,
    CASE WHEN listed.tag NOTNULL THEN listed.tag
        WHEN regexp_full_match(token, '[.!?]') THEN '.'
        WHEN token = ',' THEN ','
        WHEN regexp_full_match(token, '[-:;–—…]') THEN ':'
        WHEN regexp_full_match(token, '\pN[-\pN./]*') THEN 'CD'
        WHEN regexp_full_match(token, '[^\pL\pN]+') THEN 'SYM'
        WHEN regexp_full_match(token, '\p{{Lu}}.*')
            AND regexp_full_match(previous, '.*[\pL\pN,].*') THEN 'NNP'
        WHEN regexp_full_match(token, '(?i).*ing') THEN 'VBG'
        WHEN regexp_full_match(token, '(?i).*ly') THEN 'RB'
        WHEN regexp_full_match(token, '(?i).*ed') THEN 'VBD'
        WHEN regexp_full_match(token, '(?i).*(ous|ful|ive|ble)') THEN 'JJ'
        WHEN regexp_full_match(token, '(?i).*[^s]s') THEN 'NNS'
        ELSE 'NN' END AS tag
FROM tokens LEFT JOIN tag_lexicon listed ON word = lower(token)"""

CANDIDATE_POS_COUNTS = f"""
SELECT candidate, tag, token AS word, count(*) AS n
FROM {plain_words(mentions(POLITICS))} JOIN tag_lexicon USING (word)
WHERE tag IN ('NN', 'VBG', 'JJ') AND token NOT IN (SELECT word FROM stopwords)
GROUP BY candidate, tag, token"""

# Expected totals for the context tagger's counts, and baseline tags it should mostly match.
TOKEN_COUNTS = f"""
SELECT token, count(*) AS n
FROM (SELECT unnest({tokens("body")}) AS token FROM forum_comments) GROUP BY ALL"""

TERM_OCCURRENCES = f"""
SELECT candidate, token AS word, count(*) AS occurrences FROM {plain_words(mentions(POLITICS))}
WHERE token NOT IN (SELECT word FROM stopwords) GROUP BY candidate, token"""

MOST_FREQUENT_TAGS = """
SELECT token, tag
FROM (SELECT entry.token, entry.tag, count(*) AS n
      FROM (SELECT unnest(tokens) AS entry FROM tagged_sentences) GROUP BY ALL)
QUALIFY sum(n) OVER (PARTITION BY token) BETWEEN 10 AND n / 0.9"""
