"""DuckDB reference queries that compute exact values for the approximate jobs."""

from hustings.plans.sql_parts import (
    COMMENTS,
    KNOWN_AUTHOR,
    alnum_words,
    mentions,
    tokens,
)

EXACT_UNIQUE_AUTHORS = f"""
SELECT candidate, coalesce(year::VARCHAR, 'all') AS period, count(DISTINCT author) AS authors
FROM {mentions(COMMENTS)} WHERE {KNOWN_AUTHOR} AND year BETWEEN 2007 AND 2015
GROUP BY candidate, ROLLUP (year)"""

EXACT_VOCABULARY_SIZE = f"""
WITH dated AS (SELECT * FROM {COMMENTS} WHERE year BETWEEN 2007 AND 2015),
used AS MATERIALIZED (SELECT DISTINCT year, word FROM {alnum_words("dated")})
SELECT year, count(*) AS posts,
    (SELECT count(*) FROM used WHERE used.year = dated.year) AS words,
    count(DISTINCT subreddit) AS communities,
    (SELECT count(DISTINCT word) FROM used WHERE used.year <= dated.year) AS words_so_far
FROM dated GROUP BY year"""

EXACT_WORD_COUNTS = (
    f"SELECT word, count(*) AS n FROM {alnum_words('forum_comments')} GROUP BY ALL"
)

EXACT_COMMENT_LENGTHS = f"""
SELECT subreddit, list(len({tokens("body")})) AS lengths
FROM forum_comments WHERE subreddit NOTNULL AND body NOTNULL GROUP BY ALL"""
