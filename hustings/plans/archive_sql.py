"""DuckDB reference queries for the archive jobs."""

from hustings.plans.sql_parts import (
    NOT_STOPWORD,
    PARSED_LINES,
    RECORDS,
    YEARS,
    mentions,
    plain_words,
    with_rank,
    with_time_columns,
    top_lists,
)

_POLITICS = f"(SELECT * FROM {RECORDS} WHERE subreddit = 'politics')"

ARCHIVE_RECORDS = (
    f"SELECT path, id, author, subreddit, created_utc, ts, body FROM {RECORDS}"
)

ARCHIVE_VALIDATION = f"""
SELECT path, line_no,
    CASE WHEN NOT is_record THEN 'malformed'
        WHEN subreddit IS NULL THEN 'no_subreddit'
        WHEN body IS NULL THEN 'no_body'
        WHEN ts IS NULL THEN 'bad_time'
        WHEN NOT ends_with(path, strftime(ts, 'RC_%Y-%m.json')) THEN 'wrong_month'
        WHEN line_no > min(line_no) OVER (PARTITION BY path, line) THEN 'repeat' END AS fault
FROM {with_time_columns(PARSED_LINES)} WHERE NOT is_blank QUALIFY fault NOTNULL"""

ARCHIVE_INGEST = rf"""
SELECT regexp_extract(path, 'RC_(\d{{4}}-\d\d)\.json$', 1) AS month,
    count(*) FILTER (is_record) AS records,
    count(*) FILTER (NOT is_record AND NOT is_blank) AS rejected,
    count(*) FILTER (is_blank) AS blank,
    count(*) FILTER (is_record AND ts IS NULL) AS untimed
FROM {with_time_columns(PARSED_LINES)} WHERE month <> '' GROUP BY ALL"""

COMMENT_UPSERT = f"""
SELECT * FROM (
    SELECT id, 'stored' AS source, retrieved_on, body FROM forum_comments
    UNION ALL SELECT id, 'archive', retrieved_on, body FROM {RECORDS} WHERE id NOTNULL)
QUALIFY 1 = row_number() OVER (
    PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST, source, body DESC NULLS LAST)"""

INCREMENTAL_MENTION_VOLUME = f"""
SELECT candidate, date_trunc('month', ts)::DATE AS month, count(*) AS posts
FROM {mentions(_POLITICS)} WHERE ts NOTNULL GROUP BY ALL"""

MONTHLY_FILE_SUMMARY = f"""
WITH counts AS (
    SELECT path, word, count(*) AS n FROM {plain_words(_POLITICS)} WHERE {NOT_STOPWORD} GROUP BY ALL)
SELECT path, posts, coalesce(vocabulary, 0) AS vocabulary, coalesce(top_words, '') AS top_words
FROM (SELECT path, count(*) AS posts FROM {RECORDS} GROUP BY ALL)
LEFT JOIN (SELECT path, count(*) AS vocabulary FROM counts GROUP BY ALL) USING (path)
LEFT JOIN {top_lists("counts", "word", 10, "path", "top_words")} USING (path)"""

CANDIDATE_CSV_EXPORT = f"""
WITH named AS (SELECT * FROM {mentions(RECORDS)} WHERE contains(subreddit, 'politics')),
counts AS (
    SELECT candidate, word, count(*) AS n FROM {plain_words("named")} WHERE {NOT_STOPWORD}
    GROUP BY ALL)
SELECT candidate, 'keywords' AS section, word AS item, n
FROM {with_rank("counts", "n DESC, word", 15, "candidate")}
UNION ALL
SELECT candidate, 'volume', 'all', count(body)
FROM candidates LEFT JOIN named USING (candidate) GROUP BY candidate
UNION ALL
SELECT candidate, 'volume', year::VARCHAR, count(body) FILTER (NOT first_second)
FROM (SELECT * FROM candidates, {YEARS}) LEFT JOIN named USING (candidate, year)
GROUP BY candidate, year"""
