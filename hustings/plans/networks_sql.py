"""DuckDB reference queries for the hashtag, reply and retweet jobs."""

from hustings.plans.sql_parts import (
    HASHTAGS,
    PLACE,
    POLITICS,
    TRACKED_TWEETS,
    mentions,
    with_rank,
)

HASHTAG_ROWS = f"""
SELECT id, unnest({HASHTAGS}) AS hashtag, {PLACE} AS place, lower(text) AS text FROM tweets"""

RISING_HASHTAGS = f"""
WITH counts AS (
    SELECT *, count(*) AS n
    FROM (SELECT date_trunc('hour', ts) AS hour, unnest({HASHTAGS}) AS hashtag FROM {TRACKED_TWEETS})
    GROUP BY ALL),
risers AS (
    SELECT counts.*, coalesce(earlier.n, 0) AS previous_n
    FROM counts LEFT JOIN counts earlier
        ON earlier.hashtag = counts.hashtag AND earlier.hour = counts.hour - INTERVAL 1 HOUR
    WHERE counts.n > previous_n)
SELECT hour, rank, hashtag, n, previous_n
FROM {with_rank("risers", "n - previous_n DESC, hashtag", 10, "hour")}"""

MENTION_REPLY_REACH = f"""
WITH RECURSIVE parents AS (SELECT id, min(parent_id) AS parent_id FROM forum_comments GROUP BY id),
named AS MATERIALIZED (SELECT DISTINCT candidate, id FROM {mentions(POLITICS)}),
reached AS (
    SELECT candidate, id, 0 AS depth FROM named
    UNION ALL
    SELECT * FROM (SELECT candidate, parents.id, depth + 1
                   FROM reached JOIN parents ON parent_id = reached.id)
    ANTI JOIN named USING (candidate, id))
SELECT candidate, depth, count(*) AS posts FROM reached GROUP BY ALL"""

RETWEET_SPREAD = f"""
WITH retweets AS (
    SELECT lower(text) AS text, lower(regexp_extract(text, '^RT @([A-Za-z0-9_]+):', 1)) AS account,
        ts, date_trunc('hour', ts) AS hour
    FROM (SELECT DISTINCT id, ts, text FROM {TRACKED_TWEETS}))
SELECT text, account, count(*) AS retweets, min(ts) AS first_seen,
    list(ts ORDER BY ts)[(count(*) + 1) // 2] AS half_at, max(ts) AS last_seen,
    first(hour ORDER BY n DESC, hour) AS peak_hour, max(n) AS peak_retweets
FROM (SELECT *, count(*) OVER (PARTITION BY text, hour) AS n FROM retweets WHERE account <> '')
GROUP BY text, account"""
