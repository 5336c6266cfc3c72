"""DuckDB reference queries for the community jobs."""

from hustings.plans.sql_parts import (
    BODY_ON_TOPIC,
    COMMENTS,
    ON_TOPIC,
    POLITICS,
    with_rank,
)

COMMUNITY_RANKING = f"""
WITH sizes AS (
    SELECT subreddit, count(*) AS posts FROM forum_comments WHERE subreddit NOTNULL GROUP BY ALL)
SELECT rank, subreddit, posts, (SELECT count(*) FROM forum_comments) AS total_posts,
    (SELECT count(*) FROM sizes) AS communities
FROM {with_rank("sizes", "posts DESC, subreddit", 100)}"""

MONTHLY_COMMUNITIES = f"""
SELECT date_trunc('month', ts)::DATE AS month, count(*) AS posts,
    count(DISTINCT subreddit) AS communities
FROM {COMMENTS} GROUP BY ALL"""

TOPIC_COMMUNITIES = f"""
WITH sizes AS (
    SELECT subreddit, count(*) AS posts, count(*) FILTER ({BODY_ON_TOPIC}) AS body_posts
    FROM forum_comments WHERE subreddit NOTNULL AND {ON_TOPIC} GROUP BY ALL)
SELECT rank, subreddit, posts, body_posts FROM {with_rank("sizes", "posts DESC, subreddit", 100)}"""

MONTHLY_GROWTH = f"""
WITH volume AS (
    SELECT range::DATE AS month, count(id) AS posts
    FROM range(DATE '2007-10-01', DATE '2015-09-01', INTERVAL 1 MONTH)
    LEFT JOIN {COMMENTS} ON date_trunc('month', ts) = range AND subreddit = 'datascience'
    GROUP BY ALL)
SELECT *, lag(posts) OVER (ORDER BY month) AS previous_posts,
    (posts - previous_posts) / nullif(previous_posts, 0) AS growth
FROM volume"""

COMMUNITY_TIME_SLICE = f"""
SELECT id, subreddit, author, ts, body FROM {COMMENTS}
WHERE lower(subreddit) = 'politics' AND ts > '2012-01-01' AND ts < '2013-01-01'"""

POLITICS_SUBSET_TABLE = f"SELECT id, author, created_utc, body, year FROM {POLITICS}"
