"""DuckDB reference queries for the mention jobs."""

from hustings.plans.sql_parts import (
    COMMENTS,
    KNOWN_AUTHOR,
    POLITICS,
    YEARS,
    mentions,
    with_rank,
)

_CANDIDATE_YEAR_GRID = f"(SELECT * FROM candidates, {YEARS})"

YEARLY_MENTIONS = f"""
SELECT year, candidate, count(ts) FILTER (NOT first_second) AS posts, count(ts) AS calendar_posts
FROM {_CANDIDATE_YEAR_GRID} LEFT JOIN {mentions(POLITICS)} USING (candidate, year)
GROUP BY ALL ORDER BY year, candidate"""

MENTION_TREND = f"""
SELECT candidate, year, posts,
    posts - lag(posts) OVER (PARTITION BY candidate ORDER BY year) AS change,
    CASE sign(change) WHEN 1 THEN 'rising' WHEN -1 THEN 'declining' WHEN 0 THEN 'flat' END
        AS direction
FROM ({YEARLY_MENTIONS})"""

MENTION_SHARE = f"""
SELECT *, 100 * posts / nullif(community_posts, 0) AS "percent"
FROM (SELECT candidate, count(id) AS posts, (SELECT count(*) FROM {POLITICS}) AS community_posts
      FROM candidates LEFT JOIN {mentions(POLITICS)} USING (candidate) GROUP BY candidate)"""

YEARLY_UNIQUE_AUTHORS = f"""
SELECT candidate, year, count(DISTINCT author) FILTER ({KNOWN_AUTHOR}) AS authors
FROM {_CANDIDATE_YEAR_GRID} LEFT JOIN {mentions(POLITICS)} USING (candidate, year) GROUP BY ALL"""

CANDIDATE_AUTHOR_RETENTION = f"""
WITH active AS (
    SELECT *, lag(year) OVER (PARTITION BY candidate, author ORDER BY year) AS last_year
    FROM (SELECT DISTINCT candidate, author, year FROM {mentions(COMMENTS)}
          WHERE {KNOWN_AUTHOR} AND year BETWEEN 2007 AND 2015))
SELECT candidate, year, count(author) AS authors,
    count(author) FILTER (last_year IS NULL) AS new_authors,
    count(author) FILTER (last_year = year - 1) AS retained_authors
FROM {_CANDIDATE_YEAR_GRID} LEFT JOIN active USING (candidate, year) GROUP BY ALL"""

CANDIDATE_CO_MENTIONS = f"""
SELECT year, a.candidate AS candidate_a, b.candidate AS candidate_b,
    count(*) FILTER (contains(body, a.candidate) AND contains(body, b.candidate)) AS together,
    count(*) FILTER (contains(body, a.candidate) OR contains(body, b.candidate)) AS either,
    together / either AS overlap
FROM {POLITICS}, candidates a, candidates b
WHERE a.candidate < b.candidate AND year BETWEEN 2007 AND 2015
GROUP BY 1, 2, 3 HAVING together > 0"""

CANDIDATE_TOP_COMMUNITIES = f"""
WITH counts AS (
    SELECT * FROM (SELECT candidate, subreddit, count(*) AS posts
                   FROM {mentions("forum_comments")} GROUP BY ALL)
    JOIN (SELECT subreddit, count(*) AS community_posts FROM forum_comments GROUP BY ALL)
        USING (subreddit))
SELECT candidate, rank, subreddit, posts, community_posts,
    100 * posts / community_posts AS "percent"
FROM {with_rank("counts", "posts DESC, subreddit", 100, "candidate")}"""
