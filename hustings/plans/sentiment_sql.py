"""DuckDB reference queries for the sentiment jobs."""

from hustings.plans.sql_parts import (
    BODY_ON_TOPIC,
    COMMENTS,
    PLACE,
    POLITICS,
    SCORE,
    TRACKED_TWEETS,
    mentions,
    target_sentences,
    with_tone,
)

_SENTIMENT_COUNTS = """count(*) AS posts, count(*) FILTER (tone > 0) AS positive,
    count(*) FILTER (tone < 0) AS negative"""
_TARGETED_SENTIMENT_COLUMNS = f"""
    CASE sign(tone) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'neutral' END AS sentiment,
    nullif({SCORE}, 0) AS score"""
_SURNAME = "lower(string_split(candidate, ' ')[-1])"

COMMENT_SENTIMENT = f"""
SELECT id, sign(tone)::INT AS polarity, {SCORE} AS score FROM {with_tone("forum_comments", "[body]")}"""

SENTIMENT_TIMELINE = f"""
WITH on_topic AS (SELECT * FROM {COMMENTS} WHERE {BODY_ON_TOPIC})
SELECT id, coalesce(epoch(ts), 0)::BIGINT AS created, body, sign(tone)::INT AS polarity,
    {SCORE} AS score
FROM {with_tone("on_topic", "[body]")}"""

PHRASE_TARGETED_SENTIMENT = f"""
WITH with_phrase AS (SELECT * FROM forum_comments WHERE contains(body, ' linux '))
SELECT id, body, {_TARGETED_SENTIMENT_COLUMNS} FROM {with_tone("with_phrase", target_sentences("body", "'linux'"))}"""

CANDIDATE_TARGETED_SENTIMENT = f"""
SELECT id, candidate, {_TARGETED_SENTIMENT_COLUMNS}
FROM {with_tone(mentions("forum_comments"), target_sentences("body", _SURNAME))}"""

CANDIDATE_MONTHLY_SENTIMENT = f"""
SELECT candidate, date_trunc('month', ts)::DATE AS month, {_SENTIMENT_COUNTS}, avg({SCORE}) AS mean_score
FROM {with_tone(mentions(POLITICS), "[body]")} WHERE ts NOTNULL GROUP BY ALL"""

COMMUNITY_YEARLY_SENTIMENT = f"""
SELECT subreddit, year, {_SENTIMENT_COUNTS}, avg(sign(tone)) AS mean_polarity
FROM {with_tone(COMMENTS, "[body]")}
WHERE subreddit NOTNULL AND year BETWEEN 2007 AND 2015 GROUP BY ALL"""

PLACE_SENTIMENT = f"""
SELECT {PLACE} AS place, ts::DATE AS day, {_SENTIMENT_COUNTS}, avg(sign(tone)) AS mean_polarity
FROM {with_tone(TRACKED_TWEETS, "[text]")} GROUP BY ALL"""
