"""DuckDB SQL equivalents of the streaming jobs' final results."""

from hustings.plans.classifiers_sql import ANNOTATED, with_predictions
from hustings.plans.reports_sql import DAILY_KEYWORDS
from hustings.plans.sql_parts import (
    COMMENTS,
    HASHTAGS,
    KNOWN_AUTHOR,
    PLACE,
    SCORE,
    STREAM_STOPWORDS,
    TRACKED_TWEETS,
    mentions,
    with_rank,
    with_tone,
    top_lists,
)


def _windowed_tweets(time: str, hours: int) -> str:
    """Build a subquery with one row per tracked tweet and sliding window containing it."""
    return f"""(
    SELECT *, {PLACE} AS place, {HASHTAGS} AS tags,
        date_trunc('hour', {time}) + to_hours(range + 1) AS window_end
    FROM {TRACKED_TWEETS}, range({hours}))"""


def _keywords(source: str) -> str:
    return f"""(
    SELECT window_end, word FROM (
        SELECT window_end, unnest(regexp_extract_all(lower(text), '[0-9a-z#@]+')) AS word
        FROM {source})
    WHERE length(word) > 1 AND NOT regexp_matches(word, '^(#|@|http)')
        AND word NOT IN {STREAM_STOPWORDS})"""


def _trend_counts_query(windowed: str) -> str:
    """Build a query for hashtag, place, text and keyword counts, using each tweet once."""
    return f"""
SELECT window_end, kind, item, count(*) AS n FROM (
    SELECT window_end, 'hashtags' AS kind, unnest(tags) AS item FROM {windowed}
    UNION ALL SELECT window_end, 'places', place FROM {windowed}
    UNION ALL SELECT window_end, 'tweets', lower(text) FROM {windowed}
    UNION ALL SELECT window_end, 'keywords', word FROM {_keywords(windowed)})
GROUP BY ALL"""


TREND_BACKFILL = f"""
SELECT * FROM ({_trend_counts_query(_windowed_tweets("ts", 24))}) WHERE hour(window_end) IN (0, 6, 12, 18)"""

STREAM_TO_TREND_REPORT = rf"""
WITH counts AS ({_trend_counts_query(_windowed_tweets("received_at", 1))}),
repeated AS (SELECT * FROM counts WHERE kind = 'tweets'),
logged AS (
    SELECT window_end, sum(n * round({SCORE}, 6)) / sum(n) AS sentiment
    FROM {with_tone(with_rank("repeated", "n DESC, item", 40, "window_end"), "[item]")} GROUP BY ALL),
saved AS (
    SELECT window_end, kind, regexp_replace(item, '[\t\n\r]', ' ', 'g') AS line, sum(n) AS n
    FROM counts WHERE item <> '' GROUP BY ALL)
SELECT window_end AS hour, (sum(n) FILTER (kind = 'tweets'))::BIGINT AS volume, sentiment,
    max(line) FILTER (kind = 'keywords' AND rank = 1) AS top_keyword,
    max(line) FILTER (kind = 'hashtags' AND rank = 1) AS top_hashtag,
    max(line) FILTER (kind = 'places' AND rank = 1) AS top_place
FROM {with_rank("saved", "n DESC, line", by="window_end, kind")} JOIN logged USING (window_end)
GROUP BY ALL"""

TREND_STREAM = f"""
WITH tagged AS (SELECT *, unnest(tags) AS hashtag FROM {_windowed_tweets("received_at", 12)})
SELECT window_end, kind, item, count(*) AS n FROM (
    SELECT window_end, 'hashtags' AS kind, hashtag AS item FROM tagged
    UNION ALL SELECT window_end, 'places', place FROM tagged
    UNION ALL SELECT window_end, 'tweets', lower(text) FROM tagged
    UNION ALL SELECT window_end, 'keywords', word FROM {_keywords("tagged")})
GROUP BY ALL"""

STREAM_CLOSED_WINDOWS = f"""
SELECT * FROM ({TREND_STREAM})
WHERE window_end <= (
    SELECT max(received_at) - INTERVAL 10 MINUTE FROM {TRACKED_TWEETS} WHERE len({HASHTAGS}) > 0)"""

TREND_LOG_STREAM = f"""
WITH counts AS (SELECT window_end, item AS text, n FROM ({TREND_STREAM}) WHERE kind = 'tweets')
SELECT window_end, rank, text, n, sign(tone)::INT AS polarity, {SCORE} AS score
FROM {with_tone(with_rank("counts", "n DESC, text", 40, "window_end"), "[text]")}"""

STREAM_WINDOW_CARDINALITIES = f"""
SELECT window_end, count(*) FILTER (kind = 'hashtags') AS hashtags,
    count(*) FILTER (kind = 'places') AS places, count(*) FILTER (kind = 'keywords') AS keywords,
    count(*) FILTER (kind = 'tweets') AS texts
FROM ({TREND_STREAM}) GROUP BY ALL"""

EXACT_WINDOW_CARDINALITIES = f"""
SELECT window_end, count(*) AS posts, count(DISTINCT lower(text)) AS texts,
    len(list_distinct(flatten(list(tags)))) AS hashtags, count(DISTINCT author) AS authors
FROM {_windowed_tweets("received_at", 12)} GROUP BY ALL"""

STREAM_TO_PEAK_HOURS = rf"""
WITH counts AS (
    SELECT window_end, regexp_replace(hashtag, '[\t\n\r]', ' ', 'g') AS item, count(*) AS n
    FROM (SELECT window_end, unnest(tags) AS hashtag FROM {_windowed_tweets("received_at", 1)})
    GROUP BY ALL),
volumes AS (SELECT window_end, sum(n)::BIGINT AS volume FROM counts GROUP BY ALL)
SELECT rank, window_end, volume, hashtags FROM {with_rank("volumes", "volume DESC, window_end", 10)}
JOIN {top_lists("counts", "item", 10, "window_end", "hashtags")} USING (window_end)"""

STREAM_TOP_HASHTAGS = f"""
WITH counts AS (
    SELECT *, count(*) AS n
    FROM (SELECT window_end, unnest(tags) AS hashtag FROM {_windowed_tweets("ts", 12)}) GROUP BY ALL)
SELECT window_end, rank, hashtag, n FROM {with_rank("counts", "n DESC, hashtag", 200, "window_end")}"""

STREAM_TOP_PLACES = f"""
WITH counts AS (
    SELECT window_end, place, count(*) AS posts, sum(len(tags))::BIGINT AS hashtag_weight
    FROM {_windowed_tweets("received_at", 12)} GROUP BY ALL)
SELECT window_end, rank, place, posts, hashtag_weight
FROM {with_rank("counts", "posts DESC, place", 200, "window_end")}"""

STREAM_HOURLY_KEYWORDS = f"""
WITH timely AS (SELECT * FROM {_windowed_tweets("ts", 1)} WHERE received_at <= ts + INTERVAL 10 MINUTE)
SELECT window_end, word AS keyword, count(*) AS n FROM {_keywords("timely")} GROUP BY ALL"""

STREAM_TWEET_CAPTURE = f"""
SELECT id, ts, text, min(received_at) AS first_received, count(*) AS deliveries
FROM {TRACKED_TWEETS} GROUP BY ALL"""

STREAM_CLASSIFIED_TWEETS = f"""
SELECT date_trunc('hour', ts) AS hour, count(*) FILTER (is_positive) AS positive,
    count(*) FILTER (NOT is_positive) AS negative
FROM {with_predictions(ANNOTATED, TRACKED_TWEETS)} GROUP BY ALL"""

STREAM_DAILY_KEYWORD_ROLLUP = DAILY_KEYWORDS

STREAM_CANDIDATE_MENTIONS = f"""
SELECT candidate, year, count(*) AS posts,
    count(DISTINCT author) FILTER ({KNOWN_AUTHOR}) AS authors, max(ts) AS last_seen
FROM {mentions(COMMENTS)} WHERE year BETWEEN 2007 AND 2015 GROUP BY ALL"""
