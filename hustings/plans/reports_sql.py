"""DuckDB reference queries for the report jobs."""

from hustings.plans.sql_parts import SNAPSHOTS, with_rank, with_tone, top_lists

COUNTED_TEXTS = r"""(
    SELECT epoch_ms(millis::BIGINT) AS window_end, date_trunc('hour', window_end) AS hour,
        regexp_replace(entry.text, '[^0-9A-Za-z.:]', ' ', 'g') AS cleaned, entry.n::BIGINT AS n
    FROM (SELECT regexp_extract(path, '/tweets/[khtp]-([0-9]{13})/part-[0-9]+$', 1) AS millis,
            regexp_extract(line, '(?s)^(.*)\t([0-9]{1,9}) *$', ['text', 'n']) AS entry
          FROM snapshot_lines)
    WHERE millis <> '' AND entry.n <> '')"""
_CLEANED_TOKENS = r"regexp_extract_all(passage, '[0-9A-Za-z]+(?:\.[0-9A-Za-z]+)*|[.:]')"
_HOURLY_COUNTS = (
    f"(SELECT kind, hour, item, sum(n)::BIGINT AS n FROM {SNAPSHOTS} GROUP BY ALL)"
)
_TOP_LIST_COLUMNS = (
    "coalesce(keywords, '') AS keywords, coalesce(hashtags, '') AS hashtags"
)


def _join_top_lists(k: int, counts: str = _HOURLY_COUNTS, by: str = "hour") -> str:
    subqueries = (
        top_lists(
            f"(SELECT * FROM {counts} WHERE kind = '{kind}')", "item", k, by, kind
        )
        for kind in ("keywords", "hashtags")
    )
    return " ".join(f"LEFT JOIN {subquery} USING ({by})" for subquery in subqueries)


def _top_sentiment_hours_query(direction: str) -> str:
    return f"""
WITH rated AS (SELECT * FROM ({HOURLY_SENTIMENT}) WHERE weight > 0)
SELECT rank, hour, sentiment, {_TOP_LIST_COLUMNS}
FROM {with_rank("rated", f"round(sentiment, 9) {direction}, hour", 5)} {_join_top_lists(5)}"""


SNAPSHOT_TABLE_LOAD = f"SELECT path, kind, window_end, item, n FROM {SNAPSHOTS}"

SENTIMENT_LOG_LOAD = r"""
WITH lines AS (
    SELECT path, line_no,
        try_strptime(regexp_extract(line,
            '^\s*(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) ([A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d CDT \d{4})\s*$',
            1), '%b %d %H:%M:%S CDT %Y') + INTERVAL 5 HOUR AS opened,
        string_split(regexp_extract_all(line, '[0-9]{1,9}\t-?[0-9]+\.[0-9]+')[-1], chr(9)) AS entry
    FROM log_lines)
SELECT path, line_no,
    last_value(opened IGNORE NULLS) OVER (PARTITION BY path ORDER BY line_no) AS logged_at,
    entry[1]::BIGINT AS n, entry[2]::DOUBLE AS score
FROM lines QUALIFY logged_at NOTNULL AND entry NOTNULL"""

HOURLY_SENTIMENT = f"""
SELECT date_trunc('hour', logged_at) AS hour, count(*) AS entries, sum(n)::BIGINT AS weight,
    sum(n * score) / nullif(sum(n), 0) AS sentiment
FROM ({SENTIMENT_LOG_LOAD}) GROUP BY ALL"""

HOURLY_RANKINGS = (
    f"SELECT * FROM {with_rank(_HOURLY_COUNTS, 'n DESC, item', by='kind, hour')}"
)

DAILY_KEYWORDS = f"""
SELECT window_end::DATE AS day, item AS keyword, sum(n)::BIGINT AS n
FROM {SNAPSHOTS} WHERE kind = 'keywords' GROUP BY ALL"""

DAILY_TOP_KEYWORDS = f"""
SELECT day, rank, keyword, n FROM {with_rank(f"({DAILY_KEYWORDS})", "n DESC, keyword", 10, "day")}"""

HOURLY_TWEET_VOLUME = f"""
SELECT hour, sum(n)::BIGINT AS volume, count(DISTINCT window_end) AS snapshots
FROM {COUNTED_TEXTS} GROUP BY ALL"""

HOURLY_POLARITY = f"""
SELECT hour, sum(if(tone > 0, n, 0))::BIGINT AS positive,
    sum(if(tone = 0, n, 0))::BIGINT AS neutral,
    sum(if(tone < 0, n, 0))::BIGINT AS negative,
    (positive - negative) / nullif(sum(n), 0) AS polarity
FROM {with_tone(COUNTED_TEXTS, "[cleaned]", _CLEANED_TOKENS)} GROUP BY hour"""

PEAK_HOURS = f"""
WITH volumes AS (
    SELECT hour, sum(n)::BIGINT AS volume FROM {SNAPSHOTS} WHERE kind = 'tweets' GROUP BY ALL)
SELECT rank, hour, volume, coalesce(sentiment, 0) AS sentiment, {_TOP_LIST_COLUMNS}
FROM {with_rank("volumes", "volume DESC, hour", 10)}
LEFT JOIN ({HOURLY_SENTIMENT}) USING (hour) {_join_top_lists(10)}"""

MOST_POSITIVE_HOURS = _top_sentiment_hours_query("DESC")

MOST_NEGATIVE_HOURS = _top_sentiment_hours_query("ASC")

TREND_REPORT = f"""
WITH saved AS (
    SELECT hour, sum(n) FILTER (kind = 'tweets') AS volume,
        max(item) FILTER (kind = 'keywords' AND rank = 1) AS top_keyword,
        max(item) FILTER (kind = 'hashtags' AND rank = 1) AS top_hashtag,
        max(item) FILTER (kind = 'places' AND rank = 1) AS top_place
    FROM ({HOURLY_RANKINGS}) GROUP BY ALL)
SELECT hour, coalesce(volume, 0)::BIGINT AS volume, coalesce(sentiment, 0) AS sentiment,
    top_keyword, top_hashtag, top_place
FROM saved FULL JOIN ({HOURLY_SENTIMENT}) USING (hour)"""

_CHICAGO_HOUR = "timezone('America/Chicago', timezone('UTC', hour))"
_DAILY_COUNTS = f"""(
    SELECT kind, {_CHICAGO_HOUR}::DATE AS day, item, sum(n)::BIGINT AS n FROM {_HOURLY_COUNTS} GROUP BY ALL)"""

LOCAL_TREND_DIGEST = f"""
WITH hours AS (
    SELECT 'busiest' AS section, rank, hour, volume::DOUBLE AS value, keywords, hashtags
    FROM ({PEAK_HOURS})
    UNION ALL SELECT 'positive', * FROM ({MOST_POSITIVE_HOURS})
    UNION ALL SELECT 'negative', * FROM ({MOST_NEGATIVE_HOURS})),
days AS (SELECT DISTINCT day FROM {_DAILY_COUNTS} WHERE kind = 'keywords')
SELECT section, rank,
    strftime({_CHICAGO_HOUR}, '%b %d ') || lower(strftime({_CHICAGO_HOUR} - INTERVAL 1 HOUR, '%-I%p-'))
        || lower(strftime({_CHICAGO_HOUR}, '%-I%p')) AS label,
    value, keywords, hashtags
FROM hours
UNION ALL SELECT 'days', rank, day::VARCHAR, NULL, {_TOP_LIST_COLUMNS}
FROM {with_rank("days", "day")} {_join_top_lists(10, _DAILY_COUNTS, "day")}"""

REPORT_COVERAGE_GAPS = f"""
WITH covered AS (
    SELECT kind AS source, hour FROM {SNAPSHOTS}
    UNION SELECT 'log', hour FROM ({HOURLY_SENTIMENT})),
missing AS (
    SELECT * FROM (SELECT unnest(['keywords', 'hashtags', 'tweets', 'places', 'log']) AS source),
        (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM covered)
    EXCEPT SELECT * FROM covered)
SELECT source, min(hour) AS first_hour, max(hour) AS last_hour, count(*)::INT AS hours
FROM (SELECT *, epoch(hour) - 3600 * row_number() OVER (PARTITION BY source ORDER BY hour) AS run
      FROM missing)
GROUP BY source, run"""
