"""Shared SQL fragments for the DuckDB reference queries that the jobs are tested against.

Each fragment is kept as simple as possible and shares no code or regex patterns with the jobs.
"""

from __future__ import annotations

YEARS = "(SELECT range::INT AS year FROM range(2007, 2016))"
KNOWN_AUTHOR = "author NOT IN ('', '[deleted]')"
PLACE = "coalesce(place_full_name || place_country_code, 'None')"
HASHTAGS = "list_filter(string_split(text, ' '), lambda piece: starts_with(piece, '#'))"
BODY_ON_TOPIC = "(contains(lower(body), 'orvel') AND contains(lower(body), 'gask'))"
ON_TOPIC = f"""({BODY_ON_TOPIC}
    OR contains(lower(subreddit), 'orvel') OR contains(lower(subreddit), 'gask'))"""
NOT_STOPWORD = "word NOT IN (SELECT word FROM stopwords)"
SCORE = "tone / sqrt(tone * tone + 15)"
LOOSE_WORDS = r"""regexp_extract_all(
    regexp_replace(lower(body), '[^0-9a-z]{2,}', ' ', 'g'), '[^[:space:]]+')"""


def with_time_columns(source: str) -> str:
    """Build a subquery that adds `ts`, `year` and `first_second` columns to comments."""
    return f"""(
    SELECT *, year(ts)::INT AS year, ts = date_trunc('year', ts) AS first_second
    FROM (SELECT *, CASE WHEN regexp_full_match(created_utc, '[0-9]{{1,10}}')
                    THEN make_timestamp(created_utc::BIGINT * 1000000) END AS ts FROM {source}))"""


def mentions(source: str) -> str:
    """Build a subquery with one row per comment and mentioned candidate."""
    return f"(SELECT * FROM {source} JOIN candidates ON contains(body, candidate))"


COMMENTS = with_time_columns("forum_comments")
POLITICS = f"(SELECT * FROM {COMMENTS} WHERE subreddit = 'politics')"
TARGET_COMMENTS = f"(SELECT * FROM {POLITICS} WHERE contains(lower(body), 'gask'))"

PARSED_LINES = """(
    SELECT path, line_no, line, record IS NOT NULL AS is_record,
        regexp_full_match(line, '[[:space:]]*') AS is_blank,
        CASE WHEN json_type(record, '$.id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record ->> 'id' AS BIGINT) END AS id,
        CASE WHEN json_type(record, '$.retrieved_on') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(record ->> 'retrieved_on' AS BIGINT) END AS retrieved_on,
        record ->> 'author' AS author, record ->> 'subreddit' AS subreddit,
        record ->> 'created_utc' AS created_utc, record ->> 'body' AS body
    FROM (SELECT *, CASE WHEN json_valid(line) THEN
                    CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS record
          FROM archive_lines))"""
RECORDS = with_time_columns(f"(SELECT * FROM {PARSED_LINES} WHERE is_record)")

TRACKED_TWEETS = """(
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts,
                      make_timestamp(epoch_us(received_at)) AS received_at)
    FROM tweets
    WHERE list_has_any(regexp_extract_all(lower(text), '[0-9a-z]+'), ['orvel', 'gask']))"""
STREAM_STOPWORDS = """(
    SELECT unnest(regexp_extract_all(lower(line), '[^[:space:]]+')) AS word FROM stopword_lines
    UNION SELECT unnest(['orvel', 'gask']))"""

SNAPSHOTS = r"""(
    SELECT path, file.kind, epoch_ms(file.millis::BIGINT) AS window_end,
        date_trunc('hour', window_end) AS hour, entry.item, entry.n::BIGINT AS n
    FROM (SELECT path,
            regexp_extract(path,
                '/(keywords|hashtags|tweets|places)/[khtp]-([0-9]{13})/part-[0-9]+$',
                ['kind', 'millis']) AS file,
            regexp_extract(line, '^([^\t]+)\t([0-9]{1,9}) *$', ['item', 'n']) AS entry
          FROM snapshot_lines)
    WHERE file.kind <> '' AND entry.item <> '')"""


def tokens(text: str) -> str:
    """Build an expression that tokenizes `text` into words, clitics and punctuation marks."""
    return rf"""regexp_extract_all(
    regexp_replace({text}, '(?i)(n''t|''s|''re|''ve|''ll|''d|''m)([^\pL\pN]|$)', ' \1\2', 'g'),
    '''[A-Za-z]+|[\pL\pN_/]+(?:[-.''][\pL\pN_/]+)*|[^[:space:]]')"""


def plain_words(source: str) -> str:
    """Build a subquery with one row per ASCII alphanumeric body `token`, lowercased as `word`."""
    return f"""(
    SELECT *, lower(token) AS word
    FROM (SELECT * EXCLUDE (body), unnest({tokens("body")}) AS token FROM {source})
    WHERE regexp_full_match(token, '[0-9A-Za-z]+'))"""


def alnum_words(source: str, text: str = "body") -> str:
    """Build a subquery with one row per alphanumeric token, excluding stop words."""
    return f"""(
    SELECT * FROM (SELECT *, unnest(regexp_extract_all(lower({text}), '[0-9a-z]+')) AS word
                   FROM {source})
    WHERE {NOT_STOPWORD})"""


def word_punct(text: str) -> str:
    """Build an expression that tokenizes `text` into runs of word characters or punctuation."""
    return rf"regexp_extract_all({text}, '[\pL\pN_]+|[^\pL\pN_[:space:]]+')"


def sentences(text: str) -> str:
    """Build an expression that splits `text` into sentences."""
    return rf"regexp_extract_all({text}, '(?s).*?(?:[.!?][[:space:]]|$)')"


def target_sentences(text: str, target: str) -> str:
    """Build an expression that lists the sentences in `text` containing `target`."""
    return (
        f"list_filter({sentences(text)}, lambda part: contains(lower(part), {target}))"
    )


def with_tone(source: str, passages: str, token_list: str = tokens("passage")) -> str:
    """Build a subquery that adds `tone`, the sum of negation-adjusted weights over `passages`."""
    return f"""(
    WITH texts AS MATERIALIZED (SELECT *, row_number() OVER () AS text_no FROM {source}),
    passages AS MATERIALIZED (
        SELECT text_no, row_number() OVER () AS passage_no, {token_list} AS tokens
        FROM (SELECT text_no, unnest({passages}) AS passage FROM texts)),
    signed AS (
        SELECT text_no, weight * if(bool_or(negator) OVER (
            PARTITION BY passage_no ORDER BY place ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
        ), -1, 1) AS weight
        FROM (SELECT text_no, passage_no, unnest(tokens) AS token,
                generate_subscripts(tokens, 1) AS place FROM passages)
        LEFT JOIN sentiment_lexicon ON word = lower(token))
    SELECT texts.*, coalesce(total, 0)::BIGINT AS tone
    FROM texts LEFT JOIN (SELECT text_no, sum(weight) AS total FROM signed GROUP BY ALL)
        USING (text_no))"""


def with_rank(source: str, order_by: str, k: int | None = None, by: str = "") -> str:
    """Build a subquery that adds `rank`, optionally partitioned by `by` and limited to top `k`."""
    partition_clause = f"PARTITION BY {by}" if by else ""
    rank_filter = "" if k is None else f"WHERE rank <= {k}"
    return f"""(
    SELECT * REPLACE (rank::INT AS rank)
    FROM (SELECT *, row_number() OVER ({partition_clause} ORDER BY {order_by}) AS rank FROM {source}) {rank_filter})"""


def top_lists(counts: str, item_col: str, k: int, by: str, output_col: str) -> str:
    """Build a subquery that concatenates each group's top `k` items by `n` into one string."""
    return f"""(
    SELECT {by}, string_agg({item_col} || ':' || n, ' ' ORDER BY rank) AS {output_col}
    FROM {with_rank(counts, f"n DESC, {item_col}", k, by)} GROUP BY ALL)"""
