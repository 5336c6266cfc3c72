"""DuckDB SQL equivalents of the word frequency and keyword jobs."""

from hustings.plans.mentions_sql import MENTION_SHARE, YEARLY_MENTIONS
from hustings.plans.sql_parts import (
    BODY_ON_TOPIC,
    COMMENTS,
    LOOSE_WORDS,
    NOT_STOPWORD,
    ON_TOPIC,
    POLITICS,
    STREAM_STOPWORDS,
    TRACKED_TWEETS,
    alnum_words,
    mentions,
    plain_words,
    with_rank,
)


def _yearly_keywords(source: str, group_col: str, k: int) -> str:
    return f"""
WITH counts AS (
    SELECT {group_col}, year, word, count(*) AS n FROM {plain_words(source)}
    WHERE {group_col} NOTNULL AND year BETWEEN 2007 AND 2015 AND {NOT_STOPWORD} GROUP BY ALL)
SELECT {group_col}, year, rank, word, n FROM {with_rank("counts", "n DESC, word", k, f"{group_col}, year")}"""


CANDIDATE_YEARLY_KEYWORDS = _yearly_keywords(mentions(POLITICS), "candidate", 15)

COMMUNITY_YEARLY_KEYWORDS = _yearly_keywords(COMMENTS, "subreddit", 10)

CANDIDATE_REPORT = f"""
WITH words AS {plain_words(mentions(POLITICS))},
items AS (
    SELECT candidate, 'keywords' AS section, word FROM words
    UNION ALL
    SELECT candidate, if(tag = 'NN', 'nouns', 'adjectives'), token
    FROM words JOIN tag_lexicon USING (word) WHERE tag IN ('NN', 'VBG')),
counts AS (
    SELECT candidate, section, word AS item, count(*) AS n FROM items WHERE {NOT_STOPWORD}
    GROUP BY ALL)
SELECT * EXCLUDE (rank) FROM {with_rank("counts", "n DESC, item", 15, "candidate, section")}
UNION ALL
SELECT candidate, 'volume', year::VARCHAR, posts FROM ({YEARLY_MENTIONS})"""

POLITICS_WORD_RANKING = f"""
WITH counts AS (SELECT word, count(*) AS n FROM {alnum_words(POLITICS)} GROUP BY ALL)
SELECT rank, word, n FROM {with_rank("counts", "n DESC, word", 100)}"""

TOPIC_WORD_RANKING = f"""
WITH counts AS (
    SELECT word, count(*) AS n
    FROM (SELECT unnest({LOOSE_WORDS}) AS word FROM forum_comments WHERE {ON_TOPIC})
    WHERE {NOT_STOPWORD} GROUP BY ALL)
SELECT rank, word, n, (SELECT count(*) FROM counts) AS vocabulary
FROM {with_rank("counts", "n DESC, word", 100)}"""

TOKENIZER_WORD_COUNTS = f"""
WITH words AS (
    SELECT word, 'strict' AS tokenizer FROM {plain_words("forum_comments")}
    UNION ALL SELECT unnest({LOOSE_WORDS}), 'loose' FROM forum_comments
    UNION ALL SELECT word, 'alnum' FROM {alnum_words("forum_comments")})
SELECT word, count(*) FILTER (tokenizer = 'strict') AS n_strict,
    count(*) FILTER (tokenizer = 'loose') AS n_loose,
    count(*) FILTER (tokenizer = 'alnum') AS n_alnum
FROM words WHERE {NOT_STOPWORD} GROUP BY ALL"""

CANDIDATE_DISTINCTIVE_WORDS = f"""
WITH present AS (
    SELECT body, unnest(list_distinct(regexp_extract_all(lower(body), '[0-9a-z]+'))) AS word
    FROM {POLITICS}),
counts AS (
    SELECT candidate, word, posts, overall - posts AS other_posts
    FROM (SELECT candidate, word, count(*) AS posts FROM {mentions("present")} GROUP BY ALL)
    JOIN (SELECT word, count(*) AS overall FROM present GROUP BY ALL) USING (word)
    WHERE {NOT_STOPWORD})
SELECT candidate, rank, word, posts, other_posts,
    ((posts + 0.5::DOUBLE) / (a + 1)) / ((other_posts + 0.5::DOUBLE) / (b + 1)) AS ratio
FROM {with_rank("counts", "(2 * posts + 1) / (2 * other_posts + 1) DESC, word", 15, "candidate")}
JOIN (SELECT candidate, posts AS a, community_posts - posts AS b FROM ({MENTION_SHARE}))
    USING (candidate)"""

TOPIC_WORDS_ACROSS_SOURCES = f"""
WITH texts AS (
    SELECT body, true AS is_comment FROM forum_comments WHERE {BODY_ON_TOPIC}
    UNION ALL SELECT text, false FROM {TRACKED_TWEETS}),
counts AS (
    SELECT word, count(*) FILTER (is_comment) AS comment_n,
        count(*) FILTER (NOT is_comment) AS tweet_n
    FROM {alnum_words("texts")} WHERE word NOT IN ('orvel', 'gask') GROUP BY ALL)
SELECT *, comment_n / nullif(sum(comment_n) OVER (), 0) AS comment_share,
    tweet_n / nullif(sum(tweet_n) OVER (), 0) AS tweet_share
FROM counts"""

STOP_LIST_UNION = f"""
WITH stream AS {STREAM_STOPWORDS},
batch AS (SELECT word FROM stopwords UNION SELECT unnest(['like', 'would', 'http']))
SELECT word, stream.word NOTNULL AS in_stream, batch.word NOTNULL AS in_batch
FROM stream FULL JOIN batch USING (word)"""
