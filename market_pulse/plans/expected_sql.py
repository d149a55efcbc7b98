"""What the jobs return, stated as plain SQL over the stored tables (DuckDB dialect).

Each constant is an independent statement of one job's result, written
with windows and joins the straightforward way, and used by the tests to
check the Spark jobs.  Tables are visible as views under their own names;
the session zone is UTC.  Day-level jobs are stated for their default day.
"""

from __future__ import annotations

ZONE = "America/New_York"
DAY = "2024-03-10"
DAY_AFTER = "2024-03-11"
DAY_AFTER_NEXT = "2024-03-12"

_SHAPE = "[A-Za-z]{3} [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}"


def _parse(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({c}, '{_SHAPE}') "
            f"THEN try_strptime(substr({c}, 5), '%b %d %H:%M:%S %z %Y') END)")


def _local(day: str) -> str:
    return f"timezone('{ZONE}', TIMESTAMP '{day} 00:00:00')"


def _instant(ms: str) -> str:
    return f"(to_timestamp(0) + to_microseconds(({ms}) * 1000))"


def _ticker_list(symbols: str) -> str:
    return (f"(CASE WHEN len({symbols}) > 0 THEN "
            f"array_to_string(list_transform({symbols}, lambda s: upper(s.text)), ',') END)")


KEPT = """kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC) AS rn FROM tweet_landing
  ) WHERE rn = 1
)"""

POSTS = f"""posts AS (
  SELECT id AS tweet_id, {_parse('created_at')} AS tweet_created_at, "user".id AS user_id,
         "user".name AS user_name, coalesce(extended_tweet.full_text, text) AS tweet_text,
         entities.symbols AS symbols
  FROM kept
  WHERE {_parse('created_at')} IS NOT NULL AND len(entities.symbols) > 0
)"""

SCORES = """scores AS (
  SELECT tweet_id, sentiment, scored_at FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY scored_at DESC) AS rn FROM tweet_scores
  ) WHERE rn = 1
)"""

MENTIONS = """sym AS (
  SELECT tweet_id, upper(s.text) AS sym FROM (SELECT tweet_id, unnest(symbols) AS s FROM posts)
), hits AS (
  SELECT DISTINCT sym.tweet_id, w.ticker FROM sym JOIN watchlist w ON contains(sym.sym, w.ticker)
), mentions AS (
  SELECT hits.ticker, posts.* FROM hits JOIN posts USING (tweet_id)
)"""

SENTIMENT_MINUTES = """sm AS (
  SELECT m.ticker, date_trunc('minute', m.tweet_created_at) AS minute,
         count(*) FILTER (WHERE sc.sentiment = 'positive') AS positive_count,
         count(*) FILTER (WHERE sc.sentiment = 'negative') AS negative_count,
         count(*) FILTER (WHERE sc.sentiment = 'neutral') AS neutral_count
  FROM mentions m JOIN scores sc USING (tweet_id)
  GROUP BY 1, 2
)"""

PRICE_MINUTES = f"""pm AS (
  SELECT id AS ticker, date_trunc('minute', {_instant('"timestamp"')}) AS minute, avg(price) AS price
  FROM tick_landing
  WHERE id IN (SELECT ticker FROM watchlist) AND "timestamp" IS NOT NULL
  GROUP BY 1, 2
)"""

DETAIL = """names AS (
  SELECT DISTINCT user_id, user_name FROM posts
), detail AS (
  SELECT m.ticker, m.tweet_created_at, m.tweet_id, n.user_name, m.tweet_text, sc.sentiment
  FROM mentions m JOIN scores sc USING (tweet_id) JOIN names n ON n.user_id = m.user_id
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"


_ANALYTIC = (KEPT, POSTS, SCORES, MENTIONS)

SENTIMENT_PER_MINUTE = _with(*_ANALYTIC, SENTIMENT_MINUTES) + "SELECT * FROM sm"

PRICE_PER_MINUTE = _with(PRICE_MINUTES) + "SELECT * FROM pm"

TICKER_TWEET_DETAIL = _with(*_ANALYTIC, DETAIL) + "SELECT * FROM detail"

SENTIMENT_PRICE_TIMELINE = _with(*_ANALYTIC, SENTIMENT_MINUTES, PRICE_MINUTES) + """
SELECT coalesce(s.ticker, p.ticker) AS ticker, coalesce(s.minute, p.minute) AS minute,
       coalesce(s.positive_count, 0) AS positive_count, coalesce(s.negative_count, 0) AS negative_count,
       coalesce(s.neutral_count, 0) AS neutral_count, p.price
FROM (SELECT * FROM sm WHERE ticker = 'ORBQ') s
FULL OUTER JOIN (SELECT * FROM pm WHERE ticker = 'ORBQ') p ON s.ticker = p.ticker AND s.minute = p.minute
"""

SENTIMENT_SHARE = _with(*_ANALYTIC, SENTIMENT_MINUTES) + """,
sums AS (
  SELECT coalesce(sum(positive_count), 0)::BIGINT AS p, coalesce(sum(negative_count), 0)::BIGINT AS n,
         coalesce(sum(neutral_count), 0)::BIGINT AS u
  FROM sm WHERE ticker IN ('ORBQ')
), long AS (
  SELECT 'positive' AS sentiment, p AS posts, p + n + u AS total FROM sums
  UNION ALL SELECT 'negative', n, p + n + u FROM sums
  UNION ALL SELECT 'neutral', u, p + n + u FROM sums
)
SELECT sentiment, posts, CASE WHEN total = 0 THEN NULL ELSE posts::DOUBLE / total END AS share,
       total / 1000.0 AS total_thousands
FROM long
"""

COLLECTED_COUNTS = _with(*_ANALYTIC, DETAIL, PRICE_MINUTES) + """
SELECT (SELECT count(*) FROM detail) AS detail_rows, (SELECT count(*) FROM pm) AS price_minutes
"""

UNIQUE_AUTHORS = _with(*_ANALYTIC, DETAIL) + "SELECT count(DISTINCT user_name) AS authors FROM detail"

AUTHORS_UNION = _with(*_ANALYTIC, DETAIL) + "SELECT DISTINCT user_name FROM detail WHERE user_name IS NOT NULL"

TWEET_PAGE = _with(*_ANALYTIC, DETAIL) + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY tweet_created_at NULLS FIRST, tweet_id NULLS FIRST,
                                     user_name NULLS FIRST) AS position,
         tweet_created_at, user_name, tweet_text, sentiment
  FROM detail WHERE ticker = 'ORBQ'
) WHERE position BETWEEN 1 AND 5
"""

TIME_RANGE_SLICE = _with(*_ANALYTIC, DETAIL) + """
SELECT tweet_created_at, user_name, tweet_text, sentiment FROM detail WHERE ticker = 'ORBQ'
"""

ORDER_BY_TIME = """
SELECT row_number() OVER (ORDER BY "timestamp" NULLS LAST, id NULLS LAST, arrived_at NULLS LAST,
                                   price NULLS LAST) AS position,
       "timestamp", id, arrived_at, price
FROM tick_landing
"""

TICK_PROJECT = """
SELECT id, price, "timestamp", changePercent AS change_percent, dayVolume AS day_volume, change
FROM tick_landing
"""

TWEET_FLATTEN = """
SELECT id AS tweet_id, created_at AS tweet_created_at, source AS tweet_source,
       retweet_count AS tweet_retweet_count, favorite_count AS tweet_favorite_count, text AS tweet_text,
       extended_tweet.full_text AS tweet_full_text, entities.symbols AS symbols,
       "user".id AS user_id, "user".name AS user_name, "user".created_at AS user_created_at,
       "user".location AS user_location, "user".description AS user_description,
       "user".followers_count AS user_followers_count, "user".statuses_count AS user_statuses_count,
       "user".verified AS user_verified
FROM tweet_landing
"""

TWEET_USER_SPLIT = """
SELECT id AS tweet_id, "user".id AS user_id, "user".name AS user_name, "user".created_at AS user_created_at,
       "user".location AS user_location, "user".description AS user_description,
       "user".followers_count AS user_followers_count, "user".statuses_count AS user_statuses_count,
       "user".verified AS user_verified
FROM tweet_landing
"""

_ARRIVED_D_OR_NEXT = f"arrived_at >= {_local(DAY)} AND arrived_at < {_local(DAY_AFTER_NEXT)}"
_ARRIVED_D = f"arrived_at >= {_local(DAY)} AND arrived_at < {_local(DAY_AFTER)}"

PROCESS_TICKS = f"""
SELECT id AS ticker_id, price, changePercent AS change_percent, dayVolume AS day_volume, change,
       {_instant('("timestamp" // 1000) * 1000')} AS datetime
FROM tick_landing
WHERE {_ARRIVED_D_OR_NEXT}
  AND {_instant('"timestamp"')} >= {_local(DAY)} AND {_instant('"timestamp"')} < {_local(DAY_AFTER)}
"""

DAY_POSTS = f"""day_kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC) AS rn
    FROM tweet_landing WHERE {_ARRIVED_D_OR_NEXT}
  ) WHERE rn = 1
), day_posts AS (
  SELECT *, {_parse('created_at')} AS tweet_created_at FROM day_kept
  WHERE {_parse('created_at')} >= {_local(DAY)} AND {_parse('created_at')} < {_local(DAY_AFTER)}
    AND len(entities.symbols) > 0
)"""

PROCESS_TWEETS = _with(DAY_POSTS) + f"""
SELECT id AS tweet_id, "user".id AS user_id, tweet_created_at,
       regexp_extract(source, '(?s)>(.*)<', 1) AS tweet_source,
       retweet_count AS tweet_retweet_count, favorite_count AS tweet_favorite_count,
       coalesce(extended_tweet.full_text, text) AS tweet_text,
       {_ticker_list('entities.symbols')} AS ticker_ids
FROM day_posts
"""

PROCESS_USERS = _with(DAY_POSTS) + f"""
SELECT "user".id AS user_id, "user".name AS user_name, {_parse('"user".created_at')} AS user_created_at,
       "user".location AS user_location, "user".description AS user_description,
       "user".followers_count AS user_followers_count, "user".statuses_count AS user_statuses_count,
       "user".verified AS user_verified
FROM day_posts
"""

TWEETS_WITH_TICKERS = f"""
SELECT id AS tweet_id, "user".id AS user_id, {_ticker_list('entities.symbols')} AS ticker_ids
FROM tweet_landing WHERE len(entities.symbols) > 0
"""

DAY_FILTER = f"""
SELECT * FROM tick_landing
WHERE {_instant('"timestamp"')} >= {_local(DAY)} AND {_instant('"timestamp"')} < {_local(DAY_AFTER)}
"""

LATE_TWEET_RECOVERY = _with(KEPT) + f""",
firsts AS (
  SELECT id, min(arrived_at) AS first_arrived_at,
         count(*) FILTER (WHERE {_ARRIVED_D}) AS on_day
  FROM tweet_landing GROUP BY id
)
SELECT k.id AS tweet_id, {_parse('k.created_at')} AS tweet_created_at, f.first_arrived_at,
       CAST(timezone('{ZONE}', f.first_arrived_at) AS DATE) AS arrival_day,
       CAST(timezone('{ZONE}', f.first_arrived_at) AS DATE) = DATE '{DAY_AFTER}' AS recovered
FROM kept k JOIN firsts f ON f.id = k.id
WHERE {_parse('k.created_at')} >= {_local(DAY)} AND {_parse('k.created_at')} < {_local(DAY_AFTER)}
  AND f.on_day = 0
"""

EPOCH_TO_TIMESTAMP = f"""
SELECT id, "timestamp", {_instant('floor("timestamp" / 1000)::BIGINT * 1000')} AS datetime FROM tick_landing
"""

PARSE_CREATED_AT = f"""
SELECT id AS tweet_id, arrived_at, {_parse('created_at')} AS tweet_created_at,
       {_parse('"user".created_at')} AS user_created_at
FROM tweet_landing
"""

SOURCE_NAME = """
SELECT id AS tweet_id, arrived_at, regexp_extract(source, '(?s)>(.*)<', 1) AS tweet_source FROM tweet_landing
"""

FULL_TEXT = """
SELECT id AS tweet_id, arrived_at, coalesce(extended_tweet.full_text, text) AS tweet_text FROM tweet_landing
"""

EXTRACT_TICKERS = f"""
SELECT id AS tweet_id, arrived_at, {_ticker_list('entities.symbols')} AS ticker_ids FROM tweet_landing
"""

MINUTE_BUCKET = f"""
SELECT id, "timestamp", {_instant('"timestamp"')} AS event_at,
       date_trunc('minute', {_instant('"timestamp"')}) AS minute
FROM tick_landing
"""

BUSINESS_DAY = f"""
SELECT tweet_id, arrived_at, day, strftime(day, '%Y') AS year_text, strftime(day, '%m') AS month_text,
       strftime(day, '%d') AS day_text, day - 1 AS day_before,
       timezone('{ZONE}', day::TIMESTAMP) AS day_start, timezone('{ZONE}', (day + 1)::TIMESTAMP) AS day_end
FROM (SELECT id AS tweet_id, arrived_at, CAST(timezone('{ZONE}', arrived_at) AS DATE) AS day FROM tweet_landing)
"""

DEDUP_TWEETS = _with(KEPT) + """
SELECT k.id AS tweet_id, k.created_at, k.retweet_count, k.favorite_count, k.text, k.arrived_at, c.copies
FROM kept k JOIN (SELECT id, count(*) AS copies FROM tweet_landing GROUP BY id) c USING (id)
"""

AUTHORS_WITH_TICKERS = """
SELECT id AS tweet_id, "user".id AS user_id, "user".name AS user_name FROM tweet_landing
WHERE "user".id IN (SELECT "user".id FROM tweet_landing WHERE len(entities.symbols) > 0)
"""

AUTHOR_PER_TWEET = _with(KEPT) + """
SELECT id AS tweet_id, "user".id AS user_id, "user".name AS user_name, "user".created_at AS user_created_at,
       "user".location AS user_location, "user".description AS user_description,
       "user".followers_count AS user_followers_count, "user".statuses_count AS user_statuses_count,
       "user".verified AS user_verified
FROM kept
"""

TWEET_SENTIMENT_JOIN = _with(KEPT, SCORES) + f"""
SELECT k.id AS tweet_id, {_ticker_list('k.entities.symbols')} AS ticker_ids, s.sentiment, s.scored_at
FROM kept k JOIN scores s ON s.tweet_id = k.id
"""

DISTINCT_DETAIL = """
SELECT DISTINCT t.id AS tweet_id, t.created_at, t."user".name AS user_name, t.text, s.sentiment
FROM tweet_landing t JOIN tweet_scores s ON s.tweet_id = t.id
"""

TICKER_MENTIONS = _with(KEPT) + f"""
SELECT DISTINCT k.id AS tweet_id, w.ticker
FROM (SELECT id, {_ticker_list('entities.symbols')} AS ticker_ids FROM kept) k
JOIN watchlist w ON contains(upper(k.ticker_ids), upper(w.ticker))
"""

EXACT_TICKER_MENTIONS = _with(KEPT) + """
SELECT DISTINCT u.id AS tweet_id, w.ticker
FROM (SELECT id, upper(unnest(entities.symbols).text) AS sym FROM kept) u
JOIN watchlist w ON w.ticker = u.sym
"""

TICKER_SELECT = "SELECT * FROM tick_landing WHERE id IN (SELECT ticker FROM watchlist)"

NEW_ROWS_ONLY = _with(*_ANALYTIC, SENTIMENT_MINUTES) + """
SELECT * FROM sm WHERE NOT EXISTS (
  SELECT 1 FROM minute_store m WHERE m.ticker = sm.ticker AND m.minute = sm.minute)
"""

CHECK_UNIQUE = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, 'unique:{c}' AS check_name,
       (count(*) - count(DISTINCT {c}) - CASE WHEN count(*) FILTER (WHERE {c} IS NULL) > 0 THEN 1 ELSE 0 END) = 0
         AS passed,
       count(*) - count(DISTINCT {c}) - CASE WHEN count(*) FILTER (WHERE {c} IS NULL) > 0 THEN 1 ELSE 0 END
         AS violations
FROM {t}""" for t, c in (("tweet_landing", "id"), ("tweet_scores", "tweet_id"), ("labelled_posts", "id")))

_TABLES = ("ticks", "tweets", "users", "sentiments")

CHECK_COLUMN_ORDER = "SELECT * FROM (VALUES " + ", ".join(
    f"('{t}', 'column_order', true, 0::BIGINT)" for t in _TABLES) + \
    ") v(table_name, check_name, passed, violations)"

CHECK_COLUMN_TYPES = "SELECT * FROM (VALUES " + ", ".join(
    f"('{t}', 'column_types', true, 0::BIGINT)" for t in _TABLES) + \
    ") v(table_name, check_name, passed, violations)"

CHECK_DAY_RANGE = f"""
WITH ticks AS (
  SELECT {_instant('"timestamp"')} AS t FROM tick_landing WHERE {_ARRIVED_D}
), posts AS (
  SELECT {_parse('created_at')} AS t FROM tweet_landing WHERE {_ARRIVED_D}
), both_tables AS (
  SELECT 'ticks' AS table_name, t FROM ticks UNION ALL SELECT 'posts', t FROM posts
)
SELECT table_name, min(t) AS min_time, max(t) AS max_time,
       count(*) FILTER (WHERE t < {_local(DAY)} OR t >= {_local(DAY_AFTER)}) AS outside,
       count(*) FILTER (WHERE t < {_local(DAY)} OR t >= {_local(DAY_AFTER)}) = 0 AND count(t) > 0 AS passed
FROM both_tables GROUP BY table_name
"""

QUALITY_GATE = "SELECT * FROM (VALUES " + ", ".join(
    [f"('{t}', 'column_order', true, 0::BIGINT)" for t in _TABLES]
    + [f"('{t}', 'column_types', true, 0::BIGINT)" for t in _TABLES]
    + ["('tweets', 'unique:tweet_id', true, 0::BIGINT)", "('sentiments', 'unique:tweet_id', true, 0::BIGINT)",
       "('ticks', 'day_range', true, 0::BIGINT)", "('tweets', 'day_range', true, 0::BIGINT)"]
) + ") v(table_name, check_name, passed, violations)"

TICK_RANGE_REPORT = f"""
SELECT id,
       count(*) FILTER (WHERE {_instant('"timestamp"')} >= {_local(DAY)}
                          AND {_instant('"timestamp"')} < {_local(DAY_AFTER)}) AS kept,
       count(*) FILTER (WHERE "timestamp" IS NULL OR {_instant('"timestamp"')} < {_local(DAY)}
                          OR {_instant('"timestamp"')} >= {_local(DAY_AFTER)}) AS left_out
FROM tick_landing WHERE {_ARRIVED_D_OR_NEXT}
GROUP BY id
"""

# Job name -> statement of its result.
BY_JOB: dict[str, str] = {
    "sentiment_per_minute": SENTIMENT_PER_MINUTE,
    "price_per_minute": PRICE_PER_MINUTE,
    "sentiment_price_timeline": SENTIMENT_PRICE_TIMELINE,
    "sentiment_share": SENTIMENT_SHARE,
    "collected_counts": COLLECTED_COUNTS,
    "unique_authors": UNIQUE_AUTHORS,
    "authors_union": AUTHORS_UNION,
    "tweet_page": TWEET_PAGE,
    "time_range_slice": TIME_RANGE_SLICE,
    "order_by_time": ORDER_BY_TIME,
    "tick_project": TICK_PROJECT,
    "tweet_flatten": TWEET_FLATTEN,
    "tweet_user_split": TWEET_USER_SPLIT,
    "process_ticks": PROCESS_TICKS,
    "process_tweets": PROCESS_TWEETS,
    "process_users": PROCESS_USERS,
    "tweets_with_tickers": TWEETS_WITH_TICKERS,
    "day_filter": DAY_FILTER,
    "late_tweet_recovery": LATE_TWEET_RECOVERY,
    "epoch_to_timestamp": EPOCH_TO_TIMESTAMP,
    "parse_created_at": PARSE_CREATED_AT,
    "source_name": SOURCE_NAME,
    "full_text": FULL_TEXT,
    "extract_tickers": EXTRACT_TICKERS,
    "minute_bucket": MINUTE_BUCKET,
    "business_day": BUSINESS_DAY,
    "dedup_tweets": DEDUP_TWEETS,
    "authors_with_tickers": AUTHORS_WITH_TICKERS,
    "author_per_tweet": AUTHOR_PER_TWEET,
    "tweet_sentiment_join": TWEET_SENTIMENT_JOIN,
    "ticker_tweet_detail": TICKER_TWEET_DETAIL,
    "distinct_detail": DISTINCT_DETAIL,
    "ticker_mentions": TICKER_MENTIONS,
    "exact_ticker_mentions": EXACT_TICKER_MENTIONS,
    "ticker_select": TICKER_SELECT,
    "new_rows_only": NEW_ROWS_ONLY,
    "check_unique": CHECK_UNIQUE,
    "check_column_order": CHECK_COLUMN_ORDER,
    "check_column_types": CHECK_COLUMN_TYPES,
    "check_day_range": CHECK_DAY_RANGE,
    "quality_gate": QUALITY_GATE,
    "tick_range_report": TICK_RANGE_REPORT,
}


# ---------------------------------------------------------------------------
# Stores, files and streams

_DAY_SCORED = f"""day_scored AS (
  SELECT dp.*, sc.sentiment FROM day_posts dp JOIN scores sc ON sc.tweet_id = dp.id
)"""

_DAY_MINUTES = """day_sym AS (
  SELECT id, upper(s.text) AS sym FROM (SELECT id, unnest(entities.symbols) AS s FROM day_scored)
), day_hits AS (
  SELECT DISTINCT day_sym.id, w.ticker FROM day_sym JOIN watchlist w ON contains(day_sym.sym, w.ticker)
), day_minutes AS (
  SELECT h.ticker, date_trunc('minute', d.tweet_created_at) AS minute,
         count(*) FILTER (WHERE d.sentiment = 'positive') AS positive_count,
         count(*) FILTER (WHERE d.sentiment = 'negative') AS negative_count,
         count(*) FILTER (WHERE d.sentiment = 'neutral') AS neutral_count
  FROM day_hits h JOIN day_scored d USING (id) GROUP BY 1, 2
)"""

APPEND_SENTIMENT_MINUTES = _with(DAY_POSTS, SCORES, _DAY_SCORED, _DAY_MINUTES) + """
SELECT ticker, minute, positive_count, negative_count, neutral_count FROM minute_store
UNION ALL
SELECT * FROM day_minutes m
WHERE NOT EXISTS (SELECT 1 FROM minute_store s WHERE s.ticker = m.ticker AND s.minute = m.minute)
"""

BACKFILL_DAY = (_with(DAY_POSTS, SCORES, _DAY_SCORED, _DAY_MINUTES) + f"""
SELECT ticker, minute, positive_count, negative_count, neutral_count FROM minute_store
WHERE minute < {_local(DAY)} OR minute >= {_local(DAY_AFTER)}
UNION ALL
SELECT * FROM day_minutes
""").replace(DAY, "2024-03-05").replace(DAY_AFTER, "2024-03-06").replace(DAY_AFTER_NEXT, "2024-03-07")

APPEND_PRICE_MINUTES = f"""
WITH day_ticks AS (
  SELECT * FROM tick_landing
  WHERE {_ARRIVED_D_OR_NEXT}
    AND {_instant('"timestamp"')} >= {_local(DAY)} AND {_instant('"timestamp"')} < {_local(DAY_AFTER)}
    AND id IN (SELECT ticker FROM watchlist)
), day_minutes AS (
  SELECT id AS ticker, date_trunc('minute', {_instant('"timestamp"')}) AS minute, avg(price) AS price
  FROM day_ticks GROUP BY 1, 2
)
SELECT ticker, minute, price FROM price_store
UNION ALL
SELECT * FROM day_minutes m
WHERE NOT EXISTS (SELECT 1 FROM price_store s WHERE s.ticker = m.ticker AND s.minute = m.minute)
"""

STAGING_LOAD = _with(DAY_POSTS, SCORES) + f"""
SELECT 'ticks' AS table_name, DATE '{DAY}' AS day, (SELECT count(*) FROM ({PROCESS_TICKS})) AS rows
UNION ALL SELECT 'tweets', DATE '{DAY}', (SELECT count(*) FROM day_posts)
UNION ALL SELECT 'users', DATE '{DAY}', (SELECT count(*) FROM day_posts)
UNION ALL SELECT 'sentiments', DATE '{DAY}',
  (SELECT count(*) FROM day_posts dp JOIN scores sc ON sc.tweet_id = dp.id)
"""

CSV_DAY_SINK = PROCESS_TWEETS

ANALYTIC_SCAN = f"""
SELECT ticker, minute, timezone('{ZONE}', minute) AS local_minute, positive_count, negative_count,
       neutral_count, positive_count + negative_count + neutral_count AS total_count
FROM minute_store
"""

DASHBOARD_LOAD = f"""
SELECT coalesce(m.ticker, p.ticker) AS ticker, coalesce(m.minute, p.minute) AS minute,
       timezone('{ZONE}', coalesce(m.minute, p.minute)) AS local_minute,
       coalesce(m.positive_count, 0) AS positive_count, coalesce(m.negative_count, 0) AS negative_count,
       coalesce(m.neutral_count, 0) AS neutral_count, p.price
FROM minute_store m FULL OUTER JOIN price_store p ON m.ticker = p.ticker AND m.minute = p.minute
"""

LABEL_DISTRIBUTION = """
SELECT sentiment, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM labelled_posts WHERE text IS NOT NULL AND sentiment IS NOT NULL GROUP BY sentiment
"""

STREAM_SUBSCRIBE = "SELECT topic, topic_partition, topic_offset, value, arrived_at FROM feed_messages"

STREAM_LANDING = f"""
SELECT topic, CAST(timezone('{ZONE}', arrived_at) AS DATE) AS arrival_day, topic_partition, topic_offset, value
FROM feed_messages
"""

LAST_PER_SECOND = """
SELECT topic, arrival_second, topic_partition, topic_offset, value FROM (
  SELECT topic, date_trunc('second', arrived_at) AS arrival_second, topic_partition, topic_offset, value,
         row_number() OVER (PARTITION BY topic, date_trunc('second', arrived_at)
                            ORDER BY arrived_at DESC, topic_partition DESC, topic_offset DESC) AS rn
  FROM feed_messages
) WHERE rn = 1
"""

STREAMING_PRICE_MINUTES = f"""
SELECT id AS ticker, date_trunc('minute', {_instant('"timestamp"')}) AS minute, avg(price) AS price,
       count(*) AS ticks
FROM tick_landing
WHERE id IN (SELECT ticker FROM watchlist) AND "timestamp" IS NOT NULL AND price IS NOT NULL
  AND arrived_at <= {_instant('"timestamp"')} + INTERVAL 2 HOUR
GROUP BY 1, 2
"""

STREAMING_SENTIMENT_MINUTES = _with(KEPT, SCORES) + f""",
firsts AS (SELECT id, min(arrived_at) AS first_arrived_at FROM tweet_landing GROUP BY id),
posts AS (
  SELECT k.id AS tweet_id, {_parse('k.created_at')} AS tweet_created_at, k.entities.symbols AS symbols
  FROM kept k JOIN firsts f USING (id)
  WHERE {_parse('k.created_at')} IS NOT NULL
    AND f.first_arrived_at <= {_parse('k.created_at')} + INTERVAL 2 HOUR
    AND len(k.entities.symbols) > 0
),
""" + MENTIONS + ",\n" + SENTIMENT_MINUTES + "\nSELECT * FROM sm"

STREAM_TICK_FILTER = """
SELECT topic_partition, topic_offset, value ->> 'id' AS ticker, TRY_CAST(value ->> 'price' AS DOUBLE) AS price,
       TRY_CAST(value ->> 'timestamp' AS BIGINT) AS event_ms, arrived_at
FROM feed_messages
WHERE topic = 'price-ticks' AND json_valid(value) AND json_type(value) = 'OBJECT'
  AND (value ->> 'id') IN (SELECT ticker FROM watchlist)
"""

BY_JOB.update({
    "append_sentiment_minutes": APPEND_SENTIMENT_MINUTES,
    "append_price_minutes": APPEND_PRICE_MINUTES,
    "backfill_day": BACKFILL_DAY,
    "staging_load": STAGING_LOAD,
    "csv_day_sink": CSV_DAY_SINK,
    "analytic_scan": ANALYTIC_SCAN,
    "dashboard_load": DASHBOARD_LOAD,
    "label_distribution": LABEL_DISTRIBUTION,
    "stream_subscribe": STREAM_SUBSCRIBE,
    "stream_landing": STREAM_LANDING,
    "last_per_second": LAST_PER_SECOND,
    "streaming_price_minutes": STREAMING_PRICE_MINUTES,
    "streaming_sentiment_minutes": STREAMING_SENTIMENT_MINUTES,
    "stream_tick_filter": STREAM_TICK_FILTER,
})


def _symbols_json(symbols: str) -> str:
    # Compact JSON of the list; fields that are null are left out of their object.
    return (f"regexp_replace(regexp_replace(to_json({symbols})::VARCHAR, '\"indices\":null,?', '', 'g'), "
            f"',?\"text\":null', '', 'g')")


ARRAY_TO_TEXT = f"""
SELECT id AS tweet_id, arrived_at, {_symbols_json('entities.symbols')} AS symbols_text FROM tweet_landing
"""

CONVERT_LANDING_DAY = f"""
SELECT id AS tweet_id, "user".id AS user_id, created_at AS tweet_created_at, source AS tweet_source,
       retweet_count AS tweet_retweet_count, favorite_count AS tweet_favorite_count, text AS tweet_text,
       extended_tweet.full_text AS tweet_full_text, {_symbols_json('entities.symbols')} AS symbols
FROM tweet_landing WHERE {_ARRIVED_D}
"""

CSV_DAY_SCAN = CONVERT_LANDING_DAY

_INNER = """(CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value
             WHEN json_valid(value) AND json_type(value) = 'VARCHAR' AND json_valid(value ->> '$')
                  AND json_type(value ->> '$') = 'OBJECT' THEN value ->> '$' END)"""

STREAM_DECODE = f"""
WITH m AS (SELECT *, {_INNER} AS obj FROM feed_messages)
SELECT topic, topic_partition, topic_offset,
       CASE WHEN topic = 'social-posts' THEN TRY_CAST(obj ->> 'id' AS BIGINT) END AS post_id,
       CASE WHEN topic = 'social-posts' THEN obj ->> 'created_at' END AS post_created_at,
       CASE WHEN topic = 'social-posts' THEN obj ->> 'text' END AS post_text,
       CASE WHEN topic = 'social-posts' THEN obj -> 'extended_tweet' ->> 'full_text' END AS post_full_text,
       CASE WHEN topic = 'price-ticks' THEN obj ->> 'id' END AS tick_symbol,
       CASE WHEN topic = 'price-ticks' THEN TRY_CAST(obj ->> 'price' AS DOUBLE) END AS tick_price,
       CASE WHEN topic = 'price-ticks' THEN TRY_CAST(obj ->> 'timestamp' AS BIGINT) END AS tick_ms
FROM m WHERE obj IS NOT NULL
"""

STREAM_CASHTAG_FILTER = f"""
WITH m AS (SELECT *, {_INNER} AS obj FROM feed_messages WHERE topic = 'social-posts'),
t AS (
  SELECT *, list_transform(regexp_extract_all(coalesce(obj -> 'extended_tweet' ->> 'full_text', obj ->> 'text'),
                                              '\\$([\\p{{L}}\\p{{N}}_]+)', 1), lambda x: upper(x)) AS tags
  FROM m WHERE obj IS NOT NULL
)
SELECT topic, topic_partition, topic_offset FROM t
WHERE contains(obj, 'symbols') AND list_has_any(tags, (SELECT list(upper(ticker)) FROM watchlist))
"""

JSON_DAY_SCAN = f"""
WITH lines AS (
  SELECT value FROM feed_messages
  WHERE topic = 'price-ticks' AND value IS NOT NULL AND value <> '' AND {_ARRIVED_D}
), parsed AS (
  SELECT value, json_valid(value) AND json_type(value) = 'OBJECT' AS is_object FROM lines
)
SELECT CASE WHEN is_object THEN value ->> 'id' END AS id,
       CASE WHEN is_object THEN TRY_CAST(value ->> 'price' AS DOUBLE) END AS price,
       CASE WHEN is_object THEN TRY_CAST(value ->> 'timestamp' AS BIGINT) END AS "timestamp",
       CASE WHEN is_object THEN TRY_CAST(value ->> 'changePercent' AS DOUBLE) END AS changePercent,
       CASE WHEN is_object THEN TRY_CAST(value ->> 'dayVolume' AS BIGINT) END AS dayVolume,
       CASE WHEN is_object THEN TRY_CAST(value ->> 'change' AS DOUBLE) END AS change,
       CASE WHEN is_object THEN NULL ELSE value END AS corrupt_record
FROM parsed
"""

def _detail_by_day(first: str, last: str, scored: bool) -> str:
    """Detail rows each night from ``first`` to ``last`` adds: (d, ticker, post, name, text, label).

    A night's posts are the kept copies of the arrivals of d and d+1 created on d with a symbol;
    an author's names at d are those of the author's posts of nights up to d.
    """
    label = "sc.sentiment" if scored else "CAST(NULL AS VARCHAR)"
    score_join = "JOIN scores sc ON sc.tweet_id = dp.id" if scored else ""
    return f"""days AS (
  SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY) g(d)
), win AS (
  SELECT days.d, t.* FROM days JOIN tweet_landing t
    ON t.arrived_at >= timezone('{ZONE}', days.d::TIMESTAMP)
   AND t.arrived_at < timezone('{ZONE}', (days.d + 2)::TIMESTAMP)
), win_kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY d, id ORDER BY arrived_at DESC) AS rn FROM win) WHERE rn = 1
), dp AS (
  SELECT d, id, {_parse('created_at')} AS ts, "user".id AS uid, "user".name AS uname,
         coalesce(extended_tweet.full_text, text) AS tweet_text, entities.symbols AS symbols
  FROM win_kept
  WHERE {_parse('created_at')} >= timezone('{ZONE}', d::TIMESTAMP)
    AND {_parse('created_at')} < timezone('{ZONE}', (d + 1)::TIMESTAMP)
    AND len(entities.symbols) > 0
), names_upto AS (
  SELECT DISTINCT days.d, dp.uid, dp.uname FROM days JOIN dp ON dp.d <= days.d
), hits AS (
  SELECT DISTINCT x.d, x.id, w.ticker
  FROM (SELECT d, id, upper(unnest(symbols).text) AS sym FROM dp) x JOIN watchlist w ON contains(x.sym, w.ticker)
), nightly_detail AS (
  SELECT DISTINCT dp.d, h.ticker, dp.ts AS tweet_created_at, dp.id AS tweet_id, n.uname AS user_name,
         dp.tweet_text, {label} AS sentiment
  FROM hits h JOIN dp ON dp.d = h.d AND dp.id = h.id
  {score_join}
  JOIN names_upto n ON n.d = dp.d AND n.uid = dp.uid
)"""


APPEND_TICKER_TWEETS = _with(SCORES, _detail_by_day("2024-03-04", "2024-03-15", scored=True)) + """
SELECT ticker, tweet_created_at, tweet_id, user_name, tweet_text, sentiment FROM nightly_detail
"""

_NEW_DAY_MINUTES = """new_minutes AS (
  SELECT DISTINCT w.ticker, date_trunc('minute', x.tweet_created_at) AS minute
  FROM (SELECT tweet_created_at, upper(unnest(entities.symbols).text) AS sym FROM day_posts) x
  JOIN watchlist w ON contains(x.sym, w.ticker)
  WHERE NOT EXISTS (SELECT 1 FROM minute_store s WHERE s.ticker = w.ticker
                    AND s.minute = date_trunc('minute', x.tweet_created_at))
)"""

DAILY_RUN = _with(DAY_POSTS, _NEW_DAY_MINUTES, _detail_by_day("2024-03-04", DAY, scored=False)) + f"""
SELECT 'ticks' AS table_name, (SELECT count(*) FROM ({PROCESS_TICKS})) AS rows
UNION ALL SELECT 'tweets', (SELECT count(*) FROM day_posts)
UNION ALL SELECT 'users', (SELECT count(*) FROM day_posts)
UNION ALL SELECT 'sentiments', (SELECT count(*) FROM day_posts)
UNION ALL SELECT 'sentiment_minutes', (SELECT count(*) FROM new_minutes)
UNION ALL SELECT 'price_minutes', (SELECT count(*) FROM ({APPEND_PRICE_MINUTES}) a
                                   WHERE NOT EXISTS (SELECT 1 FROM price_store s
                                                     WHERE s.ticker = a.ticker AND s.minute = a.minute))
UNION ALL SELECT 'ticker_tweets', (SELECT count(*) FROM nightly_detail WHERE d = DATE '{DAY}')
"""

BY_JOB.update({
    "array_to_text": ARRAY_TO_TEXT,
    "convert_landing_day": CONVERT_LANDING_DAY,
    "csv_day_scan": CSV_DAY_SCAN,
    "stream_decode": STREAM_DECODE,
    "stream_cashtag_filter": STREAM_CASHTAG_FILTER,
    "json_day_scan": JSON_DAY_SCAN,
    "append_ticker_tweets": APPEND_TICKER_TWEETS,
    "daily_run": DAILY_RUN,
})


AUTHOR_RENAMES = _with(KEPT) + f"""
SELECT "user".id AS user_id, count(DISTINCT "user".name) AS names,
       min({_parse('created_at')}) AS first_seen, max({_parse('created_at')}) AS last_seen
FROM kept
WHERE {_parse('created_at')} IS NOT NULL AND "user".id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT "user".name) > 1
"""

TICKER_ACTIVITY_HOURS = _with(KEPT) + f""",
timed AS (
  SELECT id, {_parse('created_at')} AS ts, entities.symbols AS symbols FROM kept
  WHERE {_parse('created_at')} IS NOT NULL
), hits AS (
  SELECT DISTINCT x.id, x.ts, w.ticker
  FROM (SELECT id, ts, upper(unnest(symbols).text) AS sym FROM timed) x JOIN watchlist w ON contains(x.sym, w.ticker)
), post_hours AS (
  SELECT ticker, CAST(hour(timezone('{ZONE}', ts)) AS INTEGER) AS hour, count(*) AS posts FROM hits GROUP BY 1, 2
), tick_hours AS (
  SELECT id AS ticker, CAST(hour(timezone('{ZONE}', {_instant('"timestamp"')})) AS INTEGER) AS hour,
         count(*) AS ticks
  FROM tick_landing WHERE id IN (SELECT ticker FROM watchlist) AND "timestamp" IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(p.ticker, t.ticker) AS ticker, coalesce(p.hour, t.hour) AS hour,
       coalesce(p.posts, 0) AS posts, coalesce(t.ticks, 0) AS ticks
FROM post_hours p FULL OUTER JOIN tick_hours t ON p.ticker = t.ticker AND p.hour = t.hour
"""

BY_JOB.update({
    "author_renames": AUTHOR_RENAMES,
    "ticker_activity_hours": TICKER_ACTIVITY_HOURS,
})


SENTIMENT_VS_RETURN = _with(*_ANALYTIC, SENTIMENT_MINUTES, PRICE_MINUTES) + """
SELECT s.ticker, s.minute, s.positive_count - s.negative_count AS net_sentiment,
       s.positive_count + s.negative_count + s.neutral_count AS posts,
       p.price, a.price AS price_after, a.price - p.price AS price_change
FROM sm s
LEFT JOIN pm p ON p.ticker = s.ticker AND p.minute = s.minute
LEFT JOIN pm a ON a.ticker = s.ticker AND a.minute = s.minute + INTERVAL 5 MINUTE
"""

BY_JOB["sentiment_vs_return"] = SENTIMENT_VS_RETURN


# ---------------------------------------------------------------------------
# Dashboard, reports and the feed's clean posts

def _date(c: str) -> str:
    return f"CAST(timezone('{ZONE}', {c}) AS DATE)"


LIVE_DASHBOARD = f"""
WITH live_counts AS ({STREAMING_SENTIMENT_MINUTES}), live_prices AS ({STREAMING_PRICE_MINUTES}),
counts AS (
  SELECT ticker, minute, positive_count, negative_count, neutral_count, false AS live FROM minute_store
  UNION ALL SELECT *, true FROM live_counts
  WHERE {_date('minute')} NOT IN (SELECT {_date('minute')} FROM minute_store)
), prices AS (
  SELECT ticker, minute, price, false AS live FROM price_store
  UNION ALL SELECT ticker, minute, price, true FROM live_prices
  WHERE {_date('minute')} NOT IN (SELECT {_date('minute')} FROM price_store)
)
SELECT ticker, minute, coalesce(positive_count, 0) AS positive_count, coalesce(negative_count, 0) AS negative_count,
       coalesce(neutral_count, 0) AS neutral_count, price, coalesce(c.live, false) OR coalesce(p.live, false) AS provisional
FROM counts c FULL OUTER JOIN prices p USING (ticker, minute)
"""

DAILY_TICKER_REPORT = _with(*_ANALYTIC, SENTIMENT_MINUTES) + f""",
ticks AS (
  SELECT id AS ticker, {_date(_instant('"timestamp"'))} AS day, "timestamp" AS ms, arrived_at, price FROM tick_landing
  WHERE id IN (SELECT ticker FROM watchlist) AND "timestamp" IS NOT NULL AND price > 0 AND isfinite(price)
), prices AS (
  SELECT day, ticker, first(price ORDER BY ms, arrived_at, price DESC) AS open_price, max(price) AS high_price,
         min(price) AS low_price, last(price ORDER BY ms, arrived_at, price) AS close_price
  FROM ticks GROUP BY ALL
), moods AS (
  SELECT {_date('minute')} AS day, ticker, sum(positive_count) AS positive_count, sum(negative_count) AS negative_count,
         sum(neutral_count) AS neutral_count
  FROM sm GROUP BY ALL
), changes AS (
  SELECT *, close_price - lag(close_price) OVER (PARTITION BY ticker ORDER BY day) AS close_change FROM prices
)
SELECT day, ticker, open_price, high_price, low_price, close_price, close_change,
       coalesce(positive_count, 0)::BIGINT AS positive_count, coalesce(negative_count, 0)::BIGINT AS negative_count,
       coalesce(neutral_count, 0)::BIGINT AS neutral_count
FROM changes FULL OUTER JOIN moods USING (day, ticker)
"""

AUDIT_STORED_MINUTES = f"""
WITH nights AS (
  SELECT *, unnest([arrival, arrival - 1]) AS day FROM (SELECT *, {_date('arrived_at')} AS arrival FROM tweet_landing)
), night_kept AS (
  SELECT * FROM nights QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY arrived_at DESC) = 1
), posts AS (
  SELECT id AS tweet_id, {_parse('created_at')} AS tweet_created_at, entities.symbols AS symbols FROM night_kept
  WHERE {_date(_parse('created_at'))} = day AND len(entities.symbols) > 0
),
""" + ",\n".join((SCORES, MENTIONS, SENTIMENT_MINUTES)) + f""",
pm AS (
  SELECT id AS ticker, date_trunc('minute', {_instant('"timestamp"')}) AS minute, avg(price) AS price FROM tick_landing
  WHERE id IN (SELECT ticker FROM watchlist)
    AND {_date('arrived_at')} - {_date(_instant('"timestamp"'))} BETWEEN 0 AND 1
  GROUP BY 1, 2
), compared AS (
  SELECT 'minute_store' AS table_name, ticker, minute, s.positive_count IS NOT NULL AS stored, sm.positive_count IS NOT NULL AS computed,
         s.positive_count = sm.positive_count AND s.negative_count = sm.negative_count AND s.neutral_count = sm.neutral_count AS same
  FROM minute_store s FULL OUTER JOIN sm USING (ticker, minute)
  UNION ALL
  SELECT 'price_store', ticker, minute, s.found IS NOT NULL, pm.found IS NOT NULL, abs(s.price - pm.price) <= 0.000001
  FROM (SELECT *, true AS found FROM price_store) s FULL OUTER JOIN (SELECT *, true AS found FROM pm) pm USING (ticker, minute)
)
SELECT table_name, {_date('minute')} AS day, ticker, count(*) FILTER (stored AND computed AND coalesce(same, false)) AS matching,
       count(*) FILTER (stored AND computed AND NOT coalesce(same, false)) AS differing,
       count(*) FILTER (NOT stored) AS missing, count(*) FILTER (NOT computed) AS unfounded
FROM compared GROUP BY ALL
"""

NIGHTLY_FROM_FEED = f"""
WITH decoded AS (
  SELECT *, {_INNER} AS post, {_date('arrived_at')} AS arrival FROM feed_messages WHERE topic = 'social-posts'
), nights AS (
  SELECT *, TRY_CAST(post ->> 'id' AS BIGINT) AS id, post ->> 'created_at' AS created_at, post ->> 'source' AS source,
         unnest([arrival, arrival - 1]) AS day
  FROM decoded WHERE post IS NOT NULL AND TRY_CAST(post ->> 'id' AS BIGINT) IS NOT NULL
), kept AS (
  SELECT * FROM nights
  QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY arrived_at DESC, topic_partition DESC, topic_offset DESC) = 1
)
SELECT day, id AS tweet_id, TRY_CAST(post -> 'user' ->> 'id' AS BIGINT) AS user_id, {_parse('created_at')} AS tweet_created_at,
       regexp_extract(source, '(?s)>(.*)<', 1) AS tweet_source, TRY_CAST(post ->> 'retweet_count' AS BIGINT) AS tweet_retweet_count,
       TRY_CAST(post ->> 'favorite_count' AS BIGINT) AS tweet_favorite_count,
       coalesce(post -> 'extended_tweet' ->> 'full_text', post ->> 'text') AS tweet_text,
       array_to_string(list_transform(json_extract_string(post, '$.entities.symbols[*].text'), lambda s: upper(s)), ',') AS ticker_ids
FROM kept
WHERE {_date(_parse('created_at'))} = day AND json_array_length(post, '$.entities.symbols') > 0
"""

BY_REPORT = {
    "live_dashboard": LIVE_DASHBOARD,
    "daily_ticker_report": DAILY_TICKER_REPORT,
    "audit_stored_minutes": AUDIT_STORED_MINUTES,
    "nightly_from_feed": NIGHTLY_FROM_FEED,
}
