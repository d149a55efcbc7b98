"""Ready-to-run jobs over a folder of stored tables.

Every function here takes a session and the folder holding the input
tables (``tweet_landing``, ``tweet_scores``, ``tick_landing``,
``feed_messages``, ``labelled_posts``, ``watchlist``, ``emoji_names``,
``minute_store``, ``price_store``) and returns a DataFrame.  Parameters
have the defaults a nightly or dashboard run uses; the day-level jobs take
the business day as an argument.
"""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_pulse import DEFAULT_ZONE
from market_pulse.functions import text as TX
from market_pulse.functions import times as TM
from market_pulse.operators import analytics as A
from market_pulse.operators import posts as P
from market_pulse.operators import serving as S
from market_pulse.sources.tables import read_table, spread

# The day the day-level jobs process when none is given: a Sunday on which
# the clocks move forward, so the day has 23 hours.
DEFAULT_DAY = dt.date(2024, 3, 10)


# Landed fact tables; lookup tables and stores are read as they are.
FACT_TABLES = {"tweet_landing", "tweet_scores", "tick_landing", "feed_messages", "labelled_posts"}


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    df = read_table(spark, root, name)
    return spread(df) if name in FACT_TABLES else df


def _detail(spark: SparkSession, root: str, with_text: bool = True) -> DataFrame:
    return A.ticker_tweet_detail(_t(spark, root, "tweet_landing"), _t(spark, root, "tweet_scores"),
                                 _t(spark, root, "watchlist"), with_text)


def _sentiment_minutes(spark: SparkSession, root: str) -> DataFrame:
    return A.sentiment_per_minute(_t(spark, root, "tweet_landing"), _t(spark, root, "tweet_scores"),
                                  _t(spark, root, "watchlist"))


def _price_minutes(spark: SparkSession, root: str) -> DataFrame:
    return A.price_per_minute(_t(spark, root, "tick_landing"), _t(spark, root, "watchlist"))


# ---------------------------------------------------------------------------
# Analytic tables

def sentiment_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Positive, negative and neutral post counts per watched ticker and minute."""
    return _sentiment_minutes(spark, root)


def price_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Mean price per watched ticker and minute."""
    return _price_minutes(spark, root)


def ticker_tweet_detail(spark: SparkSession, root: str) -> DataFrame:
    """Each watched ticker's scored posts with author name, text and sentiment."""
    return _detail(spark, root)


def distinct_detail(spark: SparkSession, root: str) -> DataFrame:
    """Distinct detail rows over landed posts joined to their scores."""
    return A.distinct_detail(_t(spark, root, "tweet_landing"), _t(spark, root, "tweet_scores"))


def tweet_sentiment_join(spark: SparkSession, root: str) -> DataFrame:
    """Each kept post with its latest sentiment label."""
    return A.tweet_sentiments(_t(spark, root, "tweet_landing"), _t(spark, root, "tweet_scores"))


def new_rows_only(spark: SparkSession, root: str) -> DataFrame:
    """Computed sentiment minutes not yet present in the stored minute table."""
    return A.new_rows_only(_sentiment_minutes(spark, root), _t(spark, root, "minute_store"))


# ---------------------------------------------------------------------------
# Dashboard queries

def sentiment_price_timeline(spark: SparkSession, root: str, tickers: list[str] | None = None,
                             start=None, end=None) -> DataFrame:
    """Sentiment counts beside mean price per minute for chosen tickers and range."""
    tickers = tickers or ["ORBQ"]
    return S.sentiment_price_timeline(_sentiment_minutes(spark, root), _price_minutes(spark, root),
                                      tickers, start, end)


def sentiment_share(spark: SparkSession, root: str, tickers: list[str] | None = None,
                    start=None, end=None) -> DataFrame:
    """Per-sentiment sums, shares and total (thousands) for chosen tickers and range."""
    tickers = tickers or ["ORBQ"]
    return S.sentiment_share(_sentiment_minutes(spark, root), tickers, start, end)


def collected_counts(spark: SparkSession, root: str) -> DataFrame:
    """Detail rows and price minutes over all watched tickers."""
    return S.collected_counts(_detail(spark, root, with_text=False), _price_minutes(spark, root))


def unique_authors(spark: SparkSession, root: str, tickers: list[str] | None = None) -> DataFrame:
    """Distinct author names over the detail rows of the chosen tickers."""
    return S.unique_authors(_detail(spark, root, with_text=False), tickers)


def authors_union(spark: SparkSession, root: str, tickers: list[str] | None = None) -> DataFrame:
    """Distinct union of the author names of the chosen tickers."""
    return S.authors_union(_detail(spark, root, with_text=False), tickers)


def approx_unique_authors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct authors per watched ticker and business day."""
    posts = P.kept_posts(_t(spark, root, "tweet_landing"), with_text=False).where(
        F.col("tweet_created_at").isNotNull())
    mentions = P.mentions_by_symbol(posts, _t(spark, root, "watchlist"))
    return S.approx_unique_authors(mentions)


def tweet_page(spark: SparkSession, root: str, ticker: str = "ORBQ", start=None, end=None,
               page: int = 0) -> DataFrame:
    """One page of five detail rows of a ticker in time order."""
    return S.detail_page(_detail(spark, root), ticker, start, end, page)


def time_range_slice(spark: SparkSession, root: str, ticker: str = "ORBQ", start=None, end=None) -> DataFrame:
    """A ticker's detail rows within a time range, both ends included."""
    return S.detail_slice(_detail(spark, root), ticker, start, end)


def order_by_time(spark: SparkSession, root: str) -> DataFrame:
    """All ticks numbered in event-time order with a full tie order."""
    return S.ticks_in_time_order(_t(spark, root, "tick_landing"))


def ticker_select(spark: SparkSession, root: str, tickers: list[str] | None = None) -> DataFrame:
    """Ticks of the chosen symbols (default: the watchlist) by exact match."""
    ticks = _t(spark, root, "tick_landing")
    if tickers is not None:
        return S.ticker_select(ticks, tickers)
    watched = _t(spark, root, "watchlist").select(F.col("ticker").alias("id"))
    return ticks.join(watched, "id", "left_semi")


# ---------------------------------------------------------------------------
# Post and tick transforms

def tick_project(spark: SparkSession, root: str) -> DataFrame:
    """The six tick fields the jobs use, two renamed to the warehouse spelling."""
    from market_pulse.plans.nightly import project_ticks
    return project_ticks(_t(spark, root, "tick_landing"))


def tweet_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Landed posts flattened to sixteen post and author columns."""
    return P.flatten_posts(_t(spark, root, "tweet_landing"))


def tweet_user_split(spark: SparkSession, root: str) -> DataFrame:
    """Store the post side and the author side of flat posts; return the author side."""
    from market_pulse.session import new_work_dir
    out = new_work_dir(spark, "split-posts")
    posts, authors = P.split_posts_authors(P.flatten_posts(_t(spark, root, "tweet_landing")))
    posts.write.parquet(f"{out}/posts")
    authors.write.parquet(f"{out}/authors")
    return spark.read.schema(authors.schema).parquet(f"{out}/authors")


def tweets_with_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows naming at least one symbol, with their ticker list."""
    return P.posts_with_tickers(_t(spark, root, "tweet_landing"))


def authors_with_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Author rows of authors who named a symbol at least once."""
    return P.authors_with_tickers(_t(spark, root, "tweet_landing"))


def author_per_tweet(spark: SparkSession, root: str) -> DataFrame:
    """One author profile per post, from the kept copy."""
    return P.author_per_post(_t(spark, root, "tweet_landing"))


def dedup_tweets(spark: SparkSession, root: str) -> DataFrame:
    """One row per post id from the copy that landed last."""
    return P.dedup_posts(_t(spark, root, "tweet_landing"))


def ticker_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Watched tickers found in each kept post's ticker list, ignoring case."""
    kept = P.kept_posts(_t(spark, root, "tweet_landing"), with_text=False, with_user=False).select(
        "tweet_id", "ticker_ids")
    return P.mentions_in_list(kept, _t(spark, root, "watchlist")).select("tweet_id", "ticker")


def exact_ticker_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Watched tickers each kept post names exactly."""
    kept = P.kept_posts(_t(spark, root, "tweet_landing"), with_text=False, with_user=False).select(
        "tweet_id", "symbols")
    return P.exact_mentions(kept, _t(spark, root, "watchlist")).select("tweet_id", "ticker")


def epoch_to_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Tick epoch milliseconds as instants cut to the second."""
    return _t(spark, root, "tick_landing").select(
        "id", "timestamp", TM.epoch_millis_to_second("timestamp").alias("datetime"))


def parse_created_at(spark: SparkSession, root: str) -> DataFrame:
    """Post and author creation times parsed into instants."""
    return _t(spark, root, "tweet_landing").select(
        F.col("id").alias("tweet_id"), "arrived_at",
        TM.parse_feed_time("created_at").alias("tweet_created_at"),
        TM.parse_feed_time("user.created_at").alias("user_created_at"))


def source_name(spark: SparkSession, root: str) -> DataFrame:
    """Client name taken from the HTML anchor of each post's source."""
    return _t(spark, root, "tweet_landing").select(
        F.col("id").alias("tweet_id"), "arrived_at", TX.source_name("source").alias("tweet_source"))


def full_text(spark: SparkSession, root: str) -> DataFrame:
    """Each post's whole text."""
    return _t(spark, root, "tweet_landing").select(
        F.col("id").alias("tweet_id"), "arrived_at",
        TX.full_text("extended_tweet.full_text", "text").alias("tweet_text"))


def array_to_text(spark: SparkSession, root: str) -> DataFrame:
    """Each post's symbol list as compact JSON text."""
    return _t(spark, root, "tweet_landing").select(
        F.col("id").alias("tweet_id"), "arrived_at", TX.symbols_to_json("entities.symbols").alias("symbols_text"))


def extract_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Each post's upper-case comma-separated ticker list."""
    return _t(spark, root, "tweet_landing").select(
        F.col("id").alias("tweet_id"), "arrived_at", TX.ticker_list("entities.symbols").alias("ticker_ids"))


def describe_emoji(spark: SparkSession, root: str) -> DataFrame:
    """Post text with each emoji replaced by its description."""
    lookup = TX.emoji_lookup(_t(spark, root, "emoji_names"))
    return _t(spark, root, "tweet_landing").select(
        F.col("id").alias("tweet_id"), "arrived_at",
        TX.describe_emoji(TX.full_text("extended_tweet.full_text", "text"), lookup).alias("described"))


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Post text cleaned for the sentiment model."""
    lookup = TX.emoji_lookup(_t(spark, root, "emoji_names"))
    return _t(spark, root, "tweet_landing").select(
        F.col("id").alias("tweet_id"), "arrived_at",
        TX.clean_text(TX.full_text("extended_tweet.full_text", "text"), lookup).alias("cleaned"))


def minute_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Tick times as instants and the start of their minute."""
    return _t(spark, root, "tick_landing").select(
        "id", "timestamp", TM.epoch_millis_to_instant("timestamp").alias("event_at"),
        TM.epoch_millis_minute("timestamp").alias("minute"))


def business_day(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each post's business day of arrival, its text parts, the day before and its bounds."""
    cols = TM.business_day_columns("arrived_at", zone)
    return _t(spark, root, "tweet_landing").select(
        F.col("id").alias("tweet_id"), "arrived_at", *[c.alias(n) for n, c in cols.items()])


def day_filter(spark: SparkSession, root: str, day=dt.date(2024, 3, 10), zone: str = DEFAULT_ZONE) -> DataFrame:
    """Ticks timed within one business day (23, 24 or 25 hours long)."""
    bounds = TM.day_bounds(day, zone)
    return _t(spark, root, "tick_landing").where(TM.epoch_millis_within("timestamp", bounds))


# ---------------------------------------------------------------------------
# Nightly cleaning for one business day

def _stored_day(spark: SparkSession, rows: DataFrame, table: str, day, store_root: str | None) -> DataFrame:
    """Write a clean table's day D under ``store_root`` (by default a new folder), replacing it, and read it back."""
    from market_pulse.schemas import CONTRACTS
    from market_pulse.session import new_work_dir
    from market_pulse.sources import store as ST
    path = f"{store_root or new_work_dir(spark, 'clean')}/{table}"
    ST.write_day(rows, path, day)
    return ST.read_day(spark, path, day, CONTRACTS[table]).drop("day")


def process_ticks(spark: SparkSession, root: str, day=DEFAULT_DAY, store_root: str | None = None) -> DataFrame:
    """Store and return the day's clean tick table; the number of ticks left out is logged."""
    import logging

    from market_pulse.plans import nightly as N
    ticks = _t(spark, root, "tick_landing")
    left_out = N.tick_range_report(ticks, day).agg(F.sum("left_out")).first()[0] or 0
    logging.getLogger(__name__).info("%s: %d landed ticks left out as outside the day", day, left_out)
    return _stored_day(spark, N.process_ticks(ticks, day), "ticks", day, store_root)


def process_tweets(spark: SparkSession, root: str, day=DEFAULT_DAY, store_root: str | None = None) -> DataFrame:
    """Store and return the day's clean post table."""
    from market_pulse.plans import nightly as N
    return _stored_day(spark, N.process_tweets(_t(spark, root, "tweet_landing"), day), "tweets", day, store_root)


def process_users(spark: SparkSession, root: str, day=DEFAULT_DAY, store_root: str | None = None) -> DataFrame:
    """Store and return the day's clean author table."""
    from market_pulse.plans import nightly as N
    return _stored_day(spark, N.process_users(_t(spark, root, "tweet_landing"), day), "users", day, store_root)


def tick_range_report(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """Per symbol, ticks kept for the day and ticks left out."""
    from market_pulse.plans import nightly as N
    return N.tick_range_report(_t(spark, root, "tick_landing"), day)


def late_tweet_recovery(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """Posts of a day whose every copy landed after that day."""
    from market_pulse.plans import nightly as N
    return N.late_posts(_t(spark, root, "tweet_landing"), day)


def day_sentiments(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """Stored labels of the day's posts: (tweet_id, sentiment) of the latest score."""
    from market_pulse.plans import nightly as N
    posts = N.process_tweets(_t(spark, root, "tweet_landing"), day).select("tweet_id")
    return A.attach_sentiment(posts, _t(spark, root, "tweet_scores")).select("tweet_id", "sentiment")


def _clean_tables(spark: SparkSession, root: str, posts: DataFrame, day) -> dict[str, DataFrame]:
    """The four clean tables of a day from its surviving posts."""
    from market_pulse.plans import nightly as N
    tweets = N.tweets_table(posts)
    return {
        "ticks": N.process_ticks(_t(spark, root, "tick_landing"), day),
        "tweets": tweets,
        "users": N.users_table(posts),
        "sentiments": A.attach_sentiment(tweets.select("tweet_id"), _t(spark, root, "tweet_scores"))
        .select("tweet_id", "sentiment"),
    }


def _day_tables(spark: SparkSession, root: str, day) -> dict[str, DataFrame]:
    from market_pulse.plans import nightly as N
    return _clean_tables(spark, root, N.day_posts(_t(spark, root, "tweet_landing"), day), day)


@contextmanager
def _checked_day(spark: SparkSession, root: str, day, zone: str = DEFAULT_ZONE):
    """A day's surviving posts and clean tables after the quality gate, deduplicated once for all that follows."""
    from market_pulse.operators import quality as Q
    from market_pulse.plans import nightly as N
    from market_pulse.schemas import CONTRACTS
    posts = N.day_posts(_t(spark, root, "tweet_landing"), day).persist()
    tables = _clean_tables(spark, root, posts, day)
    tables["sentiments"].persist()
    try:
        Q.enforce(Q.quality_report(spark, tables, CONTRACTS, day, zone))
        yield posts, tables
    finally:
        tables["sentiments"].unpersist()
        posts.unpersist()


# ---------------------------------------------------------------------------
# Quality checks

def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Key uniqueness of landed posts, scores and labelled text (two nulls repeat)."""
    from market_pulse.operators import quality as Q
    return (Q.check_unique(_t(spark, root, "tweet_landing"), "tweet_landing", "id")
            .unionByName(Q.check_unique(_t(spark, root, "tweet_scores"), "tweet_scores", "tweet_id"))
            .unionByName(Q.check_unique(_t(spark, root, "labelled_posts"), "labelled_posts", "id")))


def check_column_order(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """Column lists of the day's four clean tables against their contracts."""
    from market_pulse.operators import quality as Q
    from market_pulse.schemas import CONTRACTS
    return Q.schema_report(spark, _day_tables(spark, root, day), CONTRACTS, "column_order")


def check_column_types(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """Column types of the day's four clean tables against their contracts."""
    from market_pulse.operators import quality as Q
    from market_pulse.schemas import CONTRACTS
    return Q.schema_report(spark, _day_tables(spark, root, day), CONTRACTS, "column_types")


def check_day_range(spark: SparkSession, root: str, day=DEFAULT_DAY, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Event times of the ticks and posts that arrived on day D, against day D."""
    from market_pulse.operators import quality as Q
    from market_pulse.plans import nightly as N
    ticks = N.arrived_for_day(_t(spark, root, "tick_landing"), day, zone, days=1).select(
        TM.epoch_millis_to_instant("timestamp").alias("t"))
    posts = N.arrived_for_day(_t(spark, root, "tweet_landing"), day, zone, days=1).select(
        TM.parse_feed_time("created_at").alias("t"))
    return (Q.day_range(ticks, "ticks", "t", day, zone)
            .unionByName(Q.day_range(posts, "posts", "t", day, zone)))


def quality_gate(spark: SparkSession, root: str, day=DEFAULT_DAY, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Every check of the day's clean tables; raises when any fails."""
    from market_pulse.operators import quality as Q
    from market_pulse.schemas import CONTRACTS
    report = Q.quality_report(spark, _day_tables(spark, root, day), CONTRACTS, day, zone)
    rows = Q.enforce(report)
    return spark.createDataFrame(rows, Q.REPORT)


# ---------------------------------------------------------------------------
# Stores: appends, staging, backfill

def _day_post_rows(landing: DataFrame, day) -> DataFrame:
    """The day's surviving posts in the shape the analytic operators take."""
    from market_pulse.plans import nightly as N
    from market_pulse.plans import pipeline as PL
    return PL.analytic_posts(N.day_posts(landing, day))


def _day_price_minutes(ticks: DataFrame, watchlist: DataFrame, day, zone: str = DEFAULT_ZONE) -> DataFrame:
    from market_pulse.plans import pipeline as PL
    return PL.day_price_minutes(ticks, watchlist, day, zone)


def _seeded_store(spark: SparkSession, root: str, source: str, purpose: str) -> str:
    from market_pulse.session import new_work_dir
    from market_pulse.sources import store as ST
    path = f"{new_work_dir(spark, purpose)}/{source}"
    ST.create_store(_t(spark, root, source), path)
    return path


def append_sentiment_minutes(spark: SparkSession, root: str, day=DEFAULT_DAY, runs: int = 2) -> DataFrame:
    """Add day D's new sentiment minutes to the stored minute table (run ``runs`` times).

    Raises, and stores nothing, when the day's clean tables fail a quality check.
    """
    from market_pulse.plans import pipeline as PL
    from market_pulse.schemas import SENTIMENT_MINUTES
    from market_pulse.sources import store as ST
    with _checked_day(spark, root, day) as (posts, _):
        path = _seeded_store(spark, root, "minute_store", "append-sentiment")
        for _ in range(runs):
            computed = A.count_sentiments(A.scored_mentions(PL.analytic_posts(posts), _t(spark, root, "tweet_scores"),
                                                            _t(spark, root, "watchlist")))
            ST.append_new(spark, computed, path, ["ticker", "minute"], day, SENTIMENT_MINUTES, key_has_day=True)
    return ST.read_store(spark, path, SENTIMENT_MINUTES).drop("day")


def append_price_minutes(spark: SparkSession, root: str, day=DEFAULT_DAY, runs: int = 2) -> DataFrame:
    """Add day D's new mean price minutes to the stored price table (run ``runs`` times)."""
    from market_pulse.schemas import PRICE_MINUTES
    from market_pulse.sources import store as ST
    path = _seeded_store(spark, root, "price_store", "append-price")
    for _ in range(runs):
        computed = _day_price_minutes(_t(spark, root, "tick_landing"), _t(spark, root, "watchlist"), day)
        ST.append_new(spark, computed, path, ["ticker", "minute"], day, PRICE_MINUTES, key_has_day=True)
    return ST.read_store(spark, path, PRICE_MINUTES).drop("day")


def append_ticker_detail_day(spark: SparkSession, landing: DataFrame, scores: DataFrame, watchlist: DataFrame,
                             store_root: str, day) -> int:
    """One night's detail append: record the day's author names, then add unseen (ticker, post) rows.

    Author names accumulate in ``store_root/author_names``; the detail rows
    of day D use every name seen up to D.
    """
    from market_pulse.plans import pipeline as PL
    from market_pulse.schemas import TICKER_TWEETS
    from market_pulse.sources import store as ST
    posts = _day_post_rows(landing, day).persist()
    try:
        PL.record_author_names(spark, posts, store_root, day)
        names = ST.read_store(spark, f"{store_root}/author_names", PL.NAMES).select("user_id", "user_name")
        detail = A.ticker_detail(posts, scores, watchlist, names)
        return ST.append_new(spark, detail, f"{store_root}/ticker_tweets", ["ticker", "tweet_id"], day,
                             TICKER_TWEETS, ranged="tweet_id")
    finally:
        posts.unpersist()


def append_ticker_tweets(spark: SparkSession, root: str, first=dt.date(2024, 3, 4),
                         last=dt.date(2024, 3, 15)) -> DataFrame:
    """Run the nightly detail append for each day from ``first`` to ``last``; return the detail table."""
    from market_pulse.schemas import TICKER_TWEETS
    from market_pulse.session import new_work_dir
    from market_pulse.sources import store as ST
    store_root = new_work_dir(spark, "ticker-tweets")
    landing, scores, watchlist = (_t(spark, root, "tweet_landing"), _t(spark, root, "tweet_scores"),
                                  _t(spark, root, "watchlist"))
    # Every night attaches labels: they are found once, and wait on disk so that the nights keep their memory.
    labels = A.latest_scores(scores).persist(StorageLevel.DISK_ONLY)
    try:
        for day in ST.business_days(first, last):
            append_ticker_detail_day(spark, landing, labels, watchlist, store_root, day)
    finally:
        labels.unpersist()
    return ST.read_store(spark, f"{store_root}/ticker_tweets", TICKER_TWEETS).drop("day")


def staging_load(spark: SparkSession, root: str, day=DEFAULT_DAY, runs: int = 2, staging: str | None = None) -> DataFrame:
    """Stage day D's four clean tables (after the quality gate), replacing the day each run."""
    from market_pulse.schemas import CONTRACTS
    from market_pulse.session import new_work_dir
    from market_pulse.sources import store as ST
    staging = staging or new_work_dir(spark, "staging")
    with _checked_day(spark, root, day) as (_, tables):
        for _ in range(runs):
            counts = ST.stage_day(spark, tables, staging, day, CONTRACTS)
    return counts


def backfill_day(spark: SparkSession, root: str, day=dt.date(2024, 3, 5), runs: int = 2) -> DataFrame:
    """Replace day D of the stored minute table with freshly computed minutes."""
    from market_pulse.schemas import SENTIMENT_MINUTES
    from market_pulse.sources import store as ST
    path = _seeded_store(spark, root, "minute_store", "backfill")
    for _ in range(runs):
        computed = A.count_sentiments(A.scored_mentions(
            _day_post_rows(_t(spark, root, "tweet_landing"), day), _t(spark, root, "tweet_scores"),
            _t(spark, root, "watchlist")))
        ST.replace_day(computed, path, day, SENTIMENT_MINUTES)
    return ST.read_store(spark, path, SENTIMENT_MINUTES).drop("day")


def analytic_scan(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The stored minute table with New York wall-clock minutes and row totals."""
    m = _t(spark, root, "minute_store")
    return m.select("ticker", "minute", TM.local_wall_clock("minute", zone).alias("local_minute"),
                    "positive_count", "negative_count", "neutral_count",
                    (F.col("positive_count") + F.col("negative_count") + F.col("neutral_count"))
                    .alias("total_count"))


def dashboard_load(spark: SparkSession, root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Stored sentiment counts beside stored mean prices per ticker and minute."""
    combined = S.combine_minutes(_t(spark, root, "minute_store").select(
        "ticker", "minute", "positive_count", "negative_count", "neutral_count"),
        _t(spark, root, "price_store").select("ticker", "minute", "price"))
    return combined.select("ticker", "minute", TM.local_wall_clock("minute", zone).alias("local_minute"),
                           "positive_count", "negative_count", "neutral_count", "price")


# ---------------------------------------------------------------------------
# Flat files

def csv_day_sink(spark: SparkSession, root: str, day=DEFAULT_DAY, runs: int = 2) -> DataFrame:
    """Write day D's clean posts as one header CSV file (replacing the day) and read it back."""
    from market_pulse.plans import nightly as N
    from market_pulse.schemas import CONTRACTS
    from market_pulse.session import new_work_dir
    from market_pulse.sources import files as FL
    out = new_work_dir(spark, "csv-sink")
    for _ in range(runs):
        FL.write_day_csv(N.process_tweets(_t(spark, root, "tweet_landing"), day), out, day, single_file=True)
    return FL.read_day_csv(spark, out, day, CONTRACTS["tweets"])


def csv_day_scan(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """Write day D's working posts as header CSV, then read the day back with a declared schema."""
    from market_pulse.plans import nightly as N
    from market_pulse.schemas import WORKING_POSTS
    from market_pulse.session import new_work_dir
    from market_pulse.sources import files as FL
    out = new_work_dir(spark, "working-csv")
    posts, _, _ = N.convert_landing_day(_t(spark, root, "tweet_landing"), _t(spark, root, "tick_landing"), day)
    FL.write_day_csv(posts, out, day)
    return FL.read_day_csv(spark, out, day, WORKING_POSTS)


def convert_landing_day(spark: SparkSession, root: str, day=DEFAULT_DAY) -> DataFrame:
    """Nightly step one: write day D's working posts, authors and ticks as CSV; return the posts."""
    from market_pulse.plans import nightly as N
    from market_pulse.schemas import WORKING_POSTS
    from market_pulse.session import new_work_dir
    from market_pulse.sources import files as FL
    out = new_work_dir(spark, "working")
    posts, authors, ticks = N.convert_landing_day(_t(spark, root, "tweet_landing"),
                                                  _t(spark, root, "tick_landing"), day)
    for _ in range(2):
        FL.write_day_csv(posts, f"{out}/tweets", day)
        FL.write_day_csv(authors.drop("tweet_id"), f"{out}/users", day)
        FL.write_day_csv(ticks, f"{out}/stocks", day)
    return FL.read_day_csv(spark, f"{out}/tweets", day, WORKING_POSTS)


def json_day_scan(spark: SparkSession, root: str, day=DEFAULT_DAY, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Land the tick messages as JSON lines by arrival day, then read day D with the tick schema."""
    from market_pulse.schemas import TICK, TICK_TOPIC
    from market_pulse.session import new_work_dir
    from market_pulse.sources import files as FL
    out = new_work_dir(spark, "landed-ticks")
    messages = _t(spark, root, "feed_messages").where(
        (F.col("topic") == TICK_TOPIC) & F.col("value").isNotNull() & (F.col("value") != ""))
    FL.land_lines(messages.withColumn("arrival_day", TM.local_date("arrived_at", zone)), out)
    return FL.read_landed_json(spark, out, TM.as_date(day).isoformat(), TICK)


# ---------------------------------------------------------------------------
# Sentiment model

def _labelled(spark: SparkSession, root: str) -> DataFrame:
    from market_pulse.operators import sentiment as M
    return M.labelled_rows(_t(spark, root, "labelled_posts"))


def _lookup(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    return TX.emoji_lookup(_t(spark, root, "emoji_names"))


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Training rows per sentiment label and their share."""
    from pyspark.sql import Window
    counts = _labelled(spark, root).groupBy("sentiment").agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    return counts.select("sentiment", "rows", (F.col("rows") / F.sum("rows").over(everything)).alias("share"))


def text_terms(spark: SparkSession, root: str, stop_words: list[str] | None = None) -> DataFrame:
    """Each labelled text with its model terms."""
    from market_pulse.operators import sentiment as M
    stop_words = M.english_stop_words() if stop_words is None else stop_words
    return _labelled(spark, root).withColumn("terms", M.term_column("text", _lookup(spark, root), stop_words))


def vocabulary(spark: SparkSession, root: str, stop_words: list[str] | None = None) -> DataFrame:
    """The model vocabulary chosen over all labelled texts."""
    from market_pulse.operators import sentiment as M
    return M.vocabulary(text_terms(spark, root, stop_words))


def tfidf(spark: SparkSession, root: str, stop_words: list[str] | None = None) -> DataFrame:
    """TF-IDF weights of each labelled text's vocabulary terms, unit length per text."""
    from market_pulse.operators import sentiment as M
    docs = text_terms(spark, root, stop_words).persist()
    n_docs = docs.count()
    vocab_rows = M._collect_vocabulary(M.vocabulary(docs))
    return M.tfidf_weights(docs, vocab_rows, n_docs, ["id", "text"])


def stratified_split(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Seeded 80/20 split of the labelled rows that keeps each label's share."""
    from market_pulse.operators import sentiment as M
    return M.stratified_split(_labelled(spark, root), seed)


def train_sentiment(spark: SparkSession, root: str, seed: int = 0, model_path: str | None = None) -> DataFrame:
    """Fit on the training split, predict the test split, refit on all rows and save the model.

    Returns the test rows with their predicted labels.
    """
    import logging

    from market_pulse.operators import sentiment as M
    from market_pulse.session import new_work_dir
    from concurrent.futures import ThreadPoolExecutor
    lookup = _lookup(spark, root)
    stop_words = M.english_stop_words()
    split = M.stratified_split(_labelled(spark, root), seed).persist()
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    # The held-out fit and the final fit on all rows are independent; run them together.
    with ThreadPoolExecutor(max_workers=2) as pool:
        held_out = pool.submit(M.fit_sentiment, train, lookup, stop_words)
        everything = pool.submit(M.fit_sentiment, _labelled(spark, root), lookup, stop_words)
        model, final = held_out.result(), everything.result()
    predicted = model.transform(test).select("id", "text", "sentiment", "predicted").persist()
    report = M.classification_report(predicted).collect()
    logging.getLogger(__name__).info("held-out report: %s", [r.asDict() for r in report])
    final.save(model_path or f"{new_work_dir(spark, 'model')}/sentiment")
    return predicted


def cross_validate(spark: SparkSession, root: str, folds: int = 5, seed: int = 0,
                   parallelism: int = 5) -> DataFrame:
    """Mean micro-F1 (accuracy) over stratified folds of all labelled rows.

    Folds are fitted concurrently (each fit is a series of small Spark
    jobs), as Spark's own cross-validator does with ``parallelism``.
    """
    from concurrent.futures import ThreadPoolExecutor

    from market_pulse.operators import sentiment as M
    lookup = _lookup(spark, root)
    stop_words = M.english_stop_words()
    assigned = M.stratified_folds(_labelled(spark, root), folds, seed).persist()

    def score(k: int) -> float:
        model = M.fit_sentiment(assigned.where(F.col("fold") != k), lookup, stop_words)
        return M.accuracy(model.transform(assigned.where(F.col("fold") == k)))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        scores = list(pool.map(score, range(folds)))
    assigned.unpersist()
    return spark.createDataFrame([(folds, float(sum(scores) / folds))], "folds int, mean_micro_f1 double")


def model_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Fit on all labelled rows, save, reload in a new session and compare predictions row by row."""
    from market_pulse.operators import sentiment as M
    from market_pulse.session import new_work_dir
    rows = _labelled(spark, root)
    model = M.fit_sentiment(rows, _lookup(spark, root))
    path = f"{new_work_dir(spark, 'model')}/sentiment"
    model.save(path)
    other = spark.newSession()
    reloaded = M.SentimentModel.load(other, path)
    before = model.transform(rows, predicted="predicted_before")
    both = reloaded.transform(before, predicted="predicted_after")
    return both.select("id", "text", "predicted_before", "predicted_after",
                       (F.col("predicted_before") == F.col("predicted_after")).alias("same"))


def _trained_model_path(spark: SparkSession, root: str) -> str:
    from market_pulse.operators import sentiment as M
    from market_pulse.session import new_work_dir
    path = f"{new_work_dir(spark, 'model')}/sentiment"
    M.fit_sentiment(_labelled(spark, root), _lookup(spark, root)).save(path)
    return path


def score_posts(spark: SparkSession, tweets: DataFrame, model_path: str) -> DataFrame:
    """Label each clean post with the saved model: (tweet_id, sentiment)."""
    from market_pulse.operators import sentiment as M
    model = M.SentimentModel.load(spark, model_path)
    return model.transform(tweets.select("tweet_id", "tweet_text"), text="tweet_text").select(
        "tweet_id", F.col("predicted").alias("sentiment"))


def score_sentiment(spark: SparkSession, root: str, day=DEFAULT_DAY, model_path: str | None = None,
                    runs: int = 2) -> DataFrame:
    """Score day D's clean posts with the saved model and write the day's sentiments."""
    from market_pulse.plans import nightly as N
    from market_pulse.schemas import CONTRACTS
    from market_pulse.session import new_work_dir
    from market_pulse.sources import store as ST
    path = model_path or _trained_model_path(spark, root)
    out = f"{new_work_dir(spark, 'sentiments')}/sentiments"
    for _ in range(runs):
        tweets = N.process_tweets(_t(spark, root, "tweet_landing"), day)
        ST.write_day(N.conform(score_posts(spark, tweets, path), "sentiments"), out, day)
    return ST.read_day(spark, out, day, CONTRACTS["sentiments"]).drop("day")


# ---------------------------------------------------------------------------
# Streams (files stand in for the broker; each job runs its stream to the
# end of the input, restarts it from the checkpoint, and reads the sink)

def _stream_dirs(spark: SparkSession, purpose: str) -> tuple[str, str]:
    from market_pulse.session import new_work_dir
    base = new_work_dir(spark, purpose)
    return f"{base}/out", f"{base}/checkpoint"


def _run_twice(start) -> None:
    for _ in range(2):
        start().awaitTermination()


def _messages(spark: SparkSession, root: str):
    from market_pulse.sources.tables import stream_path
    from market_pulse.streaming import feeds as FD
    return FD.subscribe(spark, path=stream_path(root, "feed_messages"))


def stream_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish landed posts (encoded twice) and ticks (encoded once) as topic messages."""
    from market_pulse.schemas import POST_LANDING, TICK_LANDING
    from market_pulse.sources.tables import stream_table
    from market_pulse.streaming import feeds as FD
    out, ckpt = _stream_dirs(spark, "publish")
    posts = stream_table(spark, root, "tweet_landing", POST_LANDING)
    ticks = stream_table(spark, root, "tick_landing", TICK_LANDING)
    messages = FD.encode_posts(posts).unionByName(FD.encode_ticks(ticks))
    _run_twice(lambda: FD.run_publish(messages, ckpt, path=out))
    return spark.read.parquet(out).select("topic", "value")


def stream_subscribe(spark: SparkSession, root: str) -> DataFrame:
    """Subscribe to both topics and keep each raw message with its arrival time."""
    from market_pulse.schemas import FEED_MESSAGE
    from market_pulse.streaming import feeds as FD
    out, ckpt = _stream_dirs(spark, "subscribe")
    _run_twice(lambda: FD.run_append(_messages(spark, root), out, ckpt))
    return spark.read.schema(FEED_MESSAGE).parquet(out)


def stream_decode(spark: SparkSession, root: str) -> DataFrame:
    """Decode feed messages into typed post and tick fields; undecodable ones go to quarantine."""
    from market_pulse.streaming import feeds as FD
    out, ckpt = _stream_dirs(spark, "decode")
    decoded, quarantine = FD.decode(_messages(spark, root))
    _run_twice(lambda: FD.run_append(decoded, f"{out}/decoded", f"{ckpt}/decoded"))
    _run_twice(lambda: FD.run_append(quarantine, f"{out}/quarantine", f"{ckpt}/quarantine"))
    return spark.read.parquet(f"{out}/decoded")


def stream_cashtag_filter(spark: SparkSession, root: str) -> DataFrame:
    """Post messages naming a watched ticker as a whole cashtag."""
    from market_pulse.streaming import feeds as FD
    out, ckpt = _stream_dirs(spark, "cashtags")
    tickers = FD.watched_tickers(_t(spark, root, "watchlist"))
    _run_twice(lambda: FD.run_append(FD.cashtag_filter(_messages(spark, root), tickers), out, ckpt))
    return spark.read.parquet(out)


def stream_tick_filter(spark: SparkSession, root: str) -> DataFrame:
    """Tick messages of watched tickers."""
    from market_pulse.streaming import feeds as FD
    out, ckpt = _stream_dirs(spark, "tick-filter")
    tickers = FD.watched_tickers(_t(spark, root, "watchlist"))
    _run_twice(lambda: FD.run_append(FD.tick_filter(_messages(spark, root), tickers), out, ckpt))
    return spark.read.parquet(out)


def stream_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land every raw message under its topic and New York arrival day."""
    from market_pulse.streaming import feeds as FD
    out, ckpt = _stream_dirs(spark, "landing")
    _run_twice(lambda: FD.run_landing(_messages(spark, root), out, ckpt))
    return spark.read.parquet(out).select("topic", "arrival_day", "topic_partition", "topic_offset", "value")


def landed_posts(spark: SparkSession, root: str, day=dt.date(2024, 3, 7)) -> DataFrame:
    """Land the raw feeds, then build day D's clean post table from the landed messages."""
    from market_pulse.plans import nightly as N
    from market_pulse.streaming import feeds as FD
    out, ckpt = _stream_dirs(spark, "landing")
    _run_twice(lambda: FD.run_landing(_messages(spark, root), out, ckpt))
    return N.process_tweets(FD.landed_day(spark, out, day)[0], day)


def last_per_second(spark: SparkSession, root: str) -> DataFrame:
    """The last message per topic and arrival second."""
    from market_pulse.streaming import feeds as FD
    from market_pulse.streaming import running as RT
    out, ckpt = _stream_dirs(spark, "last-per-second")
    _run_twice(lambda: RT.run(_messages(spark, root), out, ckpt, FD.latest_messages, FD.message_day()))
    return FD.last_per_second(RT.read(spark, out))


def streaming_sentiment_minutes(spark: SparkSession, root: str, lateness: str = "2 hours") -> DataFrame:
    """Live per-minute sentiment counts per watched ticker from the post stream."""
    from market_pulse.schemas import POST_LANDING
    from market_pulse.sources.tables import stream_table
    from market_pulse.streaming import feeds as FD
    from market_pulse.streaming import running as RT
    out, ckpt = _stream_dirs(spark, "live-sentiment")
    posts = stream_table(spark, root, "tweet_landing", POST_LANDING)
    _run_twice(lambda: RT.run(FD.post_copies(posts), out, ckpt, FD.latest_copies, FD.post_day()))
    return FD.live_sentiment_minutes(RT.read(spark, out), _t(spark, root, "tweet_scores"),
                                     _t(spark, root, "watchlist"), lateness)


def streaming_price_minutes(spark: SparkSession, root: str, lateness: str = "2 hours") -> DataFrame:
    """Live per-minute mean price and tick count per watched ticker from the tick stream."""
    from market_pulse.schemas import TICK_LANDING
    from market_pulse.sources.tables import stream_table
    from market_pulse.streaming import feeds as FD
    from market_pulse.streaming import running as RT
    out, ckpt = _stream_dirs(spark, "live-price")
    ticks = stream_table(spark, root, "tick_landing", TICK_LANDING)
    prices = FD.timely_prices(ticks, _t(spark, root, "watchlist"), lateness)
    _run_twice(lambda: RT.run(prices, out, ckpt, FD.price_sums, FD.minute_day()))
    return FD.live_price_minutes(RT.read(spark, out))


# ---------------------------------------------------------------------------
# The whole night

def daily_run(spark: SparkSession, root: str, day=None, first_day=dt.date(2024, 3, 4),
              model_path: str | None = None) -> DataFrame:
    """Run the nightly batch for day D (default: yesterday in New York) into a new store seeded with the stored minute tables.

    The store first records the author names of the nights since
    ``first_day``, as earlier runs would have; the model is trained and
    saved unless a saved one is given.  Returns the rows written for D.
    """
    from market_pulse.operators import sentiment as M
    from market_pulse.plans import pipeline as PL
    from market_pulse.session import new_work_dir
    day = day or TM.yesterday()
    store_root = new_work_dir(spark, "nightly")
    landing = _t(spark, root, "tweet_landing")
    PL.seed_store(spark, store_root, _t(spark, root, "minute_store"), _t(spark, root, "price_store"))
    if TM.as_date(first_day) < TM.as_date(day):
        PL.catch_up_names(spark, landing, store_root, first_day, PL.previous_day(day))
    model = M.SentimentModel.load(spark, model_path or _trained_model_path(spark, root))
    return PL.run_night(spark, landing, _t(spark, root, "tick_landing"), _t(spark, root, "watchlist"), model,
                        store_root, day)


# ---------------------------------------------------------------------------
# Further dashboard views

def author_renames(spark: SparkSession, root: str) -> DataFrame:
    """Authors whose kept posts carry more than one name."""
    posts = P.kept_posts(_t(spark, root, "tweet_landing"), with_text=False).where(
        F.col("tweet_created_at").isNotNull())
    return S.author_renames(posts)


def ticker_activity_hours(spark: SparkSession, root: str) -> DataFrame:
    """Posts and ticks per watched ticker and New York hour of the day."""
    watchlist = _t(spark, root, "watchlist")
    posts = P.kept_posts(_t(spark, root, "tweet_landing"), with_text=False, with_user=False).where(
        F.col("tweet_created_at").isNotNull())
    mentions = P.mentions_by_symbol(posts, watchlist)
    ticks = A.watched_ticks(_t(spark, root, "tick_landing"), watchlist)
    return S.activity_by_hour(mentions, ticks)


def sentiment_vs_return(spark: SparkSession, root: str, horizon_minutes: int = 5) -> DataFrame:
    """Net sentiment per watched ticker and minute beside the price change over the next minutes."""
    return S.sentiment_vs_return(_sentiment_minutes(spark, root), _price_minutes(spark, root), horizon_minutes)
