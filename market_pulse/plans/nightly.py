"""The nightly batch: clean one business day of landed posts and ticks.

A day D reads the rows that arrived on local day D or D+1, so that posts
created late in the evening and landed after midnight are not lost, and
keeps the rows whose event time lies inside day D (23, 24 or 25 hours).
Arrival bounds are literal instants, which Parquet uses to skip row groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_pulse import DEFAULT_ZONE
from market_pulse.functions import text as TX
from market_pulse.functions import times as TM
from market_pulse.operators import posts as P
from market_pulse.schemas import CONTRACTS


def project_ticks(ticks: DataFrame) -> DataFrame:
    """The six tick fields the jobs use, with warehouse spellings."""
    return ticks.select("id", "price", "timestamp",
                        F.col("changePercent").alias("change_percent"),
                        F.col("dayVolume").alias("day_volume"), "change")


def arrived_for_day(landing: DataFrame, day, zone: str = DEFAULT_ZONE, days: int = 2) -> DataFrame:
    """Rows that arrived on local day D (and the ``days - 1`` days after it)."""
    return landing.where(TM.within("arrived_at", TM.day_bounds(day, zone, days)))


def process_ticks(ticks: DataFrame, day, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The day's clean ticks: arrival D or D+1, event time inside D, no deduplication."""
    bounds = TM.day_bounds(day, zone)
    return ticks_table(arrived_for_day(ticks, day, zone).where(TM.epoch_millis_within("timestamp", bounds)))


def ticks_table(rows: DataFrame, *more: str) -> DataFrame:
    """The clean tick table from landed ticks, after the columns named in ``more``."""
    return rows.select(
        *more,
        F.col("id").alias("ticker_id"), "price",
        F.col("changePercent").alias("change_percent"),
        F.col("dayVolume").alias("day_volume"), "change",
        TM.epoch_millis_to_second("timestamp").alias("datetime"),
    )


def tick_range_report(ticks: DataFrame, day, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per symbol, ticks the day's job keeps and those it leaves out (null times included)."""
    bounds = TM.day_bounds(day, zone)
    inside = F.coalesce(TM.epoch_millis_within("timestamp", bounds), F.lit(False))
    return (arrived_for_day(ticks, day, zone).groupBy("id")
            .agg(F.count_if(inside).alias("kept"), F.count_if(~inside).alias("left_out")))


def post_fields() -> dict[str, Column]:
    """What the nightly tables take from the kept copy of a post."""
    same = ("created_at", "source", "retweet_count", "favorite_count", "text", "user")
    return {c: F.col(c) for c in same} | {"full_text": F.col("extended_tweet.full_text"), "symbols": F.col("entities.symbols")}


def day_posts(landing: DataFrame, day, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The surviving posts of day D with every post and author field of the kept copy.

    Arrival D or D+1, latest copy per id, creation time inside D, at least
    one symbol.  ``process_tweets`` and ``process_users`` select from it,
    so the nightly run deduplicates once.
    """
    kept = P.latest_copy(arrived_for_day(landing, day, zone), post_fields())
    created = TM.parse_feed_time("created_at")
    return (kept.withColumn("tweet_created_at", created)
            .where(TM.within("tweet_created_at", TM.day_bounds(day, zone)) & TX.has_symbols("symbols")))


def every_days_posts(landing: DataFrame, zone: str = DEFAULT_ZONE, then: tuple[str, ...] = ()) -> DataFrame:
    """``day_posts`` of all days in one pass, with their ``day``.

    A row that arrives on a day takes part in the night of that day and of the
    day before, and each night keeps its own latest copy of a post.  ``then`` names columns that decide between
    copies that arrived at the same instant.
    """
    arrival = TM.local_date("arrived_at", zone)
    tagged = landing.withColumn("day", F.explode(F.array(arrival, F.date_sub(arrival, 1))))
    kept = P.latest_copy(tagged, post_fields(), then=then, within=("day",))
    return (kept.withColumn("tweet_created_at", TM.parse_feed_time("created_at"))
            .where((TM.local_date("tweet_created_at", zone) == F.col("day")) & TX.has_symbols("symbols")))


def every_days_ticks(ticks: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The landed ticks that any night keeps, with that ``day``: those that arrive on their own day or the next."""
    day = TM.local_date(TM.epoch_millis_to_instant("timestamp"), zone)
    late = F.date_diff(TM.local_date("arrived_at", zone), F.col("day"))
    return ticks.withColumn("day", day).where(late.between(0, 1))


def tweets_table(posts: DataFrame, *more: str) -> DataFrame:
    """The clean post table from ``day_posts``, after the columns named in ``more``."""
    return posts.select(
        *more,
        "tweet_id", F.col("user.id").alias("user_id"), "tweet_created_at",
        TX.source_name("source").alias("tweet_source"),
        F.col("retweet_count").alias("tweet_retweet_count"),
        F.col("favorite_count").alias("tweet_favorite_count"),
        TX.full_text("full_text", "text").alias("tweet_text"),
        TX.ticker_list("symbols").alias("ticker_ids"),
    )


def users_table(posts: DataFrame, *more: str) -> DataFrame:
    """The clean author table: one profile per surviving post, from its kept copy, after the columns in ``more``."""
    return posts.select(
        *more,
        F.col("user.id").alias("user_id"), F.col("user.name").alias("user_name"),
        TM.parse_feed_time("user.created_at").alias("user_created_at"),
        F.col("user.location").alias("user_location"),
        F.col("user.description").alias("user_description"),
        F.col("user.followers_count").alias("user_followers_count"),
        F.col("user.statuses_count").alias("user_statuses_count"),
        F.col("user.verified").alias("user_verified"),
    )


def process_tweets(landing: DataFrame, day, zone: str = DEFAULT_ZONE) -> DataFrame:
    return tweets_table(day_posts(landing, day, zone))


def process_users(landing: DataFrame, day, zone: str = DEFAULT_ZONE) -> DataFrame:
    return users_table(day_posts(landing, day, zone))


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast a clean table to its column contract, in contract order."""
    contract = CONTRACTS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in contract.fields])


def convert_landing_day(landing: DataFrame, ticks: DataFrame, day, zone: str = DEFAULT_ZONE
                        ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Working posts, authors and ticks of one arrival day, values as sent.

    No deduplication; symbol lists become JSON text so flat files can
    carry them.
    """
    posts = arrived_for_day(landing, day, zone, days=1)
    flat = P.flatten_posts(posts).withColumn("symbols", TX.symbols_to_json("symbols"))
    post_side, author_side = P.split_posts_authors(flat)
    working_ticks = project_ticks(arrived_for_day(ticks, day, zone, days=1))
    return post_side, author_side, working_ticks


def late_posts(landing: DataFrame, day, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Posts created on day D none of whose copies arrived on D.

    ``recovered`` is true when the first copy arrived on D+1, which the
    nightly run still reads.
    """
    bounds = TM.day_bounds(day, zone)
    on_day = TM.within("arrived_at", bounds)
    kept = (landing.groupBy(F.col("id").alias("tweet_id"))
            .agg(F.max(F.struct("arrived_at", "created_at")).alias("_k"),
                 F.min("arrived_at").alias("first_arrived_at"),
                 F.count_if(on_day).alias("_on_day")))
    created = TM.parse_feed_time("_k.created_at")
    next_day = TM.as_date(day) + dt.timedelta(days=1)
    return (kept.withColumn("tweet_created_at", created)
            .where(TM.within("tweet_created_at", bounds) & (F.col("_on_day") == 0))
            .withColumn("arrival_day", TM.local_date("first_arrived_at", zone))
            .select("tweet_id", "tweet_created_at", "first_arrived_at", "arrival_day",
                    (F.col("arrival_day") == F.lit(next_day)).alias("recovered")))
