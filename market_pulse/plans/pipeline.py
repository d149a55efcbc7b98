"""The nightly batch for one business day, as one Spark application.

Steps run in order and stop at the first failure: clean ticks, posts and
authors; score the posts with the saved model; run the quality gate;
stage the four clean tables (replacing the day); append new sentiment
minutes, price minutes and ticker details to the analytic tables.  The
day's landed ticks are read once and its posts deduplicated once; both are kept in memory for every later step.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_pulse import DEFAULT_ZONE
from market_pulse.functions import text as TX
from market_pulse.functions import times as TM
from market_pulse.operators import analytics as A
from market_pulse.operators import quality as Q
from market_pulse.operators import sentiment as M
from market_pulse.plans import nightly as N
from market_pulse.schemas import CONTRACTS, PRICE_MINUTES, SENTIMENT_MINUTES, TICKER_TWEETS, flat_schema
from market_pulse.sources import store as ST

NAMES = flat_schema("user_id bigint, user_name string")


def analytic_posts(day_posts: DataFrame) -> DataFrame:
    """The day's posts in the shape of the analytic operators."""
    return day_posts.select(
        "tweet_id", "tweet_created_at", F.col("user.id").alias("user_id"),
        F.col("user.name").alias("user_name"), TX.full_text("full_text", "text").alias("tweet_text"), "symbols")


def record_author_names(spark: SparkSession, posts: DataFrame, store_root: str, day) -> int:
    """Append the (user_id, user_name) pairs of the day's posts not yet recorded."""
    return ST.append_new(spark, A.author_names(posts), f"{store_root}/author_names", ["user_id", "user_name"],
                         day, NAMES)


def day_price_minutes(ticks: DataFrame, watchlist: DataFrame, day, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Mean price minutes of the ticks landed on D or D+1 and timed inside D."""
    bounds = TM.day_bounds(day, zone)
    rows = N.arrived_for_day(ticks, day, zone).where(TM.epoch_millis_within("timestamp", bounds))
    return A.price_per_minute(rows, watchlist)


def run_night(spark: SparkSession, post_landing: DataFrame, tick_landing: DataFrame, watchlist: DataFrame,
              model: M.SentimentModel, store_root: str, day, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Run the nightly batch for day D; return (table_name, rows written for D)."""
    day = TM.as_date(day)
    landed_ticks = N.arrived_for_day(tick_landing, day, zone).persist()
    posts = N.day_posts(post_landing, day, zone).persist()
    try:
        left_out = N.tick_range_report(landed_ticks, day, zone).agg(F.sum("left_out")).first()[0] or 0
        logging.getLogger(__name__).info("%s: %d landed ticks left out as outside the day", day, left_out)
        tweets = N.tweets_table(posts)
        users = N.users_table(posts)
        ticks = N.process_ticks(landed_ticks, day, zone)
        scored = model.transform(tweets.select("tweet_id", "tweet_text"), text="tweet_text")
        sentiments = scored.select("tweet_id", F.col("predicted").alias("sentiment")).persist()
        tables = {"ticks": ticks, "tweets": tweets, "users": users, "sentiments": sentiments}

        Q.enforce(Q.quality_report(spark, tables, CONTRACTS, day, zone))

        staged = {r["table_name"]: r["rows"]
                  for r in ST.stage_day(spark, tables, f"{store_root}/staging", day, CONTRACTS).collect()}

        day_rows = analytic_posts(posts)
        labels = sentiments.withColumn("scored_at", F.lit(None).cast("timestamp"))
        minutes = A.count_sentiments(A.scored_mentions(day_rows, labels, watchlist))
        n_minutes = ST.append_new(spark, minutes, f"{store_root}/sentiment_minutes", ["ticker", "minute"], day,
                                  SENTIMENT_MINUTES, key_has_day=True)
        n_prices = ST.append_new(spark, day_price_minutes(landed_ticks, watchlist, day, zone),
                                 f"{store_root}/price_minutes", ["ticker", "minute"], day, PRICE_MINUTES,
                                 key_has_day=True)
        record_author_names(spark, day_rows, store_root, day)
        names = ST.read_store(spark, f"{store_root}/author_names", NAMES).select("user_id", "user_name")
        detail = A.ticker_detail(day_rows, labels, watchlist, names)
        n_detail = ST.append_new(spark, detail, f"{store_root}/ticker_tweets", ["ticker", "tweet_id"], day,
                                 TICKER_TWEETS, ranged="tweet_id")
        sentiments.unpersist()
    finally:
        posts.unpersist()
        landed_ticks.unpersist()
    written = [(name, int(staged[name])) for name in ("ticks", "tweets", "users", "sentiments")]
    written += [("sentiment_minutes", n_minutes), ("price_minutes", n_prices), ("ticker_tweets", n_detail)]
    return spark.createDataFrame(written, "table_name string, rows bigint")


def seed_store(spark: SparkSession, store_root: str, minute_store: DataFrame, price_store: DataFrame,
               zone: str = DEFAULT_ZONE) -> None:
    """Create the analytic tables of a new store from minute tables stored by earlier loads."""
    ST.create_store(minute_store.select(*SENTIMENT_MINUTES.fieldNames()), f"{store_root}/sentiment_minutes",
                    zone=zone)
    ST.create_store(price_store.select(*PRICE_MINUTES.fieldNames()), f"{store_root}/price_minutes", zone=zone)


def catch_up_names(spark: SparkSession, post_landing: DataFrame, store_root: str, first, last,
                   zone: str = DEFAULT_ZONE) -> int:
    """Record the author names of the nights from ``first`` to ``last`` (inclusive) in one pass.

    A landed row belongs to the nights of its arrival day and of the day
    before (a night reads arrivals of D and D+1), so every row is tagged
    with those nights, the latest copy per (night, post) is kept, and each
    (user_id, user_name) pair is recorded under the first night it appears
    in.  The result equals running the nights one after another.
    """
    first, last = TM.as_date(first), TM.as_date(last)
    rows = post_landing.where(TM.within("arrived_at", (TM.local_midnight(first, zone),
                                                       TM.local_midnight(last + dt.timedelta(days=2), zone))))
    arrival = TM.local_date("arrived_at", zone)
    nights = F.filter(F.array(arrival, F.date_sub(arrival, 1)),
                      lambda d: (d >= F.lit(first)) & (d <= F.lit(last)))
    tagged = rows.withColumn("night", F.explode(nights))
    kept = (tagged.groupBy("night", "id")
            .agg(F.max(F.struct("arrived_at", "created_at", "user", F.col("entities.symbols").alias("symbols")))
                 .alias("_k")))
    created = TM.parse_feed_time("_k.created_at")
    in_night = (created >= TM.day_start("night", zone)) & (created < TM.day_end("night", zone))
    names = (kept.where(in_night & TX.has_symbols("_k.symbols"))
             .groupBy(F.col("_k.user.id").alias("user_id"), F.col("_k.user.name").alias("user_name"))
             .agg(F.min("night").alias("day")))
    path = f"{store_root}/author_names"
    if ST.exists(spark, path):
        names = ST.not_stored(names, ST.read_store(spark, path, NAMES), ["user_id", "user_name"])
    names = names.persist()
    try:
        n = names.count()
        names.write.mode("append").partitionBy("day").parquet(path)
        return n
    finally:
        names.unpersist()


def previous_day(day) -> dt.date:
    return TM.as_date(day) - dt.timedelta(days=1)

