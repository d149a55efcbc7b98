"""Analytic tables: per-minute sentiment and price, and the per-ticker post detail.

Each table is computed once for the whole watchlist, grouped by ticker,
instead of once per ticker.  Aggregations are partial before their
shuffle, so a hot ticker or minute is reduced map-side; the one join on an
author id (which can be hot) is left to adaptive execution, which splits
skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_pulse.functions import times as TM
from market_pulse.operators import posts as P


def latest_scores(scores: DataFrame) -> DataFrame:
    """One score per post: the row with the greatest ``scored_at`` (label kept as stored)."""
    return (scores.groupBy("tweet_id")
            .agg(F.max(F.struct("scored_at", "sentiment")).alias("_s"))
            .select("tweet_id", F.col("_s.sentiment").alias("sentiment"),
                    F.col("_s.scored_at").alias("scored_at")))


def attach_sentiment(posts: DataFrame, scores: DataFrame) -> DataFrame:
    """Posts with their latest label; unscored posts and scores of unknown posts drop out."""
    return posts.join(latest_scores(scores), "tweet_id", "inner")


def scored_mentions(posts: DataFrame, scores: DataFrame, watchlist: DataFrame) -> DataFrame:
    """(ticker, post...) for each scored post and each watched ticker it mentions."""
    return P.mentions_by_symbol(attach_sentiment(posts, scores), watchlist)


def count_sentiments(mentions: DataFrame, time_col: str = "tweet_created_at") -> DataFrame:
    """Sentiment counts per ticker and minute.

    Only labels exactly 'positive', 'negative' and 'neutral' count; any
    other label adds 0 but still creates the minute.
    """
    return (mentions.groupBy("ticker", TM.minute_of(time_col).alias("minute"))
            .agg(F.count_if(F.col("sentiment") == "positive").alias("positive_count"),
                 F.count_if(F.col("sentiment") == "negative").alias("negative_count"),
                 F.count_if(F.col("sentiment") == "neutral").alias("neutral_count")))


def sentiment_per_minute(landing: DataFrame, scores: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Positive, negative and neutral post counts per watched ticker and minute."""
    posts = P.ticker_posts(landing, with_text=False, with_user=False)
    return count_sentiments(scored_mentions(posts, scores, watchlist))


def watched_ticks(ticks: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Ticks whose symbol equals a watched ticker exactly, renamed ``ticker``."""
    watched = watchlist.select(F.col("ticker").alias("id"))
    return ticks.join(watched, "id", "left_semi").withColumnRenamed("id", "ticker")


def mean_price(ticks: DataFrame) -> DataFrame:
    """Unweighted mean of non-null prices per ticker and minute of epoch-millisecond time."""
    return (ticks.where(F.col("timestamp").isNotNull())
            .groupBy("ticker", TM.epoch_millis_minute("timestamp").alias("minute"))
            .agg(F.avg("price").alias("price")))


def price_per_minute(ticks: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Mean price per watched ticker and minute; every landed row counts once."""
    return mean_price(watched_ticks(ticks, watchlist))


def author_names(posts: DataFrame) -> DataFrame:
    """Distinct (user_id, user_name) over the kept copies of posts."""
    return posts.select("user_id", "user_name").distinct()


def ticker_detail(posts: DataFrame, scores: DataFrame, watchlist: DataFrame,
                  names: DataFrame | None = None) -> DataFrame:
    """Each watched ticker's scored posts, one row per name the author is known by.

    Names come from ``names`` (default: the names of ``posts``); a renamed
    author therefore gives one row per name for each of their posts.  Posts
    without a ``tweet_text`` column give rows without it.
    """
    names = author_names(posts) if names is None else names
    text = ["tweet_text"] if "tweet_text" in posts.columns else []
    mentioned = scored_mentions(posts, scores, watchlist).select(
        "ticker", "tweet_created_at", "tweet_id", "user_id", *text, "sentiment")
    return (mentioned.join(names, "user_id", "inner")
            .select("ticker", "tweet_created_at", "tweet_id", "user_name", *text, "sentiment"))


def ticker_tweet_detail(landing: DataFrame, scores: DataFrame, watchlist: DataFrame,
                        with_text: bool = True) -> DataFrame:
    return ticker_detail(P.ticker_posts(landing, with_text), scores, watchlist)


def distinct_detail(landing: DataFrame, scores: DataFrame) -> DataFrame:
    """Distinct (tweet_id, created_at, user_name, text, sentiment) over landed rows joined to scores.

    Both sides are made distinct before the join, so repeated copies and
    repeated scores never multiply each other.
    """
    posts = landing.select(F.col("id").alias("tweet_id"), "created_at",
                           F.col("user.name").alias("user_name"), "text").distinct()
    labels = scores.select("tweet_id", "sentiment").distinct()
    return posts.join(labels, "tweet_id", "inner").select(
        "tweet_id", "created_at", "user_name", "text", "sentiment")


def tweet_sentiments(landing: DataFrame, scores: DataFrame) -> DataFrame:
    """Each kept post with its ticker list and its latest score."""
    kept = P.kept_posts(landing, with_text=False, with_user=False).select("tweet_id", "ticker_ids")
    return attach_sentiment(kept, scores).select("tweet_id", "ticker_ids", "sentiment", "scored_at")


def new_rows_only(computed: DataFrame, stored: DataFrame, keys: tuple[str, ...] = ("ticker", "minute")) -> DataFrame:
    """Computed rows whose key is not stored yet (an anti-join on the whole key)."""
    return computed.join(stored.select(*keys), list(keys), "left_anti")
