"""What people look at: the live dashboard, the end-of-day report, and the audit of stored minutes.

Like all jobs, ``live_dashboard``, ``daily_ticker_report``, ``author_reach``, ``trending_terms`` and ``audit_stored_minutes`` take a
session and the folder of the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from market_pulse import DEFAULT_ZONE
from market_pulse.functions import times as TM
from market_pulse.operators import analytics as A
from market_pulse.operators import posts as P
from market_pulse.operators import reports as R
from market_pulse.operators import sentiment as M
from market_pulse.operators import serving as S
from market_pulse.plans import nightly as N
from market_pulse.plans import pipeline as PL
from market_pulse.plans.jobs import _lookup, _t
from market_pulse.schemas import PRICE_MINUTES, POST_LANDING, SENTIMENT_MINUTES, TICK_LANDING
from market_pulse.session import new_work_dir
from market_pulse.sources import store as ST
from market_pulse.sources.tables import stream_table
from market_pulse.streaming import feeds as FD
from market_pulse.streaming import running as RT

LATENESS = "2 hours"
AUTHOR_SUMMARIES = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("authors", T.BinaryType())])


def follow_feeds(posts: DataFrame, ticks: DataFrame, watchlist: DataFrame, folder: str, lateness: str = LATENESS,
                 zone: str = DEFAULT_ZONE, available_now: bool = True) -> list[StreamingQuery]:
    """Keep what the live minutes need under ``folder``, as the two streams deliver messages.

    Started again with the same folder, both go on where they stopped.
    """
    prices = FD.timely_prices(ticks, watchlist, lateness)
    return [RT.run(FD.post_copies(posts), f"{folder}/posts", f"{folder}/checkpoints/posts", FD.latest_copies,
                   FD.post_day(zone), available_now),
            RT.run(prices, f"{folder}/prices", f"{folder}/checkpoints/prices", FD.price_sums, FD.minute_day(zone),
                   available_now)]


def dashboard(spark: SparkSession, folder: str, scores: DataFrame, watchlist: DataFrame, stored_counts: DataFrame,
              stored_prices: DataFrame, lateness: str = LATENESS, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The minutes to show now: stored days as the nightly run left them, other days from what ``follow_feeds`` keeps.

    Live prices of stored days aren't read once they are merged.  Of posts every day is read, as the latest copy of a
    post may lie in another day than the copies before it.
    """
    known = {str(d) for (d,) in stored_prices.select(TM.local_date("minute", zone)).distinct().collect()}
    counts = FD.live_sentiment_minutes(RT.read(spark, f"{folder}/posts"), scores, watchlist, lateness)
    prices = FD.live_price_minutes(RT.read(spark, f"{folder}/prices", without=known))
    return S.dashboard_minutes(S.stored_or_live(stored_counts.select(*SENTIMENT_MINUTES.fieldNames()), counts, zone),
                               S.stored_or_live(stored_prices.select(*PRICE_MINUTES.fieldNames()), prices, zone))


def live_dashboard(spark: SparkSession, root: str, lateness: str = LATENESS, folder: str | None = None) -> DataFrame:
    """Minutes of the stored tables where a day is stored, and of both feeds for all other days."""
    folder = folder or new_work_dir(spark, "dashboard")
    watchlist = _t(spark, root, "watchlist")
    for _ in range(2):  # a restart counts nothing twice
        queries = follow_feeds(stream_table(spark, root, "tweet_landing", POST_LANDING),
                               stream_table(spark, root, "tick_landing", TICK_LANDING), watchlist, folder, lateness)
        for query in queries:
            query.awaitTermination()
    return dashboard(spark, folder, _t(spark, root, "tweet_scores"), watchlist, _t(spark, root, "minute_store"),
                     _t(spark, root, "price_store"), lateness)


def daily_ticker_report(spark: SparkSession, root: str) -> DataFrame:
    """Each watched ticker's day: opening, highest, lowest and closing price, its change, and the day's sentiments."""
    watchlist = _t(spark, root, "watchlist")
    minutes = A.sentiment_per_minute(_t(spark, root, "tweet_landing"), _t(spark, root, "tweet_scores"), watchlist)
    return R.daily_ticker_report(_t(spark, root, "tick_landing"), minutes, watchlist)


def store_author_summaries(spark: SparkSession, posts: DataFrame, watchlist: DataFrame, path: str, day=None,
                           zone: str = DEFAULT_ZONE) -> None:
    """Store the author summaries of ``posts`` by day, or replace those of one ``day``."""
    summaries = S.author_summaries(P.mentions_by_symbol(posts.where(F.col("tweet_created_at").isNotNull()), watchlist), zone)
    if day is None:
        summaries.repartition("day").write.mode("overwrite").partitionBy("day").parquet(path)
    else:
        ST.write_day(summaries.where(F.col("day") == F.lit(str(day)).cast("date")), path, day)


def author_reach(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Different authors per watched ticker over the week and month before each day, from stored daily summaries."""
    path = path or new_work_dir(spark, "author-summaries")
    posts = P.kept_posts(_t(spark, root, "tweet_landing"), with_text=False)
    store_author_summaries(spark, posts, _t(spark, root, "watchlist"), path)
    return S.author_reach(ST.read_store(spark, path, AUTHOR_SUMMARIES))


def nightly_minutes(landing: DataFrame, scores: DataFrame, ticks: DataFrame, watchlist: DataFrame,
                    zone: str = DEFAULT_ZONE) -> tuple[DataFrame, DataFrame]:
    """The sentiment and price minutes that the nightly runs of all days compute, in one pass over the raw data."""
    posts = PL.analytic_posts(N.every_days_posts(landing, zone))
    return (A.count_sentiments(A.scored_mentions(posts, scores, watchlist)),
            A.price_per_minute(N.every_days_ticks(ticks, zone), watchlist))


def audit_stored_minutes(spark: SparkSession, root: str, stored_counts: DataFrame | None = None,
                         stored_prices: DataFrame | None = None) -> DataFrame:
    """Per stored table, day and ticker: minutes that match the raw data, differ, are missing, or have no ground.

    Days with anything but matching minutes need a backfill.
    """
    counts, prices = nightly_minutes(_t(spark, root, "tweet_landing"), _t(spark, root, "tweet_scores"),
                                     _t(spark, root, "tick_landing"), _t(spark, root, "watchlist"))
    return R.audit_minutes(_t(spark, root, "minute_store") if stored_counts is None else stored_counts, counts,
                           _t(spark, root, "price_store") if stored_prices is None else stored_prices, prices)


def trending_terms(spark: SparkSession, root: str) -> DataFrame:
    """What people suddenly talk about, per watched ticker and day."""
    posts = P.ticker_posts(_t(spark, root, "tweet_landing"), with_user=False)
    posts = posts.select("tweet_created_at", "symbols", M.term_column("tweet_text", _lookup(spark, root), []).alias("terms"))
    return R.trending_terms(P.mentions_by_symbol(posts, _t(spark, root, "watchlist")))
