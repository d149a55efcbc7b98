"""The nightly cleaning and analytic tables on the hand-made golden day."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from market_pulse.operators import analytics as A
from market_pulse.operators import posts as P
from market_pulse.operators import serving as S
from market_pulse.plans import nightly as N
from market_pulse.plans import pipeline as PL
from market_pulse.schemas import SENTIMENT_MINUTES
from market_pulse.session import new_work_dir
from market_pulse.sources import store as ST
from market_pulse.streaming import feeds as FD
from tests import golden

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def day(spark):
    return golden.frames(spark)


def minute(h, m, d=30):
    return dt.datetime(2021, 9, d, h, m)


def test_clean_tables(day):
    posts, _, _, _ = day
    tweets = N.process_tweets(posts, golden.DAY).collect()
    assert sorted(r["tweet_id"] for r in tweets) == [1, 2, 3, 6]
    assert {r["tweet_id"]: r["ticker_ids"] for r in tweets}[6] == "AMZN,AMZN"
    assert N.process_users(posts, golden.DAY).count() == 4
    assert {r["tweet_source"] for r in tweets} == {"Quill"}


def _day_minutes(day):
    posts, scores, _, watchlist = day
    rows = PL.analytic_posts(N.day_posts(posts, golden.DAY))
    return A.count_sentiments(A.scored_mentions(rows, scores, watchlist))


def test_sentiment_minutes(day):
    got = {(r["ticker"], r["minute"]): (r["positive_count"], r["negative_count"], r["neutral_count"])
           for r in _day_minutes(day).collect()}
    assert got == {("AAPL", minute(14, 0)): (1, 1, 0), ("AMZN", minute(4, 0)): (1, 0, 0),
                   ("AMZN", minute(14, 0)): (0, 1, 0), ("GOOG", minute(14, 1)): (0, 0, 1)}


def test_exact_matching_drops_longer_symbols(day):
    posts, _, _, watchlist = day
    kept = P.kept_posts(posts)
    exact = {(r["tweet_id"], r["ticker"]) for r in P.exact_mentions(kept, watchlist).collect()}
    loose = {(r["tweet_id"], r["ticker"]) for r in P.mentions_by_symbol(kept, watchlist).collect()}
    assert (3, "GOOG") in loose and (3, "GOOG") not in exact
    assert exact <= loose


def test_price_minutes_and_last_per_second(day, spark):
    _, _, ticks, watchlist = day
    got = {(r["ticker"], r["minute"]): r["price"] for r in A.price_per_minute(ticks, watchlist).collect()}
    assert got == {("AAPL", minute(14, 0)): 101.0, ("AAPL", minute(14, 1)): 105.0,
                   ("AMZN", minute(14, 0)): 3300.0}
    messages = FD.encode_ticks(ticks).withColumn("arrived_at", F.timestamp_millis(F.get_json_object(
        "value", "$.timestamp").cast("bigint"))).select(
        "topic", F.lit(0).alias("topic_partition"), F.monotonically_increasing_id().alias("topic_offset"),
        "value", "arrived_at")
    thinned = FD.last_per_second(messages)
    kept_ticks = thinned.select(F.from_json("value", "id string, price double, timestamp bigint").alias("t")).select(
        F.col("t.id").alias("id"), F.col("t.price").alias("price"), F.col("t.timestamp").alias("timestamp"))
    got = {(r["ticker"], r["minute"]): r["price"] for r in A.price_per_minute(kept_ticks, watchlist).collect()}
    assert got[("AAPL", minute(14, 0))] == 102.0


def test_detail_counts_and_authors(day):
    posts, scores, _, watchlist = day
    detail = A.ticker_detail(PL.analytic_posts(N.day_posts(posts, golden.DAY)), scores, watchlist)
    assert detail.count() == 7
    assert S.unique_authors(detail).first()["authors"] == 4
    assert S.unique_authors(detail, ["AAPL", "GOOG"]).first()["authors"] == 3
    assert S.authors_union(detail, ["AAPL", "GOOG"]).count() == 3
    prices = A.price_per_minute(day[2], watchlist)
    counts = S.collected_counts(detail, prices).first()
    assert (counts["detail_rows"], counts["price_minutes"]) == (7, 3)


def test_share_over_the_day(day):
    share = {r["sentiment"]: r for r in S.sentiment_share(_day_minutes(day), ["AAPL"], "2021-09-30",
                                                          "2021-09-30").collect()}
    assert (share["positive"]["posts"], share["negative"]["posts"], share["neutral"]["posts"]) == (1, 1, 0)
    assert share["positive"]["share"] == 0.5 and share["neutral"]["share"] == 0.0
    assert share["neutral"]["total_thousands"] == 0.002
    empty = S.sentiment_share(_day_minutes(day), ["NONE"]).collect()
    assert len(empty) == 3 and all(r["share"] is None and r["posts"] == 0 for r in empty)


def test_second_load_adds_nothing(day, spark):
    path = f"{new_work_dir(spark, 'golden-store')}/minutes"
    first = ST.append_new(spark, _day_minutes(day), path, ["ticker", "minute"], golden.DAY, SENTIMENT_MINUTES)
    second = ST.append_new(spark, _day_minutes(day), path, ["ticker", "minute"], golden.DAY, SENTIMENT_MINUTES)
    assert (first, second) == (4, 0)
    assert ST.read_store(spark, path).count() == 4


def test_late_posts(spark):
    # Made-up posts created at 23:30 in New York: one lands after midnight, one a day later.
    created = dt.datetime(2021, 10, 1, 3, 30, tzinfo=UTC)
    late = golden._post(9, 15, "fay", (2021, 10, 1, 3, 30, 0), ["AAPL"], arrived=created + dt.timedelta(hours=30))
    nextday = golden._post(8, 15, "fay", (2021, 10, 1, 3, 30, 0), ["AAPL"], arrived=created + dt.timedelta(hours=1))
    from market_pulse.schemas import POST_LANDING
    landing = spark.createDataFrame([late, nextday], POST_LANDING)
    rows = {r["tweet_id"]: r for r in N.late_posts(landing, golden.DAY).collect()}
    assert set(rows) == {8, 9}
    assert rows[8]["recovered"] is True and rows[9]["recovered"] is False
    assert [r["tweet_id"] for r in N.process_tweets(landing, golden.DAY).collect()] == [8]
