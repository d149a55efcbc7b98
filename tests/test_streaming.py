"""Streams: restarts neither lose nor repeat messages, and stream results equal batch results."""

from __future__ import annotations

import collections
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from market_pulse.operators import analytics as A
from market_pulse.plans import nightly as N
from market_pulse.schemas import FEED_MESSAGE, POST_LANDING, SCORE, TICK_LANDING
from market_pulse.session import new_work_dir
from market_pulse.sources.tables import read_table
from market_pulse.streaming import feeds as FD
from market_pulse.streaming import running as RT
from tests import golden


@pytest.fixture(scope="module")
def split_feed(spark, sf01):
    """feed_messages written as several files in offset order, so a stream can stop between them."""
    path = f"{new_work_dir(spark, 'feed-files')}/feed"
    (read_table(spark, sf01, "feed_messages").repartitionByRange(6, "arrived_at", "topic_offset")
     .sortWithinPartitions("arrived_at").write.parquet(path))
    return path


def _rows(df, cols):
    return collections.Counter(tuple(r) for r in df.select(*cols).collect())


def test_landing_survives_restarts(spark, sf01, split_feed):
    base = new_work_dir(spark, "landing-test")
    for _ in range(4):
        q = FD.run_landing(FD.subscribe(spark, path=split_feed, max_files_per_trigger=2), f"{base}/out",
                           f"{base}/ckpt", available_now=False)
        q.awaitTermination(8)
        q.stop()
    q = FD.run_landing(FD.subscribe(spark, path=split_feed), f"{base}/out", f"{base}/ckpt")
    q.awaitTermination()
    landed = spark.read.parquet(f"{base}/out")
    cols = ["topic", "topic_partition", "topic_offset", "value"]
    assert _rows(landed, cols) == _rows(read_table(spark, sf01, "feed_messages"), cols)
    day = landed.select("arrival_day", "arrived_at").distinct().collect()
    from zoneinfo import ZoneInfo
    assert all(r["arrived_at"].replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo("America/New_York")).date()
               == r["arrival_day"] for r in day)


def test_stream_equals_batch_for_last_per_second(spark, sf01, split_feed):
    base = new_work_dir(spark, "lps-test")
    # Merged after every second batch, so that merged and single folders are both read.
    q = RT.run(FD.subscribe(spark, path=split_feed, max_files_per_trigger=1), f"{base}/out", f"{base}/ckpt",
               FD.latest_messages, FD.message_day(), merge_every=2)
    q.awaitTermination()
    assert all(RT._folders(spark, f"{base}/out"))
    streamed = FD.last_per_second(RT.read(spark, f"{base}/out"))
    batch = FD.last_per_second(read_table(spark, sf01, "feed_messages"))
    cols = ["topic", "arrival_second", "topic_partition", "topic_offset", "value"]
    assert _rows(streamed, cols) == _rows(batch, cols)


def test_publish_then_decode_round_trip(spark, sf001):
    base = new_work_dir(spark, "publish-test")
    posts = spark.readStream.schema(POST_LANDING).parquet(f"{sf001}/tweet_landin[g].parquet")
    ticks = spark.readStream.schema(TICK_LANDING).parquet(f"{sf001}/tick_landin[g].parquet")
    q = FD.run_publish(FD.encode_posts(posts).unionByName(FD.encode_ticks(ticks)), f"{base}/ckpt",
                       path=f"{base}/out")
    q.awaitTermination()
    published = spark.read.parquet(f"{base}/out")
    sent = published.where(F.col("topic") == "social-posts").select("value").collect()
    assert all(json.loads(r["value"]).startswith("{") for r in sent)
    messages = published.select("topic", F.lit(0).alias("topic_partition"),
                                F.monotonically_increasing_id().alias("topic_offset"), "value",
                                F.current_timestamp().alias("arrived_at"))
    decoded, quarantine = FD.decode(messages)
    assert quarantine.count() == 0
    landing = read_table(spark, sf001, "tweet_landing")
    expected = _rows(landing.select(F.col("id"), "created_at", "text", "extended_tweet.full_text"),
                     ["id", "created_at", "text", "full_text"])
    got = _rows(decoded.where("topic = 'social-posts'"), ["post_id", "post_created_at", "post_text", "post_full_text"])
    assert got == expected
    ticks_in = _rows(read_table(spark, sf001, "tick_landing"), ["id", "price", "timestamp"])
    ticks_out = _rows(decoded.where("topic = 'price-ticks'"), ["tick_symbol", "tick_price", "tick_ms"])
    assert ticks_in == ticks_out


def test_decode_accepts_one_or_two_encodings(spark):
    # Made-up messages: a post encoded twice, once, a truncated one and an empty one.
    obj = {"id": 5, "created_at": "Thu Mar 07 14:00:05 +0000 2024", "text": "café \U0001F680",
           "extended_tweet": {"full_text": "long"}}
    rows = [("social-posts", 0, 1, json.dumps(json.dumps(obj))), ("social-posts", 0, 2, json.dumps(obj)),
            ("social-posts", 0, 3, json.dumps(obj)[:20]), ("price-ticks", 0, 4, ""),
            ("price-ticks", 0, 5, json.dumps({"id": "ORBQ", "price": 1.5, "timestamp": 7, "extra": 1}))]
    df = spark.createDataFrame([r + (None,) for r in rows], FEED_MESSAGE)
    decoded, quarantine = FD.decode(df)
    got = {r["topic_offset"]: r for r in decoded.collect()}
    assert set(got) == {1, 2, 5}
    assert got[1]["post_text"] == "café 🚀" and got[2]["post_full_text"] == "long" and got[1]["post_id"] == 5
    assert got[5]["tick_symbol"] == "ORBQ" and got[5]["post_id"] is None
    assert sorted(r["topic_offset"] for r in quarantine.collect()) == [3, 4]


def test_cashtag_and_tick_filters(spark):
    # Made-up messages exercising whole-cashtag matching and exact tick symbols.
    def post(text, symbols=True):
        o = {"id": 1, "text": text}
        if symbols:
            o["entities"] = {"symbols": []}
        return json.dumps(json.dumps(o))
    rows = [("social-posts", 0, 1, post("buy $orbq now")), ("social-posts", 0, 2, post("buy $ORBQL")),
            ("social-posts", 0, 3, post("$ORBQ", symbols=False)), ("social-posts", 0, 4, post("x$KWNT_ y $KWNT.")),
            ("price-ticks", 0, 5, json.dumps({"id": "ORBQ", "price": 2.0, "timestamp": 9})),
            ("price-ticks", 0, 6, json.dumps({"id": "orbq", "price": 2.0})),
            ("price-ticks", 0, 7, json.dumps(json.dumps({"id": "ORBQ"})))]
    df = spark.createDataFrame([r + (None,) for r in rows], FEED_MESSAGE)
    kept = [r["topic_offset"] for r in FD.cashtag_filter(df, ["ORBQ", "KWNT"]).collect()]
    assert sorted(kept) == [1, 4]
    ticks = FD.tick_filter(df, ["ORBQ", "KWNT"]).collect()
    assert [(r["topic_offset"], r["ticker"], r["price"], r["event_ms"]) for r in ticks] == [(5, "ORBQ", 2.0, 9)]


def test_live_minutes_equal_batch_when_nothing_is_late(spark, sf01):
    base = new_work_dir(spark, "live-test")
    ticks = spark.readStream.schema(TICK_LANDING).parquet(f"{sf01}/tick_landin[g].parquet")
    watchlist = read_table(spark, sf01, "watchlist")
    q = RT.run(FD.timely_prices(ticks, watchlist, "1000 days"), f"{base}/out", f"{base}/ckpt", FD.price_sums, FD.minute_day())
    q.awaitTermination()
    live = FD.live_price_minutes(RT.read(spark, f"{base}/out"))
    batch = A.price_per_minute(read_table(spark, sf01, "tick_landing").where("price is not null"), watchlist)
    got = {(r["ticker"], r["minute"]): r["price"] for r in live.collect()}
    want = {(r["ticker"], r["minute"]): r["price"] for r in batch.collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 1e-9 * max(1.0, abs(want[k])) for k in want)


@pytest.mark.parametrize("files", [1, 10])
def test_live_prices_do_not_depend_on_batches_or_future_ticks(spark, files):
    # Made-up ticks: one dated a year ahead comes before others of its own day.
    at = dt.datetime(2024, 3, 7, 15, 10, tzinfo=dt.timezone.utc)
    ms = int(at.timestamp() * 1000)
    year = 365 * 86_400_000
    base = new_work_dir(spark, "future-test")
    for i, (price, when, late) in enumerate([(1.0, ms, 0), (9.0, ms + year, 0), (3.0, ms + 59_000, 1), (5.0, ms + 60_000, 3)]):
        row = {"id": "ORBQ", "price": price, "timestamp": when, "arrived_at": at + dt.timedelta(hours=late)}
        spark.createDataFrame([row], TICK_LANDING).write.parquet(f"{base}/ticks/part{i}")
    watchlist = spark.createDataFrame([("ORBQ", "O")], "ticker string, display_name string")
    ticks = spark.readStream.schema(TICK_LANDING).option("maxFilesPerTrigger", files).parquet(f"{base}/ticks/*")
    for _ in range(2):
        RT.run(FD.timely_prices(ticks, watchlist), f"{base}/log", f"{base}/ckpt", FD.price_sums, FD.minute_day()).awaitTermination()
    live = FD.live_price_minutes(RT.read(spark, f"{base}/log")).select(F.unix_millis("minute").alias("m"), "price", "ticks")
    assert sorted(map(tuple, live.collect())) == [(ms, 2.0, 2), (ms + year, 9.0, 1)]


@pytest.mark.parametrize("files", [1, 10])
def test_live_sentiment_follows_a_copy_that_drops_its_symbol_days_later(spark, files):
    base = new_work_dir(spark, "retract-test")
    utc = dt.timezone.utc
    created = (2021, 9, 30, 14, 0, 5)
    # Made-up copies of one post: the first names AAPL, one that is sent four days later names nothing.
    first = golden._post(1, 10, "ann", created, ["AAPL"])
    resend = golden._post(1, 10, "ann", created, [], arrived=dt.datetime(2021, 10, 4, 15, 0, tzinfo=utc))
    other = golden._post(2, 11, "bob", created, ["AAPL"])
    later = golden._post(3, 11, "bob", (2021, 10, 4, 14, 0, 5), ["AAPL"])
    for i, rows in enumerate([[first, other], [later], [resend]]):
        spark.createDataFrame(rows, POST_LANDING).coalesce(1).write.parquet(f"{base}/posts/part{i}")
    scores = spark.createDataFrame([(1, "positive", dt.datetime(2021, 10, 1, tzinfo=utc)),
                                    (2, "negative", dt.datetime(2021, 10, 1, tzinfo=utc))], SCORE)
    watchlist = spark.createDataFrame([("AAPL", "A")], "ticker string, display_name string")
    stream = spark.readStream.schema(POST_LANDING).option("maxFilesPerTrigger", files).parquet(f"{base}/posts/*")
    for _ in range(2):
        RT.run(FD.post_copies(stream), f"{base}/log", f"{base}/ckpt", FD.latest_copies, FD.post_day()).awaitTermination()
        live = FD.live_sentiment_minutes(RT.read(spark, f"{base}/log"), scores, watchlist)
        assert [(r["ticker"], r["positive_count"], r["negative_count"]) for r in live.collect()] == [("AAPL", 0, 1)]


def test_landed_messages_give_the_same_clean_posts_as_the_table(spark, sf001):
    day = dt.date(2024, 3, 7)
    arrival = F.lit("2024-03-07 23:00:00").cast("timestamp")
    landing = read_table(spark, sf001, "tweet_landing").withColumn("arrived_at", arrival)
    messages = FD.encode_posts(landing).withColumn("arrived_at", arrival)
    landed = FD.landed_rows(messages, "social-posts", POST_LANDING)
    want, got = (_rows(N.process_tweets(x, day), ["*"]) for x in (landing, landed))
    assert want and got == want
