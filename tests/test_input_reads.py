"""The nights read their input once, and odd rows give what they should."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_pulse.plans import jobs, pipeline
from market_pulse.schemas import SCORE, TICK_LANDING
from market_pulse.session import new_work_dir
from tests import golden

UTC = dt.timezone.utc


def counted(df: DataFrame):
    """The same rows, and a counter of how many were read."""
    read = df.sparkSession.sparkContext.accumulator(0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), read


def test_detail_nights_read_the_scores_once(spark, monkeypatch):
    posts, _, _, watchlist = golden.frames(spark)
    early, late = dt.datetime(2021, 10, 1, 6, tzinfo=UTC), dt.datetime(2021, 10, 1, 7, tzinfo=UTC)
    # Post 1 was scored again, post 2 twice alike, post 3 without a label; post 6 has no score.
    rows = [(1, "positive", late), (1, "negative", early), (2, "neutral", late), (2, "neutral", late), (3, None, late),
            (7, "negative", late), (99, "positive", late), (None, "positive", late)]
    scores, read = counted(spark.createDataFrame(rows, SCORE))
    tables = {"tweet_landing": posts, "tweet_scores": scores, "watchlist": watchlist}
    monkeypatch.setattr(jobs, "_t", lambda spark, root, name: tables[name])
    found = jobs.append_ticker_tweets(spark, "", golden.DAY, golden.DAY + dt.timedelta(days=1)).collect()
    assert sorted((r.ticker, r.tweet_id, r.user_name, str(r.sentiment)) for r in found) == [
        ("AAPL", 1, "ann", "positive"), ("AAPL", 1, "ann2", "positive"), ("AAPL", 2, "bob", "neutral"),
        ("AAPL", 7, "di", "negative"), ("AMZN", 2, "bob", "neutral"), ("GOOG", 3, "ann", "None"), ("GOOG", 3, "ann2", "None")]
    assert read.value == len(rows)


def test_a_night_reads_the_landed_ticks_once(spark):
    posts, _, ticks, watchlist = golden.frames(spark)
    at, arrived = 1633010400100, dt.datetime(2021, 9, 30, 14, 0, 1, tzinfo=UTC)
    # A repeated tick; ticks without a price, a symbol and a time; one timed on the day before.
    odd = [("AAPL", 100.0, at), ("AAPL", None, at), (None, 7.0, at), ("AAPL", 7.0, None), ("AAPL", 7.0, at - 86_400_000)]
    ticks = ticks.union(spark.createDataFrame([(*t, 0.0, 1000, 0.0, arrived) for t in odd], TICK_LANDING))
    landed, read = counted(ticks)

    class Model:
        """Calls every post neutral."""

        def transform(self, posts, text):
            return posts.withColumn("predicted", F.lit("neutral"))

    root = new_work_dir(spark, "ticks-once")
    written = {r.table_name: r.rows for r in pipeline.run_night(spark, posts, landed, watchlist, Model(), root, golden.DAY).collect()}
    assert (written["ticks"], written["price_minutes"]) == (7, 3)
    prices = {(r.ticker, r.minute.minute): round(r.price, 3) for r in spark.read.parquet(f"{root}/price_minutes").collect()}
    assert prices == {("AAPL", 0): 100.667, ("AAPL", 1): 105.0, ("AMZN", 0): 3300.0}
    assert read.value == ticks.count()
