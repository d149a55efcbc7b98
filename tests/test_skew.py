"""Hot keys: a post landed thousands of times and one author with a third of the posts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from market_pulse.operators import analytics as A
from market_pulse.operators import posts as P
from market_pulse.schemas import POST_LANDING, SCORE
from tests import golden
from tests.test_plans import plan

UTC = dt.timezone.utc


def _skewed(spark):
    # Made-up posts: post 1 is re-delivered 3,000 times and author 7 writes a third of the rest.
    copies = [golden._post(1, 7, "bot", (2021, 9, 30, 14, 0, 5), ["AAPL"],
                           arrived=dt.datetime(2021, 9, 30, 14, 0, 6, tzinfo=UTC) + dt.timedelta(seconds=i % 50))
              for i in range(3000)]
    others = [golden._post(100 + i, 7 if i % 3 == 0 else 1000 + i, "bot" if i % 3 == 0 else f"u{i}",
                           (2021, 9, 30, 14, i % 60, 0), ["AAPL", "AMZN"] if i % 2 else ["GOOG"])
              for i in range(1500)]
    landing = spark.createDataFrame(copies + others, POST_LANDING).repartition(6)
    scores = spark.createDataFrame(
        [(i, "positive" if i % 2 else "negative", dt.datetime(2021, 10, 1, tzinfo=UTC))
         for i in [1] + list(range(100, 1600))], SCORE)
    watchlist = spark.createDataFrame([(t, t) for t in golden.TICKERS], "ticker string, display_name string")
    return landing, scores, watchlist


def test_hot_keys_give_exact_results(spark):
    landing, scores, watchlist = _skewed(spark)
    dedup = {r["tweet_id"]: r["copies"] for r in P.dedup_posts(landing).collect()}
    assert dedup[1] == 3000 and len(dedup) == 1501
    minutes = A.sentiment_per_minute(landing, scores, watchlist)
    total = minutes.agg(F.sum("positive_count") + F.sum("negative_count")).first()[0]
    # Post 1 counts once; odd posts name AAPL and AMZN, even posts GOOG.
    assert total == 1 + 750 * 2 + 750
    detail = A.ticker_tweet_detail(landing, scores, watchlist)
    assert detail.where("user_name = 'bot'").select("tweet_id").distinct().count() == 1 + 500


def test_deduplication_and_counts_reduce_before_the_shuffle(spark):
    landing, scores, watchlist = _skewed(spark)
    text = plan(A.sentiment_per_minute(landing, scores, watchlist))
    assert "partial_max" in text and "partial_count" in text
    assert text.index("partial_max") > text.index("Exchange")  # partial step sits below the exchange
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
