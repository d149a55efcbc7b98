"""A hand-made business day, 2021-09-30 in New York (UTC-4), with known answers.

The posts, authors, tickers and prices below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from market_pulse.schemas import POST_LANDING, SCORE, TICK_LANDING

DAY = dt.date(2021, 9, 30)
UTC = dt.timezone.utc


def _feed_time(t: dt.datetime) -> str:
    return t.strftime("%a %b %d %H:%M:%S +0000 %Y")


def _post(tweet_id, user_id, name, created, symbols, arrived=None):
    created_dt = dt.datetime(*created, tzinfo=UTC)
    syms = [{"indices": [0, len(s) + 1], "text": s} for s in symbols]
    user = {"id": user_id, "name": name, "created_at": "Mon Jan 04 10:00:00 +0000 2016", "location": None,
            "description": None, "followers_count": 10, "statuses_count": 20, "verified": False}
    return (tweet_id, _feed_time(created_dt), '<a href="https://client.example" rel="nofollow">Quill</a>', 0, 0,
            f"post {tweet_id} " + " ".join("$" + s for s in symbols), None, {"symbols": syms}, user,
            arrived or created_dt + dt.timedelta(seconds=2))


POSTS = [
    _post(1, 10, "ann", (2021, 9, 30, 14, 0, 5), ["aapl"]),
    _post(1, 10, "ann", (2021, 9, 30, 14, 0, 5), ["aapl"]),
    _post(2, 11, "bob", (2021, 9, 30, 14, 0, 59), ["AAPL", "AMZN"]),
    _post(3, 10, "ann2", (2021, 9, 30, 14, 1, 0), ["GOOGL"]),
    _post(4, 12, "cy", (2021, 9, 30, 14, 1, 30), []),
    _post(5, 13, "di", (2021, 9, 30, 3, 59, 59), ["AAPL"]),
    _post(6, 14, "ed", (2021, 9, 30, 4, 0, 0), ["AMZN", "AMZN"]),
    _post(7, 13, "di", (2021, 10, 1, 4, 0, 0), ["AAPL"]),
]

SCORES = [(1, "positive"), (2, "negative"), (3, "neutral"), (4, "neutral"), (5, "positive"), (6, "positive"),
          (7, "negative")]

TICKS = [("AAPL", 100.0, 1633010400100), ("AMZN", 3300.0, 1633010400900), ("AAPL", 102.0, 1633010459999),
         ("AAPL", 105.0, 1633010460000)]

TICKERS = ["AAPL", "GOOG", "AMZN"]


def frames(spark):
    posts = spark.createDataFrame(POSTS, POST_LANDING)
    scored_at = dt.datetime(2021, 10, 1, 7, 0, tzinfo=UTC)
    scores = spark.createDataFrame([(i, s, scored_at) for i, s in SCORES], SCORE)
    ticks = spark.createDataFrame(
        [(s, p, ms, 0.0, 1000, 0.0, dt.datetime.fromtimestamp(ms / 1000, UTC)) for s, p, ms in TICKS],
        TICK_LANDING)
    watchlist = spark.createDataFrame([(t, t) for t in TICKERS], "ticker string, display_name string")
    return posts, scores, ticks, watchlist
