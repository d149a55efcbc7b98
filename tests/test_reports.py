"""The dashboard, the reports over whole days, the feed's clean tables and the rebuilt history."""

from __future__ import annotations

import datetime as dt
import os
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from market_pulse.functions import times as TM
from market_pulse.operators import posts as P
from market_pulse.operators import reports as R
from market_pulse.operators import serving as S
from market_pulse.plans import dashboard, expected_sql, feed_nights, jobs
from market_pulse.plans import nightly as N
from market_pulse.schemas import PRICE_MINUTES, SENTIMENT_MINUTES, TICK_LANDING
from market_pulse.session import new_work_dir
from market_pulse.sources import store as ST
from market_pulse.sources.tables import read_table
from market_pulse.streaming import feeds as FD
from market_pulse.streaming import running as RT
from tests.compare import duckdb_over, same_rows, spark_rows, sql_rows

JOBS = {"live_dashboard": dashboard.live_dashboard, "daily_ticker_report": dashboard.daily_ticker_report,
        "audit_stored_minutes": dashboard.audit_stored_minutes, "nightly_from_feed": feed_nights.nightly_from_feed}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(expected_sql.BY_REPORT))
def test_report_matches_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    ok, why = same_rows(spark_rows(JOBS[name](spark, root)), sql_rows(duckdb_over(root), expected_sql.BY_REPORT[name]))
    assert ok, f"{name}: {why}"


def at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, minute, tzinfo=dt.timezone.utc)


def tick(price: float | None, when: dt.datetime, arrived: dt.datetime | None = None) -> dict:
    return {"id": "ORBQ", "price": price, "timestamp": int(when.timestamp() * 1000), "arrived_at": arrived or when}


@pytest.fixture(scope="module")
def watchlist(spark):
    return spark.createDataFrame([("ORBQ", "O")], "ticker string, display_name string")


def test_merging_the_live_log_leaves_unchanged_days_alone(spark, watchlist):
    base = new_work_dir(spark, "merge-test")
    # Made-up ticks: the first batches bring two days, later ones only the second day.
    for i, (price, day) in enumerate([(1.0, 5), (2.0, 6), (3.0, 5), (4.0, 6), (6.0, 6), (8.0, 6)]):
        spark.createDataFrame([tick(price, at(day, 15))], TICK_LANDING).coalesce(1).write.parquet(f"{base}/ticks/part{i}")
    ticks = spark.readStream.schema(TICK_LANDING).option("maxFilesPerTrigger", 1).parquet(f"{base}/ticks/*")
    prices = FD.timely_prices(ticks, watchlist)
    RT.run(prices, f"{base}/log", f"{base}/ckpt", FD.price_sums, FD.minute_day(), merge_every=2).awaitTermination()
    days, batches = RT._folders(spark, f"{base}/log")
    assert {day: folder.split("merged=")[1][0] for day, folder in days.items()} == {"2024-03-05": "2", "2024-03-06": "4"}
    assert [b.rsplit("=", 1)[1] for b in batches] == ["5"]
    live = FD.live_price_minutes(RT.read(spark, f"{base}/log"))
    assert sorted((r.price, r.ticks) for r in live.collect()) == [(2.0, 2), (5.0, 4)]
    fewer = FD.live_price_minutes(RT.read(spark, f"{base}/log", without={"2024-03-05"}))
    assert [r.ticks for r in fewer.collect()] == [4]
    # A merge that didn't end is passed over.
    RT.read(spark, f"{base}/log").write.parquet(f"{base}/log/merged=5/day=2024-03-06")
    assert RT._folders(spark, f"{base}/log") == (days, batches)


def test_live_ticks_never_change_a_stored_day(spark, watchlist, sf001):
    base = new_work_dir(spark, "dashboard-test")
    scores = read_table(spark, sf001, "tweet_scores")
    posts = read_table(spark, sf001, "tweet_landing").limit(0)
    posts.write.parquet(f"{base}/posts/none")
    # Made-up store: March 5 is stored, with one minute that the feed contradicts.
    counts = spark.createDataFrame([("ORBQ", at(5, 15), 1, 2, 3)], SENTIMENT_MINUTES)
    stored = spark.createDataFrame([("ORBQ", at(5, 15), 100.0)], PRICE_MINUTES)

    def shown() -> dict:
        ticks = spark.readStream.schema(TICK_LANDING).parquet(f"{base}/ticks/*")
        stream = spark.readStream.schema(posts.schema).parquet(f"{base}/posts/*")
        for query in dashboard.follow_feeds(stream, ticks, watchlist, f"{base}/live"):
            query.awaitTermination()
        rows = dashboard.dashboard(spark, f"{base}/live", scores, watchlist, counts, stored)
        return {(r.day, r.hour): (r.positive_count, r.price, r.provisional)
                for r in rows.select("*", F.dayofmonth("minute").alias("day"), F.hour("minute").alias("hour")).collect()}

    spark.createDataFrame([tick(7.0, at(5, 15)), tick(7.0, at(5, 16)), tick(8.0, at(6, 15))], TICK_LANDING).write.parquet(f"{base}/ticks/a")
    assert shown() == {(5, 15): (1, 100.0, False), (6, 15): (0, 8.0, True)}
    spark.createDataFrame([tick(9.0, at(5, 15)), tick(10.0, at(6, 15))], TICK_LANDING).write.parquet(f"{base}/ticks/b")
    assert shown() == {(5, 15): (1, 100.0, False), (6, 15): (0, 9.0, True)}


def test_daily_prices_follow_a_full_order_and_skip_days_without_ticks(spark, watchlist):
    first, last = at(5, 15), at(5, 20)
    # Made-up ticks: equal times, repeated rows, and prices that don't count.
    rows = [tick(5.0, first, at(5, 16)), tick(3.0, first), tick(4.0, first), tick(9.0, last), tick(6.0, last, at(5, 21)), tick(7.0, last, at(5, 21)),
            tick(0.0, at(5, 14)), tick(None, at(5, 14)), tick(float("nan"), at(5, 22)), tick(float("inf"), at(5, 22)), tick(10.0, at(8, 15))]
    found = R.daily_prices(spark.createDataFrame(rows * 2, TICK_LANDING), watchlist).orderBy("day").collect()
    assert [(r.day.day, *r[2:]) for r in found] == [(5, 4.0, 9.0, 3.0, 7.0, None), (8, 10.0, 10.0, 10.0, 10.0, 3.0)]


def test_author_reach_is_close_and_ignores_order(spark, sf01):
    # Made-up posts: 30,000 authors, many of them on both days, and one post without an author.
    rows = spark.range(60_000).select(
        (F.col("id") % 30_000).alias("user_id"), F.lit("ORBQ").alias("ticker"),
        F.when(F.col("id") < 40_000, F.lit(at(5, 15))).otherwise(F.lit(at(9, 15))).alias("tweet_created_at"))
    rows = rows.unionByName(spark.createDataFrame([(None, "ORBQ", at(20, 15))], rows.schema))
    found = []
    for order in (F.col("user_id"), F.xxhash64("user_id")):
        summaries = S.author_summaries(rows.repartition(5, order).sortWithinPartitions(order))
        found.append({(r.last_day.day, r.days): r.authors for r in S.author_reach(summaries).collect()})
        assert S.authors_between(summaries, "2024-03-06", "2024-03-09").first().authors == pytest.approx(20_000, rel=0.05)
    assert found[0] == found[1]
    exact = {(5, 7): 30_000, (5, 30): 30_000, (9, 7): 30_000, (9, 30): 30_000, (20, 7): 0, (20, 30): 30_000}
    assert found[0].keys() == exact.keys() and all(abs(found[0][k] - n) <= max(2, 0.05 * n) for k, n in exact.items())

    posts = P.kept_posts(read_table(spark, sf01, "tweet_landing"), with_text=False).where("tweet_created_at IS NOT NULL")
    mentions = P.mentions_by_symbol(posts, read_table(spark, sf01, "watchlist")).select(
        "ticker", "user_id", TM.local_date("tweet_created_at").alias("day")).distinct().collect()
    reach = dashboard.author_reach(spark, sf01).collect()
    assert {(r.ticker, r.last_day) for r in reach} == {(m.ticker, m.day) for m in mentions}
    for r in reach:
        n = len({m.user_id for m in mentions if m.ticker == r.ticker and 0 <= (r.last_day - m.day).days < r.days} - {None})
        assert abs(r.authors - n) <= max(2, 0.05 * n)


def test_a_backfilled_day_only_matches(spark, sf01):
    day = dt.date(2024, 3, 5)
    audit = dashboard.audit_stored_minutes(spark, sf01, stored_counts=jobs.backfill_day(spark, sf01, day, runs=1))
    rows = audit.where((F.col("table_name") == "minute_store") & (F.col("day") == F.lit(day))).collect()
    assert rows and all(r.matching > 0 and r.differing == r.missing == r.unfounded == 0 for r in rows)


def test_published_tables_give_the_same_clean_tables(spark, sf001):
    base = new_work_dir(spark, "feed-test")
    landing, ticks = read_table(spark, sf001, "tweet_landing"), read_table(spark, sf001, "tick_landing")
    messages = FD.encode_posts(landing, "arrived_at").unionByName(FD.encode_ticks(ticks, "arrived_at"))
    (FD.with_arrival_day(messages.withColumns({"topic_partition": F.lit(0), "topic_offset": F.monotonically_increasing_id()}))
     .write.partitionBy("topic", "arrival_day").parquet(f"{base}/landed"))
    feed_nights.clean_landed(spark, f"{base}/landed", f"{base}/all")
    for day in (dt.date(2024, 3, 7), dt.date(2024, 3, 10)):
        for _ in range(2):
            feed_nights.clean_landed(spark, f"{base}/landed", f"{base}/one", day)
        expected = {"tweets": N.process_tweets(landing, day), "users": N.process_users(landing, day), "ticks": N.process_ticks(ticks, day)}
        for name, rows in expected.items():
            want = sorted(map(repr, spark_rows(rows)))
            for folder in ("all", "one"):
                assert sorted(map(repr, spark_rows(ST.read_day(spark, f"{base}/{folder}/{name}", day).drop("day")))) == want and want


def test_trending_terms_match_brute_force(spark):
    # Made-up mentions over five days; the terms of the last days shift.
    draw = random.Random(5)
    rows = [("AB"[i % 2], at(4 + day, 15), draw.choices("abcdefghijklmnop"[day:day + 12], k=draw.randint(0, 5)))
            for day in range(5) for i in range(30 + 7 * day)]
    expected = set()
    for ticker in "AB":
        for day in range(5, 9):
            now = [set(terms) for t, when, terms in rows if t == ticker and when.day == day]
            past = [set(terms) for t, when, terms in rows if t == ticker and when.day < day]
            found = []
            for term in set().union(*now):
                a, b = (sum(term in terms for terms in part) for part in (now, past))
                if a >= 2 and Fraction(a, len(now)) >= 3 * Fraction(b, len(past)):
                    found.append((-a, b, term))
            expected |= {(dt.date(2024, 3, day), ticker, i + 1, term, -a, b) for i, (a, b, term) in enumerate(sorted(found)[:10])}
    mentions = spark.createDataFrame(rows, "ticker string, tweet_created_at timestamp, terms array<string>")
    assert expected and {tuple(r) for r in R.trending_terms(mentions).collect()} == expected


def test_trending_terms_of_landed_posts(spark, sf001):
    found = dashboard.trending_terms(spark, sf001).collect()
    assert found and all(r.posts >= 2 and 1 <= r["rank"] <= 10 for r in found)
    assert len({(r.day, r.ticker, r["rank"]) for r in found}) == len(found)
