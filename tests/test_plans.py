"""Plan shape: no Python in the hot path, pushed-down filters, no single-task numbering."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from market_pulse.plans import jobs, nightly
from market_pulse.sources.tables import read_table


def plan(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().explainString(
            df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


@pytest.mark.parametrize("name", ["sentiment_per_minute", "price_per_minute", "ticker_tweet_detail", "clean_text",
                                  "process_tweets", "tweet_page", "collected_counts", "approx_unique_authors"])
def test_no_python_udfs(spark, sf01, name):
    text = plan(getattr(jobs, name)(spark, sf01))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_day_filters_reach_the_scan(spark, sf01):
    df = nightly.process_tweets(read_table(spark, sf01, "tweet_landing"), dt.date(2024, 3, 10))
    text = plan(df)
    assert "GreaterThanOrEqual(arrived_at,2024-03-10" in text
    ticks = nightly.process_ticks(read_table(spark, sf01, "tick_landing"), dt.date(2024, 3, 10))
    assert "GreaterThanOrEqual(timestamp" in plan(ticks)


def test_scans_read_only_needed_columns(spark, sf01):
    text = plan(jobs.price_per_minute(spark, sf01))
    assert "ReadSchema: struct<id:string,price:double,timestamp:bigint>" in text


def test_order_by_time_returns_rows_in_position_order(spark, sf01):
    rows = jobs.order_by_time(spark, sf01).collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r["timestamp"] is None, r["timestamp"] or 0, r["id"] or "", r["arrived_at"], r["price"] or 0.0)
            for r in rows]
    assert keys == sorted(keys)


def test_approx_authors_within_bound(spark, sf01):
    from market_pulse.operators import posts as P
    posts = P.kept_posts(read_table(spark, sf01, "tweet_landing"), with_text=False).where(
        F.col("tweet_created_at").isNotNull())
    mentions = P.mentions_by_symbol(posts, read_table(spark, sf01, "watchlist"))
    from market_pulse.functions import times as TM
    exact = {(r["ticker"], r["day"]): r["n"] for r in mentions.groupBy(
        "ticker", TM.local_date("tweet_created_at").alias("day")).agg(F.count_distinct("user_id").alias("n")).collect()}
    approx = {(r["ticker"], r["day"]): r["authors"] for r in jobs.approx_unique_authors(spark, sf01).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= max(2, 0.05 * exact[k]) for k in exact)
    again = {(r["ticker"], r["day"]): r["authors"] for r in jobs.approx_unique_authors(spark, sf01).collect()}
    assert again == approx


READ_ONLY_JOBS = [
    "sentiment_per_minute", "price_per_minute", "sentiment_price_timeline", "sentiment_share", "collected_counts",
    "unique_authors", "approx_unique_authors", "authors_union", "tweet_page", "time_range_slice", "tick_project",
    "tweet_flatten", "tweet_user_split", "process_ticks", "process_tweets", "process_users", "tweets_with_tickers",
    "day_filter", "late_tweet_recovery", "epoch_to_timestamp", "parse_created_at", "source_name", "full_text",
    "array_to_text", "extract_tickers", "describe_emoji", "clean_text", "minute_bucket", "business_day",
    "dedup_tweets", "authors_with_tickers", "author_per_tweet", "tweet_sentiment_join", "ticker_tweet_detail",
    "distinct_detail", "ticker_mentions", "exact_ticker_mentions", "ticker_select", "new_rows_only",
    "tick_range_report", "analytic_scan", "dashboard_load", "label_distribution", "author_renames",
    "ticker_activity_hours", "sentiment_vs_return",
]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_cross_products(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_detail_deduplicates_posts_once(spark, sf01):
    # The author names and the mentions both come from the kept posts; the final adaptive plan
    # must reuse that exchange instead of deduplicating the landed posts twice.
    df = jobs.ticker_tweet_detail(spark, sf01)
    df.collect()
    assert "Reused" in df._jdf.queryExecution().executedPlan().toString()
