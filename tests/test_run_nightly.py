"""The nightly entry point runs a day end to end into a seeded store."""

from __future__ import annotations

from market_pulse.functions import text as TX
from market_pulse.operators import sentiment as M
from market_pulse.plans import pipeline, run_landing, run_nightly
from market_pulse.session import new_work_dir
from market_pulse.sources import store as ST
from market_pulse.sources.tables import read_table


def test_entry_point_writes_the_day(spark, sf001):
    store = new_work_dir(spark, "nightly-entry")
    pipeline.seed_store(spark, store, read_table(spark, sf001, "minute_store"), read_table(spark, sf001, "price_store"))
    model = f"{new_work_dir(spark, 'nightly-model')}/m"
    M.fit_sentiment(M.labelled_rows(read_table(spark, sf001, "labelled_posts")),
                    TX.emoji_lookup(read_table(spark, sf001, "emoji_names"))).save(model)
    args = ["--tables", sf001, "--store", store, "--model", model, "--day", "2024-03-07", "--master", "local[2]"]
    run_nightly.main(args)
    tweets = ST.read_store(spark, f"{store}/staging/tweets")
    staged = tweets.count()
    assert staged > 0 and {r["day"].isoformat() for r in tweets.select("day").distinct().collect()} == {
        "2024-03-07"}
    before = ST.read_store(spark, f"{store}/ticker_tweets").count()
    run_nightly.main(args)
    assert ST.read_store(spark, f"{store}/ticker_tweets").count() == before
    assert ST.read_store(spark, f"{store}/staging/tweets").count() == staged


def test_landed_feeds_reach_the_nightly_run(spark, sf001):
    from market_pulse.streaming import feeds
    landed = new_work_dir(spark, "landed-entry")
    args = ["--messages", f"{sf001}/feed_message[s].parquet", "--out", f"{landed}/out", "--checkpoint", f"{landed}/ckpt",
            "--once", "--master", "local[2]"]
    for _ in range(2):
        run_landing.main(args)
    posts, ticks = feeds.landed_day(spark, f"{landed}/out", "2024-03-07")
    assert posts.columns == read_table(spark, sf001, "tweet_landing").columns
    assert posts.count() > 0 and ticks.where("id is not null and price is not null").count() > 0
    first, last = posts.selectExpr("min(arrived_at)", "max(arrived_at)").first()
    assert first.year == last.year == 2024 and (last - first).days < 2
