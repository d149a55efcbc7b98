"""Command-line entry for the nightly batch, for ``spark-submit``.

    spark-submit --py-files market_pulse.zip market_pulse/plans/run_nightly.py \
        --tables /data/tables --store /data/store --model /data/models/sentiment [--day 2024-03-07]

The day defaults to yesterday in the business zone.  With ``--landed`` posts
and ticks come from the messages that ``run_landing`` stored.  The store must
already hold the analytic tables (see ``pipeline.seed_store``).
"""

from __future__ import annotations

import argparse
import logging

from market_pulse import DEFAULT_ZONE
from market_pulse.functions import times as TM
from market_pulse.operators import sentiment as M
from market_pulse.plans import pipeline
from market_pulse.session import build_session
from market_pulse.sources.tables import read_table
from market_pulse.streaming import feeds


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run the nightly batch for one business day.")
    parser.add_argument("--tables", required=True, help="folder holding the landed tables")
    parser.add_argument("--landed", default=None, help="folder of landed messages to take posts and ticks from")
    parser.add_argument("--store", required=True, help="folder of the staging and analytic tables")
    parser.add_argument("--model", required=True, help="folder of the saved sentiment model")
    parser.add_argument("--day", default=None, help="business day (default: yesterday)")
    parser.add_argument("--zone", default=DEFAULT_ZONE)
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = build_session(args.master) if args.master else build_session_from_submit()
    day = TM.as_date(args.day) if args.day else TM.yesterday(args.zone)
    model = M.SentimentModel.load(spark, args.model)
    if args.landed:
        posts, ticks = feeds.landed_day(spark, args.landed, day)
    else:
        posts, ticks = (read_table(spark, args.tables, name) for name in ("tweet_landing", "tick_landing"))
    written = pipeline.run_night(spark, posts, ticks, read_table(spark, args.tables, "watchlist"), model, args.store,
                                 day, args.zone)
    for row in written.collect():
        logging.getLogger(__name__).info("%s: %s rows written for %s", row["table_name"], row["rows"], day)


def build_session_from_submit():
    """The session spark-submit configured, with the settings the jobs rely on."""
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.getOrCreate()
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


if __name__ == "__main__":
    main()
