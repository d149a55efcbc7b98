"""From raw feeds to clean tables: land both feeds, then run the nightly cleaning on what was landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_pulse import DEFAULT_ZONE
from market_pulse.plans import nightly as N
from market_pulse.plans.jobs import _messages, _run_twice, _stream_dirs
from market_pulse.schemas import CONTRACTS, POST_LANDING, POST_TOPIC, TICK_LANDING, TICK_TOPIC
from market_pulse.sources import store as ST
from market_pulse.streaming import feeds as FD

#: Where a message stands in its topic; of copies that arrived at the same instant the last one counts.
PLACE = ("topic_partition", "topic_offset")
#: Stored rows are sorted by this column.
ORDER = {"tweets": "tweet_created_at", "users": "user_created_at", "ticks": "datetime"}


def clean_landed(spark: SparkSession, landed: str, store_root: str, day=None, zone: str = DEFAULT_ZONE) -> None:
    """Clean one business day, or without ``day`` every day, of the messages landed under ``landed``.

    Each day of ``tweets``, ``users`` and ``ticks`` under ``store_root`` is replaced, its rows in time order.
    Messages that don't decode go to ``quarantine``, filed by arrival day.
    """
    messages = spark.read.parquet(landed)
    if day is not None:
        messages = FD.landed_on(messages, day)
    posts = N.every_days_posts(FD.landed_rows(messages, POST_TOPIC, POST_LANDING, keep=PLACE), zone, then=PLACE).persist()
    ticks = N.every_days_ticks(FD.landed_rows(messages, TICK_TOPIC, TICK_LANDING), zone)
    tables = {"tweets": N.tweets_table(posts, "day"), "users": N.users_table(posts, "day"), "ticks": N.ticks_table(ticks, "day")}
    try:
        for name, rows in tables.items():
            path, order = f"{store_root}/{name}", ["day", ORDER[name]]
            if day is not None:
                rows = rows.where(F.col("day") == F.lit(str(day)).cast("date"))
            # Ranges of time, so that a busy day is written by several tasks and its files follow each other.
            ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
            if day is not None:
                ST.write_day(ordered, path, day)
            else:
                ordered.write.mode("overwrite").partitionBy("day").parquet(path)
    finally:
        posts.unpersist()
    quarantine = FD.decode(messages)[1].withColumn("arrival_day", FD.message_day(zone))
    (quarantine.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("arrival_day")
     .parquet(f"{store_root}/quarantine"))


def nightly_from_feed(spark: SparkSession, root: str, day=None, store_root: str | None = None) -> DataFrame:
    """Land the raw feeds, clean every business day (or only ``day``), and return the stored clean posts."""
    landed, checkpoint = _stream_dirs(spark, "feed-nights")
    store_root = store_root or f"{landed}-clean"
    _run_twice(lambda: FD.run_landing(_messages(spark, root), landed, checkpoint))
    for _ in range(2):  # a rerun replaces the days
        clean_landed(spark, landed, store_root, day)
    columns = CONTRACTS["tweets"]
    return ST.read_store(spark, f"{store_root}/tweets", columns).select("day", *columns.fieldNames())
