"""Reports over whole days: prices and moods per ticker, and stored minutes held against the raw data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from market_pulse import DEFAULT_ZONE
from market_pulse.functions import times as TM
from market_pulse.operators import analytics as A

#: Stored and computed mean prices that are this close count as equal: sums of doubles depend on their order.
PRICE_TOLERANCE = 0.000001


def daily_prices(ticks: DataFrame, watchlist: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Opening, highest, lowest and closing price per watched ticker and day, and the change of the close.

    Ticks without a time or a finite price above zero don't count.  At equal times the first tick to arrive
    opens and the last one closes, then the higher price counts, so repeated ticks change nothing.
    The change is from the latest earlier day with a price, however long ago.
    """
    good = F.col("timestamp").isNotNull() & (F.col("price") > 0) & (F.col("price") < float("inf"))
    rows = A.watched_ticks(ticks, watchlist).where(good & ~F.isnan("price"))
    # All four prices are single aggregates, so each task sends one row per ticker and day.
    days = (rows.groupBy(TM.local_date(TM.epoch_millis_to_instant("timestamp"), zone).alias("day"), "ticker")
            .agg(F.min(F.struct("timestamp", "arrived_at", (-F.col("price")).alias("price"))).alias("first"),
                 F.max("price").alias("high_price"), F.min("price").alias("low_price"),
                 F.max(F.struct("timestamp", "arrived_at", "price")).alias("last")))
    before = F.lag("last.price").over(Window.partitionBy("ticker").orderBy("day"))
    return days.select("day", "ticker", (-F.col("first.price")).alias("open_price"), "high_price", "low_price",
                       F.col("last.price").alias("close_price"), (F.col("last.price") - before).alias("close_change"))


def daily_ticker_report(ticks: DataFrame, minutes: DataFrame, watchlist: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each watched ticker's prices beside how its posts of the day felt; days with either have a row."""
    counts = ("positive_count", "negative_count", "neutral_count")
    moods = (minutes.groupBy(TM.local_date("minute", zone).alias("day"), "ticker")
             .agg(*[F.sum(c).alias(c) for c in counts]))
    return (daily_prices(ticks, watchlist, zone).join(moods, ["day", "ticker"], "full_outer")
            .select("day", "ticker", "open_price", "high_price", "low_price", "close_price", "close_change",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]))


def reconcile(stored: DataFrame, computed: DataFrame, equal: Column, name: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per day and ticker, how many stored minutes match the computed ones, differ, are missing or unfounded.

    ``equal`` compares the columns of ``stored`` and ``computed`` under these names.
    """
    keys = ["ticker", "minute"]
    both = (stored.withColumn("is_stored", F.lit(True)).alias("stored")
            .join(computed.withColumn("is_computed", F.lit(True)).alias("computed"), keys, "full_outer"))
    same = F.coalesce(equal, F.lit(False))
    here, there = F.col("is_stored").isNotNull(), F.col("is_computed").isNotNull()
    return (both.groupBy(F.lit(name).alias("table_name"), TM.local_date("minute", zone).alias("day"), "ticker")
            .agg(F.count_if(here & there & same).alias("matching"), F.count_if(here & there & ~same).alias("differing"),
                 F.count_if(~here).alias("missing"), F.count_if(~there).alias("unfounded")))


def audit_minutes(stored_counts: DataFrame, counts: DataFrame, stored_prices: DataFrame, prices: DataFrame,
                  zone: str = DEFAULT_ZONE) -> DataFrame:
    """Which days of the two stored minute tables no longer agree with freshly computed minutes."""
    same_counts = F.lit(True)
    for c in ("positive_count", "negative_count", "neutral_count"):
        same_counts &= F.col(f"stored.{c}") == F.col(f"computed.{c}")
    same_price = F.abs(F.col("stored.price") - F.col("computed.price")) <= PRICE_TOLERANCE
    return (reconcile(stored_counts, counts, same_counts, "minute_store", zone)
            .unionByName(reconcile(stored_prices, prices, same_price, "price_store", zone)))


def trending_terms(mentions: DataFrame, zone: str = DEFAULT_ZONE, most: int = 10, growth: int = 3) -> DataFrame:
    """The commonest terms per ticker and day that were much rarer on the ticker's earlier days.

    ``mentions`` has a row per post and ticker with ``ticker``, ``tweet_created_at`` and ``terms``.  A term trends
    when at least two posts hold it and its share of the day's posts is at least ``growth`` times its share of all
    earlier posts.  A ticker's first day has nothing to compare with and gives no rows.
    """
    rows = mentions.select("ticker", TM.local_date("tweet_created_at", zone).alias("day"), "terms")
    earlier = lambda *keys: Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    totals = (rows.groupBy("ticker", "day").agg(F.count(F.lit(1)).alias("all"))
              .withColumn("all_earlier", F.sum("all").over(earlier("ticker"))).where("all_earlier > 0"))
    # A window over one ticker and term holds a row per day at most.
    counts = (rows.select("ticker", "day", F.explode(F.array_distinct("terms")).alias("term"))
              .groupBy("ticker", "term", "day").agg(F.count(F.lit(1)).alias("posts"))
              .withColumn("earlier_posts", F.coalesce(F.sum("posts").over(earlier("ticker", "term")), F.lit(0))))
    wide = lambda name: F.col(name).cast("decimal(19,0)")  # products of two counts can exceed 64 bits
    trending = counts.where("posts >= 2").join(totals, ["ticker", "day"]).where(
        wide("posts") * wide("all_earlier") >= growth * (wide("earlier_posts") * wide("all")))
    order = Window.partitionBy("day", "ticker").orderBy(F.desc("posts"), "earlier_posts", "term")
    return (trending.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("day", "ticker", "rank", "term", "posts", "earlier_posts"))
