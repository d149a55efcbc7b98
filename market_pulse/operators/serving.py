"""Dashboard queries over the analytic tables: slices, pages, shares and counts.

Each function answers one dashboard request for chosen tickers and a time
range (local date-times in the business zone, both ends included) and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from market_pulse import DEFAULT_ZONE
from market_pulse.functions import times as TM
from market_pulse.operators.ranking import with_positions


def _for_tickers(df: DataFrame, tickers: list[str] | None, column: str = "ticker") -> DataFrame:
    return df if tickers is None else df.where(F.col(column).isin(list(tickers)))


def time_slice(df: DataFrame, time_col: str, tickers: list[str] | None, start=None, end=None,
               zone: str = DEFAULT_ZONE) -> DataFrame:
    """Rows of the chosen tickers with start <= time <= end."""
    bounds = TM.range_bounds(start, end, zone)
    return _for_tickers(df, tickers).where(TM.between_inclusive(time_col, bounds))


def detail_slice(detail: DataFrame, ticker: str, start=None, end=None, zone: str = DEFAULT_ZONE) -> DataFrame:
    """A ticker's detail rows in the range, without the post id and ticker."""
    return time_slice(detail, "tweet_created_at", [ticker], start, end, zone).select(
        "tweet_created_at", "user_name", "tweet_text", "sentiment")


def detail_page(detail: DataFrame, ticker: str, start=None, end=None, page: int = 0, page_size: int = 5,
                zone: str = DEFAULT_ZONE) -> DataFrame:
    """One page of a ticker's detail rows in time order (then post id, then name, nulls first).

    Spark plans the sort with offset and limit as a top-k, so only the
    first pages' worth of rows leave each partition.
    """
    rows = time_slice(detail, "tweet_created_at", [ticker], start, end, zone)
    order = [F.col("tweet_created_at").asc_nulls_first(), F.col("tweet_id").asc_nulls_first(),
             F.col("user_name").asc_nulls_first()]
    first = page * page_size
    taken = rows.orderBy(*order).offset(first).limit(page_size)
    in_page = Window.orderBy(*order)
    return taken.select(
        (F.row_number().over(in_page) + F.lit(first)).cast("bigint").alias("position"),
        "tweet_created_at", "user_name", "tweet_text", "sentiment")


def sentiment_share(minutes: DataFrame, tickers: list[str] | None, start=None, end=None,
                    zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per sentiment: the summed count, its share of all three, and the total in thousands."""
    sums = time_slice(minutes, "minute", tickers, start, end, zone).agg(
        F.coalesce(F.sum("positive_count"), F.lit(0)).cast("bigint").alias("positive"),
        F.coalesce(F.sum("negative_count"), F.lit(0)).cast("bigint").alias("negative"),
        F.coalesce(F.sum("neutral_count"), F.lit(0)).cast("bigint").alias("neutral"),
    )
    long = sums.select(
        F.expr("stack(3, 'positive', positive, 'negative', negative, 'neutral', neutral) "
               "as (sentiment, posts)"),
        (F.col("positive") + F.col("negative") + F.col("neutral")).alias("_total"),
    )
    return long.select(
        "sentiment", "posts",
        F.try_divide(F.col("posts").cast("double"), F.nullif(F.col("_total"), F.lit(0)).cast("double"))
        .alias("share"),
        (F.col("_total").cast("double") / F.lit(1000.0)).alias("total_thousands"),
    )


def sentiment_price_timeline(minutes: DataFrame, prices: DataFrame, tickers: list[str] | None,
                             start=None, end=None, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Sentiment counts beside mean price per (ticker, minute) present in either table."""
    s = time_slice(minutes, "minute", tickers, start, end, zone)
    p = time_slice(prices, "minute", tickers, start, end, zone)
    return combine_minutes(s, p)


def combine_minutes(minutes: DataFrame, prices: DataFrame) -> DataFrame:
    """Full outer join on (ticker, minute): missing counts become 0, missing prices stay null."""
    joined = minutes.join(prices, ["ticker", "minute"], "full_outer")
    return joined.select(
        "ticker", "minute",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("positive_count", "negative_count", "neutral_count")],
        "price",
    )


def stored_or_live(stored: DataFrame, live: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Stored minutes of every day that is stored, live ones (marked ``provisional``) of all other days.

    Live messages never change what a stored day shows, and a minute that a stored day lacks stays absent.
    """
    day = TM.local_date("minute", zone)
    days = stored.select(day.alias("_day")).distinct()
    newer = live.withColumn("_day", day).join(days, "_day", "left_anti").drop("_day")
    return (stored.withColumn("provisional", F.lit(False))
            .unionByName(newer.select(*stored.columns).withColumn("provisional", F.lit(True))))


def dashboard_minutes(counts: DataFrame, prices: DataFrame) -> DataFrame:
    """Counts beside prices per ticker and minute, each from ``stored_or_live``; provisional when either is."""
    keys = ["ticker", "minute"]
    flags = [F.coalesce(F.col(f"_{side}.provisional"), F.lit(False)) for side in ("counts", "prices")]
    joined = counts.alias("_counts").join(prices.alias("_prices"), keys, "full_outer")
    return joined.select(
        *keys, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                 for c in ("positive_count", "negative_count", "neutral_count")],
        "price", (flags[0] | flags[1]).alias("provisional"))


def collected_counts(detail: DataFrame, prices: DataFrame) -> DataFrame:
    """One row: number of detail rows and number of price minutes.

    Both inputs are tagged and counted in one aggregation.
    """
    tagged = (detail.select(F.lit(True).alias("_detail"))
              .unionByName(prices.select(F.lit(False).alias("_detail"))))
    return tagged.agg(F.count_if(F.col("_detail")).alias("detail_rows"),
                      F.count_if(~F.col("_detail")).alias("price_minutes"))


def unique_authors(detail: DataFrame, tickers: list[str] | None = None) -> DataFrame:
    """Exact number of distinct non-null author names over the chosen tickers."""
    return _for_tickers(detail, tickers).agg(F.count_distinct("user_name").alias("authors"))


def authors_union(detail: DataFrame, tickers: list[str] | None = None) -> DataFrame:
    """Distinct non-null author names over the chosen tickers."""
    return (_for_tickers(detail, tickers).where(F.col("user_name").isNotNull())
            .select("user_name").distinct())


def approx_unique_authors(mentions: DataFrame, zone: str = DEFAULT_ZONE, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors per ticker and local day (HyperLogLog++, mergeable sketches).

    The estimate does not depend on partitioning or order; with ``rsd``
    0.01 it stays well within 5% (or 2 for tiny counts) of the exact value.
    """
    return (mentions.groupBy("ticker", TM.local_date("tweet_created_at", zone).alias("day"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("authors")))


#: Size of an author sketch: 2^14 registers give a standard error of 0.8 % and 16 KB at most.
SKETCH_BITS = 14


def author_summaries(mentions: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """One mergeable sketch of the authors per ticker and local day; posts without an author add nothing to it."""
    return (mentions.groupBy(TM.local_date("tweet_created_at", zone).alias("day"), "ticker")
            .agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("authors")))


def authors_between(summaries: DataFrame, first, last) -> DataFrame:
    """Estimated different authors per ticker from ``first`` to ``last`` (both included), from the summaries alone."""
    return (summaries.where(F.col("day").between(TM.as_date(first), TM.as_date(last))).groupBy("ticker")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("authors")))


def author_reach(summaries: DataFrame, windows: tuple[int, ...] = (7, 30)) -> DataFrame:
    """For every ticker and day with posts, the different authors of the ``windows`` days that end with it.

    Each summary is sent to the days whose windows hold it, so the work depends on the number of days, not of posts.
    """
    days = F.explode(F.array(*map(F.lit, windows))).alias("days")
    spread = summaries.select("*", days).withColumn(
        "last_day", F.explode(F.sequence("day", F.date_add("day", F.col("days") - 1))))
    asked = summaries.select("ticker", F.col("day").alias("last_day"))
    return (spread.join(asked, ["ticker", "last_day"], "left_semi").groupBy("ticker", "last_day", "days")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("authors")))


def ticks_in_time_order(ticks: DataFrame) -> DataFrame:
    """All ticks numbered by (timestamp, id, arrived_at, price), nulls last, in that order."""
    order = [F.col(c).asc_nulls_last() for c in ("timestamp", "id", "arrived_at", "price")]
    numbered = with_positions(ticks.select("timestamp", "id", "arrived_at", "price"), order)
    return numbered.select("position", "timestamp", "id", "arrived_at", "price").orderBy("position")


def ticker_select(ticks: DataFrame, tickers: list[str]) -> DataFrame:
    """Ticks of the chosen symbols by exact match; columns unchanged."""
    return ticks.where(F.col("id").isin(list(tickers)))


def author_renames(posts: DataFrame) -> DataFrame:
    """Authors known by more than one name, with how many names and when their posts were made.

    Explains why one post can give several detail rows.  ``count_distinct``
    is planned as two partial aggregations, so a prolific author is reduced
    map-side.
    """
    return (posts.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count_distinct("user_name").alias("names"),
                 F.min("tweet_created_at").alias("first_seen"),
                 F.max("tweet_created_at").alias("last_seen"))
            .where(F.col("names") > 1))


def activity_by_hour(mentions: DataFrame, ticks: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Posts and ticks per watched ticker and local hour of the day (0-23), zeros where none."""
    posts = (mentions.groupBy("ticker", F.hour(TM.local_wall_clock("tweet_created_at", zone)).alias("hour"))
             .agg(F.count(F.lit(1)).alias("posts")))
    timed = ticks.where(F.col("timestamp").isNotNull())
    tick_hours = (timed.groupBy("ticker", F.hour(TM.local_wall_clock(TM.epoch_millis_to_instant("timestamp"),
                                                                       zone)).alias("hour"))
                  .agg(F.count(F.lit(1)).alias("ticks")))
    joined = posts.join(tick_hours, ["ticker", "hour"], "full_outer")
    return joined.select("ticker", F.col("hour").cast("int").alias("hour"),
                         F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
                         F.coalesce("ticks", F.lit(0)).cast("bigint").alias("ticks"))


def sentiment_vs_return(minutes: DataFrame, prices: DataFrame, horizon_minutes: int = 5) -> DataFrame:
    """Net sentiment per ticker and minute beside the price change over the next ``horizon_minutes``.

    The later price is found by an equi-join on (ticker, minute + horizon)
    rather than a window over each ticker, so a busy ticker is never
    gathered into one task.  Prices missing at either end give nulls.
    """
    now = prices.select("ticker", "minute", F.col("price"))
    later = prices.select("ticker", (F.col("minute") - F.expr(f"INTERVAL {int(horizon_minutes)} MINUTES"))
                          .alias("minute"), F.col("price").alias("price_after"))
    joined = (minutes.join(now, ["ticker", "minute"], "left").join(later, ["ticker", "minute"], "left"))
    return joined.select(
        "ticker", "minute",
        (F.col("positive_count") - F.col("negative_count")).alias("net_sentiment"),
        (F.col("positive_count") + F.col("negative_count") + F.col("neutral_count")).alias("posts"),
        "price", "price_after", (F.col("price_after") - F.col("price")).alias("price_change"))
