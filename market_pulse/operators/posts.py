"""Post-level operators: flattening, deduplication, author profiles and mentions.

Landed posts arrive more than once (redeliveries and re-sends with newer
counters).  Every job that needs one row per post takes the copy that
landed last, computed with a single grouped ``max`` over a struct led by
``arrived_at``.  That aggregate is partially applied before the shuffle,
so a post id landed many times collapses map-side instead of piling up in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_pulse.functions import text as TX
from market_pulse.functions import times as TM

USER_FIELDS = ["id", "name", "created_at", "location", "description", "followers_count",
               "statuses_count", "verified"]


def latest_copy(landing: DataFrame, columns: dict[str, Column], key: str = "id",
                order: str = "arrived_at", then: tuple[str, ...] = (), within: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``key``: the named columns of the copy with the greatest ``order``.

    Copies equal in key and order are identical, so the choice is exact; where they are not,
    the columns in ``then`` decide.  With ``within``, each combination of those columns has its own latest copy.
    Adds ``copies`` (landed rows of the key) and ``first_arrived_at``.
    """
    packed = F.struct(F.col(order).alias("_order"), *[F.col(c).alias(f"_then_{c}") for c in then],
                      *[c.alias(n) for n, c in columns.items()])
    # Landed ids are never null; stating it keeps every use of the result on one identical plan, so
    # Spark runs the deduplication once and reuses its exchange.
    return (
        landing.where(F.col(key).isNotNull()).groupBy(*within, F.col(key).alias("tweet_id"))
        .agg(F.max(packed).alias("_kept"),
             F.count(F.lit(1)).alias("copies"),
             F.min(order).alias("first_arrived_at"))
        .select(*within, "tweet_id", F.col("_kept._order").alias(order),
                *[F.col(f"_kept.{n}").alias(n) for n in columns], "copies", "first_arrived_at")
    )


def flatten_posts(landing: DataFrame) -> DataFrame:
    """Sixteen flat post and author columns, one row per landed row, values as sent."""
    return landing.select(
        F.col("id").alias("tweet_id"),
        F.col("created_at").alias("tweet_created_at"),
        F.col("source").alias("tweet_source"),
        F.col("retweet_count").alias("tweet_retweet_count"),
        F.col("favorite_count").alias("tweet_favorite_count"),
        F.col("text").alias("tweet_text"),
        F.col("extended_tweet.full_text").alias("tweet_full_text"),
        F.col("entities.symbols").alias("symbols"),
        *[F.col(f"user.{f}").alias(f"user_{f}") for f in USER_FIELDS],
    )


POST_SIDE = ["tweet_id", "user_id", "tweet_created_at", "tweet_source", "tweet_retweet_count",
             "tweet_favorite_count", "tweet_text", "tweet_full_text", "symbols"]
AUTHOR_SIDE = ["tweet_id", "user_id", "user_name", "user_created_at", "user_location",
               "user_description", "user_followers_count", "user_statuses_count", "user_verified"]


def split_posts_authors(flat: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split flat posts into the post side and the author side.

    Nothing is deduplicated; the author side keeps ``tweet_id`` so that the
    profile sent with each post can be matched to it later.
    """
    return flat.select(*POST_SIDE), flat.select(*AUTHOR_SIDE)


def posts_with_tickers(landing: DataFrame) -> DataFrame:
    """Landed rows naming at least one symbol, with their ticker list."""
    return (
        landing.where(TX.has_symbols("entities.symbols"))
        .select(F.col("id").alias("tweet_id"), F.col("user.id").alias("user_id"),
                TX.ticker_list("entities.symbols").alias("ticker_ids"))
    )


def authors_with_tickers(landing: DataFrame) -> DataFrame:
    """Author rows (one per landed row) of authors who named a symbol at least once.

    A semi-join against the distinct qualifying author ids keeps every row
    once, however many posts the author has.
    """
    qualifying = (landing.where(TX.has_symbols("entities.symbols"))
                  .select(F.col("user.id").alias("user_id")).distinct())
    authors = landing.select(F.col("id").alias("tweet_id"), F.col("user.id").alias("user_id"),
                             F.col("user.name").alias("user_name"))
    return authors.join(qualifying, "user_id", "left_semi").select("tweet_id", "user_id", "user_name")


def author_per_post(landing: DataFrame) -> DataFrame:
    """One author profile per post id, the profile sent with the kept copy."""
    cols = {f"user_{f}": F.col(f"user.{f}") for f in USER_FIELDS}
    kept = latest_copy(landing, cols)
    return kept.select("tweet_id", *[F.col(f"user_{f}") for f in USER_FIELDS])


def dedup_posts(landing: DataFrame) -> DataFrame:
    """One row per post id from the copy that landed last, with the number of copies."""
    kept = latest_copy(landing, {
        "created_at": F.col("created_at"),
        "retweet_count": F.col("retweet_count"),
        "favorite_count": F.col("favorite_count"),
        "text": F.col("text"),
    })
    return kept.select("tweet_id", "created_at", "retweet_count", "favorite_count", "text",
                       "arrived_at", "copies")


def kept_posts(landing: DataFrame, with_text: bool = True, with_user: bool = True) -> DataFrame:
    """The kept copy of every post, parsed: the common input of the analytic jobs.

    Columns: tweet_id, arrived_at, first_arrived_at, copies, tweet_created_at
    (null when unreadable), symbols, ticker_ids, and unless switched off
    user_id, user_name and tweet_text (the full text).  Only the fields a
    job needs travel through the deduplicating aggregation.
    """
    carried = {"created_at": F.col("created_at"), "symbols": F.col("entities.symbols")}
    if with_user:
        carried.update({"user_id": F.col("user.id"), "user_name": F.col("user.name")})
    if with_text:
        carried.update({"text": F.col("text"), "full_text": F.col("extended_tweet.full_text")})
    kept = latest_copy(landing, carried)
    cols = ["tweet_id", "arrived_at", "first_arrived_at", "copies",
            TM.parse_feed_time("created_at").alias("tweet_created_at")]
    if with_user:
        cols += ["user_id", "user_name"]
    if with_text:
        cols.append(TX.full_text("full_text", "text").alias("tweet_text"))
    cols += ["symbols", TX.ticker_list("symbols").alias("ticker_ids")]
    return kept.select(*cols)


def ticker_posts(landing: DataFrame, with_text: bool = True, with_user: bool = True) -> DataFrame:
    """Kept posts with a readable time and a non-empty symbol list."""
    return kept_posts(landing, with_text, with_user).where(
        F.col("tweet_created_at").isNotNull() & TX.has_symbols("symbols"))


# ---------------------------------------------------------------------------
# Mentions of watched tickers
#
# A watched ticker T is mentioned when a symbol contains T.  Rather than
# pairing every post with every ticker, each symbol is expanded into its
# substrings of the lengths that watched tickers have, and those
# candidates are equi-joined with the watchlist.  The join scales with the
# watchlist (Spark broadcasts it only when its measured size allows) and
# emits no pairs that cannot match.

def ticker_lengths(watchlist: DataFrame, column: str = "ticker") -> list[int]:
    """Distinct lengths of the watched tickers (a handful of small integers)."""
    rows = (watchlist.select(F.length(column).alias("n")).where("n > 0").distinct().collect())
    return sorted(r["n"] for r in rows)


def _substrings(s: Column, lengths: list[int]) -> Column:
    parts = []
    for k in lengths:
        windows = F.transform(F.sequence(F.lit(1), F.length(s) - F.lit(k - 1)),
                              lambda i: F.substring(s, i, F.lit(k)))
        parts.append(F.when(F.length(s) >= k, windows).otherwise(F.array().cast("array<string>")))
    if not parts:
        return F.array().cast("array<string>")
    return F.flatten(F.array(*parts))


def mentions_by_symbol(posts: DataFrame, watchlist: DataFrame, symbols: str = "symbols") -> DataFrame:
    """(post columns..., ticker) per watched ticker contained in an upper-cased symbol text.

    A ticker named several times gives one row.
    """
    lengths = ticker_lengths(watchlist)
    cands = F.array_distinct(F.flatten(F.transform(
        F.col(symbols), lambda sym: _substrings(F.upper(sym["text"]), lengths))))
    watched = watchlist.select(F.col("ticker").alias("_candidate")).where(F.col("_candidate").isNotNull())
    return (posts.withColumn("_candidate", F.explode(cands))
            .join(watched, "_candidate")
            .withColumnRenamed("_candidate", "ticker"))


def mentions_in_list(posts: DataFrame, watchlist: DataFrame, ticker_ids: str = "ticker_ids") -> DataFrame:
    """(post columns..., ticker) per watched ticker found in the ticker list, ignoring case."""
    lengths = ticker_lengths(watchlist)
    cands = F.array_distinct(_substrings(F.upper(F.col(ticker_ids)), lengths))
    watched = watchlist.select("ticker", F.upper("ticker").alias("_candidate")).where(
        F.col("ticker").isNotNull())
    return (posts.where(F.col(ticker_ids).isNotNull())
            .withColumn("_candidate", F.explode(cands))
            .join(watched, "_candidate")
            .drop("_candidate"))


def exact_mentions(posts: DataFrame, watchlist: DataFrame, symbols: str = "symbols") -> DataFrame:
    """(post columns..., ticker) per watched ticker equal to an upper-cased symbol text."""
    named = F.array_distinct(F.transform(F.col(symbols), lambda sym: F.upper(sym["text"])))
    watched = watchlist.select(F.col("ticker").alias("_candidate")).where(F.col("_candidate").isNotNull())
    return (posts.withColumn("_candidate", F.explode(named))
            .join(watched, "_candidate")
            .withColumnRenamed("_candidate", "ticker"))
