"""Raw feed schemas and the column contracts of the clean tables.

Loads into the warehouse are positional, so the order of each contract is
part of it.  Counters are declared ``bigint`` so that a busy day cannot
change a table's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

SYMBOL = T.StructType([
    T.StructField("indices", T.ArrayType(T.LongType())),
    T.StructField("text", T.StringType()),
])

USER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("followers_count", T.LongType()),
    T.StructField("statuses_count", T.LongType()),
    T.StructField("verified", T.BooleanType()),
])

# A post message as landed (the fields the jobs use).
POST = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("retweet_count", T.LongType()),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("extended_tweet", T.StructType([T.StructField("full_text", T.StringType())])),
    T.StructField("entities", T.StructType([T.StructField("symbols", T.ArrayType(SYMBOL))])),
    T.StructField("user", USER),
])

POST_LANDING = T.StructType(POST.fields + [T.StructField("arrived_at", T.TimestampType())])

# A price tick as landed.
TICK = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("changePercent", T.DoubleType()),
    T.StructField("dayVolume", T.LongType()),
    T.StructField("change", T.DoubleType()),
])

TICK_LANDING = T.StructType(TICK.fields + [T.StructField("arrived_at", T.TimestampType())])

# Raw broker messages of both topics.
FEED_MESSAGE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

SCORE = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("scored_at", T.TimestampType()),
])

LABELLED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("sentiment", T.StringType()),
])

POST_TOPIC = "social-posts"
TICK_TOPIC = "price-ticks"


_FLAT_TYPES = {
    "string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
    "timestamp": T.TimestampType(), "boolean": T.BooleanType(), "date": T.DateType(),
}


def _ddl(text: str) -> T.StructType:
    """A flat schema from 'name type, name type, ...' (no session needed)."""
    fields = []
    for part in text.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _FLAT_TYPES[kind]))
    return T.StructType(fields)


flat_schema = _ddl


# Column contracts of the four clean daily tables, in load order.
CONTRACTS: dict[str, T.StructType] = {
    "ticks": _ddl("ticker_id string, price double, change_percent double, day_volume bigint, "
                  "change double, datetime timestamp"),
    "tweets": _ddl("tweet_id bigint, user_id bigint, tweet_created_at timestamp, tweet_source string, "
                   "tweet_retweet_count bigint, tweet_favorite_count bigint, tweet_text string, "
                   "ticker_ids string"),
    "users": _ddl("user_id bigint, user_name string, user_created_at timestamp, user_location string, "
                  "user_description string, user_followers_count bigint, user_statuses_count bigint, "
                  "user_verified boolean"),
    "sentiments": _ddl("tweet_id bigint, sentiment string"),
}

# Analytic tables kept for the dashboard.
SENTIMENT_MINUTES = _ddl("ticker string, minute timestamp, positive_count bigint, "
                         "negative_count bigint, neutral_count bigint")
PRICE_MINUTES = _ddl("ticker string, minute timestamp, price double")
TICKER_TWEETS = _ddl("ticker string, tweet_created_at timestamp, tweet_id bigint, user_name string, "
                     "tweet_text string, sentiment string")

# Working (unparsed) post table written by the conversion step.
WORKING_POSTS = _ddl("tweet_id bigint, user_id bigint, tweet_created_at string, tweet_source string, "
                     "tweet_retweet_count bigint, tweet_favorite_count bigint, tweet_text string, "
                     "tweet_full_text string, symbols string")
WORKING_USERS = _ddl("tweet_id bigint, user_id bigint, user_name string, user_created_at string, "
                     "user_location string, user_description string, user_followers_count bigint, "
                     "user_statuses_count bigint, user_verified boolean")
WORKING_TICKS = _ddl("id string, price double, timestamp bigint, change_percent double, "
                     "day_volume bigint, change double")

SENTIMENTS = ("positive", "negative", "neutral")
