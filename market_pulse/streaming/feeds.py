"""Structured Streaming over the two message feeds.

Both topics carry JSON text: posts encoded twice (a JSON string holding
the object) and ticks once.  The functions here build streaming
DataFrames (publish, subscribe, decode, filter, land, live minutes); the
``run_*`` helpers start them with a checkpoint so that a stop and restart
neither loses nor repeats a message.  The Kafka paths take broker options;
files serve as the broker when no broker is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from market_pulse import DEFAULT_ZONE
from market_pulse.functions import text as TX
from market_pulse.functions import times as TM
from market_pulse.operators import analytics as A
from market_pulse.schemas import FEED_MESSAGE, POST, POST_LANDING, POST_TOPIC, TICK, TICK_LANDING, TICK_TOPIC

MAX_WATCHED_TICKERS = 100_000


# ---------------------------------------------------------------------------
# Publishing

def _json_string_literal(text: Column) -> Column:
    """``text`` written as a JSON string literal (quotes and escapes by Spark's JSON writer)."""
    wrapped = F.to_json(F.struct(text.alias("v")))
    return F.regexp_extract(wrapped, r'(?s)^\{"v":(.*)\}$', 1)


def encode_posts(posts: DataFrame, *more: str) -> DataFrame:
    """(topic, value) messages for posts: the post object as JSON, then encoded again as a string.

    Columns named in ``more`` travel beside the message.
    """
    fields = [c for c in posts.columns if c != "arrived_at"]
    obj = F.to_json(F.struct(*fields))
    return posts.select(F.lit(POST_TOPIC).alias("topic"), _json_string_literal(obj).alias("value"), *more)


def encode_ticks(ticks: DataFrame, *more: str) -> DataFrame:
    """(topic, value) messages for ticks: the tick object as JSON, beside the columns in ``more``."""
    fields = [c for c in ticks.columns if c != "arrived_at"]
    return ticks.select(F.lit(TICK_TOPIC).alias("topic"), F.to_json(F.struct(*fields)).alias("value"), *more)


def run_publish(messages: DataFrame, checkpoint: str, path: str | None = None,
                kafka_options: dict[str, str] | None = None, available_now: bool = True) -> StreamingQuery:
    """Start publishing (topic, value) messages to Kafka, or to a Parquet folder standing in for it."""
    writer = messages.writeStream.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    if kafka_options:
        return writer.format("kafka").options(**kafka_options).start()
    return writer.format("parquet").option("path", path).start()


# ---------------------------------------------------------------------------
# Subscribing and decoding

def from_kafka_records(records: DataFrame) -> DataFrame:
    """Kafka source rows as feed messages (topic, topic_partition, topic_offset, value, arrived_at)."""
    return records.select("topic", F.col("partition").alias("topic_partition"),
                          F.col("offset").alias("topic_offset"), F.col("value").cast("string").alias("value"),
                          F.col("timestamp").alias("arrived_at"))


def subscribe(spark: SparkSession, path: str | None = None, kafka_options: dict[str, str] | None = None,
              topics: tuple[str, ...] = (POST_TOPIC, TICK_TOPIC), max_files_per_trigger: int | None = None
              ) -> DataFrame:
    """A stream of raw feed messages from Kafka (from the latest offset) or from stored message files."""
    if kafka_options:
        records = (spark.readStream.format("kafka").options(**kafka_options)
                   .option("subscribe", ",".join(topics)).option("startingOffsets", "latest").load())
        return from_kafka_records(records)
    reader = spark.readStream.schema(FEED_MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).where(F.col("topic").isin(list(topics)))


def unwrap_json(value: Column) -> Column:
    """The JSON object text of a message: the value itself, or the content of a JSON string.

    Null when the value is neither an object nor a string holding one.
    """
    inner = F.when(F.json_object_keys(value).isNotNull(), value).otherwise(F.get_json_object(value, "$"))
    return F.when(F.json_object_keys(inner).isNotNull(), inner)


def decode(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages into decoded post and tick fields and a quarantine of undecodable messages."""
    inner = messages.withColumn("_obj", unwrap_json(F.col("value")))
    good = inner.where(F.col("_obj").isNotNull())
    post = F.from_json(F.col("_obj"), POST)
    tick = F.from_json(F.col("_obj"), TICK)
    is_post = F.col("topic") == POST_TOPIC
    is_tick = F.col("topic") == TICK_TOPIC
    decoded = good.select(
        "topic", "topic_partition", "topic_offset",
        F.when(is_post, post["id"]).alias("post_id"),
        F.when(is_post, post["created_at"]).alias("post_created_at"),
        F.when(is_post, post["text"]).alias("post_text"),
        F.when(is_post, post["extended_tweet"]["full_text"]).alias("post_full_text"),
        F.when(is_tick, tick["id"]).alias("tick_symbol"),
        F.when(is_tick, tick["price"]).alias("tick_price"),
        F.when(is_tick, tick["timestamp"]).alias("tick_ms"),
    )
    quarantine = inner.where(F.col("_obj").isNull()).select(
        "topic", "topic_partition", "topic_offset", "value", "arrived_at")
    return decoded, quarantine


def watched_tickers(watchlist: DataFrame) -> list[str]:
    """The watched tickers as a list, after checking the lookup table's size."""
    n = watchlist.count()
    if n > MAX_WATCHED_TICKERS:
        raise ValueError(f"watchlist has {n} rows, more than {MAX_WATCHED_TICKERS}")
    return [r["ticker"] for r in watchlist.select("ticker").collect() if r["ticker"] is not None]


CASHTAG = r"\$([\p{L}\p{N}_]+)"


def cashtag_filter(messages: DataFrame, tickers: list[str]) -> DataFrame:
    """Post messages that decode, mention 'symbols', and name a watched ticker as a whole cashtag.

    A cashtag is '$' and a run of word characters; it names T when the run,
    upper-cased, equals T.  So '$orbq' names ORBQ and '$ORBQL' does not.
    """
    obj = unwrap_json(F.col("value"))
    post = F.from_json(obj, POST)
    text = TX.full_text(post["extended_tweet"]["full_text"], post["text"])
    tags = F.transform(F.regexp_extract_all(text, F.lit(CASHTAG), 1), lambda t: F.upper(t))
    watched = F.array(*[F.lit(t.upper()) for t in tickers]) if tickers else F.array().cast("array<string>")
    return (messages.where(F.col("topic") == POST_TOPIC)
            .where(obj.isNotNull() & obj.contains("symbols") & F.arrays_overlap(tags, watched))
            .select("topic", "topic_partition", "topic_offset"))


def tick_filter(messages: DataFrame, tickers: list[str]) -> DataFrame:
    """Tick messages whose value is a JSON object with a watched id (exact match)."""
    is_object = F.json_object_keys(F.col("value")).isNotNull()
    tick = F.from_json(F.col("value"), TICK)
    return (messages.where((F.col("topic") == TICK_TOPIC) & is_object)
            .select("topic_partition", "topic_offset", tick["id"].alias("ticker"),
                    tick["price"].alias("price"), tick["timestamp"].alias("event_ms"), "arrived_at")
            .where(F.col("ticker").isin(list(tickers))))


# ---------------------------------------------------------------------------
# Landing

def landed_rows(messages: DataFrame, topic: str, schema: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """The landed messages of a topic as rows of ``schema``, ready for the nightly run.

    ``arrived_at`` is the message's, and so are the columns named in ``keep``, which come last.
    Messages that don't decode are left out; fields that a message lacks are null.
    """
    fields = T.StructType([f for f in schema.fields if f.name != "arrived_at"])
    decoded = messages.where(F.col("topic") == topic).select(
        F.from_json(unwrap_json(F.col("value")), fields).alias("row"), "arrived_at", *keep)
    return decoded.where(F.col("row").isNotNull()).select("row.*", "arrived_at", *keep).select(*schema.fieldNames(), *keep)


def landed_on(messages: DataFrame, day) -> DataFrame:
    """The messages that landed on day D or the day after, which is what D's nightly run reads."""
    first = TM.as_date(day)
    return messages.where(F.col("arrival_day").between(first, first + dt.timedelta(days=1)))


def landed_day(spark: SparkSession, path: str, day) -> tuple[DataFrame, DataFrame]:
    """The posts and ticks that landed on day D or the day after, which is what D's nightly run reads."""
    messages = landed_on(spark.read.parquet(path), day)
    return landed_rows(messages, POST_TOPIC, POST_LANDING), landed_rows(messages, TICK_TOPIC, TICK_LANDING)


def with_arrival_day(messages: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    return messages.withColumn("arrival_day", TM.local_date("arrived_at", zone))


def run_landing(messages: DataFrame, path: str, checkpoint: str, zone: str = DEFAULT_ZONE,
                available_now: bool = True) -> StreamingQuery:
    """Land every raw message unchanged as Parquet filed by topic and local arrival day.

    The file sink commits each batch once through its metadata log, so a
    restart from the checkpoint neither loses nor repeats messages.
    """
    writer = (with_arrival_day(messages, zone).writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).partitionBy("topic", "arrival_day"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_append(df: DataFrame, path: str, checkpoint: str, available_now: bool = True,
               partition_by: list[str] | None = None, file_format: str = "parquet") -> StreamingQuery:
    """Start an append-only file sink with a checkpoint."""
    writer = df.writeStream.format(file_format).option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---------------------------------------------------------------------------
# Live tables: each has a reduction for ``running.run``, a day to file it by, and a result for reading

def message_day(zone: str = DEFAULT_ZONE) -> Column:
    return TM.local_date("arrived_at", zone)


def post_day(zone: str = DEFAULT_ZONE) -> Column:
    return TM.local_date(TM.parse_feed_time("last.created_at"), zone)


def minute_day(zone: str = DEFAULT_ZONE) -> Column:
    return TM.local_date("minute", zone)


def latest_messages(messages: DataFrame) -> DataFrame:
    """Per topic and arrival second, the message with the greatest (arrived_at, partition, offset)."""
    last = F.max(F.struct("arrived_at", "topic_partition", "topic_offset", "value")).alias("last")
    return messages.groupBy("topic", F.date_trunc("second", "arrived_at").alias("second")).agg(last).select(
        "topic", "last.*")


def last_per_second(messages: DataFrame) -> DataFrame:
    """The last message per topic and arrival second, with that second."""
    return latest_messages(messages).select(
        "topic", F.date_trunc("second", "arrived_at").alias("arrival_second"), "topic_partition", "topic_offset", "value")


def post_copies(posts: DataFrame) -> DataFrame:
    """What the sentiment minutes need of each landed copy of a post."""
    return posts.where(F.col("id").isNotNull()).select(
        F.col("id").alias("tweet_id"),
        F.struct("arrived_at", "created_at", F.col("entities.symbols").alias("symbols")).alias("last"),
        F.col("arrived_at").alias("first_arrived_at"))


def latest_copies(copies: DataFrame) -> DataFrame:
    """Per post its latest copy and its first arrival."""
    return copies.groupBy("tweet_id").agg(F.max("last").alias("last"), F.min("first_arrived_at").alias("first_arrived_at"))


def live_sentiment_minutes(copies: DataFrame, scores: DataFrame, watchlist: DataFrame,
                           lateness: str = "2 hours") -> DataFrame:
    """Sentiment counts per watched ticker and minute.

    The latest copy of a post says when it was written and what it names, however
    late that copy came.  A post counts when its first copy landed at
    most ``lateness`` after it was written.
    """
    posts = latest_copies(copies).select(
        "tweet_id", "first_arrived_at", TM.parse_feed_time("last.created_at").alias("tweet_created_at"),
        F.col("last.symbols").alias("symbols"))
    in_time = posts.where(F.col("first_arrived_at") <= F.col("tweet_created_at") + F.expr(f"INTERVAL {lateness}"))
    return A.count_sentiments(A.scored_mentions(in_time, scores, watchlist))


def timely_prices(ticks: DataFrame, watchlist: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Watched ticks that landed at most ``lateness`` after their time, as sums over one tick each."""
    at = TM.epoch_millis_to_instant("timestamp")
    return (A.watched_ticks(ticks, watchlist)
            .where(F.col("price").isNotNull() & (F.col("arrived_at") <= at + F.expr(f"INTERVAL {lateness}")))
            .select("ticker", TM.epoch_millis_minute("timestamp").alias("minute"), F.col("price").alias("price_sum"),
                    F.lit(1).cast("bigint").alias("ticks")))


def price_sums(parts: DataFrame) -> DataFrame:
    return parts.groupBy("ticker", "minute").agg(F.sum("price_sum").alias("price_sum"), F.sum("ticks").alias("ticks"))


def live_price_minutes(parts: DataFrame) -> DataFrame:
    """Mean price and number of ticks per watched ticker and minute."""
    return price_sums(parts).select("ticker", "minute", (F.col("price_sum") / F.col("ticks")).alias("price"), "ticks")
