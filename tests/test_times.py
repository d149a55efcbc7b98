"""Time columns do not depend on the session zone, and business days have 23, 24 or 25 hours."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from market_pulse.functions import times as TM

UTC = dt.timezone.utc


@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Kolkata", "America/Los_Angeles"])
def test_zone_independent(spark, session_zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.createDataFrame([(1709558345616,), (1710054000000,), (None,)], "ms bigint")
        got = df.select(
            F.unix_micros(TM.epoch_millis_to_second("ms")).alias("s"),
            F.unix_micros(TM.epoch_millis_minute("ms")).alias("m"),
            TM.local_date(TM.epoch_millis_to_instant("ms")).alias("d"),
            TM.local_wall_clock(TM.epoch_millis_to_instant("ms")).cast("string").alias("w"),
            F.unix_micros(TM.day_start(TM.local_date(TM.epoch_millis_to_instant("ms")))).alias("start"),
            F.unix_micros(TM.parse_feed_time(F.lit("Thu Mar 07 14:00:05 +0000 2024"))).alias("p"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got[0]["s"] == 1709558345_000000 and got[0]["m"] == 1709558340_000000
    assert got[0]["d"] == dt.date(2024, 3, 4) and got[0]["w"] == "2024-03-04 08:19:05.616"
    assert got[1]["d"] == dt.date(2024, 3, 10)
    assert got[1]["start"] == int(dt.datetime(2024, 3, 10, 5, tzinfo=UTC).timestamp()) * 1_000_000
    assert got[0]["p"] == int(dt.datetime(2024, 3, 7, 14, 0, 5, tzinfo=UTC).timestamp()) * 1_000_000
    assert got[2]["s"] is None and got[2]["d"] is None


def test_parse_shapes(spark):
    df = spark.createDataFrame([("Thu Mar 07 14:00:05 +0000 2024",), ("Sun Mar 07 14:00:05 -0500 2024",),
                                ("2024-03-05T10:00:00Z",), ("",), (None,), ("Thu Mar 7 14:00:05 +0000 2024",),
                                ("Thu Mar 07 14:00:05 +0000 2024 ",)], "s string")
    got = [r[0] for r in df.select(TM.parse_feed_time("s")).collect()]
    assert got[0] == dt.datetime(2024, 3, 7, 14, 0, 5) and got[1] == dt.datetime(2024, 3, 7, 19, 0, 5)
    assert got[2:] == [None] * 5


@pytest.mark.parametrize("day,hours", [("2024-03-10", 23), ("2024-03-11", 24), ("2024-11-03", 25)])
def test_day_lengths(spark, day, hours):
    start, end = TM.day_bounds(day)
    assert end - start == dt.timedelta(hours=hours)
    row = spark.createDataFrame([(dt.date.fromisoformat(day),)], "d date").select(
        TM.day_start("d").alias("s"), TM.day_end("d").alias("e")).first()
    assert (row["e"] - row["s"]) == dt.timedelta(hours=hours)


def test_range_bounds():
    start, end = TM.range_bounds("2024-03-09", "2024-03-10")
    assert start == dt.datetime(2024, 3, 9, 5, tzinfo=UTC)
    assert end == dt.datetime(2024, 3, 11, 4, tzinfo=UTC) - dt.timedelta(microseconds=1)
    start, end = TM.range_bounds("2024-03-09 09:30", "2024-03-09 16:00:00")
    assert start == dt.datetime(2024, 3, 9, 14, 30, tzinfo=UTC) and end == dt.datetime(2024, 3, 9, 21, tzinfo=UTC)
