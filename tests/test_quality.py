"""Quality checks: each failing case raises through the gate, and its passing twin does not."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from market_pulse.operators import quality as Q
from market_pulse.schemas import CONTRACTS

ZONE = "America/New_York"


def gate(report):
    return Q.enforce(report)


def test_repeated_key_stops_the_load(spark):
    posts = spark.createDataFrame([(70, "ORBQ"), (71, "KWNT"), (72, "ORBQ"), (73, "ORBQ")], "post bigint, ticker string")
    with pytest.raises(ValueError):
        gate(Q.check_unique(posts, "posts", "ticker"))
    assert gate(Q.check_unique(posts, "posts", "post"))[0]["violations"] == 0


def test_two_null_keys_repeat(spark):
    df = spark.createDataFrame([(None,), (None,), (1,)], "id bigint")
    assert Q.check_unique(df, "t", "id").first()["violations"] == 1
    assert Q.check_unique(spark.createDataFrame([], "id bigint"), "t", "id").first()["passed"]


@pytest.mark.parametrize("table", ["ticks", "tweets", "users", "sentiments"])
def test_column_order(spark, table):
    right = spark.createDataFrame([], CONTRACTS[table])
    with pytest.raises(ValueError):
        gate(Q.schema_report(spark, {table: right.select(*right.columns[1:], right.columns[0])}, CONTRACTS, "column_order"))
    gate(Q.schema_report(spark, {table: right}, CONTRACTS, "column_order"))
    swapped = right.select(*reversed(right.columns))
    assert Q.column_order_violations(swapped.columns, CONTRACTS[table]) >= 2


@pytest.mark.parametrize("table", ["ticks", "tweets", "users", "sentiments"])
def test_column_types(spark, table):
    right = spark.createDataFrame([], CONTRACTS[table])
    for column in right.columns:
        wrong = right.withColumn(column, right[column].cast("string").cast("binary"))
        with pytest.raises(ValueError):
            gate(Q.schema_report(spark, {table: wrong}, CONTRACTS, "column_types"))
    nullable_differs = spark.createDataFrame([], T.StructType(
        [T.StructField(f.name, f.dataType, nullable=False) for f in CONTRACTS[table].fields]))
    gate(Q.schema_report(spark, {table: nullable_differs}, CONTRACTS, "column_types"))


def test_unknown_column_is_reported_not_raised(spark):
    extra = spark.createDataFrame([], "tweet_id bigint, sentiment string, surprise int")
    report = Q.schema_report(spark, {"sentiments": extra}, CONTRACTS, "column_types").first()
    assert not report["passed"] and report["violations"] == 1


@pytest.mark.parametrize("minutes,ok", [(-1, False), (0, True), (700, True), (1439, True), (1440, False)])
def test_day_range(spark, minutes, ok):
    midnight = dt.datetime(2024, 3, 6, 5, tzinfo=dt.timezone.utc)  # in New York
    ticks = spark.createDataFrame([(midnight + dt.timedelta(minutes=minutes),), (None,)], "at timestamp")
    report = Q.day_range_check(ticks, "ticks", "at", dt.date(2024, 3, 6), ZONE)
    if ok:
        gate(report)
    else:
        with pytest.raises(ValueError):
            gate(report)


@pytest.mark.parametrize("day,hours", [(dt.date(2024, 3, 10), 23), (dt.date(2024, 11, 3), 25)])
def test_day_range_on_short_and_long_days(spark, day, hours):
    from market_pulse.functions import times as TM
    start, end = TM.day_bounds(day, ZONE)
    assert (end - start) == dt.timedelta(hours=hours)
    last = end - dt.timedelta(seconds=1)
    df = spark.createDataFrame([(start,), (last,)], "t timestamp")
    r = Q.day_range(df, "t", "t", day, ZONE).first()
    assert r["passed"] and r["outside"] == 0
    df = spark.createDataFrame([(end,)], "t timestamp")
    assert not Q.day_range(df, "t", "t", day, ZONE).first()["passed"]


def test_empty_or_all_null_time_fails(spark):
    empty = spark.createDataFrame([], "t timestamp")
    r = Q.day_range(empty, "t", "t", dt.date(2024, 3, 6), ZONE).first()
    assert not r["passed"] and r["min_time"] is None and r["outside"] == 0
    nulls = spark.createDataFrame([(None,), (None,)], "t timestamp")
    assert not Q.day_range(nulls, "t", "t", dt.date(2024, 3, 6), ZONE).first()["passed"]
