"""Flat files keep text exactly; stores are repeatable."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from market_pulse.schemas import CONTRACTS, SENTIMENT_MINUTES, TICK, flat_schema
from market_pulse.session import new_work_dir
from market_pulse.sources import files as FL
from market_pulse.sources import store as ST

UTC = dt.timezone.utc

# Made-up awkward text values for the round trip.
ODD_TEXT = ['a, b', 'say "hi"', "two\nlines", "  outer  ", "", None, "naïve 🚀 ÷", "semi;colon", "crlf\r\nend"]


def _posts(spark):
    rows = [(i, 10 + i, dt.datetime(2024, 3, 10, 5, 0, i, 123456, tzinfo=UTC), "Quill", i, i, t, "ORBQ")
            for i, t in enumerate(ODD_TEXT)]
    return spark.createDataFrame(rows, CONTRACTS["tweets"])


def test_csv_round_trip_and_single_file(spark):
    root = new_work_dir(spark, "csv-test")
    df = _posts(spark)
    for _ in range(2):
        folder = FL.write_day_csv(df, root, "2024-03-10", single_file=True)
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    files = [f for f in os.listdir(local) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(local, files[0]), encoding="utf-8") as fh:
        assert fh.readline().startswith("tweet_id,user_id,tweet_created_at")
    back = FL.read_day_csv(spark, root, "2024-03-10", CONTRACTS["tweets"])
    assert sorted(back.collect()) == sorted(df.collect())


def test_semicolon_labelled_text(spark):
    path = f"{new_work_dir(spark, 'labelled-test')}/labelled"
    rows = [(i, t, "neutral") for i, t in enumerate(ODD_TEXT)] + [(None, "no id", "positive"), (9, "x", None)]
    df = spark.createDataFrame(rows, "id bigint, text string, sentiment string")
    FL.write_csv(df, path, sep=";")
    back = FL.read_labelled_text(spark, path).collect()
    assert sorted(back, key=str) == sorted([r for r in df.collect() if r["text"] is not None and r["sentiment"]],
                                           key=str)


def test_landed_json_with_corrupt_lines(spark):
    root = new_work_dir(spark, "json-test")
    # Made-up tick lines, two of them deliberately broken.
    good = json.dumps({"id": "ORBQ", "price": 1.25, "timestamp": 5, "changePercent": 0.1, "dayVolume": 2 ** 40,
                       "change": 0.2, "extra": [1]})
    lines = [good, '{"id": "KWNT", "pri', "not json", good]
    df = spark.createDataFrame([(v, dt.date(2024, 3, 10)) for v in lines], "value string, arrival_day date")
    FL.land_lines(df, root)
    back = FL.read_landed_json(spark, root, "2024-03-10", TICK).collect()
    assert len(back) == 4
    assert sorted(r["corrupt_record"] or "" for r in back) == sorted(["", "", '{"id": "KWNT", "pri', "not json"])
    assert all(r["dayVolume"] == 2 ** 40 for r in back if r["corrupt_record"] is None)
    assert all(r["id"] is None for r in back if r["corrupt_record"] is not None)


def test_each_landed_value_is_one_line_and_only_objects_are_parsed(spark):
    root = new_work_dir(spark, "json-test")
    # Made-up values: arrays, a mistyped field, line breaks between tokens and in a broken value.
    lines = ['[{"id":"B"},{"id":"C"}]', '{"id":"F","price":"x"}', '{"id":\n"G",\r\n"price":2}', 'broken\nvalue', '3']
    FL.land_lines(spark.createDataFrame([(v, dt.date(2024, 3, 10)) for v in lines], "value string, arrival_day date"), root)
    back = {(r.id, r.price, r.corrupt_record) for r in FL.read_landed_json(spark, root, "2024-03-10", TICK).collect()}
    assert back == {(None, None, lines[0]), ("F", None, None), ("G", 2.0, None), (None, None, "broken value"), (None, None, "3")}


def test_key_index_leaves_out_days_that_cannot_hold_a_key(spark):
    path = f"{new_work_dir(spark, 'index-test')}/details"
    schema = flat_schema("ticker string, tweet_id bigint")

    def append(day: str, *ids: int | None) -> int:
        rows = spark.createDataFrame([("ORBQ", i) for i in ids], schema)
        return ST.append_new(spark, rows, path, ["ticker", "tweet_id"], day, schema, ranged="tweet_id")

    assert [append("2024-03-04", 1, 5), append("2024-03-05", 10, 14), append("2024-03-06", 20, 24)] == [2, 2, 2]
    assert ST.days_with_keys(spark, path, 11, 19) == ["2024-03-05"]
    # A post that comes again on a later day, one before all ranges, and one without an id (stored once).
    assert append("2024-03-07", 5, 30, 0, None) == 3
    assert append("2024-03-08", 5, 10, 24, 30, None) == 0
    # Days that were stored without the index are always read.
    spark.createDataFrame([("ORBQ", 100)], schema).write.parquet(ST.day_path(path, "2024-03-09"))
    assert ST.days_with_keys(spark, path, 21, 22) == ["2024-03-06", "2024-03-07", "2024-03-09"]
    assert append("2024-03-10", 100, 101) == 1


def test_a_failed_check_stages_and_appends_nothing(spark, sf001, monkeypatch):
    from market_pulse.plans import jobs, pipeline
    from market_pulse.plans import nightly as N
    from market_pulse.sources.tables import read_table
    day, root = dt.date(2024, 3, 7), new_work_dir(spark, "gate-test")
    right = N.tweets_table
    monkeypatch.setattr(N, "tweets_table", lambda posts, *more: right(posts, *more).unionByName(right(posts, *more)))
    with pytest.raises(ValueError, match="tweets:unique"):
        jobs.staging_load(spark, sf001, day, staging=f"{root}/staging")
    assert not ST.exists(spark, f"{root}/staging")

    class Model:
        """Calls every post neutral."""

        def transform(self, posts, text):
            return posts.withColumn("predicted", F.lit("neutral"))

    tables = {t: read_table(spark, sf001, t) for t in ("minute_store", "price_store", "tweet_landing", "tick_landing", "watchlist")}
    pipeline.seed_store(spark, f"{root}/night", tables["minute_store"], tables["price_store"])

    def night():
        return pipeline.run_night(spark, tables["tweet_landing"], tables["tick_landing"], tables["watchlist"], Model(), f"{root}/night", day)

    with pytest.raises(ValueError, match="tweets:unique"):
        night()
    assert not any(ST.exists(spark, f"{root}/night/{name}") for name in ("staging", "author_names", "ticker_tweets"))
    for name, source in (("sentiment_minutes", "minute_store"), ("price_minutes", "price_store")):
        assert spark.read.parquet(f"{root}/night/{name}").count() == tables[source].count()
    monkeypatch.undo()
    assert night().where("rows > 0").count() == 7


def test_replace_day_and_append_are_repeatable(spark):
    path = f"{new_work_dir(spark, 'store-test')}/minutes"
    t = dt.datetime(2024, 3, 5, 15, 0, tzinfo=UTC)
    stored = spark.createDataFrame([("ORBQ", t, 1, 1, 1), ("ORBQ", t + dt.timedelta(days=1), 2, 2, 2)],
                                   SENTIMENT_MINUTES)
    ST.create_store(stored, path)
    empty = spark.createDataFrame([], SENTIMENT_MINUTES)
    for _ in range(2):
        ST.replace_day(empty, path, "2024-03-05", SENTIMENT_MINUTES)
    left = ST.read_store(spark, path, SENTIMENT_MINUTES).collect()
    assert [r["positive_count"] for r in left] == [2]
    new = spark.createDataFrame([("ORBQ", t + dt.timedelta(days=1), 9, 9, 9), ("KWNT", t + dt.timedelta(days=1), 3, 3, 3)],
                                SENTIMENT_MINUTES)
    assert ST.append_new(spark, new, path, ["ticker", "minute"], "2024-03-06", SENTIMENT_MINUTES) == 1
    assert ST.append_new(spark, new, path, ["ticker", "minute"], "2024-03-06", SENTIMENT_MINUTES) == 0
    got = {(r["ticker"], r["positive_count"]) for r in ST.read_store(spark, path, SENTIMENT_MINUTES).collect()}
    assert got == {("ORBQ", 2), ("KWNT", 3)}


def test_staging_rerun_leaves_one_copy(spark):
    root = new_work_dir(spark, "staging-test")
    tables = {"tweets": _posts(spark), "sentiments": spark.createDataFrame([(1, "positive")], CONTRACTS["sentiments"])}
    for _ in range(3):
        counts = {r["table_name"]: r["rows"] for r in ST.stage_day(spark, tables, root, "2024-03-10", CONTRACTS).collect()}
    assert counts == {"tweets": len(ODD_TEXT), "sentiments": 1}
    assert ST.read_store(spark, f"{root}/tweets").where(F.col("day") == dt.date(2024, 3, 10)).count() == len(ODD_TEXT)


def test_text_equal_to_the_null_marker_survives_csv(spark, tmp_path):
    texts = ["\\N", "\\\\N", "\\", "", None, "a\\N"]
    df = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string").repartition(3)
    FL.write_csv(df, str(tmp_path / "texts"))
    got = FL.read_csv(spark, str(tmp_path / "texts"), df.schema)
    assert [r.text for r in got.orderBy("id").collect()] == texts
    assert len(list((tmp_path / "texts").glob("part-*.csv"))) > 1


def test_null_names_are_stored_once(spark):
    from market_pulse.sources import store as ST
    stored = spark.createDataFrame([(1, None), (2, "b")], "user_id bigint, user_name string")
    new = spark.createDataFrame([(1, None), (2, None), (2, "b")], stored.schema)
    assert [tuple(r) for r in ST.not_stored(new, stored, ["user_id", "user_name"]).collect()] == [(2, None)]
