"""Text columns against independent Python versions, on built rows."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from market_pulse.functions import text as TX


def py_describe(text, lookup):
    if text is None:
        return None
    out, i = [], 0
    while i < len(text):
        best = None
        for emoji, desc in lookup:
            if text.startswith(emoji, i) and (best is None or len(emoji) > len(best[0])):
                best = (emoji, desc)
        if best:
            out.append(" " + best[1] + " ")
            i += len(best[0])
        else:
            out.append(text[i])
            i += 1
    return "".join(out)


# Made-up lookup: a skin-tone sequence, a joiner sequence and a keycap, each
# with an entry that is its own prefix.
LOOKUP = sorted([("👍🏿", "thumbs up dark"), ("👍", "thumbs up"), ("1️⃣", "keycap one"),
                 ("👨‍💻", "technologist"), ("👨", "man"), ("🚀", "rocket")], key=lambda r: (-len(r[0]), r[0]))

# Made-up post texts covering retweet marks, cashtags, links, digits, odd spaces and emoji sequences.
CASES = ["RT @bob: $ORBQ up 5% #win https://x.example/y", "$GOOG RT now", "café_2 costs $5.50", "a#b",
         "👍🏿👍 1️⃣ 👨‍💻👨x🚀", "RT　RT tab\there", "naïve straße Ⅻ ½", "http", "", None,
         "‍👍️", "RTnow"]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([(c,) for c in CASES], "t string")


def test_golden_cleaning(spark):
    df = spark.createDataFrame([("RT @bob: $AAPL up 5% #win https://example.com/x",), ("$GOOG RT now",),
                                ("café_2 costs $5.50",), ("a#b",)], "t string")
    got = [r[0] for r in df.select(TX.clean_text("t", [])).collect()]
    assert got == [" bob   up    win ", " RT now", "café_  costs    ", "ab"]


def test_cleaning_of_single_texts(spark):
    expected = {"a#b": "ab", "http": "http", "": "", "RTnow": "RTnow", "RT\u3000RT tab\there": "RT tab here",
                "up \U0001F680!": "up  rocket  ", "see https://x.example/y ok": "see  ok", "$ORBQ 7up": "  up"}
    df = spark.createDataFrame([(t,) for t in [*expected, None]], "t string")
    got = {r["t"]: r["c"] for r in df.select("t", TX.clean_text("t", LOOKUP).alias("c")).collect()}
    assert got == {**expected, None: None}


def test_described_emoji(rows):
    got = [r[0] for r in rows.select(TX.describe_emoji("t", LOOKUP)).collect()]
    assert got == [py_describe(case, LOOKUP) for case in CASES]


def test_source_name(spark):
    df = spark.createDataFrame([('<a href="https://x.example" rel="nofollow">Quill Web App</a>',), ("api",),
                                (None,), ("a>b<c>d<e",), ("<b>x",), ("x>\ny<",)], "s string")
    got = [r[0] for r in df.select(TX.source_name("s")).collect()]
    assert got == ["Quill Web App", "", None, "b<c>d", "", "\ny"]


def test_ticker_list_and_json(spark):
    df = spark.createDataFrame([
        ([{"indices": [0, 5], "text": "orbq"}, {"indices": [6, 11], "text": "KWNT"},
          {"indices": [12, 17], "text": "orbq"}],),
        ([],), (None,), ([{"indices": None, "text": "ñü"}],)],
        "s array<struct<indices:array<bigint>,text:string>>")
    got = df.select(TX.ticker_list("s").alias("k"), TX.symbols_to_json("s").alias("j")).collect()
    assert [r["k"] for r in got] == ["ORBQ,KWNT,ORBQ", None, None, "ÑÜ"]
    assert got[1]["j"] == "[]" and got[2]["j"] is None
    assert json.loads(got[0]["j"])[2] == {"indices": [12, 17], "text": "orbq"}
    assert got[3]["j"] == '[{"text":"ñü"}]'
    assert got[0]["j"].startswith('[{"indices":[0,5],"text":"orbq"}')


def test_terms(spark):
    df = spark.createDataFrame([("I am NOT going up, a b cd ef",), (None,), ("x",)], "t string")
    words = TX.words(F.coalesce(F.col("t"), F.lit("")), ["am", "going"])
    got = [r[0] for r in df.select(TX.terms(words)).collect()]
    assert got[0] == ["not", "up", "cd", "ef", "not up", "up cd", "cd ef"]
    assert got[1] == [] and got[2] == []


def optimized(rows, column):
    return rows.select(column.alias("c"))._jdf.queryExecution().optimizedPlan().toString()


def test_emoji_are_searched_once_a_row(rows):
    plan = optimized(rows, TX.describe_emoji(F.upper("t"), LOOKUP))
    assert [plan.count(f"{step}(") for step in ("upper", "split", "regexp_extract_all")] == [1, 1, 1]


def test_cleaning_describes_emoji_once(rows):
    plan = optimized(rows, TX.clean_text(F.upper("t"), LOOKUP))
    assert [plan.count(f"{step}(") for step in ("upper", "split", "regexp_extract_all")] == [1, 1, 1]


def test_cleaning_searches_a_text_three_times_for_what_it_replaces(rows):
    assert optimized(rows, TX.clean_text("t", [])).count("regexp_replace(") == 3


def test_terms_clean_a_text_once(rows):
    plan = optimized(rows, TX.terms(TX.words(TX.clean_text("t", LOOKUP), ["am", "going"])))
    # One search for emoji and one for words.
    assert plan.count("regexp_extract_all(") == 2
