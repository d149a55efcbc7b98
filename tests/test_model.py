"""Sentiment model pieces against brute-force versions, and the model on a separable corpus."""

from __future__ import annotations

import collections
import math
import random

import pytest
from pyspark.sql import functions as F

from market_pulse.operators import sentiment as M
from market_pulse.plans import jobs
from market_pulse.session import new_work_dir


def test_vocabulary_and_tfidf_match_brute_force(spark, sf01):
    docs = jobs.text_terms(spark, sf01).collect()
    doc_count, total = collections.Counter(), collections.Counter()
    for d in docs:
        total.update(d["terms"])
        doc_count.update(set(d["terms"]))
    ranked = sorted((t for t in total if doc_count[t] >= 2), key=lambda t: (-total[t], t.encode("utf-8")))[:1000]
    vocab = jobs.vocabulary(spark, sf01).orderBy("rank").collect()
    assert [r["term"] for r in vocab] == ranked
    assert all(r["doc_count"] == doc_count[r["term"]] and r["total_count"] == total[r["term"]] for r in vocab)

    n = len(docs)
    idf = {t: math.log((1 + n) / (1 + doc_count[t])) + 1 for t in ranked}
    expected = collections.Counter()
    for d in docs:
        counts = collections.Counter(t for t in d["terms"] if t in idf)
        norm = math.sqrt(sum((c * idf[t]) ** 2 for t, c in counts.items()))
        for t, c in counts.items():
            expected[(d["id"], d["text"], t, round(c * idf[t] / norm, 9))] += 1
    got = collections.Counter((r["id"], r["text"], r["term"], round(r["weight"], 9))
                              for r in jobs.tfidf(spark, sf01).collect())
    assert got == expected


def test_stratified_split_sizes_and_stability(spark, sf01):
    rows = M.labelled_rows(spark.read.parquet(f"{sf01}/labelled_posts.parquet"))
    split = M.stratified_split(rows, seed=0).cache()
    sizes = {r["sentiment"]: r["n"] for r in rows.groupBy("sentiment").agg(F.count("*").alias("n")).collect()}
    tests = {r["sentiment"]: r["n"] for r in split.where("split = 'test'").groupBy("sentiment")
             .agg(F.count("*").alias("n")).collect()}
    assert tests == {k: math.floor(0.2 * n + 0.5) for k, n in sizes.items()}
    reshuffled = M.stratified_split(rows.repartition(5), seed=0)
    key = ["id", "text", "sentiment", "split"]
    assert collections.Counter(tuple(r) for r in split.select(key).collect()) == collections.Counter(
        tuple(r) for r in reshuffled.select(key).collect())
    folds = M.stratified_folds(rows, 5).groupBy("sentiment", "fold").count().collect()
    for label in sizes:
        per = [r["count"] for r in folds if r["sentiment"] == label]
        assert max(per) - min(per) <= 1 and sum(per) == sizes[label]


def test_classification_report_by_hand(spark):
    pairs = spark.createDataFrame([("a", "a"), ("a", "b"), ("b", "b"), ("b", "b"), ("c", "a")],
                                  "sentiment string, predicted string")
    got = {r["label"]: r for r in M.classification_report(pairs).collect()}
    assert got["a"]["precision"] == 0.5 and got["a"]["recall"] == 0.5 and got["a"]["support"] == 2
    assert got["b"]["precision"] == pytest.approx(2 / 3) and got["b"]["recall"] == 1.0
    assert got["c"]["precision"] == 0.0 and got["c"]["f1"] == 0.0 and got["c"]["support"] == 1
    assert got["accuracy"]["f1"] == 0.6 and got["accuracy"]["support"] == 5
    assert got["macro avg"]["recall"] == pytest.approx((0.5 + 1.0 + 0.0) / 3)
    assert got["weighted avg"]["recall"] == pytest.approx((0.5 * 2 + 1.0 * 2) / 5)


def _separable(spark):
    # Made-up training text: each label has its own vocabulary.
    rnd = random.Random(7)
    words = {"positive": ["rally", "gain", "soar", "beat"], "negative": ["crash", "loss", "sink", "miss"],
             "neutral": ["meeting", "report", "schedule", "filing"]}
    rows = []
    for i in range(240):
        label = ["positive", "negative", "neutral"][i % 3]
        text = " ".join(rnd.choice(words[label]) for _ in range(4)) + f" 👍 $ORBQ #{label[:3]} {i}"
        rows.append((i, text, label))
    return spark.createDataFrame(rows, "id bigint, text string, sentiment string")


def test_model_learns_and_round_trips(spark):
    rows = _separable(spark)
    lookup = [("👍", "thumbs up")]
    split = M.stratified_split(rows, 0).cache()
    model = M.fit_sentiment(split.where("split = 'train'"), lookup)
    predicted = model.transform(split.where("split = 'test'"))
    assert M.accuracy(predicted) > 0.95
    path = f"{new_work_dir(spark, 'model-test')}/m"
    model.save(path)
    reloaded = M.SentimentModel.load(spark.newSession(), path)
    both = reloaded.transform(model.transform(rows, predicted="before"), predicted="after")
    assert both.where("before <> after").count() == 0
    unseen = spark.createDataFrame([(1, None, "x"), (2, "", "x")], "id bigint, text string, sentiment string")
    assert model.transform(unseen).where("predicted is null").count() == 0


def test_pair_predictions_equals_join(spark):
    posts = spark.createDataFrame([(i,) for i in [5, 3, 9, 3, 1]], "tweet_id bigint")
    predictions = spark.createDataFrame([(1, "p1"), (2, "p3"), (3, "p5"), (4, "p9")], "position bigint, sentiment string")
    got = {r["tweet_id"]: r["sentiment"] for r in M.pair_predictions(posts.repartition(3), predictions).collect()}
    assert got == {1: "p1", 3: "p3", 5: "p5", 9: "p9"}


LABELS = {"positive", "negative", "neutral"}


def test_training_job_predicts_the_held_out_rows(spark, sf01):
    rows = jobs.train_sentiment(spark, sf01).collect()
    assert len(rows) == jobs.stratified_split(spark, sf01).where("split = 'test'").count()
    assert {r["predicted"] for r in rows} <= LABELS
    commonest = max(collections.Counter(r["sentiment"] for r in rows).values())
    assert sum(r["sentiment"] == r["predicted"] for r in rows) > commonest


def test_cross_validation_beats_the_commonest_label(spark, sf01):
    shares = [r["share"] for r in jobs.label_distribution(spark, sf01).collect()]
    result = jobs.cross_validate(spark, sf01, folds=3).first()
    assert result["folds"] == 3 and max(shares) < result["mean_micro_f1"] <= 1


def test_reloaded_model_predicts_the_same(spark, sf001):
    rows = jobs.model_round_trip(spark, sf001).collect()
    assert rows and all(r["same"] and r["predicted_after"] in LABELS for r in rows)


def test_scoring_job_labels_each_post_of_the_day_once(spark, sf001):
    scored = [(r["tweet_id"], r["sentiment"]) for r in jobs.score_sentiment(spark, sf001).collect()]
    posts = [r["tweet_id"] for r in jobs.process_tweets(spark, sf001).select("tweet_id").collect()]
    assert sorted(i for i, _ in scored) == sorted(posts) and {s for _, s in scored} <= LABELS
