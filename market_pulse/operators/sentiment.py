"""The three-class sentiment model: text terms, TF-IDF features and logistic regression.

Text preparation (emoji description, cleaning, words, stop words, word
pairs) is built from column expressions; the vocabulary is chosen with a
grouped count and a top-k; vectorising, weighting and the classifier are
MLlib stages, so scoring a day of posts is one distributed pass.

Features follow the usual smoothed TF-IDF: a term's weight in a text is
its count times ``ln((1 + n) / (1 + df)) + 1`` and each text is scaled to
unit length.  The classifier is multinomial logistic regression with an
L2 penalty of strength 1 (regularisation ``1 / sum of weights`` in Spark's
averaged objective) and balanced class weights ``n / (classes x class size)``.
"""

from __future__ import annotations

import json
import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier, RandomForestClassifier
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, IndexToString, Normalizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from market_pulse.functions import text as TX
from market_pulse.operators.ranking import with_positions
from market_pulse.schemas import flat_schema

VOCABULARY_SIZE = 1000
MIN_DOCUMENTS = 2
TEST_SHARE_TENTHS = 2  # 20% of each label is held out


def english_stop_words() -> list[str]:
    """Spark's default English stop-word list (needs an active session)."""
    return list(StopWordsRemover.loadDefaultStopWords("english"))


def labelled_rows(labelled: DataFrame) -> DataFrame:
    """Training rows: labelled text with both text and label present; repeats kept."""
    return labelled.dropna(subset=["text", "sentiment"])


def term_column(text: Column | str, lookup: list[tuple[str, str]], stop_words: list[str]) -> Column:
    """Model terms of a text: cleaned lower-case words without stop words, then word pairs.

    A null text is treated as empty.
    """
    t = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return TX.terms(TX.words(TX.clean_text(t, lookup), stop_words))


def vocabulary(docs: DataFrame, terms: str = "terms", size: int = VOCABULARY_SIZE,
               min_docs: int = MIN_DOCUMENTS) -> DataFrame:
    """Terms in at least ``min_docs`` documents, the ``size`` with the highest total count.

    Ties go to the smaller term in code-point order.  Each document's terms
    are sorted, so that the first of equal ones counts the document.
    """
    ordered = docs.select(F.array_sort(terms).alias("terms"))
    before = F.get("terms", F.col("i") - 1)
    counts = (ordered.select("terms", F.posexplode("terms").alias("i", "term"))
              .select("term", F.when(before == F.col("term"), 0).otherwise(1).alias("first")).groupBy("term")
              .agg(F.sum("first").alias("doc_count"), F.count(F.lit(1)).alias("total_count"))
              .where(F.col("doc_count") >= min_docs))
    order = [F.col("total_count").desc(), F.col("term").asc()]
    top = counts.orderBy(*order).limit(size)
    return top.select("term", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "doc_count", "total_count")


def idf(doc_count: int, n_docs: int) -> float:
    """Smoothed inverse document frequency."""
    return math.log((1.0 + n_docs) / (1.0 + doc_count)) + 1.0


def tfidf_stages(vocab_rows: list, n_docs: int, terms: str = "terms", features: str = "features") -> list:
    """MLlib stages turning a term list into unit-length TF-IDF vectors over the vocabulary."""
    words = [r["term"] for r in vocab_rows]
    weights = [idf(r["doc_count"], n_docs) for r in vocab_rows]
    counter = CountVectorizerModel.from_vocabulary(words, inputCol=terms, outputCol="_tf")
    scale = ElementwiseProduct(scalingVec=Vectors.dense(weights) if weights else Vectors.dense([]),
                               inputCol="_tf", outputCol="_tfidf")
    norm = Normalizer(p=2.0, inputCol="_tfidf", outputCol=features)
    return [counter, scale, norm]


def _collect_vocabulary(vocab: DataFrame) -> list:
    rows = vocab.orderBy("rank").collect()
    if len(rows) > VOCABULARY_SIZE:
        raise ValueError("vocabulary larger than its declared size")
    return rows


def tfidf_weights(docs: DataFrame, vocab_rows: list, n_docs: int, keep: list[str]) -> DataFrame:
    """One row per (document, vocabulary term in it): the document's ``keep`` columns, term, weight."""
    featurised = PipelineModel(stages=tfidf_stages(vocab_rows, n_docs)).transform(docs)
    words = F.array(*[F.lit(r["term"]) for r in vocab_rows]) if vocab_rows else F.array().cast("array<string>")
    weights = F.transform(vector_to_array("features"), lambda w, i: F.struct(F.get(words, i).alias("term"), w.alias("weight")))
    return featurised.select(*keep, F.inline(F.filter(weights, lambda x: x["weight"] != 0)))


# ---------------------------------------------------------------------------
# Splits

def _row_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("id"), F.col("text"), F.col("sentiment"))


def label_positions(rows: DataFrame, seed: int = 0) -> DataFrame:
    """Each row's seeded position within its label (1-based) and the label's size.

    Positions follow a hash of the row's values, so they do not depend on
    partitioning or input order; identical rows are interchangeable.
    """
    ranked = with_positions(rows.withColumn("_h", _row_hash(seed)),
                            [F.col("_h").asc(), F.col("id").asc_nulls_first(), F.col("text").asc()],
                            group="sentiment", position="_pos")
    sizes = rows.groupBy("sentiment").agg(F.count(F.lit(1)).alias("_n"))
    return ranked.join(sizes, ranked["sentiment"].eqNullSafe(sizes["sentiment"])).drop(sizes["sentiment"])


def stratified_split(rows: DataFrame, seed: int = 0) -> DataFrame:
    """Label every row 'train' or 'test'; exactly round(0.2 n) of each label's n rows are 'test'."""
    positioned = label_positions(rows, seed)
    test_size = F.floor((F.col("_n") * TEST_SHARE_TENTHS * 10 + 50) / 100)
    return positioned.select("id", "text", "sentiment",
                             F.when(F.col("_pos") <= test_size, "test").otherwise("train").alias("split"))


def stratified_folds(rows: DataFrame, folds: int = 5, seed: int = 0) -> DataFrame:
    """Assign each row a fold 0..folds-1 so that every label is spread evenly (counts differ by at most 1)."""
    positioned = label_positions(rows, seed)
    return positioned.select("id", "text", "sentiment", F.pmod(F.col("_pos") - 1, F.lit(folds)).alias("fold"))


# ---------------------------------------------------------------------------
# Model

class SentimentModel:
    """Text preparation settings plus the fitted MLlib pipeline.

    ``transform`` adds a ``predicted`` label column to any DataFrame with a
    text column.  ``save`` writes the pipeline and the preparation settings
    under one folder; ``load`` reads them back in any session.
    """

    def __init__(self, pipeline: PipelineModel, lookup: list[tuple[str, str]], stop_words: list[str]):
        self.pipeline = pipeline
        self.lookup = lookup
        self.stop_words = stop_words

    def transform(self, df: DataFrame, text: str = "text", predicted: str = "predicted") -> DataFrame:
        prepared = df.withColumn("terms", term_column(text, self.lookup, self.stop_words))
        scored = self.pipeline.transform(prepared)
        return scored.withColumnRenamed("_predicted", predicted).drop(
            "terms", "_tf", "_tfidf", "features", "rawPrediction", "probability", "prediction")

    def save(self, path: str) -> None:
        spark = SparkSession.getActiveSession()
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        settings = json.dumps({"lookup": self.lookup, "stop_words": self.stop_words}, ensure_ascii=False)
        spark.createDataFrame([(settings,)], "settings string").coalesce(1).write.mode("overwrite").text(
            f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SentimentModel":
        pipeline = PipelineModel.load(f"{path}/pipeline")
        settings = json.loads(spark.read.text(f"{path}/settings").first()["value"])
        return cls(pipeline, [tuple(x) for x in settings["lookup"]], settings["stop_words"])


def classifier(kind: str, total_weight: float, terms: int, labels: int, max_iter: int = 100):
    """An unfitted classifier over the columns features, label and weight.

    The neural network has no row weights, so it sees each label as often as it occurs.
    """
    if kind == "logistic_regression":
        return LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                                  family="multinomial", regParam=1.0 / total_weight, elasticNetParam=0.0,
                                  standardization=False, fitIntercept=True, maxIter=max_iter, tol=1e-6)
    if kind == "random_forest":
        return RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                                      numTrees=60, maxDepth=10, seed=11)
    if kind == "neural_network":
        return MultilayerPerceptronClassifier(featuresCol="features", labelCol="label", layers=[terms, 16, labels],
                                              maxIter=min(max_iter, 40), seed=11)
    raise ValueError(f"no classifier is named {kind}")


CANDIDATES = ("logistic_regression", "neural_network", "random_forest")


def fit_sentiment(rows: DataFrame, lookup: list[tuple[str, str]], stop_words: list[str] | None = None,
                  max_iter: int = 100) -> SentimentModel:
    """Fit vocabulary, IDF and the classifier on ``rows`` (id, text, sentiment)."""
    return fit_candidates(rows, lookup, stop_words, max_iter, ("logistic_regression",))["logistic_regression"]


def fit_candidates(rows: DataFrame, lookup: list[tuple[str, str]], stop_words: list[str] | None = None,
                   max_iter: int = 100, kinds: tuple[str, ...] = CANDIDATES) -> dict[str, SentimentModel]:
    """Fit vocabulary and IDF on ``rows`` once, and each kind of classifier on the result.

    Rows that have their ``terms`` already are used as they are; keep them in memory.
    """
    stop_words = english_stop_words() if stop_words is None else stop_words
    prepared = "terms" in rows.columns
    docs = rows if prepared else rows.select("text", "sentiment",
                                             term_column("text", lookup, stop_words).alias("terms")).persist()
    try:
        n_docs = docs.count()
        vocab_rows = _collect_vocabulary(vocabulary(docs))
        class_sizes = {r["sentiment"]: r["n"] for r in docs.groupBy("sentiment").agg(
            F.count(F.lit(1)).alias("n")).collect()}
        labels = sorted(class_sizes)
        weight_of = {lab: n_docs / (len(labels) * class_sizes[lab]) for lab in labels}
        label_map = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(lab), F.lit(float(i)))])
        weight_map = F.create_map(*[x for lab in labels for x in (F.lit(lab), F.lit(weight_of[lab]))])
        stages = tfidf_stages(vocab_rows, n_docs)
        train = (PipelineModel(stages=stages).transform(docs)
                 .withColumn("label", F.element_at(label_map, F.col("sentiment")))
                 .withColumn("weight", F.element_at(weight_map, F.col("sentiment"))))
        total_weight = float(sum(weight_of[lab] * class_sizes[lab] for lab in labels))
        to_label = IndexToString(inputCol="prediction", outputCol="_predicted", labels=labels)
        fitted = {kind: classifier(kind, total_weight, len(vocab_rows), len(labels), max_iter).fit(train) for kind in kinds}
        return {kind: SentimentModel(PipelineModel(stages=[*stages, model, to_label]), lookup, stop_words)
                for kind, model in fitted.items()}
    finally:
        if not prepared:
            docs.unpersist()


REPORT = flat_schema("label string, precision double, recall double, f1 double, support bigint")


def classification_report(pairs: DataFrame, truth: str = "sentiment", predicted: str = "predicted") -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, macro and weighted means.

    The confusion counts are one grouped aggregation; every later step
    works on that table of at most classes x classes rows.
    """
    confusion = pairs.groupBy(F.col(truth).alias("t"), F.col(predicted).alias("p")).agg(
        F.count(F.lit(1)).alias("n"))
    true_n = confusion.groupBy(F.col("t").alias("label")).agg(F.sum("n").alias("support"))
    pred_n = confusion.groupBy(F.col("p").alias("label")).agg(F.sum("n").alias("predicted_n"))
    hits = confusion.where(F.col("t") == F.col("p")).groupBy(F.col("t").alias("label")).agg(
        F.sum("n").alias("correct"))
    per = (true_n.join(pred_n, "label", "full_outer").join(hits, "label", "left")
           .select("label", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                              for c in ("support", "predicted_n", "correct")]))

    def ratio(a, b):
        return F.when(b > 0, a.cast("double") / b).otherwise(F.lit(0.0))

    per = (per.withColumn("precision", ratio(F.col("correct"), F.col("predicted_n")))
           .withColumn("recall", ratio(F.col("correct"), F.col("support")))
           .withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                    2 * F.col("precision") * F.col("recall")
                                    / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0))))
    classes = per.select("label", "precision", "recall", "f1", "support")
    totals = per.agg(F.sum("support").alias("_rows"), F.sum("correct").alias("_correct"),
                     F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
                     F.sum(F.col("precision") * F.col("support")).alias("wp"),
                     F.sum(F.col("recall") * F.col("support")).alias("wr"),
                     F.sum(F.col("f1") * F.col("support")).alias("wf"))
    acc = ratio(F.col("_correct"), F.col("_rows"))
    rows = F.col("_rows")

    def report_row(label, precision, recall, f1):
        return F.struct(F.lit(label).alias("label"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                        rows.cast("bigint").alias("support"))

    summary = totals.select(F.explode(F.array(
        report_row("accuracy", acc, acc, acc),
        report_row("macro avg", F.col("mp"), F.col("mr"), F.col("mf")),
        report_row("weighted avg", ratio(F.col("wp"), rows), ratio(F.col("wr"), rows), ratio(F.col("wf"), rows)),
    )).alias("r")).select("r.*")
    return classes.unionByName(summary.select(*[F.col(f.name).cast(f.dataType) for f in REPORT.fields]))


def accuracy(pairs: DataFrame, truth: str = "sentiment", predicted: str = "predicted") -> float:
    """Share of rows whose prediction equals the truth (micro-F1 for single-label classes)."""
    r = pairs.agg(F.count_if(F.col(truth) == F.col(predicted)).alias("c"), F.count(F.lit(1)).alias("n")).first()
    return (r["c"] / r["n"]) if r["n"] else 0.0


def pair_predictions(posts: DataFrame, predictions: DataFrame, key: str = "tweet_id") -> DataFrame:
    """Pair the i-th prediction (``position``, ``sentiment``) with the i-th post in ``key`` order.

    Posts are numbered without a single-partition window, then joined to
    the predictions on position.
    """
    numbered = with_positions(posts.select(key).distinct(), [F.col(key).asc()])
    return numbered.join(predictions, "position", "inner").select(key, "sentiment")
