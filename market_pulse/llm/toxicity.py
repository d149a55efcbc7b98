"""Finding toxic documents and the sentences that make them so.

Only whole documents are labelled, so this is multiple-instance learning:
a sentence's score comes from the words in it, a document's score is the
noisy-or of its sentences (one offending sentence is enough), and the
weights are trained on the documents' labels.  A trained model then also
says which sentences offend.

Evidence is a word or the beginning of a word (3 to 6 characters), as many
insults come in many inflected forms.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from market_pulse.llm.common import in_slices

SENTENCE = re.compile(r"[^.!?\n]+")
TOKEN = re.compile(r"\w+")
#: Rows of each label that the model is fitted on, at most.
SAMPLE_ROWS = 3000
#: Evidence must be this many standard errors more frequent in toxic documents, and in so many of them.
LEAST_Z, LEAST_HOLDERS = 5.0, 4
MOST_TERMS = 5000
REMEMBERED_WORDS = 100_000


def terms(word: str) -> list[str]:
    """A word and its beginnings; ``*`` marks a beginning."""
    return [word] + [word[:k] + "*" for k in range(3, 7) if len(word) >= k]


@dataclass
class SentenceModel:
    """Weights of the evidence; ``leak`` is the score of a document without any."""

    weights: dict[str, float]
    bias: float
    leak: float

    def scorer(self):
        """A function text -> (document score, [(start, end, score) of each sentence with evidence])."""
        known: dict[str, float] = {}
        weights, bias, leak = self.weights, self.bias, self.leak

        def score(text: str) -> tuple[float, list[tuple[int, int, float]]]:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            # Only texts whose lower case has the same length keep their positions.
            low = text.lower()
            low = low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
            for word in set(TOKEN.findall(low)).difference(known):
                known[word] = sum(weights.get(t, 0.0) for t in terms(word))
            total, found = leak, []
            for m in SENTENCE.finditer(low):
                z = sum(filter(None, map(known.get, set(TOKEN.findall(m[0])))))
                if z:
                    rate = float(np.logaddexp(0.0, z + bias))
                    total += rate
                    found.append((m.start(), m.end(), 1.0 - float(np.exp(-rate))))
            return 1.0 - float(np.exp(-total)), found

        return score


def labelled_sample(docs: DataFrame, labels: DataFrame, id: str, text: str, label: str, rows: int) -> DataFrame:
    """(text, label) of at most ``rows`` documents of each label, drawn by a hash of the id."""
    known = labels.filter(F.col(id).isNotNull() & F.col(label).isin(0, 1)).select(id, F.col(label).alias("toxic"))
    drawn = [known.filter(F.col("toxic") == y).orderBy(F.xxhash64(id), id).limit(rows) for y in (0, 1)]
    return docs.select(id, text).join(F.broadcast(drawn[0].union(drawn[1])), id).select(text, "toxic")


def select_terms(sample: DataFrame) -> list[str]:
    """Terms that toxic documents hold clearly more often than others, at most MOST_TERMS."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                own = {t for word in set(TOKEN.findall((text or "").lower())) for t in terms(word)}
                if own:
                    yield pa.record_batch({"term": pa.array(list(own)), "toxic": pa.array([toxic] * len(own), pa.int32())})

    sizes = sample.groupBy().agg(F.sum("toxic").alias("n1"), F.sum(1 - F.col("toxic")).alias("n0"))
    counts = (sample.mapInArrow(spread, "term string, toxic int").groupBy("term")
              .agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")).filter(F.col("a") >= LEAST_HOLDERS))
    share = (F.col("a") + F.col("b")) / (F.col("n1") + F.col("n0"))
    z = (F.col("a") / F.col("n1") - F.col("b") / F.col("n0")) / F.sqrt(
        share * (1 - share) * (1 / F.col("n1") + 1 / F.col("n0")) + 1e-12)
    ranked = (counts.join(F.broadcast(sizes)).filter("n1 > 0 and n0 > 0").withColumn("z", z)
              .filter(F.col("z") >= LEAST_Z).orderBy(F.desc("z"), "term").limit(MOST_TERMS))
    return [r.term for r in ranked.select("term").collect()]


def fit(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic",
        sample_rows: int = SAMPLE_ROWS, steps: int = 400) -> SentenceModel:
    """Train on at most ``sample_rows`` labelled documents of each label.

    Labels other than 0 and 1 and rows without an id are left out.  Without
    documents of both labels the model knows no evidence and scores every
    document near 0.
    """
    sample = labelled_sample(docs, labels, id, text, label, sample_rows).persist()
    try:
        chosen = {t: i for i, t in enumerate(select_terms(sample))}

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Per document the chosen terms of each sentence that has any."""
            for batch in in_slices(batches):
                rows = []
                for t in batch.column(0).to_pylist():
                    sentences = []
                    for m in SENTENCE.finditer((t or "").lower()):
                        own = [chosen[x] for w in set(TOKEN.findall(m[0])) for x in terms(w) if x in chosen]
                        if own:
                            sentences.append(own)
                    rows.append(sentences)
                yield pa.record_batch({"sentences": pa.array(rows, pa.list_(pa.list_(pa.int32()))),
                                       "toxic": batch.column(1).cast(pa.int32())})

        rows = sample.mapInArrow(encode, "sentences array<array<int>>, toxic int").collect()
    finally:
        sample.unpersist()
    seen = {r["toxic"]: r["count"] for r in labels.groupBy(F.col(label).alias("toxic")).count().collect()}
    return train([(r.sentences, r.toxic) for r in rows], list(chosen), seen.get(1, 0), seen.get(0, 0), steps)


def train(rows: list, names: list[str], n_toxic: int, n_clean: int, steps: int = 400) -> SentenceModel:
    """Gradient descent (Adam) on the log loss of the documents' noisy-or scores."""
    toxic = np.array([y for _, y in rows], float)
    if not names or not toxic.any() or toxic.all():
        return SentenceModel({}, 0.0, 1e-3)
    # Each label weighs as much as it has rows outside the sample.
    weight = np.where(toxic == 1, n_toxic / toxic.sum(), n_clean / (1 - toxic).sum())
    weight /= weight.sum()
    doc = np.array([i for i, (s, _) in enumerate(rows) for _ in s], int)
    sentences = [x for s, _ in rows for x in s]
    sentence = np.repeat(np.arange(len(sentences)), [len(x) for x in sentences])
    term = np.concatenate([np.zeros(0, int), *[np.array(x, int) for x in sentences]]).astype(int)
    theta = np.r_[np.full(len(names), 0.5), -3.0, -5.0]  # weights, bias, log of the leak
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = np.bincount(sentence, theta[term], len(sentences)) + theta[-2]
        total = np.exp(theta[-1]) + np.bincount(doc, np.logaddexp(0, z), len(rows))
        slope = weight * ((1 - toxic) - toxic / np.expm1(np.maximum(total, 1e-6)))
        by_sentence = slope[doc] / (1 + np.exp(-z))
        gradient = np.r_[np.bincount(term, by_sentence[sentence], len(names)) + 1e-5 * theta[:-2],
                         by_sentence.sum(), slope.sum() * np.exp(theta[-1])]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        theta -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return SentenceModel(dict(zip(names, theta[:-2].tolist())), float(theta[-2]), float(np.exp(theta[-1])))


OFFENDING = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                                      T.StructField("score", T.DoubleType())]))


def score(docs: DataFrame, model: SentenceModel, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on) and ``offending``.

    ``offending`` lists the sentences that score 0.5 or more by themselves,
    as code-point positions (end exclusive).  Null and empty texts get the
    score of a document without evidence.  Input columns with these three
    names are replaced; every row is kept, repeated ones too.
    """
    kept = [c for c in docs.columns if c.lower() not in ("score", "predicted", "offending")]
    at = kept.index(text)
    schema = T.StructType([*docs.select(*kept).schema.fields, T.StructField("score", T.DoubleType()),
                           T.StructField("offending", OFFENDING)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer()
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in in_slices(batches):
            scored = [scorer(t or "") for t in batch.column(at).to_pylist()]
            marked = [[{"start": a, "end": b, "score": s} for a, b, s in found if s >= 0.5] for _, found in scored]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([s for s, _ in scored], pa.float64()), pa.array(marked, kind)],
                names=[*kept, "score", "offending"])

    return (docs.select(*kept).mapInArrow(run, schema)
            .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
            .select(*kept, "score", "predicted", "offending"))


def held_out(id: Column) -> Column:
    """Whether a document's label is kept for checking the model: a third of all ids, by checksum."""
    return F.coalesce(F.crc32(id.cast("string").cast("binary")) % 3 == 1, F.lit(False))
