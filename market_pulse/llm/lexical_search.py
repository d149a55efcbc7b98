"""Ranking all documents for many queries at once by the words they share (BM25 in whole numbers).

Queries of one collection have many words in common, so evaluating them one by
one would add up the same numbers again and again.  Before reading any
document, pairs of terms that several queries share are joined to a node, and
pairs of nodes again, as long as two queries share them.  The result is a
graph of sums: each node is added up once per document and used by
all queries above it.

Documents are read in two steps: the first keeps only the queries' terms of
each document, the second ranks.  Queries are taken in blocks of
``BLOCK_QUERIES``; each block reads the documents anew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from market_pulse.llm.common import in_slices, stored

BLOCK_QUERIES = 1000
#: Of the terms or nodes that queries share, so many at once are searched for pairs.
SEARCHED = 2048
#: A term is a run of digits, ASCII letters and characters beyond ASCII; A-Z count as a-z.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def terms(text: bytes) -> list[bytes]:
    """All terms of a text in order, repeats included."""
    return text.translate(FOLD).split()


@dataclass
class SharedSums:
    """How the score of every query is added up.

    Rows below ``n_terms`` are terms.  Each level holds (first, second) rows whose sums are the next new rows.
    ``parts`` lists each query's rows, one query after the other; ``starts`` says where each begins.
    """

    n_terms: int
    levels: list[tuple[np.ndarray, np.ndarray]]
    parts: np.ndarray
    starts: np.ndarray

    def scores(self, impact: np.ndarray) -> np.ndarray:
        """Scores (query, document) from each term's share in them (term, document)."""
        rows = np.empty((self.n_terms + sum(len(a) for a, _ in self.levels), impact.shape[1]), np.int64)
        rows[:self.n_terms] = impact
        done = self.n_terms
        for first, second in self.levels:
            np.add(rows[first], rows[second], out=rows[done:done + len(first)])
            done += len(first)
        return np.add.reduceat(rows[self.parts], self.starts, axis=0)


def share_sums(queries: list[list[int]], n_terms: int) -> SharedSums:
    """Find term sets that several queries share; every query needs at least one term.

    Each level joins the pairs that most queries share, none of them overlapping, until no pair is shared by two.
    """
    holds = np.zeros((n_terms, len(queries)), bool)
    for q, own in enumerate(queries):
        holds[own, q] = True
    levels = []
    while True:
        holders = holds.sum(1)
        searched = np.argsort(-holders, kind="stable")[:SEARCHED]
        searched = searched[holders[searched] > 1]
        some = holds[searched].astype(np.float32)
        shared = np.triu(some @ some.T, 1)
        if not shared.size or shared.max() < 2:
            break
        a, b = np.nonzero(shared >= max(2, shared.max() / 2))
        taken, pairs = set(), []
        for i in np.argsort(-shared[a, b], kind="stable").tolist():
            x, y = int(a[i]), int(b[i])
            if x not in taken and y not in taken:
                taken |= {x, y}
                pairs.append((searched[x], searched[y]))
        first, second = np.array(pairs).T
        both = holds[first] & holds[second]
        holds[first] &= ~both
        holds[second] &= ~both
        holds = np.concatenate([holds, both])
        levels.append((first, second))
    query, parts = np.nonzero(holds.T)
    return SharedSums(n_terms, levels, parts, np.flatnonzero(np.r_[True, query[1:] != query[:-1]]))


def term_counts(docs: DataFrame, id: str, text: str, number: dict[bytes, int]) -> DataFrame:
    """(id, n, terms, times) of every document with a term: its length, and how often it holds each numbered term."""
    numbers = docs.sparkSession.sparkContext.broadcast(number)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = numbers.value
        for batch in in_slices(batches):
            lengths, held, owner = [], [], []
            for i, t in enumerate(batch.column(1).cast(pa.binary())):
                own = terms(t.as_py() or b"")
                lengths.append(len(own))
                own = [x for x in map(known.get, own) if x is not None]
                held += own
                owner.append(len(own))
            key, times = np.unique(np.repeat(np.arange(len(owner)), owner) * len(known) + np.array(held, int),
                                   return_counts=True)
            offsets = np.searchsorted(key, np.arange(len(owner) + 1) * len(known)).astype(np.int32)
            as_lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (key % len(known), times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *as_lists],
                                             names=["id", "n", "terms", "times"])

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("n", T.LongType()),
                           T.StructField("terms", T.ArrayType(T.IntegerType())),
                           T.StructField("times", T.ArrayType(T.IntegerType()))])
    return docs.select(F.col(id).cast("long"), text).mapInArrow(count, schema).filter("n > 0")


def best_of_each_task(counted: DataFrame, sums: SharedSums, weights: np.ndarray, n_docs: int, n_words: int,
                      k: int) -> DataFrame:
    """(query, id, score) of the ``k`` best documents of every task."""
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_queries = len(sums.starts)
        best, best_id = np.zeros((n_queries, 0), np.int64), np.zeros((n_queries, 0), np.int64)
        for batch in in_slices(batches, 256):
            n = batch.column(1).to_numpy()
            held_terms, times = batch.column(2), batch.column(3)
            doc = np.repeat(np.arange(len(n)), np.diff(held_terms.offsets.to_numpy()))
            term, tf = held_terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
            m = 10 + 90 * n * n_docs // n_words
            impact = np.zeros((len(weights), len(n)), np.int64)
            impact[term, doc] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[doc]))
            best = np.concatenate([best, sums.scores(impact)], 1)
            best_id = np.concatenate([best_id, np.broadcast_to(batch.column(0).to_numpy(), (n_queries, len(n)))], 1)
            order = np.lexsort((best_id, -best), axis=1)[:, :k]
            best, best_id = np.take_along_axis(best, order, 1), np.take_along_axis(best_id, order, 1)
        query, place = np.nonzero(best > 0)
        yield pa.record_batch({"query": pa.array(query.astype(np.int32)), "id": pa.array(best_id[query, place]),
                               "score": pa.array(best[query, place])})

    return counted.mapInArrow(rank, "query int, id bigint, score bigint")


def search(docs: DataFrame, queries: DataFrame, id: str = "doc_id", text: str = "text", query_id: str = "item_id",
           query_text: str = "text", k: int = 10) -> DataFrame:
    """The ``k`` best documents of each query: ``query_id``, ``rank`` (from 1), ``id``, ``score``.

    A document scores for each different term of the query that it holds: the
    more, the rarer the term is in all documents, the more often it stands in
    the document, and the shorter the document is.  Equal scores are ranked by
    ascending id; documents without a common term are left out.

    Ids are whole numbers; documents without one take no part, also not in the statistics.  Null
    and empty texts hold no terms.  Repeated documents are ranked each.
    Repeated queries are answered once; rows of one query id with different
    texts, or without an id, are queries of their own.
    """
    spark = docs.sparkSession
    docs = docs.filter(F.col(id).isNotNull())
    asked = queries.select(query_id, query_text).distinct().toLocalIterator()
    result_type = T.StructType([T.StructField(query_id, queries.schema[query_id].dataType),
                                T.StructField("rank", T.IntegerType()), T.StructField(id, T.LongType()),
                                T.StructField("score", T.LongType())])
    results = [spark.createDataFrame([], result_type)]
    while block := list(islice(asked, BLOCK_QUERIES)):
        own = [(row[0], set(terms((row[1] or "").encode()))) for row in block]
        own = [(name, held) for name, held in own if held]
        number = {t: i for i, t in enumerate(sorted(set().union(*(held for _, held in own))))}
        if not number:
            continue
        counted = stored(term_counts(docs, id, text, number), "term-counts")
        n_docs, n_words = counted.agg(F.count("n"), F.sum("n")).first()
        weights = np.zeros(len(number), np.int64)
        for term, holders in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))
        sums = share_sums([sorted(number[t] for t in held) for _, held in own], len(number))
        names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(own)],
                                      T.StructType([T.StructField("query", T.IntegerType()), result_type[0]]))
        best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        ranked = (best_of_each_task(counted, sums, weights, n_docs, n_words or 1, k)
                  .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k))
        results.append(stored(ranked.join(F.broadcast(names), "query")
                              .select(query_id, "rank", F.col("id").alias(id), "score"), "ranked"))
    found = results[0]
    for part in results[1:]:
        found = found.union(part)
    return found
