"""Dropping lines that many documents repeat, with two Bloom filters.

Of each line only a hash of its key is looked at first.  A first filter
holds the hashes seen once, a second those seen again in another document.
Lines outside the second filter can't be repeats and never travel.  The
suspects are then counted exactly, and all but one document lose the line.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from market_pulse.llm.common import FILTER_BITS, SPACE, hits, in_slices, seen_twice, spare_name, stored

def line_key(line: bytes, least: int) -> bytes | None:
    """A line's key: stripped, A-Z in lower case, hashed; None when it has under ``least`` code points."""
    line = line.strip(SPACE)
    if len(line) < least or not line.isascii() and len(line.decode()) < least:
        return None
    return hashlib.md5(line.lower(), usedforsecurity=False).digest()


def document_keys(text: bytes | None, least: int) -> set[bytes]:
    keys = {line_key(line, least) for line in (text or b"").split(b"\n")}
    keys.discard(None)
    return keys


def slots(keys: list[bytes]) -> np.ndarray:
    """The first half of each key as a number."""
    return np.frombuffer(b"".join(keys), "<i8")[::2]


def seen_again(docs: DataFrame, text: str, least: int, bits: int) -> np.ndarray:
    """The second filter: keys that two or more documents hold."""

    def first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            keys = [k for t in batch.column(0).cast(pa.binary()).to_pylist() for k in document_keys(t, least)]
            yield pa.record_batch({"key": pa.array(slots(keys))})

    return seen_twice(docs.select(text).mapInArrow(first_pass, "key bigint"), "key", bits)


def repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", least_chars: int = 40,
                   least_documents: int = 5, filter_bits: int = FILTER_BITS) -> DataFrame:
    """(document, line key) of every line to drop, as columns ``id`` and ``key``."""
    known = docs.filter(F.col(id).isNotNull())
    held = docs.sparkSession.sparkContext.broadcast(seen_again(known, text, least_chars, filter_bits))

    def second_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        again = held.value
        for batch in in_slices(batches):
            ids, keys = [], []
            for i, t in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                own = document_keys(t, least_chars)
                ids += [i] * len(own)
                keys += own
            if keys:
                hit = np.flatnonzero(hits(again, slots(keys)))
                yield pa.record_batch({"id": pa.array([ids[i] for i in hit], batch.schema.field(0).type),
                                       "key": pa.array([keys[i] for i in hit], pa.binary())})

    schema = T.StructType([T.StructField("id", docs.schema[id].dataType), T.StructField("key", T.BinaryType())])
    suspects = stored(known.select(id, text).mapInArrow(second_pass, schema), "lines")
    # Written by itself, so that the join below can split a line that very many documents share.
    repeats = stored(suspects.groupBy("key").agg(F.count_distinct("id").alias("holders"), F.max("id").alias("keeper"))
                     .filter(F.col("holders") >= least_documents), "repeats")
    return suspects.join(repeats, "key").filter(F.col("id") != F.col("keeper")).select("id", "key").distinct()


def drop_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", least_chars: int = 40,
                        least_documents: int = 5, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` without the lines that many documents share, plus ``n_lines`` and ``n_dropped``.

    A line counts by its key: stripped of white space at both ends, A-Z in
    lower case.  Keys of at least ``least_chars`` code points found in at
    least ``least_documents`` documents lose all their lines except in the
    document with the largest id.  ``n_lines`` counts the lines before that.

    A null or empty text is one empty line and comes back as an empty text.
    Rows with the same id are one document and lose the same lines.  Rows
    without an id are neither counted nor changed.  Input columns named
    ``n_lines`` or ``n_dropped`` are replaced.  An empty table gives an empty
    table.
    """
    kept = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    drops, own_id = spare_name(docs, "drops"), spare_name(docs, "own_id")
    lost = (repeated_lines(docs, id, text, least_chars, least_documents, filter_bits)
            .groupBy(F.col("id").alias(own_id)).agg(F.collect_list("key").alias(drops)))
    joined = docs.select(*kept).join(lost, F.col(id) == F.col(own_id), "left").select(*kept, drops)
    at = kept.index(text)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts, n_lines, n_dropped = [], [], []
            for t, gone in zip(batch.column(at).cast(pa.binary()).to_pylist(), batch.column(len(kept)).to_pylist()):
                t = t or b""
                n_lines.append(t.count(b"\n") + 1)
                n_dropped.append(0)
                if gone:
                    gone = set(gone)
                    left = [x for x in t.split(b"\n") if line_key(x, least_chars) not in gone]
                    n_dropped[-1] = n_lines[-1] - len(left)
                    t = b"\n".join(left)
                texts.append(t)
            columns = batch.columns[:len(kept)]
            columns[at] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                                             names=[*kept, "n_lines", "n_dropped"])

    schema = T.StructType([*docs.select(*kept).schema.fields, T.StructField("n_lines", T.LongType()),
                           T.StructField("n_dropped", T.LongType())])
    return joined.mapInArrow(rewrite, schema)
