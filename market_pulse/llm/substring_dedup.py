"""Removing long byte strings that occur more than once in a corpus.

A sparse suffix array finds them.  Every string of ``length`` bytes holds an
anchor: the place in it whose next ``length`` / 2 bytes have the smallest
hash.  Equal strings have their anchors at the same place, so only suffixes
that start at anchors need sorting, and of those only the ones whose first
bytes occur twice at all.  Spark deals the suffixes out by ranges between
sampled splitters and sorts each range.  Suffixes that begin alike then
stand together, whole groups in one range, and every string around their
anchors is compared with the others of its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from market_pulse.llm.common import FILTER_BITS, hits, in_slices, seen_twice, spare_name
from market_pulse.llm.hashing import Powers, leftmost_minima, texts


def anchors(data: np.ndarray, length: int, powers: Powers) -> tuple[np.ndarray, ...]:
    """(hash, place, first, last): each anchor and the starts of the strings that it stands for."""
    half = length // 2
    if len(data) < length:
        return tuple(np.zeros(0, kind) for kind in (np.uint64, int, int, int))
    sums = powers.prefix(data)
    start = np.arange(len(data) - half + 1)
    hashes = powers.hashes(sums, start, start + half)
    place = leftmost_minima(hashes, length - half + 1)
    first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    return hashes[place[first]], place[first], first, np.r_[first[1:], len(place)] - 1


def compare(contexts: dict[bytes, list], length: int, powers: Powers) -> Iterator[tuple[int, int, int]]:
    """Repeated stretches (row, start, end) of contexts that hold the same anchor.

    ``contexts`` maps the text around an anchor to [row, start, strings,
    times seen]; a text seen twice was reported already.
    """
    if len(contexts) < 2:
        return
    data = np.frombuffer(b"".join(contexts), np.uint8)
    offset = np.cumsum([0, *map(len, contexts)])[:-1]
    strings = np.array([c[2] for c in contexts.values()])
    ends = np.cumsum(strings)
    start = np.arange(ends[-1]) + np.repeat(offset - (ends - strings), strings)
    hashes = powers.hashes(powers.prefix(data), start, start + length)
    _, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
    repeated = times[which] > 1
    for (row, at, n, seen), end in zip(contexts.values(), ends.tolist()):
        own = repeated[end - n:end]
        if seen == 1 and own.any():
            edges = np.flatnonzero(np.diff(np.r_[False, own, False]))
            for a, b in edges.reshape(-1, 2).tolist():
                yield row, at + a, at + b - 1 + length


def repeated_stretches(docs: DataFrame, row: str, text: str, length: int, bits: int = FILTER_BITS) -> DataFrame:
    """(row, start, end): byte stretches covered by strings of ``length`` bytes that occur elsewhere too."""

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in in_slices(batches):
            found = [anchors(np.frombuffer(t, np.uint8), length, powers)[0] for t in texts(batch, 0)]
            yield pa.record_batch({"key": pa.array(np.concatenate(found).view(np.int64))})

    again = docs.sparkSession.sparkContext.broadcast(
        seen_twice(docs.select(text).mapInArrow(heads, "key bigint"), "key", bits))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, half = Powers(), length // 2
        for batch in in_slices(batches):
            rows, columns = batch.column(0).to_pylist(), ([], [], [], [], [], [])
            for r, t in zip(rows, texts(batch, 1)):
                key, place, first, last = anchors(np.frombuffer(t, np.uint8), length, powers)
                for i in np.flatnonzero(hits(again.value, key)).tolist():
                    p, a, b = int(place[i]), int(first[i]), int(last[i])
                    for column, x in zip(columns, (t[p:p + half], t[p + half:b + length], t[a:p], r, a, b - a + 1)):
                        column.append(x)
                if len(columns[0]) > 20_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)
                    columns = ([], [], [], [], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    names = ["head", "tail", "before", "row", "start", "strings"]
    kinds = [pa.binary()] * 3 + [pa.int64()] * 3

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, head, contexts, found = Powers(), None, {}, []
        for batch in batches:
            for now, tail, before, row, start, strings in zip(*(c.to_pylist() for c in batch.columns)):
                if now != head:
                    found += compare(contexts, length, powers)
                    head, contexts = now, {}
                known = contexts.setdefault(before + now + tail, [row, start, strings, 0])
                known[3] += 1
                if known[3] == 2:
                    found.append((known[0], known[1], known[1] + strings - 1 + length))
                if known[3] > 1:
                    found.append((row, start, start + strings - 1 + length))
            yield stretches(found)
            found = []
        yield stretches(list(compare(contexts, length, powers)))

    def stretches(found: list) -> pa.RecordBatch:
        table = np.array(found, np.int64).reshape(-1, 3)
        return pa.record_batch({k: pa.array(table[:, i].copy()) for i, k in enumerate(("row", "start", "end"))})

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (docs.select(row, text)
            .mapInArrow(suffixes, "head binary, tail binary, before binary, row bigint, start bigint, strings bigint")
            .repartitionByRange(parts, "head").sortWithinPartitions("head")
            .mapInArrow(sweep, "row bigint, start bigint, end bigint"))


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = 400) -> DataFrame:
    """Per row of ``docs``: ``id``, ``kept`` (bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Texts are UTF-8 bytes, null is empty.  Every byte is removed that lies in
    a string of ``length`` bytes which also starts anywhere else, in the same
    text or another, overlapping or not; what counts is the input, not what
    is left.  All copies go.  ``kept`` is binary, as a cut can fall inside a
    character.  ``n_spans`` counts the unbroken stretches removed.  Repeated
    rows are each other's copies.  Texts under ``length`` bytes are kept
    whole.  Further columns are ignored.
    """
    row = spare_name(docs, "row")
    keyed = docs.select(id, F.coalesce(text, F.lit("")).alias(text)).withColumn(row, F.xxhash64(id, text))
    cuts = (repeated_stretches(keyed, row, text, length).groupBy(F.col("row").alias("cut_row"))
            .agg(F.collect_list(F.struct("start", "end")).alias("cuts")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            kept, sizes, removed, spans = [], [], [], []
            for t, stretches in zip(texts(batch, 1), batch.column(2).to_pylist()):
                left, at, n = [], 0, 0
                for start, end in sorted((s["start"], s["end"]) for s in stretches or ()):
                    if start > at or not n:
                        left.append(t[at:start])
                        n += 1
                    at = max(at, end)
                left.append(t[at:])
                kept.append(b"".join(left))
                sizes.append(len(t))
                removed.append(len(t) - len(kept[-1]))
                spans.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans))],
                names=[id, "kept", "n_bytes", "n_removed", "n_spans"])

    schema = T.StructType([docs.schema[id], T.StructField("kept", T.BinaryType()), T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType())])
    return (keyed.join(cuts, F.col(row) == F.col("cut_row"), "left").select(id, text, "cuts").mapInArrow(cut, schema))
