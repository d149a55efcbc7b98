"""Finding passages that documents share, though little else in them is alike.

Two kinds of paragraphs are compared.  Lines are compared whole, whatever
their length.  Passages are quoted in the middle of lines too, so windows of
``WORDS`` words don't begin at line breaks but at marked words: those whose
shingle has the smallest hash of its neighbourhood.  Equal passages have equal
marks, and any stretch of WORDS + APART words holds a whole window.

Paragraphs with a common band of MinHash values collide, collisions are
verified by exact Jaccard similarity, and the verified links' components
are the groups of copies.  The first copy stays, the others go.  Up to
APART - 1 words of a passage lie outside its windows at each end; they are
added where other copies go on with the same words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from market_pulse.llm.common import bit_filter, hits, in_slices, seen_twice, stored, stored_meanwhile
from market_pulse.llm.components import components
from market_pulse.llm.hashing import Powers, leftmost_minima, mix, texts, word_shingles
from market_pulse.llm.near_duplicates import candidate_links, exact_links

WORDS, APART, SHINGLE = 30, 20, 5
#: Four bands of two values find 98 of 100 pairs with a similarity of 0.8, and all equal ones.  An edited
#: line has no neighbours that overlap it and could be found instead, so it gets eight: 9997 of 10000.
BANDS, LINE_BANDS, ROWS = 4, 8, 2
#: Hashes that a task computes at once for one text.
HELD_HASHES = 1 << 20
#: Levels of a shared stretch: words next to a first copy, a later copy, and a first copy.
BESIDE, AGAIN, FIRST = 1, 2, 3
RESULT = ("start", "end", "component", "removed")
LISTS = ("key", "start", "end", "size", "window", "signature")
AROUND = ("key", "start", "way", "words", "reach")


class Paragraphs(NamedTuple):
    """A text's paragraphs: ``windows`` windows, then its lines.  Positions are bytes."""

    hashes: np.ndarray  #: the text's shingles in order, then those of lines with fewer words than a shingle
    first: np.ndarray  #: where each paragraph's shingles begin
    size: np.ndarray  #: how many it has
    key: np.ndarray
    start: np.ndarray
    end: np.ndarray
    windows: int


def paragraphs(text: bytes, powers: Powers) -> Paragraphs:
    word, start, end = word_shingles(text, powers, 1)
    n = len(word)
    if not n:
        return Paragraphs(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 5, 0)
    hashes = np.zeros(max(n - SHINGLE + 1, 0), np.uint64)
    for j in range(SHINGLE):
        hashes = mix(hashes + word[j:j + len(hashes)])
    marks = np.zeros(0, int)
    if n >= WORDS:
        place = leftmost_minima(hashes, min(APART, len(hashes)))
        marks = place[np.r_[True, place[1:] != place[:-1]]]
        marks = marks[marks + WORDS <= n]

    line = np.searchsorted(np.flatnonzero(np.frombuffer(text, np.uint8) == 10), start)
    opens = np.flatnonzero(np.r_[True, line[1:] != line[:-1]])
    count = np.diff(np.r_[opens, n])
    # A line with fewer words than a shingle is one shingle.
    short = count < SHINGLE
    whole = np.zeros(short.sum(), np.uint64)
    if len(whole):
        for j in range(SHINGLE - 1):
            longer = count[short] > j
            whole[longer] = mix(whole[longer] + word[opens[short][longer] + j])

    first = np.r_[marks, np.where(short, len(hashes) + np.cumsum(short) - 1, opens)]
    size = np.r_[np.full(len(marks), WORDS - SHINGLE + 1), np.where(short, 1, count - SHINGLE + 1)]
    hashes = np.r_[hashes, whole]
    total = np.r_[np.zeros(1, np.uint64), np.cumsum(mix(hashes))]
    return Paragraphs(hashes, first, size, mix(total[first + size] - total[first]).view(np.int64),
                      np.r_[start[marks], start[opens]], np.r_[end[marks + WORDS - 1], end[opens + count - 1]], len(marks))


def surroundings(text: bytes, powers: Powers, wanted: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The columns ``AROUND``: what stands up to APART - 1 words before (``way`` -1) or after (1) the wanted windows.

    ``wanted`` gets a window's key, changed by the way.  ``words`` holds, step by step, a hash of all words
    from the window to the one that many words away, ``reach`` that word's far end.
    """
    found = paragraphs(text, powers)
    word, start, end = word_shingles(text, powers, 1)
    for way, far in ((-1, start), (1, end)):
        hit = np.flatnonzero(wanted(found.key[:found.windows] ^ way))
        edge = np.searchsorted(start, found.start[hit]) + (WORDS - 1 if way > 0 else 0)
        at = edge[:, None] + way * np.arange(1, APART)
        inside = (at >= 0) & (at < len(word))
        hit, at, inside = (x[inside.any(1)] for x in (hit, at, inside))
        if len(hit):
            at = np.where(inside, at, 0)
            total = np.zeros(at.shape, np.uint64)
            for step in range(APART - 1):
                total[:, step] = mix((total[:, step - 1] if step else np.uint64(0)) + word[at[:, step]])
            cuts = pa.array(np.r_[0, np.cumsum(inside.sum(1))].astype(np.int32))
            yield pa.record_batch([pa.array(found.key[hit]), pa.array(found.start[hit]), pa.array(np.full(len(hit), way)),
                                   pa.ListArray.from_arrays(cuts, pa.array(total[inside].view(np.int64))),
                                   pa.ListArray.from_arrays(cuts, pa.array(far[at][inside]))], names=list(AROUND))


def signatures(found: Paragraphs) -> np.ndarray:
    """BANDS signatures for each window, then LINE_BANDS for each line."""
    seeds = np.array([0x9E3779B9 * (i + 1) for i in range(LINE_BANDS * ROWS)], np.uint64)[:, None]
    padded = np.r_[found.hashes, np.zeros(1, np.uint64)]
    # Every second stretch lies between two paragraphs and is left out.
    cuts = np.stack([found.first, found.first + found.size], 1)
    windows, lines = cuts[:found.windows].ravel(), cuts[found.windows:].ravel()
    low_windows, low_lines = [np.zeros((0, found.windows), np.uint64)], []
    at_once = ROWS * max(1, HELD_HASHES // (ROWS * len(padded)))
    for i in range(0, len(seeds), at_once):
        hashed = mix(padded + seeds[i:i + at_once])
        low_lines.append(np.minimum.reduceat(hashed, lines, axis=1)[:, ::2])
        if found.windows and i < BANDS * ROWS:
            low_windows.append(np.minimum.reduceat(hashed[:BANDS * ROWS - i], windows, axis=1)[:, ::2])
    signed = []
    for low in (np.concatenate(low_windows), np.concatenate(low_lines)):
        band = np.arange(len(low) // ROWS, dtype=np.uint64)[:, None]
        signed.append(mix(mix(low[::ROWS] + band) + low[1::ROWS]).T.ravel())
    return np.concatenate(signed)


def rows_among(batch: pa.RecordBatch, bits: np.ndarray) -> pa.RecordBatch:
    """The rows whose last column, a hashed id, a filter may hold."""
    return batch.filter(pa.array(hits(bits, batch.columns[-1].to_numpy(zero_copy_only=False))))


def one_list(values: np.ndarray) -> pa.ListArray:
    """An Arrow column of one row that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def merged(start: np.ndarray, end: np.ndarray, component: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, ...]:
    """(start, end, component, removed) of one document's passages, from its shared paragraphs.

    Where paragraphs overlap, the highest level counts, so a first copy stays whole.
    """
    edges = np.unique(np.r_[start, end])
    low, high = np.searchsorted(edges, start), np.searchsorted(edges, end)
    state = np.zeros(len(edges), int)
    for x in np.unique(level):
        change = np.bincount(low[level == x], minlength=len(edges)) - np.bincount(high[level == x], minlength=len(edges))
        state[np.cumsum(change) > 0] = 2 if x == AGAIN else 1
    opens = np.r_[True, state[1:] != state[:-1]]
    first, run = np.flatnonzero(opens), np.cumsum(opens) - 1
    kind, name = state[first], np.full(len(first), np.iinfo(np.int64).max)
    own = np.where(level == AGAIN, 2, 1)
    for a, b, c, x in zip(run[low].tolist(), run[high - 1].tolist(), component.tolist(), own.tolist()):
        for i in range(a, b + 1):
            if kind[i] == x and c < name[i]:
                name[i] = c
    last, shared = edges[np.r_[first[1:], len(edges) - 1]], kind > 0
    return edges[first][shared], last[shared], name[shared], kind[shared] == 2


def shared_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """(id, start, end, component, removed): every passage that another document has too.

    ``start`` and ``end`` are byte positions in the UTF-8 text, end exclusive.
    Each paragraph is judged on its own: the first copy of its group (smallest
    id, then position) stays, all others go.  Overlapping paragraphs that stay
    are one passage with ``removed`` false.  Those that go are one with
    ``removed`` true, without what a first copy covers.  A passage is named by
    the smallest of its groups.

    Lines of any length are found when they are alike as a whole, and passages
    of WORDS + APART words and more whatever surrounds them, from their first
    word to their last.  Similar windows can add a word or two.  Null and empty
    texts have none.  Rows without an id are left out.  Rows with the same id are one document.  Further columns are
    ignored.
    """
    docs = docs.filter(F.col(id).isNotNull()).select(F.col(id).alias("id"), F.col(text).alias("text"))
    spark = docs.sparkSession

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in in_slices(batches):
            for i, t in zip(batch.column(0), texts(batch, 1)):
                found = paragraphs(t, powers)
                if len(found.key):
                    window = np.arange(len(found.key)) < found.windows
                    lists = (found.key, found.start, found.end, found.size, window, signatures(found).view(np.int64))
                    yield pa.record_batch([pa.array([i.as_py()], batch.column(0).type), *map(one_list, lists)],
                                          names=["id", *LISTS])

    # One row for each text, with a list for each property of its paragraphs.
    schema = T.StructType([docs.schema["id"], *[T.StructField(x, T.ArrayType(T.BooleanType() if x == "window" else T.LongType()))
                                                for x in LISTS]])
    with stored_meanwhile(docs.mapInArrow(cut, schema), "texts") as parts:
        # Each text counts once, as its own overlapping windows are alike.
        equal, collided = (spark.sparkContext.broadcast(seen_twice(parts.select(F.explode(F.array_distinct(x)).alias(x)), x))
                           for x in ("key", "signature"))

        def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in in_slices(batches):
                text = batch.column(3).value_parent_indices().to_numpy()
                key, size, window, signature = (c.flatten().to_numpy(zero_copy_only=False) for c in batch.columns)
                owner = np.repeat(np.arange(len(key)), np.where(window, BANDS, LINE_BANDS))
                hit = np.flatnonzero(hits(collided.value, signature))
                if len(hit):
                    hit = hit[np.lexsort((signature[hit], text[hit]))]
                    signature, text, key, size = signature[hit], text[hit], key[owner[hit]], size[owner[hit]]
                    first = np.flatnonzero(np.r_[True, (signature[1:] != signature[:-1]) | (text[1:] != text[:-1])])
                    keys = np.repeat(np.add.reduceat(mix(key.view(np.uint64)), first), np.diff(np.r_[first, len(key)]))
                    yield pa.record_batch({"signature": pa.array(signature), "keys": pa.array(keys.view(np.int64)),
                                           "key": pa.array(key), "size": pa.array(size)})

        alike = stored(parts.select("key", "size", "window", "signature")
                       .mapInArrow(suspects, "signature bigint, keys bigint, key bigint, size bigint").distinct(), "suspects")
        # Each filter takes 16 MB of every machine's disk until it is given up.
        collided.destroy()
        # ``keys`` stands for all paragraphs of a text with that signature.  Where all texts have the same ones, they are copies.
        differ = alike.groupBy("signature").agg(F.min("keys").alias("low"), F.max("keys").alias("high")).filter("low != high")
        alike = stored(alike.join(differ, "signature", "left_semi").select("signature", "key", "size").distinct(), "candidates")
        sizes = alike.groupBy(F.col("key").alias("node")).agg(F.max("size").alias("size"))
        groups = stored(components(candidate_links(alike.select("signature", "key"))).join(sizes, "node"), "groups")
        # One text for each candidate is enough to take its shingles from.
        holders = (parts.select("id", F.explode("key").alias("node")).join(groups.select("node"), "node")
                   .groupBy("node").agg(F.min("id").alias("id")))
        holders = stored(holders.select("node", F.xxhash64("id").alias("row")), "holders")
        holding = spark.sparkContext.broadcast(bit_filter(holders, "row"))
        chosen = spark.sparkContext.broadcast(
            bit_filter(holders.select(F.col("row").bitwiseXOR(F.col("node")).alias("pair")), "pair"))

        def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            powers, known = Powers(), set()
            for batch in in_slices(batches):
                keys, sets = [], []
                batch = rows_among(batch, holding.value)
                for t, row in zip(texts(batch, 0), batch.column(1).to_pylist()):
                    found = paragraphs(t, powers)
                    for i in np.flatnonzero(hits(chosen.value, found.key ^ row)).tolist():
                        if (k := int(found.key[i])) not in known:
                            known.add(k)
                            keys.append(k)
                            sets.append(np.unique(found.hashes[found.first[i]:found.first[i] + found.size[i]]).tobytes())
                yield pa.record_batch({"key": pa.array(keys, pa.int64()), "members": pa.array(sets, pa.binary())})

        gathered = (docs.select("text", F.xxhash64("id")).mapInArrow(gather, "key bigint, members binary")
                    .withColumn("node", F.col("key")))
        linked = stored(components(exact_links(gathered, groups, percent)), "linked")
        holding.destroy()
        chosen.destroy()
        similar = spark.sparkContext.broadcast(bit_filter(linked, "node"))

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in in_slices(batches):
                owner = batch.column(1).value_parent_indices()
                key, start, end, window = (c.flatten() for c in batch.columns[1:])
                known = key.to_numpy(zero_copy_only=False)
                hit = pa.array(np.flatnonzero(hits(equal.value, known) | hits(similar.value, known)))
                yield pa.record_batch([batch.column(0).take(owner.take(hit)), *[c.take(hit) for c in (key, start, end, window)]],
                                      names=["id", "key", "start", "end", "window"])

        schema = T.StructType([docs.schema["id"], *[T.StructField(x, T.LongType()) for x in ("key", "start", "end")],
                               T.StructField("window", T.BooleanType())])
        found = parts.select("id", "key", "start", "end", "window").mapInArrow(place, schema)
        found = found.join(linked, F.col("key") == F.col("node"), "left").select(
            "id", "key", "start", "end", "window", F.coalesce("component", "key").alias("component"))
        found = stored(found, "paragraphs")
        equal.destroy()
        similar.destroy()
    first = stored(found.groupBy("component").agg(F.min(F.struct("id", "start")).alias("first"), F.max("id").alias("last"))
                   .filter("first.id != last"), "copies")
    level = F.when(F.struct("id", "start") == F.col("first"), FIRST).otherwise(AGAIN)
    copies = found.join(first, "component").select("id", "key", "start", "end", "window", "component", level.alias("level"))

    # The windows that a passage begins or ends with, and all windows of their groups.
    by_place = Window.partitionBy("id").orderBy("start")
    edges = stored(copies.filter("window").select(
        "id", "start", "end", "component", "level",
        F.coalesce(F.lag("end").over(by_place) < F.col("start"), F.lit(True)).alias("opens"),
        F.coalesce(F.lead("start").over(by_place) > F.col("end"), F.lit(True)).alias("closes")).filter("opens or closes"), "edges")
    ways = F.filter(F.array(F.when(F.col("opens"), -1), F.when(F.col("closes"), 1)).cast("array<bigint>"), lambda way: way.isNotNull())
    sides = edges.select("component", F.explode(ways).alias("way")).distinct()
    wanted = stored(found.filter("window").join(sides, "component").select("key", "component", "way").distinct(), "wanted")
    beside = spark.sparkContext.broadcast(bit_filter(wanted.select(F.col("key").bitwiseXOR(F.col("way")).alias("side")), "side"))
    quoting = spark.sparkContext.broadcast(bit_filter(
        found.join(wanted.select("key"), "key", "left_semi").select(F.xxhash64("id").alias("row")), "row"))

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in in_slices(batches):
            batch = rows_among(batch, quoting.value)
            for i, t in zip(batch.column(0), texts(batch, 1)):
                for found in surroundings(t, powers, lambda side: hits(beside.value, side)):
                    yield pa.record_batch([pa.array([i.as_py()] * found.num_rows, batch.column(0).type), *found.columns],
                                          names=["id", *AROUND])

    schema = T.StructType([docs.schema["id"], *[T.StructField(x, T.LongType()) for x in AROUND[:3]],
                           *[T.StructField(x, T.ArrayType(T.LongType())) for x in AROUND[3:]]])
    around = stored(docs.withColumn("row", F.xxhash64("id")).mapInArrow(surround, schema)
                    .join(wanted, ["key", "way"]).drop("key"), "surroundings")
    beside.destroy()
    quoting.destroy()

    def by_step(rows: DataFrame) -> DataFrame:
        """A row for each step away from a window."""
        return rows.select("*", F.posexplode(F.arrays_zip("words", "reach")).alias("step", "at")).select(
            *[c for c in rows.columns if c not in ("words", "reach")], "step", "at.words", "at.reach")

    holders = by_step(around).groupBy("component", "way", "step", "words").agg(
        F.min(F.struct("id", "start")).alias("first"), F.max(F.struct("id", "start")).alias("last")).filter("first != last")
    after = F.col("way") > 0
    more = (by_step(around.join(edges, ["component", "id", "start"])
                    .filter(F.when(after, F.col("closes")).otherwise(F.col("opens"))))
            .join(holders, ["component", "way", "step", "words"])
            .filter(F.when(F.col("level") == AGAIN, F.col("first") < F.struct("id", "start"))
                    .otherwise(F.col("first.id") != F.col("last.id")))
            .select("id", F.when(after, F.col("end")).otherwise(F.col("reach")).alias("start"),
                    F.when(after, F.col("reach")).otherwise(F.col("start")).alias("end"), "component",
                    F.when(F.col("level") == AGAIN, AGAIN).otherwise(BESIDE).alias("level")))
    copies = copies.select("id", "start", "end", "component", "level").union(more)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            parts = [merged(*(np.array(x, np.int64) for x in zip(*(u.values() for u in units))))
                     for units in batch.column(1).to_pylist()]
            owner = np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])
            start, end, component, removed = (np.concatenate(x) for x in zip(*parts))
            yield pa.record_batch([batch.column(0).take(pa.array(owner)), pa.array(start), pa.array(end),
                                   pa.array(component), pa.array(removed)], names=[id, *RESULT])

    result = T.StructType([T.StructField(id, docs.schema["id"].dataType),
                           *[T.StructField(x, T.LongType()) for x in RESULT[:3]], T.StructField("removed", T.BooleanType())])
    units = copies.groupBy("id").agg(F.collect_list(F.struct("start", "end", "component", "level")).alias("units"))
    return units.mapInArrow(merge, result)
