"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from market_pulse.session import new_work_dir
from market_pulse.sources.tables import read_table

#: A word: a run of characters other than space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"
#: The same white space, for ``bytes.strip``.
SPACE = b" \t\n\x0b\x0c\r"


def documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The ``documents`` table, with only the named columns when any are named."""
    docs = read_table(spark, root, "documents")
    return docs.select(*columns) if columns else docs


def n_words(text: Column) -> Column:
    """Number of words of a text (0 for null)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let each action free the disk of its shuffles when it ends, not when the driver next collects garbage.

    For tables that are computed once: another action on the same one would shuffle again.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table that several later steps read to the shared work folder, and read it back.

    Each of those steps then reads it instead of computing it again, and a
    lost executor costs nothing that was already written.  The shuffles
    behind it leave the disk.
    """
    return _written(df, new_work_dir(df.sparkSession, purpose))


def _written(df: DataFrame, path: str) -> DataFrame:
    with brief_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``stored``, for a table that only the steps inside read: afterwards its files are deleted."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    try:
        yield _written(df, path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that a task holds few texts as Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    # Workers live on after a task, and would keep what Arrow has freed.
    pa.default_memory_pool().release_unused()


def spare_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``df`` has that name (in any case)."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def numbered(df: DataFrame, groups: list[str], order: list[Column], position: str, stratum: str | None = None,
             cells: int = 64) -> DataFrame:
    """Number the rows of each group from 1, without bringing a whole group into one task.

    Rows are dealt into cells by a hash of their order keys.  Inside a group
    the order is: stratum (if any), cell, ``order``.  Each cell is numbered on its own
    and starts after the rows of the cells before it, whose counts are a
    small table.  ``groups`` and ``stratum`` must not hold nulls.
    """
    cell = spare_name(df, "cell")
    dealt = df.withColumn(cell, F.pmod(F.xxhash64(*order), F.lit(cells)).cast("int"))
    inner = [stratum, cell] if stratum else [cell]
    keys = [*groups, *inner]
    before = Window.partitionBy(*groups).orderBy(*inner).rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias(position))
              .withColumn(position, F.coalesce(F.sum(position).over(before), F.lit(0))))
    inside = spare_name(df, "inside")
    ranked = dealt.withColumn(inside, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.join(starts, keys).withColumn(position, F.col(position) + F.col(inside)).drop(cell, inside)


#: Most bits of a filter that tasks hold: 16 MB, whatever the input.  The fuller it gets, the more keys are
#: suspects that the exact step after it clears, so the size affects speed only.
FILTER_BITS = 1 << 27
#: Keys that a task holds while it counts them.
COUNTED_KEYS = 1 << 22
#: A filter is made smaller while it has this many bits for each one set.
SPARE_BITS = 64


def folded(bits: np.ndarray) -> np.ndarray:
    """The same filter in fewer bytes, when few keys leave it nearly empty: every task that asks it holds it."""
    used = int(np.bitwise_count(bits).sum(dtype=np.int64))
    while len(bits) > 1024 and len(bits) % 2 == 0 and used * SPARE_BITS <= 4 * len(bits):
        bits = bits[:len(bits) // 2] | bits[len(bits) // 2:]
    return bits


def bit_filter(keys: DataFrame, key: str, bits: int = FILTER_BITS) -> np.ndarray:
    """A filter of at most ``bits`` / 8 bytes that ``maybe_in`` and ``hits`` ask whether a 64-bit key is there.

    Every key of the table passes; others pass by chance, the more often the
    fuller the filter is, so an exact join has to follow.
    """
    slot = F.pmod(F.col(key), F.lit(bits))
    with brief_shuffles(keys.sparkSession):
        parts = (keys.select((slot / F.lit(1 << 15)).cast("int").alias("part"), (slot % (1 << 15)).alias("bit"))
                 .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())  # bits / 8 bytes in all
    out = np.zeros(bits // 8, np.uint8)
    for row in parts:
        out[row.part << 12:(row.part + 1) << 12] = np.frombuffer(row.bits, np.uint8)
    return folded(out)


def maybe_in(bits: np.ndarray, key: int) -> bool:
    slot = key % (len(bits) * 8)
    return bool(bits[slot >> 3] >> (slot & 7) & 1)


def hits(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys a filter of ``bit_filter`` or ``seen_twice`` may hold."""
    slot = keys.view(np.uint64) % np.uint64(len(bits) * 8)
    return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def seen_twice(keys: DataFrame, key: str, bits: int = FILTER_BITS) -> np.ndarray:
    """A filter like ``bit_filter`` of the 64-bit keys that occur in two or more rows.

    A first bitmap holds the slots seen once, a second those seen again;
    each segment of both is built where its keys meet.
    """
    segment = 1 << 17

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            slots = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64) % np.uint64(bits)
            held.append(slots.astype(np.uint32))  # half the memory
            n += len(held[-1])
            if n >= COUNTED_KEYS:
                yield counted(np.concatenate(held))
                held, n = [], 0
        if n:
            yield counted(np.concatenate(held))

    def counted(slots: np.ndarray) -> pa.RecordBatch:
        slot, times = np.unique(slots, return_counts=True)
        part = (slot // segment).astype(np.int32)
        cuts = np.flatnonzero(np.diff(part)) + 1
        halves = list(zip(np.split((slot % segment).astype("<u4"), cuts), np.split(times, cuts)))
        return pa.record_batch({"part": pa.array(part[np.r_[0, cuts]]),
                                "once": pa.array([x.tobytes() for x, _ in halves], pa.binary()),
                                "twice": pa.array([x[n > 1].tobytes() for x, n in halves], pa.binary())})

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        once, twice = np.zeros(segment, bool), np.zeros(segment, bool)
        for a, b in zip(rows["once"], rows["twice"]):
            a = np.frombuffer(a, "<u4")
            twice[a[once[a]]] = True
            twice[np.frombuffer(b, "<u4")] = True
            once[a] = True
        return pd.DataFrame({"part": rows["part"][:1], "bits": [np.packbits(twice, bitorder="little").tobytes()]})

    with brief_shuffles(keys.sparkSession):
        parts = (keys.select(key).mapInArrow(count, "part int, once binary, twice binary")
                 .groupBy("part").applyInPandas(merge, "part int, bits binary").collect())  # bits / 8 bytes in all
    out = np.zeros(bits // 8, np.uint8)
    for row in parts:
        out[row.part * segment // 8:(row.part + 1) * segment // 8] = np.frombuffer(row.bits, np.uint8)
    return folded(out)
