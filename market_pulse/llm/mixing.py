"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words.  A document's expected number
of copies is its source's target over its source's size.  Within a source
the expected copies are summed up document by document, one offset drawn
for the source is added, and a document is taken once for each whole
number that its stretch of the sum crosses.  So a document is taken either
the rounded-down or the rounded-up number of times, and since the sum runs
through the documents from short to long, short and long ones are taken in
proportion.

In a small source one long document can still move the words taken by a
few percent.  The offset is therefore the best of sixteen evenly spaced
ones that start at a drawn one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from market_pulse.llm.common import numbered, spare_name

#: Relative weights of the sources in code-point order of their names, repeating.
WEIGHTS = (5, 2, 1)
OFFSETS = 16
OUTPUTS = ("size", "source_size", "target", "copies", "taken")


def source_key(source: Column) -> Column:
    """A key without nulls that sorts like the source names, null last."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source))


def source_targets(sizes: DataFrame, key: str, size: str, share: float = 1.5, most: float = 2.0,
                   weights: tuple = WEIGHTS) -> DataFrame:
    """Per source key: its size and its target.

    Together the targets are ``share`` of all sizes, split by weight; none is
    above ``most`` times its source's size, and what a source can't take goes
    to the others by weight.  With the sources sorted by (limit / weight),
    the level that the sources below their limit share is the highest one
    found by taking the first i as full.  The table has one row per source.
    """
    per_source = sizes.groupBy(key).agg(F.sum(size).alias("source_size"))
    everything = Window.partitionBy()
    by_name = Window.orderBy(key)
    by_room = Window.orderBy(F.col("room") / F.col("weight"), key)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    left = F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(
        F.sum("room").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (per_source.withColumn("weight", weight).withColumn("room", F.lit(most) * F.col("source_size"))
            .withColumn("level", left / open_weight)
            .withColumn("level", F.max("level").over(everything))
            .select(key, "source_size", F.least("room", F.col("level") * F.col("weight")).alias("target")))


def copies(at: Column, offset: Column, most: float) -> Column:
    """Whole numbers crossed by the stretch of the ``at``-th document of a source."""
    rate = F.coalesce(F.least(F.try_divide("target", "source_size"), F.lit(most)), F.lit(0.0))
    return F.floor(at * rate + offset) - F.floor((at - 1) * rate + offset)


def mix(docs: DataFrame, size: Column, id: str = "doc_id", source: str = "source", seed: int = 17,
        share: float = 1.5, most: float = 2.0, weights: tuple = WEIGHTS) -> DataFrame:
    """All rows of ``docs`` with ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

    ``copies`` says how often the mix takes the row (0: not at all) and
    ``taken`` is copies times size.  Input columns with these five names are
    replaced.  A null source is a source of its own, ordered last.  Rows of
    size 0 are part of their source; a source of size 0 has the target 0 and
    none of its rows is taken.  Repeated rows are separate rows.  An empty
    table gives an empty table.  The same rows give the same mix, however
    they are partitioned.
    """
    key, band, tie, at = (spare_name(docs, x) for x in ("source_key", "size_band", "tie", "position"))
    kept = [c for c in docs.columns if c.lower() not in OUTPUTS]
    strings = [F.col(c) for c, kind in docs.dtypes if c in kept and kind == "string"]
    sized = docs.select(*kept, size.cast("long").alias("size"), source_key(F.col(source)).alias(key),
                        F.xxhash64(F.col(id), *strings).alias(tie))
    # Eight bands for each doubling of the size: short documents come before long ones.
    sized = sized.withColumn(band, F.floor(8 * F.log2(F.col("size") + 1)).cast("int"))
    order = [F.col("size"), F.col(id), F.col(tie)]
    targets = source_targets(sized, key, "size", share, most, weights)

    first = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    offsets = [(first + F.lit(i / OFFSETS)) % 1 for i in range(OFFSETS)]
    slim = numbered(sized.select(key, band, "size", id, tie), [key], order, at, band).join(targets, key)
    words = slim.groupBy(key, "source_size", "target").agg(
        *[F.sum(F.col("size") * copies(F.col(at), x, most)).alias(f"words{i}") for i, x in enumerate(offsets)])
    offset = spare_name(docs, "offset")
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"words{i}") - F.col("target")).alias("off"), x.alias("offset"))
                                 for i, x in enumerate(offsets)]))
    sources = words.select(key, "source_size", "target", best["offset"].alias(offset))

    return (numbered(sized, [key], order, at, band).join(sources, key)
            .withColumn("copies", copies(F.col(at), F.col(offset), most).cast("int"))
            .withColumn("taken", F.col("copies") * F.col("size"))
            .select(*kept, *OUTPUTS))
