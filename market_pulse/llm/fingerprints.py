"""Document fingerprints: bottom-k sketches of word shingles.

A sketch holds the k smallest hashes of a text's distinct five-word
shingles.  Sketches of parts merge into the sketch of the whole, and two
sketches estimate how much their texts resemble or contain each other and
how many distinct shingles each has.  Texts with fewer than k shingles are
compared exactly.  Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from market_pulse.llm.common import WORD, ascii_lower, spare_name

K = 128
SHINGLE_WORDS = 5
#: Hashes have 48 bits: 12 hexadecimal digits.
HASH_BITS = 48
FIRST_ID = -(1 << 63)


def with_sketch(df: DataFrame, text: Column, name: str, k: int = K, words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the sketch of ``text`` as an ascending array of hashes.

    A text with fewer words is one shingle; without words (or null) its
    sketch is empty.
    """
    hashes = spare_name(df, f"{name}_words")
    df = df.withColumn(hashes, F.transform(F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))),
                                                                F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)))
    h = F.col(hashes)
    shingles = F.transform(F.sequence(F.lit(0), F.size(h) - words),
                           lambda i: F.shiftrightunsigned(F.xxhash64(*[h[i + j] for j in range(words)]), 64 - HASH_BITS))
    short = F.array(F.shiftrightunsigned(F.xxhash64(F.array_join(h.cast("array<string>"), " ")), 64 - HASH_BITS))
    every = (F.when(F.size(h) >= words, shingles).when(F.size(h) > 0, short)
             .otherwise(F.array().cast("array<bigint>")))
    return df.withColumn(name, F.slice(F.sort_array(F.array_distinct(every)), 1, k)).drop(hashes)


def fingerprint(sketch: Column) -> Column:
    """A sketch as text: 12 hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch, lambda x: F.lower(F.lpad(F.hex(x), HASH_BITS // 4, "0"))), "")


def merge(a: Column, b: Column, k: int = K) -> Column:
    """The sketch of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def known_up_to(a: Column, b: Column, k: int) -> Column:
    """The hash up to which both sketches hold every shingle of their texts."""
    full = [F.when(F.size(x) >= k, F.element_at(x, -1)) for x in (a, b)]
    return F.coalesce(F.least(*full), F.lit(1 << HASH_BITS))


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the two texts' shingles that both have; 1 when neither has any."""
    top = known_up_to(a, b, k)
    every = F.size(F.filter(F.array_union(a, b), lambda x: x <= top))
    both = F.size(F.filter(F.array_intersect(a, b), lambda x: x <= top))
    return F.when(every == 0, F.lit(1.0)).otherwise(both / every)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 when the first has none."""
    top = known_up_to(a, b, k)
    own = F.size(F.filter(a, lambda x: x <= top))
    both = F.size(F.filter(F.array_intersect(a, b), lambda x: x <= top))
    return F.when(own == 0, F.lit(1.0)).otherwise(both / own)


def distinct_shingles(sketch: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles, exact below ``k``."""
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise(
        (k - 1) * F.lit(float(1 << HASH_BITS)) / F.element_at(sketch, -1))


def with_next(df: DataFrame, id: str, columns: dict[str, str]) -> DataFrame:
    """Add columns of the row with the next higher id; after the last row comes the first.

    ``columns`` maps new names to existing columns.  Rows are dealt by ranges
    of ids, each range a few rows' share of the shuffle partitions.  The
    first row of a range is also sent to the range before it, which so knows
    what follows.  Rows without an id come first; rows with the same id
    follow each other.
    """
    spark = df.sparkSession
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    key, part, copy, wrap, tie = (spare_name(df, x) for x in ("id_key", "id_range", "is_copy", "after_last", "tie"))
    own = F.coalesce(F.col(id).cast("long"), F.lit(FIRST_ID))
    found = df.agg(F.min(own), F.percentile_approx(own, [i / ranges for i in range(1, ranges)], 100 * ranges)).first()
    first, cuts = found[0], sorted({x for x in found[1] or () if x > found[0]})
    cut = F.array(*[F.lit(x) for x in cuts]).cast("array<bigint>")
    at = F.size(F.filter(cut, lambda x: x <= F.col(key)))
    places = F.array(F.struct(at.alias("part"), F.lit(False).alias("copy"), F.lit(False).alias("wrap")),
                     F.when(F.array_contains(cut, F.col(key)), F.struct(
                         (at - 1).alias("part"), F.lit(True).alias("copy"), F.lit(False).alias("wrap"))),
                     F.when(F.col(key) == F.lit(first), F.struct(
                         F.lit(len(cuts)).alias("part"), F.lit(True).alias("copy"), F.lit(True).alias("wrap"))))
    place = spare_name(df, "place")
    dealt = (df.withColumn(key, own).withColumn(tie, F.xxhash64(*columns.values()))
             .withColumn(place, F.explode(F.filter(places, lambda x: x.isNotNull())))
             .select(*df.columns, key, tie, F.col(place)["part"].alias(part), F.col(place)["copy"].alias(copy),
                     F.col(place)["wrap"].alias(wrap)))
    order = Window.partitionBy(part).orderBy(wrap, key, tie)
    return (dealt.select("*", *[F.lead(c).over(order).alias(new) for new, c in columns.items()])
            .filter(~F.col(copy)).drop(key, part, copy, wrap, tie))
