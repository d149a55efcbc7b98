"""Packing documents of different lengths into batches with little padding.

A batch pads its documents to the length of its bucket.  Which bucket
lengths waste least follows from the histogram of all lengths: dynamic
programming finds the best set of boundaries exactly.  Inside a bucket,
documents fill batches up to a budget of padded tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_pulse.llm.common import WORD, numbered, spare_name

OUTPUTS = ("piece", "start", "length", "padded_length", "batch", "slot")


def best_lengths(histogram: dict[int, int], buckets: int) -> list[int]:
    """The at most ``buckets`` bucket lengths that pad the histogram's documents least.

    least[j] is the smallest padded total of the j shortest lengths with the
    buckets so far; the next bucket reaches from some i to j and pads all
    between to the j-th length.
    """
    lengths = np.array(sorted(histogram), np.int64)
    upto = np.r_[0, np.cumsum([histogram[x] for x in lengths.tolist()])].astype(np.int64)
    n = len(lengths)
    least = np.r_[0.0, lengths * upto[1:]].astype(float)
    starts = []
    for _ in range(1, min(buckets, n)):
        start, now = np.zeros(n + 1, int), np.zeros(n + 1)
        for j in range(1, n + 1):
            padded = least[:j] + float(lengths[j - 1]) * (upto[j] - upto[:j])
            start[j] = padded.argmin()
            now[j] = padded[start[j]]
        starts.append(start)
        least = now
    ends, j = [], n
    for start in [*reversed(starts), np.zeros(n + 1, int)]:
        if j:
            ends.append(int(lengths[j - 1]))
            j = start[j]
    return ends[::-1]


def pack(docs: DataFrame, length: Column, id: str = "doc_id", most_length: int = 4096, buckets: int = 12,
         budget: int = 65536, text: str | None = None) -> DataFrame:
    """The input columns with ``piece``, ``start``, ``length``, ``padded_length``, ``batch`` and ``slot``.

    ``length`` is a document's length in tokens (any integer column).
    Documents over ``most_length`` are cut into pieces of that length and a
    rest; ``start`` is the piece's first token.  A batch is named by its
    padded length and ``batch``; it has at most ``budget`` padded tokens (but
    at least one piece), and all batches of a bucket but the last are full.

    ``text`` names a text column whose words are the tokens.  Each piece then
    has its own words there, with the white space before and between them.

    Documents without tokens (or with a null length) have nothing to train
    on: they come back as one piece of length 0 with null ``padded_length``,
    ``batch`` and ``slot``.  Repeated rows are packed separately.  Input
    columns with the names above are replaced.  The histogram has at most
    ``most_length`` rows, whatever the input.
    """
    kept = [c for c in docs.columns if c.lower() not in OUTPUTS]
    total, at = spare_name(docs, "total_length"), spare_name(docs, "position")
    n = F.greatest(F.coalesce(length, F.lit(0)), F.lit(0)).cast("long")
    last = F.greatest(F.ceil(F.col(total) / most_length) - 1, F.lit(0))
    sized = docs.select(*kept, n.alias(total))
    if text is None:
        pieces = sized.select(*kept, total, F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long"))).alias("piece"))
    else:
        # Possessive, so that a long text doesn't take a deep stack.
        cut = F.regexp_extract_all(text, F.lit(rf"(?:[\x20\x09-\x0D]*+{WORD}+){{1,{most_length}}}+"), F.lit(0))
        pieces = sized.select(*[c for c in kept if c != text], total, F.posexplode(
            F.when(F.size(cut) > 0, cut).otherwise(F.array(text))).alias("piece", text))
        pieces = pieces.withColumn("piece", F.col("piece").cast("long"))
    pieces = (pieces
              .withColumn("start", F.col("piece") * most_length)
              .withColumn("length", F.least(F.col(total) - F.col("start"), F.lit(most_length))))
    filled = pieces.filter("length > 0")
    histogram = {r["length"]: r["count"] for r in filled.groupBy("length").count().collect()}
    ends = best_lengths(histogram, buckets) if histogram else [most_length]
    padded = F.coalesce(*[F.when(F.col("length") <= x, F.lit(x)) for x in ends]).cast("long")
    placed = numbered(filled.withColumn("padded_length", F.coalesce(padded, F.lit(ends[-1]))), ["padded_length"],
                      [F.xxhash64(F.col(id), "piece"), F.col(id), F.col("piece")], at)
    room = F.greatest(F.floor(F.lit(budget) / F.col("padded_length")), F.lit(1)).cast("long")
    placed = placed.withColumn("batch", F.floor((F.col(at) - 1) / room)).withColumn("slot", (F.col(at) - 1) % room)
    empty = pieces.filter("length = 0")
    for name in ("padded_length", "batch", "slot"):
        empty = empty.withColumn(name, F.lit(None).cast("long"))
    return placed.select(*kept, *OUTPUTS).unionByName(empty.select(*kept, *OUTPUTS))
