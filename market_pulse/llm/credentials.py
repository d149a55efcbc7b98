"""Finding credentials, and telling live ones from widely copied examples.

Patterns find the credentials that announce themselves.  Other long mixed
tokens only might be one.  What decides is who has them: a token copied by
many owners, or into many repositories of one owner, is a documentation
example or a public constant; one that few hold looks live.  So every candidate's hash is counted over
the whole corpus by distinct owners and repositories.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from market_pulse.llm.common import in_slices, stored

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "owned")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Anything else that could be a credential: long, with digits and letters, and not too regular.
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
LEAST_BITS = 3.0
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("kind", T.IntegerType()),
                                  T.StructField("end", T.IntegerType()), T.StructField("key", T.BinaryType())]))


def looks_random(token: str) -> bool:
    if token.isalpha() or not any(c.isalpha() for c in token) or not any(c.isdigit() for c in token):
        return False
    return -sum(n / len(token) * log2(n / len(token)) for n in Counter(token).values()) >= LEAST_BITS


def candidates(text: str) -> list[tuple[int, int, int, bytes]]:
    """(start, kind, end, hash of the credential) of everything that could be one, in order."""
    found = [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    taken = sorted((a, b) for a, _, b, _ in found)
    at = 0
    for m in TOKEN.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if (at == len(taken) or taken[at][0] >= m.end()) and looks_random(m[0]):
            found.append((m.start(), 3, m.end(), m[0]))
    return [(a, k, b, hashlib.md5(v.encode(), usedforsecurity=False).digest()) for a, k, b, v in sorted(found)]


def find_secrets(docs: DataFrame, id: str = "doc_id", text: str = "text", owner: str = "source",
                 repository: str = "doc_id", most_owners: int = 1, most_repositories: int = 5) -> DataFrame:
    """Per row of ``docs``: ``id`` and ``spans`` (start, end, kind, owners, repositories, live).

    Positions are code points, end exclusive, in order of start and kind.
    Spans of the patterns (``assign``, ``access``, ``hex``) are always
    listed.  A token that no pattern covers is listed as ``owned`` when at
    most ``most_owners`` owners and ``most_repositories`` repositories hold
    it.  ``live`` says the same of any span.

    Null and empty texts have no spans.  Rows without an owner or repository
    count as one owner or repository together.  Repeated rows are separate
    rows.  Further columns are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("start", "kind", "end", "key")
        kind = pa.list_(pa.struct(list(zip(names, (pa.int32(), pa.int32(), pa.int32(), pa.binary())))))
        for batch in in_slices(batches):
            spans = [[dict(zip(names, x)) for x in candidates(t or "")] for t in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(spans, kind)],
                                             names=["id", "owner", "repository", "spans"])

    slim = docs.select(F.col(id).alias("id"), F.col(owner).cast("string").alias("owner"),
                       F.col(repository).cast("string").alias("repository"), F.col(text).alias("text"))
    schema = T.StructType([*slim.schema.fields[:3], T.StructField("spans", SPANS)])
    # The row number is written with the rows, so later steps can rely on it.
    rows = stored(slim.mapInArrow(scan, schema).withColumn("row", F.monotonically_increasing_id()), "secrets")
    each = rows.select("row", F.coalesce("owner", F.lit("")).alias("owner"),
                       F.coalesce("repository", F.lit("")).alias("repository"), F.explode("spans").alias("span"))
    held = each.groupBy(F.col("span.key").alias("key")).agg(
        F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))
    live = (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories)
    judged = (each.select("row", "span", F.col("span.key").alias("key")).join(held, "key")
              .filter(live | (F.col("span.kind") < 3))
              .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
                  "span.start", "span.kind", "span.end", "owners", "repositories", live.alias("live")))).alias("spans")))
    kind = F.array(*[F.lit(k) for k in KINDS])
    named = F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), kind[s["kind"]].alias("kind"), s["owners"].alias("owners"),
        s["repositories"].alias("repositories"), s["live"].alias("live")))
    return (rows.select("row", F.col("id").alias(id)).join(judged, "row", "left")
            .select(id, F.coalesce(named, F.array().cast(
                "array<struct<start:int,end:int,kind:string,owners:bigint,repositories:bigint,live:boolean>>")).alias("spans")))
