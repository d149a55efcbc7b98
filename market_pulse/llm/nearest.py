"""Exact top-k search by inner product: a Voronoi nearest-neighbour join.

Pivots cut the vectors into cells.  For each cell only a summary travels:
how far its nearest and its farthest members are from the pivot.  For a
query q, a member c of the cell of p scores q.p + q.(c - p), which lies
within |q| times that distance of q.p.  So the summaries tell each query a
score that k others surely reach, and every cell that can't reach it is
left out.  The other cells get a copy of the query and solve locally.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from market_pulse.llm.common import stored

PIVOTS = 128
#: Rows of data and of queries that meet in one task.
DATA_BLOCK, QUERY_BLOCK = 20_000, 5_000


def scaled(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component; null when the vector or a component is null or not finite."""
    good = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    return F.when(good & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))))


def matrix(column: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(column), width), np.int64)
    for row, x in zip(out, column):
        row[:len(x)] = x
    return out


def scores(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Integer inner products; in floating point as long as that is exact."""
    top = float(np.abs(queries).max(initial=0)) * float(np.abs(data).max(initial=0)) * data.shape[1]
    if top < 2 ** 52:
        return (queries.astype(float) @ data.T.astype(float)).astype(np.int64)
    return queries @ data.T


def top_k(vectors: DataFrame, queries: Column, id: str = "vec_id", vector: str = "embedding", k: int = 5,
          scale: int = 256, pivots: int = PIVOTS) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` best other rows of each row that ``queries`` selects.

    Components become floor(``scale`` * x) and the score is the integer inner
    product; ties go to the smaller id.  With fewer than ``k`` other rows all
    are returned.  Vectors that are null or empty or hold null or non-finite
    components take no part, nor do rows without an id.  Vectors of different
    length are compared as if the shorter one ended in zeros.  A row with the
    query's id is not its own match; other repeated rows are.
    """
    rows = (vectors.select(F.col(id).alias("id"), scaled(F.col(vector), scale).alias("v"), queries.alias("asks"))
            .filter("id is not null and v is not null"))
    rows = stored(rows, "vectors")
    width = rows.agg(F.max(F.size("v"))).first()[0] or 1
    centers = matrix(pd.Series([r.v for r in rows.orderBy(F.xxhash64("id"), "id").limit(pivots).collect()]), width)
    centers = np.unique(centers, axis=0).astype(float)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            v = matrix(batch["v"], width).astype(float)
            square = (v ** 2).sum(1)[:, None] - 2 * v @ centers.T + (centers ** 2).sum(1)
            cell = square.argmin(1) if len(v) else np.zeros(0, int)
            yield batch.assign(cell=cell, far=np.sqrt(((v - centers[cell]) ** 2).sum(1)))

    kind = dict(vectors.dtypes)[id]
    cells = stored(rows.mapInPandas(assign, f"id {kind}, v array<bigint>, asks boolean, cell int, far double"), "cells")
    nearest = Window.partitionBy("cell").orderBy("far", "id")
    close = (cells.select("cell", "far", "id").withColumn("n", F.row_number().over(nearest)).filter(F.col("n") <= k + 1)
             .groupBy("cell").agg(F.sort_array(F.collect_list("far")).alias("close")))
    summary = cells.groupBy("cell").agg(F.max("far").alias("radius"), F.count(F.lit(1)).alias("size")).join(close, "cell")
    summary = summary.orderBy("cell").collect()  # a row for each pivot
    n_queries = cells.filter("asks").count()
    query_blocks = max(1, -(-n_queries // QUERY_BLOCK))
    blocks = {r.cell: -(-r.size // DATA_BLOCK) for r in summary}

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A copy of each query for every block of every cell that may hold one of its best."""
        own = np.array([r.cell for r in summary], int)
        radius = np.array([r.radius for r in summary])
        member_cell = np.repeat(np.arange(len(own)), [len(r.close) for r in summary])
        member_far = np.array([x for r in summary for x in r.close])
        for batch in batches:
            v = matrix(batch["v"], width).astype(float)
            length = np.sqrt((v ** 2).sum(1))[:, None]
            middle = v @ centers[own].T
            sure = middle[:, member_cell] - length * member_far
            # One of the sure ones may be the query itself.
            least = np.sort(sure, 1)[:, -k - 1] if sure.shape[1] > k else np.full(len(v), -np.inf)
            reach = middle + length * radius
            at, cell = np.nonzero(reach + 1e-9 * np.abs(reach) + 1 >= least[:, None])
            times = np.array([blocks[c] for c in own.tolist()], int)[cell]
            at, cell = np.repeat(at, times), np.repeat(own[cell], times)
            block = np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
            yield pd.DataFrame({"cell": cell, "block": block, "part": batch["part"].to_numpy()[at],
                                "id": batch["id"].to_numpy()[at], "v": batch["v"].to_numpy()[at]})

    part = F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int").alias("part")
    asked = cells.filter("asks").select("id", "v", part).mapInPandas(
        send, f"cell int, block int, part int, id {kind}, v array<bigint>")
    count = F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair]) if blocks else None
    block = F.pmod(F.xxhash64("id", F.lit(1)), count[F.col("cell")]).cast("int") if blocks else F.lit(0)
    held = cells.select("cell", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("part"),
                        "id", "v")

    def solve(data: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = []
        data = data.sort_values("id")
        ids, v = data["id"].to_numpy(), matrix(data["v"], width)
        for start in range(0, len(asking) if len(ids) else 0, 256):
            some = asking[start:start + 256]
            for query, row in zip(some["id"], scores(matrix(some["v"], width), v)):
                other = np.flatnonzero(ids != query)
                row = row[other]
                if len(row) > k:
                    best = np.flatnonzero(row >= np.partition(row, -k)[-k])
                else:
                    best = np.arange(len(row))
                best = best[np.argsort(-row[best], kind="stable")][:k]
                found.append(pd.DataFrame({"query_id": query, id: ids[other[best]], "score": row[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], id: [], "score": []})

    keys = ["cell", "block", "part"]
    local = held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        solve, f"query_id {kind}, {id} {kind}, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id)
    return (local.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", id, "score"))
