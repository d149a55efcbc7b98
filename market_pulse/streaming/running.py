"""Tables that a stream keeps up to date, stored as a log of partial results.

Every micro-batch reduces its rows to partial results (a sum, a latest
copy) and writes them to its own folder; a replayed batch replaces that
folder.  A reduction takes its own results as input and gives the same
whatever the order and grouping, so the table doesn't depend on how the
stream was cut into batches.  The stream itself holds no state and needs no
watermark: no row comes too late.

Every ``MERGE_EVERY`` batches the log is merged, filed by day: only the days
that the new batches touch are written again, so the work follows what arrived and not the history.
Readers pass over the folders that a later merge covers; they can be deleted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from market_pulse.sources import store as ST

MERGE_EVERY = 100


def _folders(spark: SparkSession, path: str, before: float = float("inf")) -> tuple[dict[str, str], list[str]]:
    """(each day's latest merged folder, the batches since the last merge), of merges numbered below ``before``."""
    def numbered(kind: str) -> dict[int, str]:
        return {int(f.rsplit("=", 1)[1]): f for f in ST.finished(spark, f"{path}/{kind}=*")}

    merges = {n for n in numbered("merged") if n < before}
    days = {}
    for folder in ST.finished(spark, f"{path}/merged=*/day=*"):
        number, day = re.search(r"merged=(\d+)/day=([^/]+)$", folder).groups()
        if int(number) in merges:
            days[day] = max(days.get(day, (-1, "")), (int(number), folder))
    return ({day: folder for day, (_, folder) in days.items()},
            [f for n, f in sorted(numbered("batch").items()) if n > max(merges, default=-1)])


def _merge(spark: SparkSession, path: str, reduce: Callable[[DataFrame], DataFrame], day: Column, number: int) -> None:
    days, batches = _folders(spark, path, before=number)
    new = spark.read.parquet(*batches).withColumn("_day", F.coalesce(day.cast("string"), F.lit("unknown")))
    for (changed,) in new.select("_day").distinct().collect():
        part = new.where(F.col("_day") == changed).drop("_day")
        if changed in days:
            part = part.unionByName(spark.read.parquet(days[changed]))
        reduce(part).write.mode("overwrite").parquet(f"{path}/merged={number}/day={changed}")
    ST.mark_finished(spark, f"{path}/merged={number}")


def run(rows: DataFrame, path: str, checkpoint: str, reduce: Callable[[DataFrame], DataFrame], day: Column,
        available_now: bool = True, merge_every: int = MERGE_EVERY) -> StreamingQuery:
    """Start adding the stream ``rows``, reduced by ``reduce``, to the log under ``path``.

    ``day`` gives the date that a reduced row is filed under when the log is merged.
    """
    def write_batch(batch: DataFrame, number: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(f"{path}/batch={number}")
        if number and number % merge_every == 0:
            _merge(batch.sparkSession, path, reduce, day, number)

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read(spark: SparkSession, path: str, without: Collection[str] = ()) -> DataFrame:
    """The log's partial results, to be reduced once more.

    The merged rows of the days in ``without`` are not read; rows of later batches may still belong to such days.
    """
    days, batches = _folders(spark, path)
    kept = [folder for day, folder in days.items() if day not in without]
    # Where nothing is left, an empty table has to come from some folder's schema.
    return spark.read.parquet(*(kept + batches)) if kept or batches else spark.read.parquet(*days.values()).limit(0)
