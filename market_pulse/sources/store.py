"""The table store: Parquet tables partitioned by business day.

Writes are repeatable.  A day is replaced by overwriting that day's
partition folder (so an empty result empties the day too), and analytic
tables only ever receive rows whose key is not stored yet, found with an
anti-join, so running a night twice leaves one copy.  One writer per table
at a time is assumed, as with any plain Parquet table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from market_pulse import DEFAULT_ZONE
from market_pulse.functions import times as TM


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    p, fs = _jvm_path(spark, path)
    return bool(fs.exists(p))


def finished(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` whose writing has ended."""
    p, fs = _jvm_path(spark, f"{pattern}/_SUCCESS")
    return [marker.getPath().getParent().toString() for marker in fs.globStatus(p) or ()]


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Mark a folder as finished, as Spark's writers do after their last file."""
    p, fs = _jvm_path(spark, f"{folder}/_SUCCESS")
    fs.create(p, True).close()


def day_path(table_path: str, day) -> str:
    return f"{table_path.rstrip('/')}/day={TM.as_date(day).isoformat()}"


def write_day(df: DataFrame, table_path: str, day) -> None:
    """Replace day D of a day-partitioned table with ``df`` (an empty ``df`` empties it)."""
    df.drop("day").write.mode("overwrite").parquet(day_path(table_path, day))


def read_store(spark: SparkSession, table_path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a day-partitioned table whole (with its ``day`` column)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(schema.fields + [T.StructField("day", T.DateType())]))
    return reader.parquet(table_path)


def read_day(spark: SparkSession, table_path: str, day, schema: T.StructType | None = None) -> DataFrame:
    """Read one day of a day-partitioned table."""
    reader = spark.read.option("basePath", table_path)
    if schema is not None:
        reader = reader.schema(T.StructType(schema.fields + [T.StructField("day", T.DateType())]))
    return reader.parquet(day_path(table_path, day))


def create_store(rows: DataFrame, table_path: str, time_col: str = "minute", zone: str = DEFAULT_ZONE) -> None:
    """Create a day-partitioned table from existing rows, the day taken from ``time_col``."""
    (rows.withColumn("day", TM.local_date(time_col, zone))
     .write.mode("errorifexists").partitionBy("day").parquet(table_path))


def not_stored(rows: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose key is not among the stored ones; a null in a key equals a null."""
    known = stored.select(*[F.col(k).alias(f"stored_{k}") for k in keys])
    same = [rows[k].eqNullSafe(known[f"stored_{k}"]) for k in keys]
    return rows.join(known, same, "left_anti")


KEY_RANGE = T.StructType([T.StructField("least", T.LongType()), T.StructField("greatest", T.LongType())])


def days_with_keys(spark: SparkSession, table_path: str, least: int, greatest: int) -> list[str]:
    """The stored days that may hold a key between ``least`` and ``greatest``, by the key index of the table.

    Days that the index doesn't know are always among them.
    """
    p, fs = _jvm_path(spark, f"{table_path}/day=*")
    stored = {f.getPath().getName().split("=")[1] for f in fs.globStatus(p) or ()}
    if not exists(spark, f"{table_path}-keys"):
        return sorted(stored)
    ranges = read_store(spark, f"{table_path}-keys", KEY_RANGE).groupBy("day").agg(
        F.max((F.col("greatest") >= least) & (F.col("least") <= greatest)).alias("near")).collect()
    return sorted(stored - {str(r.day) for r in ranges if not r.near})


def append_new(spark: SparkSession, computed: DataFrame, table_path: str, keys: list[str], day,
               schema: T.StructType, key_has_day: bool = False, ranged: str | None = None) -> int:
    """Append the computed rows of day D whose key is not stored yet; return how many.

    Both the stored table and the new rows are read by key only for the
    anti-join; where a key belongs to one day (``key_has_day``), only that day
    of the stored table is read.  The new rows are written into day D's folder with ``append``.

    ``ranged`` names a whole-number key that grows with time, such as a post id.  The range that each append
    writes is kept in a small index beside the table, so that the next one reads only days whose range it touches.
    """
    rows = computed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    least = greatest = None
    if ranged:
        rows = rows.persist()
        least, greatest, nulls = rows.agg(F.min(ranged), F.max(ranged), F.count_if(F.col(ranged).isNull())).first()
    new = rows
    if exists(spark, day_path(table_path, day) if key_has_day else table_path):
        stored = read_day(spark, table_path, day, schema) if key_has_day else read_store(spark, table_path, schema)
        if least is not None and not nulls:  # a null key has no range and may lie in any day
            near = [dt.date.fromisoformat(d) for d in days_with_keys(spark, table_path, least, greatest)]
            stored = stored.where(F.col("day").isin(near) & F.col(ranged).between(least, greatest))
        new = not_stored(rows, stored, keys)
    new = new.persist()
    try:
        n = new.count()
        if n:
            if least is not None:
                # Written first: a stop before the rows follow only leaves a range too wide.
                spark.createDataFrame([(least, greatest)], KEY_RANGE).coalesce(1).write.mode("append").parquet(
                    day_path(f"{table_path}-keys", day))
            new.write.mode("append").parquet(day_path(table_path, day))
        return n
    finally:
        new.unpersist()
        rows.unpersist()


def replace_day(computed: DataFrame, table_path: str, day, schema: T.StructType) -> None:
    """Replace day D of a stored table with freshly computed rows."""
    write_day(computed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]),
              table_path, day)


def stage_day(spark: SparkSession, tables: dict[str, DataFrame], staging_root: str, day,
              contracts: dict[str, T.StructType]) -> DataFrame:
    """Write day D of each clean table under ``staging_root/<name>``, cast to its contract.

    Returns (table_name, day, rows) read back from storage, so a rerun shows
    one copy.
    """
    d = TM.as_date(day)
    for name, df in tables.items():
        contract = contracts[name]
        write_day(df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in contract.fields]),
                  f"{staging_root}/{name}", d)
    counts = None
    for name in tables:
        c = read_day(spark, f"{staging_root}/{name}", d, contracts[name]).agg(
            F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"),
                                                    F.lit(d).alias("day"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def business_days(first, last) -> list[dt.date]:
    """Calendar days from ``first`` to ``last`` inclusive."""
    a, b = TM.as_date(first), TM.as_date(last)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


# ---------------------------------------------------------------------------
# Several tables that change together

def write_version(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> int:
    """Write new versions of day-partitioned tables that readers see all at once; return the version's number.

    Readers keep the earlier version until the last table is written and the new one marked
    as finished, so a stop in between leaves the old tables as they were.  An
    unfinished version is passed over, and the next attempt takes the number after it.
    """
    p, fs = _jvm_path(spark, f"{root}/version=*")
    numbers = [int(f.getPath().getName().split("=")[1]) for f in fs.globStatus(p) or ()]
    number = 1 + max(numbers, default=0)
    for name, rows in tables.items():
        # Ranges of (day, hash) give each day few files, and a busy day several tasks.
        spread = rows.repartitionByRange("day", F.xxhash64(*rows.columns))
        spread.write.mode("errorifexists").partitionBy("day").parquet(f"{root}/version={number}/{name}")
    mark_finished(spark, f"{root}/version={number}")
    return number


def current_version(spark: SparkSession, root: str) -> str:
    """The folder of the latest finished version."""
    return max(finished(spark, f"{root}/version=*"), key=lambda f: int(f.rsplit("=", 1)[1]))
