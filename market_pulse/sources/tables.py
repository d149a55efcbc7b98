"""Reading the stored input tables, as batch or as streams.

Tables live as Parquet under one root folder, one table per name (a file
or a folder of files).  Batch reads let Catalyst prune columns and push
filters into the scan; stream reads declare the schema, as Structured
Streaming requires.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table."""
    return spark.read.parquet(table_path(root, name))


def stream_path(root: str, name: str) -> str:
    """A path a file stream source can list.

    The stream source needs a folder or a glob; a table stored as a single
    file is addressed through a one-file glob.
    """
    path = table_path(root, name)
    if "://" not in path and os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def stream_table(spark: SparkSession, root: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a stream of its files, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores before CPU-heavy per-row work.

    Only an input with fewer partitions than the default parallelism (a
    small table stored as one row group, say) is redistributed; large
    inputs already arrive in many splits and pass through untouched.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
