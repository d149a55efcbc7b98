"""Data-quality checks run before any load.

Each check returns report rows ``(table_name, check_name, passed,
violations)``; data checks are single aggregations, schema checks read only
metadata.  ``enforce`` turns a report into a gate that raises
``ValueError``, so nothing is staged or appended after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from market_pulse.functions import times as TM

REPORT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("violations", T.LongType()),
])

RANGE_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("min_time", T.TimestampType()),
    T.StructField("max_time", T.TimestampType()),
    T.StructField("outside", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


def check_unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Rows minus distinct values of ``column``, a null key counting as one value."""
    stats = df.agg(F.count(F.lit(1)).alias("_rows"),
                   F.count_distinct(column).alias("_distinct"),
                   F.count_if(F.col(column).isNull()).alias("_nulls"))
    violations = (F.col("_rows") - F.col("_distinct")
                  - F.when(F.col("_nulls") > 0, F.lit(1)).otherwise(F.lit(0))).cast("bigint")
    return stats.select(F.lit(table).alias("table_name"), F.lit(f"unique:{column}").alias("check_name"),
                        (violations == 0).alias("passed"), violations.alias("violations"))


def column_order_violations(columns: list[str], contract: T.StructType) -> int:
    """Positions at which the column list and the contract differ, over the longer list."""
    expected = contract.fieldNames()
    n = max(len(columns), len(expected))
    return sum(1 for i in range(n)
               if i >= len(columns) or i >= len(expected) or columns[i] != expected[i])


def column_type_violations(schema: T.StructType, contract: T.StructType) -> int:
    """Columns of the wrong type, plus unknown columns, plus missing contract columns.

    Types compare without nullability.
    """
    expected = {f.name: f.dataType.simpleString() for f in contract.fields}
    actual = {f.name: f.dataType.simpleString() for f in schema.fields}
    wrong = sum(1 for name, kind in actual.items() if name in expected and expected[name] != kind)
    unknown = sum(1 for name in actual if name not in expected)
    missing = sum(1 for name in expected if name not in actual)
    return wrong + unknown + missing


def schema_report(spark: SparkSession, tables: dict[str, DataFrame], contracts: dict[str, T.StructType],
                  check: str) -> DataFrame:
    """Column-order or column-type report rows for several tables (metadata only)."""
    rows = []
    for name, df in tables.items():
        if check == "column_order":
            v = column_order_violations(df.columns, contracts[name])
        else:
            v = column_type_violations(df.schema, contracts[name])
        rows.append((name, check, v == 0, v))
    return spark.createDataFrame(rows, REPORT)


def day_range(df: DataFrame, table: str, time_col, day, zone: str) -> DataFrame:
    """Extremes of a time column and the rows outside local day D; nulls ignored.

    Passes when nothing lies outside and at least one time exists.
    """
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    bounds = TM.day_bounds(day, zone)
    outside = t.isNotNull() & ~TM.within(t, bounds)
    return df.agg(F.min(t).alias("min_time"), F.max(t).alias("max_time"),
                  F.count_if(outside).alias("outside"), F.count(t).alias("_n")).select(
        F.lit(table).alias("table_name"), "min_time", "max_time", "outside",
        ((F.col("outside") == 0) & (F.col("_n") > 0)).alias("passed"))


def day_range_check(df: DataFrame, table: str, time_col: str, day, zone: str) -> DataFrame:
    """``day_range`` in the common report shape (violations = rows outside, or 1 when empty)."""
    r = day_range(df, table, time_col, day, zone)
    return r.select("table_name", F.lit("day_range").alias("check_name"), "passed",
                    F.when(F.col("passed") | (F.col("outside") > 0), F.col("outside"))
                    .otherwise(F.lit(1)).cast("bigint").alias("violations"))


def quality_report(spark: SparkSession, tables: dict[str, DataFrame], contracts: dict[str, T.StructType],
                   day, zone: str) -> DataFrame:
    """All checks of a day's four clean tables: twelve report rows."""
    parts = [
        schema_report(spark, tables, contracts, "column_order"),
        schema_report(spark, tables, contracts, "column_types"),
        check_unique(tables["tweets"], "tweets", "tweet_id"),
        check_unique(tables["sentiments"], "sentiments", "tweet_id"),
        day_range_check(tables["ticks"], "ticks", "datetime", day, zone),
        day_range_check(tables["tweets"], "tweets", "tweet_created_at", day, zone),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


def enforce(report: DataFrame) -> list:
    """Raise ``ValueError`` naming every failed check; return the report rows otherwise."""
    rows = report.collect()
    failed = [f"{r['table_name']}:{r['check_name']} ({r['violations']})" for r in rows if not r["passed"]]
    if failed:
        raise ValueError("quality checks failed: " + ", ".join(failed))
    return rows
