"""Flat files for exchange and landing: CSV with a header, and landed JSON lines.

CSV keeps text exactly: fields holding the delimiter, quotes or line
breaks are quoted with doubled quotes, outer spaces are not trimmed, empty
strings are written quoted and nulls as a marker that no text can equal
(a leading backslash is doubled), and reading uses
multi-line records with a declared schema, so a malformed record gives
nulls instead of stopping the read.  Timestamps carry their offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from market_pulse.schemas import flat_schema
from market_pulse.sources.store import day_path

NULL_MARKER = "\\N"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _csv_options(sep: str) -> dict[str, str]:
    return {
        "header": "true",
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "nullValue": NULL_MARKER,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": TIMESTAMP_FORMAT,
        "encoding": "UTF-8",
    }


def write_csv(df: DataFrame, path: str, sep: str = ",", single_file: bool = False) -> None:
    """Write ``df`` as header CSV to ``path``, replacing it; one file when ``single_file``."""
    # A text that begins with a backslash gets one more, so that none can equal the null marker.
    escaped = df.select(*[F.when(F.col(c).startswith("\\"), F.concat(F.lit("\\"), F.col(c))).otherwise(F.col(c)).alias(c)
                          if kind == "string" else F.col(c) for c, kind in df.dtypes])
    # Only the writing itself is left to one task, not the work before it.
    out = escaped.repartition(1) if single_file else escaped
    out.write.mode("overwrite").options(**_csv_options(sep)).option("emptyValue", '""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, sep: str = ",") -> DataFrame:
    """Read header CSV with multi-line quoted fields; types inferred only without a schema."""
    options = _csv_options(sep)
    options.update({"multiLine": "true", "mode": "PERMISSIVE"})
    reader = spark.read.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    rows = reader.csv(path)
    return rows.select(*[F.when(F.col(c).startswith("\\\\"), F.expr(f"substring(`{c}`, 2)")).otherwise(F.col(c)).alias(c)
                         if kind == "string" else F.col(c) for c, kind in rows.dtypes])


def write_day_csv(df: DataFrame, root: str, day, sep: str = ",", single_file: bool = False) -> str:
    """Replace day D's CSV under ``root`` (one file with a header); return its folder."""
    path = day_path(root, day)
    write_csv(df, path, sep, single_file)
    return path


def read_day_csv(spark: SparkSession, root: str, day, schema: T.StructType | None = None,
                 sep: str = ",") -> DataFrame:
    """Read day D's CSV under ``root``."""
    return read_csv(spark, day_path(root, day), schema, sep)


def read_labelled_text(spark: SparkSession, path: str) -> DataFrame:
    """Read ';'-separated labelled text (id;text;sentiment) and drop rows without text or label."""
    schema = flat_schema("id bigint, text string, sentiment string")
    return read_csv(spark, path, schema, sep=";").dropna(subset=["text", "sentiment"])


def land_lines(values: DataFrame, root: str, partition: str = "arrival_day") -> None:
    """Append text values (column ``value``) under ``root``, one line each, filed by ``partition``.

    Line breaks inside a value can only be white space between JSON tokens or part of a broken value; they become spaces.
    """
    line = F.regexp_replace("value", r"[\r\n]+", " ").alias("value")
    values.select(line, partition).write.mode("append").partitionBy(partition).text(root)


def read_landed_json(spark: SparkSession, root: str, day, schema: T.StructType,
                     corrupt_column: str = "corrupt_record", partition: str = "arrival_day") -> DataFrame:
    """Read one landed day of JSON lines with a declared schema.

    A line that is not a JSON object gives nulls in the fields and the
    whole line in ``corrupt_column``.  In an object, a field that is missing or doesn't fit
    its type is null.  A day without landed lines gives an empty table.
    """
    lines = spark.read.schema(f"value string, {partition} date").text(root).where(F.col(partition) == F.lit(str(day)).cast("date"))
    is_object = F.json_object_keys("value").isNotNull()
    parsed = lines.select(F.when(is_object, F.from_json("value", schema)).alias("row"),
                          F.when(~is_object, F.col("value")).alias(corrupt_column))
    return parsed.select("row.*", corrupt_column)
