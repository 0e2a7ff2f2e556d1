"""Comma-separated inputs and outputs, and ordered text reports.

Inputs are read with fixed schemas unless the caller asks for inferred types: an
inferring reader needs an extra pass over every file, and its types depend on the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens import schemas


def _read_positional(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV read by field position, with or without header lines; malformed fields become NULL.

    Header lines are rows too: their first field is not a number, and callers drop
    rows without one. Skipping a file's first line instead would lose data where a
    file has no header.
    """
    return (
        spark.read.schema(schema)
        .option("header", False)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .csv(path)
    )


def read_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """Action-log CSV files (seven fields by position).

    Rows without a ``user_id`` are dropped; that also removes header lines
    anywhere in a file, whose first field is not a number.
    """
    return _read_positional(spark, path, schemas.LOG_FIELDS).where(F.col("user_id").isNotNull())


def read_profiles_csv(spark: SparkSession, path: str) -> DataFrame:
    """Profile CSV files; blank or missing trailing fields read as NULL."""
    return _read_positional(spark, path, schemas.USER_INFO).where(F.col("user_id").isNotNull())


def read_pairs_csv(spark: SparkSession, path: str) -> DataFrame:
    """Labelled-pair CSV files."""
    return _read_positional(spark, path, schemas.TRAIN_PAIRS).where(F.col("user_id").isNotNull())


def write_headed_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with headed CSV; NULL is written as an empty field."""
    df.write.mode("overwrite").option("header", True).csv(path)


def read_headed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV by the header's names and cast each named column to ``schema``."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV with the header's names and types taken from the text.

    Empty fields are NULL; a column of empty fields only is a string column.
    """
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def write_headless_csv(df: DataFrame, path: str, null_text: str = "") -> None:
    """Overwrite ``path`` with header-less CSV lines, NULL written as ``null_text``."""
    df.write.mode("overwrite").option("header", False).option("nullValue", null_text).csv(path)


def write_ordered_text(df: DataFrame, line_col: str, order_col: str, path: str) -> None:
    """Overwrite ``path`` with one text file of ``line_col`` in ``order_col`` order.

    Meant for bounded reports (a top-k or a handful of shares): all rows go to
    one task so that the file is written in order.
    """
    (
        df.select(line_col, order_col)
        .repartition(1)
        .sortWithinPartitions(order_col)
        .select(line_col)
        .write.mode("overwrite")
        .text(path)
    )
