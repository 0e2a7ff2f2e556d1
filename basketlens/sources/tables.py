"""Tables of a data folder: Parquet, or comma-separated files where a caller asks for them.

Each reader selects the columns of its fixed schema, so a scan reads only what
later steps use (Catalyst prunes further and pushes filters into the scan).
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens import schemas
from basketlens.sources import csv_io

PARQUET, CSV = "parquet", "csv"


def table_path(data_dir: str, name: str, source_format: str = PARQUET) -> str:
    if source_format not in (PARQUET, CSV):
        raise ValueError(f"unknown source format {source_format!r}")
    return posixpath.join(data_dir.rstrip("/"), f"{name}.{source_format}")


def read_table(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and cast it to ``schema``, column by column.

    Columns already of the right type are selected as they are, so the plan keeps
    the scan's own columns (a no-op cast would only add a renaming projection).
    """
    df = spark.read.parquet(table_path(data_dir, name))
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        [F.col(f.name) if types.get(f.name) == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def _in_format(spark: SparkSession, data_dir: str, name: str, schema, source_format: str, read_csv) -> DataFrame:
    path = table_path(data_dir, name, source_format)
    return read_csv(spark, path) if source_format == CSV else read_table(spark, data_dir, name, schema)


def user_log(spark: SparkSession, data_dir: str, source_format: str = PARQUET) -> DataFrame:
    """The action log; as CSV it has seven columns, without ``arrived_at``."""
    return _in_format(spark, data_dir, "user_log", schemas.USER_LOG, source_format, csv_io.read_log_csv)


def user_info(spark: SparkSession, data_dir: str, source_format: str = PARQUET) -> DataFrame:
    return _in_format(spark, data_dir, "user_info", schemas.USER_INFO, source_format, csv_io.read_profiles_csv)


def open_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions of shoppers without labelled pairs."""
    return read_table(spark, data_dir, "open_log", schemas.USER_LOG)


def open_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of shoppers without labelled pairs."""
    return read_table(spark, data_dir, "open_info", schemas.USER_INFO)


def train_pairs(spark: SparkSession, data_dir: str, source_format: str = PARQUET) -> DataFrame:
    return _in_format(spark, data_dir, "train_pairs", schemas.TRAIN_PAIRS, source_format, csv_io.read_pairs_csv)


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines", schemas.RAW_LINES)


def info_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "info_lines", schemas.RAW_LINES)
