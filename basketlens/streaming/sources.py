"""File-source streams of the action log and of raw feed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens import schemas


def log_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Action-log Parquet files appearing in ``landing_dir``, oldest first, with a fixed schema."""
    return (
        spark.readStream.schema(schemas.USER_LOG)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def lines_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Raw feed rows (line_id, file_name, line_no, line) appearing in ``landing_dir``."""
    return (
        spark.readStream.schema(schemas.RAW_LINES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
