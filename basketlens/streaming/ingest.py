"""Continuous parsing of the raw action-log feed into a typed table and a quarantine.

Each micro-batch is parsed with the batch parser and written into a partition
named by its batch id, overwriting that partition only: a batch replayed after
a restart rewrites the same partition instead of adding rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketlens import schemas
from basketlens.plans import feeds
from basketlens.sources.batches import write_batch


def start_log_ingest(lines_stream: DataFrame, checkpoint: str, out_root: str, available_now: bool = True) -> StreamingQuery:
    """Typed rows go to ``out_root/typed``, rejected lines to ``out_root/quarantine``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(feeds.parse_log_lines(batch), batch_id, f"{out_root}/typed")
            write_batch(feeds.quarantine_log_lines(batch), batch_id, f"{out_root}/quarantine")
        finally:
            batch.unpersist()

    writer = lines_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _stored(spark: SparkSession, path: str, parse) -> DataFrame:
    """A stored table, read with the parser's own schema: a table without rows has no file to infer it from."""
    schema = parse(spark.createDataFrame([], schemas.RAW_LINES)).schema
    return spark.read.schema(schema).parquet(path)


def typed_rows(spark: SparkSession, out_root: str) -> DataFrame:
    cols = ["line_id"] + [name for name, _ in feeds.LOG_LAYOUT]
    return _stored(spark, f"{out_root}/typed", feeds.parse_log_lines).select(*cols)


def quarantined(spark: SparkSession, out_root: str) -> DataFrame:
    return _stored(spark, f"{out_root}/quarantine", feeds.quarantine_log_lines)
