"""Per-pair action counts kept current batch by batch.

Each micro-batch is reduced to per-pair counts and written as its own partition of the
stored table, so a batch writes no more than its own pairs, and a batch replayed after a
restart replaces its partition instead of adding rows twice. Reading sums the
partitions per pair; ``compact`` does so once for all later readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketlens import schemas
from basketlens.operators.features import PAIR_KEYS, action_counts
from basketlens.sources.batches import read_batches, write_batch

COUNT_COLUMNS = [f"merchant{name}Count" for name, _ in schemas.ACTIONS]
_TABLE = T.StructType([T.StructField(c, T.LongType()) for c in [*PAIR_KEYS, *COUNT_COLUMNS]])


def merge_batch(batch: DataFrame, batch_id: int, table_root: str) -> None:
    """Add one batch of log rows to the pair table."""
    write_batch(action_counts(batch, PAIR_KEYS), batch_id, table_root)


def pair_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """The pair table: NULL where the pair never had the action."""
    stored = read_batches(spark, table_root, _TABLE)
    return stored.groupBy(*PAIR_KEYS).agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])


def compact(spark: SparkSession, table_root: str, new_root: str) -> None:
    """Write the table with one row per pair under ``new_root``, from where the stream can go on."""
    last = read_batches(spark, table_root, _TABLE).agg(F.max("batch_id")).first()[0]
    if last is not None:
        write_batch(pair_counts(spark, table_root), last, new_root)


def start_pair_counts_upsert(log_stream: DataFrame, checkpoint: str, table_root: str, available_now: bool = True) -> StreamingQuery:
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, table_root)

    writer = log_stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
