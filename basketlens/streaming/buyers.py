"""Distinct buyers per day, kept exact while the log streams in.

``dropDuplicates`` on (day, user) keeps each buyer once in the state store across
batches and restarts; the per-day count over the deduplicated stream is a second
stateful step. Late purchases count for their own day. The dedup state grows
with the number of distinct (day, buyer) pairs; it is spread over the shuffle
partitions and belongs in the RocksDB state store at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketlens import schemas
from basketlens.sources.batches import read_last_batch, write_batch

_PER_DAY = T.StructType([T.StructField("time_stamp", T.IntegerType()), T.StructField("buyers", T.LongType())])


def start_daily_buyers(log_stream: DataFrame, checkpoint: str, out_root: str, available_now: bool = True) -> StreamingQuery:
    """Store the counts of all days under ``out_root`` after each batch; a replayed batch replaces its own."""
    buys = log_stream.where((F.col("action_type") == schemas.BUY) & F.col("time_stamp").isNotNull())
    buyers = buys.select("time_stamp", "user_id").dropDuplicates(["time_stamp", "user_id"])
    per_day = buyers.groupBy("time_stamp").agg(F.count(F.lit(1)).cast("long").alias("buyers"))

    def publish(counts: DataFrame, batch_id: int) -> None:
        write_batch(counts, batch_id, out_root)

    writer = per_day.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_buyers(spark: SparkSession, out_root: str) -> DataFrame:
    """The counts after the last batch: time_stamp, buyers."""
    return read_last_batch(spark, out_root, _PER_DAY)
