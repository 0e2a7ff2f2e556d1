"""Sale-day rankings kept current while the log streams in.

Each micro-batch is reduced to counts per item (or merchant) with the batch report's own
plan, so users' rows are combined before they meet the profile table, and joins are planned
adaptively. The counts are stored as the batch's own partition, which a replay after a
restart replaces; nothing is dropped for lateness. The ranking of all batches so far is
published after each one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketlens import schemas
from basketlens.operators.ranking import top_k
from basketlens.plans.popularity import TOP_K, item_engagement_counts, merchant_engagement_counts_young
from basketlens.sources.batches import read_batches, read_last_batch, write_batch


def _columns(*names: str) -> T.StructType:
    return T.StructType([T.StructField(name, T.LongType()) for name in names])


def _start(
    log_stream: DataFrame,
    count: Callable[[DataFrame], DataFrame],
    key: str,
    k: int,
    checkpoint: str,
    out_root: str,
    available_now: bool,
) -> StreamingQuery:
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(count(batch), batch_id, f"{out_root}/counts")
        stored = read_batches(batch.sparkSession, f"{out_root}/counts", _columns(key, "n"))
        totals = stored.where(F.col("batch_id") <= batch_id).groupBy(key).agg(F.sum("n").alias("n"))
        write_batch(top_k(totals, key, k), batch_id, f"{out_root}/rankings")

    writer = log_stream.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_popular_items(
    log_stream: DataFrame,
    checkpoint: str,
    out_root: str,
    day: int = schemas.SALE_DAY,
    k: int = TOP_K,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream the item ranking of ``day`` into ``out_root``."""
    return _start(
        log_stream, lambda batch: item_engagement_counts(batch, day), "item_id", k, checkpoint, out_root, available_now
    )


def start_young_merchants(
    log_stream: DataFrame,
    info: DataFrame,
    checkpoint: str,
    out_root: str,
    day: int = schemas.SALE_DAY,
    bands: Iterable[int] = schemas.YOUNG_BANDS,
    k: int = TOP_K,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream the under-30 merchant ranking of ``day``; ``info`` is a static table."""
    return _start(
        log_stream,
        lambda batch: merchant_engagement_counts_young(batch, info, day, bands),
        "merchant_id",
        k,
        checkpoint,
        out_root,
        available_now,
    )


def published(spark: SparkSession, out_root: str, key: str) -> DataFrame:
    """The last published ranking by ``key`` (``item_id`` or ``merchant_id``).

    A batch after which nothing is ranked yet stores no rows, and then neither did any before it.
    """
    return read_last_batch(spark, f"{out_root}/rankings", _columns("rank", key, "n"))
