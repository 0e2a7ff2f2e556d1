"""Shards of nearly equal bytes by histogram sort.

Documents are ordered by a hash of their text, then by a hash of their doc_id, so equal
texts lie side by side. Each pass counts the exact bytes below candidate boundaries of
that order over all partitions, and looks closer only at the stretches that hold a wanted
boundary, until every boundary is within the tolerance. The whole documents then move
once, each straight into its shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.storage import Scratch, documents

SHARDS = 40
#: How far a boundary may lie from its place, as a share of one shard.
TOLERANCE = 0.002
ROW_BYTES = 16
#: A task writes about so much of a shard.
PART_BYTES = 1 << 26
#: Parts of a shard, at most.
MOST_PARTS = 1000
_DIGIT_BITS = 10
_LOWEST = -(1 << 63)


@dataclass
class _Search:
    """One wanted boundary: the stretch of keys that holds it and the bytes below that stretch."""

    target: float
    below: int = 0
    text_key: int | None = None  # set once the boundary runs through copies of one text
    level: int = 0
    prefix: int = 0  # leading bits of the stretch's keys
    found: tuple[int, int] | None = None

    def narrow(self, bins: list[tuple[int, int, int, int, int]], tolerance: float) -> None:
        """Settle the boundary or step into the bin that holds it; bins are (bits, bytes, rows, lowest key, highest key)."""
        for at, (bits, size, n, low, high) in enumerate(bins):
            if self.below + size <= self.target:
                self.below += size
                continue
            before, after = self.target - self.below, self.below + size - self.target
            if min(before, after) <= tolerance or n == 1 or low == high and self.text_key is not None:
                key = low if before <= after else bins[at + 1][3] if at + 1 < len(bins) else high + 1
                self.found = (key, _LOWEST) if self.text_key is None else (self.text_key, key)
            elif low < high:
                self.prefix, self.level = bits, self.level + 1
            else:
                self.text_key, self.prefix, self.level = low, 0, 0
            return
        key = bins[-1][4] + 1
        self.found = (key, _LOWEST) if self.text_key is None else (self.text_key, key)


def _count_stretches(rows: DataFrame, level: int, prefixes: set[int], texts: set[int] | None) -> dict[tuple, list]:
    """Exact bytes of each next-finer bin of the given stretches, by (text_key, level, prefix)."""
    key = F.col("text_key" if texts is None else "row_key")
    used = level * _DIGIT_BITS
    now = min(64, used + _DIGIT_BITS)
    kept = rows if texts is None else rows.where(F.col("text_key").isin(list(texts)))
    kept = kept.where(F.shiftright(key, 64 - used).isin(list(prefixes))) if used else kept
    text = F.lit(None).cast("long") if texts is None else F.col("text_key")
    counted = kept.groupBy(text.alias("text"), F.shiftright(key, 64 - now).alias("bits")).agg(
        F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"), F.min(key).alias("low"), F.max(key).alias("high")
    )
    found: dict[tuple, list] = {}
    # At most 1,024 bins for each boundary that is still open.
    for r in counted.collect():
        found.setdefault((r["text"], level, r["bits"] >> (now - used) if used else 0), []).append(tuple(r)[1:])
    return found


def find_boundaries(rows: DataFrame, targets: list[float], tolerance: float) -> list[tuple[int, int]]:
    """Keys (text_key, row_key) below which the sizes add up to each target.

    ``rows`` has text_key, row_key (hashes) and size. A boundary is exact to the
    tolerance, or to one row where rows are larger.
    """
    searches = [_Search(target) for target in targets]
    while waiting := [s for s in searches if s.found is None]:
        histogram: dict[tuple, list] = {}
        for level, in_copies in {(s.level, s.text_key is not None) for s in waiting}:
            part = [s for s in waiting if (s.level, s.text_key is not None) == (level, in_copies)]
            histogram |= _count_stretches(rows, level, {s.prefix for s in part}, {s.text_key for s in part} if in_copies else None)
        for s in waiting:
            s.narrow(sorted(histogram.get((s.text_key, s.level, s.prefix), [])), tolerance)
    return [s.found for s in searches]


def assign_shards(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """Move every document into one of ``shards`` shards of nearly equal bytes.

    A document's size is its UTF-8 length (null: none) plus ``ROW_BYTES``. Copies of a
    text share a shard unless a boundary has to run through them to keep sizes equal.
    Returns document (a struct of all columns of ``docs``), size, shard and slot (from 0
    without gaps within the shard), read from a stored table whose files each hold rows of
    one shard only. Rows that repeat both doc_id and text share a shard.
    """
    scratch = Scratch(docs.sparkSession, "shards")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = (F.octet_length(text) + ROW_BYTES).cast("long")
    text_key, row_key = F.xxhash64(text), F.xxhash64(F.lit(1), F.col("doc_id").cast("long"))
    rows = scratch.store(docs.select(size.alias("size"), text_key.alias("text_key"), row_key.alias("row_key")))
    total = rows.agg(F.sum("size")).first()[0] or 0
    boundaries = find_boundaries(rows, [total * i / shards for i in range(1, shards)], tolerance * total / shards) if total else []
    shard = F.lit(0)
    for at_text, at_row in boundaries:
        beyond = F.col("text_key") > at_text
        shard = shard + (beyond | (F.col("text_key") == at_text) & (F.col("row_key") >= at_row)).cast("int")
    # A large shard is dealt over several tasks, each with a part of it. Parts grow with the data.
    parts = min(MOST_PARTS, max(1, math.ceil(total / shards / PART_BYTES)))
    document = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    moved = scratch.store(
        docs.select(document, size.alias("size"), text_key.alias("text_key"), row_key.alias("row_key"))
        .select("document", "size", (shard * parts + F.pmod(F.xxhash64("text_key", "row_key"), F.lit(parts)).cast("int")).alias("part"))
        .repartitionById(shards * parts, F.col("part"))
        .withColumn("at", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
    )
    # Slots count on from part to part; there are shards x MOST_PARTS rows at most.
    sizes = moved.groupBy("part").agg(F.count(F.lit(1)).alias("n")).withColumn("shard", F.floor(F.col("part") / parts).cast("int"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    return moved.join(F.broadcast(starts), "part").select(
        "document", "size", "shard", (F.col("start") + F.col("at")).cast("long").alias("slot")
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of the sharded documents table, by the law of equal bytes."""
    text = F.coalesce(F.col("document.text").cast("string"), F.lit(""))
    return assign_shards(documents(spark, data_dir)).select(
        F.col("document.doc_id").cast("long").alias("doc_id"),
        "size",
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
