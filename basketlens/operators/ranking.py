"""Top-k rankings with a fixed tie order: count descending, then key ascending."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(counts: DataFrame, key: str, k: int, count_col: str = "n") -> DataFrame:
    """The first ``k`` rows of ``counts`` by count descending then key, numbered from 1.

    The limit is planned as a per-partition top-k (``TakeOrderedAndProject``), so
    no full sort happens; the numbering window then runs over at most ``k`` rows.
    Ties at the cut are not extended.
    """
    order = [F.col(count_col).desc(), F.col(key).asc()]
    head = counts.select(key, count_col).orderBy(*order).limit(k)
    return head.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
        F.col(key),
        F.col(count_col).cast("long").alias(count_col),
    )


def top_k_per_group(counts: DataFrame, group: str, key: str, k: int, count_col: str = "n") -> DataFrame:
    """The first ``k`` keys of every group, numbered from 1 within the group.

    The ``row_number() <= k`` filter lets Spark insert a partial group limit before
    the shuffle, so each group sends at most ``k`` rows per map task.
    """
    w = Window.partitionBy(group).orderBy(F.col(count_col).desc(), F.col(key).asc())
    ranked = counts.select(group, key, count_col).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        F.col(group),
        F.col("rank").cast("long").alias("rank"),
        F.col(key),
        F.col(count_col).cast("long").alias(count_col),
    )
