"""Bounded-memory summaries: heavy hitters (frequent-items sketch) and distinct counts (HLL sketches)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _tracked_items(error: float) -> int:
    """Items to track so that a frequent-items sketch is off by at most ``error`` times its rows.

    A sketch with a map of m slots, of which three quarters are used, is off by at most
    3.5 / m of the rows it saw, however they were partitioned.
    """
    return math.ceil(0.75 * 3.5 / error)


def heavy_hitters(df: DataFrame, key: str, error: float) -> DataFrame:
    """``key, n_est`` for candidate frequent keys of ``df`` (NULL keys are not counted).

    ``n_est`` is a lower bound of the exact count, short by at most ``error * N`` with N
    the number of counted rows; every key with more rows than that is returned. The
    sketch never counts too little, so it is sized for half the error, and that half is
    taken off its counts. Each task keeps one sketch of a size that depends on ``error``
    alone, and only the sketches are shuffled.
    """
    half = error / 2
    keys = df.where(F.col(key).isNotNull())
    found = keys.agg(
        F.expr(f"approx_top_k(`{key}`, {math.ceil(1 / error)}, {_tracked_items(half)})").alias("top"),
        F.floor(F.count(F.lit(1)) * half).alias("surplus"),
    )
    return found.select(F.explode("top").alias("hit"), "surplus").select(
        F.col("hit.item").alias(key), (F.col("hit.count") - F.col("surplus")).cast("long").alias("n_est")
    )


def approx_distinct(col: F.Column, lg_k: int = 12) -> F.Column:
    """Estimated distinct non-NULL values with an HLL sketch of at most 2^lg_k 4-bit registers.

    The sketch keeps exact coupons while the set is small, so small counts are
    (nearly) exact and memory grows only up to the fixed register array.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))
