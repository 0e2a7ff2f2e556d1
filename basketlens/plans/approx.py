"""Approximate reports: stated error for bounded memory.

* ``approx_popular_items``: frequent-items sketch, error ``e * N`` on every run.
* ``approx_pair_distinct_items``: an HLL sketch per (pair, action), nearly exact for small sets.
* ``approx_daily_buyers``: an HLL sketch per day (about 0.4% standard error at lg_k 16).
* ``user_activity_quantiles``: Greenwald-Khanna quantiles over per-user row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens import schemas
from basketlens.operators.sketches import approx_distinct, heavy_hitters
from basketlens.plans.popularity import TOP_K, day_engagements
from basketlens.sources import tables

POPULAR_ITEMS_ERROR = 0.001
QUANTILES = (0.5, 0.9, 0.99, 0.999, 1.0)


def approx_popular_items(
    log: DataFrame, day: int = schemas.SALE_DAY, k: int = TOP_K, error: float = POPULAR_ITEMS_ERROR
) -> DataFrame:
    """Estimated top ``k`` items by non-view actions on ``day``: rank, item_id, n_est."""
    candidates = heavy_hitters(day_engagements(log, day).select("item_id"), "item_id", error)
    order = [F.col("n_est").desc(), F.col("item_id").asc()]
    head = candidates.orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"), "item_id", "n_est")


def approx_pair_distinct_items(log: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct items per (pair, action); NULL where the pair has no row with the action."""
    aggs = []
    for name, code in schemas.ACTIONS:
        hit = F.col("action_type") == code
        aggs += [
            F.count(F.when(hit, True)).alias(f"{name}_rows"),
            approx_distinct(F.when(hit, F.col("item_id")), lg_k).alias(f"{name}_est"),
        ]
    per_pair = log.groupBy("user_id", "merchant_id").agg(*aggs)
    return per_pair.select(
        "user_id",
        "merchant_id",
        *[
            F.when(F.col(f"{name}_rows") > 0, F.col(f"{name}_est")).cast("long").alias(f"merchant{name}ItemNum")
            for name, _ in schemas.ACTIONS
        ],
    )


def approx_daily_buyers(log: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct buyers of every day with at least one purchase."""
    buys = log.where((F.col("action_type") == schemas.BUY) & F.col("time_stamp").isNotNull())
    return buys.groupBy("time_stamp").agg(approx_distinct(F.col("user_id"), lg_k).cast("long").alias("buyers_est"))


def user_activity_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quantiles of rows per user; rank error at most 1/accuracy, the 1.0 row is the exact maximum."""
    per_user = log.groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))
    inner = [q for q in QUANTILES if q < 1.0]
    stats = per_user.agg(
        F.percentile_approx("c", inner, accuracy).alias("approx"),
        F.max("c").alias("top"),
    )
    values = F.concat(F.col("approx"), F.array(F.col("top")))
    qs = F.array(*[F.lit(float(q)) for q in QUANTILES])
    zipped = stats.select(F.arrays_zip(qs.alias("q"), values.alias("rows")).alias("z"))
    return zipped.select(F.explode("z").alias("p")).select(
        F.col("p.q").cast("double").alias("q"), F.col("p.rows").cast("long").alias("rows")
    )


# Jobs over a folder of Parquet tables.


def approx_popular_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_popular_items(tables.user_log(spark, data_dir))


def approx_pair_distinct_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_pair_distinct_items(tables.user_log(spark, data_dir))


def approx_daily_buyers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_daily_buyers(tables.user_log(spark, data_dir))


def user_activity_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_activity_quantiles(tables.user_log(spark, data_dir))
