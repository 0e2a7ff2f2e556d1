"""What is bought together: merchants that share buyers, and items that share baskets."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens import schemas
from basketlens.session import work_dir
from basketlens.sources import tables

# A user with more merchants than this has them compared in several tasks.
_MERCHANTS_PER_TASK = 200

MIN_BASKETS = 2
#: One basket in so many must hold a set of items.
BASKETS_PER_SET = 10_000


def _purchases(log: DataFrame) -> DataFrame:
    return log.where(F.col("action_type") == schemas.BUY)


def shared_buyers(log: DataFrame, work: str) -> DataFrame:
    """Every two merchants with a buyer in common, and how much more they share than chance.

    ``lift`` is shared_buyers over the number expected if all buyers chose their merchants
    independently. No merchant or user is left out: a user who bought from very many
    merchants is compared in parts. The distinct buying pairs are stored under ``work``, as
    four steps read them.
    """
    _purchases(log).select("user_id", "merchant_id").distinct().write.mode("overwrite").parquet(work)
    bought = log.sparkSession.read.parquet(work)

    parts = bought.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / _MERCHANTS_PER_TASK).cast("int").alias("parts"))
    split = bought.join(parts, "user_id")
    one = split.select("user_id", "merchant_id", F.pmod(F.xxhash64("merchant_id"), "parts").cast("int").alias("part"))
    other = split.select("user_id", F.col("merchant_id").alias("other_merchant_id"), F.explode(F.expr("sequence(0, parts - 1)")).alias("part"))
    shared = (
        one.join(other, ["user_id", "part"])
        .where("merchant_id < other_merchant_id")
        .groupBy("merchant_id", "other_merchant_id")
        .agg(F.count(F.lit(1)).alias("shared_buyers"))
    )
    buyers = bought.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("buyers"))
    others = buyers.select(F.col("merchant_id").alias("other_merchant_id"), F.col("buyers").alias("other_buyers"))
    everyone = parts.count()
    lift = F.col("shared_buyers") * F.lit(float(everyone)) / (F.col("buyers").cast("double") * F.col("other_buyers"))
    return (
        shared.join(buyers, "merchant_id")
        .join(others, "other_merchant_id")
        .select("merchant_id", "other_merchant_id", "shared_buyers", "buyers", "other_buyers", lift.alias("lift"))
    )


def items_bought_together(log: DataFrame, work: str, least: int = MIN_BASKETS, baskets_per_set: int = BASKETS_PER_SET) -> DataFrame:
    """For every frequent set of items, how strongly the others call for each of them.

    A basket holds what one user bought on one day. Sets of two or more items are frequent
    if ``least`` baskets and one in ``baskets_per_set`` hold them. One row per set and item:
    items (the others), item, baskets with the whole set, confidence (their share among the
    baskets with the others) and lift (that share over the item's share among all baskets).
    The baskets are stored under ``work``.
    """
    spark = log.sparkSession
    dated = _purchases(log).where(F.col("time_stamp").isNotNull())
    dated.groupBy("user_id", "time_stamp").agg(F.collect_set("item_id").alias("items")).write.mode("overwrite").parquet(work)
    baskets = spark.read.parquet(work).select("items")
    total = baskets.count()
    needed = max(least, -(-total // baskets_per_set))
    if total < needed:
        return spark.createDataFrame([], "items array<bigint>, item bigint, baskets bigint, confidence double, lift double")
    # Half a basket below the limit, so that rounding can't raise it.
    model = FPGrowth(itemsCol="items", minSupport=(needed - 0.5) / total, minConfidence=0.0).fit(baskets)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("items"),
        F.col("consequent")[0].alias("item"),
        F.round(F.col("support") * total).cast("long").alias("baskets"),
        "confidence",
        "lift",
    )


# Jobs over a folder of Parquet tables.


def merchant_shared_buyers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_buyers(tables.user_log(spark, data_dir), work_dir(spark, data_dir, "merchant_shared_buyers"))


def items_bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return items_bought_together(tables.user_log(spark, data_dir), work_dir(spark, data_dir, "items_bought_together"))


# Reference SQL (DuckDB).

MERCHANT_SHARED_BUYERS_SQL = """
WITH bought AS (SELECT DISTINCT user_id, merchant_id FROM user_log WHERE action_type = 2),
buyers AS (SELECT merchant_id, count(*) AS n FROM bought GROUP BY merchant_id),
shared AS (
  SELECT a.merchant_id, b.merchant_id AS other_merchant_id, count(*) AS n
  FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.merchant_id < b.merchant_id
  GROUP BY 1, 2)
SELECT s.merchant_id, s.other_merchant_id, s.n AS shared_buyers, a.n AS buyers, b.n AS other_buyers,
       s.n * (SELECT count(DISTINCT user_id) FROM bought) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM shared s JOIN buyers a ON a.merchant_id = s.merchant_id JOIN buyers b ON b.merchant_id = s.other_merchant_id
"""
