"""Merchants to suggest to each shopper, learned from what all shoppers did before a day.

Every action shows interest of some weight; purchases, cart adds and likes show more than
views. Matrix factorisation for implicit feedback (ALS) turns a user's and a merchant's
actions into short vectors whose product estimates the user's interest in the merchant.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens import schemas
from basketlens.session import work_dir
from basketlens.sources import tables

SUGGESTIONS = 10
ACTION_WEIGHTS = {schemas.VIEW: 1.0, schemas.ADD: 4.0, schemas.BUY: 4.0, schemas.LIKE: 3.0}
ALS_PARAMS = dict(rank=16, maxIter=8, regParam=0.1, alpha=1.0, implicitPrefs=True, seed=42)

# Ids are numbered within this many hash buckets, so no task sees them all.
_ID_BUCKETS = 256


def interest(log: DataFrame, day: int = schemas.SALE_DAY) -> DataFrame:
    """user_id, merchant_id, weight and bought for each pair with a log row before ``day``."""
    action = F.col("action_type")
    weight = F.lit(1.0)
    for code, value in ACTION_WEIGHTS.items():
        weight = F.when(action == code, value).otherwise(weight)
    return log.where(F.col("time_stamp") < day).groupBy("user_id", "merchant_id").agg(
        # Many views of one merchant say little more than some.
        F.log1p(F.sum(weight)).alias("weight"),
        F.coalesce(F.max(action == schemas.BUY), F.lit(False)).alias("bought"),
    )


def _numbered(pairs: DataFrame, column: str) -> DataFrame:
    """Each value of a 64-bit id column with a small number of its own, as ALS takes 32-bit ids."""
    bucket = F.pmod(F.xxhash64(column), F.lit(_ID_BUCKETS)).cast("int")
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(column))
    ids = pairs.select(column).distinct().withColumn("bucket", bucket)
    return ids.select(column, (place * _ID_BUCKETS + F.col("bucket")).cast("int").alias(f"{column[:-3]}_no"))


def _best(model: ALSModel, users: DataFrame, bought: DataFrame, k: int) -> DataFrame:
    """The k best merchants for each user among those not bought from: user_no, merchant_no, score.

    The model ranks all merchants, bought ones included, so a user who bought from n needs
    the first k + n. Users are grouped by the power of two above n; each group is ranked once.
    """
    sizes = bought.groupBy("user_no").agg(F.count(F.lit(1)).alias("n"))
    room = F.expr("int(power(2, ceil(log2(coalesce(n, 0) + 1)))) AS room")
    grouped = users.join(sizes, "user_no", "left").select("user_no", room)
    ranked = [
        model.recommendForUserSubset(grouped.where(F.col("room") == size), k + size).select("user_no", F.inline("recommendations"))
        for (size,) in grouped.select("room").distinct().collect()
    ]
    return reduce(DataFrame.union, ranked).join(bought, ["user_no", "merchant_no"], "left_anti")


def suggest_merchants(log: DataFrame, work: str, day: int = schemas.SALE_DAY, k: int = SUGGESTIONS, **als) -> DataFrame:
    """``k`` merchants for every user seen before ``day`` that the user has not bought from by then.

    Users and merchants are those of the log rows before ``day``; a user gets fewer only if
    fewer merchants are left. Ranked by score, ties by the lower merchant_id. The pairs are
    stored under ``work``; ``als`` replaces settings of ``ALS_PARAMS``.
    """
    spark = log.sparkSession
    pairs = interest(log, day)
    pairs.write.mode("overwrite").parquet(f"{work}/interest")
    pairs = spark.read.parquet(f"{work}/interest")
    for column in ("user_id", "merchant_id"):
        _numbered(pairs, column).write.mode("overwrite").parquet(f"{work}/{column}")
    users, merchants = (spark.read.parquet(f"{work}/{column}") for column in ("user_id", "merchant_id"))
    numbered = pairs.join(users, "user_id").join(merchants, "merchant_id")

    als_columns = dict(userCol="user_no", itemCol="merchant_no", ratingCol="weight")
    if numbered.isEmpty():
        return spark.createDataFrame([], "user_id long, rank int, merchant_id long, score double")
    model = ALS(**als_columns, **ALS_PARAMS | als).fit(numbered.select("user_no", "merchant_no", F.col("weight").cast("float")))
    best = _best(model, users.select("user_no"), numbered.where("bought").select("user_no", "merchant_no"), k)
    scored = best.join(merchants, "merchant_no").select("user_no", "merchant_id", F.col("rating").cast("double").alias("score"))
    order = Window.partitionBy("user_no").orderBy(F.col("score").desc(), "merchant_id")
    first = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return first.join(users, "user_no").select("user_id", F.col("rank").cast("int"), "merchant_id", "score")


def merchant_suggestions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten suggestions for every shopper seen before the sale day."""
    work = work_dir(spark, data_dir, "merchant_suggestions")
    suggest_merchants(tables.user_log(spark, data_dir), work).write.mode("overwrite").parquet(f"{work}/suggestions")
    return spark.read.parquet(f"{work}/suggestions")
