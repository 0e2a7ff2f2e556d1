"""Expected purchases of every merchant in the coming month, beside what happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens import schemas
from basketlens.session import work_dir
from basketlens.sources import tables

FIRST_MONTH, LAST_MONTH = 7, 10
# Actions that a merchant needs for its own purchases per action to count as much as all merchants'.
RATE_ACTIONS = 1000


def merchant_days(log: DataFrame) -> DataFrame:
    """Actions and purchases of each merchant and day: merchant_id, time_stamp, actions, purchases."""
    purchases = F.count_if(F.col("action_type") == schemas.BUY)
    known = log.where(F.col("time_stamp").isNotNull())
    return known.groupBy("merchant_id", "time_stamp").agg(F.count(F.lit(1)).alias("actions"), purchases.alias("purchases"))


def _expected_totals(months: DataFrame, first: int, last: int) -> DataFrame:
    """Purchases expected of all merchants: the last month's per day, with the change since the month before.

    A month's purchases per day count the days that have log rows. A log that starts in the
    last month has no change yet, and a month without rows has no purchases.
    """
    target = F.explode(F.sequence(F.greatest(F.lit(first), F.col("month") + 1), F.lit(last)))
    per_day = F.col("purchases") / F.col("days")
    rates = months.where(F.col("month") < last).select(target.alias("target"), "month", per_day.alias("per_day"))
    before = {back: F.max(F.when(F.col("month") == F.col("target") - back, F.col("per_day"))) for back in (1, 2)}
    latest = F.coalesce(before[1], F.lit(0.0))
    days = F.day(F.last_day(F.make_date(F.lit(2026), F.col("target"), F.lit(1))))
    return rates.groupBy("target").agg((latest + latest - F.coalesce(before[2], latest)).alias("per_day")).select(
        F.col("target").alias("month"), (F.greatest(F.col("per_day"), F.lit(0.0)) * days).alias("expected")
    )


def purchase_forecasts(days: DataFrame, first: int = FIRST_MONTH, last: int = LAST_MONTH) -> DataFrame:
    """Purchases and forecast for each month from ``first`` to ``last`` and merchant seen before it.

    ``days`` is the result of ``merchant_days``. The total expected of a month is divided among
    the merchants by their actions so far, times their purchases per action; for merchants with
    few actions, the latter leans on that of all merchants. Only earlier months enter a forecast.
    """
    dated = days.withColumn("month", F.floor(F.col("time_stamp") / 100).cast("int"))
    months = dated.groupBy("month").agg(F.sum("purchases").alias("purchases"), F.countDistinct("time_stamp").alias("days"))
    merchants = dated.groupBy("merchant_id", "month").agg(F.sum("actions").alias("actions"), F.sum("purchases").alias("purchases"))

    # A month's counts belong to the past of every later month.
    later = F.explode(F.sequence(F.greatest(F.lit(first), F.col("month") + 1), F.lit(last)))
    past = (
        merchants.where(F.col("month") < last)
        .select("merchant_id", later.alias("target"), "actions", "purchases")
        .groupBy(F.col("target").alias("month"), "merchant_id")
        .agg(F.sum("actions").alias("actions"), F.sum("purchases").alias("bought"))
    )
    overall = past.groupBy("month").agg((F.sum("bought") / F.sum("actions")).alias("rate"))
    own_rate = (F.col("bought") + RATE_ACTIONS * F.col("rate")) / (F.col("actions") + RATE_ACTIONS)
    weighed = past.join(overall, "month").select("month", "merchant_id", (F.col("actions") * own_rate).alias("weight"))
    totals = weighed.groupBy("month").agg(F.sum("weight").alias("weights")).join(_expected_totals(months, first, last), "month")
    share = F.when(F.col("weights") > 0, F.col("weight") / F.col("weights")).otherwise(0.0)
    actual = merchants.select("month", "merchant_id", "purchases")
    return (
        weighed.join(totals, "month")
        .join(actual, ["month", "merchant_id"], "left")
        .select(
            "month",
            "merchant_id",
            F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
            (share * F.col("expected")).alias("forecast"),
        )
    )


def merchant_purchase_forecasts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts for July to October; the log is read once, into a stored table of merchants and days."""
    path = f"{work_dir(spark, data_dir, 'merchant_purchase_forecasts')}/merchant_days"
    merchant_days(tables.user_log(spark, data_dir)).write.mode("overwrite").parquet(path)
    return purchase_forecasts(spark.read.parquet(path))
