"""Which buyers come back: cohorts by the month of the first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens import schemas
from basketlens.functions.columns import month_of
from basketlens.sources import tables

FIRST_MONTH, LAST_MONTH = 5, 11


def buyer_month_cohorts(log: DataFrame, first: int = FIRST_MONTH, last: int = LAST_MONTH) -> DataFrame:
    """For each cohort, how many of its buyers buy in its first month and in each later one.

    A cohort is everybody whose first purchase from month ``first`` to ``last`` fell into the
    same month. Months without a purchase have a row too.
    """
    purchases = log.where(F.col("action_type") == schemas.BUY).select("user_id", month_of(F.col("time_stamp")).alias("month"))
    # A user's months are the bits of one number, so that cohorts can be counted from a few
    # kinds of users instead of joining users to months.
    users = (
        purchases.where(F.col("month").between(first, last))
        .groupBy("user_id")
        .agg(F.min("month").alias("cohort_month"), F.expr("bit_or(shiftleft(1, month)) AS months"))
    )
    kinds = users.groupBy("cohort_month", "months").agg(F.count(F.lit(1)).alias("n"))
    cells = kinds.select("*", F.explode(F.sequence("cohort_month", F.lit(last))).alias("month"))
    return (
        cells.groupBy("cohort_month", "month")
        .agg(F.sum("n").alias("cohort_buyers"), F.sum(F.expr("n * getbit(months, month)")).alias("buyers"))
        .withColumn("rate", F.col("buyers") / F.col("cohort_buyers"))
    )


def buyer_month_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyer_month_cohorts(tables.user_log(spark, data_dir))


# Reference SQL (DuckDB).

BUYER_MONTH_COHORTS_SQL = """
WITH bought AS (
  SELECT DISTINCT user_id, time_stamp // 100 AS month FROM user_log
  WHERE action_type = 2 AND time_stamp // 100 BETWEEN 5 AND 11),
cohort AS (SELECT user_id, min(month) AS cohort_month FROM bought GROUP BY user_id),
size AS (SELECT cohort_month, count(*) AS cohort_buyers FROM cohort GROUP BY cohort_month),
active AS (SELECT cohort_month, month, count(*) AS n FROM cohort JOIN bought USING (user_id) GROUP BY 1, 2)
SELECT cohort_month, CAST(m.month AS INTEGER) AS month, cohort_buyers, coalesce(n, 0) AS buyers,
       coalesce(n, 0) / cohort_buyers AS rate
FROM size JOIN generate_series(5, 11) m(month) ON m.month >= cohort_month
LEFT JOIN active USING (cohort_month, month)
"""
