"""Popularity rankings: which items and merchants drew the most non-view actions.

Every count is a filter followed by a partially aggregated ``groupBy``: map tasks
combine their rows per key before the shuffle, so a hot item or merchant costs
one row per task, not one row per action. Top-k cuts use ``TakeOrderedAndProject``
(no global sort). Joins with the profile table first reduce the log to one row
per (user, key), which bounds what a very active user sends through the join.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens import schemas
from basketlens.functions.columns import ranking_line
from basketlens.operators.filters import age_cohort, engagements, on_day
from basketlens.operators.ranking import top_k, top_k_per_group
from basketlens.session import work_dir
from basketlens.sources import csv_io, tables

TOP_K = 100
TOP_K_PER_GROUP = 10


def _count(name: str = "n"):
    return F.count(F.lit(1)).cast("long").alias(name)


def day_engagements(log: DataFrame, day: int = schemas.SALE_DAY) -> DataFrame:
    """One day's non-view actions, every column and every repeated row kept."""
    return engagements(on_day(log, day))


def item_engagement_counts(log: DataFrame, day: int = schemas.SALE_DAY) -> DataFrame:
    """Non-view actions per item on ``day``."""
    return day_engagements(log, day).groupBy("item_id").agg(_count())


def popular_items(log: DataFrame, day: int = schemas.SALE_DAY, k: int = TOP_K) -> DataFrame:
    """The ``k`` items with the most non-view actions on ``day``: rank, item_id, n."""
    return top_k(item_engagement_counts(log, day), "item_id", k)


def merchant_engagement_counts_young(
    log: DataFrame,
    info: DataFrame,
    day: int = schemas.SALE_DAY,
    bands: Iterable[int] = schemas.YOUNG_BANDS,
) -> DataFrame:
    """Non-view actions per merchant on ``day`` by users in the age ``bands``.

    The log is reduced to one row per (user, merchant) before the semi join, and
    the cohort is a distinct user list, so duplicate profiles never double a row.
    No broadcast is forced: the cohort grows with the user base, and adaptive
    execution broadcasts it only when its measured size is small.
    """
    per_user = day_engagements(log, day).groupBy("user_id", "merchant_id").agg(_count())
    young = per_user.join(age_cohort(info, bands), "user_id", "left_semi")
    return young.groupBy("merchant_id").agg(F.sum("n").cast("long").alias("n"))


def popular_merchants_young(
    log: DataFrame,
    info: DataFrame,
    day: int = schemas.SALE_DAY,
    bands: Iterable[int] = schemas.YOUNG_BANDS,
    k: int = TOP_K,
) -> DataFrame:
    """The ``k`` merchants with the most non-view actions on ``day`` by under-30 users."""
    return top_k(merchant_engagement_counts_young(log, info, day, bands), "merchant_id", k)


def popular_items_every_day(log: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` items by non-view actions for every day: time_stamp, rank, item_id, n."""
    counts = (
        engagements(log.where(F.col("time_stamp").isNotNull()))
        .groupBy("time_stamp", "item_id")
        .agg(_count())
    )
    return top_k_per_group(counts, "time_stamp", "item_id", k)


def _profile_groups(info: DataFrame, column: str) -> DataFrame:
    """Distinct (user, value) pairs: a user belongs to every value on its rows, NULL included."""
    return info.select("user_id", column).distinct()


def popular_items_by_age_band(
    log: DataFrame, info: DataFrame, day: int = schemas.SALE_DAY, k: int = TOP_K_PER_GROUP
) -> DataFrame:
    """Top ``k`` items on ``day`` within each age band of the acting users."""
    per_user = day_engagements(log, day).groupBy("user_id", "item_id").agg(_count())
    banded = per_user.join(_profile_groups(info, "age_range"), "user_id", "inner")
    counts = banded.groupBy("age_range", "item_id").agg(F.sum("n").alias("n"))
    return top_k_per_group(counts, "age_range", "item_id", k)


def popular_merchants_by_gender(
    log: DataFrame, info: DataFrame, day: int = schemas.SALE_DAY, k: int = TOP_K_PER_GROUP
) -> DataFrame:
    """Top ``k`` merchants on ``day`` within each gender of the acting users."""
    per_user = day_engagements(log, day).groupBy("user_id", "merchant_id").agg(_count())
    grouped = per_user.join(_profile_groups(info, "gender"), "user_id", "inner")
    counts = grouped.groupBy("gender", "merchant_id").agg(F.sum("n").alias("n"))
    return top_k_per_group(counts, "gender", "merchant_id", k)


def popular_items_per_category(log: DataFrame, day: int = schemas.SALE_DAY, k: int = TOP_K_PER_GROUP) -> DataFrame:
    """Top ``k`` items on ``day`` inside each non-NULL category."""
    counts = (
        day_engagements(log, day)
        .where(F.col("cat_id").isNotNull())
        .groupBy("cat_id", "item_id")
        .agg(_count())
    )
    return top_k_per_group(counts, "cat_id", "item_id", k)


def merchant_top_items(log: DataFrame, day: int = schemas.SALE_DAY, k: int = TOP_K_PER_GROUP) -> DataFrame:
    """Top ``k`` items on ``day`` within each merchant: the merchant-side view of the item ranking.

    Counts are partial aggregates on (merchant, item), so the hot merchant costs one
    row per item per task; the per-merchant cut keeps at most ``k`` rows per task
    before its shuffle.
    """
    counts = day_engagements(log, day).groupBy("merchant_id", "item_id").agg(_count())
    return top_k_per_group(counts, "merchant_id", "item_id", k)


def write_ranking(spark: SparkSession, ranking: DataFrame, key: str, out_dir: str) -> DataFrame:
    """Store a ranking as a table and as one ordered 'rank: id, n' text file.

    The table is written first and the text report is made from it, so the log
    is scanned once; the returned frame reads the stored table.
    """
    table = f"{out_dir}/table"
    ranking.write.mode("overwrite").parquet(table)
    stored = spark.read.parquet(table)
    lines = stored.select("rank", ranking_line(F.col("rank"), F.col(key), F.col("n")).alias("line"))
    csv_io.write_ordered_text(lines, "line", "rank", f"{out_dir}/report")
    return stored.select("rank", key, "n")


# Jobs over a folder of tables.


def day_engagements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return day_engagements(tables.user_log(spark, data_dir))


def young_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_cohort(tables.user_info(spark, data_dir))


def item_engagement_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_engagement_counts(tables.user_log(spark, data_dir))


def merchant_engagement_counts_young_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchant_engagement_counts_young(tables.user_log(spark, data_dir), tables.user_info(spark, data_dir))


def popular_items_job(spark: SparkSession, data_dir: str, source_format: str = tables.PARQUET) -> DataFrame:
    """Sale-day item ranking, stored with its text report."""
    ranking = popular_items(tables.user_log(spark, data_dir, source_format))
    return write_ranking(spark, ranking, "item_id", work_dir(spark, data_dir, "popular_items"))


def popular_merchants_young_job(spark: SparkSession, data_dir: str, source_format: str = tables.PARQUET) -> DataFrame:
    """Sale-day merchant ranking among users under 30, stored with its text report."""
    ranking = popular_merchants_young(
        tables.user_log(spark, data_dir, source_format), tables.user_info(spark, data_dir, source_format)
    )
    return write_ranking(spark, ranking, "merchant_id", work_dir(spark, data_dir, "popular_merchants_young"))


def popular_items_every_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return popular_items_every_day(tables.user_log(spark, data_dir))


def popular_items_by_age_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return popular_items_by_age_band(tables.user_log(spark, data_dir), tables.user_info(spark, data_dir))


def popular_merchants_by_gender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return popular_merchants_by_gender(tables.user_log(spark, data_dir), tables.user_info(spark, data_dir))


def merchant_top_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchant_top_items(tables.user_log(spark, data_dir))


def popular_items_per_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return popular_items_per_category(tables.user_log(spark, data_dir))


# Reference SQL (DuckDB) for the reports above, over tables named user_log and user_info.

DAY_ENGAGEMENTS_SQL = """
SELECT * FROM user_log
WHERE time_stamp = 1111 AND action_type IS NOT NULL AND action_type <> 0
"""

YOUNG_COHORT_SQL = """
SELECT DISTINCT user_id FROM user_info WHERE age_range IN (1, 2, 3)
"""

ITEM_ENGAGEMENT_COUNTS_SQL = """
SELECT item_id, count(*) AS n FROM user_log
WHERE time_stamp = 1111 AND action_type IS NOT NULL AND action_type <> 0
GROUP BY item_id
"""

MERCHANT_ENGAGEMENT_COUNTS_YOUNG_SQL = """
SELECT merchant_id, count(*) AS n FROM user_log
WHERE time_stamp = 1111 AND action_type IS NOT NULL AND action_type <> 0
  AND user_id IN (SELECT user_id FROM user_info WHERE age_range IN (1, 2, 3))
GROUP BY merchant_id
"""

POPULAR_ITEMS_DAY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, item_id) AS BIGINT) AS rank, item_id, n
FROM ({ITEM_ENGAGEMENT_COUNTS_SQL})
QUALIFY rank <= 100
"""

POPULAR_MERCHANTS_YOUNG_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, merchant_id) AS BIGINT) AS rank, merchant_id, n
FROM ({MERCHANT_ENGAGEMENT_COUNTS_YOUNG_SQL})
QUALIFY rank <= 100
"""

POPULAR_ITEMS_EVERY_DAY_SQL = """
SELECT time_stamp, CAST(row_number() OVER (PARTITION BY time_stamp ORDER BY n DESC, item_id) AS BIGINT) AS rank,
       item_id, n
FROM (SELECT time_stamp, item_id, count(*) AS n FROM user_log
      WHERE time_stamp IS NOT NULL AND action_type IS NOT NULL AND action_type <> 0
      GROUP BY time_stamp, item_id)
QUALIFY rank <= 100
"""

POPULAR_ITEMS_BY_AGE_BAND_SQL = """
WITH bands AS (SELECT DISTINCT user_id, age_range FROM user_info),
counts AS (
  SELECT b.age_range, l.item_id, count(*) AS n
  FROM user_log l JOIN bands b ON l.user_id = b.user_id
  WHERE l.time_stamp = 1111 AND l.action_type IS NOT NULL AND l.action_type <> 0
  GROUP BY b.age_range, l.item_id)
SELECT age_range, CAST(row_number() OVER (PARTITION BY age_range ORDER BY n DESC, item_id) AS BIGINT) AS rank,
       item_id, n
FROM counts
QUALIFY rank <= 10
"""

POPULAR_MERCHANTS_BY_GENDER_SQL = """
WITH groups AS (SELECT DISTINCT user_id, gender FROM user_info),
counts AS (
  SELECT g.gender, l.merchant_id, count(*) AS n
  FROM user_log l JOIN groups g ON l.user_id = g.user_id
  WHERE l.time_stamp = 1111 AND l.action_type IS NOT NULL AND l.action_type <> 0
  GROUP BY g.gender, l.merchant_id)
SELECT gender, CAST(row_number() OVER (PARTITION BY gender ORDER BY n DESC, merchant_id) AS BIGINT) AS rank,
       merchant_id, n
FROM counts
QUALIFY rank <= 10
"""

POPULAR_ITEMS_PER_CATEGORY_SQL = """
SELECT cat_id, CAST(row_number() OVER (PARTITION BY cat_id ORDER BY n DESC, item_id) AS BIGINT) AS rank,
       item_id, n
FROM (SELECT cat_id, item_id, count(*) AS n FROM user_log
      WHERE time_stamp = 1111 AND action_type IS NOT NULL AND action_type <> 0 AND cat_id IS NOT NULL
      GROUP BY cat_id, item_id)
QUALIFY rank <= 10
"""

MERCHANT_TOP_ITEMS_SQL = """
SELECT merchant_id, CAST(row_number() OVER (PARTITION BY merchant_id ORDER BY n DESC, item_id) AS BIGINT) AS rank,
       item_id, n
FROM (SELECT merchant_id, item_id, count(*) AS n FROM user_log
      WHERE time_stamp = 1111 AND action_type IS NOT NULL AND action_type <> 0
      GROUP BY merchant_id, item_id)
QUALIFY rank <= 10
"""
