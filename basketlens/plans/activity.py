"""Season-wide activity tables: daily totals, merchant and item funnels, label rates.

Distinct-user counts are written as two explicit partial aggregates (first by
(key, user), then by key) rather than ``count(DISTINCT ...)`` beside other
aggregates, which would plan an ``Expand`` that copies every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens import schemas
from basketlens.functions.columns import is_engagement, season_date
from basketlens.operators.profiles import one_per_user
from basketlens.sources import tables


def _count(name: str = "n"):
    return F.count(F.lit(1)).cast("long").alias(name)


def _action_count(code: int, name: str):
    return F.count(F.when(F.col("action_type") == code, True)).cast("long").alias(name)


def daily_action_totals(log: DataFrame) -> DataFrame:
    """Rows per (day, action code), NULLs and unknown codes as their own groups."""
    return log.groupBy("time_stamp", "action_type").agg(_count())


def merchant_daily_engagements(log: DataFrame) -> DataFrame:
    """Per merchant and day: non-view actions and distinct engaged users."""
    qualifying = log.where(F.col("time_stamp").isNotNull() & is_engagement(F.col("action_type")))
    per_user = qualifying.groupBy("merchant_id", "time_stamp", "user_id").agg(_count())
    return per_user.groupBy("merchant_id", "time_stamp").agg(
        F.sum("n").cast("long").alias("n"), _count("users")
    )


def category_merchant_day_totals(log: DataFrame) -> DataFrame:
    """Actions, purchases and buyers by category, merchant and day, with all subtotals.

    ``level`` tells how many of the three columns a row is grouped by (0: the whole log), so
    that a missing category or day, a group of its own, and an unused column stay apart.
    Buyers are counted anew at each level. The log is first reduced to one row per group and
    buyer; only these rows are repeated for the levels.
    """
    buyer = F.when(F.col("action_type") == schemas.BUY, F.col("user_id")).alias("buyer")
    groups = log.groupBy("cat_id", "merchant_id", "time_stamp", buyer).agg(_count("actions"))
    purchases = F.coalesce(F.sum(F.when(F.col("buyer").isNotNull(), F.col("actions"))), F.lit(0))
    return (
        groups.rollup("cat_id", "merchant_id", "time_stamp")
        .agg(
            (3 - F.bit_count(F.grouping_id())).cast("int").alias("level"),
            F.sum("actions").alias("actions"),
            purchases.alias("purchases"),
            F.countDistinct("buyer").alias("buyers"),
        )
        .select("level", "cat_id", "merchant_id", "time_stamp", "actions", "purchases", "buyers")
    )


def item_action_counts(log: DataFrame) -> DataFrame:
    """Whole-season views, adds, buys and likes per item, and buys per view."""
    counts = log.groupBy("item_id").agg(
        _action_count(schemas.VIEW, "views"),
        _action_count(schemas.ADD, "adds"),
        _action_count(schemas.BUY, "buys"),
        _action_count(schemas.LIKE, "likes"),
    )
    return counts.withColumn(
        "buy_per_view",
        F.try_divide(F.col("buys").cast("double"), F.when(F.col("views") > 0, F.col("views").cast("double"))),
    )


def merchant_action_counts(log: DataFrame) -> DataFrame:
    """Whole-season action counts, distinct users and distinct buyers per merchant."""
    per_user = log.groupBy("merchant_id", "user_id").agg(
        _action_count(schemas.VIEW, "views"),
        _action_count(schemas.ADD, "adds"),
        _action_count(schemas.BUY, "buys"),
        _action_count(schemas.LIKE, "likes"),
    )
    return per_user.groupBy("merchant_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("views", "adds", "buys", "likes")],
        _count("users"),
        F.count(F.when(F.col("buys") > 0, True)).cast("long").alias("buyers"),
    )


def _mmdd(date: F.Column) -> F.Column:
    return (F.month(date) * 100 + F.dayofmonth(date)).cast("int")


def pair_conversion_days(log: DataFrame) -> DataFrame:
    """Per (user, merchant) with a view and a purchase on real days: first view day,
    first purchase day (both MMDD) and the calendar days between them (negative
    when the first purchase came before the first view). One partial aggregate.
    """
    day = season_date(F.col("time_stamp"))
    dated = log.where(day.isNotNull()).withColumn("day", day)
    firsts = dated.groupBy("user_id", "merchant_id").agg(
        F.min(F.when(F.col("action_type") == schemas.VIEW, F.col("day"))).alias("first_view"),
        F.min(F.when(F.col("action_type") == schemas.BUY, F.col("day"))).alias("first_buy"),
    )
    both = firsts.where(F.col("first_view").isNotNull() & F.col("first_buy").isNotNull())
    return both.select(
        "user_id",
        "merchant_id",
        _mmdd(F.col("first_view")).alias("first_view_day"),
        _mmdd(F.col("first_buy")).alias("first_buy_day"),
        F.datediff(F.col("first_buy"), F.col("first_view")).cast("int").alias("days_to_buy"),
    )


def labelled_pairs(pairs: DataFrame) -> DataFrame:
    """One row per distinct labelled (user, merchant) with its label."""
    return pairs.groupBy("user_id", "merchant_id").agg(F.max("label").cast("int").alias("label"))


def merchant_repeat_rates(pairs: DataFrame) -> DataFrame:
    """Per merchant: labelled buyers, those who bought again, and the rate."""
    return (
        labelled_pairs(pairs)
        .groupBy("merchant_id")
        .agg(_count("pairs"), F.count(F.when(F.col("label") == 1, True)).cast("long").alias("repeaters"))
        .withColumn("rate", F.col("repeaters").cast("double") / F.col("pairs").cast("double"))
    )


def label_rate_by_profile(pairs: DataFrame, info: DataFrame) -> DataFrame:
    """Repeat-purchase rate of labelled pairs by the user's (age band, gender)."""
    profile = one_per_user(info).select("user_id", "age_range", "gender")
    joined = labelled_pairs(pairs).join(profile, "user_id", "left")
    return (
        joined.groupBy("age_range", "gender")
        .agg(_count("pairs"), F.count(F.when(F.col("label") == 1, True)).cast("long").alias("positives"))
        .withColumn("rate", F.col("positives").cast("double") / F.col("pairs").cast("double"))
    )


# Jobs over a folder of Parquet tables.


def daily_action_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_action_totals(tables.user_log(spark, data_dir))


def merchant_daily_engagements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchant_daily_engagements(tables.user_log(spark, data_dir))


def category_merchant_day_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_merchant_day_totals(tables.user_log(spark, data_dir))


def item_action_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_action_counts(tables.user_log(spark, data_dir))


def merchant_action_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchant_action_counts(tables.user_log(spark, data_dir))


def pair_conversion_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_conversion_days(tables.user_log(spark, data_dir))


def merchant_repeat_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchant_repeat_rates(tables.train_pairs(spark, data_dir))


def label_rate_by_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_rate_by_profile(tables.train_pairs(spark, data_dir), tables.user_info(spark, data_dir))


# Reference SQL (DuckDB).

DAILY_ACTION_TOTALS_SQL = "SELECT time_stamp, action_type, count(*) AS n FROM user_log GROUP BY 1, 2"

MERCHANT_DAILY_ENGAGEMENTS_SQL = """
SELECT merchant_id, time_stamp, count(*) AS n, count(DISTINCT user_id) AS users
FROM user_log WHERE time_stamp IS NOT NULL AND action_type IS NOT NULL AND action_type <> 0
GROUP BY 1, 2
"""

ITEM_ACTION_COUNTS_SQL = """
SELECT item_id,
       count(*) FILTER (WHERE action_type = 0) AS views,
       count(*) FILTER (WHERE action_type = 1) AS adds,
       count(*) FILTER (WHERE action_type = 2) AS buys,
       count(*) FILTER (WHERE action_type = 3) AS likes,
       CASE WHEN count(*) FILTER (WHERE action_type = 0) > 0
            THEN count(*) FILTER (WHERE action_type = 2) / count(*) FILTER (WHERE action_type = 0) END AS buy_per_view
FROM user_log GROUP BY item_id
"""

MERCHANT_ACTION_COUNTS_SQL = """
SELECT merchant_id,
       count(*) FILTER (WHERE action_type = 0) AS views,
       count(*) FILTER (WHERE action_type = 1) AS adds,
       count(*) FILTER (WHERE action_type = 2) AS buys,
       count(*) FILTER (WHERE action_type = 3) AS likes,
       count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (WHERE action_type = 2) AS buyers
FROM user_log GROUP BY merchant_id
"""

MERCHANT_REPEAT_RATES_SQL = """
SELECT merchant_id, count(*) AS pairs, count(*) FILTER (WHERE label = 1) AS repeaters,
       count(*) FILTER (WHERE label = 1) / count(*) AS rate
FROM (SELECT DISTINCT user_id, merchant_id, label FROM train_pairs) GROUP BY merchant_id
"""

LABEL_RATE_BY_PROFILE_SQL = """
WITH prof AS (
  SELECT user_id, age_range, gender FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY age_range NULLS LAST, gender NULLS LAST) AS rn
    FROM user_info) WHERE rn = 1),
p AS (SELECT DISTINCT user_id, merchant_id, label FROM train_pairs)
SELECT prof.age_range, prof.gender, count(*) AS pairs, count(*) FILTER (WHERE label = 1) AS positives,
       count(*) FILTER (WHERE label = 1) / count(*) AS rate
FROM p LEFT JOIN prof ON p.user_id = prof.user_id
GROUP BY 1, 2
"""

PAIR_CONVERSION_DAYS_SQL = """
WITH d AS (
  SELECT user_id, merchant_id, action_type,
         CAST(try_strptime(printf('2026%04d', time_stamp), '%Y%m%d') AS DATE) AS day
  FROM user_log),
f AS (
  SELECT user_id, merchant_id,
         min(day) FILTER (WHERE action_type = 0) AS first_view,
         min(day) FILTER (WHERE action_type = 2) AS first_buy
  FROM d WHERE day IS NOT NULL GROUP BY 1, 2)
SELECT user_id, merchant_id,
       CAST(month(first_view) * 100 + day(first_view) AS INTEGER) AS first_view_day,
       CAST(month(first_buy) * 100 + day(first_buy) AS INTEGER) AS first_buy_day,
       CAST(first_buy - first_view AS INTEGER) AS days_to_buy
FROM f WHERE first_view IS NOT NULL AND first_buy IS NOT NULL
"""

CATEGORY_MERCHANT_DAY_TOTALS_SQL = """
SELECT CAST(CASE GROUPING(cat_id, merchant_id, time_stamp) WHEN 7 THEN 0 WHEN 3 THEN 1 WHEN 1 THEN 2 ELSE 3 END AS INTEGER) AS level,
       cat_id, merchant_id, time_stamp, count(*) AS actions, count(*) FILTER (WHERE action_type = 2) AS purchases,
       count(DISTINCT user_id) FILTER (WHERE action_type = 2) AS buyers
FROM user_log GROUP BY ROLLUP (cat_id, merchant_id, time_stamp)
"""
