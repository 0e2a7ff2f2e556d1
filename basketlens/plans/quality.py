"""Data-quality checks of the action log and profiles, and the day-partitioned log copy.

The log report folds every metric into one plan: rows are first grouped on all
eight columns (so exact copies collapse into one row with a copy count, and the
hottest duplicated row costs one row per map task), then a single global
aggregate weighs each group by its copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens import schemas
from basketlens.functions.columns import season_epoch_day, utc_epoch_day
from basketlens.operators import profiles
from basketlens.session import work_dir
from basketlens.sources import tables

LOG_COLUMNS = [f.name for f in schemas.USER_LOG.fields]
SEASON_FIRST_DAY, SEASON_LAST_DAY = 511, 1112

QUALITY_METRICS = (
    ["rows", "exact_repeats"]
    + [f"null_{c}" for c in LOG_COLUMNS]
    + ["unknown_action", "bad_day", "late_rows"]
)


def distinct_rows(log: DataFrame) -> DataFrame:
    """Distinct log rows (NULL equal to NULL) with their number of copies."""
    return log.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).cast("long").alias("copies"))


def duplicate_rows(log: DataFrame) -> DataFrame:
    """Log rows that occur two or more times, with every column equal."""
    return distinct_rows(log).where(F.col("copies") >= 2)


def _delay_days(log_day: F.Column, arrived_at: F.Column) -> F.Column:
    """Whole days from the action day (days since 1970) to the UTC date of arrival."""
    return (utc_epoch_day(arrived_at) - log_day).cast("int")


def quality_report(log: DataFrame) -> DataFrame:
    """One (metric, value) row per check; every value is a count of log rows."""
    grouped = distinct_rows(log)
    copies = F.col("copies")
    day = season_epoch_day(F.col("time_stamp"))
    good_day = day.isNotNull() & F.col("time_stamp").between(SEASON_FIRST_DAY, SEASON_LAST_DAY)

    def weighted(cond: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, copies)), F.lit(0)).cast("long")

    sums = [F.coalesce(F.sum(copies), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum(copies - 1), F.lit(0)).cast("long").alias("exact_repeats")]
    sums += [weighted(F.col(c).isNull()).alias(f"null_{c}") for c in LOG_COLUMNS]
    sums += [
        weighted(F.col("action_type").isNotNull() & ~F.col("action_type").between(0, 3)).alias("unknown_action"),
        weighted(F.col("time_stamp").isNotNull() & ~good_day).alias("bad_day"),
        weighted(good_day & (_delay_days(day, F.col("arrived_at")) >= 1)).alias("late_rows"),
    ]
    wide = grouped.agg(*sums)
    pairs = ", ".join(f"'{m}', `{m}`" for m in QUALITY_METRICS)
    return wide.selectExpr(f"stack({len(QUALITY_METRICS)}, {pairs}) AS (metric, value)")


def late_arrivals_by_day(log: DataFrame) -> DataFrame:
    """Per real calendar day: rows, rows that arrived on a later UTC date, and the largest delay."""
    day = season_epoch_day(F.col("time_stamp"))
    dated = log.select("time_stamp", _delay_days(day, F.col("arrived_at")).alias("delay")).where(day.isNotNull())
    return dated.groupBy("time_stamp").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count(F.when(F.col("delay") >= 1, True)).cast("long").alias("late_rows"),
        F.max("delay").cast("int").alias("max_delay_days"),
    )


def train_pairs_without_activity(pairs: DataFrame, log: DataFrame) -> DataFrame:
    """Labelled pairs with no log row at all, and whether the user acts elsewhere."""
    spine = pairs.groupBy("user_id", "merchant_id").agg(F.max("label").alias("label"))
    active_pairs = log.select("user_id", "merchant_id").distinct()
    idle = spine.join(active_pairs, ["user_id", "merchant_id"], "left_anti")
    # Active users come from the distinct pairs, so the log is scanned once.
    active_users = active_pairs.select("user_id").distinct().withColumn("user_active", F.lit(True))
    return idle.join(active_users, "user_id", "left").select(
        "user_id", "merchant_id", "label", F.coalesce(F.col("user_active"), F.lit(False)).alias("user_active")
    )


def write_day_partitioned(log: DataFrame, path: str, target_partitions: int | None = None) -> None:
    """Overwrite ``path`` with the log laid out in one folder per ``time_stamp``.

    Rows are range-partitioned on (day, row hash) before the write: the sampled
    ranges split a large day such as the sale day over many tasks and put small
    days together, so files stay even-sized and each task writes one or two day
    folders. The hash is a pure function of the row, so a re-run task after an
    executor loss writes the same rows. NULL days get a folder of their own.
    """
    spread = F.xxhash64(*[F.col(c) for c in LOG_COLUMNS])
    n = target_partitions or log.sparkSession.conf.get("spark.sql.shuffle.partitions")
    laid_out = log.repartitionByRange(int(n), F.col("time_stamp"), spread)
    (
        laid_out.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("time_stamp")
        .parquet(path)
    )


def read_day_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """The day-partitioned log with its original columns and types; day filters prune folders."""
    return spark.read.schema(schemas.USER_LOG).parquet(path).select(*LOG_COLUMNS)


# Jobs over a folder of Parquet tables.


def write_quality_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Overwrite ``out``, by default a folder next to the log, with the log's quality report."""
    out = out or f"{data_dir.rstrip('/')}/log_quality_report"
    quality_report(tables.user_log(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def log_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality report, written under the work folder, as the log's own may be read-only."""
    return write_quality_report(spark, data_dir, work_dir(spark, data_dir, "log_quality_report"))


def duplicate_log_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_rows(tables.user_log(spark, data_dir))


def late_arrivals_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrivals_by_day(tables.user_log(spark, data_dir))


def profile_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.conflicts(tables.user_info(spark, data_dir))


def profiles_one_per_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.one_per_user(tables.user_info(spark, data_dir))


def profiles_filled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.filled(tables.user_info(spark, data_dir))


def train_pairs_without_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_pairs_without_activity(tables.train_pairs(spark, data_dir), tables.user_log(spark, data_dir))


def log_day_partitioned_copy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the log into a day-partitioned table and read it back."""
    path = work_dir(spark, data_dir, "user_log_by_day")
    write_day_partitioned(tables.user_log(spark, data_dir), path)
    return read_day_partitioned(spark, path)


# Reference SQL (DuckDB).

_REAL_DAY = "try_strptime(printf('2026%04d', time_stamp), '%Y%m%d')"
_UTC_DAY = "CAST(timezone('UTC', arrived_at) AS DATE)"

LOG_QUALITY_REPORT_SQL = f"""
WITH x AS (
  SELECT *, {_REAL_DAY} IS NOT NULL AND time_stamp BETWEEN 511 AND 1112 AS good_day,
         CAST({_REAL_DAY} AS DATE) AS d
  FROM user_log),
s AS (
  SELECT count(*) AS rows,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_log)) AS exact_repeats,
         count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
         count(*) FILTER (WHERE item_id IS NULL) AS null_item_id,
         count(*) FILTER (WHERE cat_id IS NULL) AS null_cat_id,
         count(*) FILTER (WHERE merchant_id IS NULL) AS null_merchant_id,
         count(*) FILTER (WHERE brand_id IS NULL) AS null_brand_id,
         count(*) FILTER (WHERE time_stamp IS NULL) AS null_time_stamp,
         count(*) FILTER (WHERE action_type IS NULL) AS null_action_type,
         count(*) FILTER (WHERE arrived_at IS NULL) AS null_arrived_at,
         count(*) FILTER (WHERE action_type NOT BETWEEN 0 AND 3) AS unknown_action,
         count(*) FILTER (WHERE time_stamp IS NOT NULL AND NOT good_day) AS bad_day,
         count(*) FILTER (WHERE good_day AND {_UTC_DAY} > d) AS late_rows
  FROM x)
SELECT metric, CAST(value AS BIGINT) AS value FROM s
UNPIVOT (value FOR metric IN (rows, exact_repeats, null_user_id, null_item_id, null_cat_id, null_merchant_id,
         null_brand_id, null_time_stamp, null_action_type, null_arrived_at, unknown_action, bad_day, late_rows))
"""

DUPLICATE_LOG_ROWS_SQL = """
SELECT user_id, item_id, cat_id, merchant_id, brand_id, time_stamp, action_type, arrived_at, count(*) AS copies
FROM user_log GROUP BY ALL HAVING count(*) >= 2
"""

LATE_ARRIVALS_BY_DAY_SQL = f"""
SELECT time_stamp, count(*) AS rows,
       count(*) FILTER (WHERE delay >= 1) AS late_rows,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM (SELECT time_stamp, {_UTC_DAY} - CAST({_REAL_DAY} AS DATE) AS delay
      FROM user_log WHERE {_REAL_DAY} IS NOT NULL)
GROUP BY time_stamp
"""

PROFILE_CONFLICTS_SQL = """
SELECT user_id, count(*) AS rows,
       count(DISTINCT (coalesce(CAST(age_range AS VARCHAR), '~'), coalesce(CAST(gender AS VARCHAR), '~'))) AS variants,
       count(DISTINCT (coalesce(CAST(age_range AS VARCHAR), '~'), coalesce(CAST(gender AS VARCHAR), '~'))) > 1
         AS conflicting
FROM user_info GROUP BY user_id HAVING count(*) >= 2
"""

PROFILES_ONE_PER_USER_SQL = """
SELECT user_id, age_range, gender, rows FROM (
  SELECT user_id, age_range, gender, count(*) OVER (PARTITION BY user_id) AS rows,
         row_number() OVER (PARTITION BY user_id ORDER BY age_range ASC NULLS LAST, gender ASC NULLS LAST) AS rn
  FROM user_info)
WHERE rn = 1
"""

PROFILES_FILLED_SQL = """
SELECT user_id, coalesce(age_range, 0) AS age_range, coalesce(gender, 2) AS gender FROM user_info
"""

TRAIN_PAIRS_WITHOUT_ACTIVITY_SQL = """
SELECT p.user_id, p.merchant_id, max(p.label) AS label,
       EXISTS (SELECT 1 FROM user_log l WHERE l.user_id = p.user_id) AS user_active
FROM train_pairs p
WHERE NOT EXISTS (SELECT 1 FROM user_log l WHERE l.user_id = p.user_id AND l.merchant_id = p.merchant_id)
GROUP BY p.user_id, p.merchant_id
"""

LOG_DAY_PARTITIONED_COPY_SQL = "SELECT * FROM user_log"
