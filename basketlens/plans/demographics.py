"""Buyer demographics: who bought on a day, by gender and by age band.

Buyers are a distinct user list (a partial aggregate), joined to the profile
table with a semi join on ``user_id``. The share reports divide group counts by
their total with a window over the already aggregated rows, whose number is the
number of distinct codes, not the number of buyers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens import schemas
from basketlens.functions.columns import csv_key_line, shortest_double_text
from basketlens.operators.filters import fill_age, fill_gender, on_day, with_action
from basketlens.session import work_dir
from basketlens.sources import csv_io, tables


def _count(name: str = "n"):
    return F.count(F.lit(1)).cast("long").alias(name)


def buyers_on_day(log: DataFrame, day: int = schemas.SALE_DAY) -> DataFrame:
    """Distinct users with a purchase on ``day`` and their purchase row count."""
    return with_action(on_day(log, day), schemas.BUY).groupBy("user_id").agg(_count("buy_rows"))


def buyer_profiles(log: DataFrame, info: DataFrame, day: int = schemas.SALE_DAY) -> DataFrame:
    """Profile rows of the day's buyers, as stored; buyers without a profile drop out."""
    buyers = buyers_on_day(log, day).select("user_id")
    return info.join(buyers, "user_id", "left_semi").select("user_id", "age_range", "gender")


def buyers_without_profile(log: DataFrame, info: DataFrame, day: int = schemas.SALE_DAY) -> DataFrame:
    """The day's buyers with no profile row at all."""
    return buyers_on_day(log, day).join(info.select("user_id"), "user_id", "left_anti")


def profile_shares(profiles: DataFrame, key: str) -> DataFrame:
    """Share of the profiles per ``gender`` or ``age_range``, NULL merged into its unknown code."""
    counts = profile_counts(fill_age(fill_gender(profiles)), key)
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(F.col(key), (F.col("n").cast("double") / total.cast("double")).alias("share"))


def profile_counts(profiles: DataFrame, key: str) -> DataFrame:
    """Number of profiles per recorded ``gender`` or ``age_range``; NULL is its own group."""
    return profiles.groupBy(key).agg(_count())


def buyer_gender_shares(log: DataFrame, info: DataFrame, day: int = schemas.SALE_DAY) -> DataFrame:
    """Share of profiled buyers per gender, NULL merged into the unknown code 2."""
    return profile_shares(buyer_profiles(log, info, day), "gender")


def buyer_age_shares(log: DataFrame, info: DataFrame, day: int = schemas.SALE_DAY) -> DataFrame:
    """Share of profiled buyers per age band, NULL merged into the unknown band 0."""
    return profile_shares(buyer_profiles(log, info, day), "age_range")


def buyer_age_counts(log: DataFrame, info: DataFrame, day: int = schemas.SALE_DAY) -> DataFrame:
    """Profiled buyers per recorded age band; NULL is its own group."""
    return profile_counts(buyer_profiles(log, info, day), "age_range")


def buyer_gender_counts(log: DataFrame, info: DataFrame, day: int = schemas.SALE_DAY) -> DataFrame:
    """Profiled buyers per recorded gender; NULL is its own group."""
    return profile_counts(buyer_profiles(log, info, day), "gender")


def buyer_age_gender_counts(log: DataFrame, info: DataFrame, day: int = schemas.SALE_DAY) -> DataFrame:
    """Profiled buyers per (age band, gender), NULLs as their own values."""
    return buyer_profiles(log, info, day).groupBy("age_range", "gender").agg(_count())


def daily_buyers_by_gender(log: DataFrame, info: DataFrame) -> DataFrame:
    """For every day, profiled buyers per recorded gender.

    Each (day, buyer) pair is formed once by a partial aggregate before the join,
    so a user buying many times a day joins once.
    """
    buyers = (
        with_action(log.where(F.col("time_stamp").isNotNull()), schemas.BUY)
        .select("time_stamp", "user_id")
        .distinct()
    )
    joined = buyers.join(info.select("user_id", "gender"), "user_id", "inner")
    return joined.groupBy("time_stamp", "gender").agg(_count())


def share_lines(shares: DataFrame, key: str) -> DataFrame:
    """'(key,share)' lines with their position by share descending, then key."""
    w = Window.orderBy(F.col("share").desc(), F.col(key).asc())
    return shares.select(
        F.col(key).alias("key"),
        F.row_number().over(w).cast("long").alias("position"),
        F.concat(F.lit("("), F.col(key).cast("string"), F.lit(","), shortest_double_text(F.col("share")), F.lit(")")).alias(
            "line"
        ),
    )


def count_lines(counts: DataFrame, key: str) -> DataFrame:
    """'key,n' lines, a NULL key written as two double-quote characters."""
    return counts.select(F.col(key).alias("key"), csv_key_line(F.col(key), F.col("n")).alias("line"))


def write_share_report(shares: DataFrame, key: str, path: str) -> None:
    """One text file of '(key,share)' lines, largest share first."""
    csv_io.write_ordered_text(share_lines(shares, key), "line", "position", path)


def write_count_report(counts: DataFrame, key: str, path: str) -> None:
    """An output folder of 'key,n' lines, NULL key written as ""."""
    csv_io.write_headless_csv(counts.select(key, "n"), path, null_text='""')


# Jobs over a folder of tables.


def _log_info(spark: SparkSession, data_dir: str, source_format: str = tables.PARQUET):
    return tables.user_log(spark, data_dir, source_format), tables.user_info(spark, data_dir, source_format)


def buyers_on_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyers_on_day(tables.user_log(spark, data_dir))


def buyer_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyer_profiles(*_log_info(spark, data_dir))


def buyers_without_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyers_without_profile(*_log_info(spark, data_dir))


def _stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def buyer_gender_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender shares, stored and written as '(gender,share)' lines."""
    out = work_dir(spark, data_dir, "buyer_gender_shares")
    shares = _stored(spark, buyer_gender_shares(*_log_info(spark, data_dir)), f"{out}/table")
    write_share_report(shares, "gender", f"{out}/report")
    return shares


def buyer_age_shares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age-band shares, stored and written as '(age_range,share)' lines."""
    out = work_dir(spark, data_dir, "buyer_age_shares")
    shares = _stored(spark, buyer_age_shares(*_log_info(spark, data_dir)), f"{out}/table")
    write_share_report(shares, "age_range", f"{out}/report")
    return shares


def buyer_age_gender_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return buyer_age_gender_counts(*_log_info(spark, data_dir))


def daily_buyers_by_gender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_buyers_by_gender(*_log_info(spark, data_dir))


def _stored_counts(spark: SparkSession, counts: DataFrame, key: str, out_dir: str) -> DataFrame:
    stored = _stored(spark, counts, f"{out_dir}/table")
    write_count_report(stored, key, f"{out_dir}/report")
    return stored


def buyer_age_counts_job(spark: SparkSession, data_dir: str, source_format: str = tables.PARQUET) -> DataFrame:
    """Buyers per age band, stored and written as 'age_range,n' lines."""
    counts = buyer_age_counts(*_log_info(spark, data_dir, source_format))
    return _stored_counts(spark, counts, "age_range", work_dir(spark, data_dir, "buyer_age_counts"))


def buyer_gender_counts_job(spark: SparkSession, data_dir: str, source_format: str = tables.PARQUET) -> DataFrame:
    """Buyers per gender, stored and written as 'gender,n' lines."""
    counts = buyer_gender_counts(*_log_info(spark, data_dir, source_format))
    return _stored_counts(spark, counts, "gender", work_dir(spark, data_dir, "buyer_gender_counts"))


def share_pair_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both share reports as '(key,share)' lines, each also written as a text file."""
    log, info = _log_info(spark, data_dir)
    out = work_dir(spark, data_dir, "share_pair_lines")
    parts = []
    for report, key, shares in (
        ("gender", "gender", buyer_gender_shares(log, info)),
        ("age", "age_range", buyer_age_shares(log, info)),
    ):
        lines = _stored(spark, share_lines(shares, key), f"{out}/{report}/table")
        csv_io.write_ordered_text(lines, "line", "position", f"{out}/{report}/report")
        parts.append(lines.select(F.lit(report).alias("report"), "key", "position", "line"))
    return parts[0].unionByName(parts[1])


def buyer_counts_csv_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both count reports as 'key,n' lines, each written to its own folder."""
    log, info = _log_info(spark, data_dir)
    out = work_dir(spark, data_dir, "buyer_counts_csv_lines")
    parts = []
    for report, key in (("age", "age_range"), ("gender", "gender")):
        counts = _stored(spark, buyer_profiles(log, info).groupBy(key).agg(_count()), f"{out}/{report}/table")
        write_count_report(counts, key, f"{out}/{report}/report")
        parts.append(count_lines(counts, key).select(F.lit(report).alias("report"), "key", "line"))
    return parts[0].unionByName(parts[1])


# Reference SQL (DuckDB).

BUYERS_ON_DAY_SQL = """
SELECT user_id, count(*) AS buy_rows FROM user_log
WHERE time_stamp = 1111 AND action_type = 2 GROUP BY user_id
"""

_BUYER_PROFILES = """
SELECT i.user_id, i.age_range, i.gender FROM user_info i
WHERE i.user_id IN (SELECT user_id FROM user_log WHERE time_stamp = 1111 AND action_type = 2)
"""

BUYER_PROFILES_SQL = _BUYER_PROFILES

BUYERS_WITHOUT_PROFILE_SQL = f"""
SELECT user_id, buy_rows FROM ({BUYERS_ON_DAY_SQL}) b
WHERE user_id NOT IN (SELECT user_id FROM user_info)
"""

BUYER_GENDER_SHARES_SQL = f"""
SELECT coalesce(gender, 2) AS gender, count(*) / sum(count(*)) OVER () AS share
FROM ({_BUYER_PROFILES}) GROUP BY 1
"""

BUYER_AGE_SHARES_SQL = f"""
SELECT coalesce(age_range, 0) AS age_range, count(*) / sum(count(*)) OVER () AS share
FROM ({_BUYER_PROFILES}) GROUP BY 1
"""

BUYER_AGE_COUNTS_SQL = f"SELECT age_range, count(*) AS n FROM ({_BUYER_PROFILES}) GROUP BY 1"

BUYER_GENDER_COUNTS_SQL = f"SELECT gender, count(*) AS n FROM ({_BUYER_PROFILES}) GROUP BY 1"

BUYER_AGE_GENDER_COUNTS_SQL = f"SELECT age_range, gender, count(*) AS n FROM ({_BUYER_PROFILES}) GROUP BY 1, 2"

DAILY_BUYERS_BY_GENDER_SQL = """
SELECT b.time_stamp, i.gender, count(*) AS n
FROM (SELECT DISTINCT time_stamp, user_id FROM user_log WHERE action_type = 2 AND time_stamp IS NOT NULL) b
JOIN user_info i ON i.user_id = b.user_id
GROUP BY 1, 2
"""

DAILY_BUYERS_SQL = """
SELECT time_stamp, count(DISTINCT user_id) AS buyers FROM user_log
WHERE action_type = 2 AND time_stamp IS NOT NULL GROUP BY time_stamp
"""

BUYER_COUNTS_CSV_LINES_SQL = f"""
SELECT 'age' AS report, age_range AS key, coalesce(CAST(age_range AS VARCHAR), '""') || ',' || CAST(n AS VARCHAR) AS line
FROM ({BUYER_AGE_COUNTS_SQL})
UNION ALL
SELECT 'gender', gender, coalesce(CAST(gender AS VARCHAR), '""') || ',' || CAST(n AS VARCHAR)
FROM ({BUYER_GENDER_COUNTS_SQL})
"""

SHARE_PAIR_LINES_SQL = f"""
WITH g AS ({BUYER_GENDER_SHARES_SQL}), a AS ({BUYER_AGE_SHARES_SQL})
SELECT 'gender' AS report, gender AS key,
       CAST(row_number() OVER (ORDER BY share DESC, gender) AS BIGINT) AS position,
       '(' || CAST(gender AS VARCHAR) || ',' || CAST(share AS VARCHAR) || ')' AS line
FROM g
UNION ALL
SELECT 'age', age_range,
       CAST(row_number() OVER (ORDER BY share DESC, age_range) AS BIGINT),
       '(' || CAST(age_range AS VARCHAR) || ',' || CAST(share AS VARCHAR) || ')'
FROM a
"""
