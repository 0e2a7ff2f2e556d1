"""Text forms of the sale-day rankings, and all sale-day reports in one run from the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens import schemas
from basketlens.functions.columns import pair_line, ranking_line
from basketlens.plans import demographics, feeds
from basketlens.plans.popularity import TOP_K, popular_items, popular_merchants_young, write_ranking
from basketlens.session import work_dir
from basketlens.sources import csv_io, tables


def _rankings(spark: SparkSession, data_dir: str, out_dir: str) -> list[tuple[str, str, DataFrame]]:
    log, info = tables.user_log(spark, data_dir), tables.user_info(spark, data_dir)
    out = []
    for report, key, ranking in (
        ("items", "item_id", popular_items(log)),
        ("merchants", "merchant_id", popular_merchants_young(log, info)),
    ):
        path = f"{out_dir}/{report}/table"
        ranking.write.mode("overwrite").parquet(path)
        out.append((report, key, spark.read.parquet(path)))
    return out


def _lines(spark: SparkSession, data_dir: str, name: str, make_line) -> DataFrame:
    out_dir = work_dir(spark, data_dir, name)
    parts = []
    for report, key, ranking in _rankings(spark, data_dir, out_dir):
        lines = ranking.select(F.col("rank"), make_line(F.col("rank"), F.col(key), F.col("n")).alias("line"))
        csv_io.write_ordered_text(lines, "line", "rank", f"{out_dir}/{report}/report")
        parts.append(lines.select(F.lit(report).alias("report"), "rank", "line"))
    return parts[0].unionByName(parts[1])


def ranking_report_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sale-day rankings as 'rank: id, n' lines, each written as one ordered text file."""
    return _lines(spark, data_dir, "ranking_report_lines", ranking_line)


def ranking_pair_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sale-day rankings as '(id,n)' lines, each written as one ordered text file."""
    return _lines(spark, data_dir, "ranking_pair_lines", lambda rank, key, n: pair_line(key, n))


def sale_day_reports(
    spark: SparkSession, log: DataFrame, info: DataFrame, out_dir: str, day: int = schemas.SALE_DAY, k: int = TOP_K
) -> DataFrame:
    """Both rankings and the four buyer reports of ``day``, as one table: report, key, value.

    Each report is also written as text under ``out_dir``, in place of an earlier run's: rankings
    as ordered 'rank: id, n' lines, shares as '(key,share)' lines, counts as 'key,n' lines. Log
    rows without the id that a ranking goes by don't count in it.
    """
    rankings = {
        "items": ("item_id", popular_items(log.where("item_id IS NOT NULL"), day, k)),
        "merchants": ("merchant_id", popular_merchants_young(log.where("merchant_id IS NOT NULL"), info, day, k=k)),
    }
    rows = [
        write_ranking(spark, ranking, key, f"{out_dir}/{report}").select(F.lit(report), key, F.col("n").cast("double"))
        for report, (key, ranking) in rankings.items()
    ]
    profiles_dir = f"{out_dir}/buyer_profiles"
    demographics.buyer_profiles(log, info, day).write.mode("overwrite").parquet(profiles_dir)
    profiles = spark.read.parquet(profiles_dir)
    for name, key in (("gender", "gender"), ("age", "age_range")):
        shares, counts = demographics.profile_shares(profiles, key), demographics.profile_counts(profiles, key)
        demographics.write_share_report(shares, key, f"{out_dir}/{name}_shares/report")
        demographics.write_count_report(counts, key, f"{out_dir}/{name}_counts/report")
        rows.append(shares.select(F.lit(f"{name}_shares"), key, "share"))
        rows.append(counts.select(F.lit(f"{name}_counts"), key, F.col("n").cast("double")))
    found = rows[0]
    for more in rows[1:]:
        found = found.union(more)
    return found.toDF("report", "key", "value").withColumn("key", F.col("key").cast("long"))


def sale_day_reports_from_feeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both raw feeds, set their rejected lines apart, and make all sale-day reports."""
    out = work_dir(spark, data_dir, "sale_day_reports_from_feeds")
    log = feeds.ingest(spark, tables.log_lines(spark, data_dir), feeds.LOG_LAYOUT, f"{out}/log")
    info = feeds.ingest(spark, tables.info_lines(spark, data_dir), feeds.PROFILE_LAYOUT, f"{out}/profiles")
    return sale_day_reports(spark, log, info, f"{out}/reports")


# Reference SQL (DuckDB), built on the ranking SQL.


def _lines_sql(fmt_items: str, fmt_merchants: str) -> str:
    from basketlens.plans.popularity import POPULAR_ITEMS_DAY_SQL, POPULAR_MERCHANTS_YOUNG_SQL

    return f"""
SELECT 'items' AS report, rank, {fmt_items} AS line FROM ({POPULAR_ITEMS_DAY_SQL})
UNION ALL
SELECT 'merchants', rank, {fmt_merchants} FROM ({POPULAR_MERCHANTS_YOUNG_SQL})
"""


RANKING_REPORT_LINES_SQL = _lines_sql(
    "CAST(rank AS VARCHAR) || ': ' || CAST(item_id AS VARCHAR) || ', ' || CAST(n AS VARCHAR)",
    "CAST(rank AS VARCHAR) || ': ' || CAST(merchant_id AS VARCHAR) || ', ' || CAST(n AS VARCHAR)",
)

RANKING_PAIR_LINES_SQL = _lines_sql(
    "'(' || CAST(item_id AS VARCHAR) || ',' || CAST(n AS VARCHAR) || ')'",
    "'(' || CAST(merchant_id AS VARCHAR) || ',' || CAST(n AS VARCHAR) || ')'",
)


def _sale_day_reports_sql() -> str:
    from basketlens.plans import demographics as dem
    from basketlens.plans.popularity import POPULAR_ITEMS_DAY_SQL, POPULAR_MERCHANTS_YOUNG_SQL

    reports = (
        ("items", "item_id", "n", POPULAR_ITEMS_DAY_SQL, "item_id IS NOT NULL"),
        ("merchants", "merchant_id", "n", POPULAR_MERCHANTS_YOUNG_SQL, "merchant_id IS NOT NULL"),
        ("gender_shares", "gender", "share", dem.BUYER_GENDER_SHARES_SQL, "true"),
        ("age_shares", "age_range", "share", dem.BUYER_AGE_SHARES_SQL, "true"),
        ("gender_counts", "gender", "n", dem.BUYER_GENDER_COUNTS_SQL, "true"),
        ("age_counts", "age_range", "n", dem.BUYER_AGE_COUNTS_SQL, "true"),
    )
    parts = [
        f"""SELECT '{report}' AS report, CAST({key} AS BIGINT) AS key, CAST({value} AS DOUBLE) AS value FROM (
WITH user_log AS (SELECT * FROM parsed_log WHERE {rows}), user_info AS (SELECT * FROM parsed_info)
SELECT * FROM ({sql}))"""
        for report, key, value, sql, rows in reports
    ]
    parsed = f"WITH parsed_log AS ({feeds.PARSE_LOG_LINES_SQL}), parsed_info AS ({feeds.PARSE_PROFILE_LINES_SQL})"
    return parsed + "\n" + "\nUNION ALL\n".join(parts)


SALE_DAY_REPORTS_FROM_FEEDS_SQL = _sale_day_reports_sql()
