"""Column helpers against plain Python."""

import datetime

from pyspark.sql import functions as F

from basketlens.functions.columns import season_date, utc_epoch_day


def _python_day(t):
    if t < 0:
        return None
    try:
        return datetime.date(2026, t // 100, t % 100)
    except ValueError:
        return None


def test_season_date_matches_calendar(spark):
    values = list(range(-150, 1450)) + [2**31 - 1, -(2**31), 99999, 12345, 229, 230, 1231]
    df = spark.createDataFrame([(v,) for v in values], "t int")
    got = {r[0]: r[1] for r in df.select("t", season_date(F.col("t"))).collect()}
    assert all(got[t] == _python_day(t) for t in values)


def test_utc_epoch_day_ignores_session_zone(spark):
    df = spark.createDataFrame([(datetime.datetime(2026, 11, 11, 23, 30),)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        local = df.select(utc_epoch_day(F.col("ts")).alias("d")).first()["d"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = df.select(utc_epoch_day(F.col("ts")).alias("d")).first()["d"]
    assert local == utc
