"""Forecasts know only the past, cover every merchant seen before, and beat last month's figures."""

from pyspark.sql import functions as F

from basketlens.plans import forecasts
from basketlens.sources import tables


def _by_key(frame):
    return {(r["month"], r["merchant_id"]): (r["purchases"], r["forecast"]) for r in frame.collect()}


def test_forecasts_beat_the_month_before(spark, sf001):
    log = tables.user_log(spark, sf001)
    found = _by_key(forecasts.purchase_forecasts(forecasts.merchant_days(log)))
    rows = log.where("time_stamp IS NOT NULL").select("merchant_id", F.floor(F.col("time_stamp") / 100).alias("m"), "action_type").collect()
    seen, bought = {}, {}
    for merchant, month, action in rows:
        seen[merchant] = min(month, seen.get(merchant, month))
        bought[month, merchant] = bought.get((month, merchant), 0) + (action == 2)
    assert set(found) == {(m, merchant) for merchant, first in seen.items() for m in range(7, 11) if first < m}
    assert all(n == bought.get(key, 0) and f >= 0 for key, (n, f) in found.items())
    for month in range(7, 11):
        keys = [key for key in found if key[0] == month]
        error = sum(abs(found[key][0] - found[key][1]) for key in keys)
        assert error < sum(abs(found[key][0] - bought.get((month - 1, key[1]), 0)) for key in keys)


def test_later_rows_change_no_forecast(spark, sf001):
    log = tables.user_log(spark, sf001)
    whole = _by_key(forecasts.purchase_forecasts(forecasts.merchant_days(log)))
    cut = _by_key(forecasts.purchase_forecasts(forecasts.merchant_days(log.where("time_stamp < 900"))))
    september = {key: f for key, (_, f) in whole.items() if key[0] <= 9}
    assert all(abs(cut[key][1] - f) < 1e-9 for key, f in september.items())


def test_forecast_by_hand(spark):
    # May: 10 purchases in 10 days; June: 40 in 20 days. July is expected to bring 3 a day, 93 in all.
    days = [(1, 501 + d, 1, 1) for d in range(10)] + [(1, 601 + d, 2, 2) for d in range(20)]
    frame = spark.createDataFrame(days, "merchant_id long, time_stamp int, actions long, purchases long")
    (row,) = forecasts.purchase_forecasts(frame, 7, 7).collect()
    assert (row["month"], row["merchant_id"], row["purchases"]) == (7, 1, 0) and abs(row["forecast"] - 93) < 1e-9
    assert forecasts.purchase_forecasts(frame.where("false")).count() == 0
