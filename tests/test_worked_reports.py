"""Reports whose expected rows were worked out by hand from a small log.

All rows are made up for the tests.
"""

import datetime as dt

import pytest

from basketlens import schemas
from basketlens.plans import activity, popularity, quality

from .helpers import assert_same_rows

# user_id, item_id, merchant_id, time_stamp, action_type, arrival (month, day)
ACTIONS = [
    (1, 10, 100, 1111, 0, (11, 11)),
    (1, 10, 100, 1111, 2, (11, 12)),
    (1, 10, 100, 1111, 2, (11, 12)),  # a repeated row
    (2, 10, 100, 1111, 2, (11, 14)),
    (2, 11, 100, 1111, 3, (11, 11)),
    (3, 11, 200, 1111, 1, (11, 10)),  # arrives before its day
    (3, 12, 200, 511, None, (5, 11)),
    (1, 12, 200, 230, 2, (3, 2)),  # no such day
    (4, 13, 100, None, 2, (11, 11)),
    (4, 12, 100, 1111, 9, (11, 11)),  # unknown code
    (5, 10, 100, 511, 0, (5, 12)),
    (5, 10, 100, 601, 2, (6, 1)),
]
# User 1 has two rows of one age band; user 3 has no profile.
PROFILES = [(1, 3, 0), (1, 3, 1), (2, None, 1), (2, 5, 1), (4, 3, None), (5, 1, 0)]
PAIRS = [(1, 100, 1), (1, 300, 0), (6, 100, 1), (6, 100, 1), (3, 100, 0), (2, 100, 1)]


@pytest.fixture(scope="module")
def log(spark):
    rows = [(u, i, 1, m, 1, day, action, dt.datetime(2026, *arrival, 12)) for u, i, m, day, action, arrival in ACTIONS]
    return spark.createDataFrame(rows, schemas.USER_LOG)


@pytest.fixture(scope="module")
def info(spark):
    return spark.createDataFrame(PROFILES, schemas.USER_INFO)


@pytest.fixture(scope="module")
def pairs(spark):
    return spark.createDataFrame(PAIRS, schemas.TRAIN_PAIRS)


def _check(report, columns, want):
    assert report.columns == columns.split()
    assert_same_rows(map(tuple, report.collect()), want)


def test_item_funnel(log):
    want = [(10, 2, 0, 4, 0, 2.0), (11, 0, 1, 0, 1, None), (12, 0, 0, 1, 0, None), (13, 0, 0, 1, 0, None)]
    _check(activity.item_action_counts(log), "item_id views adds buys likes buy_per_view", want)


def test_merchant_funnel(log):
    want = [(100, 2, 0, 5, 1, 4, 4), (200, 0, 1, 1, 0, 2, 1)]
    _check(activity.merchant_action_counts(log), "merchant_id views adds buys likes users buyers", want)


def test_merchant_days(log):
    want = [(100, 1111, 5, 3), (100, 601, 1, 1), (200, 1111, 1, 1), (200, 230, 1, 1)]
    _check(activity.merchant_daily_engagements(log), "merchant_id time_stamp n users", want)


def test_late_arrivals(log):
    want = [(1111, 7, 3, 3), (511, 2, 1, 1), (601, 1, 0, 0)]
    _check(quality.late_arrivals_by_day(log), "time_stamp rows late_rows max_delay_days", want)


def test_items_by_age_band(log, info):
    # Items 10 and 11 tie for user 2, who belongs to two bands.
    want = [(3, 1, 10, 2), (3, 2, 12, 1), (None, 1, 10, 1), (None, 2, 11, 1), (5, 1, 10, 1), (5, 2, 11, 1)]
    columns = "age_range rank item_id n"
    _check(popularity.popular_items_by_age_band(log, info), columns, want)
    _check(popularity.popular_items_by_age_band(log, info, k=1), columns, [r for r in want if r[1] == 1])


def test_merchants_by_gender(log, info):
    want = [(0, 1, 100, 2), (1, 1, 100, 4), (None, 1, 100, 1)]
    _check(popularity.popular_merchants_by_gender(log, info), "gender rank merchant_id n", want)


def test_items_within_merchants(log):
    want = [(100, 1, 10, 3), (100, 2, 11, 1), (100, 3, 12, 1), (200, 1, 11, 1)]
    _check(popularity.merchant_top_items(log), "merchant_id rank item_id n", want)


def test_days_from_view_to_purchase(log):
    want = [(1, 100, 1111, 1111, 0), (5, 100, 511, 601, 21)]
    _check(activity.pair_conversion_days(log), "user_id merchant_id first_view_day first_buy_day days_to_buy", want)


def test_pairs_without_activity(log, pairs):
    want = [(1, 300, 0, True), (3, 100, 0, True), (6, 100, 1, False)]
    _check(quality.train_pairs_without_activity(pairs, log), "user_id merchant_id label user_active", want)


def test_label_rates(info, pairs):
    want = [(3, 0, 2, 1, 0.5), (5, 1, 1, 1, 1.0), (None, None, 2, 1, 0.5)]
    _check(activity.label_rate_by_profile(pairs, info), "age_range gender pairs positives rate", want)
