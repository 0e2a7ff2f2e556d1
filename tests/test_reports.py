"""Reports, quality checks and activity tables against reference SQL in DuckDB."""

import pytest

from basketlens.plans import activity, cohorts, demographics, popularity, quality, reports
from basketlens.session import work_dir
from basketlens.sources import tables

from .helpers import assert_matches_sql, duck

LOG_QUERIES = [
    (popularity.day_engagements, popularity.DAY_ENGAGEMENTS_SQL),
    (popularity.item_engagement_counts, popularity.ITEM_ENGAGEMENT_COUNTS_SQL),
    (popularity.popular_items, popularity.POPULAR_ITEMS_DAY_SQL),
    (popularity.popular_items_every_day, popularity.POPULAR_ITEMS_EVERY_DAY_SQL),
    (popularity.popular_items_per_category, popularity.POPULAR_ITEMS_PER_CATEGORY_SQL),
    (popularity.merchant_top_items, popularity.MERCHANT_TOP_ITEMS_SQL),
    (activity.pair_conversion_days, activity.PAIR_CONVERSION_DAYS_SQL),
    (demographics.buyers_on_day, demographics.BUYERS_ON_DAY_SQL),
    (quality.quality_report, quality.LOG_QUALITY_REPORT_SQL),
    (quality.duplicate_rows, quality.DUPLICATE_LOG_ROWS_SQL),
    (quality.late_arrivals_by_day, quality.LATE_ARRIVALS_BY_DAY_SQL),
    (activity.daily_action_totals, activity.DAILY_ACTION_TOTALS_SQL),
    (activity.merchant_daily_engagements, activity.MERCHANT_DAILY_ENGAGEMENTS_SQL),
    (activity.category_merchant_day_totals, activity.CATEGORY_MERCHANT_DAY_TOTALS_SQL),
    (cohorts.buyer_month_cohorts, cohorts.BUYER_MONTH_COHORTS_SQL),
    (activity.item_action_counts, activity.ITEM_ACTION_COUNTS_SQL),
    (activity.merchant_action_counts, activity.MERCHANT_ACTION_COUNTS_SQL),
]

LOG_INFO_QUERIES = [
    (popularity.merchant_engagement_counts_young, popularity.MERCHANT_ENGAGEMENT_COUNTS_YOUNG_SQL),
    (popularity.popular_merchants_young, popularity.POPULAR_MERCHANTS_YOUNG_SQL),
    (popularity.popular_items_by_age_band, popularity.POPULAR_ITEMS_BY_AGE_BAND_SQL),
    (popularity.popular_merchants_by_gender, popularity.POPULAR_MERCHANTS_BY_GENDER_SQL),
    (demographics.buyer_profiles, demographics.BUYER_PROFILES_SQL),
    (demographics.buyers_without_profile, demographics.BUYERS_WITHOUT_PROFILE_SQL),
    (demographics.buyer_gender_shares, demographics.BUYER_GENDER_SHARES_SQL),
    (demographics.buyer_age_shares, demographics.BUYER_AGE_SHARES_SQL),
    (demographics.buyer_age_counts, demographics.BUYER_AGE_COUNTS_SQL),
    (demographics.buyer_gender_counts, demographics.BUYER_GENDER_COUNTS_SQL),
    (demographics.buyer_age_gender_counts, demographics.BUYER_AGE_GENDER_COUNTS_SQL),
    (demographics.daily_buyers_by_gender, demographics.DAILY_BUYERS_BY_GENDER_SQL),
]


@pytest.fixture(params=["sf001", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("fn,sql", LOG_QUERIES, ids=[f.__name__ for f, _ in LOG_QUERIES])
def test_log_reports_match_sql(spark, data, fn, sql):
    assert_matches_sql(fn(tables.user_log(spark, data)), duck(data), sql)


@pytest.mark.parametrize("fn,sql", LOG_INFO_QUERIES, ids=[f.__name__ for f, _ in LOG_INFO_QUERIES])
def test_profile_reports_match_sql(spark, data, fn, sql):
    out = fn(tables.user_log(spark, data), tables.user_info(spark, data))
    assert_matches_sql(out, duck(data), sql)


def test_profile_tables_match_sql(spark, data):
    from basketlens.operators import profiles

    info = tables.user_info(spark, data)
    con = duck(data)
    assert_matches_sql(profiles.one_per_user(info), con, quality.PROFILES_ONE_PER_USER_SQL)
    assert_matches_sql(profiles.filled(info), con, quality.PROFILES_FILLED_SQL)
    assert_matches_sql(profiles.conflicts(info), con, quality.PROFILE_CONFLICTS_SQL)
    assert_matches_sql(popularity.age_cohort(info), con, popularity.YOUNG_COHORT_SQL)


def test_label_tables_match_sql(spark, data):
    con = duck(data)
    pairs, info, log = tables.train_pairs(spark, data), tables.user_info(spark, data), tables.user_log(spark, data)
    assert_matches_sql(activity.merchant_repeat_rates(pairs), con, activity.MERCHANT_REPEAT_RATES_SQL)
    assert_matches_sql(activity.label_rate_by_profile(pairs, info), con, activity.LABEL_RATE_BY_PROFILE_SQL)
    assert_matches_sql(
        quality.train_pairs_without_activity(pairs, log), con, quality.TRAIN_PAIRS_WITHOUT_ACTIVITY_SQL
    )


def test_ranking_laws(spark, sf001):
    ranking = popularity.popular_items(tables.user_log(spark, sf001)).orderBy("rank").collect()
    assert [r["rank"] for r in ranking] == list(range(1, len(ranking) + 1))
    assert all(a["n"] >= b["n"] for a, b in zip(ranking, ranking[1:]))
    assert len(ranking) == 100


def test_shares_sum_to_one(spark, odd):
    log, info = tables.user_log(spark, odd), tables.user_info(spark, odd)
    for shares in (demographics.buyer_gender_shares(log, info), demographics.buyer_age_shares(log, info)):
        values = [r["share"] for r in shares.collect()]
        assert abs(sum(values) - 1.0) < 1e-9 and all(0 < v <= 1 for v in values)


def test_duplicates_agree_with_quality_report(spark, odd):
    log = tables.user_log(spark, odd)
    report = {r["metric"]: r["value"] for r in quality.quality_report(log).collect()}
    extra = sum(r["copies"] - 1 for r in quality.duplicate_rows(log).collect())
    assert report["exact_repeats"] == extra
    assert set(report) == set(quality.QUALITY_METRICS)
    assert all(0 <= v <= report["rows"] for v in report.values())


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_sale_day_reports_from_feeds(spark, request, data):
    folder = request.getfixturevalue(data)
    for _ in range(2):  # a second run replaces the first one's files
        found = reports.sale_day_reports_from_feeds_job(spark, folder)
    assert_matches_sql(found, duck(folder), reports.SALE_DAY_REPORTS_FROM_FEEDS_SQL)
    lines = spark.read.text(f"{work_dir(spark, folder, 'sale_day_reports_from_feeds')}/reports/items/report").count()
    assert lines == found.where("report = 'items'").count()
