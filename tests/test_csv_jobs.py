"""Jobs that accept comma-separated tables answer as they do over Parquet."""

import pytest

from basketlens.plans import demographics, features, popularity
from basketlens.sources import tables

from . import fixture_tables as fx
from .helpers import assert_matches_sql, duck_tables

JOBS = [
    (popularity.popular_items_job, popularity.POPULAR_ITEMS_DAY_SQL),
    (popularity.popular_merchants_young_job, popularity.POPULAR_MERCHANTS_YOUNG_SQL),
    (demographics.buyer_age_counts_job, demographics.BUYER_AGE_COUNTS_SQL),
    (demographics.buyer_gender_counts_job, demographics.BUYER_GENDER_COUNTS_SQL),
    (features.feature_block_pair_actions_job, features.FEATURE_BLOCK_PAIR_ACTIONS_SQL),
    (features.feature_block_pair_categories_job, features.FEATURE_BLOCK_PAIR_CATEGORIES_SQL),
    (features.feature_block_user_actions_job, features.FEATURE_BLOCK_USER_ACTIONS_SQL),
    (features.feature_block_user_categories_job, features.FEATURE_BLOCK_USER_CATEGORIES_SQL),
]


def _write(frames, folder):
    for name, df in frames.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
        df.drop("arrived_at").write.mode("overwrite").option("header", True).csv(f"{folder}/{name}.csv")


@pytest.fixture(scope="module")
def frames(spark):
    return {"user_log": fx.log(spark), "user_info": fx.info(spark), "train_pairs": fx.pairs(spark)}


@pytest.fixture(scope="module")
def folder(frames, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    _write(frames, path)
    return path


@pytest.mark.parametrize("source_format", [tables.PARQUET, tables.CSV])
@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_both_formats_match_sql(spark, frames, folder, job, sql, source_format):
    assert_matches_sql(job(spark, folder, source_format), duck_tables(frames), sql)


def test_changed_input_and_other_folders(spark, frames, folder, scratch):
    first = popularity.popular_items_job(spark, folder, tables.CSV)
    before = sorted(first.collect())
    _write({"user_log": frames["user_log"].union(frames["user_log"])}, scratch)
    doubled = popularity.popular_items_job(spark, scratch, tables.CSV)
    assert sorted(doubled.collect()) == [(rank, item, 2 * n) for rank, item, n in before]
    assert sorted(first.collect()) == before
    _write({"user_log": frames["user_log"]}, scratch)
    assert sorted(popularity.popular_items_job(spark, scratch, tables.CSV).collect()) == before


def test_unknown_format_is_refused(spark, folder):
    with pytest.raises(ValueError):
        tables.user_log(spark, folder, "xml")
