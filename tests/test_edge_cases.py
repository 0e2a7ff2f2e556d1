"""Reports and features on the hand-built edge-case dataset, against values worked out by hand."""

import pytest

from basketlens import schemas
from basketlens.plans import demographics, features, popularity

from . import fixture_tables as fx


@pytest.fixture(scope="module")
def t(spark):
    return fx.log(spark), fx.info(spark), fx.pairs(spark)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_item_ranking(t):
    log, _, _ = t
    got = _rows(popularity.popular_items(log), "rank", "item_id", "n")
    assert got == [(1, 10, 3), (2, 20, 3), (3, 11, 2), (4, 12, 1), (5, 31, 1)]


def test_young_merchant_ranking(t):
    log, info, _ = t
    got = _rows(popularity.popular_merchants_young(log, info), "rank", "merchant_id", "n")
    assert got == [(1, 1000, 3), (2, 2000, 2)]


def test_shares(t):
    log, info, _ = t
    gender = dict(_rows(demographics.buyer_gender_shares(log, info), "gender", "share"))
    assert gender == pytest.approx({2: 3 / 6, 1: 2 / 6, 0: 1 / 6})
    age = dict(_rows(demographics.buyer_age_shares(log, info), "age_range", "share"))
    assert age == pytest.approx({0: 3 / 6, 2: 1 / 6, 3: 1 / 6, 5: 1 / 6})


def test_counts_keep_null_groups(t):
    log, info, _ = t
    age = {r["age_range"]: r["n"] for r in demographics.buyer_age_counts(log, info).collect()}
    assert age == {None: 2, 0: 1, 2: 1, 3: 1, 5: 1}
    gender = {r["gender"]: r["n"] for r in demographics.buyer_gender_counts(log, info).collect()}
    assert gender == {None: 2, 0: 1, 1: 2, 2: 1}


# (user, merchant) -> prefix -> measure -> (View, Add, Buy, Like); None is NULL.
N = None
EXPECTED = {
    (1, 1000): {
        "merchant": {"Count": (2, N, 2, N), "ItemNum": (2, N, 1, N), "CatNum": (2, N, 1, N), "CatMost": (100, N, 100, N), "ActionDays": 2},
        "user": {"Count": (2, N, 2, 1), "ItemNum": (2, N, 1, 1), "CatNum": (2, N, 1, 1), "CatMost": (100, N, 100, 200), "ActionDays": 2},
    },
    (1, 2000): {
        "merchant": {"Count": (N, N, N, 1), "ItemNum": (N, N, N, 1), "CatNum": (N, N, N, 1), "CatMost": (N, N, N, 200), "ActionDays": 1},
        "user": {"Count": (2, N, 2, 1), "ItemNum": (2, N, 1, 1), "CatNum": (2, N, 1, 1), "CatMost": (100, N, 100, 200), "ActionDays": 2},
    },
    (2, 3000): {
        "merchant": {"Count": (N, N, N, N), "ItemNum": (N, N, N, N), "CatNum": (N, N, N, N), "CatMost": (N, N, N, N), "ActionDays": N},
        "user": {"Count": (N, 1, 1, N), "ItemNum": (N, 1, 1, N), "CatNum": (N, 1, 1, N), "CatMost": (N, 101, 200, N), "ActionDays": 1},
    },
    (6, 3000): {
        "merchant": {"Count": (N, N, 3, N), "ItemNum": (N, N, 2, N), "CatNum": (N, N, 1, N), "CatMost": (N, N, N, N), "ActionDays": 2},
        "user": {"Count": (N, N, 3, N), "ItemNum": (N, N, 2, N), "CatNum": (N, N, 1, N), "CatMost": (N, N, N, N), "ActionDays": 2},
    },
    (7, 1000): {
        "merchant": {"Count": (N, N, 1, N), "ItemNum": (N, N, 1, N), "CatNum": (N, N, 1, N), "CatMost": (N, N, 100, N), "ActionDays": 1},
        "user": {"Count": (N, N, 1, N), "ItemNum": (N, N, 1, N), "CatNum": (N, N, 1, N), "CatMost": (N, N, 100, N), "ActionDays": 1},
    },
    (8, 1000): {
        "merchant": {"Count": (N, N, N, N), "ItemNum": (N, N, N, N), "CatNum": (N, N, N, N), "CatMost": (N, N, N, N), "ActionDays": N},
        "user": {"Count": (N, N, N, N), "ItemNum": (N, N, N, N), "CatNum": (N, N, N, N), "CatMost": (N, N, N, N), "ActionDays": N},
    },
}


def test_feature_matrix_by_hand(t):
    log, info, pairs = t
    matrix = {(r["user_id"], r["merchant_id"]): r for r in features.feature_matrix(log, info, pairs).collect()}
    assert set(matrix) == set(EXPECTED)
    for key, prefixes in EXPECTED.items():
        row = matrix[key]
        for prefix, measures in prefixes.items():
            for measure, values in measures.items():
                if measure == "ActionDays":
                    assert row[f"{prefix}ActionDays"] == values, (key, prefix, measure)
                    continue
                got = tuple(row[f"{prefix}{a}{measure}"] for a, _ in schemas.ACTIONS)
                assert got == values, (key, prefix, measure, got)
    assert (matrix[(1, 1000)]["age_range"], matrix[(1, 1000)]["gender"]) == (2, 0)
    assert (matrix[(7, 1000)]["age_range"], matrix[(7, 1000)]["gender"]) == (None, None)
    assert matrix[(6, 3000)]["label"] == 1
    assert features.matrix_invariants(features.feature_matrix(log, info, pairs)).where("violations > 0").count() == 0


def test_blocks_merge_to_matrix(spark, t, scratch):
    log, info, pairs = t
    via_blocks = features.matrix_via_blocks(spark, log, info, pairs, scratch)
    direct = features.feature_matrix(log, info, pairs)
    assert via_blocks.columns == direct.columns == schemas.MATRIX_COLUMNS
    assert sorted(via_blocks.collect()) == sorted(direct.collect())


def test_one_profile_per_user_orders_nulls_last_over_full_int_range(spark):
    from basketlens.operators.profiles import one_per_user

    # Made-up profile rows, including the extreme 32-bit codes.
    rows = [(1, 3, None), (1, None, 1), (2, None, None), (3, -5, 2**31 - 1), (3, -5, -(2**31)), (4, 2, 1), (4, 2, 1)]
    info = spark.createDataFrame(rows, schemas.USER_INFO)
    got = {r["user_id"]: (r["age_range"], r["gender"], r["rows"]) for r in one_per_user(info).collect()}
    assert got == {1: (3, None, 2), 2: (None, None, 1), 3: (-5, -(2**31), 2), 4: (2, 1, 2)}
