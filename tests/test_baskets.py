"""Shared buyers and item sets, against SQL and against counting every set by hand."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from basketlens.plans import baskets
from basketlens.sources import tables

from .helpers import assert_matches_sql, assert_same_rows, duck, duck_tables

SCHEMA = "user_id long, item_id long, merchant_id long, time_stamp int, action_type int"


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_shared_buyers_match_sql(spark, request, scratch, data):
    folder = request.getfixturevalue(data)
    got = baskets.shared_buyers(tables.user_log(spark, folder), f"{scratch}/bought")
    assert_matches_sql(got, duck(folder), baskets.MERCHANT_SHARED_BUYERS_SQL)


def test_shared_buyers_of_a_user_with_very_many_merchants(spark, scratch):
    # Made-up log: user 1 bought from 500 merchants, so the user is compared in three parts.
    rows = [(1, 1, m, 601, 2) for m in range(500)] + [(2, 1, m, None, 2) for m in (3, 499, 499)] + [(3, 1, 3, 601, 0)]
    log = spark.createDataFrame(rows, SCHEMA)
    got = baskets.shared_buyers(log, f"{scratch}/bought")
    assert_matches_sql(got, duck_tables({"user_log": log}), baskets.MERCHANT_SHARED_BUYERS_SQL)
    assert got.count() == 500 * 499 // 2


def _counted(rows, least, baskets_per_set):
    held = defaultdict(set)
    for user, item, _, day, action in rows:
        if action == 2 and day is not None:
            held[user, day].add(item)
    counts = defaultdict(int)
    for items in held.values():
        for size in range(1, len(items) + 1):
            for chosen in combinations(sorted(items), size):
                counts[chosen] += 1
    needed = max(least, -(-len(held) // baskets_per_set))
    for chosen, n in counts.items():
        if len(chosen) > 1 and n >= needed:
            for item in chosen:
                others = tuple(i for i in chosen if i != item)
                yield others, item, n, n / counts[others], n / counts[others] / (counts[(item,)] / len(held))


@pytest.mark.parametrize("least,baskets_per_set", [(2, 10_000), (2, 20), (1, 10_000)])
def test_item_sets_equal_counting_all_sets(spark, scratch, least, baskets_per_set):
    # Made-up log: 60 users buy some of 12 items, popular ones more often, on three days.
    rng = np.random.default_rng(4)
    rows = [(int(u), int(i), 1, [601, 602, None][d], 2) for u, i, d in zip(rng.integers(0, 60, 400), rng.geometric(0.2, 400) % 12, rng.integers(0, 3, 400))]
    rows += rows[:50] + [(1, 5, 1, 601, 0), (2, 5, 1, 601, None)]
    got = baskets.items_bought_together(spark.createDataFrame(rows, SCHEMA), f"{scratch}/baskets", least, baskets_per_set)
    want = list(_counted(rows, least, baskets_per_set))
    assert want
    assert_same_rows([tuple(r) for r in got.collect()], want)


def test_no_purchases(spark, scratch):
    log = spark.createDataFrame([(1, 1, 1, 601, 0)], SCHEMA)
    assert baskets.items_bought_together(log, f"{scratch}/baskets").collect() == []
    assert baskets.shared_buyers(log, f"{scratch}/bought").collect() == []
