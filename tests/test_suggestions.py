"""Merchant suggestions: their rules, and how often they hit what shoppers bought later."""

import pytest

from basketlens.plans.suggestions import suggest_merchants
from basketlens.sources import tables

SCHEMA = "user_id long, merchant_id long, time_stamp int, action_type int"


def test_hits_three_times_as_often_as_chance(spark, sf001, scratch):
    log = tables.user_log(spark, sf001).select("user_id", "merchant_id", "time_stamp", "action_type").persist()
    rows = log.where("time_stamp <= 1111").distinct().collect()
    users = {r[0] for r in rows if r[2] < 1111}
    merchants = {r[1] for r in rows if r[2] < 1111}
    bought = {(r[0], r[1]) for r in rows if r[2] < 1111 and r[3] == 2}
    later = {(r[0], r[1]) for r in rows if r[2] == 1111 and r[3] == 2 and r[0] in users and r[1] in merchants} - bought
    suggested = suggest_merchants(log, scratch).collect()

    left = {u: len(merchants) for u in users}
    for user, _ in bought:
        left[user] -= 1
    by_user = {}
    for r in suggested:
        by_user.setdefault(r["user_id"], []).append(r)
    assert {u: len(found) for u, found in by_user.items()} == {u: min(10, n) for u, n in left.items() if n}
    for user, found in by_user.items():
        found.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in found] == list(range(1, len(found) + 1))
        assert [r["merchant_id"] for r in found] == [r["merchant_id"] for r in sorted(found, key=lambda r: (-r["score"], r["merchant_id"]))]
        assert not {(user, r["merchant_id"]) for r in found} & bought and len({r["merchant_id"] for r in found}) == len(found)
    by_chance = sum(10 / left[user] for user, _ in later)
    assert len(later) >= 500 and len({(r["user_id"], r["merchant_id"]) for r in suggested} & later) >= 3 * by_chance


def test_users_who_bought_almost_everywhere_get_what_is_left(spark, scratch):
    # Made-up log with 64-bit ids: user 1 bought from 14 of 15 merchants, user 2 from all, user 3 only looked.
    big = 2**40
    rows = [(1, big + m, 601, 2) for m in range(14)] + [(2, big + m, 601, 2) for m in range(15)]
    rows += [(big, big, 601, 0), (4, big, None, 0), (5, big, 1111, 0), (6, big + 3, 601, None)]
    found = suggest_merchants(spark.createDataFrame(rows, SCHEMA), scratch).collect()
    per_user = {u: [r["merchant_id"] for r in found if r["user_id"] == u] for u in {r["user_id"] for r in found}}
    assert per_user[1] == [big + 14] and set(per_user) == {1, big, 6} and len(per_user[big]) == len(per_user[6]) == 10


@pytest.mark.parametrize("rows", [[], [(1, 1, 1111, 2)]])
def test_nothing_known_before_the_day(spark, scratch, rows):
    assert suggest_merchants(spark.createDataFrame(rows, SCHEMA), scratch).collect() == []
