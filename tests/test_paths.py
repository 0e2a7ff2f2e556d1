"""Paths to a purchase, against following every path through every pair's days."""

from collections import defaultdict
from itertools import product

import numpy as np

from basketlens.plans.paths import purchase_paths

SCHEMA = "user_id long, merchant_id long, time_stamp int, action_type int"


def _follows(history, path):
    days = iter(sorted(history))
    return all(any(step in history[day] for day in days) for step in path)


def _counted(rows, pairs_per_path):
    pairs = defaultdict(lambda: defaultdict(set))
    for user, merchant, day, action in rows:
        if day is not None and action in (0, 1, 2, 3):
            pairs[user, merchant][day].add(action)
    histories = []
    for days in pairs.values():
        first = min((day for day, actions in days.items() if 2 in actions), default=None)
        histories.append(({day: actions for day, actions in days.items() if first is None or day < first}, first is not None))
    found, length = {}, 1
    while True:
        before = len(found)
        for path in product((0, 1, 3), repeat=length):
            bought = [b for history, b in histories if _follows(history, path)]
            if pairs_per_path * len(bought) >= len(histories):
                found[path] = (len(bought), sum(bought))
        if len(found) == before:
            return found
        length += 1


def test_equals_following_every_path(spark, scratch):
    # Made-up log: 60 pairs with rows on some of eight days, repeated and odd rows among them.
    rng = np.random.default_rng(6)
    codes = [0, 0, 0, 1, 3, 2, 4, None]
    rows = [(int(u), 1, [601 + int(d), None][int(d) == 9], codes[a]) for u, d, a in zip(rng.integers(0, 60, 500), rng.integers(0, 10, 500), rng.integers(0, 8, 500))]
    rows += rows[:40]
    for share in (100, 10, 3):
        got = {tuple(r["path"]): (r["pairs"], r["buyers"]) for r in purchase_paths(spark.createDataFrame(rows, SCHEMA), f"{scratch}/{share}", share).collect()}
        assert got == _counted(rows, share)


def test_only_purchases_make_no_path(spark, scratch):
    assert purchase_paths(spark.createDataFrame([(1, 1, 601, 2)], SCHEMA), f"{scratch}/histories").collect() == []
