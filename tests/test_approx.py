"""Approximate reports against brute-force exact values and their stated bounds."""

import numpy as np
from pyspark.sql import functions as F

from basketlens.operators.sketches import heavy_hitters
from basketlens.plans import approx, features, popularity
from basketlens.sources import tables


def test_pair_distinct_items_within_bounds(spark, sf01):
    log = tables.user_log(spark, sf01)
    est = {(r[0], r[1]): r[2:] for r in approx.approx_pair_distinct_items(log).collect()}
    exact = {(r[0], r[1]): r[2:] for r in features.pair_distinct_items(log).collect()}
    assert est.keys() == exact.keys()
    inside = total = 0
    for key, values in exact.items():
        for v, x in zip(values, est[key]):
            assert (v is None) == (x is None)
            if v is None:
                continue
            total += 1
            inside += abs(x - v) <= max(1, 0.05 * v)
            assert abs(x - v) <= 0.15 * v + 1 and x >= 1
    assert inside / total >= 0.99


def test_popular_items_bounds(spark, sf01):
    log = tables.user_log(spark, sf01)
    total = popularity.day_engagements(log).count()
    exact = {r["item_id"]: r["n"] for r in popularity.item_engagement_counts(log).collect()}
    t = sorted(exact.values(), reverse=True)[99]
    e = 0.001 * total
    got = {r["item_id"]: r["n_est"] for r in approx.approx_popular_items(log).collect()}
    assert len(got) == 100
    assert all(exact[i] - e <= n <= exact[i] + e for i, n in got.items())
    assert all(i in got for i, n in exact.items() if n > t + 2 * e)
    assert not any(exact[i] < t - 2 * e for i in got)


def test_heavy_hitters_bound_holds_on_skew(spark):
    # Made-up skewed keys: one key holds a third of the rows, the rest are spread thin.
    rng = np.random.default_rng(3)
    keys = np.concatenate([np.full(30000, 7), rng.integers(100, 20000, 60000)])
    rng.shuffle(keys)
    df = spark.createDataFrame([(int(k),) for k in keys], "k long").repartition(16)
    error = 0.001
    est = {r["k"]: r["n_est"] for r in heavy_hitters(df, "k", error).collect()}
    exact = dict(zip(*np.unique(keys, return_counts=True)))
    bound = error * len(keys)
    assert all(exact[k] - bound <= n <= exact[k] for k, n in est.items())
    assert all(k in est for k, n in exact.items() if n > bound)


def test_heavy_hitters_of_few_rows_are_exact(spark):
    df = spark.createDataFrame([(3,), (3,), (None,), (4,)], "k long")
    assert sorted(map(tuple, heavy_hitters(df, "k", 0.001).collect())) == [(3, 2), (4, 1)]
    assert heavy_hitters(df.limit(0), "k", 0.001).count() == 0
    assert "Python" not in heavy_hitters(df, "k", 0.001)._jdf.queryExecution().executedPlan().toString()


def test_daily_buyers_within_bounds(spark, sf01):
    log = tables.user_log(spark, sf01)
    est = {r[0]: r[1] for r in approx.approx_daily_buyers(log).collect()}
    exact = {
        r[0]: r[1]
        for r in log.where("action_type = 2 AND time_stamp IS NOT NULL")
        .groupBy("time_stamp")
        .agg(F.countDistinct("user_id"))
        .collect()
    }
    assert est.keys() == exact.keys()
    close = [abs(est[d] - b) <= max(1, 0.02 * b) for d, b in exact.items()]
    assert sum(close) / len(close) >= 0.95
    assert all(abs(est[d] - b) <= 0.06 * b + 1 for d, b in exact.items())


def test_activity_quantiles(spark, sf01):
    log = tables.user_log(spark, sf01)
    counts = np.sort(np.array([r[1] for r in log.groupBy("user_id").count().collect()]))
    u = len(counts)
    out = {r["q"]: r["rows"] for r in approx.user_activity_quantiles(log).collect()}
    assert sorted(out) == [0.5, 0.9, 0.99, 0.999, 1.0]
    assert out[1.0] == counts[-1]
    for q, value in out.items():
        positions = np.nonzero(counts == value)[0] + 1
        assert any((q - 0.001) * u <= p <= (q + 0.001) * u for p in positions) or q == 1.0
    values = [out[q] for q in sorted(out)]
    assert values == sorted(values)
