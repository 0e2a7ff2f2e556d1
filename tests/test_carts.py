"""Abandoned carts: the streamed report equals SQL over the whole log, whatever the batches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketlens import schemas
from basketlens.sources import tables
from basketlens.streaming import carts
from basketlens.streaming.sources import log_stream

from .helpers import assert_matches_sql, assert_same_rows, duck


def _run(spark, parts, root):
    """Land one part of the log after another; the query starts anew for each."""
    for wave, part in enumerate(parts):
        part.write.parquet(f"{root}/landing/wave={wave}")
        carts.start_abandoned_carts(log_stream(spark, f"{root}/landing", 1000), f"{root}/checkpoint", f"{root}/out").awaitTermination()
    return carts.abandoned_carts(spark, f"{root}/out")


@pytest.mark.parametrize("cuts", [["2026-08-01"], ["2026-06-10", "2026-10-01", "2026-11-11"]])
def test_equals_sql_with_restarts(spark, sf001, scratch, cuts):
    log = tables.user_log(spark, sf001)
    bounds = ["2026-01-01", *cuts, "2027-01-01"]
    parts = [log.where((F.col("arrived_at") >= a) & (F.col("arrived_at") < b)) for a, b in zip(bounds, bounds[1:])]
    found = _run(spark, [*parts, carts.end_of_log(spark, F.lit("2026-12-31").cast("timestamp"))], scratch)
    assert found.count() > 100
    assert_matches_sql(found, duck(sf001), carts.ABANDONED_CARTS_SQL)


def _log(spark, rows):
    full = [(u, i, 1, 1, 1, day, action, dt.datetime(2026, *at, 12)) for u, i, day, action, at in rows]
    return spark.createDataFrame(full, schemas.USER_LOG)


def test_reports_an_add_only_when_nothing_can_change_it(spark, scratch):
    # Made-up log. An add of 1 June is open until all rows that arrived by 24 June are in.
    first = [
        (1, 10, 601, 1, (6, 1)),
        (1, 10, 601, 1, (6, 1)),
        (2, 10, 601, 1, (6, 1)),
        (3, 10, 601, 2, (6, 1)),
        (4, 10, 601, 1, (6, 18)),  # too late to count
        (5, 10, 631, 1, (6, 18)),  # no such day
    ]
    second = [
        (2, 10, 608, 2, (6, 24)),  # the last purchase that saves the add
        (1, 10, 609, 2, (6, 24)),  # a day too late
        (3, 10, 530, 1, (6, 15)),  # an add that arrives after its purchase
    ]
    assert _run(spark, [_log(spark, first)], scratch).collect() == []
    landing = f"{scratch}/landing"
    for wave, rows in enumerate((second, [(9, 9, 101, 1, (6, 25))]), 1):
        _log(spark, sorted(rows, key=lambda r: r[4])).write.parquet(f"{landing}/wave={wave}")
        carts.start_abandoned_carts(log_stream(spark, landing, 1000), f"{scratch}/checkpoint", f"{scratch}/out").awaitTermination()
        reported = [tuple(r) for r in carts.abandoned_carts(spark, f"{scratch}/out").collect()]
        assert_same_rows(reported, [] if wave == 1 else [(1, 10, 601, 2)])


def test_carts_share_state_entries(spark, scratch, monkeypatch):
    monkeypatch.setattr(carts, "PARTS", 2, raising=False)
    # Made-up log of 200 open carts.
    _log(spark, [(user, 10, 601, 1, (6, 1)) for user in range(200)]).write.parquet(f"{scratch}/landing/wave=0")
    query = carts.start_abandoned_carts(log_stream(spark, f"{scratch}/landing", 1000), f"{scratch}/checkpoint", f"{scratch}/out")
    query.awaitTermination()
    entries = max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress)
    assert 0 < entries < 20
