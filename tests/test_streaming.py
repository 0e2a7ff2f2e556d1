"""Streaming jobs: results after all batches equal the batch queries; restarts neither lose nor repeat rows."""

import pytest
from pyspark.sql import functions as F

from basketlens.plans import feeds, features, popularity
from basketlens.sources import tables
from basketlens.streaming import buyers, ingest, rankings, upsert
from basketlens.streaming.sources import lines_stream, log_stream


def _land_two_waves(log, landing):
    first = log.where(F.col("arrived_at") < F.lit("2026-09-01"))
    second = log.where(F.col("arrived_at") >= F.lit("2026-09-01"))
    return [(first, f"{landing}/wave=0"), (second, f"{landing}/wave=1")]


def _run_two_waves(spark, log, root, start):
    for part, path in _land_two_waves(log, f"{root}/landing"):
        part.repartitionByRange(3, "arrived_at").write.parquet(path)
        start(log_stream(spark, f"{root}/landing", files_per_batch=2), f"{root}/checkpoint").awaitTermination()


@pytest.fixture(scope="module")
def small(spark, request):
    from tests.conftest import data_root

    return f"{data_root()}/sf0.001"


def test_streamed_item_ranking_equals_batch(spark, small, scratch):
    log = tables.user_log(spark, small)
    _run_two_waves(spark, log, scratch, lambda s, ck: rankings.start_popular_items(s, ck, f"{scratch}/out"))
    got = sorted(rankings.published(spark, f"{scratch}/out", "item_id").collect())
    assert got == sorted(popularity.popular_items(log).collect())


def test_streamed_young_merchants_equal_batch(spark, small, scratch):
    log, info = tables.user_log(spark, small), tables.user_info(spark, small)
    _run_two_waves(spark, log, scratch, lambda s, ck: rankings.start_young_merchants(s, info, ck, f"{scratch}/out"))
    got = sorted(rankings.published(spark, f"{scratch}/out", "merchant_id").collect())
    assert got == sorted(popularity.popular_merchants_young(log, info).collect())


def test_streamed_daily_buyers_are_exact(spark, small, scratch):
    log = tables.user_log(spark, small)
    _run_two_waves(spark, log, scratch, lambda s, ck: buyers.start_daily_buyers(s, ck, f"{scratch}/out"))
    got = sorted(tuple(r) for r in buyers.daily_buyers(spark, f"{scratch}/out").collect())
    want = (
        log.where("action_type = 2 AND time_stamp IS NOT NULL")
        .groupBy("time_stamp")
        .agg(F.countDistinct("user_id"))
        .collect()
    )
    assert got == sorted(tuple(r) for r in want)


def test_pair_upsert_equals_batch_and_replays_are_idempotent(spark, small, scratch):
    log = tables.user_log(spark, small)
    root = f"{scratch}/pairs"
    _run_two_waves(spark, log, scratch, lambda s, ck: upsert.start_pair_counts_upsert(s, ck, root))
    before = sorted(upsert.pair_counts(spark, root).collect())
    assert before == sorted(features.pair_action_counts(log).collect())
    # Rows of one batch replace that batch when it is replayed, and add up under a new id.
    for _ in range(2):
        upsert.merge_batch(log, 1000, root)
    doubled = sorted(features.pair_action_counts(log.unionByName(log)).collect())
    assert sorted(upsert.pair_counts(spark, root).collect()) == doubled
    upsert.compact(spark, root, f"{scratch}/compacted")
    assert sorted(upsert.pair_counts(spark, f"{scratch}/compacted").collect()) == doubled


def test_ingest_equals_parse(spark, small, scratch):
    lines = tables.log_lines(spark, small)
    landing = f"{scratch}/landing"
    for wave, part in enumerate((lines.where("line_id <= 500"), lines.where("line_id > 500"))):
        part.repartitionByRange(3, "line_id").write.parquet(f"{landing}/wave={wave}")
        ingest.start_log_ingest(lines_stream(spark, landing, 2), f"{scratch}/ck", f"{scratch}/out").awaitTermination()
    typed = ingest.typed_rows(spark, f"{scratch}/out")
    assert typed.count() == typed.select("line_id").distinct().count()
    assert sorted(typed.collect()) == sorted(feeds.parse_log_lines(lines).collect())
    q = ingest.quarantined(spark, f"{scratch}/out").select("line_id")
    assert sorted(q.collect()) == sorted(feeds.quarantine_log_lines(lines).select("line_id").collect())
