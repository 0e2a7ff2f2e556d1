"""Sources and sinks round-trip, and plans keep the properties the jobs rely on."""

import glob
import os
import re

from pyspark.sql import functions as F

from basketlens.plans import demographics, features, popularity, quality
from basketlens.sources import csv_io, tables

from . import fixture_tables as fx


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _text(path: str) -> list[str]:
    out = []
    for name in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(name, encoding="utf-8") as fh:
            out += fh.read().splitlines()
    return out


def test_day_partitioned_copy_round_trips_and_prunes(spark, odd, scratch):
    log = tables.user_log(spark, odd)
    path = scratch + "/by_day"
    quality.write_day_partitioned(log, path)
    quality.write_day_partitioned(log, path)  # a rerun overwrites
    back = quality.read_day_partitioned(spark, path)
    assert back.schema == log.schema
    assert sorted(back.collect(), key=str) == sorted(log.collect(), key=str)
    one_day = back.where(F.col("time_stamp") == 1111)
    assert re.search(r"PartitionFilters: \[[^]]*time_stamp#\d+ = 1111", _plan(one_day))
    assert one_day.count() == log.where(F.col("time_stamp") == 1111).count()
    assert os.path.isdir(path + "/time_stamp=__HIVE_DEFAULT_PARTITION__")


def test_ranking_report_file(spark, sf001, scratch):
    ranking = popularity.popular_items(tables.user_log(spark, sf001))
    stored = popularity.write_ranking(spark, ranking, "item_id", scratch)
    lines = _text(scratch + "/report")
    rows = sorted(stored.collect())
    assert lines == [f"{r['rank']}: {r['item_id']}, {r['n']}" for r in rows]


def test_share_lines_read_back_exactly(spark, odd):
    log, info = tables.user_log(spark, odd), tables.user_info(spark, odd)
    shares = demographics.buyer_gender_shares(log, info)
    lines = demographics.share_lines(shares, "gender").collect()
    exact = {r["gender"]: r["share"] for r in shares.collect()}
    for r in lines:
        key, value = r["line"][1:-1].split(",")
        assert int(key) == r["key"] and float(value) == exact[r["key"]]
    order = sorted(lines, key=lambda r: r["position"])
    assert [exact[r["key"]] for r in order] == sorted(exact.values(), reverse=True)


def test_count_report_writes_null_key_as_quotes(spark, scratch):
    log, info = fx.log(spark), fx.info(spark)
    counts = demographics.buyer_age_counts(log, info)
    demographics.write_count_report(counts, "age_range", scratch + "/age")
    lines = sorted(_text(scratch + "/age"))
    assert '"",2' in lines and "0,1" in lines and len(lines) == 5


def test_csv_readers_are_positional_and_permissive(spark, scratch):
    # Made-up CSV text with a repeated header, a short row, a blank field and a bad token.
    os.makedirs(scratch + "/log")
    with open(scratch + "/log/a.csv", "w") as fh:
        fh.write("user_id,item_id,cat_id,merchant_id,brand_id,time_stamp,action_type\n")
        fh.write("1,10,100,1000,7,0511,2\n")
        fh.write("user_id,item_id,cat_id,merchant_id,brand_id,time_stamp,action_type\n")
        fh.write("2,11,,1000,7,1111,x\n")
        fh.write(",12,100,1000,7,1111,1\n")
    got = sorted(tuple(r) for r in csv_io.read_log_csv(spark, scratch + "/log").collect())
    assert got == [(1, 10, 100, 1000, 7, 511, 2), (2, 11, None, 1000, 7, 1111, None)]
    os.makedirs(scratch + "/info")
    with open(scratch + "/info/a.csv", "w") as fh:
        fh.write("user_id,age_range,gender\n7,3,\n8,3\n9,,1\n")
    got = sorted(tuple(r) for r in csv_io.read_profiles_csv(spark, scratch + "/info").collect())
    assert got == [(7, 3, None), (8, 3, None), (9, None, 1)]


def test_report_plans_push_filters_and_avoid_python(spark, sf001):
    log = tables.user_log(spark, sf001)
    plan = _plan(popularity.popular_items(log))
    assert "PushedFilters: [IsNotNull(time_stamp), EqualTo(time_stamp,1111)" in plan
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<item_id:bigint,time_stamp:int,action_type:int>" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_feature_plan_has_no_expand_or_python(spark, sf001):
    matrix = features.feature_matrix(
        tables.user_log(spark, sf001), tables.user_info(spark, sf001), tables.train_pairs(spark, sf001)
    )
    plan = _plan(matrix)
    assert "Expand" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_ranking_lines_match_sql(spark, sf001):
    from basketlens.plans import reports

    from .helpers import assert_matches_sql, duck

    con = duck(sf001)
    assert_matches_sql(reports.ranking_report_lines_job(spark, sf001), con, reports.RANKING_REPORT_LINES_SQL)
    assert_matches_sql(reports.ranking_pair_lines_job(spark, sf001), con, reports.RANKING_PAIR_LINES_SQL)


def test_counts_csv_lines_match_sql(spark, odd):
    from .helpers import assert_matches_sql, duck

    assert_matches_sql(
        demographics.buyer_counts_csv_lines_job(spark, odd), duck(odd), demographics.BUYER_COUNTS_CSV_LINES_SQL
    )


def test_day_reports_prune_a_day_partitioned_log(spark, sf001, scratch):
    original = tables.user_log(spark, sf001)
    quality.write_day_partitioned(original, scratch + "/user_log.parquet")
    stored = tables.user_log(spark, scratch)
    assert stored.schema == original.schema
    ranking = popularity.popular_items(stored)
    assert "PartitionFilters: [isnotnull(time_stamp" in _plan(ranking)
    assert sorted(ranking.collect()) == sorted(popularity.popular_items(original).collect())


def test_share_lines_match_sql(spark, odd):
    from .helpers import assert_matches_sql, duck

    assert_matches_sql(demographics.share_pair_lines_job(spark, odd), duck(odd), demographics.SHARE_PAIR_LINES_SQL)


def test_inferred_csv_takes_types_from_the_text(spark, scratch):
    # Made-up values: zeros, blanks, a column without values, numbers beyond 32 bits.
    df = spark.createDataFrame([(0, None, 1.5, "a", 1), (None, None, 2.0, None, 5_000_000_000)], "a int, b long, c double, d string, e long")
    csv_io.write_headed_csv(df, scratch + "/t")
    back = csv_io.read_inferred_csv(spark, scratch + "/t")
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["int", "string", "double", "string", "bigint"]
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_matrix_round_trip_is_the_identity(spark, odd):
    # The small tables leave several feature columns without any value.
    back = features.feature_matrix_csv_round_trip_job(spark, odd)
    log, info, pairs = tables.user_log(spark, odd), tables.user_info(spark, odd), tables.train_pairs(spark, odd)
    matrix = features.feature_matrix(log, info, pairs)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in matrix.schema]
    assert sorted(back.collect(), key=str) == sorted(matrix.collect(), key=str)


def test_quality_report_lies_next_to_its_log(spark, sf001, scratch):
    tables.user_log(spark, sf001).limit(100).write.parquet(f"{scratch}/user_log.parquet")
    report = quality.write_quality_report(spark, scratch)
    assert report.collect() == spark.read.parquet(f"{scratch}/log_quality_report").collect()
    assert report.where("metric = 'rows'").first()["value"] == 100
