"""Inputs are read whole, and outputs of different data folders stay apart."""

from basketlens.plans import demographics
from basketlens.sources import csv_io
from basketlens.streaming import ingest
from basketlens.streaming.sources import lines_stream
from basketlens import schemas

HEADER = "user_id,item_id,cat_id,merchant_id,brand_id,time_stamp,action_type"


def test_every_data_line_survives_with_and_without_headers(spark, tmp_path):
    # Made-up log lines in three files: no header, one header, a repeated header.
    line = "{},10,1,5,7,1111,2".format
    files = {"a": [line(1), line(2)], "b": [HEADER, line(3)], "c": [HEADER, line(4), HEADER, line(5)]}
    for name, lines in files.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines) + "\n")
    rows = csv_io.read_log_csv(spark, str(tmp_path)).collect()
    assert sorted(r["user_id"] for r in rows) == [1, 2, 3, 4, 5]
    assert {r["time_stamp"] for r in rows} == {1111}


def test_results_of_two_data_folders_stay_readable(spark, sf001, odd):
    first = demographics.buyer_gender_shares_job(spark, sf001)
    before = sorted(map(str, first.collect()))
    demographics.buyer_gender_shares_job(spark, odd).collect()
    assert sorted(map(str, first.collect())) == before


def test_clean_feed_leaves_an_empty_quarantine(spark, tmp_path):
    # Made-up feed without a bad line.
    lines = spark.createDataFrame([(1, "f", 1, HEADER), (2, "f", 2, "1,10,1,5,7,1111,2")], schemas.RAW_LINES)
    lines.write.parquet(f"{tmp_path}/landing")
    ingest.start_log_ingest(lines_stream(spark, f"{tmp_path}/landing", 1), f"{tmp_path}/ck", f"{tmp_path}/out").awaitTermination()
    assert ingest.quarantined(spark, f"{tmp_path}/out").count() == 0
    assert [r["user_id"] for r in ingest.typed_rows(spark, f"{tmp_path}/out").collect()] == [1]
