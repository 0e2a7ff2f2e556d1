"""Raw feed parsing and quarantine."""

import pytest
from pyspark.sql import functions as F

from basketlens import schemas
from basketlens.plans import feeds
from basketlens.sources import tables

from .helpers import assert_matches_sql, assert_same_rows, duck


@pytest.fixture(params=["sf001", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


def test_parse_matches_sql(spark, data):
    con = duck(data)
    assert_matches_sql(feeds.parse_log_lines(tables.log_lines(spark, data)), con, feeds.PARSE_LOG_LINES_SQL)
    assert_matches_sql(feeds.parse_profile_lines(tables.info_lines(spark, data)), con, feeds.PARSE_PROFILE_LINES_SQL)


def test_quarantine_matches_sql(spark, data):
    con = duck(data)
    for fn, table, sql in (
        (feeds.quarantine_log_lines, tables.log_lines, feeds.QUARANTINED_LOG_LINES_SQL),
        (feeds.quarantine_profile_lines, tables.info_lines, feeds.QUARANTINED_PROFILE_LINES_SQL),
    ):
        got = fn(table(spark, data))
        assert got.where(F.col("reason").isNull()).count() == 0
        assert_same_rows([tuple(r) for r in got.drop("reason").collect()], con.execute(sql).fetchall())


def _lines(spark, texts):
    rows = [(i + 1, "made-up.csv", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schemas.RAW_LINES)


def test_profile_field_rules(spark):
    # Made-up feed lines covering blank, missing and extra fields.
    lines = _lines(spark, ["user_id,age_range,gender", "7,3,", "7,3", "7,3,,", "7,,1", " 8 ,\t2\r", "9,1 ,0", ""])
    parsed = {r["line_id"]: (r["user_id"], r["age_range"], r["gender"]) for r in feeds.parse_profile_lines(lines).collect()}
    assert parsed == {2: (7, 3, None), 3: (7, 3, None), 4: (7, 3, None), 5: (7, None, 1), 6: (8, 2, None), 7: (9, None, 0)}
    listed = {r["line_id"] for r in feeds.quarantine_profile_lines(lines).collect()}
    assert listed == {3, 4, 6, 7, 8}


def test_log_field_rules(spark):
    # Made-up feed lines: leading zeros, overflow, decimals, full-width digits, extra fields, a repeated header.
    lines = _lines(
        spark,
        [
            "1,2,3,4,5,0511,2",
            "1,2,3,4,5,99999999999,2",
            "1,2,1.0,4,5,511,2",
            "1,２,3,4,5,511,2",
            "1,2,3,4,5,511,2,extra",
            "user_id,item_id",
            "n/a,2,3,4,5,511,2",
            "-3,2,3,4,5,511,-1",
        ],
    )
    parsed = {r["line_id"]: tuple(r)[1:] for r in feeds.parse_log_lines(lines).collect()}
    assert parsed[1] == (1, 2, 3, 4, 5, 511, 2)
    assert parsed[2][5] is None
    assert parsed[3][2] is None and parsed[4][1] is None
    assert parsed[5] == (1, 2, 3, 4, 5, 511, 2)
    assert parsed[8] == (-3, 2, 3, 4, 5, 511, -1)
    assert 6 not in parsed and 7 not in parsed
    listed = {r["line_id"] for r in feeds.quarantine_log_lines(lines).collect()}
    assert listed == {2, 3, 4, 5, 7}


def test_every_line_is_header_clean_or_listed(spark, odd):
    lines = tables.log_lines(spark, odd)
    header = lines.where(F.split(F.col("line"), ",").getItem(0) == "user_id").count()
    listed = feeds.quarantine_log_lines(lines).count()
    clean_rows = feeds.parse_log_lines(lines.join(feeds.quarantine_log_lines(lines).select("line_id"), "line_id", "left_anti"))
    assert header + listed + clean_rows.count() == lines.count()
