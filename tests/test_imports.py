"""Headed files without a schema: types from the text, the same for any number of files."""

import datetime as dt

import pytest

from basketlens.plans import imports

SCHEMA = "id long, small int, big long, at timestamp, code string, `odd name` string, nothing int"
AT = dt.datetime(2026, 5, 11, 3, 4, 5, 678901)
# Made-up rows, two of them equal.
ROWS = [(i, i - 2, 2**40 * i, AT if i % 2 else None, f"0{i}", "a, b" if i else None, None) for i in range(5)]
ROWS.append(ROWS[1])


@pytest.mark.parametrize("files", [1, 4])
def test_loads_typed_tables(spark, scratch, files):
    source = spark.createDataFrame(ROWS, SCHEMA)
    writer = source.repartition(files).write.option("header", True)
    writer.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(f"{scratch}/files")
    report = imports.import_headed_csv(spark, {"t": f"{scratch}/files"}, f"{scratch}/tables").collect()
    assert sorted(tuple(r) for r in report) == sorted(
        [
            ("t", "id", 0, "INT", 6, 5),
            ("t", "small", 1, "INT", 6, 5),
            ("t", "big", 2, "BIGINT", 6, 5),
            ("t", "at", 3, "TIMESTAMP", 3, 1),
            ("t", "code", 4, "STRING", 6, 5),
            ("t", "odd name", 5, "STRING", 5, 1),
            ("t", "nothing", 6, "STRING", 0, 0),
        ]
    )
    stored = spark.read.parquet(f"{scratch}/tables/t")
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(ROWS, key=str)


@pytest.mark.parametrize(
    "fields,kind",
    [
        (["1", "-2"], "int"),
        (["1", "2147483648"], "bigint"),
        (["9223372036854775808"], "string"),
        (["007"], "string"),
        (["+7"], "string"),
        (["1.0"], "string"),
        (["2026-05-11 03:04:05"], "timestamp"),
        (["2026-05-11T03:04:05.1234567Z"], "string"),
        (["2026-02-30T03:04:05Z"], "string"),
        (["2026"], "int"),
        (["2026-05-11T03:04:05Z", "5"], "string"),
        ([None], "string"),
    ],
)
def test_first_type_that_loses_nothing(spark, fields, kind):
    assert imports.column_types(spark.createDataFrame([(f,) for f in fields], "`a.b` string")) == [kind]


def test_files_with_different_headers_fail(spark, scratch):
    for order in (["a", "b"], ["b", "a"]):
        spark.createDataFrame([(1, 2)], order).write.mode("append").option("header", True).csv(f"{scratch}/files")
    with pytest.raises(Exception, match="header"):
        imports.read_text_columns(spark, f"{scratch}/files").collect()


def test_whole_numbers_keep_their_limits(spark):
    rows = [
        ("2147483647", "2147483648", "9223372036854775807", "9223372036854775808", "007", "-0", None),
        ("-2147483648", "1", "-9223372036854775808", "1", "1", "1", None),
    ]
    texts = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string, g string")
    assert imports.column_types(texts) == ["int", "bigint", "bigint", "string", "string", "string", "string"]
