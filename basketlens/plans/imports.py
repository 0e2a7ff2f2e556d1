"""Typed tables from headed comma-separated files that come without a schema.

Names come from the header, types from the text: a column gets the first type that holds
all of its fields without loss. Whether a type fits is an aggregate over all lines, so it
does not depend on the number of files or the order of lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"


def _cast_if(field: F.Column, pattern: str, kind: str) -> F.Column:
    """The field as ``kind``; NULL where it doesn't match. Other text isn't cast, because a failing cast is very slow."""
    return F.when(field.rlike(pattern), field.try_cast(kind))


def _whole_number(field: F.Column, bits: int) -> F.Column:
    """The number reads as the same text, without lost zeros, signs or spaces."""
    number = _cast_if(field, r"^-?\d{1,19}$", "bigint")
    return (number.cast("string") == field) & number.between(-(2 ** (bits - 1)), 2 ** (bits - 1) - 1)


# Types in the order in which they are tried, with the test that a field fits; any text is a string.
TYPES = {
    "int": lambda field: _whole_number(field, 32),
    "bigint": lambda field: _whole_number(field, 64),
    "timestamp": lambda field: _cast_if(field, _DATE_TIME, "timestamp").isNotNull(),
}


def _column(name: str) -> F.Column:
    return F.col(f"`{name.replace('`', '``')}`")


def read_text_columns(spark: SparkSession, path: str) -> DataFrame:
    """The files' fields as text; empty fields are null. Fails if the files' headers differ."""
    header = spark.read.option("header", True).csv(path).columns
    texts = T.StructType([T.StructField(name, T.StringType()) for name in header])
    return spark.read.schema(texts).option("header", True).option("enforceSchema", False).csv(path)


def column_types(texts: DataFrame) -> list[str]:
    """The type of each column: the first of ``TYPES`` that fits all filled fields, else string.

    Each field becomes a row of its own, so that the tests are generated once, not for every
    column: Java doesn't compile very long methods, and runs them many times slower.
    """
    if not texts.columns:
        return []
    fields = texts.select(F.posexplode(F.array(*map(_column, texts.columns))).alias("place", "field")).where("field IS NOT NULL")
    fits = [F.bool_and(F.coalesce(test(F.col("field")), F.lit(False))).alias(kind) for kind, test in TYPES.items()]
    # A column without a filled field has no row here.
    found = {row["place"]: row for row in fields.groupBy("place").agg(*fits).collect()}
    return [next((kind for kind in TYPES if place in found and found[place][kind]), "string") for place in range(len(texts.columns))]


def import_table(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Load headed files as a typed Parquet table at ``out``; every data line gives one row."""
    texts = read_text_columns(spark, path)
    typed = [_column(name).cast(kind).alias(name) for name, kind in zip(texts.columns, column_types(texts))]
    texts.select(typed).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def column_report(table: DataFrame, name: str) -> DataFrame:
    """One row per column: its place, type, filled fields and different values.

    Each column is counted in a scan of its own, which reads nothing but that column.
    """
    rows = []
    for position, field in enumerate(table.schema):
        values = table.groupBy(_column(field.name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        rows.append(
            values.where("value IS NOT NULL").agg(
                F.lit(name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.lit(position).alias("position"),
                F.lit(field.dataType.simpleString().upper()).alias("type"),
                F.coalesce(F.sum("n"), F.lit(0)).alias("filled"),
                F.count(F.lit(1)).alias("distinct_values"),
            )
        )
    return reduce(DataFrame.union, rows)


def import_headed_csv(spark: SparkSession, paths: dict[str, str], out_dir: str) -> DataFrame:
    """Load each named folder of files into ``out_dir``/name and report on all columns."""
    reports = [column_report(import_table(spark, path, f"{out_dir}/{name}"), name) for name, path in paths.items()]
    return reduce(DataFrame.union, reports)
