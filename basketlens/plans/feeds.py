"""Raw comma-separated feeds: parse lines into typed rows and quarantine lines that are not clean.

The feeds arrive as one row per text line (``line_id, file_name, line_no, line``).
Parsing is pure column work: split on commas, trim ASCII blanks from each
field, and read each field with a strict integer pattern plus ``try_cast``, so a
bad field becomes NULL instead of failing the job. It is a map-only plan: no
shuffle, every line handled where it is read. All expressions are built-in and
code-generated; the split of a line is a common subexpression that each
operator evaluates once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens import schemas
from basketlens.functions.columns import is_integer_text, parse_integer, split_fields, trim_ascii
from basketlens.session import work_dir
from basketlens.sources import tables

HEADER_FIRST_FIELD = "user_id"
LOG_LAYOUT = [(f.name, f.dataType) for f in schemas.LOG_FIELDS.fields]
PROFILE_LAYOUT = [(f.name, f.dataType) for f in schemas.USER_INFO.fields]


def _with_fields(lines: DataFrame, width: int) -> DataFrame:
    """Adds ``n_fields`` and the first ``width`` trimmed fields ``f0``, ``f1``, ... (NULL when missing)."""
    parts = split_fields(F.col("line"))
    return lines.select(
        "*",
        F.size(parts).alias("n_fields"),
        *[trim_ascii(F.get(parts, i)).alias(f"f{i}") for i in range(width)],
    )


def _field(i: int) -> Column:
    return F.col(f"f{i}")


def _is_header() -> Column:
    return F.coalesce(_field(0) == F.lit(HEADER_FIRST_FIELD), F.lit(False))


def parse_lines(lines: DataFrame, layout: list[tuple[str, T.DataType]]) -> DataFrame:
    """Typed rows of every non-header line with a readable first field (``user_id``).

    Missing trailing fields are NULL; fields after the last are ignored.
    """
    parsed = _with_fields(lines, len(layout)).where(~_is_header())
    typed = parsed.select(
        "line_id", *[parse_integer(_field(i), dtype).alias(name) for i, (name, dtype) in enumerate(layout)]
    )
    return typed.where(F.col(layout[0][0]).isNotNull())


def quarantine_lines(lines: DataFrame, layout: list[tuple[str, T.DataType]]) -> DataFrame:
    """Non-header lines that are not clean, with the first problem found as ``reason``.

    Clean means exactly ``len(layout)`` fields, a non-empty first field, and every
    field empty or an integer that fits its column.
    """
    width = len(layout)
    checked = _with_fields(lines, width).where(~_is_header())
    bad_field = F.lit(False)
    for i, (_, dtype) in enumerate(layout):
        f = _field(i)
        bad_field = bad_field | ~((f == F.lit("")) | is_integer_text(f, dtype))
    reason = (
        F.when(F.col("line") == F.lit(""), F.lit("empty_line"))
        .when(F.col("n_fields") < width, F.lit("too_few_fields"))
        .when(F.col("n_fields") > width, F.lit("too_many_fields"))
        .when(_field(0) == F.lit(""), F.lit("missing_user_id"))
        .when(bad_field, F.lit("bad_field"))
    )
    # Rows are kept by exploding a zero- or one-element array rather than by a filter
    # on ``reason``: a filter would be pushed below the field projection and evaluate
    # every field check again inside its conditional branches.
    listed = F.when(reason.isNotNull(), F.array(reason)).otherwise(F.array().cast("array<string>"))
    return checked.select("line_id", "file_name", "line_no", "line", F.explode(listed).alias("reason"))


def parse_log_lines(lines: DataFrame) -> DataFrame:
    return parse_lines(lines, LOG_LAYOUT)


def quarantine_log_lines(lines: DataFrame) -> DataFrame:
    return quarantine_lines(lines, LOG_LAYOUT)


def parse_profile_lines(lines: DataFrame) -> DataFrame:
    return parse_lines(lines, PROFILE_LAYOUT)


def quarantine_profile_lines(lines: DataFrame) -> DataFrame:
    return quarantine_lines(lines, PROFILE_LAYOUT)


def ingest(spark: SparkSession, lines: DataFrame, layout, out_dir: str) -> DataFrame:
    """Write the typed rows and the quarantine as tables under ``out_dir``; return the typed table."""
    parse_lines(lines, layout).write.mode("overwrite").parquet(f"{out_dir}/typed")
    quarantine_lines(lines, layout).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/typed")


# Jobs over a folder of Parquet tables.


def parse_log_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest(spark, tables.log_lines(spark, data_dir), LOG_LAYOUT, work_dir(spark, data_dir, "log_feed"))


def quarantine_log_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = work_dir(spark, data_dir, "log_feed_quarantine")
    quarantine_log_lines(tables.log_lines(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def parse_profile_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest(spark, tables.info_lines(spark, data_dir), PROFILE_LAYOUT, work_dir(spark, data_dir, "profile_feed"))


def quarantine_profile_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = work_dir(spark, data_dir, "profile_feed_quarantine")
    quarantine_profile_lines(tables.info_lines(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB). Fields are split with string_split and trimmed of ' ', tab and CR.

_FIELDS = "list_transform(string_split(line, ','), lambda x: trim(x, ' ' || chr(9) || chr(13)))"


def _parse_sql(table: str, layout) -> str:
    def field(i: int, dtype: T.DataType) -> str:
        sql_type = "BIGINT" if isinstance(dtype, T.LongType) else "INTEGER"
        f = f"f[{i + 1}]"
        return f"CASE WHEN regexp_full_match({f}, '-?[0-9]+') THEN TRY_CAST({f} AS {sql_type}) END"

    cols = ", ".join(f"{field(i, t)} AS {n}" for i, (n, t) in enumerate(layout))
    first = layout[0][0]
    return f"""
SELECT * FROM (
  SELECT line_id, {cols} FROM (SELECT line_id, {_FIELDS} AS f FROM {table})
  WHERE f[1] IS DISTINCT FROM 'user_id')
WHERE {first} IS NOT NULL
"""


def _quarantine_keys_sql(table: str, layout) -> str:
    width = len(layout)

    def ok(i: int, dtype: T.DataType) -> str:
        sql_type = "BIGINT" if isinstance(dtype, T.LongType) else "INTEGER"
        f = f"f[{i + 1}]"
        return f"({f} = '' OR (regexp_full_match({f}, '-?[0-9]+') AND TRY_CAST({f} AS {sql_type}) IS NOT NULL))"

    clean = " AND ".join([f"len(f) = {width}", "f[1] <> ''"] + [ok(i, t) for i, (_, t) in enumerate(layout)])
    return f"""
SELECT line_id, file_name, line_no, line FROM (SELECT *, {_FIELDS} AS f FROM {table})
WHERE f[1] IS DISTINCT FROM 'user_id' AND NOT coalesce({clean}, false)
"""


PARSE_LOG_LINES_SQL = _parse_sql("log_lines", LOG_LAYOUT)
PARSE_PROFILE_LINES_SQL = _parse_sql("info_lines", PROFILE_LAYOUT)
QUARANTINED_LOG_LINES_SQL = _quarantine_keys_sql("log_lines", LOG_LAYOUT)
QUARANTINED_PROFILE_LINES_SQL = _quarantine_keys_sql("info_lines", PROFILE_LAYOUT)
