"""Column-level helpers, all built from Spark SQL functions so they stay inside codegen."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Season year of the MMDD day numbers.
SEASON_YEAR = 2026
MICROS_PER_DAY = 86_400_000_000

_INTEGER_TEXT = r"\A-?[0-9]+\z"


def trim_ascii(field: Column) -> Column:
    """Strip ASCII spaces, tabs and carriage returns from both ends (nothing else)."""
    return F.btrim(field, F.lit(" \t\r"))


def split_fields(line: Column) -> Column:
    """Comma-separated fields of a line, with no quoting; trailing empty fields are kept."""
    return F.split(line, ",", -1)


def is_integer_text(field: Column, data_type: T.DataType) -> Column:
    """True when a trimmed field is an optional '-' and ASCII digits that fit ``data_type``."""
    return field.rlike(_INTEGER_TEXT) & field.try_cast(data_type).isNotNull()


def parse_integer(field: Column, data_type: T.DataType) -> Column:
    """The number in a trimmed field, or NULL for empty, malformed or overflowing text."""
    return F.when(field.rlike(_INTEGER_TEXT), field.try_cast(data_type))


# Days in each month of the season year 2026 (not a leap year), January to December.
MONTH_DAYS = (31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)
# Days since 1970-01-01 of 1 January 2026.
SEASON_YEAR_START = 20454


def season_epoch_day(time_stamp: Column) -> Column:
    """Days since 1970-01-01 of an MMDD day number in 2026, or NULL if no such day exists.

    Plain integer arithmetic with a month table, no text parsing per row.
    """
    month = F.floor(time_stamp / 100)
    day = time_stamp % 100
    before = [0]
    for days in MONTH_DAYS[:-1]:
        before.append(before[-1] + days)
    index = F.when(month.between(1, 12), month.cast("int"))
    month_len = F.try_element_at(F.array(*[F.lit(d) for d in MONTH_DAYS]), index)
    month_start = F.try_element_at(F.array(*[F.lit(d) for d in before]), index)
    valid = (time_stamp >= 0) & month.between(1, 12)
    return F.when(valid & (day >= 1) & (day <= month_len), F.lit(SEASON_YEAR_START) + month_start + day - 1)


def season_date(time_stamp: Column) -> Column:
    """The 2026 calendar date of an MMDD day number, or NULL if no such day exists."""
    return F.date_from_unix_date(season_epoch_day(time_stamp))


def month_of(time_stamp: Column) -> Column:
    """The month of an MMDD day number: the number without its last two digits."""
    return F.floor(time_stamp / 100).cast("int")


def utc_epoch_day(ts: Column) -> Column:
    """Days since 1970-01-01 of the UTC calendar date of a timestamp, whatever the session zone."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY))


def is_engagement(action_type: Column) -> Column:
    """A non-view action: any known or unknown code except 0; a NULL code is not one."""
    return action_type.isNotNull() & (action_type != 0)


def ranking_line(rank: Column, key: Column, n: Column) -> Column:
    """'rank: id, n'."""
    return F.format_string("%d: %d, %d", rank, key, n)


def pair_line(key: Column, value: Column) -> Column:
    """'(key,value)' with both written as plain decimal text."""
    return F.concat(F.lit("("), key.cast("string"), F.lit(","), value.cast("string"), F.lit(")"))


@F.pandas_udf(T.StringType())
def shortest_double_text(values: pd.Series) -> pd.Series:
    """Shortest decimal text that reads back to the same double (Python's ``repr``)."""
    return values.map(lambda v: None if pd.isna(v) else repr(float(v)))


def csv_key_line(key: Column, n: Column) -> Column:
    """'key,n' with a NULL key written as two double-quote characters."""
    return F.concat(F.coalesce(key.cast("string"), F.lit('""')), F.lit(","), n.cast("string"))
