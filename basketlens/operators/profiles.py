"""Profile-table reductions: one row per user, conflicts, fills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.filters import fill_age, fill_gender


# A 32-bit code shifted into [0, 2^32), with NULL as 2^32 so that it sorts last.
_CODE_SPAN = 2**32
_CODE_SHIFT = 2**31
_DEC = "decimal(38,0)"


def _code_rank(code: F.Column) -> F.Column:
    return F.when(code.isNull(), F.lit(str(_CODE_SPAN)).cast(_DEC)).otherwise(
        code.cast(_DEC) + F.lit(str(_CODE_SHIFT)).cast(_DEC)
    )


def _code_back(rank: F.Column) -> F.Column:
    return F.when(rank != F.lit(str(_CODE_SPAN)).cast(_DEC), (rank - F.lit(str(_CODE_SHIFT)).cast(_DEC)).cast("int"))


def one_per_user(info: DataFrame) -> DataFrame:
    """One deterministic profile per user: lowest age, then lowest gender, NULLs last.

    The (age, gender) choice is encoded as one number whose minimum is the wanted
    row, so the pick is a plain partially aggregated ``min`` (a hash aggregate),
    and a user with many rows never needs its rows in one place.
    """
    span = F.lit(str(_CODE_SPAN + 1)).cast(_DEC)
    key = _code_rank(F.col("age_range")) * span + _code_rank(F.col("gender"))
    per_user = info.groupBy("user_id").agg(F.min(key).alias("pick"), F.count(F.lit(1)).alias("rows"))
    gender_rank = F.pmod(F.col("pick"), span)
    age_rank = ((F.col("pick") - gender_rank) / span).cast(_DEC)
    return per_user.select(
        "user_id",
        _code_back(age_rank).alias("age_range"),
        _code_back(gender_rank).alias("gender"),
        F.col("rows").cast("long").alias("rows"),
    )


def conflicts(info: DataFrame) -> DataFrame:
    """Users on two or more rows, with how many distinct (age, gender) variants they carry."""
    variants = info.groupBy("user_id", "age_range", "gender").agg(F.count(F.lit(1)).alias("n"))
    per_user = variants.groupBy("user_id").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("variants"),
    )
    return per_user.where(F.col("rows") >= 2).withColumn("conflicting", F.col("variants") > 1)


def filled(info: DataFrame) -> DataFrame:
    """Every profile row with NULL age set to 0 and NULL gender set to 2, independently."""
    return fill_gender(fill_age(info)).select("user_id", "age_range", "gender")
