"""Row filters and code fills of the action log and the profile table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens import schemas
from basketlens.functions.columns import is_engagement


def on_day(log: DataFrame, day: int = schemas.SALE_DAY) -> DataFrame:
    """Actions of one MMDD day; a NULL day never matches (pushed into the scan)."""
    return log.where(F.col("time_stamp") == F.lit(day))


def engagements(log: DataFrame) -> DataFrame:
    """Non-view actions: every non-NULL code except 0, unknown codes included."""
    return log.where(is_engagement(F.col("action_type")))


def with_action(log: DataFrame, action: int) -> DataFrame:
    return log.where(F.col("action_type") == F.lit(action))


def age_cohort(info: DataFrame, bands: Iterable[int] = schemas.YOUNG_BANDS) -> DataFrame:
    """Distinct users with at least one profile row in ``bands``; other rows never remove a user."""
    return info.where(F.col("age_range").isin(list(bands))).select("user_id").distinct()


def fill_gender(info: DataFrame) -> DataFrame:
    """NULL gender becomes the unknown code 2; age is untouched."""
    return info.withColumn("gender", F.coalesce(F.col("gender"), F.lit(schemas.UNKNOWN_GENDER)))


def fill_age(info: DataFrame) -> DataFrame:
    """NULL age becomes the unknown band 0; gender is untouched."""
    return info.withColumn("age_range", F.coalesce(F.col("age_range"), F.lit(schemas.UNKNOWN_AGE)))
