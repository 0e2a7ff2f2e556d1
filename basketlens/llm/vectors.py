"""Which rows of a vector table can be compared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vector: str = "embedding") -> F.Column:
    """True for vectors that are not null or empty and hold only finite numbers."""
    bad = F.exists(F.col(vector).cast("array<double>"), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def valid_vectors(table: DataFrame) -> DataFrame:
    """Rows with a usable vector and an id: vec_id, label, vector (doubles), width."""
    label = F.col("label").cast("string") if "label" in table.columns else F.lit(None).cast("string")
    return table.where(usable() & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        label.alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"),
        F.size("embedding").alias("width"),
    )
