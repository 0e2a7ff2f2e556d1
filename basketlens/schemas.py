"""Table schemas, action codes and feature column names."""

from __future__ import annotations

from pyspark.sql import types as T

USER_LOG = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("cat_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("brand_id", T.LongType()),
        T.StructField("time_stamp", T.IntegerType()),
        T.StructField("action_type", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

# The seven positional fields of a comma-separated action-log feed.
LOG_FIELDS = T.StructType(USER_LOG.fields[:7])

USER_INFO = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("age_range", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
    ]
)

TRAIN_PAIRS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
    ]
)

RAW_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Action codes of the log, in feature order.
VIEW, ADD, BUY, LIKE = 0, 1, 2, 3
ACTIONS = (("View", VIEW), ("Add", ADD), ("Buy", BUY), ("Like", LIKE))

# The sale day (11 November, written MMDD) and the under-30 age bands.
SALE_DAY = 1111
YOUNG_BANDS = (1, 2, 3)
UNKNOWN_AGE = 0
UNKNOWN_GENDER = 2

# Per-action measures of one feature family, in matrix order.
MEASURES = ("Count", "ItemNum", "CatNum", "CatMost")


def family_columns(prefix: str) -> list[str]:
    """The 17 feature names of one family: 4 measures x 4 actions, then active days."""
    cols = [f"{prefix}{action}{measure}" for measure in MEASURES for action, _ in ACTIONS]
    return cols + [f"{prefix}ActionDays"]


PAIR_FEATURES = family_columns("merchant")
USER_FEATURES = family_columns("user")
PROFILE_FEATURES = ["age_range", "gender"]
# The 36 model inputs, in vector order.
MODEL_FEATURES = PROFILE_FEATURES + PAIR_FEATURES + USER_FEATURES
MATRIX_COLUMNS = ["user_id", "merchant_id"] + MODEL_FEATURES + ["label"]

MATRIX = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("merchant_id", T.LongType())]
    + [T.StructField(c, T.IntegerType()) for c in PROFILE_FEATURES]
    + [T.StructField(c, T.LongType()) for c in PAIR_FEATURES + USER_FEATURES]
    + [T.StructField("label", T.IntegerType())]
)
