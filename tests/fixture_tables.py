"""A hand-built edge-case dataset: ties, blanks, duplicates and unmatched keys.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from basketlens import schemas

# user_id, item_id, cat_id, merchant_id, brand_id, time_stamp, action_type
LOG_ROWS = [
    (1, 10, 100, 1000, 7, 1111, 2),
    (1, 10, 100, 1000, 7, 1111, 2),
    (1, 11, 101, 1000, 7, 1111, 0),
    (1, 12, 100, 1000, 7, 511, 0),
    (1, 20, 200, 2000, 8, 1111, 3),
    (2, 20, 200, 2000, 8, 1111, 2),
    (2, 11, 101, 1000, 7, 1111, 1),
    (3, 10, 100, 1000, 7, 1111, 2),
    (4, 20, 200, 2000, None, 1111, 2),
    (5, 11, 101, 1000, 7, 1111, 2),
    (6, 30, None, 3000, 9, 1110, 2),
    (6, 30, None, 3000, 9, 1109, 2),
    (6, 31, 300, 3000, 9, 1110, 2),
    (7, 12, 100, 1000, 7, 1111, 2),
    (9, 31, 300, 3000, 9, 1111, 2),
]

INFO_ROWS = [
    (1, 2, 0),
    (2, 3, 1),
    (3, None, 1),
    (4, 5, None),
    (5, None, None),
    (6, 1, 2),
    (8, 4, 0),
    (9, 0, 2),
]

PAIR_ROWS = [
    (1, 1000, 1),
    (1, 2000, 0),
    (2, 3000, 0),
    (6, 3000, 1),
    (7, 1000, 0),
    (8, 1000, 0),
]


def _arrival(day: int) -> dt.datetime:
    return dt.datetime(2026, day // 100, day % 100, 12, 0, 0)


def log(spark):
    rows = [r + (_arrival(r[5]),) for r in LOG_ROWS]
    return spark.createDataFrame(rows, schemas.USER_LOG)


def info(spark):
    return spark.createDataFrame(INFO_ROWS, schemas.USER_INFO)


def pairs(spark):
    return spark.createDataFrame(PAIR_ROWS, schemas.TRAIN_PAIRS)
