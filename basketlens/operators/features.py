"""Features keyed by (user, merchant) or by user, computed straight from the action log.

Action counts are one partially aggregated ``groupBy``. The other features need
distinct or most frequent values, which take two steps: the log is first reduced to
facts (key, kind, action, value -> rows), then to one row per key. Each key's facts are
dealt by their value to a few partitions, so a user or pair with a third of all rows is
not left to one task, and the second step shuffles a few partial rows per key, however many
tasks there are. Keys that are known to fit into one task need less: their log rows are dealt by
key, and both steps follow without another shuffle. Only the facts that the wanted features need are built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens import schemas

PAIR_KEYS = ["user_id", "merchant_id"]
USER_KEYS = ["user_id"]
PREFIX = {tuple(PAIR_KEYS): "merchant", tuple(USER_KEYS): "user"}

COUNT, ITEM_NUM, CAT_NUM, CAT_MOST = schemas.MEASURES
ACTION_DAYS = "ActionDays"
ALL_FEATURES = (*schemas.MEASURES, ACTION_DAYS)

_CATS, _ITEMS, _DAYS = 0, 1, 2

# The facts of one key lie in this many partitions at most.
_FACT_SALTS = 8

# The log rows of one wanted key are spread over this many join keys.
_JOIN_SALTS = 8


def action_counts(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key and action; NULL where the key has no row with the action."""
    prefix = PREFIX[tuple(keys)]
    return log.groupBy(*keys).agg(
        *[
            F.sum(F.when(F.col("action_type") == code, F.lit(1))).cast("long").alias(f"{prefix}{name}Count")
            for name, code in schemas.ACTIONS
        ]
    )


def active_days(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct non-NULL days per key, grouped by nothing but key and day to keep the groups small."""
    return log.groupBy(*keys).agg(F.count_distinct("time_stamp").alias(f"{PREFIX[tuple(keys)]}{ACTION_DAYS}"))


# Ordering key of a (category, rows) candidate for the favourite category: more
# rows first, then a non-NULL category, then the lower id. It is unique per
# category, so ``max_by`` picks one winner, and it is a number, so the
# aggregate stays a hash aggregate. Ids are shifted by 2^63 into [0, 2^64).
_ID_SPAN = 2**64
_ID_SHIFT = 2**63


def _decimal(value: int) -> F.Column:
    return F.lit(str(value)).cast("decimal(38,0)")


def _favourite_key(rows: F.Column, cat: F.Column) -> F.Column:
    present = F.when(cat.isNotNull(), F.lit(1)).otherwise(F.lit(0))
    tie = F.when(cat.isNull(), _decimal(0)).otherwise(
        _decimal(_ID_SPAN) - (cat.cast("decimal(38,0)") + _decimal(_ID_SHIFT))
    )
    return (rows * 2 + present).cast("decimal(38,0)") * _decimal(_ID_SPAN + 1) + tie


def _kinds(features: Sequence[str]) -> list[int]:
    """Kinds of facts that the features need; every row of the log has one fact of each."""
    kinds = []
    if CAT_NUM in features or CAT_MOST in features:
        kinds.append(_CATS)
    if ITEM_NUM in features or (COUNT in features and not kinds):
        kinds.append(_ITEMS)
    if ACTION_DAYS in features:
        kinds.append(_DAYS)
    return kinds


def _fact_rows(log: DataFrame, columns: Sequence[str], features: Sequence[str]) -> DataFrame:
    """The facts of each log row, with the row's ``columns``; a day counts for all actions together."""
    action = F.col("action_type").cast("int")
    parts = {
        _CATS: (action, F.col("cat_id")),
        _ITEMS: (action, F.col("item_id")),
        _DAYS: (F.lit(None).cast("int"), F.col("time_stamp")),
    }
    structs = [
        F.struct(F.lit(kind).alias("kind"), parts[kind][0].alias("action"), parts[kind][1].cast("long").alias("value"))
        for kind in _kinds(features)
    ]
    return log.select(*columns, F.inline(F.array(*structs)))


def _merged_facts(facts: DataFrame, keys: Sequence[str], *counts: F.Column) -> DataFrame:
    """Facts of the same key, kind, action and value as one, with ``counts`` of their rows.

    They are dealt out by key and salt before they are grouped. Grouping alone would deal them by
    value, which leaves each key with a partial row of all its features in nearly every task.
    """
    salted = facts.withColumn("salt", F.pmod(F.hash("kind", "value"), F.lit(_FACT_SALTS))).repartition(*keys, "salt")
    return salted.groupBy(*keys, "salt", "kind", "action", "value").agg(*counts).drop("salt")


def _partitions(log: DataFrame) -> int:
    """Twice the usual number, for facts that take far more memory than the rows that they are made of."""
    return 2 * int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _dealt_by_key(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The table with all rows of a key in one partition."""
    return table.repartition(_partitions(table), *keys)


def facts_of(
    log: DataFrame, keys: Sequence[str], features: Sequence[str] = ALL_FEATURES, spread: bool = True
) -> DataFrame:
    """What the features need to know: rows ``n`` per key, kind, action and value.

    Without ``spread`` the log rows are dealt out by key alone, before facts are made of them. This
    shuffles each row once, not once for each of its facts, but leaves all of a key to one task.
    """
    n = F.count(F.lit(1)).alias("n")
    if spread:
        return _merged_facts(_fact_rows(log, keys, features), keys, n)
    return _fact_rows(_dealt_by_key(log, keys), keys, features).groupBy(*keys, "kind", "action", "value").agg(n)


def heavy_users(log: DataFrame) -> list[int]:
    """The users with more log rows than there are in an average partition of ``_dealt_by_key``: fewer than partitions."""
    rows = log.where("user_id IS NOT NULL").groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    average = rows.agg((F.sum("n") / _partitions(log)).alias("average"))
    return [row["user_id"] for row in rows.join(F.broadcast(average), F.col("n") > F.col("average")).collect()]


def facts_by_month(log: DataFrame, keys: Sequence[str], wanted: DataFrame, months: Sequence[int]) -> DataFrame:
    """For each key and ``month`` in ``wanted``, its facts as they were known at the end of that month.

    The log is grouped once for all ``months``, with a count for each. A fact is then listed for
    the months that know it and want its key, which are kept as the bits of one number.
    """
    per_key = wanted.groupBy(*keys).agg(F.bit_or(F.expr("shiftleft(1, month)")).alias("wanted"))
    rows = _fact_rows(rows_of_keys(log, per_key, keys), [*keys, "wanted", "time_stamp"], ALL_FEATURES)
    counts = [F.count_if(F.col("time_stamp") < (month + 1) * 100).alias(f"n{month}") for month in months]
    facts = _merged_facts(rows, [*keys, "wanted"], *counts)
    known = [F.struct(F.lit(month).alias("month"), F.col(f"n{month}").alias("n")) for month in months]
    listed = facts.select(*keys, "wanted", "kind", "action", "value", F.inline(F.array(*known)))
    return listed.where("n > 0 AND (shiftright(wanted, month) & 1) = 1").drop("wanted")


def key_features(
    log: DataFrame, keys: Sequence[str], features: Sequence[str] = ALL_FEATURES, spread: bool = True
) -> DataFrame:
    """The wanted features for every key (pair or user) with at least one log row.

    For each action A in View, Add, Buy, Like: ``ACount`` rows, ``AItemNum``
    distinct non-NULL items, ``ACatNum`` distinct non-NULL categories,
    ``ACatMost`` the category on most rows (NULL counts as a value; ties go to a
    non-NULL value, then the lowest id); all NULL when no row has action A.
    ``ActionDays`` counts distinct non-NULL days over all rows. Names are prefixed
    with ``merchant`` for pairs and ``user`` for users. ``spread`` is that of ``facts_of``.
    """
    return features_of_facts(facts_of(log, keys, features, spread), keys, features)


def features_of_facts(
    facts: DataFrame, keys: Sequence[str], features: Sequence[str] = ALL_FEATURES, by: Sequence[str] = ()
) -> DataFrame:
    """The features of ``key_features`` from facts made for at least the same features; one row per key and ``by``."""
    prefix = PREFIX[tuple(keys)]
    counted = _kinds(features)[0]
    columns = []
    for feature in schemas.MEASURES:
        if feature not in features:
            continue
        for name, code in schemas.ACTIONS:
            # Every row of the action has one fact of the first kind.
            rows = f"sum(n) FILTER (WHERE kind = {counted} AND action = {code})"
            items = f"count(value) FILTER (WHERE kind = {_ITEMS} AND action = {code})"
            cats = f"FILTER (WHERE kind = {_CATS} AND action = {code})"
            column = {
                COUNT: rows,
                ITEM_NUM: f"CASE WHEN {rows} > 0 THEN {items} END",
                CAT_NUM: f"CASE WHEN {rows} > 0 THEN count(value) {cats} END",
                CAT_MOST: f"max_by(value, weight) {cats}",
            }[feature]
            columns.append(F.expr(f"{column} AS {prefix}{name}{feature}"))
    if ACTION_DAYS in features:
        columns.append(F.expr(f"count(value) FILTER (WHERE kind = {_DAYS}) AS {prefix}{ACTION_DAYS}"))
    return facts.withColumn("weight", _favourite_key(F.col("n"), F.col("value"))).groupBy(*keys, *by).agg(*columns)


def rows_of_keys(log: DataFrame, wanted: DataFrame, keys: Sequence[str], spread: bool = True) -> DataFrame:
    """Log rows whose key occurs in ``wanted``, which has one row per key, with the other columns of that row.

    The join key carries a salt taken from the log row, and each wanted key is repeated for every
    salt, so a key with very many rows is not joined in one task. Without ``spread`` there is no
    salt, and the result has all rows of a key in one partition. The wanted keys are
    always shuffled and sorted: Spark guesses their size from the table's files, which
    are many times smaller than the rows, and would collect them on the driver to broadcast them.
    """
    if not spread:
        return _dealt_by_key(log, keys).join(_dealt_by_key(wanted, keys).hint("merge"), [*keys])
    salt = F.pmod(F.hash("item_id", "time_stamp"), F.lit(_JOIN_SALTS))
    salts = F.explode(F.sequence(F.lit(0), F.lit(_JOIN_SALTS - 1)))
    repeated = wanted.select("*", salts.alias("salt")).hint("merge")
    return log.withColumn("salt", salt).join(repeated, [*keys, "salt"]).drop("salt")


def rows_of_pairs(log: DataFrame, pairs: DataFrame, spread: bool = True) -> DataFrame:
    """Log rows whose (user, merchant) occurs in ``pairs``."""
    return rows_of_keys(log, pairs.select(*PAIR_KEYS).distinct(), PAIR_KEYS, spread).select(log.columns)
