"""The repeat-purchase feature matrix: profile, 17 pair and 17 user features per labelled pair.

Single features are aggregated straight from the log. The matrix reads the log once for the
pair features, keeping only rows of labelled pairs before anything is grouped, and once for
the user features, then joins both and the profile to the labelled pairs.
The block functions produce the same columns as four separate tables, the layout
in which the features are exchanged as comma-separated folders.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens import schemas
from basketlens.operators import features as fam
from basketlens.operators.profiles import one_per_user
from basketlens.plans.activity import labelled_pairs
from basketlens.session import work_dir
from basketlens.sources import csv_io, tables

BLOCK_PAIR_ACTIONS = ["age_range", "gender"] + [c for c in schemas.PAIR_FEATURES if c.endswith(("Count", "ItemNum"))]
BLOCK_PAIR_CATEGORIES = [c for c in schemas.PAIR_FEATURES if c.endswith(("CatNum", "CatMost", "ActionDays"))]
BLOCK_USER_ACTIONS = [c for c in schemas.USER_FEATURES if c.endswith(("Count", "ItemNum"))]
BLOCK_USER_CATEGORIES = [c for c in schemas.USER_FEATURES if c.endswith(("CatNum", "CatMost", "ActionDays"))] + ["label"]
BLOCKS = {
    "pair_actions": BLOCK_PAIR_ACTIONS,
    "pair_categories": BLOCK_PAIR_CATEGORIES,
    "user_actions": BLOCK_USER_ACTIONS,
    "user_categories": BLOCK_USER_CATEGORIES,
}

_MATRIX_TYPES = {f.name: f.dataType for f in schemas.MATRIX.fields}


def block_schema(name: str) -> T.StructType:
    """Columns and types of one block: the pair keys, then the block's features."""
    cols = ["user_id", "merchant_id"] + BLOCKS[name]
    return T.StructType([T.StructField(c, _MATRIX_TYPES[c]) for c in cols])


def _typed(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.selectExpr(*[f"CAST({c} AS {_MATRIX_TYPES[c].simpleString()}) AS {c}" for c in columns])


# Features of every active key.


def pair_features(log: DataFrame) -> DataFrame:
    """All 17 pair features for every (user, merchant) with a log row."""
    return fam.key_features(log, fam.PAIR_KEYS)


def user_features(log: DataFrame) -> DataFrame:
    """All 17 user features for every user with a log row."""
    return fam.key_features(log, fam.USER_KEYS)


def pair_action_counts(log: DataFrame) -> DataFrame:
    return fam.action_counts(log, fam.PAIR_KEYS)


def pair_distinct_items(log: DataFrame) -> DataFrame:
    return fam.key_features(log, fam.PAIR_KEYS, [fam.ITEM_NUM])


def pair_distinct_categories(log: DataFrame) -> DataFrame:
    return fam.key_features(log, fam.PAIR_KEYS, [fam.CAT_NUM])


def pair_top_category(log: DataFrame) -> DataFrame:
    return fam.key_features(log, fam.PAIR_KEYS, [fam.CAT_MOST])


def pair_active_days(log: DataFrame) -> DataFrame:
    return fam.active_days(log, fam.PAIR_KEYS)


def user_action_counts(log: DataFrame) -> DataFrame:
    return fam.action_counts(log, fam.USER_KEYS)


def user_distinct_items(log: DataFrame) -> DataFrame:
    return fam.key_features(log, fam.USER_KEYS, [fam.ITEM_NUM])


def user_distinct_categories(log: DataFrame) -> DataFrame:
    return fam.key_features(log, fam.USER_KEYS, [fam.CAT_NUM])


def user_top_category(log: DataFrame) -> DataFrame:
    return fam.key_features(log, fam.USER_KEYS, [fam.CAT_MOST])


def user_active_days(log: DataFrame) -> DataFrame:
    return fam.active_days(log, fam.USER_KEYS)


# Features on the labelled pairs.


def _of_users(log: DataFrame, heavy: Sequence[int] | None, make: Callable[[DataFrame, bool], DataFrame]) -> DataFrame:
    """What ``make(rows, spread)`` makes of the log, spreading only the ``heavy`` users over many tasks; all if None.

    Rows without a user may be left out: no labelled pair has them.
    """
    if heavy is None:
        return make(log, True)
    is_heavy = F.col("user_id").isin(list(heavy))
    usual = make(log.where(~is_heavy), False)
    return usual.unionByName(make(log.where(is_heavy), True)) if heavy else usual


def _with_pair_features(
    spine: DataFrame, log: DataFrame, features: Sequence[str] = fam.ALL_FEATURES, heavy: Sequence[int] | None = None
) -> DataFrame:
    def make(rows: DataFrame, spread: bool) -> DataFrame:
        return fam.key_features(fam.rows_of_pairs(rows, spine, spread), fam.PAIR_KEYS, features, spread)

    return spine.join(_of_users(log, heavy, make), fam.PAIR_KEYS, "left")


def _with_user_features(
    spine: DataFrame, log: DataFrame, features: Sequence[str] = fam.ALL_FEATURES, heavy: Sequence[int] | None = None
) -> DataFrame:
    def make(rows: DataFrame, spread: bool) -> DataFrame:
        return fam.key_features(rows, fam.USER_KEYS, features, spread)

    return spine.join(_of_users(log, heavy, make), "user_id", "left")


def _with_profile(spine: DataFrame, info: DataFrame) -> DataFrame:
    """Add each user's profile.

    Profiles are always shuffled and sorted: Spark guesses their size from the table's files, which
    are many times smaller than the rows, and would collect them on the driver to broadcast them.
    """
    profiles = one_per_user(info).select("user_id", "age_range", "gender")
    return spine.join(profiles.hint("merge"), "user_id", "left")


def feature_matrix(log: DataFrame, info: DataFrame, pairs: DataFrame) -> DataFrame:
    """One 39-column row per distinct labelled pair; NULLs are never filled."""
    matrix = _with_pair_features(labelled_pairs(pairs), log)
    return _typed(_with_profile(_with_user_features(matrix, log), info), schemas.MATRIX_COLUMNS)


def matrix_by_month(log: DataFrame, info: DataFrame, pairs: DataFrame, months: Sequence[int]) -> DataFrame:
    """The matrix of each month's pairs as it was at the end of that month, with a column ``month``.

    ``pairs`` holds distinct (user_id, merchant_id, label, month) of the given months.
    """
    known, matrix = log.where(F.col("time_stamp") < (max(months) + 1) * 100), pairs
    for keys in (fam.PAIR_KEYS, fam.USER_KEYS):
        facts = fam.facts_by_month(known, keys, pairs, months)
        matrix = matrix.join(fam.features_of_facts(facts, keys, by=["month"]), [*keys, "month"], "left")
    return _with_profile(matrix, info).select("month", *schemas.MATRIX_COLUMNS)


def feature_block(log: DataFrame, info: DataFrame | None, pairs: DataFrame, name: str) -> DataFrame:
    """One of the four feature blocks on the labelled pairs; only its own features are computed."""
    add = _with_pair_features if name.startswith("pair") else _with_user_features
    features = (fam.COUNT, fam.ITEM_NUM) if name.endswith("actions") else (fam.CAT_NUM, fam.CAT_MOST, fam.ACTION_DAYS)
    block = add(labelled_pairs(pairs), log, features)
    if name == "pair_actions":
        block = _with_profile(block, info)
    return _typed(block, ["user_id", "merchant_id"] + BLOCKS[name])


def merge_blocks(blocks: dict[str, DataFrame]) -> DataFrame:
    """Join the four blocks on the pair into the matrix column order."""
    merged = blocks["pair_actions"]
    for name in ("pair_categories", "user_actions", "user_categories"):
        merged = merged.join(blocks[name], fam.PAIR_KEYS, "left")
    return _typed(merged, schemas.MATRIX_COLUMNS)


def write_block(block: DataFrame, path: str) -> None:
    csv_io.write_headed_csv(block, path)


def read_block(spark: SparkSession, path: str, name: str) -> DataFrame:
    return csv_io.read_headed_csv(spark, path, block_schema(name))


def write_matrix_csv(matrix: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the matrix as headed CSV (NULL as an empty field)."""
    csv_io.write_headed_csv(matrix.select(schemas.MATRIX_COLUMNS), path)


def read_matrix_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed matrix CSV by its header names, each column cast to its matrix type."""
    return csv_io.read_headed_csv(spark, path, schemas.MATRIX)


def write_blocks(log: DataFrame, info: DataFrame, pairs: DataFrame, out_dir: str) -> None:
    """Write the four blocks as CSV folders; the features of pairs and of users are each computed once."""
    spark, spine, heavy = log.sparkSession, labelled_pairs(pairs), fam.heavy_users(log)
    families = {
        "pair": _with_profile(_with_pair_features(spine, log, heavy=heavy), info),
        "user": _with_user_features(spine, log, heavy=heavy),
    }
    for family, features in families.items():
        path = f"{out_dir}/features/{family}"
        features.write.mode("overwrite").parquet(path)
        stored = spark.read.parquet(path)
        for name in BLOCKS:
            if name.startswith(family):
                write_block(_typed(stored, ["user_id", "merchant_id"] + BLOCKS[name]), f"{out_dir}/blocks/{name}")


def matrix_via_blocks(spark: SparkSession, log: DataFrame, info: DataFrame, pairs: DataFrame, out_dir: str) -> DataFrame:
    """Write the four blocks as CSV folders, merge them back, and write the headed matrix CSV."""
    write_blocks(log, info, pairs, out_dir)
    merged = merge_blocks({name: read_block(spark, f"{out_dir}/blocks/{name}", name) for name in BLOCKS})
    write_matrix_csv(merged, f"{out_dir}/matrix")
    return read_matrix_csv(spark, f"{out_dir}/matrix")


INVARIANT_CHECKS = (
    "one_row_per_pair",
    "item_le_count",
    "cat_le_count",
    "pair_le_user",
    "days_le_user",
    "null_together",
    "label_binary",
)


def matrix_invariants(matrix: DataFrame) -> DataFrame:
    """Rows violating each law of the matrix; all seven checks are always reported."""
    c = F.col

    def any_of(conds):
        out = F.lit(False)
        for cond in conds:
            out = out | F.coalesce(cond, F.lit(False))
        return out

    prefixes = ("merchant", "user")
    actions = [a for a, _ in schemas.ACTIONS]
    item_le = any_of([c(f"{p}{a}ItemNum") > c(f"{p}{a}Count") for p in prefixes for a in actions])
    cat_le = any_of([c(f"{p}{a}CatNum") > c(f"{p}{a}Count") for p in prefixes for a in actions])
    pair_le = any_of([c(f"merchant{a}Count") > c(f"user{a}Count") for a in actions])
    days_le = F.coalesce(c("merchantActionDays") > c("userActionDays"), F.lit(False))
    together = any_of(
        [
            c(f"{p}{a}Count").isNull() != c(f"{p}{a}{m}").isNull()
            for p in prefixes
            for a in actions
            for m in ("ItemNum", "CatNum")
        ]
        + [c(f"{p}{a}Count").isNull() & c(f"{p}{a}CatMost").isNotNull() for p in prefixes for a in actions]
    )
    label_bad = c("label").isNull() | ~c("label").isin(0, 1)

    per_pair = matrix.groupBy("user_id", "merchant_id").agg(F.count(F.lit(1)).alias("copies"))
    dup_rows = per_pair.agg(F.coalesce(F.sum(F.when(c("copies") > 1, c("copies"))), F.lit(0)).alias("v"))

    def violations(cond):
        return F.count(F.when(cond, True)).cast("long")

    row_checks = matrix.agg(
        violations(item_le).alias("item_le_count"),
        violations(cat_le).alias("cat_le_count"),
        violations(pair_le).alias("pair_le_user"),
        violations(days_le).alias("days_le_user"),
        violations(together).alias("null_together"),
        violations(label_bad).alias("label_binary"),
    )
    dup = dup_rows.select(F.lit("one_row_per_pair").alias("check"), c("v").cast("long").alias("violations"))
    rest = row_checks.selectExpr(
        "stack(6, 'item_le_count', item_le_count, 'cat_le_count', cat_le_count, 'pair_le_user', pair_le_user, "
        "'days_le_user', days_le_user, 'null_together', null_together, 'label_binary', label_binary) "
        "AS (check, violations)"
    )
    return dup.unionByName(rest)


class InvariantViolation(RuntimeError):
    """Raised when the feature matrix breaks one of its laws."""


def assert_invariants(report: DataFrame) -> DataFrame:
    """Fail the run when any check has violations; returns the (tiny, seven-row) report."""
    bad = report.where(F.col("violations") > 0).collect()
    if bad:
        raise InvariantViolation(", ".join(f"{r['check']}={r['violations']}" for r in bad))
    return report


# Jobs over a folder of Parquet tables.


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.user_log(spark, data_dir)


def pair_action_counts_job(spark, data_dir):
    return pair_action_counts(_log(spark, data_dir))


def pair_distinct_items_job(spark, data_dir):
    return pair_distinct_items(_log(spark, data_dir))


def pair_distinct_categories_job(spark, data_dir):
    return pair_distinct_categories(_log(spark, data_dir))


def pair_top_category_job(spark, data_dir):
    return pair_top_category(_log(spark, data_dir))


def pair_active_days_job(spark, data_dir):
    return pair_active_days(_log(spark, data_dir))


def user_action_counts_job(spark, data_dir):
    return user_action_counts(_log(spark, data_dir))


def user_distinct_items_job(spark, data_dir):
    return user_distinct_items(_log(spark, data_dir))


def user_distinct_categories_job(spark, data_dir):
    return user_distinct_categories(_log(spark, data_dir))


def user_top_category_job(spark, data_dir):
    return user_top_category(_log(spark, data_dir))


def user_active_days_job(spark, data_dir):
    return user_active_days(_log(spark, data_dir))


def _inputs(spark: SparkSession, data_dir: str):
    return tables.user_log(spark, data_dir), tables.user_info(spark, data_dir), tables.train_pairs(spark, data_dir)


def feature_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four blocks as CSV folders, merged into the headed matrix CSV, read back."""
    return matrix_via_blocks(spark, *_inputs(spark, data_dir), work_dir(spark, data_dir, "feature_matrix"))


def feature_matrix_csv_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-plan matrix written as headed CSV and read back with names and types from the text."""
    path = work_dir(spark, data_dir, "feature_matrix_csv")
    write_matrix_csv(feature_matrix(*_inputs(spark, data_dir)), path)
    return _typed(csv_io.read_inferred_csv(spark, path), schemas.MATRIX_COLUMNS)


def feature_matrix_invariants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matrix's law report; the run fails if any law is broken."""
    path = work_dir(spark, data_dir, "feature_matrix_invariants")
    matrix_invariants(feature_matrix(*_inputs(spark, data_dir))).write.mode("overwrite").parquet(path)
    return assert_invariants(spark.read.parquet(path))


def _block_job(spark: SparkSession, data_dir: str, name: str, source_format: str) -> DataFrame:
    """One feature block, overwritten as a CSV folder and read back."""
    log, pairs = tables.user_log(spark, data_dir, source_format), tables.train_pairs(spark, data_dir, source_format)
    info = tables.user_info(spark, data_dir, source_format) if name == "pair_actions" else None
    path = work_dir(spark, data_dir, "feature_blocks", name)
    write_block(feature_block(log, info, pairs, name), path)
    return read_block(spark, path, name)


def feature_block_pair_actions_job(spark: SparkSession, data_dir: str, source_format: str = tables.PARQUET) -> DataFrame:
    return _block_job(spark, data_dir, "pair_actions", source_format)


def feature_block_pair_categories_job(spark: SparkSession, data_dir: str, source_format: str = tables.PARQUET) -> DataFrame:
    return _block_job(spark, data_dir, "pair_categories", source_format)


def feature_block_user_actions_job(spark: SparkSession, data_dir: str, source_format: str = tables.PARQUET) -> DataFrame:
    return _block_job(spark, data_dir, "user_actions", source_format)


def feature_block_user_categories_job(spark: SparkSession, data_dir: str, source_format: str = tables.PARQUET) -> DataFrame:
    return _block_job(spark, data_dir, "user_categories", source_format)


# Reference SQL (DuckDB), written the slow way: one join per action and measure.


def _family_sql(keys: list[str], prefix: str) -> str:
    k = ", ".join(keys)

    def on(alias: str) -> str:
        return " AND ".join(f"{alias}.{c} = base.{c}" for c in keys)

    joins, cols = [], []
    for name, code in schemas.ACTIONS:
        a = f"a{code}"
        m = f"m{code}"
        joins.append(
            f"LEFT JOIN (SELECT {k}, count(*) AS c, count(DISTINCT item_id) AS i, count(DISTINCT cat_id) AS g "
            f"FROM user_log WHERE action_type = {code} GROUP BY {k}) {a} ON {on(a)}"
        )
        joins.append(
            f"LEFT JOIN (SELECT {k}, cat_id FROM (SELECT {k}, cat_id, row_number() OVER (PARTITION BY {k} "
            f"ORDER BY count(*) DESC, cat_id IS NULL, cat_id) AS rn FROM user_log WHERE action_type = {code} "
            f"GROUP BY {k}, cat_id) WHERE rn = 1) {m} ON {on(m)}"
        )
    for measure, expr in (("Count", "c"), ("ItemNum", "i"), ("CatNum", "g")):
        for name, code in schemas.ACTIONS:
            cols.append(f"CAST(a{code}.{expr} AS BIGINT) AS {prefix}{name}{measure}")
    for name, code in schemas.ACTIONS:
        cols.append(f"m{code}.cat_id AS {prefix}{name}CatMost")
    cols.append(f"CAST(dd.d AS BIGINT) AS {prefix}ActionDays")
    joins.append(
        f"LEFT JOIN (SELECT {k}, count(DISTINCT time_stamp) AS d FROM user_log GROUP BY {k}) dd ON {on('dd')}"
    )
    base_cols = ", ".join(f"base.{c}" for c in keys)
    return (
        f"SELECT {base_cols}, {', '.join(cols)} FROM (SELECT DISTINCT {k} FROM user_log) base " + " ".join(joins)
    )


PAIR_FEATURES_SQL = _family_sql(["user_id", "merchant_id"], "merchant")
USER_FEATURES_SQL = _family_sql(["user_id"], "user")


def _select_sql(source: str, keys: list[str], columns: list[str]) -> str:
    return f"SELECT {', '.join(keys + columns)} FROM ({source})"


def _cols(features: list[str], suffix: str) -> list[str]:
    return [c for c in features if c.endswith(suffix)]


PAIR_ACTION_COUNTS_SQL = _select_sql(PAIR_FEATURES_SQL, fam.PAIR_KEYS, _cols(schemas.PAIR_FEATURES, "Count"))
PAIR_DISTINCT_ITEMS_SQL = _select_sql(PAIR_FEATURES_SQL, fam.PAIR_KEYS, _cols(schemas.PAIR_FEATURES, "ItemNum"))
PAIR_DISTINCT_CATEGORIES_SQL = _select_sql(PAIR_FEATURES_SQL, fam.PAIR_KEYS, _cols(schemas.PAIR_FEATURES, "CatNum"))
PAIR_TOP_CATEGORY_SQL = _select_sql(PAIR_FEATURES_SQL, fam.PAIR_KEYS, _cols(schemas.PAIR_FEATURES, "CatMost"))
PAIR_ACTIVE_DAYS_SQL = _select_sql(PAIR_FEATURES_SQL, fam.PAIR_KEYS, ["merchantActionDays"])
USER_ACTION_COUNTS_SQL = _select_sql(USER_FEATURES_SQL, fam.USER_KEYS, _cols(schemas.USER_FEATURES, "Count"))
USER_DISTINCT_ITEMS_SQL = _select_sql(USER_FEATURES_SQL, fam.USER_KEYS, _cols(schemas.USER_FEATURES, "ItemNum"))
USER_DISTINCT_CATEGORIES_SQL = _select_sql(USER_FEATURES_SQL, fam.USER_KEYS, _cols(schemas.USER_FEATURES, "CatNum"))
USER_TOP_CATEGORY_SQL = _select_sql(USER_FEATURES_SQL, fam.USER_KEYS, _cols(schemas.USER_FEATURES, "CatMost"))
USER_ACTIVE_DAYS_SQL = _select_sql(USER_FEATURES_SQL, fam.USER_KEYS, ["userActionDays"])

FEATURE_MATRIX_SQL = f"""
WITH spine AS (SELECT user_id, merchant_id, max(label) AS label FROM train_pairs GROUP BY 1, 2),
prof AS (
  SELECT user_id, age_range, gender FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY age_range NULLS LAST, gender NULLS LAST) AS rn
    FROM user_info) WHERE rn = 1),
pf AS ({PAIR_FEATURES_SQL}),
uf AS ({USER_FEATURES_SQL})
SELECT spine.user_id, spine.merchant_id, prof.age_range, prof.gender,
       {", ".join("pf." + c for c in schemas.PAIR_FEATURES)},
       {", ".join("uf." + c for c in schemas.USER_FEATURES)},
       spine.label
FROM spine
LEFT JOIN pf ON pf.user_id = spine.user_id AND pf.merchant_id = spine.merchant_id
LEFT JOIN uf ON uf.user_id = spine.user_id
LEFT JOIN prof ON prof.user_id = spine.user_id
"""


def _block_sql(name: str) -> str:
    return f"SELECT {', '.join(['user_id', 'merchant_id'] + BLOCKS[name])} FROM ({FEATURE_MATRIX_SQL})"


FEATURE_BLOCK_PAIR_ACTIONS_SQL = _block_sql("pair_actions")
FEATURE_BLOCK_PAIR_CATEGORIES_SQL = _block_sql("pair_categories")
FEATURE_BLOCK_USER_ACTIONS_SQL = _block_sql("user_actions")
FEATURE_BLOCK_USER_CATEGORIES_SQL = _block_sql("user_categories")

FEATURE_MATRIX_INVARIANTS_SQL = """
SELECT "check", CAST(0 AS BIGINT) AS violations
FROM (VALUES ('one_row_per_pair'), ('item_le_count'), ('cat_le_count'), ('pair_le_user'), ('days_le_user'),
             ('null_together'), ('label_binary')) t("check")
"""
