"""Feature families, blocks and the matrix against the slow one-join-per-feature SQL."""

import pytest

from basketlens import schemas
from basketlens.operators import features as fam
from basketlens.plans import features
from basketlens.sources import tables

from .helpers import assert_matches_sql, duck

FAMILY = [
    (features.pair_action_counts, features.PAIR_ACTION_COUNTS_SQL),
    (features.pair_distinct_items, features.PAIR_DISTINCT_ITEMS_SQL),
    (features.pair_distinct_categories, features.PAIR_DISTINCT_CATEGORIES_SQL),
    (features.pair_top_category, features.PAIR_TOP_CATEGORY_SQL),
    (features.pair_active_days, features.PAIR_ACTIVE_DAYS_SQL),
    (features.user_action_counts, features.USER_ACTION_COUNTS_SQL),
    (features.user_distinct_items, features.USER_DISTINCT_ITEMS_SQL),
    (features.user_distinct_categories, features.USER_DISTINCT_CATEGORIES_SQL),
    (features.user_top_category, features.USER_TOP_CATEGORY_SQL),
    (features.user_active_days, features.USER_ACTIVE_DAYS_SQL),
]


@pytest.fixture(params=["sf001", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("fn,sql", FAMILY, ids=[f.__name__ for f, _ in FAMILY])
def test_family_matches_sql(spark, data, fn, sql):
    assert_matches_sql(fn(tables.user_log(spark, data)), duck(data), sql)


def test_matrix_matches_sql(spark, data):
    log, info, pairs = tables.user_log(spark, data), tables.user_info(spark, data), tables.train_pairs(spark, data)
    matrix = features.feature_matrix(log, info, pairs)
    assert matrix.columns == schemas.MATRIX_COLUMNS
    assert_matches_sql(matrix, duck(data), features.FEATURE_MATRIX_SQL)


def test_blocks_match_sql(spark, odd):
    log, info, pairs = tables.user_log(spark, odd), tables.user_info(spark, odd), tables.train_pairs(spark, odd)
    con = duck(odd)
    for name, sql in (
        ("pair_actions", features.FEATURE_BLOCK_PAIR_ACTIONS_SQL),
        ("pair_categories", features.FEATURE_BLOCK_PAIR_CATEGORIES_SQL),
        ("user_actions", features.FEATURE_BLOCK_USER_ACTIONS_SQL),
        ("user_categories", features.FEATURE_BLOCK_USER_CATEGORIES_SQL),
    ):
        assert_matches_sql(features.feature_block(log, info, pairs, name), con, sql)


def test_matrix_csv_round_trip_is_identity(spark, odd, scratch):
    log, info, pairs = tables.user_log(spark, odd), tables.user_info(spark, odd), tables.train_pairs(spark, odd)
    matrix = features.feature_matrix(log, info, pairs)
    features.write_matrix_csv(matrix, scratch + "/m")
    features.write_matrix_csv(matrix, scratch + "/m")  # a second write replaces the first
    back = features.read_matrix_csv(spark, scratch + "/m")
    assert back.schema == matrix.schema or [f.dataType for f in back.schema] == [f.dataType for f in matrix.schema]
    assert sorted(back.collect()) == sorted(matrix.collect())


def test_invariants_are_clean_and_catch_breaks(spark, odd):
    from pyspark.sql import functions as F

    log, info, pairs = tables.user_log(spark, odd), tables.user_info(spark, odd), tables.train_pairs(spark, odd)
    matrix = features.feature_matrix(log, info, pairs)
    report = {r["check"]: r["violations"] for r in features.matrix_invariants(matrix).collect()}
    assert set(report) == set(features.INVARIANT_CHECKS) and all(v == 0 for v in report.values())
    broken = matrix.withColumn("merchantViewItemNum", F.col("merchantViewCount") + 1).unionByName(matrix.limit(1))
    report = {r["check"]: r["violations"] for r in features.matrix_invariants(broken).collect()}
    assert report["item_le_count"] > 0 and report["one_row_per_pair"] == 2
    with pytest.raises(features.InvariantViolation):
        features.assert_invariants(features.matrix_invariants(broken))


def test_pair_counts_sum_to_user_counts(spark, odd):
    from pyspark.sql import functions as F

    log = tables.user_log(spark, odd)
    pair = features.pair_action_counts(log)
    summed = pair.groupBy("user_id").agg(
        *[F.sum(f"merchant{a}Count").alias(f"user{a}Count") for a, _ in schemas.ACTIONS]
    )
    user = features.user_action_counts(log)
    assert sorted(summed.collect()) == sorted(user.select(summed.columns).collect())


def test_features_survive_repartitioning(spark, odd):
    log = tables.user_log(spark, odd)
    a = features.user_top_category(log)
    b = features.user_top_category(log.repartition(13, "item_id"))
    assert sorted(a.collect()) == sorted(b.collect())


def test_families_with_one_user_holding_a_third_of_rows(spark):
    import random

    from .helpers import duck_tables

    # Made-up log: user 7 holds a third of the rows; NULL categories, days and codes are mixed in.
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        user = 7 if i % 3 == 0 else rng.randint(1, 60)
        item = rng.randint(1, 40)
        cat = None if rng.random() < 0.05 else item % 6
        day = None if rng.random() < 0.02 else rng.choice([511, 612, 1111, 1112])
        action = None if rng.random() < 0.02 else rng.choice([0, 0, 0, 1, 2, 3, 4])
        rows.append((user, item, cat, item % 5, 1, day, action, None))
    log = spark.createDataFrame(rows, schemas.USER_LOG).repartition(5)
    con = duck_tables({"user_log": log})
    assert_matches_sql(features.user_features(log), con, features.USER_FEATURES_SQL)
    assert_matches_sql(features.pair_features(log), con, features.PAIR_FEATURES_SQL)


def test_single_counts_need_one_shuffle(spark, odd):
    plan = features.pair_action_counts(tables.user_log(spark, odd))._jdf.queryExecution().toString()
    physical = plan[plan.index("== Physical Plan ==") :]
    assert physical.count("Exchange hashpartitioning") == 1 and "Generate" not in physical


def test_rows_of_pairs_keeps_every_row_of_wanted_pairs(spark, odd):
    log = tables.user_log(spark, odd)
    pairs = tables.train_pairs(spark, odd)
    got = features.fam.rows_of_pairs(log, pairs)
    assert got.columns == log.columns
    wanted = {(r[0], r[1]) for r in pairs.select("user_id", "merchant_id").collect() if None not in tuple(r)}
    want = [r for r in log.collect() if (r["user_id"], r["merchant_id"]) in wanted]
    assert sorted(map(str, got.collect())) == sorted(map(str, want)) and want


def test_repeated_pairs_are_not_collected_on_the_driver(spark, scratch):
    # Few bytes on disk, a million pairs in memory.
    spark.range(1_000_000).selectExpr("id AS user_id", "1L AS merchant_id", "0 AS label").write.parquet(f"{scratch}/pairs")
    log = spark.createDataFrame([(5, 1, 1, 1, 1, 511, 0, None), (5, 1, 1, 2, 1, 511, 0, None)], schemas.USER_LOG)
    rows = fam.rows_of_pairs(log, spark.read.parquet(f"{scratch}/pairs"))
    assert "Broadcast" not in rows._jdf.queryExecution().executedPlan().toString()
    assert [(r.user_id, r.merchant_id) for r in rows.collect()] == [(5, 1)]


def test_profiles_are_not_collected_on_the_driver(spark, scratch):
    # Few bytes on disk, a million profiles in memory.
    spark.range(1_000_000).selectExpr("id AS user_id", "3 AS age_range", "1 AS gender").write.parquet(f"{scratch}/info")
    info = spark.read.parquet(f"{scratch}/info")
    log = spark.createDataFrame([(5, 1, 1, 1, 1, 511, 0, None)], schemas.USER_LOG)
    pairs = spark.createDataFrame([(5, 1, 0), (1_000_000, 1, 1)], schemas.TRAIN_PAIRS)
    for table in (features.feature_matrix(log, info, pairs), features.feature_block(log, info, pairs, "pair_actions")):
        assert "Broadcast" not in table._jdf.queryExecution().executedPlan().toString()
        assert {(r.user_id, r.age_range, r.gender) for r in table.collect()} == {(5, 3, 1), (1_000_000, None, None)}


def test_facts_of_a_user_lie_in_few_partitions(spark):
    from pyspark.sql import functions as F

    rows = [(user, item, item % 50, 1, 1, 511, item % 4, None) for user in (1, 2) for item in range(500)]
    log = spark.createDataFrame(rows, schemas.USER_LOG)
    # Many tasks, as over a large log.
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        facts = fam.facts_of(log, fam.USER_KEYS).withColumn("partition", F.spark_partition_id())
        used = {r.user_id: r.partitions for r in facts.groupBy("user_id").agg(F.count_distinct("partition").alias("partitions")).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert set(used) == {1, 2} and all(1 < n <= 8 for n in used.values())


@pytest.mark.parametrize("every,heavy", [(3, [7]), (100, [])])
def test_blocks_with_and_without_a_heavy_user(spark, scratch, every, heavy):
    import random

    from .helpers import duck_tables

    # Made-up log: user 7 holds a third of the rows, or few; there are NULLs, repeated rows and rows without a user.
    rng = random.Random(5)
    rows = []
    for i in range(1500):
        user = 7 if i % every == 0 else rng.choice([None, *range(1, 41)])
        item = rng.randint(1, 30)
        cat, day = rng.choice([None, item % 6, item % 4]), rng.choice([None, 511, 631, 1111, 1112])
        rows.append((user, item, cat, item % 5, 1, day, rng.choice([None, 0, 0, 1, 2, 3, 4]), None))
    log = spark.createDataFrame(rows + rows[:50], schemas.USER_LOG)
    pairs = [(user, merchant, (user + merchant) % 2) for user in range(1, 50) for merchant in range(3)]
    pairs = spark.createDataFrame(pairs + pairs[:9], schemas.TRAIN_PAIRS)
    info = spark.createDataFrame([(7, 3, 1), (7, 2, None), (8, None, 0)], schemas.USER_INFO)
    assert fam.heavy_users(log) == heavy
    con = duck_tables({"user_log": log, "user_info": info, "train_pairs": pairs})
    assert_matches_sql(features.matrix_via_blocks(spark, log, info, pairs, scratch), con, features.FEATURE_MATRIX_SQL)


def test_rows_of_usual_users_are_shuffled_once(spark, odd):
    log, pairs = tables.user_log(spark, odd), tables.train_pairs(spark, odd)
    rows = fam.rows_of_pairs(log, pairs, spread=False)
    for table, keys in ((log, fam.USER_KEYS), (rows, fam.PAIR_KEYS)):
        plan = fam.key_features(table, keys, spread=False)._jdf.queryExecution().executedPlan().toString()
        above_facts, below = plan.split("Generate")
        assert "Exchange" not in above_facts and "Exchange" in below
