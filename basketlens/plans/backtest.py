"""Would the repeat-purchase forest have worked? Tests on past months, and a choice of settings."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens import schemas
from basketlens.operators import features as fam
from basketlens.plans.features import feature_matrix, matrix_by_month
from basketlens.plans.model import exact_auc, feature_vectors, fit_forest, score, with_split
from basketlens.session import work_dir
from basketlens.sources import tables

FIRST_TEST_MONTH, LAST_TEST_MONTH = 6, 10

FOLDS = 3
TREES = (20, 50)
DEPTHS = (5, 10)


def _before(month: int) -> F.Column:
    """Days before a month, as a range that a scan can skip by."""
    return F.col("time_stamp") < month * 100


def month_pairs(log: DataFrame, month: int) -> DataFrame:
    """Distinct pairs with a purchase in ``month``; label 1 if they also have one in the next."""
    later = F.col("time_stamp") >= (month + 1) * 100
    bought = log.where((F.col("action_type") == schemas.BUY) & ~_before(month) & _before(month + 2))
    seen = bought.groupBy(*fam.PAIR_KEYS).agg(F.min(later).alias("only_later"), F.max(later).alias("again"))
    return seen.where(~F.col("only_later")).select(*fam.PAIR_KEYS, F.col("again").cast("int").alias("label"))


def month_vectors(log: DataFrame, info: DataFrame, months: Sequence[int], work: str) -> Iterator[DataFrame]:
    """For each month, the vectors of its pairs as they were known at its end.

    The features of all months are made together, so the log is read and grouped as often for
    many months as for one. Tables are stored under ``work``.
    """
    spark = log.sparkSession
    listed = reduce(DataFrame.unionByName, [month_pairs(log, month).withColumn("month", F.lit(month)) for month in months])
    listed.write.mode("overwrite").parquet(f"{work}/pairs")
    pairs = spark.read.parquet(f"{work}/pairs")
    vectors = feature_vectors(matrix_by_month(log, info, pairs, months), "month")
    vectors.write.mode("overwrite").partitionBy("month").parquet(f"{work}/vectors")
    # Without pairs there are no files to take the columns from.
    stored = spark.read.schema(vectors.schema).parquet(f"{work}/vectors")
    for month in months:
        yield stored.where(F.col("month") == month).drop("month")


def backtest(
    log: DataFrame, info: DataFrame, work: str, first: int = FIRST_TEST_MONTH, last: int = LAST_TEST_MONTH, **forest_settings
) -> DataFrame:
    """Test AUC for each month from ``first`` to ``last``, of a forest that knows only the months before.

    A forest fitted on the pairs of the month before scores the month's pairs. Log rows after
    the month that follows a tested one change nothing in its row. The AUC is NULL if either
    set of pairs lacks a label.
    """
    rows, train, train_counts = [], None, None
    for month, vectors in zip(range(first - 1, last + 1), month_vectors(log, info, range(first - 1, last + 1), work)):
        pairs, repeaters = vectors.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
        if train is not None:
            auc = None
            if 0 < repeaters < pairs and 0 < train_counts[1] < train_counts[0]:
                model = fit_forest(train.withColumn("split", F.lit("train")), **forest_settings)
                auc = exact_auc(score(model, vectors.withColumn("split", F.lit("test"))))
            rows.append((month, train_counts[0], pairs, repeaters, auc))
        train, train_counts = vectors, (pairs, repeaters)
    return log.sparkSession.createDataFrame(rows, "month int, train_pairs long, test_pairs long, test_repeaters long, auc double")


def _auc(model: PipelineModel, rows: DataFrame) -> float | None:
    """Exact AUC of the model on the rows; None if they lack a label."""
    low, high = rows.agg(F.min("label"), F.max("label")).first()
    return exact_auc(score(model, rows)) if low != high else None


def select_forest(
    vectors: DataFrame,
    trees: Sequence[int] = TREES,
    depths: Sequence[int] = DEPTHS,
    folds: int = FOLDS,
    **split,
) -> tuple[DataFrame, PipelineModel]:
    """Choose forest settings by cross-validation on the 'train' rows; the choice is tested once.

    Each 'train' row lies in one of ``folds`` folds, by a hash of its pair, and is scored by a
    forest fitted on the other folds. ``cv_auc`` is the mean over the folds that have both
    labels. The highest wins, ties go to fewer trees, then to the lower depth. ``split`` takes
    the seed and train_share of the split.

    Returns a row per setting (test_auc is NULL for all but the chosen one) and the chosen
    forest, fitted on all 'train' rows.
    """
    rows = with_split(vectors, **split).withColumn("fold", F.pmod(F.xxhash64(F.lit("fold"), *fam.PAIR_KEYS), F.lit(folds)))
    train = rows.where(F.col("split") == "train").persist()
    labels = {r["fold"]: r["labels"] for r in train.groupBy("fold").agg(F.countDistinct("label").alias("labels")).collect()}
    results = []
    for n, depth in product(sorted(trees), sorted(depths)):
        aucs = [
            exact_auc(score(fit_forest(train.where(F.col("fold") != fold), numTrees=n, maxDepth=depth), train.where(F.col("fold") == fold)))
            for fold in range(folds)
            if labels.get(fold) == 2
        ]
        results.append((n, depth, sum(aucs) / len(aucs) if aucs else None))
    best = max(results, key=lambda r: -1.0 if r[2] is None else r[2])
    model = fit_forest(train, numTrees=best[0], maxDepth=best[1])
    train.unpersist()
    test_auc = _auc(model, rows.where(F.col("split") == "test"))
    report = [(*r, r is best, test_auc if r is best else None) for r in results]
    return vectors.sparkSession.createDataFrame(report, "trees int, max_depth int, cv_auc double, chosen boolean, test_auc double"), model


# Jobs over a folder of Parquet tables.


def repeat_purchase_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    log, info = tables.user_log(spark, data_dir), tables.user_info(spark, data_dir)
    return backtest(log, info, work_dir(spark, data_dir, "repeat_purchase_backtest"))


def repeat_purchase_model_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forest settings, keep the chosen forest under the work folder, and return the comparison."""
    work = work_dir(spark, data_dir, "repeat_purchase_model_selection")
    log, info, pairs = (read(spark, data_dir) for read in (tables.user_log, tables.user_info, tables.train_pairs))
    feature_vectors(feature_matrix(log, info, pairs)).write.mode("overwrite").parquet(f"{work}/vectors")
    report, model = select_forest(spark.read.parquet(f"{work}/vectors"))
    model.write().overwrite().save(f"{work}/model")
    return report
