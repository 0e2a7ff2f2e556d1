"""Backtest and model selection: past months only, fixed folds, and a model that can be loaded."""

from basketlens.plans import backtest, features
from basketlens.sources import tables


def _rows(frame):
    return [tuple(r) for r in frame.collect()]


def test_more_months_need_no_more_passes_over_the_log(spark, sf001):
    log, info = tables.user_log(spark, sf001), tables.user_info(spark, sf001)
    pairs = spark.createDataFrame([(1, 1, 0, 6)], "user_id long, merchant_id long, label int, month int")

    def steps(months):
        plan = features.matrix_by_month(log, info, pairs, months)._jdf.queryExecution().executedPlan().toString()
        return plan.count("FileScan"), plan.count("Exchange")

    assert steps((6,)) == steps((6, 7, 8, 9)) and steps((6,))[0] == 3


def test_later_rows_change_nothing(spark, sf001, scratch):
    log, info = tables.user_log(spark, sf001), tables.user_info(spark, sf001)
    whole = _rows(backtest.backtest(log, info, f"{scratch}/whole", 6, 7, numTrees=3))
    cut = _rows(backtest.backtest(log.where("time_stamp < 900"), info, f"{scratch}/cut", 6, 7, numTrees=3))
    assert whole == cut and [r[0] for r in whole] == [6, 7] and all(r[4] > 0.5 for r in whole)


def test_months_without_buyers_have_a_row(spark, sf001, scratch):
    log = tables.user_log(spark, sf001).where("time_stamp >= 900")
    found = _rows(backtest.backtest(log, tables.user_info(spark, sf001), scratch, 6, 8, numTrees=2))
    assert found == [(month, 0, 0, 0, None) for month in (6, 7, 8)]
