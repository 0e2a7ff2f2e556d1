"""Segments: groups around their means, and a kept model that places shoppers as before."""

import numpy as np
from pyspark.ml import PipelineModel

from basketlens.plans import segments
from basketlens.sources import tables


def test_segments_are_close_groups(spark, sf001, scratch):
    segments.shopper_behaviour(tables.user_log(spark, sf001)).write.parquet(f"{scratch}/behaviour")
    behaviour = spark.read.parquet(f"{scratch}/behaviour")
    model = segments.fit_segments(behaviour)
    placed = {r["user_id"]: r["segment"] for r in segments.place_in_segments(model, behaviour).collect()}
    rows = behaviour.collect()
    points = np.array([[r[m] for m in segments.MEASURES] for r in rows])
    points = (points - points.mean(0)) / points.std(0)
    own = np.array([placed[r["user_id"]] for r in rows])
    assert len(placed) == len(rows) and set(own) == {1, 2, 3, 4, 5}
    means = np.array([points[own == s].mean(0) for s in range(1, 6)])
    assert list(means.sum(1)) == sorted(means.sum(1))
    distances = ((points[:, None] - means) ** 2).sum(2)
    assert (distances.argmin(1) + 1 == own).mean() >= 0.99
    assert distances[np.arange(len(own)), own - 1].sum() <= 0.25 * (points**2).sum()

    model.save(f"{scratch}/model")
    again = segments.place_in_segments(PipelineModel.load(f"{scratch}/model"), behaviour)
    assert {r["user_id"]: r["segment"] for r in again.collect()} == placed


def test_equal_shoppers_share_a_segment(spark):
    same = spark.createDataFrame([(u, *[1.0] * 5) for u in range(6)], ["user_id", *segments.MEASURES])
    placed = segments.place_in_segments(segments.fit_segments(same), same).collect()
    assert len(placed) == 6 and len({r["segment"] for r in placed}) == 1
