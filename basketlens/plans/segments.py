"""Groups of shoppers that behave alike, by how much they view, add, buy and like and on how many days."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens import schemas
from basketlens.operators import features as fam
from basketlens.session import work_dir
from basketlens.sources import tables

SEGMENTS = 5
# Fits from different starting points, of which the closest groups are kept.
STARTS = 4
MEASURES = [f"user{action}Count" for action, _ in schemas.ACTIONS] + ["userActionDays"]


def shopper_behaviour(log: DataFrame) -> DataFrame:
    """One row per user with the logarithm of one plus each measure; a measure without rows is 0."""
    counts = fam.key_features(log, fam.USER_KEYS, [fam.COUNT, fam.ACTION_DAYS])
    return counts.select("user_id", *[F.log1p(F.coalesce(F.col(m), F.lit(0)).cast("double")).alias(m) for m in MEASURES])


def fit_segments(behaviour: DataFrame, k: int = SEGMENTS, starts: int = STARTS) -> PipelineModel:
    """Scale the measures to mean 0 and deviation 1 and find ``k`` groups; can be saved and loaded.

    Users with equal measures always share a group, so fewer than ``k`` are found if there are
    fewer different users. ``behaviour`` must have rows.
    """
    scale = Pipeline(
        stages=[
            VectorAssembler(inputCols=MEASURES, outputCol="measures"),
            StandardScaler(inputCol="measures", outputCol="scaled", withMean=True, withStd=True),
        ]
    ).fit(behaviour)
    scaled = scale.transform(behaviour).select("scaled").persist()
    try:
        fits = [
            KMeans(featuresCol="scaled", predictionCol="group", k=k, seed=seed, maxIter=200, tol=1e-5).fit(scaled)
            for seed in range(1, starts + 1)
        ]
        best = min(fits, key=lambda fit: fit.summary.trainingCost)
    finally:
        scaled.unpersist()
    return PipelineModel(stages=[*scale.stages, best])


def place_in_segments(model: PipelineModel, behaviour: DataFrame) -> DataFrame:
    """user_id and segment, from 1 for the least active group on; new shoppers can be placed as well."""
    centres = [float(sum(centre)) for centre in model.stages[-1].clusterCenters()]
    by_activity = sorted(range(len(centres)), key=centres.__getitem__)
    numbers = F.array(*[F.lit(by_activity.index(group) + 1) for group in range(len(centres))])
    return model.transform(behaviour).select("user_id", numbers[F.col("group")].cast("int").alias("segment"))


def shopper_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All shoppers of the log in five segments; the model is kept under the work folder."""
    work = work_dir(spark, data_dir, "shopper_segments")
    shopper_behaviour(tables.user_log(spark, data_dir)).write.mode("overwrite").parquet(f"{work}/behaviour")
    behaviour = spark.read.parquet(f"{work}/behaviour")
    if behaviour.isEmpty():
        return behaviour.select("user_id", F.lit(None).cast("int").alias("segment"))
    model = fit_segments(behaviour)
    model.write().overwrite().save(f"{work}/model")
    return place_in_segments(model, behaviour)
