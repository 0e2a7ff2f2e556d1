"""Paths to a purchase: the courses of actions that shoppers take at a merchant before they buy."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens import schemas
from basketlens.session import work_dir
from basketlens.sources import tables

#: One pair in so many must follow a path.
PAIRS_PER_PATH = 100
STEPS = (schemas.VIEW, schemas.ADD, schemas.LIKE)


def histories(log: DataFrame) -> DataFrame:
    """For each (user, merchant) the actions of each active day in order, and whether it bought.

    Purchases are no steps. For a pair that bought, only the days before its first purchase
    count. Returns days (one list of different action codes for each day) and bought. A pair
    has one entry for each day of the season at most, however many rows it has.
    """
    known = log.where(F.col("time_stamp").isNotNull() & F.col("action_type").isin(schemas.BUY, *STEPS))
    by_day = known.groupBy("user_id", "merchant_id", "time_stamp").agg(F.sort_array(F.collect_set("action_type")).alias("actions"))
    buys = F.array_contains("actions", schemas.BUY)
    pairs = by_day.groupBy("user_id", "merchant_id").agg(
        F.min(F.when(buys, F.col("time_stamp"))).alias("first_buy"),
        F.sort_array(F.collect_list(F.struct("time_stamp", "actions"))).alias("days"),
    )
    before = F.filter("days", lambda d: F.col("first_buy").isNull() | (d["time_stamp"] < F.col("first_buy")))
    return pairs.select(F.transform(before, lambda d: d["actions"]).alias("days"), F.col("first_buy").isNotNull().alias("bought"))


def _day_text(days: F.Column) -> F.Column:
    """One digit for each day: the sum of 1, 2 and 4 for the three kinds of steps that it holds."""

    def digit(day: F.Column) -> F.Column:
        return sum((F.array_contains(day, step).cast("int") * 2**i for i, step in enumerate(STEPS)), F.lit(0)).cast("string")

    return F.array_join(F.transform(days, digit), "")


def _path_pattern(path: list[int]) -> str:
    """Matches the day texts that hold the path's steps on later and later days."""
    held = ["".join(str(d) for d in range(1, 8) if d & 2 ** STEPS.index(step)) for step in path]
    return "^" + "".join(f"[^{digits}]*[{digits}]" for digits in held)


def purchase_paths(log: DataFrame, work: str, pairs_per_path: int = PAIRS_PER_PATH) -> DataFrame:
    """Every path that one in ``pairs_per_path`` pairs follow, of any length, and how many of them bought.

    A path is a list of views (0), cart adds (1) and likes (3), each on a later day than the
    one before; other rows may lie between. The histories are stored under ``work``.
    """
    spark = log.sparkSession
    histories(log).write.mode("overwrite").parquet(work)
    stored = spark.read.parquet(work)
    total, longest = stored.agg(F.count(F.lit(1)), F.max(F.size("days"))).first()
    schema = "path array<int>, pairs long, buyers long, conversion double"
    if not longest:
        return spark.createDataFrame([], schema)
    needed = -(-total // pairs_per_path)
    # Half a pair below the limit, so that rounding can't raise it.
    search = PrefixSpan(minSupport=(needed - 0.5) / total, maxPatternLength=longest * len(STEPS), sequenceCol="days")
    # Steps on one day are no path; the search also finds those.
    steps = search.findFrequentSequentialPatterns(stored).where(F.forall("sequence", lambda day: F.size(day) == 1))
    paths = [(path, _path_pattern(path)) for (path,) in steps.select(F.flatten("sequence")).collect()]

    # The search doesn't tell who bought. Equal histories are matched once.
    kinds = stored.groupBy(_day_text(F.col("days")).alias("text")).agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if("bought").alias("buyers")
    )
    frequent = spark.createDataFrame(paths, "path array<int>, pattern string")
    followed = kinds.join(F.broadcast(frequent), F.expr("text RLIKE pattern"))
    counts = followed.groupBy("path").agg(F.sum("pairs").alias("pairs"), F.sum("buyers").alias("buyers"))
    return counts.withColumn("conversion", F.col("buyers") / F.col("pairs"))


def purchase_paths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_paths(tables.user_log(spark, data_dir), work_dir(spark, data_dir, "purchase_paths"))
