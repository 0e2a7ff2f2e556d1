"""Mix sources to target weights by Pareto order sampling.

A source's target over its size says how often its documents are wanted on average; long
documents are wanted more often than very short ones. The whole part of what a document is
wanted is certain copies, the rest is its chance of one more. The chances are settled by
order sampling: documents are ranked by their random odds over their inclusion odds, and
taken in this order until the source's words are complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.storage import Scratch, documents

WEIGHTS = (5, 2, 1)
SHARE_OF_ALL = 1.5
MOST_COPIES = 2
SEED = 17
#: Documents of fewer words are wanted less often, in proportion, but a tenth as often at least.
FULL_WORDS = 200
_LEVELS = 10
_CELLS = 1024


def word_count() -> F.Column:
    return F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE_OF_ALL, most_copies: float = MOST_COPIES
) -> DataFrame:
    """Words to take from each source; ``sizes`` has source and source_size.

    Sources in code point order (null last) get the weights in turn and share ``share``
    of all words. No target exceeds ``most_copies`` times its source; what is cut off
    goes to the others by weight. So all targets that are not cut are in proportion to
    their weights, and the factor follows from the sources in the order in which they
    reach their limit. One row per source: the window over all of them is small.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn(
        "most", F.col("source_size") * F.lit(float(most_copies))
    )
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cut_before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    factor = (F.sum("source_size").over(every) * share - cut_before) / weight_left
    fits = weighted.withColumn("factor", factor).withColumn("factor", F.when(F.col("weight") * F.col("factor") <= F.col("most"), F.col("factor")))
    # The first source that stays below its limit sets the factor of all later ones.
    first = F.first("factor", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return fits.select("source", "source_size", F.least("most", F.coalesce(F.col("weight") * first, "most")).alias("target"))


def _random(seed: int, *of: str) -> F.Column:
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(c) for c in of]), 11) + 0.5) / float(1 << 53)


def _measured(docs: DataFrame, seed: int) -> DataFrame:
    """Replace the text by its words (size), a random number between 0 and 1, and how much the row is wanted (level).

    The random number depends on the seed, doc_id and text alone.
    """
    level = F.ceil(F.least(F.col("size"), F.lit(FULL_WORDS)) * _LEVELS / FULL_WORDS)
    typed = docs.withColumns({"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string"), "size": word_count()})
    return typed.withColumns({"random": _random(seed, "doc_id", "text"), "level": F.greatest(level, F.lit(1)).cast("int")}).drop("text")


def _stored_apart(measured: DataFrame, seed: int, scratch: Scratch) -> tuple[DataFrame, bool]:
    """Store the rows; if some repeat doc_id and text, give these other random numbers, by their place.

    Otherwise copies of one row would all be drawn together. Also says whether there were any.
    """
    rows = scratch.store(measured.withColumn("place", F.monotonically_increasing_id()))
    repeated = rows.groupBy(F.col("random").alias("_random")).count().where("count > 1")
    if repeated.isEmpty():
        return rows.drop("place"), False
    marked = rows.join(repeated, F.col("random") == F.col("_random"), "left")
    apart = F.when(F.col("count").isNull(), F.col("random")).otherwise(_random(seed, "random", "place"))
    return marked.withColumn("random", apart).drop("_random", "count", "place"), True


def _wanted_copies(rows: DataFrame, targets: DataFrame, most_copies: float) -> DataFrame:
    """Certain copies and the chance of one more, for each source and level.

    Levels are wanted in proportion, up to ``most_copies``; what a level can't take goes to
    the lower ones, so that the expected words meet the target. A source has ten rows at most.
    """
    sizes = rows.groupBy(F.col("source").alias("_source"), F.col("level").alias("_level")).agg(F.sum("size").alias("words"))
    down = Window.partitionBy("_source").orderBy(F.desc("_level"))
    full_before = F.coalesce(F.sum("words").over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * F.lit(float(most_copies))
    left = F.sum(F.col("words") * F.col("_level")).over(down.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    joined = sizes.join(targets, F.col("_source").eqNullSafe(F.col("source"))).withColumn(
        "factor", (F.col("target") - full_before) / F.greatest(left, F.lit(1))
    )
    fits = F.when(F.col("_level") * F.col("factor") <= most_copies, F.col("factor"))
    first = F.first(fits, ignorenulls=True).over(down.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    wanted = F.least(F.lit(float(most_copies)), F.coalesce(F.col("_level") * first, F.lit(float(most_copies))))
    copies = F.floor(wanted + 1e-12)
    return joined.select(
        "_source", "_level", "words", "source_size", "target", copies.alias("copies"), F.greatest(wanted - copies, F.lit(0.0)).alias("chance")
    )


def _odds_ratio() -> F.Column:
    """Random odds over inclusion odds; infinite for a document without a chance."""
    random, chance = F.col("random"), F.col("chance")
    return F.when(chance > 0, random / (1 - random) * (1 - chance) / chance).otherwise(float("inf"))


def _drawn(
    rows: DataFrame, every: DataFrame, weights: tuple[int, ...], share: float, most_copies: float, scratch: Scratch
) -> DataFrame:
    """Plan the draw from ``rows`` and add source_size, target and taken to ``every``, the same rows with more columns.

    Documents are drawn in the order of their odds ratio as long as the source's words are
    not complete. The last place goes to the document that completes them best, or to none.
    Only the thousandth part of a source in which the draw ends is sorted.
    """
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_copies)
    wanted = scratch.store(_wanted_copies(rows, targets, most_copies))
    # Ten rows per source; adaptive execution broadcasts them when they are small.
    def ranked(of: DataFrame) -> DataFrame:
        same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("level") == F.col("_level"))
        return of.join(wanted.drop("words"), same).withColumn("odds_ratio", _odds_ratio()).drop("_source", "_level")

    small = ranked(rows).select("source", "size", "random", "copies", "odds_ratio")

    cell = F.floor(F.col("odds_ratio") / (1 + F.col("odds_ratio")) * _CELLS)
    able = small.where(F.col("odds_ratio") < float("inf")).withColumn("cell", cell)
    through = F.sum("n").over(Window.partitionBy("_source").orderBy("_cell"))
    cells = able.groupBy(F.col("source").alias("_source"), F.col("cell").alias("_cell")).agg(F.sum("size").alias("n"))
    missing = wanted.groupBy("_source").agg(F.sum(F.col("words") * F.col("chance")).alias("missing")).withColumnRenamed("_source", "source")
    ends = cells.withColumn("through", through).join(missing, F.col("_source").eqNullSafe(F.col("source"))).drop("source")
    crossed = ends.where((F.col("through") > F.col("missing")) & (F.col("through") - F.col("n") <= F.col("missing")))
    crossed = scratch.store(crossed.select("_source", "_cell", (F.col("missing") - F.col("through") + F.col("n")).alias("left")))
    order = Window.partitionBy("source").orderBy("odds_ratio", "random").rowsBetween(Window.unboundedPreceding, -1)
    last = scratch.store(
        able.join(crossed, F.col("source").eqNullSafe(F.col("_source")) & (F.col("cell") == F.col("_cell")))
        .withColumn("before", F.coalesce(F.sum("size").over(order), F.lit(0)))
        .where((F.col("before") <= F.col("left")) & (F.col("before") + F.col("size") > F.col("left")))
        .groupBy(F.col("source").alias("_source"))
        .agg(F.min("odds_ratio").alias("last"), F.min(F.col("left") - F.col("before")).alias("gap"))
    )
    misses = F.abs(F.col("size") - F.col("gap"))
    completing = (
        small.join(last, F.col("source").eqNullSafe(F.col("_source")))
        .where((F.col("odds_ratio") >= F.col("last")) & (F.col("copies") + 1 <= most_copies) & (misses < F.col("gap")))
        .groupBy("_source")
        .agg(F.min(F.struct(misses, "odds_ratio", "random")).getField("random").alias("completing"))
    )
    ending = last.join(completing.withColumnRenamed("_source", "source"), F.col("_source").eqNullSafe(F.col("source")), "left").drop("source")
    # A source whose draw has no end takes every document that has a chance.
    drawn = (F.col("odds_ratio") < F.coalesce("last", F.lit(float("inf")))) | F.coalesce(F.col("random") == F.col("completing"), F.lit(False))
    return (
        ranked(every).join(scratch.store(ending), F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("taken", (F.col("size") * (F.col("copies") + drawn.cast("int"))).cast("long"))
        .drop("_source", "last", "gap", "completing", "copies", "odds_ratio", "random", "level")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = SHARE_OF_ALL,
    most_copies: int = MOST_COPIES,
    seed: int = SEED,
) -> DataFrame:
    """How many words of every document the mix takes, repeats counted.

    Returns one row per input row: doc_id, source, size (words), source_size, target (both
    of its source), chance (of one more than the certain copies) and taken (long): the size
    times the certain copies, plus once more the size if the document is drawn. Documents
    are taken whole, so a source misses its target by what no document of it can complete.
    No document gives more than ``most_copies`` times its size. Reruns agree. A null source
    is a source of its own, after all others. Documents without words give none.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "text")
    rows, _ = _stored_apart(_measured(rows, seed), seed, scratch)
    return _drawn(rows, rows, weights, share, most_copies, scratch)


def mixed_texts(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = SHARE_OF_ALL,
    most_copies: int = MOST_COPIES,
    seed: int = SEED,
) -> DataFrame:
    """The mix itself: each document as often as ``mix_sources`` takes it, with all columns."""
    scratch = Scratch(docs.sparkSession, "mix")
    columns = ["doc_id", F.col("source").cast("string").alias("source"), "text"]
    every = _measured(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), *columns), seed)
    rows, repeated = _stored_apart(_measured(docs.select(*columns), seed), seed, scratch)
    if repeated:
        # Only stored rows keep the places that tell repeated ones apart.
        every, _ = _stored_apart(every, seed, scratch)
        rows = every.drop("_row")
    taken = _drawn(rows, every, weights, share, most_copies, scratch).where("taken > 0")
    copies = F.explode(F.array_repeat(F.lit(0), (F.col("taken") / F.col("size")).cast("int")))
    return taken.select("_row", copies.alias("copy")).select("_row.*")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each row of the documents table."""
    return mix_sources(documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken", "source")
