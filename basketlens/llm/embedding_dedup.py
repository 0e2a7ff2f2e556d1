"""Near-duplicate vectors by sorted projection passes.

A pass gives each different vector a key of concatenated random hashes (the signs of its
products with random directions), sorts them by it and compares each with its neighbours
in a bounded window. Close vectors share long key prefixes in some of the passes, and
verified pairs are united across passes. How many passes that takes depends on how crowded
the vectors are, so passes are added until new ones find hardly any pair that is not known.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.components import connected_components
from basketlens.llm.storage import Scratch, embeddings
from basketlens.llm.vectors import valid_vectors

MIN_COSINE = 0.93
#: Share of the pairs closest to the threshold that the passes must find, by estimate.
RECALL = 0.98
#: Passes that are made at once, between two estimates.
PASSES = 24
NEIGHBOURS = 24
_HASHES = 62
_BLOCK = 1024


def _unit(vectors: pd.Series) -> np.ndarray:
    """Rows of length one; scaled first, so that no square overflows or vanishes."""
    matrix = np.stack(vectors.to_numpy()).astype(np.float64)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _keys(passes: int, seed: int):
    """Copies of each vector, one per pass, with the pass's sort key."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby("width"):
                unit = _unit(part["vector"])
                for turn in range(passes):
                    directions = np.random.default_rng([seed, turn, width]).standard_normal((width, _HASHES))
                    key = (unit @ directions > 0) @ (1 << np.arange(_HASHES - 1, -1, -1, dtype=np.int64))
                    yield part.assign(turn=turn, key=key, vector=list(unit))[["turn", "label", "width", "key", "vec_id", "vector"]]

    return run


def _compare_neighbours(neighbours: int, min_cosine: float):
    """Link each vector to the earlier ones in its window that are close enough."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            if not len(batch):
                continue
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            fresh = 0 if held is None else len(held)
            held = rows.iloc[-neighbours:]
            groups = rows.groupby(["turn", "label", "width"], sort=False).indices
            for at in groups.values():
                unit, ids = np.stack(rows["vector"].to_numpy()[at]), rows["vec_id"].to_numpy()[at]
                found, cosines = [], []
                for step in range(1, min(neighbours, len(at) - 1) + 1):
                    cosine = np.einsum("ij,ij->i", unit[step:], unit[:-step])
                    later = np.flatnonzero((cosine >= min_cosine) & (at[step:] >= fresh)) + step
                    found.append(np.stack((ids[later], ids[later - step]), axis=1))
                    cosines.append(cosine[later - step])
                if found:
                    pairs = pd.DataFrame(np.sort(np.concatenate(found), axis=1), columns=["a", "b"])
                    yield pairs.assign(cosine=np.concatenate(cosines)).drop_duplicates(["a", "b"])

    return run


def _sum_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum of the vectors of each component within the task's rows."""
    for batch in batches:
        sums = [(key, np.stack(part.to_numpy()).sum(axis=0)) for key, part in batch.groupby("component")["vector"]]
        yield pd.DataFrame(sums, columns=["component", "vector"])


def _centre(part: pd.DataFrame) -> pd.DataFrame:
    total = np.stack(part["vector"].to_numpy()).sum(axis=0)
    return pd.DataFrame({"component": part["component"].iloc[:1], "centre": [total / max(np.linalg.norm(total), 1e-300)]})


def _far_from_centre(min_cosine: float):
    """Mark vectors within half the linking angle of the centre: these all link to each other."""
    half = np.cos(np.arccos(min_cosine) / 2) + 1e-9

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                cosine = np.einsum("ij,ij->i", np.stack(batch["vector"].to_numpy()), np.stack(batch["centre"].to_numpy()))
                yield batch.drop(columns="centre").assign(core=cosine >= half)

    return run


def _count_block(min_cosine: float):
    """Links of a block of outer vectors with a block of their component."""

    def run(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"vec_id": pd.Series(dtype="int64"), "n": pd.Series(dtype="int64")})
        a, b = np.stack(left["vector"].to_numpy()), np.stack(right["vector"].to_numpy())
        linked = (a @ b.T >= min_cosine) & (left["vec_id"].to_numpy()[:, None] != right["vec_id"].to_numpy())
        core = right["core"].to_numpy()
        # Outer vectors meet each other from both sides, core vectors only here.
        ids = np.concatenate((left["vec_id"], right["vec_id"][core]))
        return pd.DataFrame({"vec_id": ids, "n": np.concatenate((linked.sum(axis=1), linked[:, core].sum(axis=0)))})

    return run


def _count_links(members: DataFrame, min_cosine: float, scratch: Scratch) -> DataFrame:
    """Exact number of links of each vector within its component.

    Vectors near the component's centre link to each other without a comparison; only
    the outer ones are compared, in blocks, with all of the component.
    """
    centres = scratch.store(
        members.select("component", "vector")
        .mapInPandas(_sum_vectors, "component long, vector array<double>")
        .groupBy("component")
        .applyInPandas(_centre, "component long, centre array<double>")
    )
    placed = scratch.store(
        members.join(centres, "component").mapInPandas(
            _far_from_centre(min_cosine), "component long, vec_id long, vector array<double>, core boolean"
        )
    )
    sizes = scratch.store(
        placed.groupBy("component").agg(
            F.sum(F.col("core").cast("long")).alias("n_core"),
            F.ceil(F.count(F.lit(1)) / _BLOCK).alias("blocks"),
            F.ceil(F.sum((~F.col("core")).cast("long")) / _BLOCK).alias("outer_blocks"),
        )
    )
    known = placed.where("core").join(sizes, "component").select("vec_id", (F.col("n_core") - 1).alias("n"))
    blocks = placed.join(sizes.where("outer_blocks > 0"), "component")
    pick = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n))
    outer = blocks.where("not core").select(
        "component", pick("outer_blocks").alias("i"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("j"), "vec_id", "vector"
    )
    every = blocks.select(
        "component", F.explode(F.sequence(F.lit(0).cast("long"), F.col("outer_blocks") - 1)).alias("i"), pick("blocks").alias("j"), "vec_id", "vector", "core"
    )
    every = every.toDF(*every.columns)  # new columns, so that both sides can come from one table
    block = ["component", "i", "j"]
    compared = outer.groupBy(*block).cogroup(every.groupBy(*block)).applyInPandas(_count_block(min_cosine), "vec_id long, n long")
    return known.union(compared).groupBy("vec_id").agg(F.sum("n").alias("n_links"))


def _close_pairs(
    vectors: DataFrame, min_cosine: float, passes: int, neighbours: int, seed: int, recall: float, scratch: Scratch
) -> DataFrame:
    """Pairs (a, b) of close vectors, from as many rounds of passes as ``recall`` takes.

    The pairs of a round that no earlier round found tell which share of all pairs the
    earlier ones missed. Only pairs near the threshold are counted, as these are the
    hardest to find.
    """
    order = ["turn", "label", "width", "key", "vec_id"]
    hard = min_cosine + 0.3 * (1 - min_cosine)
    known = None
    for turn in itertools.count(1):
        pairs = scratch.store(
            vectors.mapInPandas(
                _keys(passes, seed + turn), "turn int, label string, width int, key long, vec_id long, vector array<double>"
            )
            .repartitionByRange(*order)
            .sortWithinPartitions(*order)
            .mapInPandas(_compare_neighbours(neighbours, min_cosine), "a long, b long, cosine double")
            .groupBy("a", "b")
            .agg(F.min("cosine").alias("cosine"))
        )
        if known is None:
            known = pairs
            continue
        found = pairs.where(F.col("cosine") < hard)
        total, new = found.count(), found.join(known, ["a", "b"], "left_anti").count()
        known = scratch.store(known.union(pairs).groupBy("a", "b").agg(F.min("cosine").alias("cosine")))
        # All rounds miss alike: what is left after one more follows from what was left before it.
        if not new or (new / total) ** (turn / (turn - 1)) <= 1 - recall:
            return known.select("a", "b")


def near_duplicate_vectors(
    table: DataFrame,
    min_cosine: float = MIN_COSINE,
    passes: int = PASSES,
    neighbours: int = NEIGHBOURS,
    seed: int = 5,
    recall: float = RECALL,
) -> DataFrame:
    """Group vectors of equal label whose cosine is at least ``min_cosine``.

    Returns one row per input row: vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id reachable by links, its own included) and kept (true for
    that vector). Vectors that are null, empty or zero, hold null or non-finite numbers, or
    have a null label or id link with nothing, nor do vectors of different lengths.
    Passes are added until they find the share ``recall`` of the pairs close to the
    threshold; below it nothing is linked. Rows that repeat a vec_id count as one vector, the
    smallest of them.
    """
    scratch = Scratch(table.sparkSession, "vectors")
    vectors = scratch.store(
        valid_vectors(table)
        .where("label is not null")
        .where(F.exists("vector", lambda x: x != 0))
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "width", "vector")).alias("row"))
        .select("vec_id", "row.*")
    )
    # Only one of each group of equal vectors takes part in the passes, so that copies
    # don't fill the windows; the others are linked to it.
    same = ["label", "width", "vector"]
    firsts = scratch.store(vectors.groupBy(*same).agg(F.min("vec_id").alias("first")))
    copies = vectors.join(firsts, same).where("vec_id > first").select(F.col("vec_id").alias("a"), F.col("first").alias("b"))
    pairs = _close_pairs(firsts.withColumnRenamed("first", "vec_id"), min_cosine, passes, neighbours, seed, recall, scratch)
    groups = scratch.store(connected_components(pairs.union(copies), scratch))
    unit = vectors.mapInPandas(
        lambda batches: (b[["vec_id"]].assign(vector=[u for v in b["vector"] for u in _unit(pd.Series([v]))]) for b in batches if len(b)),
        "vec_id long, vector array<double>",
    )
    members = scratch.store(groups.withColumnRenamed("node", "vec_id").join(unit, "vec_id").select("component", "vec_id", "vector"))
    links = _count_links(members, min_cosine, scratch)
    found = groups.withColumnRenamed("node", "vec_id").join(links, "vec_id")
    component = F.coalesce("component", "vec_id")
    return (
        table.select(F.col("vec_id").cast("long").alias("vec_id"))
        .join(found, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
        )
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the embeddings table."""
    return near_duplicate_vectors(embeddings(spark, data_dir))
