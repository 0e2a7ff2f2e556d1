"""Exact top-k search by inner product in an M-tree spread over the cluster.

Inner products become distances: with one more component that gives all vectors the
same length, the nearest vector is the one with the largest product. The tree's top
nodes are routing vectors from a bounded sample; every vector goes to the nearest one.
A node is kept as blocks of bounded size, and each block holds pages with a centre, a
covering radius and the distance of every entry to the centre. A query first descends
into its own node, which bounds the distance of its k-th result; then it visits only the
nodes and pages that this bound cannot exclude, best first.

In both steps the queries are sent to the blocks and stream past them, so every stored
vector is moved twice, however many queries there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.storage import Scratch, embeddings
from basketlens.llm.vectors import valid_vectors

K = 5
SCALE = 256
NODES = 64
_BLOCK_ROWS = 2048
_BLOCK = ["width", "node", "part"]
_ASKED = "width int, node int, part long, vec_id long, vector array<double>, floor double"


def _lifted(points: np.ndarray, longest: float) -> np.ndarray:
    """Stored vectors with the component that makes them all ``longest`` long."""
    rest = np.sqrt(np.maximum(0, longest**2 - np.einsum("ij,ij->i", points, points)))
    return np.column_stack((points, rest))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = np.einsum("ij,ij->i", a, a)[:, None] + np.einsum("ij,ij->i", b, b) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(0, square))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products; doubles hold them exactly while they are below 2**53."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


class Pages:
    """One block of the tree: entries grouped into pages around centres."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, longest: float) -> None:
        lifted = _lifted(points, longest)
        chosen = np.arange(0, len(ids), max(1, int(len(ids) ** 0.5)))
        apart = _distances(lifted, lifted[chosen])
        page = apart.argmin(axis=1)
        parent = apart[np.arange(len(ids)), page]
        order = np.lexsort((parent, page))
        self.centres = lifted[chosen]
        self.ids, self.points, self.parent = ids[order], points[order], parent[order]
        self.starts = np.searchsorted(page[order], np.arange(len(chosen) + 1))
        self.radius = np.array([self.parent[b - 1] if b > a else -np.inf for a, b in zip(self.starts, self.starts[1:])])
        self.longest = longest

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query row, vec_id, score): each query's k best entries of score ``floor`` or more."""
        to_centre = _distances(np.column_stack((queries, np.zeros(len(queries)))), self.centres)
        nearest = to_centre - self.radius
        visits = np.argsort(nearest, axis=1, kind="stable")
        norms = np.einsum("ij,ij->i", queries, queries) + self.longest**2
        # Rounding must not exclude a tie.
        slack = 1e-6 * np.sqrt(norms) + 1e-6
        least = floor.astype(np.float64)
        best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64))
        for turn in range(visits.shape[1]):
            page = visits[:, turn]
            reach = np.sqrt(np.maximum(0, norms - 2 * least)) + slack
            open_ = np.flatnonzero(nearest[np.arange(len(page)), page] <= reach)
            if not len(open_):
                break
            found = [best]
            for p in np.unique(page[open_]):
                rows = open_[page[open_] == p]
                # Entries too near to or too far from the centre cannot be in reach.
                low = np.min(to_centre[rows, p] - reach[rows])
                high = np.max(to_centre[rows, p] + reach[rows])
                a, b = self.starts[p] + np.searchsorted(self.parent[self.starts[p] : self.starts[p + 1]], [low, high + 1e-9])
                if a == b:
                    continue
                scores = _products(queries[rows], self.points[a:b])
                hit, entry = np.nonzero((scores >= least[rows, None]) & (ids[rows, None] != self.ids[a:b]))
                found.append((rows[hit], self.ids[a + entry], scores[hit, entry]))
            if len(found) > 1:
                row, vec, score = (np.concatenate(x) for x in zip(*found))
                order = np.lexsort((vec, -score, row))
                row, vec, score = row[order], vec[order], score[order]
                rank = np.arange(len(row)) - np.searchsorted(row, row)
                best = row[rank < k], vec[rank < k], score[rank < k]
                full = rank == k - 1
                least[row[full]] = np.maximum(least[row[full]], score[full])
        return best


def _route(pivots: dict[int, np.ndarray], longest: float):
    """Nearest top node of each vector, and its distance."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby("width"):
                points = np.floor(SCALE * np.stack(part["vector"].to_numpy()))
                apart = _distances(_lifted(points, longest), _lifted(pivots.get(width, np.zeros((1, width))), longest))
                node = apart.argmin(axis=1)
                yield pd.DataFrame(
                    {"width": width, "node": node, "parent": apart[np.arange(len(node)), node], "vec_id": part["vec_id"].to_numpy(), "vector": list(points)}
                )

    return run


def _admit(pivots: dict[int, np.ndarray], nodes: dict[int, list[tuple[int, float, int]]], longest: float):
    """Copies of each query for every block of the nodes that its bound cannot exclude."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby("width"):
                queries = np.stack(part["vector"].to_numpy())
                centres = _lifted(pivots.get(width, np.zeros((1, width))), longest)
                apart = _distances(np.column_stack((queries, np.zeros(len(queries)))), centres)
                norms = np.einsum("ij,ij->i", queries, queries) + longest**2
                reach = np.sqrt(np.maximum(0, norms - 2 * part["floor"].to_numpy(np.float64))) + 1e-6 * np.sqrt(norms) + 1e-6
                for node, radius, parts in nodes[width]:
                    visit = part[apart[:, node] - radius <= reach]
                    for at in range(parts):
                        yield visit.assign(node=node, part=at)[[*_BLOCK, "vec_id", "vector", "floor"]]

    return run


def _search_blocks(k: int, longest: float):
    """Search blocks whose entries come before the queries that ask them; one block is held at a time."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, entries, pages = None, [], None
        for batch in batches:
            for (*key, asks), rows in batch.groupby([*_BLOCK, "asks"], sort=False):
                if key != block:
                    block, entries, pages = key, [], None
                if not asks:
                    entries.append(rows[["vec_id", "vector"]])
                    continue
                if pages is None:
                    held = pd.concat(entries)
                    pages = Pages(held["vec_id"].to_numpy(), np.stack(held["vector"].to_numpy()), longest)
                ids = rows["vec_id"].to_numpy()
                row, vec, score = pages.search(ids, np.stack(rows["vector"].to_numpy()), k, rows["floor"].to_numpy(np.float64))
                yield pd.DataFrame({"query_id": ids[row], "vec_id": vec, "score": score})

    return run


def top_k(table: DataFrame, is_query: str, k: int = K, nodes: int = NODES) -> DataFrame:
    """The ``k`` stored vectors with the largest inner product for every query row.

    ``is_query`` is a condition on vec_id. Components are turned into the integers
    floor(256 * x) first. Returns query_id, rank (from 1), vec_id and score; ties go to
    the smaller vec_id, and a query never finds itself. Vectors that are null, empty or
    hold null or non-finite numbers, and rows without vec_id, take no part; vectors of
    different lengths do not meet. A repeated vec_id counts once, with its smallest vector.
    """
    spark = table.sparkSession
    scratch = Scratch(spark, "topk")
    one = valid_vectors(table).groupBy("vec_id").agg(F.min(F.struct("width", "vector")).alias("row"))
    vectors = scratch.store(one.select("vec_id", "row.*"))
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + F.pow(F.floor(x * SCALE).cast("double"), F.lit(2.0)))
    longest = float(vectors.agg(F.max(square)).first()[0] or 0.0) ** 0.5
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(nodes).toPandas()
    pivots = {int(w): np.floor(SCALE * np.stack(p["vector"].to_numpy())) for w, p in sample.groupby("width")}
    routed = scratch.store(
        vectors.mapInPandas(_route(pivots, longest), "width int, node int, parent double, vec_id long, vector array<double>")
    )
    # At most `nodes` rows for each vector length.
    summary = routed.groupBy("width", "node").agg(F.max("parent").alias("radius"), F.count(F.lit(1)).alias("n")).collect()
    by_width: dict[int, list[tuple[int, float, int]]] = {}
    for r in summary:
        by_width.setdefault(r["width"], []).append((r["node"], r["radius"], -(-r["n"] // _BLOCK_ROWS)))
    queries = routed.where(is_query)
    parts = F.lit(1)
    for width, rows in by_width.items():
        for node, _, n in rows:
            if n > 1:
                parts = F.when((F.col("width") == width) & (F.col("node") == node), n).otherwise(parts)
    part = F.pmod(F.xxhash64("vec_id"), parts).cast("long")
    lowest = F.lit(float("-inf"))
    entries = routed.select("width", "node", part.alias("part"), "vec_id", "vector", lowest.alias("floor"), F.lit(False).alias("asks"))

    def search(asked: DataFrame) -> DataFrame:
        both = entries.unionByName(asked.withColumn("asks", F.lit(True)))
        met = both.repartition(*_BLOCK).sortWithinPartitions(*_BLOCK, "asks")
        return met.mapInPandas(_search_blocks(k, longest), "query_id long, vec_id long, score long")

    home = queries.select("width", "node", part.alias("part"), "vec_id", "vector", lowest.alias("floor"))
    bound = search(home).groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("worst"))
    bound = scratch.store(bound.where(F.col("n") >= k).select(F.col("query_id").alias("vec_id"), F.col("worst").cast("double").alias("floor")))
    asked = queries.join(bound, "vec_id", "left").select("width", "vec_id", "vector", F.coalesce("floor", lowest).alias("floor"))
    found = search(asked.mapInPandas(_admit(pivots, by_width, longest), _ASKED))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector of the embeddings table."""
    return top_k(embeddings(spark, data_dir), "vec_id % 50 = 0")
