"""Operators on vectors, against all pairs of small made-up vectors."""

import numpy as np
import pytest

from basketlens.llm import embedding_dedup, topk_search
from basketlens.llm.components import connected_components
from basketlens.llm.storage import Scratch

SCHEMA = "vec_id long, embedding array<float>, label int, component long"


def _vectors():
    rng = np.random.default_rng(6)
    points = rng.standard_normal((120, 16))
    near = [points[i % 3] + 0.1 * rng.standard_normal(16) for i in range(60)]
    rows = [(i, [float(np.float32(x)) for x in v], i % 3, 0) for i, v in enumerate([*points, *near])]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [1.0] * 4]
    return rows, [(1000 + i, v, 1, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None, None)]


def test_components_of_a_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(100, 140)] + [(5, i) for i in range(6, 40)] + [(7, 7)]
    edges = spark.createDataFrame(pairs, "a long, b long")
    got = dict(map(tuple, connected_components(edges, Scratch(spark, "test")).collect()))
    assert got == {i: 100 for i in range(100, 141)} | {i: 5 for i in range(5, 40)}
    assert connected_components(edges.limit(0), Scratch(spark, "test")).count() == 0


def test_embedding_links_match_all_pairs(spark):
    rows, odd = _vectors()
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    reach = linked | np.eye(len(rows), dtype=bool)
    for _ in range(8):
        reach = reach @ reach
    want = {i: (int(linked[i].sum()), int(reach[i].argmax())) for i in range(len(rows))}
    want |= {r[0]: (0, r[0]) for r in odd}
    got = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(3)).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == want and len(got) == len(want)
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got)
    assert linked.any()


@pytest.mark.parametrize("crowding", [0.0, 2.0])
def test_recall_on_spread_and_crowded_vectors(spark, crowding):
    # 150 pairs with cosine 0.935 among 8,000 vectors that are spread evenly or lie in a narrow cone.
    rng = np.random.default_rng(9)
    unit = rng.standard_normal((8000, 32))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    unit[:, 0] += crowding
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    aside = rng.standard_normal((150, 32))
    aside -= np.sum(aside * unit[:150], axis=1, keepdims=True) * unit[:150]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    every = np.concatenate((unit, 0.935 * unit[:150] + (1 - 0.935**2) ** 0.5 * aside))
    cosine = every @ every.T
    np.fill_diagonal(cosine, 0)
    want = (cosine >= 0.93).sum(axis=1)
    table = spark.createDataFrame([(i, v.tolist(), 1, 0) for i, v in enumerate(every)], SCHEMA.replace("float", "double"))
    got = {r["vec_id"]: r["n_links"] for r in embedding_dedup.near_duplicate_vectors(table.repartition(8)).collect()}
    assert all(got[i] <= n for i, n in enumerate(want))
    assert sum(got.values()) >= 0.95 * want.sum() and want.sum() >= 300


def test_copies_do_not_hide_close_vectors(spark):
    # 20 close pairs among other vectors, each vector 10 times; the window holds all different ones.
    rng = np.random.default_rng(8)
    unit = rng.standard_normal((200, 16))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    aside = rng.standard_normal((20, 16))
    aside -= np.sum(aside * unit[:20], axis=1, keepdims=True) * unit[:20]
    close = unit[:20] + 0.33 * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    rows = [(i + 1000 * k, v.tolist(), 1, 0) for k in range(10) for i, v in enumerate([*unit, *close])]
    got = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), passes=1, neighbours=220).collect()
    paired = lambda i: i % 1000 < 20 or i % 1000 >= 200
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got} == {
        r[0]: (19 if paired(r[0]) else 9, r[0] % 1000 % 200) for r in rows
    }


@pytest.mark.parametrize("every,block", [(10, 2048), (2, 16)])
def test_top_k_matches_all_scores(spark, monkeypatch, every, block):
    monkeypatch.setattr(topk_search, "_BLOCK_ROWS", block)  # few entries a block, so that nodes have several
    rows, odd = _vectors()
    rows += [(500 + i, rows[1][1], 0, 0) for i in range(8)]  # ties
    table = spark.createDataFrame(rows + odd[:5], SCHEMA).repartition(3)
    points = {r[0]: np.floor(256 * np.array(r[1])).astype(int) for r in rows}
    points[1002] = np.zeros(16, int)
    want = set()
    for q in (i for i in points if i % every == 0):
        best = sorted((-int(points[q] @ p), i) for i, p in points.items() if i != q)[:5]
        want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    got = topk_search.top_k(table, f"vec_id % {every} = 0", nodes=4)
    assert set(map(tuple, got.collect())) == want
    assert topk_search.top_k(table.limit(0), "vec_id % 10 = 0").count() == 0
