"""The filter audit, against running the filters one after another over small made-up rows."""

import re
from collections import Counter
from itertools import permutations
from math import factorial

import pytest

from basketlens.llm import filter_audit
from basketlens.llm.storage import Scratch

DOCS = "doc_id long, text string, source string, part string, mask int"
LABELS = "doc_id long, quality int, toxic int"


def _failed(doc_id, text, firsts):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    failed = ""
    failed += "A" if len(words) < 200 else ""
    failed += "B" if 100 * len(set(words)) < 50 * len(words) else ""
    failed += "C" if 100 * len(re.findall("[A-Z]", text)) > 2 * len(text) else ""
    failed += "D" if re.search(r"[#$%&*|]", text) else ""
    failed += "E" if doc_id is not None and firsts[text] < doc_id else ""
    return failed


def _one_after_another(docs, good, toxic):
    firsts = {}
    for doc_id, text, *_ in docs:
        if doc_id is not None:
            firsts[text or ""] = min(doc_id, firsts.get(text or "", doc_id))
    parts = {}
    for doc_id, text, source, *_ in docs:
        parts.setdefault(source or "", []).append((doc_id, _failed(doc_id, text, firsts)))
    rows, shapley = [], Counter()
    for part, held in parts.items():
        for order in map("".join, permutations("ABCDE")):
            kept = held
            for step, name in enumerate(order, 1):
                removed = [d for d in kept if name in d[1]]
                kept = [d for d in kept if name not in d[1]]
                shapley[part, name] += len(removed)
                failing = sum(name in f for _, f in held)
                alone = sum(f == name for _, f in held)
                lost = [sum(d in labelled for d, _ in removed) for labelled in (good, toxic)]
                rows.append((part, order, step, len(kept), len(removed), failing - len(removed), alone, *lost))
    return sorted((*r, shapley[r[0], r[1][r[2] - 1]]) for r in rows)


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up texts: each fails another set of filters; copies across sources, a repeated row, nulls.
    many = " ".join(f"w{i}" for i in range(250))
    texts = [many, many + " $", many.upper(), many.upper() + " |", "same " * 300, "SAME " * 300 + "#", "short", "", None, "  \n\t ", "A"]
    docs = [(i, text, ["a", "b", None, "", "é"][i % 5], "own", -1) for i, text in enumerate(texts * 4)]
    docs += [docs[0], docs[30], (None, many, "a", "own", -1), (None, "short", "b", None, None)]
    labels = [(i, [1, 0, None][i % 3], [0, 1][i % 2]) for i in range(0, 40, 2)] + [(2, 1, 1), (3, 0, 1), (99, 1, 1)]
    return docs, labels


def test_equals_running_every_order(spark, tables):
    docs, labels = tables
    counts = filter_audit.failure_counts(
        spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(labels, LABELS), Scratch(spark, "test")
    )
    got = sorted(tuple(r) for r in filter_audit.audit(counts, "ABCDE").collect())
    good, toxic = ({r[0] for r in labels if r[i] == 1} for i in (1, 2))
    assert got == _one_after_another(docs, good, toxic)


def test_no_documents_no_rows(spark):
    counts = filter_audit.failure_counts(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS), Scratch(spark, "test"))
    assert filter_audit.audit(counts, "ABCDE").collect() == []


@pytest.mark.parametrize("n", range(6))
def test_swaps_visit_every_order_once(n):
    order, seen = list(range(n)), {tuple(range(n))}
    for at in filter_audit.adjacent_swaps(n):
        order[at : at + 2] = order[at : at + 2][::-1]
        seen.add(tuple(order))
    assert len(seen) == factorial(n) == 1 + sum(1 for _ in filter_audit.adjacent_swaps(n))


def test_equal_parts_of_a_diagram_are_stored_once():
    # No document fails A, and B and C are alike: the level of B needs one node for those that passed A, one for none.
    diagram = filter_audit.FailureDiagram("ABC", {0: (4, 0, 0), 2: (1, 0, 0), 4: (1, 0, 0)})
    assert [len(level) for level in diagram.nodes] == [1, 2, 3]
    before = diagram.nodes, diagram.counts
    diagram.swap(1)
    diagram.swap(1)
    assert (diagram.nodes, diagram.counts) == before
