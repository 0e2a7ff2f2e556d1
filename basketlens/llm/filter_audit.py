"""How corpus filters interact: what each removes, in every order in which they can run.

Each document has a failure mask, one bit for each filter. The masks of a part of the
corpus are counted and built into a decision diagram with one level for each filter;
every node knows how many documents lie below it. The path on which all filters pass then
gives what each step keeps and removes. Swapping two neighbouring levels rebuilds only
those two, so all orders are visited with one swap each.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.storage import Scratch, documents, labels

# Documents, those labelled as good, those labelled as toxic.
Counts = tuple[int, int, int]

REPORT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)
_SPACE = r"[\x20\x09-\x0D]+"
_SPACES = " \t\n\x0b\x0c\r"


def _sum(a: Counts, b: Counts) -> Counts:
    return tuple(x + y for x, y in zip(a, b))


class FailureDiagram:
    """A decision diagram over failure masks; equal parts of it are stored once.

    ``nodes[level]`` holds for each node the node below it that a document reaches by
    passing the level's filter, and the one that it reaches by failing. ``counts[level]``
    are the documents below each node; the last level has counts only.
    """

    def __init__(self, filters: str, masks: dict[int, Counts]) -> None:
        self.order = list(filters)
        self.nodes: list[list[tuple[int, int]]] = [[] for _ in filters]
        self.counts: list[list[Counts]] = [[] for _ in range(len(filters) + 1)]
        known: list[dict] = [{} for _ in self.counts]

        def build(level: int, below: dict[int, Counts]) -> int:
            if level == len(filters):
                key = counts = below.get(0, (0, 0, 0))
            else:
                passed, failed = ({m >> 1: n for m, n in below.items() if m & 1 == bit} for bit in (0, 1))
                key = build(level + 1, passed), build(level + 1, failed)
                counts = _sum(*(self.counts[level + 1][node] for node in key))
            if key not in known[level]:
                known[level][key] = len(self.counts[level])
                self.counts[level].append(counts)
                if level < len(filters):
                    self.nodes[level].append(key)
            return known[level][key]

        build(0, masks)

    def swap(self, level: int) -> None:
        """Exchange a level's filter with the next one's; nodes above and further below stay."""
        upper, lower = self.nodes[level], self.nodes[level + 1]
        known: dict[tuple[int, int], int] = {}
        for at, (passed, failed) in enumerate(upper):
            upper[at] = tuple(known.setdefault(pair, len(known)) for pair in zip(lower[passed], lower[failed]))
        self.nodes[level + 1] = list(known)
        self.counts[level + 1] = [_sum(*(self.counts[level + 2][node] for node in pair)) for pair in known]
        self.order[level : level + 2] = self.order[level : level + 2][::-1]

    def steps(self) -> Iterator[tuple[str, Counts, Counts]]:
        """Each filter in order, with what it keeps and removes of what the filters before it kept."""
        node = 0
        for level, name in enumerate(self.order):
            node, failed = self.nodes[level][node]
            yield name, self.counts[level + 1][node], self.counts[level + 1][failed]


def adjacent_swaps(n: int) -> Iterator[int]:
    """Levels to swap with the next, one after another, to pass through every order of n once.

    The last one moves through all places, back and forth; between two such sweeps the
    others change by one swap of their own.
    """
    if n < 2:
        return
    others, first = adjacent_swaps(n - 1), False
    while True:
        yield from range(n - 1) if first else range(n - 2, -1, -1)
        first = not first
        swap = next(others, None)
        if swap is None:
            return
        yield swap + first


def interactions(filters: str, masks: dict[int, Counts]) -> list[tuple]:
    """Rows of ``REPORT`` without the part: every order of the filters, step by step."""
    diagram = FailureDiagram(filters, masks)
    orders = {"".join(diagram.order): list(diagram.steps())}
    for level in adjacent_swaps(len(filters)):
        diagram.swap(level)
        orders["".join(diagram.order)] = list(diagram.steps())
    # A filter that runs first meets all that fail it; one that runs last, those that fail nothing else.
    fails = {steps[0][0]: steps[0][2][0] for steps in orders.values()}
    alone = {steps[-1][0]: steps[-1][2][0] for steps in orders.values()}
    total = dict.fromkeys(filters, 0)
    for steps in orders.values():
        for name, _, removed in steps:
            total[name] += removed[0]
    return [
        (order, step, kept[0], removed[0], fails[name] - removed[0], alone[name], removed[1], removed[2], total[name])
        for order, steps in orders.items()
        for step, (name, kept, removed) in enumerate(steps, 1)
    ]


def text_failures() -> dict[str, F.Column]:
    """True where a row's text fails: A too few words, B few different words, C capitals, D odd signs.

    Needs the columns text and words, the text's pieces between white space. A text without
    words has one empty piece.
    """
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    return {
        "A": (F.size("words") < 200) | (F.element_at("words", 1) == ""),
        "B": 100 * F.size(F.array_distinct("words")) < 50 * F.size("words"),
        "C": 100 * capitals > 2 * F.length("text"),
        "D": F.col("text").rlike(r"[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, judged: DataFrame, scratch: Scratch) -> DataFrame:
    """Count the failure masks of each part: (part, mask, n, good, toxic).

    Bits 0 to 3 stand for ``text_failures``, bit 4 for E: the text also occurs under a
    smaller doc_id. Null texts count as empty, rows without doc_id neither fail E nor make
    others fail it, and null sources form one part with empty ones. ``judged`` holds
    (doc_id, quality, toxic); a document counts as good or toxic if any of its rows says 1.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    failures = text_failures()
    rows = scratch.store(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
            text.alias("text"),
            F.split(F.btrim(text, F.lit(_SPACES)), _SPACE).alias("words"),
        ).select(
            "doc_id",
            "part",
            F.unhex(F.sha2("text", 256)).alias("content"),
            sum((F.when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(failures.values())), F.lit(0)).alias("mask"),
        )
    )
    # The first row of each text is found by a minimum and joined back by doc_id, so a text
    # that a third of all documents share is never gathered in one task.
    firsts = rows.where("doc_id is not null").groupBy("content").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = (
        judged.where("quality = 1 or toxic = 1")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    )
    repeated = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return (
        rows.join(firsts, ["doc_id", "content"], "left")
        .join(known, "doc_id", "left")
        .groupBy("part", (F.col("mask") + F.when(repeated, 1 << len(failures)).otherwise(0)).alias("mask"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
            F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"),
        )
    )


def audit(counts: DataFrame, filters: str) -> DataFrame:
    """Rows of ``REPORT`` for every part of (part, mask, n, good, toxic).

    Bit i of a mask stands for the i-th letter of ``filters``. For each order of the filters
    and each step: kept and removed documents, redundant (fail the step's filter but were
    removed earlier), unique_fails (fail only this filter), good_lost and toxic_lost (of the
    removed), and shapley (what the filter removes, summed over all orders). A part has at
    most one row for each mask, however many documents it holds.
    """

    def report(part: pd.DataFrame) -> pd.DataFrame:
        masks = {m: (n, good, toxic) for m, n, good, toxic in part[["mask", "n", "good", "toxic"]].itertuples(index=False)}
        found = pd.DataFrame(interactions(filters, masks), columns=[c.split()[0] for c in REPORT.split(", ")][1:])
        found.insert(0, "part", part["part"].iloc[0])
        return found

    return counts.groupBy("part").applyInPandas(report, REPORT)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of five text filters over every source of the documents table."""
    counts = failure_counts(documents(spark, data_dir), labels(spark, data_dir), Scratch(spark, "filter_audit"))
    return audit(counts, "ABCDE")
