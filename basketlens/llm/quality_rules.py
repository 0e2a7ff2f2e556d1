"""Quality rules for whole texts: fixed limits, and an isolation forest for what they miss.

Every text is measured once: words, signs, capitals, repeated lines and repeated phrases.
Random splits of these numbers separate unusual texts from the rest after few steps, so a
short path through the trees marks an anomaly. Labelled documents tell from which score on
anomalies are bad ones.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.storage import Scratch, documents, labels

TREES = 100
#: Rows that each tree is grown from.
ROWS_PER_TREE = 256
#: Labelled rows that the trees draw from, at most.
SAMPLE_ROWS = 20_000
#: Share of the good labelled documents that the threshold may remove, at most.
GOOD_LOSS = 0.005

_BLOCK = 1 << 20
_SPACES = " \t\x0b\x0c\r"
_COUNTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_signs")
MEASURES = ", ".join(f"{name} long" for name in _COUNTED)
# What the trees split on: word length, and symbols, capitals and other signs for each word or character.
# Repeated phrases are left to the fixed limits.
RATES = (
    "word_chars / greatest(n_words, 1)",
    "n_symbols / greatest(n_words, 1)",
    "n_capitals / greatest(word_chars, 1)",
    "n_signs / greatest(n_words, 1)",
)


def _codes(characters: str) -> list[int]:
    return [ord(c) for c in characters]


_SPACE_CODES = _codes(" \t\n\x0b\x0c\r")
_SYMBOL_CODES = _codes("#*$%&|<>")
_SIGN_CODES = _codes("!\"'()+,-./:;=?@[\\]^_`{}~")


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more, the first one included."""
    n = len(words)
    if n < 4:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter(map(known.setdefault, words, itertools.count()), dtype=np.int64, count=n)
    # Windows are numbered pair first, so that the keys stay below n * n.
    pairs = np.unique(ids[:-1] * n + ids[1:], return_inverse=True)[1]
    windows, sizes = np.unique(pairs[:-1] * n + ids[2:], return_inverse=True, return_counts=True)[1:]
    repeated = sizes[windows] > 1
    covered = np.zeros(n, dtype=bool)
    for shift in range(3):
        covered[shift : n - 2 + shift] |= repeated
    return int(np.count_nonzero(covered))


def measure_text(text: str) -> tuple[int, ...]:
    """The numbers of ``MEASURES``; words are what ASCII white space separates."""
    data = text.encode("utf-8", "replace")
    codes = np.frombuffer(data, dtype=np.uint8)
    seen = np.zeros(256, dtype=np.int64)
    for at in range(0, len(codes), _BLOCK):
        seen += np.bincount(codes[at : at + _BLOCK], minlength=256)
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    return (
        len(words),
        len(text) - int(seen[_SPACE_CODES].sum()),
        int(seen[_SYMBOL_CODES].sum()),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        int(seen[65:91].sum()),
        int(seen[_SIGN_CODES].sum()),
    )


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, the numbers of ``MEASURES`` and base_failed for every row; a null text counts as empty.

    base_failed: under 50 words, or more than half of the words in repeated phrases.
    """

    @F.pandas_udf(MEASURES)
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([measure_text(text or "") for text in texts], columns=list(_COUNTED))

    # Marked non-deterministic so that every text is measured once, not once for each number.
    found = docs.select("doc_id", measured.asNondeterministic()(F.col("text").cast("string")).alias("_measured"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select("doc_id", "_measured.*").withColumn("base_failed", failed)


@dataclass(frozen=True)
class IsolationForest:
    """Trees over rows of numbers, side by side: ``feature[node, tree]`` and so on.

    A row goes to ``child`` if its feature is at most the limit, else to the node after it.
    Leaves lead to themselves; their ``path`` is the expected number of splits that isolate a row.
    """

    feature: np.ndarray
    limit: np.ndarray
    child: np.ndarray
    path: np.ndarray
    depth: int
    usual_path: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; higher the fewer random splits isolate the row."""
        trees = np.arange(self.feature.shape[1])
        node = np.zeros((len(rows), len(trees)), dtype=np.int64)
        for _ in range(self.depth):
            value = np.take_along_axis(rows, self.feature[node, trees], axis=1)
            node = self.child[node, trees] + (value > self.limit[node, trees])
        return 2.0 ** (-self.path[node, trees].mean(axis=1) / self.usual_path)


def _expected_path(rows: int) -> float:
    """Mean depth of a row in a tree grown until each of ``rows`` rows is alone."""
    return 2 * sum(1 / k for k in range(2, rows + 1))


def grow_forest(rows: np.ndarray, trees: int = TREES, rows_per_tree: int = ROWS_PER_TREE, seed: int = 1) -> IsolationForest:
    """Trees that split random rows at random places, down to the depth at which usual rows are alone."""
    random = np.random.default_rng(seed)
    size = min(rows_per_tree, len(rows))
    depth = max(1, int(np.ceil(np.log2(size))))
    shape = (2 ** (depth + 1), trees)
    feature, limit = np.zeros(shape, dtype=np.int64), np.full(shape, np.inf)
    child, path = np.tile(np.arange(shape[0])[:, None], trees), np.zeros(shape)
    for tree in range(trees):
        free = 1
        open_nodes = [(0, 0, rows[random.choice(len(rows), size, replace=False)])]
        while open_nodes:
            node, level, held = open_nodes.pop()
            low, high = held.min(axis=0), held.max(axis=0)
            differ = np.flatnonzero(high > low)
            if level == depth or not len(differ):
                path[node, tree] = level + _expected_path(len(held))
                continue
            by = random.choice(differ)
            # Below the highest value, so that neither side is empty.
            at = min(random.uniform(low[by], high[by]), np.nextafter(high[by], low[by]))
            feature[node, tree], limit[node, tree], child[node, tree] = by, at, free
            left = held[:, by] <= at
            open_nodes += [(free, level + 1, held[left]), (free + 1, level + 1, held[~left])]
            free += 2
    return IsolationForest(feature, limit, child, path, depth, max(_expected_path(size), 1.0))


def _rates() -> F.Column:
    return F.array(*[F.expr(f"double({rate})") for rate in RATES])


def _with_anomaly(measured: DataFrame, forest: IsolationForest) -> DataFrame:
    shared = measured.sparkSession.sparkContext.broadcast(forest)

    @F.pandas_udf("double")
    def anomaly(rates: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(np.stack(rates)) if len(rates) else [], dtype=float)

    return measured.withColumn("anomaly", anomaly(_rates()))


def _threshold(scored: DataFrame, good_loss: float) -> float:
    """The score above which labelled rows (anomaly, good) are worth removing, from all of them.

    Of the thresholds that remove ``good_loss`` of the good rows at most, the one that
    removes most of the bad and least of the good; 1 if none does more good than harm.
    """
    # Scores are counted in thousandths, so the driver gets a thousand rows at most.
    counts = scored.groupBy(F.ceil(F.col("anomaly") * 1000).cast("int").alias("score")).agg(
        F.count(F.when(F.col("good"), 1)).alias("good"), F.count(F.when(~F.col("good"), 1)).alias("bad")
    )
    rows = sorted(((r["score"], r["good"], r["bad"]) for r in counts.collect()), reverse=True)
    all_good, all_bad = (max(1, sum(r[i] for r in rows)) for i in (1, 2))
    best, threshold, good, bad = 0.0, 1000, 0, 0
    for score, more_good, more_bad in rows:
        good, bad = good + more_good, bad + more_bad
        gain = bad / all_bad - good / all_good
        if good <= good_loss * all_good and gain > best:
            best, threshold = gain, score - 1
    return threshold / 1000


def judge(measured: DataFrame, judged: DataFrame, good_loss: float = GOOD_LOSS, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add anomaly and kept to the rows of ``measure``.

    ``judged`` holds (doc_id, quality): 1 for good documents, 0 for bad ones; a document with
    both counts as good. The trees are grown from ``sample_rows`` of the labelled rows at
    most, those with the smallest hash of doc_id; the threshold is set from all that passed
    the fixed limits. Rows that failed them have no score (anomaly is null) and are never
    kept. Without labelled rows the fixed limits alone decide.
    """
    quality = (
        judged.where("quality in (0, 1) and doc_id is not null")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg((F.max("quality") == 1).alias("good"))
    )
    passed = measured.where(~F.col("base_failed"))
    labelled = measured.join(quality, "doc_id")
    sample = labelled.select(F.xxhash64("doc_id").alias("at"), _rates().alias("rates")).orderBy("at", "rates").limit(sample_rows).toPandas()
    if sample.empty:
        return measured.withColumns({"anomaly": F.lit(None).cast("double"), "kept": ~F.col("base_failed")})
    forest = grow_forest(np.stack(sample["rates"]))
    threshold = _threshold(_with_anomaly(labelled.where(~F.col("base_failed")), forest), good_loss)
    kept = _with_anomaly(passed, forest).withColumn("kept", F.col("anomaly") <= threshold)
    failed = measured.where("base_failed").withColumns({"anomaly": F.lit(None).cast("double"), "kept": F.lit(False)})
    return kept.unionByName(failed)


def documents_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbers and the verdict for every row of the documents table."""
    measured = Scratch(spark, "quality_rules").store(measure(documents(spark, data_dir)))
    return judge(measured, labels(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly"
    )
