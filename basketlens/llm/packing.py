"""Pack tokenised documents into fixed windows with little padding.

Documents longer than a window fill whole windows first; what remains of each is shorter
than one. The histogram of these remainders is matched by non-negative least squares
against shallow combinations of lengths that fill a window exactly, which says how often
to repeat each combination. Rounded down and topped up greedily, the plan places most
remainders uncut; the rest are laid end to end and cut where a window is full.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketlens.llm.storage import Scratch, documents

WINDOW = 2048
END_ID = 1
RANK_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary's texts are split before byte pairs are merged, and its one special token.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXT_END = "<|endoftext|>"
#: Remainders are binned by length, rounded up to this many tokens.
BIN_TOKENS = 8
_BATCH = 256


def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """The byte-pair encoding of a rank file (base64 token and rank on each line)."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={TEXT_END: len(ranks)})


class TextEncoder:
    """Token ids of whole texts, from a rank file and, for a few texts, the tokenizer file beside it.

    The rank file's library is faster but gives up on very long runs of white space.
    """

    def __init__(self, rank_file: str) -> None:
        self._encoding = load_encoding(rank_file)
        self._tokenizer_file = os.path.splitext(rank_file)[0] + ".json"
        self._tokenizer: Tokenizer | None = None

    def ids(self, text: str) -> list[int]:
        try:
            return self._encoding.encode(text, allowed_special="all")
        except ValueError:
            if self._tokenizer is None:
                self._tokenizer = Tokenizer.from_file(self._tokenizer_file)
            return self._tokenizer.encode(text, add_special_tokens=False).ids


def _tokenize(rank_file: str, window: int, end_id: int):
    """Documents to pieces of at most one window, numbered within the task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(rank_file)
        cell, at = TaskContext.get().partitionId(), 0
        in_bin: dict[int, int] = defaultdict(int)
        for batch in batches:
            for first in range(0, len(batch), _BATCH):
                part = batch.iloc[first : first + _BATCH]
                rows = []
                for doc_id, text in zip(part["doc_id"].astype("Int64"), part["text"]):
                    ids = np.array([*encoder.ids(text or ""), end_id], dtype="<u4").tobytes()
                    total = len(ids) // 4
                    for start in range(0, total, window):
                        piece = ids[4 * start : 4 * (start + window)]
                        length = len(piece) // 4
                        bin_ = -(-length // BIN_TOKENS)
                        rows.append((cell, at, bin_, in_bin[bin_], doc_id, start, length, total, zlib.crc32(piece), piece))
                        at += 1
                        in_bin[bin_] += length < window
                yield pd.DataFrame(
                    rows, columns=["cell", "at", "bin", "nth", "doc_id", "start", "length", "doc_tokens", "ids_crc32", "ids"]
                )

    return run


def combinations(bins: int) -> np.ndarray:
    """Every way to fill ``bins`` units with up to three lengths, or one length repeated plus another.

    One row per combination, one column per length from 1 to ``bins``: how often it occurs.
    """
    found = set()
    for a in range(1, bins + 1):
        for times in range(1, bins // a + 1):
            rest = bins - a * times
            found.add(tuple(sorted([a] * times + [rest] * (rest > 0))))
        for b in range(a, (bins - a) // 2 + 1):
            found.add((a, b, bins - a - b))
    table = np.zeros((len(found), bins), dtype=np.int64)
    for row, lengths in enumerate(sorted(found, key=lambda c: (len(c), c))):
        np.add.at(table[row], np.array(lengths) - 1, 1)
    return table


def repeat_counts(histogram: np.ndarray, table: np.ndarray, rounds: int = 400) -> np.ndarray:
    """How often to use each combination so that no length is used more often than it occurs.

    Non-negative least squares by accelerated projected gradient, rounded down, then
    topped up greedily from what is left.
    """
    left = histogram.astype(np.int64).copy()
    if not left.sum():
        return np.zeros(len(table), dtype=np.int64)
    a = table.astype(np.float64)
    target = left / left.sum()
    vector = np.ones(a.shape[1])
    for _ in range(20):
        vector = a.T @ (a @ vector)
        norm = np.linalg.norm(vector)
        vector /= norm
    x = ahead = np.zeros(len(a))
    momentum = 1.0
    for _ in range(rounds):
        new = np.maximum(0, ahead - a @ (ahead @ a - target) / (1.01 * norm))
        grown = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead = new + (momentum - 1) / grown * (new - x)
        x, momentum = new, grown
    counts = np.zeros(len(table), dtype=np.int64)
    for wanted in (np.floor(x * left.sum()).astype(np.int64), np.full(len(table), left.sum())):
        for row in np.argsort(-x, kind="stable"):
            used = np.flatnonzero(table[row])
            times = min(int(wanted[row]), int((left[used] // table[row, used]).min()))
            if times > 0:
                counts[row] += times
                left[used] -= times * table[row, used]
    return counts


def _place(counts: np.ndarray, table: np.ndarray):
    """Give the n-th remainder of each bin its sequence; null beyond the planned ones."""
    first = np.concatenate(([0], np.cumsum(counts)[:-1]))
    plan = {}
    for bin_ in range(1, table.shape[1] + 1):
        rows = np.flatnonzero((table[:, bin_ - 1] > 0) & (counts > 0))
        each = table[rows, bin_ - 1]
        plan[bin_] = (np.concatenate(([0], np.cumsum(each * counts[rows]))), each, first[rows])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence = np.full(len(batch), -1, dtype=np.int64)
            for bin_, rows in batch.groupby("bin").indices.items():
                ends, each, begin = plan[bin_]
                rank = batch["rank"].to_numpy()[rows]
                use = np.searchsorted(ends, rank, side="right") - 1
                fits = use < len(each)
                use, rank = use[fits], rank[fits]
                sequence[rows[fits]] = begin[use] + (rank - ends[use]) // each[use]
            yield batch[["cell", "at", "length"]].assign(sequence=pd.array(sequence, dtype="Int64")).replace({"sequence": {-1: pd.NA}})

    return run


def pack_documents(docs: DataFrame, rank_file: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Tokenise every whole text and place all its ids in sequences of at most ``window`` ids.

    ``window`` is a multiple of ``BIN_TOKENS``. A document is its text's ids and then
    ``end_id``; a null text is empty, and the mark for the end of a text inside one is its
    special token. Returns one row per piece: doc_id, start (its
    document's ids before it), length, doc_tokens, ids_crc32, sequence_id, offset (from 0
    without gaps within the sequence) and ids (little-endian unsigned 32-bit integers).
    Every id lies in one piece. Repeated rows are packed as often as they occur. Only
    doc_id and text are read.
    """
    if window % BIN_TOKENS:
        raise ValueError(f"window must be a multiple of {BIN_TOKENS}")
    scratch = Scratch(docs.sparkSession, "packing")
    pieces = scratch.store(
        docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInPandas(
            _tokenize(rank_file, window, end_id),
            "cell int, at long, bin int, nth long, doc_id long, start long, length long, doc_tokens long, ids_crc32 long, ids binary",
        )
    )
    rest = pieces.where(F.col("length") < window)
    by_task = scratch.store(rest.groupBy("bin", "cell").agg(F.count(F.lit(1)).alias("n")))
    # At most one row per bin.
    sizes = {r["bin"]: r["n"] for r in by_task.groupBy("bin").agg(F.sum("n").alias("n")).collect()}
    table = combinations(window // BIN_TOKENS)
    counts = repeat_counts(np.array([sizes.get(b + 1, 0) for b in range(table.shape[1])]), table)
    earlier = Window.partitionBy("bin").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_task.select("bin", "cell", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = scratch.store(
        rest.select("cell", "at", "bin", "nth", "length")
        .join(starts, ["bin", "cell"])
        .select("cell", "at", "length", "bin", (F.col("before") + F.col("nth")).alias("rank"))
        .mapInPandas(_place(counts, table), "cell int, at long, length long, sequence long")
    )
    in_sequence = Window.partitionBy("sequence").orderBy(F.desc("length"), "cell", "at").rowsBetween(Window.unboundedPreceding, -1)
    whole = placed.where("sequence is not null").select(
        "cell", "at", (F.col("sequence") * 3).alias("sequence_id"), F.coalesce(F.sum("length").over(in_sequence), F.lit(0)).alias("offset")
    )
    columns = ["doc_id", "start", "length", "doc_tokens", "ids_crc32", "sequence_id", "offset", "ids"]
    full = pieces.where(F.col("length") == window).select(
        "*", ((F.col("cell").cast("long") * (1 << 33) + F.col("at")) * 3 + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return (
        full.select(columns)
        .union(pieces.join(whole, ["cell", "at"]).select(columns))
        .union(_cut_to_windows(pieces, placed.where("sequence is null"), window).select(columns))
    )


def _cut_to_windows(pieces: DataFrame, loose: DataFrame, window: int) -> DataFrame:
    """Lay the loose remainders end to end and cut them at every full window."""
    tasks = loose.groupBy("cell").agg(F.sum("length").alias("tokens"))
    # One row per tokenising task.
    earlier = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = tasks.select("cell", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    ahead = F.coalesce(F.sum("length").over(Window.partitionBy("cell").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    lined = loose.withColumn("ahead", ahead).join(starts, "cell").select("cell", "at", (F.col("before") + F.col("ahead")).alias("place"))
    # The plan leaves the last remainders of a length loose. Reading only the tasks that hold
    # them keeps all other ids out of the join; there is one row per bin at most.
    bin_ = F.ceil(F.col("length") / BIN_TOKENS).cast("int")
    first_cells = loose.groupBy(bin_.alias("bin")).agg(F.min("cell").alias("cell")).collect()
    pairs = [F.lit(x) for r in first_cells for x in (r["bin"], r["cell"])]
    reach = F.col("cell") >= F.create_map(*pairs)[F.col("bin")] if pairs else F.lit(False)
    cut = pieces.where((F.col("length") < window) & reach).join(lined, ["cell", "at"]).withColumn(
        "turn", F.explode(F.sequence(F.floor(F.col("place") / window), F.floor((F.col("place") + F.col("length") - 1) / window)))
    )
    low = F.greatest(F.col("place"), F.col("turn") * window)
    high = F.least(F.col("place") + F.col("length"), (F.col("turn") + 1) * window)
    ids = F.substring("ids", ((low - F.col("place")) * 4 + 1).cast("int"), ((high - low) * 4).cast("int"))
    return cut.select(
        "doc_id",
        (F.col("start") + low - F.col("place")).alias("start"),
        (high - low).alias("length"),
        "doc_tokens",
        F.crc32(ids).alias("ids_crc32"),
        (F.col("turn") * 3 + 2).alias("sequence_id"),
        (low - F.col("turn") * window).alias("offset"),
        ids.alias("ids"),
    )


def default_ranks() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the ids of the documents table lie after packing."""
    return pack_documents(documents(spark, data_dir), default_ranks()).drop("ids")
