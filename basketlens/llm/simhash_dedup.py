"""Near-duplicate documents by SimHash fingerprints, searched through a covering code.

Each document gets a 64-bit fingerprint of its word shingles; two documents are
linked when their fingerprints differ in few bits. Of two fingerprints that differ
in at most three bits, one 32-bit half differs in at most one. Each half is therefore
covered by the codewords of a Hamming(31, 26) code plus one free bit: every half lies
within one bit of a codeword (its anchor). A fingerprint is copied to every anchor
within the covering radius plus the half's threshold, so linked fingerprints always
meet at an anchor, and only fingerprints at the same anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.components import connected_components
from basketlens.llm.storage import Scratch, documents

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit integer.

    Letters A-Z are lowered and words are split at ASCII white space. A bit is set
    when over half of the shingles' XXH64 values have it. A text shorter than one
    shingle is one shingle; a text without words (or null) has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    span = min(shingle_words, len(words))
    ones = np.zeros(64, dtype=np.int64)
    first, last = starts[: len(words) - span + 1].tolist(), (ends[span - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(first), _CHUNK):
        hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(first[at : at + _CHUNK], last[at : at + _CHUNK])]
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(first), bitorder="little").view("<i8")[0])


def _half_anchors(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and codewords: all codewords within two bits of each 32-bit half.

    Bits 1 to 31 form the Hamming code, whose syndrome is the exclusive or of the
    set positions; bit 0 is free.
    """
    syndrome = np.zeros(len(half), dtype=np.int64)
    for position in range(1, 32):
        syndrome ^= np.where(half >> position & 1, position, 0)
    flip = np.where(syndrome > 0, np.left_shift(1, syndrome), 0)
    nearest = half ^ flip
    rows = np.arange(len(half))
    found = [(rows, nearest), (rows, nearest ^ 1)]
    for position in range(1, 32):
        partner = position ^ syndrome
        use = position < partner
        found.append((rows[use], half[use] ^ (1 << position) ^ np.left_shift(1, partner[use])))
    return np.concatenate([r for r, _ in found]), np.concatenate([c for _, c in found])


def _to_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        prints = batch["print"].to_numpy(np.int64)
        for side, half in enumerate((prints & 0xFFFFFFFF, prints >> 32 & 0xFFFFFFFF)):
            rows, anchors = _half_anchors(half)
            yield pd.DataFrame({"anchor": anchors | side << 32, "print": prints[rows]})


def _link_group(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """(member, smallest member) for each component of more than one fingerprint.

    Linked members leave the list of candidates at once, so a tight group costs
    little more than one comparison for each member.
    """
    rest, links = np.sort(prints), []
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        frontier = [root]
        while frontier and len(rest):
            near = np.bitwise_count((rest ^ frontier.pop()).view(np.uint64)) <= max_bits
            if near.any():
                frontier.extend(rest[near])
                links += [(int(x), int(root)) for x in rest[near]]
                rest = rest[~near]
    return links


def _compare(max_bits: int):
    """Compare the fingerprints of each anchor; rows arrive sorted by anchor."""

    def links(anchors: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
        starts = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
        sizes = np.diff(np.concatenate((starts, [len(anchors)])))
        pairs = starts[sizes == 2]
        pairs = pairs[np.bitwise_count((prints[pairs] ^ prints[pairs + 1]).view(np.uint64)) <= max_bits]
        found = np.stack((prints[pairs], prints[pairs + 1]), axis=1)
        more = [x for a, n in zip(starts[sizes > 2], sizes[sizes > 2]) for x in _link_group(prints[a : a + n], max_bits)]
        return pd.DataFrame(np.concatenate((found, np.array(more, dtype=np.int64).reshape(-1, 2))), columns=["a", "b"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors = prints = np.empty(0, dtype=np.int64)
        for batch in batches:
            if not len(batch):
                continue
            anchors = np.concatenate((anchors, batch["anchor"].to_numpy(np.int64)))
            prints = np.concatenate((prints, batch["print"].to_numpy(np.int64)))
            cut = np.searchsorted(anchors, anchors[-1])
            if cut:
                yield links(anchors[:cut], prints[:cut])
                anchors, prints = anchors[cut:], prints[cut:]
        if len(anchors):
            yield links(anchors, prints)

    return run


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch["text"]], dtype=np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "text_key": batch["text_key"], "print": prints})

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint every document and group those linked, directly or through others.

    Two documents are linked when their fingerprints differ in at most ``max_bits``
    (0 to 3) bits. Returns one row per input row: doc_id, fingerprint (16 lowercase
    hex digits), component_id (the smallest doc_id of the group), group_key (a fingerprint
    that names the group) and text_key (hash of the text).

    Equal texts share a fingerprint and are searched once. Documents without words
    have fingerprint zero and form one group with whatever links to zero. A null
    doc_id gets a row and a group like any other, and never becomes component_id
    unless its group has no other id. Columns other than doc_id and text are not read.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3; the anchors cover no more")
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.store(
        docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text", "xxhash64(text) text_key").mapInPandas(
            _fingerprints(shingle_words), "doc_id long, text_key long, print long"
        )
    )
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    pairs = (
        distinct.select("print")
        .mapInPandas(_to_anchors, "anchor long, print long")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInPandas(_compare(max_bits), "a long, b long")
    )
    groups = connected_components(pairs, scratch).withColumnRenamed("node", "print")
    named = distinct.join(groups, "print", "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("group_key")
    )
    named = scratch.store(named)
    smallest = scratch.store(named.groupBy("group_key").agg(F.min("first_id").alias("component_id")))
    named = scratch.store(named.join(smallest, "group_key").select("print", "group_key", "component_id"))
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", "group_key", "text_key"
    )


def keep_first_of_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest doc_id.

    Rows that repeat doc_id and text are one document and leave one row. A document
    without doc_id stays if no document of its group has one. All columns stay.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    first = groups.where("doc_id <=> component_id").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    same = docs["doc_id"].cast("long").eqNullSafe(first["_id"]) & (F.xxhash64(docs["text"]) == first["_key"])
    return docs.join(first, same, "left_semi").dropDuplicates(["doc_id", "text"])


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(documents(spark, data_dir)).drop("text_key")
