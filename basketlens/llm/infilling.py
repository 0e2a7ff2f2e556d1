"""Fill-in-the-middle training texts: a middle part moves behind the text that surrounds it.

A text is cut into prefix, middle and suffix, a sentinel is put before each part, and the
parts are exchanged by rotating a block of the bytes: both of its halves are reversed, then
the whole. The inverse rotation brings back the exact text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.llm.storage import documents

PREFIX, MIDDLE, SUFFIX = b"<P>", b"<M>", b"<S>"
# Order of the parts: unchanged; prefix, suffix, middle; suffix, prefix, middle.
PLAIN, PSM, SPM = "plain", "psm", "spm"

_BLOCK = 1 << 20


def _unit_starts(text: bytes) -> np.ndarray:
    """For each byte, whether a unit starts there: a run of ASCII letters, or one other character."""
    codes = np.frombuffer(text, dtype=np.uint8)
    letter = (codes | 32) - np.uint8(97) < 26
    starts = (codes & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return starts


def _offset(starts: np.ndarray, unit: int) -> int:
    """The byte where a unit starts; the end of the text for the unit after the last."""
    for at in range(0, len(starts), _BLOCK):
        block = starts[at : at + _BLOCK]
        found = int(np.count_nonzero(block))
        if unit < found:
            return at + int(np.flatnonzero(block)[unit])
        unit -= found
    return len(starts)


def _characters(text: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80))


def _rotate(data: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange data[start:middle] and data[middle:end] in place."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        data[a:b] = data[a:b][::-1]


def rearrange(text: bytes, first: int, second: int, form: str) -> bytes:
    """The text in ``form``, its middle being text[first:second]."""
    if form == PLAIN:
        return text
    data = bytearray(text)
    for at, sentinel in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        data[at:at] = sentinel
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    _rotate(data, middle if form == PSM else 0, suffix, len(data))
    return bytes(data)


def restore(output: bytes, form: str) -> bytes:
    """The text that ``rearrange`` was given."""
    if form == PLAIN:
        return output
    data = bytearray(output)
    suffix = data.index(SUFFIX)
    _rotate(data, suffix, data.index(MIDDLE if form == PSM else PREFIX), len(data))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = data.index(sentinel)
        del data[at : at + len(sentinel)]
    return bytes(data)


def with_infilling(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Turn every whole text into a fill-in-the-middle text.

    The cuts fall between units (runs of ASCII letters, or single other characters). They
    and the form are drawn from a hash of the seed and doc_id, so reruns agree and rows with
    one doc_id get the same draws. ``plain_percent`` of the texts stay as they are, and so do
    empty ones and those that hold a sentinel; of the others, ``spm_percent`` start with the
    suffix. A null text counts as empty, a null doc_id as an empty one.

    Returns the input rows with the new columns n (units), form, prefix_chars, middle_chars
    (null if plain) and output; columns of these names are replaced.
    """

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output binary")
    def rotated(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for ids, texts in batches:
            rows = []
            for doc_id, text in zip(ids, texts):
                digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
                draws = [int(digest[at : at + 8], 16) for at in range(0, 32, 8)]
                starts = _unit_starts(text)
                n = int(np.count_nonzero(starts))
                if not n or draws[2] % 100 >= 100 - plain_percent or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)):
                    rows.append((n, PLAIN, None, None, text))
                    continue
                first, second = (_offset(starts, unit) for unit in sorted(draw % (n + 1) for draw in draws[:2]))
                form = SPM if draws[3] % 100 < spm_percent else PSM
                rows.append((n, form, _characters(text[:first]), _characters(text[first:second]), rearrange(text, first, second, form)))
            found = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
            yield found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    others = docs.drop("n", "form", "prefix_chars", "middle_chars", "output")
    # Marked non-deterministic so that a later use of one column does not rotate everything twice.
    added = others.select(*[F.col(f"`{c}`") for c in others.columns], rotated.asNondeterministic()(key, text).alias("_rotated"))
    new = ["n", "form", "prefix_chars", "middle_chars"]
    return added.select(
        *[F.col(f"`{c}`") for c in others.columns],
        *[F.col("_rotated").getField(c).alias(c) for c in new],
        F.col("_rotated").getField("output").cast("string").alias("output"),
    )


@F.pandas_udf(T.BinaryType())
def _restored(outputs: pd.Series, forms: pd.Series) -> pd.Series:
    return pd.Series([restore(output, form) for output, form in zip(outputs, forms)], dtype=object)


def restored_text(output: F.Column, form: F.Column) -> F.Column:
    """The original text, rebuilt from an output and its form alone."""
    return _restored(output.cast("binary"), form).cast("string")


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of the documents table's fill-in-the-middle texts and of the texts restored from them."""
    found = with_infilling(documents(spark, data_dir).select("doc_id", "text"))
    restored = found.withColumn("restored", restored_text(F.col("output"), F.col("form")))
    return restored.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )
