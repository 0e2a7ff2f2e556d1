"""Language identification of texts that may mix several languages.

Each language is a distribution of character n-grams. A document is a mixture of such
distributions: expectation-maximisation estimates the share of each language, and
languages are added one by one as long as the penalised likelihood (BIC) improves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.storage import documents

UNKNOWN = "und"
#: Documents of each language that the n-gram counts are learned from, at most.
SAMPLE_PER_LANGUAGE = 2000
_SIZES = (1, 2, 3)
_BUCKET_BITS = 16


@dataclass(frozen=True)
class LanguageModel:
    """Likelihood of each n-gram bucket (row) in each language (column), over the row's largest."""

    languages: tuple[str, ...]
    likelihood: np.ndarray


def _grams(text: str) -> np.ndarray:
    """Hash buckets of all character n-grams of the lowered text, digits and signs aside."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4")
    # Only letters tell languages apart: anything else below the Latin letters is a gap.
    codes = np.where((codes < 97) | (codes > 122) & (codes < 170), 32, codes).astype(np.uint64)
    keep = np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))
    codes = codes[keep]
    found, mixed = [], np.zeros(len(codes), dtype=np.uint64)
    for size in range(1, max(_SIZES) + 1):
        mixed = (mixed[: len(codes) - size + 1] * np.uint64(0x100000001B3)) ^ codes[size - 1 :]
        if size in _SIZES:
            found.append((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _BUCKET_BITS))
        if len(codes) <= size:
            break
    return np.concatenate(found).astype(np.int64)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            if text:
                sums = counts.setdefault(lang, np.zeros(1 << _BUCKET_BITS, dtype=np.int64))
                sums += np.bincount(_grams(text), minlength=1 << _BUCKET_BITS)
    for lang, sums in counts.items():
        rows = np.flatnonzero(sums)
        yield pd.DataFrame({"lang": lang, "bucket": rows, "n": sums[rows]})


def learn_languages(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn n-gram distributions from rows (doc_id, text, lang).

    Uses ``sample_per_language`` documents of each language at most, those with the
    smallest hash of their doc_id. Rows whose text or lang is null are left out.
    """
    rows = labelled.where("text is not null and lang is not null").select(
        F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"), F.xxhash64("doc_id").alias("at")
    )
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel((), np.zeros((1 << _BUCKET_BITS, 0)))
    # A hash threshold samples each language without sorting or shuffling texts; the
    # margin of a tenth makes up for the spread of the hashes.
    share = {lang: min(1.0, 1.1 * sample_per_language / n) for lang, n in sizes.items()}
    below = F.create_map(*[F.lit(x) for lang, s in share.items() for x in (lang, int(s * 2**32))])
    sample = rows.where(F.shiftrightunsigned("at", 32) < below[F.col("lang")])
    counts = (
        sample.select("lang", "text")
        .mapInPandas(_count, "lang string, bucket int, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = tuple(sorted(sizes))
    table = np.full((1 << _BUCKET_BITS, len(languages)), 0.5)
    column = {lang: i for i, lang in enumerate(languages)}
    table[counts["bucket"], counts["lang"].map(column).astype(int)] += counts["n"]
    table /= table.sum(axis=0)
    return LanguageModel(languages, table / table.max(axis=1, keepdims=True))


def _shares(likelihood: np.ndarray, weight: np.ndarray, share: np.ndarray, rounds: int = 40) -> tuple[np.ndarray, float]:
    """Mixture shares by expectation-maximisation from a first guess, and their log-likelihood."""
    total = weight.sum()
    for _ in range(rounds):
        new = share * ((weight / (likelihood @ share)) @ likelihood) / total
        moved = np.abs(new - share).max()
        share = new
        if moved < 1e-3:
            break
    return share, float(weight @ np.log(likelihood @ share))


def language_shares(text: str | None, model: LanguageModel) -> dict[str, float]:
    """Share of each language in the text's n-grams; empty for a text without letters.

    Starts with the likeliest single language and adds the most promising other one as
    long as the likelihood gains more than the penalty for one more language, half the
    logarithm of the number of n-grams. The likelihood is concave in the shares, so its
    slope bounds what a language can add; most texts need no second fit.
    """
    if not text or not model.languages or not any(map(str.isalpha, text)):
        return {}
    counts = np.bincount(_grams(text), minlength=1 << _BUCKET_BITS)
    buckets = np.flatnonzero(counts)
    likelihood, weight = model.likelihood[buckets], counts[buckets].astype(np.float64)
    total = weight.sum()
    penalty = 0.5 * np.log(total)
    single = weight @ np.log(likelihood)
    use, share, reached = [int(single.argmax())], np.ones(1), float(single.max())
    while len(use) < len(model.languages):
        slope = (weight / (likelihood[:, use] @ share)) @ likelihood / total - 1
        slope[use] = -1
        best = int(slope.argmax())
        if slope[best] * total <= penalty:
            break
        more, now = _shares(likelihood[:, [*use, best]], weight, np.append(0.9 * share, 0.1))
        if now - penalty <= reached:
            break
        use, share, reached = [*use, best], more, now
    return {model.languages[i]: float(s) for i, s in zip(use, share / share.sum())}


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Estimate the languages of every whole text.

    Returns the input rows with the new columns lang_pred (the language with the largest
    share), score (that share) and languages (all shares, as a map); columns of these
    names are replaced. A text that is null or has no letter gets ``und`` with score 0 and
    an empty map. Only text is read for the estimate; nothing is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, languages map<string,double>")
    def estimate(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            shares = [language_shares(text, shared.value) for text in texts]
            best = [max(s, key=s.get) if s else UNKNOWN for s in shares]
            yield pd.DataFrame({"lang_pred": best, "score": [min(1.0, s.get(b, 0.0)) for s, b in zip(shares, best)], "languages": shares})

    # Marked non-deterministic so that a later filter does not estimate everything twice.
    found = docs.drop("lang_pred", "score", "languages").withColumn("_found", estimate.asNondeterministic()(F.col("text").cast("string")))
    return found.select("*", "_found.*").drop("_found")


def held_out() -> F.Column:
    """A fixed fifth of the documents, by a checksum of doc_id; nothing is learned from it."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def languages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of the documents table, learned from the rows outside the held-out fifth."""
    docs = documents(spark, data_dir)
    model = learn_languages(docs.where(~held_out()))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")
