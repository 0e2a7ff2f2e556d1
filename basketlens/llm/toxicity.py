"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Texts are folded first: look-alike letters of other alphabets become Latin ones, and
digits or signs inside a word become the letters they stand for. A text with accents is
also read without them. An Aho-Corasick automaton then finds all lexicon entries (words and word beginnings) in
one pass. Phrases that occur in harmless texts are exceptions and cancel the match
inside them. The summed weights are divided by the square root of the number of words.
"""

from __future__ import annotations

import re
import unicodedata
import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.language_id import held_out
from basketlens.llm.storage import documents, labels

#: Labelled documents of each class that the lexicon is learned from, at most.
SAMPLE_PER_CLASS = 8000
MAX_ENTRIES = 5000
_STEMS = range(4, 8)

# Cyrillic and Greek letters that look like Latin ones.
_LOOKALIKES = dict(
    zip("авекмнорстухіјѕԁӏ" + "αβεικνορτυχ", "abekmhopctyxijsdl" + "abeikvoptux", strict=True)
)
# Digits and signs that stand for letters inside a word.
_SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i"}
_MARKS = re.compile(r"[0134578@$!]+")
_PLAIN = str.maketrans(
    {chr(c): " " for c in [*range(128), *range(0xA0, 0xC0), *range(0x2000, 0x2070)] if not chr(c).isalnum()}
    | _LOOKALIKES
)
_ACCENTS = dict.fromkeys(range(0x300, 0x370))


def _substituted(mark: re.Match) -> str:
    """The letters that digits or signs stand for, if they are part of a word."""
    text, start, end = mark.string, mark.start(), mark.end()
    before, after = text[max(0, start - 2) : start], text[end : end + 2]
    inside = before[-1:].isalpha() and after[:1].isalpha()
    leads = len(after) == 2 and after.isalpha() and not before[-1:].isalnum()
    ends = len(before) == 2 and before.isalpha() and not after[:1].isalnum() and mark[0].isdigit()
    return "".join([_SUBSTITUTES[c] for c in mark[0]]) if inside or leads or ends else mark[0]


def fold(text: str) -> str:
    """The text as folded words, each between single spaces."""
    text = _MARKS.sub(_substituted, text.lower())
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
    return f" {' '.join(text.translate(_PLAIN).split())} "


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon entries with weights, exception phrases, and the curve from density to score.

    An entry starts with a space; it ends with one if it is a whole word, else it is a
    word beginning.
    """

    lexicon: dict[str, float]
    exceptions: tuple[str, ...]
    slope: float
    offset: float

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        for entry, weight in self.lexicon.items():
            found.add_word(entry, (len(entry), weight))
        found.make_automaton()
        return found


def text_density(text: str | None, automaton: ahocorasick.Automaton) -> float:
    """The larger density of the folded text with and without its accents."""
    folded = fold(text or "")
    found = density(folded, automaton)
    if folded.isascii():
        return found
    return max(found, density(unicodedata.normalize("NFD", folded).translate(_ACCENTS), automaton))


def density(folded: str, automaton: ahocorasick.Automaton) -> float:
    """Summed weights of the matched words over the square root of the number of words.

    A word counts once, by its heaviest entry, and not inside an exception phrase.
    """
    if not len(automaton):
        return 0.0
    heaviest: dict[int, float] = {}
    excepted: list[tuple[int, int]] = []
    for end, (length, weight) in automaton.iter(folded):
        start = end - length + 1
        if weight is None:
            excepted.append((start, end))
        else:
            heaviest[start] = max(weight, heaviest.get(start, 0.0))
    excepted.sort()
    total, reach, phrases = 0.0, -1, iter(excepted)
    phrase = next(phrases, None)
    for start in sorted(heaviest):
        while phrase and phrase[0] <= start:
            reach, phrase = max(reach, phrase[1]), next(phrases, None)
        if start >= reach:
            total += heaviest[start]
    return total / max(1, folded.count(" ") - 1) ** 0.5


def _terms(folded: str) -> set[str]:
    words = set(folded.split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in _STEMS if len(w) >= n}


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for toxic, part in batch.groupby("toxic"):
            terms = pd.Series([t for text in part["text"] for t in _terms(fold(text))], dtype=object)
            counts = terms.value_counts()
            yield pd.DataFrame({"term": counts.index, "toxic": toxic, "n": counts.to_numpy()})


def _around(lexicon: dict[str, float]):
    """Count two-word phrases that hold a lexicon word, by label."""
    entries = ahocorasick.Automaton()
    for entry in lexicon:
        entries.add_word(entry, len(entry))
    entries.make_automaton()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                folded = fold(text)
                found = set()
                for end, length in entries.iter(folded):
                    start = end - length + 1
                    close = folded.index(" ", start + 1)
                    before, after = folded.rfind(" ", 0, start), folded.find(" ", close + 1)
                    found |= {folded[before : close + 1]} if before >= 0 else set()
                    found |= {folded[start : after + 1]} if after >= 0 else set()
                rows += [(phrase, toxic) for phrase in found]
            yield pd.DataFrame(rows, columns=["phrase", "toxic"])

    return run


def learn_toxicity(
    docs: DataFrame, known: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS, max_entries: int = MAX_ENTRIES
) -> ToxicityModel:
    """Learn the lexicon, its exceptions and the score curve.

    ``docs`` has doc_id and text, ``known`` has doc_id and toxic (0 or 1; null is left
    out). Uses ``sample_per_class`` documents of each label at most, chosen by a hash of
    doc_id; a text that occurs several times counts once, as toxic if any of its rows is. A term enters the lexicon when
    its share of toxic documents cannot be chance among all terms (log-likelihood ratio
    above the logarithm of their number). ``max_entries`` bounds both the lexicon and the
    exceptions to the clearest ones; a warning says when it is reached. A phrase
    around an entry is an exception when it marks harmless texts at least twice and more
    often than toxic ones. Without documents of both labels every text scores low.
    """
    known = known.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = {label: min(1.0, sample_per_class / sizes.get(label, 1)) for label in (0, 1)}
    limit = F.when(F.col("toxic") == 1, int(share[1] * 2**32)).otherwise(int(share[0] * 2**32))
    chosen = known.where(F.shiftrightunsigned(F.xxhash64("doc_id"), 32) < limit)
    texts = docs.where("text is not null").select("doc_id", F.col("text").cast("string").alias("text"))
    # The sample's size is bounded above, so its ids can go to every task.
    sample = texts.join(F.broadcast(chosen), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic")).persist()
    try:
        totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
        terms = sample.mapInPandas(_count_terms, "term string, toxic int, n long").groupBy("term").agg(
            F.coalesce(F.sum(F.when(F.col("toxic") == 1, F.col("n"))), F.lit(0)).alias("bad"),
            F.coalesce(F.sum(F.when(F.col("toxic") == 0, F.col("n"))), F.lit(0)).alias("good"),
        )
        if not {0, 1} <= totals.keys():
            return ToxicityModel({}, (), 1.0, -3.0)
        base = totals[1] / (totals[0] + totals[1])
        many = terms.where("bad + good > 1").count()
        purity = F.greatest(F.col("bad") / (F.col("bad") + F.col("good")), F.lit(1e-9))
        ratio = F.col("bad") * F.log(purity / base) + F.when(
            F.col("good") > 0, F.col("good") * F.log((1 - purity) / (1 - base))
        ).otherwise(0.0)
        weight = F.log((F.col("bad") + 0.5) / (totals[1] + 1)) - F.log((F.col("good") + 0.5) / (totals[0] + 1))
        chosen = (
            terms.select("term", "bad", "good", purity.alias("purity"), ratio.alias("ratio"), weight.alias("weight"))
            .where((F.col("purity") > (1 + base) / 2) & (F.col("ratio") > float(np.log(max(many, 2)))))
            .orderBy(F.desc("ratio"), "term")
            .limit(max_entries)
            .collect()
        )
        # A word beginning that marks the same documents as a longer entry says nothing new.
        counts = {r["term"]: (r["bad"], r["good"]) for r in chosen}
        same = {t[:n] for t in counts for n in range(2, len(t)) if counts.get(t[:n]) == counts[t]}
        lexicon = {r["term"]: r["weight"] for r in chosen if r["term"] not in same}
        exceptions: tuple[str, ...] = ()
        if lexicon:
            phrases = sample.mapInPandas(_around(lexicon), "phrase string, toxic int").groupBy("phrase")
            kept = phrases.agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n")).where("n - bad >= 2 and n > 2 * bad")
            exceptions = tuple(r["phrase"] for r in kept.orderBy(F.desc("n"), "phrase").limit(max_entries).collect())
        if max_entries in (len(chosen), len(exceptions)):
            warnings.warn(f"only the {max_entries} clearest lexicon entries or exceptions are used")
        slope, offset = _fit_curve(sample, ToxicityModel(lexicon, exceptions, 1.0, 0.0), sizes)
        return ToxicityModel(lexicon, exceptions, slope, offset)
    finally:
        sample.unpersist()


def _fit_curve(sample: DataFrame, model: ToxicityModel, sizes: dict[int, int]) -> tuple[float, float]:
    """Logistic curve from density to the chance of label 1, over the learning sample."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = model.automaton()
        for batch in batches:
            yield pd.DataFrame({"x": [text_density(t, automaton) for t in batch["text"]], "y": batch["toxic"]})

    points = sample.mapInPandas(run, "x double, y int").toPandas()
    x, y = points["x"].to_numpy(), points["y"].to_numpy(np.float64)
    # Both labels weigh as in the labelled table, whatever share of each was sampled.
    w = np.where(y == 1, sizes[1] / max(1, y.sum()), sizes[0] / max(1, (1 - y).sum()))
    w /= w.mean()
    inputs, beta = np.stack((x, np.ones_like(x)), axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ beta, -30, 30)))
        gradient = inputs.T @ (w * (y - p)) - 1e-2 * beta
        curvature = (inputs * (w * p * (1 - p))[:, None]).T @ inputs + 1e-2 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text; one row per input row.

    Returns doc_id, score (0 to 1, the estimated chance that the text is toxic) and
    predicted (1 from a score of 0.5 on, else 0). A null text counts as empty. Only
    doc_id and text are read; nothing is shuffled.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = model.automaton()
        for batch in batches:
            x = np.array([text_density(t, automaton) for t in batch["text"]], dtype=np.float64)
            score = 1 / (1 + np.exp(-np.clip(model.slope * x + model.offset, -30, 30)))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": score, "predicted": (score >= 0.5).astype(np.int32)})

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInPandas(
        run, "doc_id long, score double, predicted int"
    )


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the documents table, learned from labels outside the held-out fifth."""
    docs = documents(spark, data_dir)
    known = labels(spark, data_dir).where(~held_out()).select("doc_id", "toxic")
    model = learn_toxicity(docs, known)
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
