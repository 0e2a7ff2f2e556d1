"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, data_dir), works on all
rows that the step before kept, and returns what it keeps; ``run`` writes every result as
Parquet and reads it again for the next step. All steps but the last return the columns
of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.language_id import UNKNOWN, identify_languages, learn_languages
from basketlens.llm.line_dedup import drop_repeated_lines
from basketlens.llm.packing import default_ranks, pack_documents
from basketlens.llm.simhash_dedup import keep_first_of_groups
from basketlens.llm.source_mix import mixed_texts
from basketlens.llm.storage import Scratch, documents


def _apart(docs: DataFrame) -> DataFrame:
    """doc_id, text, and all other columns as one, so that none clashes with a column an operator adds."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]).alias("others"))


def _together(found: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that ``_apart`` was given, in their order."""
    return found.select([F.col(c) if c in ("doc_id", "text") else F.col("others").getField(c).alias(c) for c in columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which a language is found; those without text or letters go.

    If no document says its language, none can be told from another, and only these go.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(_apart(docs), model)
    return _together(found.where(F.col("lang_pred") != UNKNOWN), docs.columns)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without later copies of long line runs; a document left without lines goes."""
    cleaned = drop_repeated_lines(_apart(docs))
    return _together(cleaned.where((F.col("lines_removed") == 0) | (F.trim("text") != "")), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id."""
    return _together(keep_first_of_groups(_apart(docs)), docs.columns)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Whole documents, each as often as the mix takes it."""
    return mixed_texts(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences."""
    return pack_documents(docs, default_ranks())


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", delete_repeated_lines),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("mixing sources to target weights", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    scratch = Scratch(spark, "pipeline")
    docs = documents(spark, data_dir)
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, data_dir))
    return docs
