"""The stages from documents to packed sequences over small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Columns of a user's own table that operators use too.
OWN = {name: f"own {name}" for name in ("lang_pred", "score", "lines_removed", "size", "random", "_id", "_ranges", "taken", "cell")}


def _documents(spark):
    rng = np.random.default_rng(8)

    def words(n, letters):
        return " ".join("".join(rng.choice(list(letters), 5)) for _ in range(n))

    texts = [(words(int(n), "abcdefgh" if i % 2 else "ijklmnop"), "xy"[i % 2]) for i, n in enumerate(rng.integers(80, 300, 24))]
    passage = words(60, "abcdefgh")
    texts += [(f"{words(70, 'abcdefgh')}\n{passage}", "y") for _ in range(3)]
    texts += [texts[0], texts[1], (None, "x"), ("", None), ("12 ?!", "x"), (words(30000, "abcdefgh"), None)]
    rows = [(i, text, lang, ["a", "b", None][i % 3], None) for i, (text, lang) in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2]], SCHEMA).withColumns({c: F.lit(value) for c, value in OWN.items()}), passage


def test_stages_hand_on_clean_documents(spark):
    docs, passage = _documents(spark)
    data = docs
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        data = stage(spark, data, "").persist()
        assert data.columns == docs.columns, name
        assert all(data.where(F.col(c).isNull() | (F.col(c) != value)).isEmpty() for c, value in OWN.items()), name
        kept[name] = data.select("doc_id", "text").collect()
    ids = {name: sorted(r["doc_id"] for r in rows) for name, rows in kept.items()}
    # Rows 27 and 28 copy rows 0 and 1; rows 29 to 31 have no letters; row 2 is there twice.
    assert ids["language ID"] == sorted([*range(29), 32, 2])
    assert ids["line dedup"] == sorted([*range(27), 32, 2])
    assert sum(passage in r["text"] for r in kept["line dedup"]) == 1
    assert ids["SimHash near-dedup"] == [*range(27), 32]
    assert set(ids["mixing sources to target weights"]) <= {*range(27), 32}


def test_keeps_clean_documents_when_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some words", None, None, 1), (2, "12 ½", None, None, 1), (3, None, None, None, 1)], SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert [r["doc_id"] for r in kept.collect()] == [1] and kept.columns == docs.columns


@pytest.mark.parametrize("empty", [False, True])
def test_run_packs_what_is_left(spark, tmp_path, empty):
    docs, _ = _documents(spark)
    (docs.limit(0) if empty else docs).write.parquet(f"{tmp_path}/documents.parquet")
    sequences = corpus_pipeline.run(spark, str(tmp_path)).groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()
    assert all(r["n"] <= 2048 for r in sequences) and bool(sequences) != empty
