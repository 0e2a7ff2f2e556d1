"""Fill-in-the-middle texts, against string slicing over small made-up rows."""

import hashlib
import re

from pyspark.sql import functions as F

from basketlens.llm import infilling

TEXTS = [
    "The quick brown fox, 42 jumps!",
    "",
    None,
    "x",
    "äöü ß €\U0001f600 é ½",
    "a <P> inside",
    "ends in <",
    "<<<S<M<P",
    "\n\t \r\n",
    "abc" * 30000,
    " " * 200000,
    "word é " * 20000,
]


def _by_slices(doc_id, text):
    """n, form, prefix, middle, output, written with the pattern of a unit."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or h[2] % 100 >= 90 or any(s in text for s in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    form = "spm" if h[3] % 100 < 20 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), output


def test_equals_slicing_and_restores_every_text(spark):
    rows = [(i, text, "own", "x") for i, text in enumerate(TEXTS * 15)] + [(None, "no id", "own", "x"), (3, "x", "own", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, `odd.name` string").repartition(3)
    found = infilling.with_infilling(docs)
    assert found.columns == ["doc_id", "text", "odd.name", "n", "form", "prefix_chars", "middle_chars", "output"]
    restored = found.withColumn("restored", infilling.restored_text(F.col("output"), F.col("form"))).collect()
    assert len(restored) == len(rows)
    for r in restored:
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == _by_slices(r["doc_id"], r["text"])
        assert r["restored"] == (r["text"] or "")
    assert {r["form"] for r in restored} == {"plain", "psm", "spm"}


def test_no_rows(spark):
    assert infilling.with_infilling(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_query_returns_checksums(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in infilling.infilling_documents(spark, str(tmp_path)).collect():
        text = TEXTS[r["doc_id"]] or ""
        assert r["restored_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert r["output_sha256"] == hashlib.sha256(_by_slices(r["doc_id"], text)[4].encode()).hexdigest()
