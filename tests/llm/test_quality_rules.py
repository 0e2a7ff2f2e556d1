"""Quality rules, against plain counting and held-out labels over small made-up rows."""

import re
from collections import Counter

import numpy as np
import pytest

from basketlens.llm import quality_rules

SCHEMA = "doc_id long, text string, anomaly string"
TEXTS = [
    "a b c a b c",
    "a b c d",
    "a a a a a",
    "a a a",
    "x y z x y z x y",
    None,
    "",
    " \n\t\n ",
    "one line\none line\n\none line\n \nother",
    "é\xa0ü <b>*</b> $5 | 6% & #7\x0bnext\x1cgroup",
    "same\r\nsame\r\nsame",
    "word " * 100000,
    " " * 300000,
]


def _counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_counting(spark):
    rng = np.random.default_rng(1)
    texts = TEXTS + [" ".join(rng.choice(list("abcd"), int(n))) for n in rng.integers(1, 80, 30)]
    rows = [(i, text, "own") for i, text in enumerate(texts)] + [(None, "no id", None), (0, TEXTS[0], "own")]
    for r in quality_rules.measure(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect():
        text = "no id" if r["doc_id"] is None else texts[r["doc_id"]]
        want = _counted(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want, text
        assert r["base_failed"] == (want[0] < 50 or want[4] * 100 > want[0] * 50)


def _prose(rng, n):
    return " ".join("".join(rng.choice(list("abcdefgh"), int(k))) for k in rng.integers(2, 9, n))


@pytest.fixture(scope="module")
def corpus(spark):
    # Made-up texts: every twentieth one is shouted or full of signs; half of them carry labels.
    rng = np.random.default_rng(2)
    texts = [_prose(rng, 120) for _ in range(1200)]
    bad = {i for i in range(1200) if i % 20 == 3}
    for i in bad:
        texts[i] = texts[i].upper() if i % 40 == 3 else texts[i].replace(" ", "*** ")
    docs = spark.createDataFrame([*enumerate(texts), (1200, "too short")], "doc_id long, text string").repartition(4)
    labels = spark.createDataFrame([(i, int(i not in bad), 0) for i in range(600)], "doc_id long, quality int, toxic int")
    return docs, labels, bad


def test_finds_bad_documents_it_has_no_labels_for(spark, corpus):
    docs, labels, bad = corpus
    judged = quality_rules.judge(quality_rules.measure(docs), labels).collect()
    assert len(judged) == 1201
    removed = {r["doc_id"] for r in judged if not r["kept"]} - {1200}
    unseen = {i for i in bad if i >= 600}
    assert len(removed & unseen) >= 0.9 * len(unseen) and len(removed - bad) <= 12


def test_only_fixed_limits_without_labels(spark, corpus):
    docs, labels, _ = corpus
    judged = quality_rules.judge(quality_rules.measure(docs), labels.limit(0)).collect()
    assert [r["doc_id"] for r in judged if not r["kept"]] == [1200]
    assert quality_rules.judge(quality_rules.measure(docs.limit(0)), labels).collect() == []


def test_equal_rows_give_equal_scores_whatever_their_number():
    forest = quality_rules.grow_forest(np.ones((5, 3)))
    assert set(forest.scores(np.ones((4, 3)))) == {forest.scores(np.ones((1, 3)))[0]}
    assert len(quality_rules.grow_forest(np.ones((1, 3))).scores(np.zeros((2, 3)))) == 2
