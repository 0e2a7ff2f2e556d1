"""Operators on texts, against plain versions over small made-up rows."""

import base64
import gzip
import io
import os
import re
import tarfile
import zlib
from urllib.parse import quote

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from basketlens.llm import language_id, packing, secret_scan, sharding, simhash_dedup, source_mix, toxicity
from basketlens.llm.line_dedup import drop_repeated_lines

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, taken string"


def _words(rng, n):
    return " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up texts: copies, near copies, shared passages, a repeated row, nulls in every column.
    rng = np.random.default_rng(1)
    passage = "\n".join(_words(rng, 20) for _ in range(4))
    texts = [_words(rng, int(n)) for n in rng.integers(1, 300, 40)]
    texts += [f"{_words(rng, 9)}\n{passage}\n{_words(rng, 9)}" for _ in range(6)] + texts[:5]
    texts += [texts[7] + " x", "", None, "\n\n", " ".join(["same"] * 5000), "?! 12"]
    rows = [(i, t, "en", ["a", "b", None, "é"][i % 4], 1, "x") for i, t in enumerate(texts)]
    rows += [rows[3], (None, texts[9], None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_line_runs_keep_their_first_copy(spark):
    # Made-up lines: a run of 60 words in three documents, once with a longer common part.
    run = [" ".join(f"{c}{i}" for i in range(20)) for c in "abc"]
    rows = [
        (1, ["start", *run, "end one"]),
        (2, [*run, "end one", "own"]),
        (3, ["short line", run[0], "", run[1], "other"]),
        (4, ["short line", *run[1:], "own end"]),
        (None, ["before", *run]),
    ]
    frame = spark.createDataFrame([(i, "\n".join(t), 7) for i, t in rows] + [(5, None, 7)], "doc_id long, text string, lines_removed int")
    got = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in drop_repeated_lines(frame).collect()}
    assert got[1] == ("\n".join(rows[0][1]), 0)
    assert got[2] == ("own", 4)
    assert got[3][1] == 0 and got[4][1] == 0 and got[5] == (None, 0)
    assert got[None] == ("before", 3)


def test_a_run_that_overlaps_itself_keeps_its_first_copy(spark):
    # Made-up lines of 25 words; two of them make a run.
    line, other = (" ".join(f"{c}{i}" for i in range(25)) for c in "ab")
    rows = [(1, "\n".join([line] * 4), "x"), (2, "\n".join([other, line, line, other]), "x"), (3, "\n".join([line] * 3), "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, _ranges string")
    got = {r["doc_id"]: r["text"] for r in drop_repeated_lines(frame).collect()}
    assert got == {1: f"{line}\n{line}", 2: f"{other}\n{other}", 3: ""}


def _repeats_by_comparison(texts, min_words):
    """Lines with words of each text, without those in a run of ``min_words`` words that also stands in an earlier text."""
    found = []
    for i, text in enumerate(texts):
        lines, gone = [(n, line) for n, line in enumerate(text.split("\n")) if line], set()
        for earlier in texts[:i]:
            others = [line for line in earlier.split("\n") if line]
            for a in range(len(lines)):
                for b in range(len(others)):
                    n = 0
                    while a + n < len(lines) and b + n < len(others) and lines[a + n][1] == others[b + n]:
                        n += 1
                    if sum(len(line.split()) for _, line in lines[a : a + n]) >= min_words:
                        gone.update(range(lines[a][0], lines[a + n - 1][0] + 1))
        found.append([line for n, line in lines if n not in gone])
    return found


@pytest.mark.parametrize("min_words", [1, 6, 13])
def test_line_dedup_equals_comparing_all_lines(spark, min_words):
    # Made-up texts over 40 lines of 1 to 4 words, cut from few orders so that long runs repeat; no line twice in a text.
    rng = np.random.default_rng(7)
    lines = [" ".join([f"w{i}"] * int(rng.integers(1, 5))) for i in range(40)]
    orders = [rng.permutation(40) for _ in range(3)]
    texts = []
    for _ in range(60):
        order, start = orders[rng.integers(3)], int(rng.integers(35))
        chosen = [lines[i] for i in order[start : start + int(rng.integers(1, 25))]]
        for n in (1, 2):
            chosen.insert(int(rng.integers(len(chosen) + 1)), ["", f"own{len(texts)} {n}"][int(rng.integers(2))])
        texts.append("\n".join(chosen))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: [line for line in r["text"].split("\n") if line] for r in drop_repeated_lines(frame, min_words).collect()}
    assert [got[i] for i in range(len(texts))] == _repeats_by_comparison(texts, min_words)


def test_line_dedup_keeps_rows_and_columns(docs, no_docs):
    got = drop_repeated_lines(docs)
    assert got.columns == [*docs.columns, "lines_removed"] and got.count() == docs.count()
    assert drop_repeated_lines(no_docs).count() == 0


def test_plain_secrets_follow_the_patterns():
    # Made-up credentials.
    text = 'x PASSWORD = "hunter2hunter" token:abc secret=token:abcdefgh AKIA' + "A1" * 8 + " " + "0f" * 12
    base, spans, unread = secret_scan.find_secrets(text)
    assert [(k, text[a:b]) for k, a, b in base] == [
        ("assign", 'PASSWORD = "hunter2hunter'),
        ("access", "AKIA" + "A1" * 8),
        ("hex", "0f" * 12),
    ]
    assert spans == base and unread == 0
    assert secret_scan.find_secrets(None) == ([], [], 0)


@pytest.mark.parametrize(
    "wrap",
    [
        lambda s: quote(s, safe="").replace("p", "%70"),
        lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
        lambda s: base64.b64encode(s.encode()).decode(),
        lambda s: base64.b64encode(gzip.compress(s.encode())).decode(),
        lambda s: quote(base64.b64encode(zlib.compress(base64.b64encode(s.encode()))).decode(), safe=""),
    ],
)
def test_encoded_secrets_map_to_the_text(wrap):
    inner = wrap("password=correcthorse")  # made up
    text = f"é before {inner} after"
    _, spans, _ = secret_scan.find_secrets(text)
    found = [(a, b) for kind, a, b in spans if kind == "assign"]
    assert found and all(text.index(inner) <= a < b <= text.index(inner) + len(inner) for a, b in found)


def _tar_gz(text):
    packed = io.BytesIO()
    with tarfile.open(fileobj=packed, mode="w:gz") as archive:
        member = tarfile.TarInfo("settings")
        member.size = len(text)
        archive.addfile(member, io.BytesIO(text.encode()))
    return packed.getvalue()


@pytest.mark.parametrize(
    "pack",
    [
        _tar_gz,
        lambda s: s.encode("utf-16-le"),
        lambda s: f"Пароль {s}".encode("utf-16-be"),
        lambda s: b"\xff" + s.encode(),
        lambda s: gzip.compress(b"other") + gzip.compress(s.encode()),
        lambda s: gzip.compress(b"some words, " * 9000 + base64.b64encode(s.encode()) + b", more" * 9000),
    ],
)
def test_decoded_layers_are_read_whole(pack, monkeypatch):
    monkeypatch.setattr(secret_scan, "BLOCK_BYTES", 1000)
    inner = base64.b64encode(pack("password=correcthorse")).decode()  # made up
    _, spans, unread = secret_scan.find_secrets(f"before {inner} after")
    assert [s for s in spans if s[0] == "assign"] == [("assign", 7, 7 + len(inner))] and unread == 0


@pytest.mark.parametrize(
    "secret",
    [
        "secret = ab%2Bcdefgh",
        r'password": "\u0068unter2secret',
        base64.encodebytes(b"some words " * 6 + b"password=correcthorse and more").decode().strip(),
        base64.encodebytes(gzip.compress(bytes(range(256)) + b" password=correcthorse")).decode().strip().replace("\n", "\r\n  "),
    ],
)
def test_secrets_across_spaces_and_lines(secret):
    # Made-up credentials.
    spans = secret_scan.find_secrets(f"é% before {secret} after")[1]
    assert ("assign", 10, 10 + len(secret)) in spans


@pytest.mark.parametrize(
    "secret",
    [
        "secret=%" + "25" * 50000 + "61bcdefgh",
        "secret=\\" + "u005c" * 30000 + "u0061bcdefgh",
        "secret=&" + "#38;" * 30000 + "#97;bcdefgh",
    ],
)
def test_escapes_nested_very_often(secret):
    # A made-up credential.
    assert ("assign", 0, len(secret)) in secret_scan.find_secrets(secret)[1]


def test_secret_scan_rows(docs, no_docs):
    assert secret_scan.scan_secrets(docs).count() == docs.count()
    assert secret_scan.scan_secrets(no_docs).count() == 0


def _plain_fingerprint(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(docs, no_docs):
    rows = docs.select("doc_id", "text").collect()
    prints = [_plain_fingerprint(r["text"]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = group[i], group[j]
                group = [b if g == a else g for g in group]
    lowest = {g: min((r["doc_id"] for r, h in zip(rows, group) if h == g and r["doc_id"] is not None), default=None) for g in group}
    want = sorted(((r["doc_id"], f"{p:016x}", lowest[g]) for r, p, g in zip(rows, prints, group)), key=str)
    got = simhash_dedup.near_duplicates(docs).select("doc_id", "fingerprint", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == want
    kept = simhash_dedup.keep_first_of_groups(docs.withColumns({"_id": F.lit("own"), "_key": F.lit("own")}))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(lowest.values()))
    assert simhash_dedup.near_duplicates(no_docs).count() == 0


def test_anchors_join_all_close_halves():
    rng = np.random.default_rng(2)
    halves = rng.integers(0, 2**32, 200)
    near = halves ^ (1 << rng.integers(0, 32, 200))
    meet = [set(zip(*map(np.ndarray.tolist, simhash_dedup._half_anchors(x)))) for x in (halves, near)]
    assert {row for row, _ in meet[0] & meet[1]} == set(range(200))


def test_languages_held_out(spark, sf001, no_docs):
    rows = language_id.languages_of_documents(spark, sf001).where("held_out").select("doc_id", "lang_pred")
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    assert rows.join(known, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    assert language_id.learn_languages(no_docs).languages == ()


def test_mixed_text_gets_both_languages(spark):
    # Made-up languages with their own letters.
    rows = [(i, "abba cada bacca " * 20 if i % 2 else "sotto puru tussu " * 20, "xy"[i % 2]) for i in range(20)]
    model = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    shares = language_id.language_shares("abba cada bacca " * 30 + "sotto puru tussu " * 10, model)
    assert set(shares) == {"x", "y"} and 0.6 < shares["y"] < 0.9
    odd = spark.createDataFrame([(1, None), (2, "12 ? ½ ²³"), (3, "abba")], "doc_id long, text string")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.identify_languages(odd, model).collect()}
    assert got[1] == got[2] == ("und", 0.0) and got[3][0] == "y"


def test_toxicity_learns_and_sees_through_disguise(spark, no_docs):
    # Made-up words stand for insults.
    rng = np.random.default_rng(4)
    rows = [(i, _words(rng, 40) + (" grobnik " if i % 4 == 0 else " ") + _words(rng, 40), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"))
    texts = ["you grobnik there", "you GR0BN1K there", "you grоbnik there", "you are there", "", None]
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(asked, model).collect()}
    assert [got[i] for i in range(6)] == [1, 1, 1, 0, 0, 0]
    assert toxicity.learn_toxicity(no_docs, table.select("doc_id", "toxic").limit(0)).lexicon == {}


def test_density_of_very_many_matches_and_exceptions():
    # Made-up entries; every second match stands in an exception phrase.
    model = toxicity.ToxicityModel({" bad ": 1.0, " ba": 0.5}, (" not bad ",), 1.0, 0.0)
    folded = toxicity.fold("so bad not bad " * 250_000)
    assert toxicity.density(folded, model.automaton()) == 250_000 / 1000


def test_mix_meets_every_target(docs, no_docs):
    rows = source_mix.mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in rows)
    assert sorted(rows, key=str) == sorted(source_mix.mix_sources(docs).collect(), key=str)
    total = sum(r["size"] for r in rows)
    by_source = {}
    for r in rows:
        by_source.setdefault(r["source"], []).append(r)
    assert abs(sum(g[0]["target"] for g in by_source.values()) - 1.5 * total) < 1
    for group in by_source.values():
        assert group[0]["target"] <= 2 * sum(r["size"] for r in group) + 1e-6
        missed = abs(sum(r["taken"] for r in group) - group[0]["target"])
        assert missed <= max(r["size"] for r in group) / 2
    texts = source_mix.mixed_texts(docs)
    assert texts.columns == docs.columns
    assert texts.select(F.sum(source_mix.word_count())).first()[0] == sum(r["taken"] for r in rows)
    assert source_mix.mix_sources(no_docs).count() == 0


def test_documents_are_drawn_as_often_as_their_chance_says(spark):
    # Made-up texts of 40, 100 and 300 words in one source, and a small one beside it.
    sizes = [(40, 100, 300)[i % 3] for i in range(3000)]
    rows = [(i, "w " * n, "a") for i, n in enumerate(sizes)] + [(9999, "w " * 200000, "b")]
    found = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), share=0.6).where("source = 'a'").collect()
    for size in (40, 100, 300):
        alike = [r for r in found if r["size"] == size]
        certain = min(r["taken"] for r in alike)
        drawn = sum(r["taken"] > certain for r in alike) / len(alike)
        assert 0.1 < drawn < 0.9 and abs(drawn - alike[0]["chance"]) < 0.05
    by_size = {size: sum(r["taken"] for r in found if r["size"] == size) / size for size in (40, 100, 300)}
    assert by_size[40] < by_size[100] < by_size[300]


def test_one_repeated_row_meets_its_target(spark):
    rows = [(1, "five words in this text", "a")] * 2000 + [(2, "w " * 10000, "b")]
    found = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3), share=0.8)
    target, taken = found.where("source = 'a'").agg(F.max("target"), F.sum("taken")).first()
    assert 10000 < target < 20000 and abs(taken - target) <= 5


def test_shards_are_even_and_slots_gapless(docs, no_docs):
    rows = sharding.assign_shards(docs, shards=4).collect()
    assert len(rows) == docs.count()
    slots, sizes = {}, {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(4))
    mean, largest = sum(sizes.values()) / 4, max(r["size"] for r in rows)
    assert all(abs(n - mean) <= largest + 0.01 * mean for n in sizes.values())
    assert sharding.assign_shards(no_docs).count() == 0


def test_shards_hold_whole_documents(docs, monkeypatch):
    monkeypatch.setattr(sharding, "PART_BYTES", 5000)  # several parts a shard
    found = sharding.assign_shards(docs, shards=3)
    assert sorted(map(str, found.select("document.*").collect())) == sorted(map(str, docs.collect()))
    slots = {}
    for r in found.collect():
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(slots) == 3 and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_packing_round_trip(docs, no_docs):
    from tokenizers import Tokenizer

    ranks = packing.default_ranks()
    rows = packing.pack_documents(docs, ranks, window=256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.path.dirname(ranks), "byte_bpe_50k.json"))
    wanted = {r["doc_id"]: [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1] for r in docs.collect()}
    sequences, total = {}, 0
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert ids == wanted[r["doc_id"]][r["start"] : r["start"] + r["length"]] and zlib.crc32(r["ids"]) == r["ids_crc32"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        total += r["length"]
    assert total == sum(len(wanted[r["doc_id"]]) for r in docs.select("doc_id").collect())
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert packing.pack_documents(no_docs, ranks).count() == 0


def test_packs_a_text_that_one_tokenizer_refuses(spark):
    text = "a" + " " * 1_100_000 + "b é"
    rows = packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), packing.default_ranks()).collect()
    ids = np.frombuffer(b"".join(r["ids"] for r in sorted(rows, key=lambda r: r["start"])), "<u4").tolist()
    assert ids[-1] == packing.END_ID
    assert packing.load_encoding(packing.default_ranks()).decode(ids[:-1]) == text


def test_both_tokenizers_agree():
    from tokenizers import Tokenizer

    ranks = packing.default_ranks()
    encoder, other = packing.TextEncoder(ranks), Tokenizer.from_file(os.path.splitext(ranks)[0] + ".json")
    rng = np.random.default_rng(5)
    signs = list("ab é1½²\n\t\u00a0\u3000'sЖ中😀") + ["<|endoftext|>", "'ll", "  "]
    for _ in range(500):
        text = "".join(rng.choice(signs, 30))
        assert encoder.ids(text) == other.encode(text, add_special_tokens=False).ids
