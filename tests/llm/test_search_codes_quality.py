"""Lexical search, vector codes and the quality model against brute force; byte pairs of long runs.

All texts, vectors and labels here are made up for the tests.
"""

from __future__ import annotations

import base64
import binascii
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from civic_analytics.llm import byte_pairs, lexical_search, line_quality, queries, quality_model, vector_codes

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def _ranked(docs, items, k):
    """Every document scored for every item."""
    held = [(doc_id, _terms(text)) for doc_id, text in docs]
    held = [(doc_id, terms, sum(terms.values())) for doc_id, terms in held if terms]
    number, total = len(held), sum(n for *_, n in held)
    df = Counter(t for _, terms, _ in held for t in terms)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, terms, n in held:
            m = 100 - 75 + 75 * n * number // total
            score = sum(times * math.floor(1000 * math.log((2 * number + 2) / (2 * df[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 8 * m))
                        for t, times in _terms(text).items() if t in terms)
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["Été", "ЖУК", "x1", "a", "The", "the", "wide-open"] + [f"w{n}" for n in range(60)]
    docs = [(n, " ".join(rng.choices(words, k=rng.choice([1, 5, 5, 30, 200])))) for n in range(250)]
    copies = [(1000 - n, "one text with many copies w1 w2") for n in range(120)]  # equal scores, ids falling
    return docs + copies + [(2000, None), (2001, ""), (2002, "--- !!"), (2003, "w3 " * 5000)]


def test_search_equals_brute_force(spark, texts, monkeypatch):
    items = [(n, " ".join(texts[n][1].split()[:12])) for n in range(40)]
    items += [(50, "copies with MANY one"), (51, None), (52, "??"), (53, "unheard"), (54, "w1 w1 w1 w2"), (None, "w3 w4")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(5).withColumn("score", F.lit("clash"))
    wanted = spark.createDataFrame(items, "item_id long, text string").withColumn("rank", F.lit(0))
    expected = _ranked(texts, items[:-1], 10)
    for postings, terms, step in ((1_500_000, 8192, 512), (300, 50, 7)):  # one block and query group, or many
        monkeypatch.setattr(lexical_search, "BLOCK_POSTINGS", postings)
        monkeypatch.setattr(lexical_search, "SEARCH_TERMS", terms)
        monkeypatch.setattr(lexical_search, "STEP_DOCUMENTS", step)
        found = [tuple(r) for r in lexical_search.search(lexical_search.build_index(docs), wanted).collect()]
        assert sorted(r for r in found if r[0] is not None) == expected
        assert [r[1] for r in sorted(r[1:] and r for r in found if r[0] is None)] == list(range(1, 11))
    assert any(item == 50 for item, *_ in expected)


def test_search_of_empty_tables(spark, texts):
    docs, none = spark.createDataFrame(texts[:9], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "w1 w2 the")], "item_id long, text string")
    assert lexical_search.search(lexical_search.build_index(none), items).count() == 0
    assert lexical_search.search(lexical_search.build_index(docs), items.where("false")).count() == 0


def _codes(rows, parts, entries, rounds):
    """Every part compared with every entry in every round."""
    rows = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    x = np.floor(np.array([r[1] for r in rows]) * 1024).astype(np.int64).reshape(len(rows), parts, -1)
    books = [x[:entries, p].copy() for p in range(parts)]

    def nearest(p):
        distance = ((x[:, p, None] - books[p][None]) ** 2).sum(2)
        return distance.argmin(1), distance.min(1)

    for _ in range(rounds):
        for p in range(parts):
            code, _ = nearest(p)
            for entry in set(code.tolist()):
                books[p][entry] = x[code == entry, p].sum(0) // (code == entry).sum()
    found = [nearest(p) for p in range(parts)]
    return {r[0]: (bytes(int(code[i]) for code, _ in found), int(sum(d[i] for _, d in found))) for i, r in enumerate(rows)}, np.array(books)


def test_vector_codes_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(9, 8))
    rows = [(n, (centres[n % 9] + rng.normal(0, 0.2, 8)).tolist()) for n in range(700)]
    rows += [(1000 + n, rows[5][1]) for n in range(300)]  # a third are copies
    rows += [(2000, None), (2001, [None] + [0.0] * 7), (2002, [float("nan")] * 8), (2003, [float("inf")] + [0.0] * 7), (2004, [])]
    rows += [(2005, [9e4] * 8), (2006, [-9e4] * 8)]  # beyond exact floating-point distances
    table = spark.createDataFrame([(n, v, "x") for n, v in rows], "vec_id long, embedding array<double>, codes string").repartition(6)
    for parts, entries, rounds in ((4, 16, 4), (2, 40, 3)):
        found, books = vector_codes.compress(table, parts=parts, entries=entries, rounds=rounds)
        expected, expected_books = _codes(rows, parts, entries, rounds)
        assert found.columns == ["vec_id", "codes", "code", "error"]
        assert {r.vec_id: (bytes(r.code), r.error) for r in found.collect()} == expected
        assert (books == expected_books).all()


def test_bounds_save_comparisons():
    """From the second round on, most parts keep their entry without being compared with all others."""
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 5, (20, 4))
    x = vector_codes.scaled(centres[rng.integers(0, 20, 4000)] + rng.normal(0, 0.3, (4000, 4))).reshape(-1, 1, 4)
    codes, history = vector_codes.Codes(x), [vector_codes.scaled(centres + 0.2).reshape(1, 20, 4)]
    for _ in range(4):
        codes.assign(history)
        sums = codes.sums(20)
        history.append(sums[:, :, 1:] // np.maximum(sums[:, :, :1], 1))
    assert codes.compared < 4000 * 1.5


def test_vector_codes_of_few_rows_and_none(spark):
    table = spark.createDataFrame([(2, [1.0, 2.0]), (1, [3.0, 4.0])], "vec_id long, embedding array<double>")
    found, books = vector_codes.compress(table, parts=2)
    assert {r.vec_id: (bytes(r.code), r.error) for r in found.collect()} == {1: (b"\0\0", 0), 2: (b"\1\1", 0)}
    found, books = vector_codes.compress(table.where("false"), parts=2)
    assert found.count() == 0 and books.size == 0


def test_quality_gradients():
    """Learned by exact slopes: a small change of each array changes the loss as computed."""
    rng = np.random.default_rng(5)
    features, edges, labels = rng.normal(size=(7, quality_model.FEATURES)), np.array([0, 1, 4, 7]), np.array([0.0, 1.0, 1.0])
    model = quality_model.fit_attention(features, edges, labels)

    def loss(m):
        score = m.forward(features, edges)["score"]
        return -np.mean(np.log(np.where(labels == 1, score, 1 - score)))

    model = model._replace(output=model.output * 0.3, attention=model.attention + 0.2)
    for name, slope in model.gradients(features, edges, labels).items():
        step = rng.normal(size=slope.shape)
        up, down = (loss(model._replace(**{name: getattr(model, name) + sign * 1e-5 * step})) for sign in (1, -1))
        assert (up - down) / 2e-5 == pytest.approx((slope * step).sum(), rel=1e-3, abs=1e-7), name


def test_quality_of_held_out_documents(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    found = queries.document_quality(spark, data_dir)
    assert found.count() == 10_000 and found.where("score is null or score < 0 or score > 1").count() == 0
    judged = found.where("held_out").join(labels.where("quality is not null"), "doc_id").toPandas()
    assert len(judged) > 900 and (judged.predicted == judged.quality).mean() > 0.97
    assert judged[judged.quality == 1].predicted.mean() > 0.97


def test_quality_of_odd_texts(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("aeiolmnrst", k=rng.randint(2, 9))) for _ in range(2000)]
    good = [(n, " ".join(rng.choices(words, k=rng.randint(5, 400))) + ".", 1) for n in range(60)]
    bad = [(100 + n, " ".join(rng.choices(["###", "$$$ %%%", "!!"], k=rng.randint(5, 400))), 0) for n in range(60)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = quality_model.fit_quality(rows, rows.select("doc_id", "quality"))
    odd = [(1, None), (2, ""), (3, " ".join(rng.choices(words, k=100_000))), (4, "### %%% " * 50_000), (5, "\t \n")]
    score = {r.doc_id: r.score for r in spark.createDataFrame(odd, "doc_id long, text string").select(
        "doc_id", quality_model.quality_score(F.col("text"), model).alias("score")).collect()}
    assert score[1] == score[2] == score[5] and score[3] > 0.7 > 0.3 > score[4]
    unlearned = quality_model.fit_quality(rows, rows.select("doc_id", "quality").where("false"))
    assert rows.select(quality_model.quality_score(F.col("text"), unlearned).alias("s")).distinct().first().s == 0.5


def test_byte_pairs_of_long_runs_and_pieces(spark, monkeypatch):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    library = tiktoken.Encoding("ranks", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(9)
    texts = [c * n for c in "a=- \n\te0ж" for n in (1, 2, 3, 7, 1000, 2501)]
    texts += ["".join(rng.choices(["ab", "the", "in", " ", "'re", "  ", "7", "\n", "é"], k=400)) for _ in range(50)]
    expected = [np.array(library.encode_ordinary(t), "<u4").tobytes() for t in texts]
    pairs = byte_pairs.BytePairs(path)
    assert pairs.encode([None, "", *texts]) == [b"", b"", *expected]
    assert [pairs.decode(ids).decode() for ids in expected] == texts
    for name, value in (("PIECE_CHARS", 20), ("PENDING_WORDS", 50), ("NEW_WORDS", 30), ("GROUP_BYTES", 100), ("REMEMBERED", 200)):
        monkeypatch.setattr(byte_pairs, name, value)
    assert byte_pairs.BytePairs(path).encode(texts) == expected
    assert pairs.decode(pairs.encode(["=" * 1_000_000])[0]) == b"=" * 1_000_000


def test_line_quality_beside_any_column(spark):
    docs = spark.createDataFrame([(1, "One line of plain running text, long enough to stay here.", "x", 5)], "doc_id long, text string, _words string, `a.b` int")
    judged = line_quality.judge_lines(docs.withColumn("kept_0", F.lit("y")).withColumn("_hashes", F.lit(2)))
    row = judged.first()
    assert row.kept and (row._words, row["a.b"], row.kept_0, row._hashes) == ("x", 5, "y", 2)
