"""Stages of the corpus pipeline on small made-up documents."""

import random

import corpus_pipeline


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    draw = random.Random(1)
    a, b, c, d = (" ".join(f"w{draw.randrange(10**6)}" for _ in range(60)) for _ in range(4))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, c), (7, d), (5, c + " end"), (None, d), (9, None), (None, "")]
    docs = spark.createDataFrame([(k, t, "en", "web", len(t or "")) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    expected = [(None, a), (None, b), (5, c + " end"), (7, d), (9, None), (None, "")]
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted(expected, key=str)
