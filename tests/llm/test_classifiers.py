"""Language and toxicity models: held-out accuracy and odd rows."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridtrail.llm import languages, queries, toxicity


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(2)
    e, start, move = rng.random((7, 2)), rng.random(2), rng.random((2, 2))
    opens = np.array([1, 0, 0, 1, 0, 0, 0], bool)
    want = np.zeros((7, 2))
    for path in itertools.product((0, 1), repeat=7):
        p = np.prod([e[t, k] * (start[k] if opens[t] else move[path[t - 1], k]) for t, k in enumerate(path)])
        want[np.arange(7), path] += p
    for width in (2, 3, 16):
        forward, backward = languages.forward_backward(e, opens, start, move, width)
        got = forward * backward
        assert got / got.sum(axis=1, keepdims=True) == pytest.approx(want / want.sum(axis=1, keepdims=True))


def test_languages_of_held_out_documents(spark, medium):
    got = queries.document_languages(spark, medium)
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang")
    right = got.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_languages_label_switches_and_odd_texts(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    field = languages.train(docs)
    german, french = (docs.where(f"lang = '{x}' AND length(text) > 800").orderBy("doc_id").first().text[:600] for x in ("de", "fr"))
    texts = [None, "", "123 — !", "日本語", german + " " + french]
    rows = {r.doc_id: r for r in languages.label_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), field).collect()}
    for i in range(3):
        assert (rows[i].lang_pred, rows[i].score, rows[i].spans) == ("und", 0.0, [])
    assert rows[3].lang_pred in field.languages
    spans = rows[4].spans
    assert spans[0].lang == "de" and spans[-1].lang == "fr"
    share = lambda x, a, b: sum(max(0, min(s.end, b) - max(s.start, a)) for s in spans if s.lang == x)
    assert share("de", 0, 600) > 500 and share("fr", 600, 1300) > 500
    none = languages.label_languages(docs, languages.train(docs.limit(0)))
    assert none.where("lang_pred <> 'und'").isEmpty()


def test_language_with_long_texts_only_is_learned(spark):
    rng = np.random.default_rng(7)
    text = lambda letters, n: " ".join("".join(rng.choice(list(letters), 5)) for _ in range(n))
    rows = [("short", text("abcdef", 50)) for _ in range(20)] + [("long", text("uvwxyz", 20_000)) for _ in range(3)]
    field = languages.train(spark.createDataFrame(rows, "lang string, text string"))
    probe = spark.createDataFrame([(0, text("abcdef", 30)), (1, text("uvwxyz", 30))], "doc_id int, text string")
    assert {r.doc_id: r.lang_pred for r in languages.label_languages(probe, field).collect()} == {0: "short", 1: "long"}


def test_toxicity_of_held_out_documents(spark, data_dir):
    large = f"{data_dir}/sf0.1"
    got = queries.document_toxicity(spark, large).join(spark.read.parquet(f"{large}/labels.parquet"), "doc_id").where("held_out")
    counts = {(r.toxic, r.predicted): r["count"] for r in got.groupBy("toxic", "predicted").count().collect()}
    assert counts.get((1, 1), 0) >= 9 * counts.get((1, 0), 0) and counts[0, 0] > 50 * counts.get((0, 1), 0)


def test_toxicity_without_labels_and_with_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (None, "text", 0.5)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    assert {(r.score, r.predicted) for r in toxicity.score(docs, model).collect()} == {(0.0, 0)}
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == 3
