"""Language identification: held-out accuracy on made-up languages, exact
forward-backward on a small chain, and odd rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm import language_id

SYLLABLES = {"aa": ["the", "ing", "sh", "wo", "re"], "bb": ["sch", "ung", "er", "ö", "keit"], "cc": ["eau", "ç", "oi", "re", "la"]}


def made_text(draw: random.Random, language: str, count: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 3))) for _ in range(count))


@pytest.fixture(scope="module")
def model(spark):
    draw = random.Random(1)
    rows = [(i, made_text(draw, x, 80), x) for i, x in enumerate(list(SYLLABLES) * 40)] + [(-1, None, "aa"), (-2, "x", None)]
    return language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), docs_per_language=30)


def test_forward_backward_equals_enumeration():
    draw = np.random.default_rng(2)
    scores, steps = draw.normal(size=(1, 5, 3)), draw.normal(size=(3, 3))
    filled = np.array([[True, True, True, True, False]])
    found, _ = language_id._posteriors(scores, steps, filled)
    want = np.zeros((4, 3))
    for path in itertools.product(range(3), repeat=4):
        weight = np.exp(sum(scores[0, t, k] for t, k in enumerate(path)) + sum(steps[a, b] for a, b in zip(path, path[1:])))
        for t, k in enumerate(path):
            want[t, k] += weight
    np.testing.assert_allclose(found[0, :4], want / want.sum(axis=1, keepdims=True), rtol=1e-9)


def test_held_out_accuracy_and_odd_rows(spark, model):
    draw = random.Random(9)
    rows = [(i, made_text(draw, x, draw.choice([5, 63, 64, 65, 300])), x) for i, x in enumerate(list(SYLLABLES) * 50)]
    switched = made_text(draw, "bb", 200) + " " + made_text(draw, "cc", 100)
    rows += [(1000, None, "und"), (1001, "", "und"), (1002, "12 34 😀 !", "und"), (1003, switched, "bb"), (0, *rows[0][1:]), (None, *rows[0][1:])]
    out = language_id.identify(spark.createDataFrame(rows, "doc_id long, text string, score string"), model).collect()
    assert len(out) == len(rows)
    want = {r[0]: r[2] for r in rows}
    assert sum(want[r["doc_id"]] == r["lang_pred"] for r in out) >= 0.97 * len(rows)
    found = {r["doc_id"]: r for r in out}
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in (1000, 1001, 1002))
    assert found[1003]["lang_pred"] == "bb" and 0.6 < found[1003]["score"] < 0.75
    assert all(0 <= r["score"] <= 1 for r in out)


def test_keep_identified(spark, model):
    draw = random.Random(4)
    docs = spark.createDataFrame([(1, made_text(draw, "aa", 50), "x"), (2, "...", "y"), (3, None, None)], "doc_id long, text string, lang_pred string")
    kept = language_id.keep_identified(docs, model)
    assert kept.schema == docs.schema and [r["doc_id"] for r in kept.collect()] == [1]


def test_copies_leave_room_for_other_texts(spark, monkeypatch):
    texts = [f"text {i}" for i in range(20)]
    docs = spark.createDataFrame([(t, "aa") for t in texts], "text string, lang string")
    first = docs.orderBy(F.xxhash64("text")).first()["text"]
    copies = spark.createDataFrame([(first, "aa")] * 1000, docs.schema)
    monkeypatch.setattr(language_id, "fit", lambda texts, labels: texts)
    assert sorted(language_id.train(docs.union(copies), docs_per_language=20)) == sorted(texts)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "word", None)], "doc_id long, text string, lang string")
    model = language_id.train(docs)
    assert [r["lang_pred"] for r in language_id.identify(docs, model).collect()] == ["und"]
    assert language_id.identify(docs.limit(0), model).count() == 0
