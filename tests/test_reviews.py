"""Review analytics against reference SQL; near duplicates against brute force."""

from __future__ import annotations

import itertools

import pytest

from mercato.operators.similarity import near_duplicate_pairs, text_shingles


def _shingles(text):
    words = text.lower().split()
    return {" ".join(words[i : i + 3]) for i in range(len(words) - 2)}


def _brute_pairs(texts, threshold):
    docs = {t: _shingles(t) for t in set(texts) if t is not None}
    docs = {t: s for t, s in docs.items() if s}
    out = {}
    for a, b in itertools.combinations(sorted(docs), 2):
        sa, sb = docs[a], docs[b]
        j = len(sa & sb) / len(sa | sb)
        if j >= threshold:
            out[(a, b)] = j
    return out


def test_near_duplicates_small_made_up_texts(spark):
    # made-up review texts for the test
    base = "o produto chegou rapido e bem embalado recomendo a loja para todos"
    texts = [
        base,
        base + " obrigado",
        base.upper(),
        base.replace("rapido", "devagar"),
        "nada a ver com o resto do texto aqui",
        "curto demais",
        None,
        base,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "m string")
    got = {(r.text_a, r.text_b): r.similarity for r in near_duplicate_pairs(df, "m", 0.8).collect()}
    want = _brute_pairs(texts, 0.8)
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-12


def test_shingles_are_built_within_each_text(spark):
    """No task sorts or gathers the words of many texts."""
    texts = spark.createDataFrame([(1, "A b  c d a b C"), (2, "a b"), (3, ""), (4, "x y z")], "doc int, text string")
    found = text_shingles(texts)
    assert {r.doc: r.shingles for r in found.collect()} == {1: ["a b c", "b c d", "c d a", "d a b"], 4: ["x y z"]}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not any(step in plan for step in ("Exchange", "Sort", "Window"))


def test_near_duplicate_recall_on_edited_copies(spark):
    import random

    # made-up review texts for the test: a few long messages and edited copies
    rng = random.Random(5)
    vocabulary = [f"palavra{i}" for i in range(300)]
    texts = []
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(60)]
        texts.append(" ".join(base))
        for _ in range(10):
            edited = list(base)
            for _ in range(rng.randint(0, 1)):
                edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
            texts.append(" ".join(edited))
    df = spark.createDataFrame([(t,) for t in texts], "m string")
    want = _brute_pairs(texts, 0.8)
    got = {(r.text_a, r.text_b): r.similarity for r in near_duplicate_pairs(df, "m", 0.8).collect()}
    assert len(want) > 100
    assert set(got) <= set(want)
    assert len(got) >= 0.9 * len(want)
    for k, v in got.items():
        assert abs(want[k] - v) < 1e-12
