"""Language model against a plain implementation with dictionaries."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from mercato.llm import language_model

LOWER = {c: c + 32 for c in range(65, 91)}


class Plain:
    def __init__(self, texts):
        lines = [["<s>", "<s>", *self.split(t)] for t in texts]
        self.words = Counter(w for line in lines for w in line[2:])
        self.triples = Counter(t for line in lines for t in zip(line, line[1:], line[2:]))
        self.pairs = Counter((v, w) for _, v, w in self.triples)
        self.before = Counter(w for _, w in self.pairs)
        self.context, self.after = Counter(), defaultdict(Counter)
        for counts in (self.triples, self.pairs):
            for gram, n in counts.items():
                self.context[gram[:-1]] += n
                self.after[gram[:-1]][min(n, 3)] += 1
        self.d3, self.d2, self.d1 = map(self.discounts, (self.triples, self.pairs, self.before))

    @staticmethod
    def split(text):
        return [*(text or "").translate(LOWER).split(), "</s>"]

    @staticmethod
    def discounts(counts):
        n = [sum(c == k for c in counts.values()) for k in range(5)]
        if not all(n[1:]):
            return [0, 0.5, 0.5, 0.5]
        y = n[1] / (n[1] + 2 * n[2])
        return [0, *(min(max(k - (k + 1) * y * n[k + 1] / n[k], 0.01), k - 0.01) for k in (1, 2, 3))]

    def single(self, w):
        a, total = self.before[w], sum(self.before.values())
        spread = sum(self.d1[min(c, 3)] for c in self.before.values()) / total
        return max(a - self.d1[min(a, 3)], 0) / total + spread / (len(self.words) + 1)

    def chance(self, *gram):
        if len(gram) == 1:
            return self.single(*gram)
        total, less = self.context[gram[:-1]], self.chance(*gram[1:])
        if not total:
            return less
        counts, d = (self.triples, self.d3) if len(gram) == 3 else (self.pairs, self.d2)
        left = sum(d[k] * m for k, m in self.after[gram[:-1]].items()) / total
        return max(counts[gram] - d[min(counts[gram], 3)], 0) / total + left * less


@pytest.mark.parametrize("part_tokens", [4_000_000, 40])
def test_equals_plain_model(spark, part_tokens):
    draw = random.Random(4)
    vocabulary = ["a", "b", "C", "dé", "e", *(f"w{i}" for i in range(30))]
    text = lambda: " ".join(draw.choices(vocabulary, weights=[90, 50, 30, 20, 10] + [1] * 30, k=draw.randint(0, 40)))
    learn = [text() for _ in range(60)] + [None, ""] + ["a b a"] * 300
    asked = [text() for _ in range(20)] + [None, "", "never seen words", "A  a\tnever\n", learn[0], learn[0]]
    model = language_model.train(spark.createDataFrame([(t,) for t in learn], "text string"), part_tokens=part_tokens)
    plain = Plain(learn)
    assert sum(plain.chance("b", "a", w) for w in [*plain.words, "<unk>"]) == pytest.approx(1)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(asked)], "doc_id long, text string, score string")
    out = language_model.score_texts(docs, model).collect()
    assert len(out) == len(asked)
    total, size = sum(plain.words.values()), len(plain.words)
    for r in out:
        tokens = plain.split(asked[r["doc_id"]])
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(plain.words[w] > 0 for w in tokens), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((plain.words[w] + 1) / (total + size + 1)) for w in tokens))
        assert r["score"] == pytest.approx(sum(math.log10(plain.chance(*g)) for g in zip(["<s>", "<s>", *tokens], ["<s>", *tokens], tokens)))


def test_packed_runs_round_trip():
    values = np.array([0, 1, 2**63, 77], np.uint64)
    assert (language_model._unpack(language_model._pack(values)) == values).all()
    assert len(language_model._unpack(language_model._pack(values[:0]))) == 0


def test_nothing_to_learn_from_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    model = language_model.train(docs.limit(0))
    assert [r["n_known"] for r in language_model.score_texts(docs, model).collect()] == [0, 0]
    assert language_model.score_texts(docs.limit(0), language_model.train(docs)).count() == 0
