"""Repeated strings against looking at every string of every text."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from mercato.llm import repeated_strings


def plain(texts: list[str | None], length: int) -> list[tuple]:
    bodies = [(t or "").encode() for t in texts]
    counts = Counter(b[i : i + length] for b in bodies for i in range(len(b) - length + 1))
    out = []
    for b in bodies:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if counts[b[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(x for x, g in zip(b, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize(("length", "seed"), [(20, 1), (37, 2), (64, 3), (400, 4)])
def test_equals_every_string(spark, length, seed):
    draw = random.Random(seed)
    noise = lambda n: "".join(draw.choices("abcdé ", k=n))
    passages = [noise(draw.randint(length // 2, 3 * length)) for _ in range(8)]
    texts = []
    for _ in range(60):
        pieces = [noise(draw.randint(0, length))]
        for _ in range(draw.randint(0, 4)):
            p = draw.choice(passages)
            a = draw.randint(0, len(p) // 3)
            pieces += [p[a : len(p) - draw.randint(0, len(p) // 3)], noise(draw.choice([0, 1, length]))]
        texts.append("".join(pieces))
    texts += ["a" * (3 * length), "ab" * length, "a" * length, "x" * (length - 1), None, "", noise(length) * 3, "é" * length, texts[0]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[1], "x")], "doc_id long, text string, runs string")
    out = repeated_strings.remove_repeats(docs, length).collect()
    want = plain([*texts, texts[1]], length)
    assert len(out) == len(want)
    for r in out:
        assert tuple(r)[1:5] == want[-1 if r["doc_id"] is None else r["doc_id"]], r["doc_id"]


def test_empty_table(spark):
    assert repeated_strings.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_only_grams_are_named_at_every_position():
    data = np.tile(np.arange(250, dtype=np.uint8), 40)
    pointers = repeated_strings.Pointers(data, 400)
    assert [k for k, v in vars(pointers).items() if isinstance(v, np.ndarray)] == ["grams"]
    start = np.array([0, 1, 250, 251])
    names = pointers.run(start, start + 7)
    assert names[0] == names[2] != names[1] == names[3]
