"""Source mixing: targets against plain water-filling, taken words against targets."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from mercato.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string"


def plain_targets(sizes: dict) -> dict:
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), set()
    while True:
        free = [s for s in names if s not in capped]
        left = total - sum(3 * sizes[s] for s in capped)
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s for s in free if share[s] > 3 * sizes[s]}
        if not above:
            return share | {s: 3 * sizes[s] for s in capped}
        capped |= above


@pytest.mark.parametrize("seed", [1, 2])
def test_targets_and_taken_words(spark, seed):
    draw = random.Random(seed)
    names = ["a", "b", "B", "é", "hot", None, "tiny", "z"]
    rows = [(i, " ".join("w" * draw.randint(0, 60)), draw.choice([*names, *["hot"] * 8]), "x") for i in range(400)]
    rows += [(900, None, "silent", "x"), (901, "  one\ttwo", "tiny", "x"), (None, "three more words", "tiny", "x")] + rows[:5]
    sizes = defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").replace(" ", "_").split())
    docs = spark.createDataFrame(rows, SCHEMA)
    out = mixing.mix(docs).collect()
    assert len(out) == len(rows)
    want, taken = plain_targets(sizes), defaultdict(int)
    for r in out:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(want[r["source"]])
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
    for source, words in taken.items():
        assert abs(words - want[source]) <= 2
    assert sorted(out, key=str) == sorted(mixing.mix(docs.repartition(3)).collect(), key=str)


def test_empty_and_silent_tables(spark):
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0
    silent = mixing.mix(spark.createDataFrame([(1, None, "a", "x"), (2, "", None, "x")], SCHEMA))
    assert [r["taken"] for r in silent.collect()] == [0, 0]
