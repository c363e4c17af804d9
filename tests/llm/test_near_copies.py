"""Near copies against comparing all pairs in plain Python."""

from __future__ import annotations

import random

import pytest

from mercato.llm import near_copies

LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "doc_id long, text string, text_hash string"


def plain(rows: list[tuple]) -> dict:
    """(set size, smallest reachable id) of each row number."""
    sets = []
    for _, text, *_ in rows:
        own = (text or "").translate(LOWER).split()
        sets.append({tuple(own[i : i + 4]) for i in range(max(1, len(own) - 3))} if own else set())
    top = list(range(len(rows)))

    def root(i: int) -> int:
        while top[i] != i:
            i = top[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            both = len(x & sets[j])
            if both and 100 * both >= 85 * (len(x) + len(sets[j]) - both):
                top[root(i)] = root(j)
    least = {}
    for i, (doc_id, *_) in enumerate(rows):
        if doc_id is not None:
            least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return [(len(sets[i]), least.get(root(i))) for i in range(len(rows))]


def made_rows(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdeé", k=3))
    passage = [word() for _ in range(40)]
    rows = []
    for _ in range(25):
        base = [word() for _ in range(draw.choice([1, 3, 4, 5, 8, 30, 60, 120]))]
        for _ in range(draw.choice([1, 1, 2, 5, 12])):
            own = list(base)
            for _ in range(draw.choice([0, 0, 1, 2, 3])):
                own[draw.randrange(len(own))] = word()
            if draw.random() < 0.2:
                own += passage
            rows.append((len(rows) * 7 % 1009, draw.choice([" ", "\n", "  "]).join(own), "x"))
    # A chain in which neighbours link, but the ends do not.
    chain = [word() for _ in range(200)]
    for i in range(12):
        rows.append((2000 - i, " ".join(chain[6 * i : 6 * i + 130]), "x"))
    return rows + [(3000, None, "x"), (3001, " \n", "x"), (3002, "", "x"), (None, "quite alone", "x"), rows[0], (3003, rows[1][1].upper(), "x")]


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_all_pairs(spark, seed):
    rows = made_rows(seed)
    out = near_copies.link_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    want = sorted((str(r[0]), *x) for r, x in zip(rows, plain(rows)))
    got = sorted((str(r["doc_id"]), r["n_shingles"], r["component_id"] if r["n_shingles"] else None) for r in out)
    assert got == [(i, n, c if n else None) for i, n, c in want]


def test_drop_keeps_one_of_each_component(spark):
    rows = made_rows(3)
    kept = near_copies.drop_near_copies(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "text_hash"]
    found = plain(rows)
    components = {c for n, c in found if n}
    silent = sum(n == 0 for n, _ in found)
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len(components) + silent and components <= set(ids)


def test_empty_table(spark):
    assert near_copies.link_copies(spark.createDataFrame([], SCHEMA)).count() == 0
