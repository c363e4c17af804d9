"""Exact copies against grouping in plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from mercato.llm import exact_copies

SCHEMA = "doc_id long, text string, keep_id string"


def made_rows(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    texts = ["", " ", "a", "a b", "a\tb", "a \n b", "ab", "é", "a b", "long " * 5000, "long  " * 5000, None]
    rows = [(i, draw.choice(texts), "x") for i in range(200)] + [(None, "a b", "y"), (None, "only here", "z"), (None, "only here", "z")]
    return rows + rows[:20]


def test_marks_equal_plain_grouping(spark):
    rows = made_rows(1)
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    out = exact_copies.mark_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == len(rows)
    by_digest = defaultdict(list)
    for r in out:
        by_digest[r["text_sha256"]].append(r)
    assert len(by_digest) == len(groups)
    for text, ids in groups.items():
        found = by_digest[hashlib.sha256(text.encode()).hexdigest()]
        least = min((i for i in ids if i is not None), default=None)
        assert {(r["keep_id"], r["group_size"]) for r in found} == {(least, len(ids))}
        assert sorted(map(str, (r["doc_id"] for r in found))) == sorted(map(str, ids))
        assert [r["doc_id"] for r in found if r["kept"]] == [least]


def test_small_tries_hand_over_subtrees_and_agree(spark):
    docs = spark.createDataFrame(made_rows(2), SCHEMA)
    whole = exact_copies.text_owners(docs).collect()
    parts = exact_copies.text_owners(docs, trie_bytes=1000).collect()
    assert sorted(whole, key=str) == sorted(parts, key=str)


def test_drop_copies_keeps_one_row_with_its_columns(spark):
    rows = made_rows(3)
    kept = exact_copies.drop_copies(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "keep_id"]
    texts = [re.sub(r"\s+", " ", t or "", flags=re.A) for _, t, _ in map(tuple, kept.collect())]
    assert len(texts) == len(set(texts)) == len({re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t, _ in rows})


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_copies.mark_copies(docs).count() == exact_copies.drop_copies(docs).count() == 0
