"""Benchmark passages in documents against a plain search."""

from __future__ import annotations

import hashlib
import random
import re

from mercato.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain(text: str | None, items: list[tuple]) -> tuple:
    body, hit, ids = split(text), set(), set()
    for item_id, item, *_ in items:
        item = split(item)
        size = min(10, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(body) - size + 1):
            if tuple(body[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                ids.add(item_id)
    ids = sorted(str(i) for i in ids if i is not None)
    return len(body), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit)


def test_equals_plain_search(spark):
    draw = random.Random(5)
    vocabulary = ["a", "b", "c", "D", "é", "x1", "the"]
    sentence = lambda n: "".join(draw.choice(vocabulary) + draw.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    items = [(i, sentence(draw.choice([1, 3, 5, 9, 10, 11, 14, 30])), "x") for i in range(1, 40)]
    items = [x for x in items if len(split(x[1])) > 4] + [(77, None, "x"), (78, "...", "x"), (79, "lonely word", "x"), (None, "no id here", "x")]
    items += items[:3]
    docs = [(i, sentence(draw.randint(0, 60)) + " " + (draw.choice(items)[1] or "") + " " + sentence(3), 1) for i in range(150)]
    docs += [(200, None, 1), (201, "", 1), (202, "Lonely WORD", 1), (203, "lonely", 1), (204, "say no id here", 1), (205, items[0][1] * 300, 1)] + docs[:4]
    out = decontamination.mark_contaminated(
        spark.createDataFrame(docs, "doc_id long, text string, n_words int"), spark.createDataFrame(items, "item_id long, text string, body string")
    ).collect()
    assert len(out) == len(docs)
    texts = {d[0]: d[1] for d in docs}
    for r in out:
        assert tuple(r)[1:] == plain(texts[r["doc_id"]], items), r


def test_drop_contaminated_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two three", "x"), (2, "clean text", "y"), (None, None, "z")], "doc_id long, text string, lang string")
    items = spark.createDataFrame([(1, "Two three")], "item_id long, text string")
    kept = decontamination.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and {r["lang"] for r in kept.collect()} == {"y", "z"}
    assert decontamination.mark_contaminated(docs.limit(0), items).count() == 0
    assert decontamination.mark_contaminated(docs, items.limit(0)).where("contaminated").count() == 0
