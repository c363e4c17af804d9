"""Identify languages with a linear-chain conditional random field over words.

Each word has features of its spelling (beginnings, endings and runs of three
bytes) and of the word itself, the lexicon.  Together with learned transitions
between neighbouring words they give, by the forward-backward algorithm, how
likely each word of a text belongs to each language, so a text may switch between
languages.  A text is in the language with the most expected words, and its score is
their share.

The model is fitted on a bounded sample: at most ``docs_per_language`` different
whole texts of each language.  Its tables have a fixed size for each language.
Texts of any length are read as a whole, in sequences of ``SEQUENCE`` words.

Edge cases: a text that is NULL or has no letter is ``und`` with score 0, and so is
every text where no labelled document exists; repeated rows get equal results; an
empty table gives an empty result; other columns are ignored by ``identify`` and
kept by ``keep_identified``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.texts import LOWER, Block, Numbered, Words, blocks, read_table, words

UNKNOWN = "und"
SEQUENCE = 64

_SLOTS_LOG2 = 16
_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[97:123] = _LETTERS[128:] = True
_AFFIXES = (1, 2, 3, 4)


class Model(NamedTuple):
    """Languages, a weight for each (feature slot, language), and log transition weights."""

    languages: list[str]
    weights: np.ndarray
    steps: np.ndarray


def _slot(values: np.ndarray, kind: int) -> np.ndarray:
    scrambled = (values.astype(np.uint64) * np.uint64(31) + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)
    return (scrambled >> np.uint64(64 - _SLOTS_LOG2)).astype(np.int64)


def _features(block: Block, found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of each word's affixes and lexicon entry (one row per word), slots of
    the byte triples of all words, and where each word's triples begin."""
    data = LOWER[block.data].astype(np.int64)
    lengths = found.ends - found.starts
    fixed = [_slot(found.hashes >> np.uint64(8), 0)]
    for size in _AFFIXES:
        head, tail = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for k in range(size):
            inside = lengths > k
            head = head * 256 + np.where(inside, data[np.where(inside, found.starts + k, 0)], 0)
            tail = tail * 256 + np.where(inside, data[np.where(inside, found.ends - 1 - k, 0)], 0)
        fixed += [_slot(head, 2 * size), _slot(tail, 2 * size + 1)]
    first = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
    at = np.repeat(found.starts - first, lengths) + np.arange(int(lengths.sum()))
    letters = data[at]
    before = np.concatenate([[0], letters[:-1]])
    after = np.concatenate([letters[1:], [0]])
    before[first] = 0
    after[first + lengths - 1] = 0
    return np.stack(fixed, axis=1), _slot((before * 256 + letters) * 256 + after, 1), first


def _posteriors(scores: np.ndarray, steps: np.ndarray, filled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over sequences (sequence, word, language); ``filled`` marks the
    words that exist, from the start of each sequence.  Returns each word's
    probabilities and the expected number of each transition."""
    rows, length, labels = scores.shape
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(steps)
    forward = np.empty_like(local)
    forward[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        now = (forward[:, t - 1] @ move) * local[:, t]
        forward[:, t] = now / now.sum(axis=1, keepdims=True)
    backward = np.ones_like(local)
    expected = np.zeros((labels, labels))
    for t in range(length - 2, -1, -1):
        ahead = local[:, t + 1] * backward[:, t + 1]
        both = forward[:, t, :, None] * move * ahead[:, None, :]
        both *= (filled[:, t + 1] / both.sum(axis=(1, 2)))[:, None, None]
        expected += both.sum(axis=0)
        back = ahead @ move.T
        backward[:, t] = np.where(filled[:, t + 1, None], back / back.sum(axis=1, keepdims=True), 1.0)
    found = forward * backward
    return found / found.sum(axis=2, keepdims=True), expected


def fit(texts: list[str], labels: list[str], passes: int = 3, rate: float = 0.3, seed: int = 0) -> Model:
    """Fit a model to whole texts.  Pieces of the texts are joined in random order, so
    that the transitions also see changes of language."""
    languages = sorted(set(labels))
    size, draw = len(languages), np.random.default_rng(seed)
    weights, steps = np.zeros((1 << _SLOTS_LOG2, size)), np.zeros((size, size))
    if size < 2:
        return Model(languages, weights, steps)
    fixed, triples, counts, gold = [], [], [], []
    order = draw.permutation(len(texts))
    truth = np.array([languages.index(x) for x in labels])[order]
    for block in blocks(pa.array([texts[i] for i in order], pa.string())):
        found = words(block, _LETTERS)
        if not len(found.starts):
            continue
        a, b, first = _features(block, found)
        fixed.append(a)
        triples.append(b)
        counts.append(np.diff(np.append(first, len(b))))
        gold.append(np.repeat(truth[block.first : block.first + block.rows], np.diff(found.first)))
    if not fixed:
        return Model([], weights[:, :0], steps[:0, :0])
    fixed, triples, counts, gold = map(np.concatenate, (fixed, triples, counts, gold))
    first = np.concatenate([[0], np.cumsum(counts)[:-1]])
    # Pieces of 4 to 60 words in random order make one stream, cut into sequences.
    cuts = np.cumsum(draw.integers(4, 60, len(gold) // 4 + 1))
    pieces = np.split(np.arange(len(gold)), cuts[cuts < len(gold)])
    stream = np.concatenate([pieces[i] for i in draw.permutation(len(pieces))])
    stream = np.pad(stream, (0, -len(stream) % SEQUENCE), mode="wrap").reshape(-1, SEQUENCE)
    seen, seen_steps = np.full_like(weights, 1e-6), np.full_like(steps, 1e-6)
    full = np.ones((64, SEQUENCE), bool)
    for _ in range(passes):
        for rows in np.array_split(draw.permutation(len(stream)), max(1, len(stream) // 64)):
            at = stream[rows].ravel()
            own = np.repeat(first[at] - np.concatenate([[0], np.cumsum(counts[at])[:-1]]), counts[at]) + np.arange(int(counts[at].sum()))
            begin = np.concatenate([[0], np.cumsum(counts[at])[:-1]])
            scores = weights[fixed[at]].sum(axis=1) + np.add.reduceat(weights[triples[own]], begin)
            full = np.ones((len(rows), SEQUENCE), bool)
            found, expected = _posteriors(scores.reshape(len(rows), SEQUENCE, size), steps, full)
            wanted = np.eye(size)[gold[at]]
            error = (wanted - found.reshape(-1, size)) / len(rows)
            slots = np.concatenate([fixed[at].ravel(), triples[own]])
            each = np.concatenate([np.repeat(error, fixed.shape[1], axis=0), np.repeat(error, counts[at], axis=0)])
            change = np.stack([np.bincount(slots, each[:, k], 1 << _SLOTS_LOG2) for k in range(size)], axis=1)
            wanted = wanted.reshape(len(rows), SEQUENCE, size)
            turn = (np.einsum("stl,stm->lm", wanted[:, :-1], wanted[:, 1:]) - expected) / len(rows)
            seen += change**2
            seen_steps += turn**2
            weights += rate * change / np.sqrt(seen)
            steps += rate * turn / np.sqrt(seen_steps)
    return Model(languages, weights.astype(np.float32), steps)


def train(docs: DataFrame, docs_per_language: int = 150, text: str = "text", label: str = "lang") -> Model:
    """Fit a model on at most ``docs_per_language`` different texts of each language, drawn
    by a hash of the text, so that copies of a text count once.  Rows without text or
    language are left out."""
    drawn = docs.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(F.col(text).alias("text"), F.col(label).alias("label"))
    drawn = drawn.withColumn("hash", F.xxhash64("text"))
    # Only hashes are compared between tasks; the few texts drawn are read afterwards.
    nth = F.row_number().over(Window.partitionBy("label").orderBy("hash"))
    chosen = drawn.select("label", "hash").distinct().withColumn("nth", nth).where(F.col("nth") <= docs_per_language)
    sample = drawn.join(F.broadcast(chosen), ["label", "hash"]).groupBy("label", "hash").agg(F.min("text").alias("text")).collect()
    sample.sort(key=lambda r: (r["label"], r["hash"]))
    return fit([r["text"] for r in sample], [r["label"] for r in sample])


def _judge(column: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """For each text of a column the number of its language (-1: none) and the score."""
    best, score = np.full(len(column), -1), np.zeros(len(column))
    size = len(model.languages)
    for block in blocks(column) if size else ():
        found = words(block, _LETTERS)
        if not len(found.starts):
            continue
        fixed, triples, first = _features(block, found)
        scores = model.weights[fixed].sum(axis=1) + np.add.reduceat(model.weights[triples], first)
        counts = np.diff(found.first)
        runs = -(-counts // SEQUENCE)
        text = np.repeat(np.arange(block.rows), runs)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)
        begin = found.first[text] + nth * SEQUENCE
        length = np.minimum(found.first[text + 1] - begin, SEQUENCE)
        total = np.zeros((block.rows, size))
        width = 1
        while width <= SEQUENCE:  # sequences of like length together, to fill the arrays
            some = np.flatnonzero((length <= width) & (length > width // 2))
            if len(some):
                filled = np.arange(width) < length[some, None]
                at = np.where(filled, begin[some, None] + np.arange(width), 0)
                each, _ = _posteriors(scores[at], model.steps, filled)
                np.add.at(total, text[some], (each * filled[:, :, None]).sum(axis=1))
            width *= 2
        plain = np.maximum.reduceat(np.append(LOWER[block.data] - np.uint8(97) < 26, False), block.limits[:-1])
        for row in np.flatnonzero(counts):
            # Non-ASCII characters form words, but not all of them are letters.
            if (plain[row] and block.limits[row] < block.limits[row + 1]) or any(map(str.isalpha, column[block.first + row].as_py())):
                best[block.first + row] = total[row].argmax()
                score[block.first + row] = min(1.0, total[row].max() / counts[row])
    return best, score


def identify(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The language of each document: (doc id, lang_pred, score)."""
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = _judge(batch.column(1), model)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[best], pa.string()), pa.array(score)], ["id", "lang_pred", "score"])

    id_type = docs.schema[doc_id].dataType.simpleString()
    found = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(label, f"id {id_type}, lang_pred string, score double")
    return found.withColumnRenamed("id", doc_id)


def keep_identified(docs: DataFrame, model: Model, least_score: float = 0.3, text: str = "text") -> DataFrame:
    """The documents, with all their columns, whose language is known with a score of
    at least ``least_score``."""
    place = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = _judge(batch.column(place), model)
            yield batch.filter(pa.array((best >= 0) & (score >= least_score)))

    own = Numbered(docs)
    return own.table.mapInArrow(keep, own.table.schema).select(*own.columns())


def learnable(doc_id: str = "doc_id") -> Column:
    """True for documents to learn from; a quarter is held out by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 != 2, F.lit(True))


def language_query(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents of a folder, learned from those not held out."""
    docs = read_table(spark, folder, "documents")
    found = identify(docs.select("doc_id", "text"), train(docs.where(learnable())))
    return found.select("doc_id", (~learnable()).alias("held_out"), "lang_pred", "score")
