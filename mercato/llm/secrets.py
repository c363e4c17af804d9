"""Find credentials in texts: fixed patterns plus character Markov models.

Three patterns catch assignments (``password = ...``), access keys and long hex
strings.  Further random-looking strings are found by two first-order character
models, one of random strings and one of ordinary text: a string counts as a
secret where the random model explains it better by a given log-likelihood ratio.

The models are trained from labelled samples: the strings that the patterns
catch are random, all other text is ordinary.  Both are counted over every
document; each task sends at most one count per pair of characters, so the
tables that reach the driver have a fixed size.

Edge cases: a NULL text counts as empty and has no spans; repeated rows are
judged alike, each with its own result row; an empty table gives an empty result;
columns other than the id and the text are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.texts import LOWER, Block, blocks, read_table

KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Strings that the models judge: long enough for a key, with a letter and a digit.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[+/_=0-9-]*[A-Za-z])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}")

SYMBOLS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_=-"
_CODE = np.full(256, -1, np.int16)
_CODE[[ord(c) for c in SYMBOLS]] = np.arange(len(SYMBOLS))


#: What an assignment or access key holds, in lower case.
_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key", b"akia")


def _suspects(block: Block) -> list[int]:
    """Rows of a block whose text can hold a span: it has one of ``_WORDS``, or an
    unbroken string of 16 symbols with a digit, or of 24 without."""
    at = []
    lowered = LOWER[block.data].tobytes()
    for word in _WORDS:
        found = lowered.find(word)
        while found >= 0:
            at.append(found)
            found = lowered.find(word, found + len(word))
    breaks = np.concatenate([[-1], np.flatnonzero(_CODE[block.data] < 0), [len(block.data)]])
    long = np.flatnonzero(np.diff(breaks) > 16)
    starts, ends = breaks[long] + 1, breaks[long + 1]
    digits = np.flatnonzero((block.data >= 48) & (block.data < 58))
    mixed = np.searchsorted(digits, ends) > np.searchsorted(digits, starts)
    keep = mixed | (ends - starts >= 24)
    # A string may cross from one text into the next, so both ends count.
    positions = np.concatenate([np.array(at, np.int64), starts[keep], ends[keep] - 1])
    rows = np.searchsorted(block.limits, positions, side="right") - 1
    crossing = [np.arange(a, b + 1) for a, b in zip(rows[len(at) : len(at) + keep.sum()], rows[len(at) + keep.sum() :]) if b > a + 1]
    return [int(r) + block.first for r in np.unique(np.concatenate([rows, *crossing]))]


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of each pattern match, in characters, sorted by start."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _pair_counts(codes: np.ndarray) -> np.ndarray:
    size = len(SYMBOLS)
    both = (codes[:-1] >= 0) & (codes[1:] >= 0)
    return np.bincount(codes[:-1][both] * np.int16(size) + codes[1:][both], minlength=size * size)


def _count_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size = len(SYMBOLS)
    every, random = np.zeros(size * size, np.int64), np.zeros(size * size, np.int64)
    for batch in batches:
        for block in blocks(batch.column(0)):
            every += _pair_counts(_CODE[block.data])
            for row in _suspects(block):
                text = batch.column(0)[row].as_py() or ""
                for start, kind, end in pattern_spans(text):
                    value = text[start:end]
                    if kind == 0:
                        value = _ASSIGN.match(value).group(2)
                    random += _pair_counts(_CODE[np.frombuffer(value.encode(), np.uint8)])
    for label, counts in ((True, random), (False, np.maximum(every - random, 0))):
        pair = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([label] * len(pair), pa.bool_()), pa.array(pair, pa.int64()), pa.array(counts[pair], pa.int64())],
            ["random", "pair", "n"],
        )


def train(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log-likelihood ratio (random over ordinary) of each character following
    another, as a square table over ``SYMBOLS``."""
    size = len(SYMBOLS)
    counted = (
        docs.select(F.col(text).alias("text"))
        .mapInArrow(_count_samples, "random boolean, pair bigint, n bigint")
        .groupBy("random", "pair")
        .agg(F.sum("n").alias("n"))
    )
    counts = np.zeros((2, size * size))
    for row in counted.collect():  # at most two counts for each pair of symbols
        counts[int(row["random"]), row["pair"]] = row["n"]
    counts = counts.reshape(2, size, size)
    # Unseen pairs are as likely as any in random strings, and rare in ordinary text.
    ordinary = (counts[0] + 0.01) / (counts[0] + 0.01).sum(axis=1, keepdims=True)
    seen = (counts[1] + 0.01) / (counts[1] + 0.01).sum(axis=1, keepdims=True)
    return np.log(0.5 * seen + 0.5 / size) - np.log(0.99 * ordinary + 0.01 / size)


def _random_spans(text: str, known: list[tuple[int, int, int]], ratios: np.ndarray, least: float) -> list[tuple[int, int, int]]:
    found = []
    for m in _CANDIDATE.finditer(text):
        if any(start < m.end() and m.start() < end for start, _, end in known):
            continue
        codes = _CODE[np.frombuffer(m.group().encode(), np.uint8)]
        if ratios[codes[:-1], codes[1:]].sum() >= least:
            found.append((m.start(), 3, m.end()))
    return found


def _render(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(
    docs: DataFrame, ratios: np.ndarray, least_ratio: float = 12.0, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each document's secrets: (doc id, n_assign, n_access, n_hex, n_random,
    base_sha256, spans).  ``spans`` lists kind:start:end in characters; the digest
    covers the pattern spans alone.  ``least_ratio`` is the log-likelihood ratio
    from which a string counts as random.  Works on whole texts, without a shuffle."""
    id_type = docs.schema[doc_id].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            counts = np.zeros((4, rows), np.int64)
            digests, lists = [hashlib.sha256(b"").hexdigest()] * rows, [""] * rows
            for row in (r for block in blocks(batch.column(1)) for r in _suspects(block)):
                value = batch.column(1)[row].as_py() or ""
                base = pattern_spans(value)
                more = _random_spans(value, base, ratios, least_ratio)
                for _, kind, _ in base + more:
                    counts[kind, row] += 1
                digests[row] = hashlib.sha256(_render(base).encode()).hexdigest()
                lists[row] = _render(sorted(base + more))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in counts), pa.array(digests, pa.string()), pa.array(lists, pa.string())],
                ["id", "n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans"],
            )

    found = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(
        scan,
        f"id {id_type}, n_assign bigint, n_access bigint, n_hex bigint, n_random bigint, base_sha256 string, spans string",
    )
    return found.select(
        F.col("id").alias(doc_id), "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random"
    )


def secret_scan_query(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document of a folder."""
    docs = read_table(spark, folder, "documents")
    return find_secrets(docs, train(docs))
