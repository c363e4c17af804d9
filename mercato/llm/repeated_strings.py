"""Remove long strings that occur more than once, found by bucket-pointer refinement.

A byte is removed where a string of ``length`` bytes covers it that also starts
somewhere else, in the same or another text.  As in a bucket-pointer-refinement
suffix sort, positions first fall into buckets by a short gram; a bucket is then
refined by the bucket identifiers of later offsets, and each refined identifier
serves the next, twice as long one: the identifier of 2k bytes comes from those of k
bytes at an offset and k bytes later.  Identifiers are fingerprints of what they
name, so all tasks give equal strings equal identifiers without exchanging them.

Sorting every position of a corpus would move many times its size.  Strings that
start next to each other mostly share one anchor, the gram with the smallest
identifier inside them, so only anchors travel, each with the run of strings around it:

1. Runs meet by anchor bucket and by the identifier of the whole run.  Equal runs are
   repeated; a run alone in its bucket is not.
2. Where a bucket holds different runs, one run of each kind is cut into cells of a few
   starts, and these into single strings, and they meet again in refined buckets.

Each step reads the texts again instead of moving them: bitmaps of fixed size tell
tasks which runs can still matter.  A fuller bitmap lets more runs pass, and changes
no result.  Buckets are counted by partial sums, so a string that a third of all texts
share costs a row per task; adaptive execution splits the join that marks its occurrences.

Edge cases: a NULL text is empty; a text shorter than ``length`` loses nothing;
repeated rows are copies, so all their long strings go; an empty table gives an empty
result; columns other than the id and the text are ignored.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.texts import _BYTE, Block, KeyFilter, blocks, mix, read_table, within
from mercato.session import ensure_checkpoint_dir, new_run_dir

LENGTH = 400

#: Starts in a cell of the second step, at most.
_CELL = 16

#: Bits of the bitmaps that tell tasks which runs can matter (4 MB).
_FILTER_LOG2 = 25

_NAMES = ["bucket", "kind", "key", "id", "text_hash", "low", "high"]
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def _power(limit: int) -> int:
    """The largest power of two up to a limit."""
    return 1 << (max(1, limit).bit_length() - 1)


class Pointers:
    """Bucket identifiers of the strings that start at each position of some bytes.

    Only those of grams are made for every position; longer strings get theirs from the
    grams inside them, where a run begins or ends."""

    def __init__(self, data: np.ndarray, length: int) -> None:
        self.length, self.gram, self.top = length, _power(length // 6), _power(length - length // 25)
        pointer, size = _BYTE[data], 1
        while size < self.gram:
            count = max(0, len(pointer) - size)
            later = pointer[size : size + count] * _B
            pointer = pointer[:count] * _A
            pointer += later
            pointer ^= pointer >> np.uint64(32)
            size *= 2
        self.grams = mix(pointer)

    def _longest(self, start: np.ndarray, size: int) -> np.ndarray:
        """Identifiers of ``size`` bytes (a power of two, a gram at least)."""
        if size == self.gram:
            return self.grams[start]
        half = size // 2
        return mix(self._longest(start, half) * _A + self._longest(start + half, half) * _B + np.uint64(size))

    def part(self, start: np.ndarray, size: int) -> np.ndarray:
        """Identifiers of ``size`` bytes (between the longest power of two and twice that)."""
        return mix(self._longest(start, self.top) * _A + self._longest(start + size - self.top, self.top) * _C + np.uint64(size))

    def run(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Identifiers of all bytes of the strings that start from ``low`` to ``high``."""
        return mix(self.part(low, self.length) * _C + self.part(high, self.length) * _A + (high - low).astype(np.uint64))

    def anchors(self) -> np.ndarray:
        """For each string the position of its gram with the smallest identifier."""
        count = self.length - self.gram + 1
        least = (self.grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(self.grams), dtype=np.uint64)
        size = 1
        while 2 * size <= count:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        least = np.minimum(least[: len(least) - count + size], least[count - size :])
        return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


class Runs(NamedTuple):
    """Runs of neighbouring strings of a block: first and last start and anchor in
    bytes of the block, the text, and the identifier of the bucket."""

    low: np.ndarray
    high: np.ndarray
    anchor: np.ndarray
    text: np.ndarray
    bucket: np.ndarray


def _first_runs(block: Block, pointers: Pointers) -> Runs:
    """Runs of neighbouring strings that share an anchor."""
    start = within(block.limits, pointers.length)
    anchor = pointers.anchors()[start]
    cut = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(start) != 1)) + 1
    low, high = start[np.concatenate([[0], cut])], start[np.append(cut, len(start)) - 1]
    anchor = anchor[np.concatenate([[0], cut])]
    text = np.searchsorted(block.limits, low, side="right") - 1
    return Runs(low, high, anchor, text, pointers.grams[anchor])


def _finer_runs(runs: Runs, pointers: Pointers, cell: int) -> Runs:
    """Cut runs into cells of ``cell`` starts, counted from the anchor.  The bytes that
    all strings of a cell share name its bucket."""
    nearest, farthest = (runs.anchor - runs.high) // cell, (runs.anchor - runs.low) // cell
    cells = farthest - nearest + 1
    run = np.repeat(np.arange(len(cells)), cells)
    number = nearest[run] + np.arange(len(run)) - np.repeat(np.cumsum(cells) - cells, cells)
    top = runs.anchor[run] - number * cell
    low, high = np.maximum(runs.low[run], top - cell + 1), np.minimum(runs.high[run], top)
    bucket = mix(pointers.part(top, pointers.length - cell + 1) + number.astype(np.uint64) * _B)
    return Runs(low, high, runs.anchor[run], runs.text[run], bucket)


def _origin(batch: pa.RecordBatch, block: Block, runs: Runs) -> tuple[np.ndarray, ...]:
    """Where runs lie, (id, text_hash, low, high) by bytes of the text, after a key of that place."""
    row, base = block.first + runs.text, block.limits[runs.text]
    ids, hashes = (batch.column(i).to_numpy(zero_copy_only=False)[row] for i in (0, 1))
    low = runs.low - base
    key = mix(mix(ids.view(np.uint64) * _A + hashes.view(np.uint64)) + low.astype(np.uint64) * _B)
    return key.view(np.int64), ids, hashes, low, runs.high - base


def _read_runs(batch: pa.RecordBatch, length: int, steps: list[tuple[int, KeyFilter]]) -> Iterator[tuple[Block, Pointers, Runs]]:
    """The runs of each block of a batch of (id, text_hash, text) after some refinements,
    each given by its cell size and the runs to refine."""
    for block in blocks(batch.column(2)):
        if not (np.diff(block.limits) >= length).any():
            continue
        pointers = Pointers(block.data, length)
        runs = _first_runs(block, pointers)
        for cell, chosen in steps:
            some = chosen.may_hold(_origin(batch, block, runs)[0])
            runs = _finer_runs(Runs(*(x[some] for x in runs)), pointers, cell)
        yield block, pointers, runs


def repeated_runs(docs: DataFrame, length: int, folder: str) -> DataFrame:
    """Starts of repeated strings: (id, text_hash, low, high), from a table of (id,
    text_hash, text).  Texts are read twice for each step, and never shuffled."""
    spark = docs.sparkSession
    steps: list[tuple[int, KeyFilter]] = []
    found = []
    cells = (min(_CELL, length - _power(length - length // 25) + 1), 1, None)
    for number, cell in enumerate(cells):  # the cells into which the runs left over are cut next

        def count(batches: Iterator[pa.RecordBatch], steps: list = list(steps)) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for *_, runs in _read_runs(batch, length, steps):
                    found = np.unique(runs.bucket.view(np.int64), return_counts=True)
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["bucket", "n"])

        buckets = docs.mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
        shared = KeyFilter(buckets.where("n > 1").select("bucket"), _FILTER_LOG2)

        def keep(batches: Iterator[pa.RecordBatch], steps: list = list(steps), shared: KeyFilter = shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, pointers, runs in _read_runs(batch, length, steps):
                    some = shared.may_hold(runs.bucket)
                    runs = Runs(*(x[some] for x in runs))
                    kind = pointers.run(runs.low, runs.high)
                    columns = runs.bucket.view(np.int64), kind.view(np.int64), *_origin(batch, block, runs)
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), _NAMES)

        docs.mapInArrow(keep, ", ".join(f"{c} bigint" for c in _NAMES)).write.parquet(f"{folder}/runs-{number}")
        runs = spark.read.parquet(f"{folder}/runs-{number}")
        kinds = runs.groupBy("bucket", "kind").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("key"))
        kinds.write.parquet(f"{folder}/kinds-{number}")
        kinds = spark.read.parquet(f"{folder}/kinds-{number}")
        again = runs.join(kinds.where("n > 1").select("bucket", "kind"), ["bucket", "kind"], "left_semi")
        found.append(again.select("id", "text_hash", "low", "high"))
        # Buckets that still hold different runs, not all of them repeated: one run of each kind goes on.
        mixed = kinds.groupBy("bucket").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
        if cell:
            steps.append((cell, KeyFilter(kinds.join(mixed, "bucket", "left_semi").select("key"), _FILTER_LOG2)))
    return functools.reduce(DataFrame.union, found)


def remove_repeats(docs: DataFrame, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text without its repeated strings: (doc id, n_bytes, n_removed, n_spans,
    kept_sha256, spans).  ``spans`` lists the start and end of each removed run in bytes."""
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.coalesce(F.col(doc_id).cast("bigint"), F.lit(-1)).alias("id"), F.xxhash64(text).alias("text_hash"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(doc_id).alias("own_id"))
    found = repeated_runs(docs.drop("own_id"), length, new_run_dir(docs.sparkSession, "repeated-strings"))
    by_text = found.groupBy("id", "text_hash").agg(F.collect_set(F.struct("low", "high")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, digests = [], [], [], []
            for body, runs in zip(batch.column(1), batch.column(2)):
                body, merged = body.as_buffer().to_pybytes() if body.is_valid else b"", []
                values = runs.values
                if values is not None and len(values):
                    low, high = (values.field(i).to_numpy() for i in (0, 1))
                    order = np.argsort(low)
                    low, end = low[order], np.maximum.accumulate(high[order] + length)
                    gap = np.flatnonzero(low[1:] > end[:-1])
                    merged = list(zip(low[np.concatenate([[0], gap + 1])].tolist(), end[np.append(gap, len(end) - 1)].tolist()))
                kept, at = hashlib.sha256(), 0
                for start, stop in [*merged, (len(body), len(body))]:
                    kept.update(body[at:start])
                    at = stop
                sizes.append(len(body))
                removed.append(sum(b - a for a, b in merged))
                spans.append([{"start": a, "end": b} for a, b in merged])
                digests.append(kept.hexdigest())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            arrays = [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, kind), pa.array(digests, pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["id", "n_bytes", "n_removed", "spans", "kept_sha256"])

    id_type = docs.schema["own_id"].dataType.simpleString()
    judged = docs.join(by_text, ["id", "text_hash"], "left").select("own_id", "text", "runs")
    schema = f"id {id_type}, n_bytes bigint, n_removed bigint, spans array<struct<start:bigint,end:bigint>>, kept_sha256 string"
    return judged.mapInArrow(cut, schema).select(
        F.col("id").alias(doc_id), "n_bytes", "n_removed", F.size("spans").cast("bigint").alias("n_spans"), "kept_sha256", "spans"
    )


def repeated_strings_query(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated strings of 400 bytes leave of all documents of a folder."""
    return remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text")).drop("spans")
