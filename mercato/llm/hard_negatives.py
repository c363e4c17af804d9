"""Find hard negatives: for each anchor, rows of another label that score nearly as high
as its best rows of the same label.

The score of two vectors is the inner product of their components, rounded down to
multiples of 1/256 and counted in those, so that it is a whole number.

1. Vectors are stored with a summary: they are cut into segments, and each segment's mean
   and deviation are kept, at two lengths.
2. Anchors are taken in blocks of bounded size, each block against all rows.  The product
   of two segments lies within the product of their deviations of the product of their
   means.  Summed up, this bounds the score of each row and anchor: rows that cannot enter
   an anchor's results drop out after the long segments, or after the short ones, and only
   the others are scored exactly.
3. Tasks keep the best few rows for each anchor, so little is shuffled.

Edge cases: rows with a NULL id or label, and vectors that are NULL, of another dimension
than most, or with a NULL, non-finite or huge component (46,000 with 64 components, less
with more) take no part; of rows that share an id one counts; equal scores are
ordered by id; an anchor whose best rows score 0 or less has no negatives but those that
score 0 as well; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.vectors import dimension, matrix
from mercato.session import new_run_dir

#: Steps of the scores' grid.
GRID = 256

#: Components in a segment, from coarse to fine.
SEGMENTS = (16, 4)

#: Bytes of one block of anchors, which all tasks receive.
ANCHOR_BYTES = 16 << 20

#: Rows and anchors that are compared at once.
_TILE = 1024

_STORED = "vec_id bigint, label bigint, vector binary, summary binary"
_FOUND = "anchor_id bigint, other_id bigint, other_score bigint, row_id bigint, score bigint"


def _summaries(x: np.ndarray) -> np.ndarray:
    """Means, then deviations of each vector's segments, first all coarse ones.  Both are
    multiplied by the root of the segment's length, so that products need no weight."""
    parts = []
    for length in SEGMENTS:
        starts = np.arange(0, x.shape[1], length)
        size = np.diff(np.append(starts, x.shape[1]))
        mean = np.add.reduceat(x, starts, axis=1) / size
        apart = x - np.repeat(mean, size, axis=1)
        parts += [mean * np.sqrt(size), np.sqrt(np.add.reduceat(apart**2, starts, axis=1))]
    return np.concatenate(parts, axis=1)


class _Rows(NamedTuple):
    """Some rows with their vectors, and means and deviations at each length."""

    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def read(cls, batch: pa.RecordBatch | pa.Table, dim: int) -> _Rows:
        counts = np.repeat([-(-dim // length) for length in SEGMENTS], 2)
        x, summary = (
            np.frombuffer(b"".join(batch.column(i).to_pylist()), kind).reshape(batch.num_rows, width)
            for i, kind, width in ((2, "<i4", dim), (3, "<f8", counts.sum()))
        )
        parts = np.split(summary, np.cumsum(counts)[:-1], axis=1)
        return cls(batch.column(0).to_numpy(), batch.column(1).to_numpy(), x.astype(float), list(zip(parts[::2], parts[1::2])))

    def take(self, rows: np.ndarray | slice) -> _Rows:
        return _Rows(self.ids[rows], self.labels[rows], self.x[rows], [(m[rows], d[rows]) for m, d in self.levels])


class _Best:
    """The highest scores of each anchor, for one or several ranges of scores."""

    def __init__(self, low: np.ndarray, high: np.ndarray, count: int) -> None:
        """``low``, ``high``: a line for each anchor and a column for each range."""
        self.high = high
        self.scores = np.repeat((low - 1)[:, :, None], count, axis=2)
        self.rows = np.full(self.scores.shape, -1)
        self.known = np.zeros(self.scores.shape, bool)

    def add(self, anchors: np.ndarray, ranges: np.ndarray, scores: np.ndarray, rows: np.ndarray) -> None:
        """Rows come in ascending order of id from one call to the next."""
        lines, count = self.high.shape[1], self.scores.shape[2]
        slot = anchors * lines + ranges
        touched = np.unique(slot)
        flat = [a.reshape(-1, count) for a in (self.scores, self.rows, self.known)]
        slot = np.concatenate([np.repeat(touched, count), slot])
        scores, rows, known = (np.concatenate([a[touched].ravel(), b]) for a, b in zip(flat, (scores, rows, np.ones(len(rows), bool))))
        order = np.lexsort((rows, -scores, ~known, slot))
        first = np.searchsorted(slot[order], touched)
        best = order[first[:, None] + np.arange(count)]
        for a, b in zip(flat, (scores, rows, known)):
            a[touched] = b[best]


def _compare(rows: _Rows, anchors: _Rows, start: int, best: _Best, same: bool) -> None:
    """Enter what some rows add to the results of some anchors, ``start`` being the first's number."""
    own = np.arange(len(anchors.ids))
    over = best.scores[start : start + len(own), :, -1]
    high = best.high[start : start + len(own)]
    open_ = (rows.labels[:, None] == anchors.labels) == same
    if same:
        open_ &= rows.ids[:, None] != anchors.ids
    slack = 0.5 + 1e-12 * np.sqrt((rows.x**2).sum(axis=1).max() * (anchors.x**2).sum(axis=1).max())
    for level in range(len(SEGMENTS)):
        (mean, apart), (means, aparts) = rows.levels[level], anchors.levels[level]
        middle, width = mean @ means.T, apart @ aparts.T + slack
        open_ &= (middle + width > over.min(axis=1)) & (middle - width <= high.max(axis=1))
        left, right = np.flatnonzero(open_.any(axis=1)), np.flatnonzero(open_.any(axis=0))
        if not len(left):
            return
        rows, anchors, open_ = rows.take(left), anchors.take(right), open_[np.ix_(left, right)]
        own, over, high = own[right], over[right], high[right]
    scores = rows.x @ anchors.x.T
    for k in range(high.shape[1]):
        row, anchor = np.nonzero(open_ & (scores > over[:, k]) & (scores <= high[:, k]))
        if len(row):
            best.add(start + own[anchor], np.full(len(row), k), scores[row, anchor].astype(np.int64), rows.ids[row])


def _search(table: DataFrame, dim: int, anchors: pa.Table, others: tuple[np.ndarray, np.ndarray] | None, low: np.ndarray, high: np.ndarray, count: int) -> DataFrame:
    """The ``count`` best rows for each anchor and range of scores: of the anchor's label,
    or of different ones if ``others`` has the ids and scores that the ranges stand for."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, best = _Rows.read(anchors, dim), _Best(low, high, count)
        for batch in batches:
            for at in range(0, batch.num_rows, _TILE):
                rows = _Rows.read(batch.slice(at, _TILE), dim)
                for start in range(0, len(asked.ids), _TILE):
                    _compare(rows, asked.take(slice(start, start + _TILE)), start, best, others is None)
        anchor, k, place = np.nonzero(best.known)
        names = [x[anchor, k] for x in others or (np.zeros_like(low),) * 2]
        columns = [asked.ids[anchor], *names, best.rows[anchor, k, place], best.scores[anchor, k, place]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [c.split()[0] for c in _FOUND.split(", ")])

    found = table.sortWithinPartitions("vec_id").mapInArrow(search, _FOUND)
    order = Window.partitionBy("anchor_id", "other_id").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def with_summaries(table: DataFrame, dim: int, vec_id: str, label: str, vector: str) -> DataFrame:
    """Rows that take part, one for each id, with their vectors and summaries."""
    limit = (2.0**53 / max(1, dim)) ** 0.5 / GRID - 1  # scores stay exact as doubles

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, values = matrix(batch.column(2), dim, limit)
            x = np.floor(GRID * values)
            ids, labels = (batch.column(i).take(pa.array(kept)) for i in (0, 1))
            stored = [[line.tobytes() for line in part] for part in (x.astype("<i4"), _summaries(x).astype("<f8") if len(x) else x)]
            yield pa.RecordBatch.from_arrays([ids, labels, *(pa.array(s, pa.binary()) for s in stored)], ["vec_id", "label", "vector", "summary"])

    rows = table.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(label).cast("bigint").alias("label"), F.col(vector).alias("vector"))
    stored = rows.where("vec_id is not null and label is not null").mapInArrow(read, _STORED)
    return stored.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "summary")).alias("row")).select("vec_id", "row.*")


def mine(
    table: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    vec_id: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    anchor_bytes: int = ANCHOR_BYTES,
) -> DataFrame:
    """Hard negatives of the rows for which ``anchor``, a condition on ``vec_id``, holds.

    The positives of an anchor are its best other rows of the same label.  For each of them,
    the best rows of other labels that score ``least_percent`` to ``most_percent`` of the
    positive's score are returned: (anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score)."""
    spark = table.sparkSession
    folder = new_run_dir(spark, "hard-negatives")
    dim = dimension(table, vector)
    with_summaries(table, dim, vec_id, label, vector).write.parquet(f"{folder}/vectors")
    rows = spark.read.parquet(f"{folder}/vectors")
    asked = rows.where(anchor)
    blocks = asked.count() * max(1, dim) * 32 // anchor_bytes + 1
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").toArrow()
        every = np.full((own.num_rows, 1), 2**62)
        best = _search(rows, dim, own, None, -every, every, positives).toArrow()
        # The positives' ids and scores, a line for each anchor; missing ones get an empty range.
        ids, scores = np.full((own.num_rows, positives), -1), np.full((own.num_rows, positives), -1)
        at = np.searchsorted(own.column("vec_id").to_numpy(), best.column("anchor_id").to_numpy()), best.column("rank").to_numpy() - 1
        ids[at], scores[at] = best.column("row_id").to_numpy(), best.column("score").to_numpy()
        low, high = -(-least_percent * scores // 100), most_percent * scores // 100
        found = _search(rows, dim, own, (ids, scores), low, high, negatives)
        found.select(
            "anchor_id",
            F.col("other_id").alias("positive_id"),
            "rank",
            F.col("row_id").alias("negative_id"),
            F.col("other_score").alias("positive_score"),
            F.col("score").alias("negative_score"),
        ).write.mode("append").parquet(f"{folder}/negatives")
    return spark.read.parquet(f"{folder}/negatives")
