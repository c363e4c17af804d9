"""Principal components of embeddings, and the embeddings whitened along them.

Components come from the singular values of the triangular factor R of the centred
vectors, not from their covariance matrix, whose small eigenvalues would drown in the
rounding errors of the large ones:

1. Vectors are put on a grid of whole numbers, which makes sums and means exact.  Each
   different vector counts once.
2. The Gram matrix of the centred vectors is summed over all tasks and factored after a
   small shift of its diagonal, so that the factor exists for any data.  Solving with the
   factor brings the vectors closer to orthogonal.  Further passes do the same with the
   vectors that the factors found so far give, until they are orthogonal.
3. The product of all factors is R; its singular vectors are the components.

The driver only handles matrices of the vectors' dimension.

Edge cases: vectors that are NULL, of another dimension than most, or with a NULL or
non-finite component are left out (components of 2^40 and more count as such); NULL ids
stay; repeated vectors each get rows, but count once; along directions in which the
vectors do not vary there is no component, so equal vectors or a single one give no rows,
like an empty table; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.texts import read_table
from mercato.llm.vectors import dimension, matrix
from mercato.session import new_run_dir

#: Steps of the grid in 1, and the grid's value for 0.
GRID, ZERO = 64, 1_000_000

_LIMIT = 2.0**40

#: Passes after which the vectors are taken as they are; three are usual.
_MOST_PASSES = 8


class Components(NamedTuple):
    """Unit directions (as columns) with falling variances, and what they were fitted on."""

    vectors: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float


def _grid(values: np.ndarray) -> np.ndarray:
    return np.floor(GRID * values).astype(np.int64) + ZERO


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Rows minus the mean, from whole numbers up to the last step."""
    return (n * x - sums) / n


def _summed(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray], dim: int) -> np.ndarray:
    """The sum over all tasks of the matrix that ``of`` makes of each batch of vectors."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64).reshape(-1, dim)
            total = total + of(x)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array([r.tobytes() for r in total], pa.binary())], ["line", "numbers"])

    def add(table: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(r) for r in table.column("numbers").to_pylist()], axis=0)
        return pa.table({"line": table.column("line")[:1], "numbers": pa.array([total.tobytes()], pa.binary())})

    schema = "line bigint, numbers binary"
    lines = rows.mapInArrow(partial, schema).groupBy("line").applyInArrow(add, schema).collect()
    return np.array([np.frombuffer(r["numbers"]) for r in sorted(lines, key=lambda r: r["line"])])


def different_vectors(table: DataFrame, dim: int, vector: str = "embedding") -> DataFrame:
    """Each different grid vector once, as the bytes of its 64-bit numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, values = matrix(batch.column(0), dim, _LIMIT)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in _grid(values)], pa.binary())], ["x"])

    return table.select(vector).mapInArrow(read, "x binary").distinct()


def fit(rows: DataFrame, dim: int) -> Components:
    """Components of vectors given as ``different_vectors`` returns them."""

    def sums_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64).reshape(-1, dim)
            yield pa.RecordBatch.from_arrays([pa.array(range(dim)), pa.array(x.sum(axis=0)), pa.array([len(x)] * dim)], ["place", "sum", "n"])

    totals = rows.mapInArrow(sums_of, "place bigint, sum bigint, n bigint").groupBy("place").agg(F.sum("sum"), F.sum("n")).orderBy("place").collect()
    if not totals:
        return Components(0, np.zeros(dim, np.int64), np.zeros((dim, 0)), np.zeros(0), 0.0)
    n, sums = totals[0][2], np.array([r[1] for r in totals])

    factor = np.eye(dim)
    for _ in range(_MOST_PASSES):
        inverse = np.linalg.inv(factor)

        def gram(x: np.ndarray, inverse: np.ndarray = inverse) -> np.ndarray:
            q = _centred(x, n, sums) @ inverse
            return q.T @ q

        found = _summed(rows, gram, dim)
        scale = np.linalg.norm(found, 2)
        if scale == 0:
            break
        values, turned = np.linalg.eigh(found)
        flat = values < 1e-3
        if (np.abs(values[~flat] - 1) < 1e-8).all():
            break
        # The least shift that rounding errors of so many rows can't outweigh.
        shift = 11 * np.finfo(float).eps * (n * dim + dim * (dim + 1)) ** 0.5 * scale
        factor = np.linalg.cholesky(found + shift * np.eye(dim)).T @ factor
    # What remains of the last Gram matrix also removes directions without variance.
    root = np.sqrt(np.maximum(values, 0))[:, None] * turned.T if scale else np.zeros((dim, dim))
    _, singular, directions = np.linalg.svd(root @ factor)
    kept = singular > singular[0] * 1e-10
    return Components(n, sums, directions[kept].T, singular[kept] ** 2 / n, float((singular**2).sum() / n))


def whiten(table: DataFrame, components: int = 16, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector and component: (vec id, component, n, deviation, whitened,
    explained, identity_error).  ``deviation`` is the exact squared distance from the sum
    of the ``n`` different vectors, with the vector taken ``n`` times (NULL beyond 64
    bits); ``explained`` the component's part in the whole variance; ``identity_error``
    how far the covariance of the whitened vectors is from the identity at most."""
    spark = table.sparkSession
    dim = dimension(table, vector)
    path = f"{new_run_dir(spark, 'whitening')}/different"
    different_vectors(table, dim, vector).write.parquet(path)
    rows = spark.read.parquet(path)
    found = fit(rows, dim)
    n, sums = found.vectors, found.sums
    project = (found.directions / np.sqrt(found.variances))[:, :components]
    used = project.shape[1]

    def spread(x: np.ndarray) -> np.ndarray:
        white = _centred(x, n, sums) @ project
        return white.T @ white

    error = float(np.abs(_summed(rows, spread, dim) / n - np.eye(used)).max()) if used else 0.0
    explained = found.variances[:used] / found.total_variance if used else np.zeros(0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches if used else ():
            kept, values = matrix(batch.column(1), dim, _LIMIT)
            x = _grid(values)
            apart = n * x - sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63
            deviation = pa.array(np.repeat((apart**2).sum(axis=1), used), mask=np.repeat(~fits, used))
            ids = batch.column(0).take(pa.array(np.repeat(kept, used)))
            each = len(kept)
            columns = [ids, np.tile(np.arange(1, used + 1, dtype=np.int32), each), np.full(each * used, n), deviation]
            columns += [(_centred(x, n, sums) @ project).ravel(), np.tile(explained, each), np.full(each * used, error)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    ids = table.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(vector))
    return ids.mapInArrow(score, schema).withColumnRenamed("vec_id", vec_id)


def whitening_query(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings of a folder along their first 16 components."""
    return whiten(read_table(spark, folder, "embeddings"))
