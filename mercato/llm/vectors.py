"""Reading columns of vectors as numpy matrices.

A vector takes part if it has the table's dimension and all its components are present
and finite.  The dimension is that of most vectors; of equally common ones the largest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dimension(table: DataFrame, vector: str) -> int:
    """Components of the table's vectors; 0 if it has none."""
    sizes = table.select(F.size(F.col(vector)).alias("size")).where("size > 0").groupBy("size").count()
    top = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return top["size"] if top else 0


def matrix(column: pa.Array, dim: int, limit: float = np.inf) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the rows that take part, and their vectors as doubles.  A component of
    ``limit`` or more in size counts as not finite."""
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), dim or -1), False).to_numpy(zero_copy_only=False))
    flat = column.take(pa.array(rows)).flatten().cast(pa.float64())
    values = pc.fill_null(flat, np.nan).to_numpy(zero_copy_only=False).reshape(len(rows), dim)
    good = (np.abs(values) < limit).all(axis=1)
    return rows[good], values[good]
