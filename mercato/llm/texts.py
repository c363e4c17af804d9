"""Splitting many texts into hashed words at once, with numpy over UTF-8 bytes.

Tasks receive texts as Arrow columns.  A column is cut into blocks of about
``BLOCK_BYTES`` (a longer text forms a block of its own), so memory stays bounded
whatever the number of rows in a batch.  A word is a run of bytes for which a
256-entry table is true; bytes of non-ASCII characters always belong to words.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.sources.tables import table_path

BLOCK_BYTES = 1 << 17

#: Lower-cases A-Z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Words between white space: anything but space and bytes 9 to 13.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Words of letters and digits (after lower-casing); every non-ASCII character counts.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[48:58] = ALNUM[97:123] = ALNUM[128:] = True


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of a folder, as stored."""
    return spark.read.parquet(table_path(folder, table))


class Numbered:
    """A table under column names that no column of an operator's own can clash with."""

    def __init__(self, table: DataFrame) -> None:
        self.name = {c: f"own_{i}" for i, c in enumerate(table.columns)}
        self.table = table.toDF(*self.name.values())

    def columns(self, but: Collection[str] = ()) -> list[Column]:
        """The table's columns under their first names, without those named in ``but``."""
        return [F.col(new).alias(old) for old, new in self.name.items() if old not in but]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _noise(first: int, count: int) -> np.ndarray:
    return mix(np.arange(first, first + count, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


_BYTE = _noise(1, 256)
_PLACE = [_noise(1 << 32, 4096)]


def _places(count: int) -> np.ndarray:
    if count > len(_PLACE[0]):
        _PLACE[0] = _noise(1 << 32, 2 * count)
    return _PLACE[0]


class Block(NamedTuple):
    """Some consecutive texts of a column: row numbers, joined bytes, limits of each text."""

    first: int
    rows: int
    data: np.ndarray
    limits: np.ndarray


class Words(NamedTuple):
    """Words of a block: byte limits, a 64-bit hash each, and for each text the
    number of its first word (one entry more than texts)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of an Arrow string column in blocks; NULL counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    limits = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(limits, limits[row] + block_bytes, side="right")) - 1)
        yield Block(row, last - row, data[limits[row] : limits[last]], limits[row : last + 1] - limits[row])
        row = last


def words(block: Block, word_bytes: np.ndarray) -> Words:
    """Find and hash the words of lower-cased texts."""
    data = LOWER[block.data]
    inside = word_bytes[data]
    limits = block.limits
    if not inside.any():
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(block.rows + 1, np.int64))
    edges = limits[:-1][limits[:-1] < limits[1:]]
    begin = inside.copy()
    begin[1:] &= ~inside[:-1]
    begin[edges] = inside[edges]
    end = inside.copy()
    end[:-1] &= ~inside[1:]
    last = limits[1:][limits[:-1] < limits[1:]] - 1
    end[last] = inside[last]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    lengths = ends - starts
    at = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    place = np.arange(int(lengths.sum())) - np.repeat(at, lengths)
    values = _BYTE[data[inside]] * _places(int(lengths.max()))[place]
    hashes = mix(np.add.reduceat(values, at) + lengths.astype(np.uint64))
    return Words(starts, ends, hashes, np.searchsorted(starts, limits))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` words, by the number of its first word.  Runs
    that cross from one text into the next are included; callers mask them."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total += hashes[k : k + count] * _places(n)[k]
    return mix(total + np.uint64(n))


def within(first: np.ndarray, n: int) -> np.ndarray:
    """Numbers of the words that begin a run of ``n`` words inside one text."""
    counts = np.maximum(np.diff(first) - (n - 1), 0)
    total = int(counts.sum())
    before = np.concatenate([[0], np.cumsum(counts)[:-1]])
    return np.repeat(first[:-1] - before, counts) + np.arange(total)


class KeyFilter:
    """A bitmap of fixed size that tells tasks which 64-bit keys can matter.  It may
    hold keys that were never put in, more so the fuller it is, and misses none."""

    def __init__(self, keys: DataFrame, log2: int) -> None:
        """``keys``: one bigint column of any size; at most ``2 ** (log2 - 6)`` words reach the driver."""
        key = F.col(keys.columns[0])
        bit = F.shiftrightunsigned(key, 64 - log2)
        one = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit.bitwiseAND(F.lit(63)).cast("int"))
        found = keys.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(one).alias("bits")).toArrow()
        full = np.zeros(1 << (log2 - 6), np.int64)
        full[found.column("at").to_numpy()] = found.column("bits").to_numpy()
        self._shift, self._bits = np.uint64(64 - log2), full.view(np.uint8)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        at = keys.view(np.uint64) >> self._shift
        return (self._bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
