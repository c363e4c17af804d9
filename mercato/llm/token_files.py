"""Write texts as files of token ids, packed into 64-bit words, and read them back.

All documents form one long row of ids in ascending order of their own ids, cut into
files.  A file is an array of little-endian 64-bit words and can be mapped into memory:

* blocks of ``BLOCK_IDS`` ids (the last may be shorter): the number of packed words, the
  packed words, then the escaped ids;
* the id of each document, the end of each document counted in ids, and the first word
  of each block (one entry more than blocks);
* six closing words: a mark, and how many ids, documents, documents without an id,
  blocks and words there are.

The first four bits of a packed word, its selector, say how many ids of equal width share
the other 60.  Ids that need more than 60 bits are escaped: their word only says which of
the block's escaped ids it stands for.  As the selectors alone tell where each word's ids
go, numpy decodes all words with the same selector at once, from any block on.

Texts are sorted by a range shuffle and encoded in the task that writes them.  A file only
gets its name once it is complete, so a task can be repeated.

Edge cases: a NULL or empty text has only the end id; NULL document ids come last; rows
with equal ids follow each other in a fixed order; an empty table gives no
files and an empty result; other columns are ignored.
"""

from __future__ import annotations

import functools
import os
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.texts import read_table
from mercato.session import new_run_dir

BLOCK_IDS = 1 << 16

#: Ids in a word, by selector; each has 60 // count bits.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
_ESCAPE = 15
_MARK = int.from_bytes(b"packedid", "little")

#: Bytes of text that are encoded at once, and different words that a process remembers
#: (less than 200 bytes each).
_TEXT_BYTES = 4 << 20
_KNOWN_WORDS = 1_000_000

#: Blocks that are read at once.
_READ_BLOCKS = 16


def pack(ids: np.ndarray) -> np.ndarray:
    """One block of ids as 64-bit words."""
    ids = np.asarray(ids, np.uint64)
    n = len(ids)
    place = np.arange(n)
    step, selector = np.ones(n, np.int64), np.full(n, _ESCAPE, np.uint8)
    for s in reversed(range(len(COUNTS))):
        count = COUNTS[s]
        wide = np.where(ids < np.uint64(1 << 60 // count), n, place)
        # A word can start where this many ids in a row are narrow enough.
        fits = np.minimum.accumulate(wide[::-1])[::-1] - place >= count
        step[fits], selector[fits] = count, s
    at, starts, steps = 0, [], step.tolist()
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    chosen = selector[starts]
    packed, escaped = chosen.astype(np.uint64) << np.uint64(60), ids[starts[chosen == _ESCAPE]]
    for s in np.unique(chosen):
        own = np.flatnonzero(chosen == s)
        if s == _ESCAPE:
            packed[own] |= np.arange(len(own), dtype=np.uint64)
        else:
            for k in range(COUNTS[s]):
                packed[own] |= ids[starts[own] + k] << np.uint64(k * (60 // COUNTS[s]))
    return np.concatenate([np.array([len(packed)], np.uint64), packed, escaped])


def unpack(block: np.ndarray) -> np.ndarray:
    """The ids of one block."""
    packed, escaped = np.split(block[1:], [int(block[0])])
    selector = (packed >> np.uint64(60)).astype(np.int64)
    counts = np.array([*COUNTS, 0, 1])[selector]
    ends = np.cumsum(counts)
    ids = np.empty(ends[-1] if len(ends) else 0, np.uint64)
    for s in np.unique(selector):
        own = selector == s
        values, starts = packed[own], (ends - counts)[own]
        if s == _ESCAPE:
            ids[starts] = escaped[(values & np.uint64((1 << 60) - 1)).astype(np.int64)]
            continue
        bits = 60 // COUNTS[s]
        for k in range(COUNTS[s]):
            ids[starts + k] = values >> np.uint64(k * bits) & np.uint64((1 << bits) - 1)
    return ids


class Encoder:
    """Token ids of texts.  With ``by_word``, each different word between white space is
    encoded once and remembered.  That gives the ids of the whole text for vocabularies
    that drop white space and keep letters apart from full stops and the like, as their
    tokens reach over neither."""

    def __init__(self, vocabulary: str, by_word: bool) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self._tokenizer, self._by_word = Tokenizer.from_str(vocabulary), by_word
        # The number of each known word, all their ids, and where each word's begin.
        self._known, self._ids, self._first = {}, np.zeros(0, np.uint64), np.zeros(1, np.int64)

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words, and how many each has."""
        starts = np.cumsum([0, *(len(w) + 1 for w in words)])[:-1]
        found = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        begin = np.fromiter((a for a, _ in found.offsets), np.int64, len(found))
        return np.array(found.ids, np.uint64), np.bincount(np.searchsorted(starts, begin, side="right") - 1, minlength=len(words))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and how many each text has."""
        if not self._by_word:
            found = [x.ids for x in self._tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)]
            return np.fromiter(chain.from_iterable(found), np.uint64), np.array([len(x) for x in found], np.int64)
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, "([a-z])([.,;:!?#$%*])", r"\1 \2"))
        coded = split.flatten().dictionary_encode()
        different = coded.dictionary.to_pylist()
        place = np.fromiter((self._known.get(w, -1) for w in different), np.int64, len(different))
        new = np.flatnonzero(place < 0)
        words = [different[i] for i in new]
        ids, counts = self._word_ids(words)
        place[new] = len(self._first) - 1 + np.arange(len(new))
        ids, first = np.concatenate([self._ids, ids]), np.concatenate([self._first, self._first[-1] + np.cumsum(counts)])
        if len(self._known) + len(new) <= _KNOWN_WORDS:
            self._known.update(zip(words, place[new].tolist()))
            self._ids, self._first = ids, first
        # From each word's place among the known ones to its place in the texts.
        word = place[coded.indices.to_numpy()]
        each = np.diff(first)[word]
        ends = np.cumsum(each)
        limits = np.concatenate([[0], ends])[split.offsets.to_numpy()]
        return ids[np.repeat(first[word] - (ends - each), each) + np.arange(limits[-1])], np.diff(limits)


@functools.lru_cache(maxsize=1)
def _encoder(vocabulary: str, by_word: bool) -> Encoder:
    """Tasks that run in the same process one after the other share what they know."""
    return Encoder(vocabulary, by_word)


def _pieces(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive texts of about ``_TEXT_BYTES`` together, or one longer text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) if len(texts) else np.zeros(0)
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        last = max(at + 1, int(np.searchsorted(ends, before + _TEXT_BYTES, side="right")))
        yield texts.slice(at, last - at)
        at = last


class _Writer:
    """One file: takes ids and documents one after the other."""

    def __init__(self, out: pa.NativeFile) -> None:
        self._out, self._rest, self._blocks = out, np.zeros(0, np.uint64), [0]
        self._ids, self._ends, self.nameless, self.total = [], [], 0, 0

    def _block(self, ids: np.ndarray) -> None:
        words = pack(ids)
        self._out.write(words.astype("<u8").tobytes())
        self._blocks.append(self._blocks[-1] + len(words))

    def add(self, doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray) -> None:
        self._ids.append(pc.fill_null(doc_ids, 0).to_numpy())
        self._ends.append(self.total + np.cumsum(counts))
        self.nameless += doc_ids.null_count
        self.total += len(ids)
        ids = np.concatenate([self._rest, ids])
        full = len(ids) - len(ids) % BLOCK_IDS
        for at in range(0, full, BLOCK_IDS):
            self._block(ids[at : at + BLOCK_IDS])
        self._rest = ids[full:]

    def close(self) -> int:
        """Write the rest and the index; returns the number of documents."""
        if len(self._rest):
            self._block(self._rest)
        docs = sum(map(len, self._ids))
        closing = [_MARK, self.total, docs, self.nameless, len(self._blocks) - 1, self._blocks[-1]]
        for part in (*self._ids, *self._ends, self._blocks, closing):
            self._out.write(np.asarray(part).astype("<i8").tobytes())
        return docs


class TokenFile(NamedTuple):
    """A written file, and how many ids the files before it hold."""

    path: str
    start: int


def write_tokens(
    docs: DataFrame, folder: str, vocabulary: str, end_id: int, by_word: bool = False, doc_id: str = "doc_id", text: str = "text"
) -> list[TokenFile]:
    """Encode all texts into new files of ``folder``, each text followed by ``end_id``.
    ``vocabulary`` is the content of a tokenizer's JSON file."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        number, encode, writer = TaskContext.get().partitionId(), _encoder(vocabulary, by_word), None
        attempt = f"{path}/.{number:06}-{uuid.uuid4().hex}"
        for batch in batches:
            if writer is None:
                out = store.open_output_stream(attempt)
                writer = _Writer(out)
            row = 0
            for texts in _pieces(pc.fill_null(batch.column(1), "")):
                ids, counts = encode(texts)
                writer.add(batch.column(0).slice(row, len(texts)), np.insert(ids, np.cumsum(counts), end_id), counts + 1)
                row += len(texts)
        if writer:
            writer.close()
            out.close()
            store.move(attempt, f"{path}/{number:06}.ids")
            yield pa.RecordBatch.from_pylist([{"number": number, "ids": writer.total}])

    # The hash orders, and spreads, rows that share an id.
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("hash"))
    order = [F.col("doc_id").asc_nulls_last(), F.col("hash")]
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    written = sorted(tuple(r) for r in ranges.mapInArrow(write, "number bigint, ids bigint").collect())
    starts = np.cumsum([0, *(ids for _, ids in written)]).tolist()
    return [TokenFile(f"{folder}/{number:06}.ids", start) for (number, _), start in zip(written, starts)]


def stored_documents(path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each document of a file with its ids, a few blocks at a time."""
    store, name = pyarrow.fs.FileSystem.from_uri(path)
    with store.open_input_file(name) as file:

        def read(first: int, count: int) -> np.ndarray:
            return np.frombuffer(file.read_at(8 * count, 8 * first), "<u8")

        mark, _, docs, nameless, blocks, words = (int(x) for x in read(file.size() // 8 - 6, 6))
        if mark != _MARK:
            raise ValueError(f"{path} is not a complete file of token ids")
        names, ends = read(words, docs).astype(np.int64), read(words + docs, docs).astype(np.int64)
        limits = read(words + 2 * docs, blocks + 1).astype(np.int64)
        doc, at, rest = 0, 0, []
        for first in range(0, blocks, _READ_BLOCKS):
            own = limits[first : first + _READ_BLOCKS + 1]
            stored = read(own[0], own[-1] - own[0])
            rest += [unpack(stored[a - own[0] : b - own[0]]) for a, b in zip(own[:-1], own[1:])]
            there = at + sum(map(len, rest))
            if ends[doc] > there:
                continue  # one document over many blocks
            ids = np.concatenate(rest)
            last = int(np.searchsorted(ends, there, side="right"))
            for k in range(doc, last):
                yield (int(names[k]) if k < docs - nameless else None), ids[(ends[k - 1] if k else 0) - at : ends[k] - at]
            rest, doc, at = [ids[ends[last - 1] - at :]], last, int(ends[last - 1])


def token_index(spark: SparkSession, files: list[TokenFile]) -> DataFrame:
    """Read files of token ids: where each document starts in the row of all ids, how many
    it has, and a checksum of them as 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = []
                for doc_id, ids in stored_documents(path):
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4"))))
                    start += len(ids)
                kinds = (("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, (_, kind) in zip(zip(*rows), kinds)], [k for k, _ in kinds])

    listed = spark.createDataFrame(files, "path string, start bigint").repartition(max(1, len(files)))
    return listed.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_files_query(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Write all documents of a folder as token ids and read them back.  The vocabulary is
    a tokenizer's JSON file that drops white space, by default the one of whole words in
    the folder that ``TOKENIZER_DIR`` names."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    docs = read_table(spark, folder, "documents")
    return token_index(spark, write_tokens(docs, new_run_dir(spark, "token-files"), vocabulary, end_id=1, by_word=True))
