"""Find texts that are equal up to white space, and the document that keeps each.

Texts are compared as whole byte strings in compressed radix (Patricia) tries,
whose terminal nodes hold the smallest document id and the number of documents.
Every task first inserts its own documents, so a text with very many copies
leaves each task once; the tries' contents are then partitioned by length and
content hash and inserted again.  A trie that outgrows its memory hands over its
heaviest subtree and goes on; equal texts that were handed over apart meet in a
last sum by strong digest.

Edge cases: a NULL text counts as empty; NULL ids come after all others; of
repeated rows with the smallest id one stays; an empty table gives an empty
result; other columns are ignored by ``text_owners`` and kept by ``drop_copies``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.texts import Numbered, read_table

#: Bytes of text that one trie holds before it hands over a subtree.
TRIE_BYTES = 64 << 20

#: Estimated memory of a node besides its label.
_NODE_BYTES = 400


class _Node:
    __slots__ = ("label", "children", "owner", "count")

    def __init__(self, label: bytes) -> None:
        self.label, self.children, self.owner, self.count = label, {}, None, 0


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix of two byte strings."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class OwnerTrie:
    """Byte strings with the smallest id and the count of their documents."""

    def __init__(self) -> None:
        self.root, self.sizes = _Node(b""), {}

    def add(self, key: bytes, owner: int | None, count: int) -> None:
        node, at, grown = self.root, 0, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                child = node.children[key[at]] = _Node(key[at:])
                grown += len(child.label) + _NODE_BYTES
            elif not key.startswith(child.label, at):
                shared = _common(child.label, key[at : at + len(child.label)])
                middle = node.children[key[at]] = _Node(child.label[:shared])
                child.label = child.label[shared:]
                middle.children[child.label[0]] = child
                child, grown = middle, grown + _NODE_BYTES
            node, at = child, at + len(child.label)
        node.count += count
        if owner is not None and (node.owner is None or owner < node.owner):
            node.owner = owner
        if key and grown:
            self.sizes[key[0]] = self.sizes.get(key[0], 0) + grown

    def size(self) -> int:
        return sum(self.sizes.values())

    def take_heaviest(self) -> Iterator[tuple[bytes, int | None, int]]:
        """Remove the heaviest subtree below the root and yield its strings."""
        first = max(self.sizes, key=self.sizes.get)
        del self.sizes[first]
        return self._strings(self.root.children.pop(first))

    def take_all(self) -> Iterator[tuple[bytes, int | None, int]]:
        root, self.root, self.sizes = self.root, _Node(b""), {}
        return self._strings(root)

    @staticmethod
    def _strings(top: _Node) -> Iterator[tuple[bytes, int | None, int]]:
        stack = [(top, b"")]
        while stack:
            node, before = stack.pop()
            key = before + node.label
            if node.count:
                yield key, node.owner, node.count
            stack += [(child, key) for child in node.children.values()]


def _merge(batches: Iterator[pa.RecordBatch], trie_bytes: int) -> Iterator[pa.RecordBatch]:
    trie = OwnerTrie()

    def out(strings: Iterator[tuple[bytes, int | None, int]]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in strings:
            rows.append(row)
            size += len(row[0])
            if size > 1 << 22:
                yield batch_of(rows)
                rows, size = [], 0
        if rows:
            yield batch_of(rows)

    def batch_of(rows: list) -> pa.RecordBatch:
        keys, owners, counts = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.binary()), pa.array(owners, pa.int64()), pa.array(counts, pa.int64())], ["body", "owner", "n"]
        )

    for batch in batches:
        for body, owner, count in zip(*(batch.column(i) for i in range(3))):
            trie.add(body.as_py(), owner.as_py(), count.as_py())
            while trie.size() > trie_bytes:
                yield from out(trie.take_heaviest())
    yield from out(trie.take_all())


def normal_text(text: str = "text") -> Column:
    """The text with each run of white space as one space; NULL as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_owners(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """One row per different text: (text_sha256, keep_id, group_size)."""
    schema = "body binary, owner bigint, n bigint"
    rows = docs.select(
        F.encode(normal_text(text), "UTF-8").alias("body"), F.col(doc_id).cast("bigint").alias("owner"), F.lit(1).cast("bigint").alias("n")
    )
    local = rows.mapInArrow(lambda batches: _merge(batches, trie_bytes), schema)
    merged = local.repartition(F.length("body"), F.xxhash64("body")).mapInArrow(lambda batches: _merge(batches, trie_bytes), schema)
    return (
        merged.select(F.sha2("body", 256).alias("text_sha256"), "owner", "n")
        .groupBy("text_sha256")
        .agg(F.min("owner").alias("keep_id"), F.sum("n").alias("group_size"))
    )


def mark_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: (doc id, keep_id, group_size, kept, text_sha256).  ``kept``
    is true for one document of each group of equal texts."""
    digests = (
        docs.select(F.col(doc_id).alias("_id"), F.sha2(F.encode(normal_text(text), "UTF-8"), 256).alias("text_sha256"))
        .groupBy("_id", "text_sha256")
        .agg(F.count(F.lit(1)).cast("int").alias("_rows"))
    )
    # Repeated rows are counted and then listed again, the first of them as the one that stays.
    return digests.join(text_owners(docs, doc_id, text), "text_sha256").select(
        F.col("_id").alias(doc_id),
        "keep_id",
        "group_size",
        F.explode(F.transform(F.sequence(F.lit(1), "_rows"), lambda i: (i == 1) & F.col("_id").eqNullSafe(F.col("keep_id")))).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that ``mark_copies`` keeps, with all their columns."""
    owners = text_owners(docs, doc_id, text).select(
        F.col("text_sha256").alias("digest"), F.coalesce(F.col("keep_id").cast("string"), F.lit("")).alias("key")
    )
    own = Numbered(docs)
    key = F.coalesce(F.col(own.name[doc_id]).cast("string"), F.lit(""))
    marked = own.table.withColumns({"digest": F.sha2(F.encode(normal_text(own.name[text]), "UTF-8"), 256), "key": key})
    same = Window.partitionBy("digest", "key").orderBy(F.xxhash64(*own.name.values()))
    kept = marked.join(owners, ["digest", "key"], "left_semi").withColumn("nth", F.row_number().over(same))
    return kept.where("nth = 1").select(*own.columns())


def exact_copies_query(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents of a folder."""
    return mark_copies(read_table(spark, folder, "documents"))
