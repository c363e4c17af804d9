"""Find benchmark items inside documents by a prefix-filtered set join.

A benchmark item is cut into windows of ``window`` consecutive words; a shorter
item is one window.  A document is contaminated where a whole window occurs in it.
A window counts as the set of its shingles of up to five words.  Since all of
them must occur, it is enough to join on the rarest one (the prefix of length one
under an order by frequency); the others never leave their task.  What the join
finds must fit into the document around that shingle (length and position), and is
then compared word by word.

Documents are read twice, to count how often the shingles of the items occur and
to find the rarest ones.  Both times a bitmap of fixed size tells tasks which
shingles can matter; an item set of any size stays in Spark tables, and a fuller
bitmap costs speed, not matches.

Edge cases: a NULL text has no words and matches nothing; an item without words
has no window; items with a NULL id mark words as hit but are not counted; rows
that share an item id count as one item; repeated documents are judged alike, each
with its own row; empty tables are fine; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.texts import ALNUM, Block, KeyFilter, Numbered, Words, blocks, ngrams, read_table, within, words
from mercato.session import ensure_checkpoint_dir

WINDOW = 10
SHINGLE = 5

#: Bits of the bitmap that tells tasks which shingles can matter.
_FILTER_LOG2 = 23


def _word_list(block: Block, found: Words, first: int, last: int) -> list[str]:
    lowered = block.data[found.starts[first] : found.ends[last - 1]].tobytes().lower()
    base = found.starts[first]
    return [lowered[found.starts[i] - base : found.ends[i] - base].decode() for i in range(first, last)]


def _windows(batches: Iterator[pa.RecordBatch], window: int, short_items: bool) -> Iterator[pa.RecordBatch]:
    """Windows of the items, with each shingle's hash in order."""
    for batch in batches:
        ids, bodies, hashes, sizes = [], [], [], []
        for block in blocks(batch.column(1)):
            found = words(block, ALNUM)
            for row in range(block.rows):
                first, last = found.first[row], found.first[row + 1]
                length = min(window, last - first)
                if not length or length < window and not short_items:
                    continue
                size = min(SHINGLE, length)
                shingles = ngrams(found.hashes[first:last], size).view(np.int64)
                body = _word_list(block, found, first, last)
                for at in range(last - first - length + 1):
                    ids.append(batch.column(0)[block.first + row].as_py())
                    bodies.append(body[at : at + length])
                    hashes.append(shingles[at : at + length - size + 1])
                    sizes.append(size)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids, batch.schema.field(0).type),
                pa.array(bodies, pa.list_(pa.string())),
                pa.array(hashes, pa.list_(pa.int64())),
                pa.array(sizes, pa.int32()),
            ],
            ["item_id", "body", "shingles", "size"],
        )


def _matching(found: Words, sizes: list[int], useful: KeyFilter) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of a block's shingles that can matter."""
    starts, hashes = [], []
    for size in sizes:
        at = within(found.first, size)
        if len(at):
            hashed = ngrams(found.hashes, size)[at]
            known = useful.may_hold(hashed)
            starts.append(at[known])
            hashes.append(hashed[known].view(np.int64))
    if not starts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(starts), np.concatenate(hashes)


def mark_contaminated(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", window: int = WINDOW, short_items: bool = True
) -> DataFrame:
    """Judge documents (``doc_id``, text) by items (item_id, text); those of fewer than
    ``window`` words only count with ``short_items``.

    Returns (doc id, n_words, n_hit, n_items, items_sha256, contaminated): words in
    the document, words inside any occurrence of a window, items with an occurring
    window, and the SHA-256 of their sorted ids."""
    ensure_checkpoint_dir(docs.sparkSession)
    item_type = items.schema["item_id"].dataType.simpleString()
    id_type = docs.schema[doc_id].dataType.simpleString()
    windows = (
        items.select("item_id", F.col("text").cast("string"))
        .mapInArrow(lambda b: _windows(b, window, short_items), f"item_id {item_type}, body array<string>, shingles array<bigint>, size int")
        .checkpoint(eager=True)
    )
    sizes = [r["size"] for r in windows.select("size").distinct().collect()]  # at most SHINGLE sizes
    shingles = windows.select(F.explode("shingles").alias("hash")).distinct()
    asked = KeyFilter(shingles, _FILTER_LOG2)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                hashes, counts = np.unique(_matching(words(block, ALNUM), sizes, asked)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(counts)], ["hash", "n"])

    counts = docs.select("text").mapInArrow(count, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))
    # A window with a shingle that no document has cannot occur, so an inner join is enough
    # once all shingles of the window are found.
    numbered = windows.select("item_id", "body", F.size("shingles").alias("all"), F.posexplode("shingles").alias("offset", "hash"))
    prefixes = (
        numbered.join(counts, "hash")
        .groupBy("item_id", "body", "all")
        .agg(F.min(F.struct("n", "hash", "offset")).alias("rarest"), F.countDistinct("offset").alias("present"))
        .where("present = all")
        .select("rarest.hash", "rarest.offset", "body", "item_id")
        .checkpoint(eager=True)
    )
    rare = KeyFilter(prefixes.select("hash"), _FILTER_LOG2)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, hits = np.zeros(batch.num_rows, np.int64), [[] for _ in range(batch.num_rows)]
            for block in blocks(batch.column(2)):
                found = words(block, ALNUM)
                totals[block.first : block.first + block.rows] = np.diff(found.first)
                at, hashes = _matching(found, sizes, rare)
                for word, hashed, row in zip(at, hashes, np.searchsorted(found.first, at, side="right") - 1):
                    low, high = max(found.first[row], word - window), min(found.first[row + 1], word + window)
                    near = _word_list(block, found, low, high)
                    hits[block.first + row].append(
                        {"hash": int(hashed), "at": int(word - found.first[row]), "before": int(word - low), "near": near}
                    )
            kind = pa.list_(pa.struct([("hash", pa.int64()), ("at", pa.int64()), ("before", pa.int32()), ("near", pa.list_(pa.string()))]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(totals), pa.array(hits, kind)], ["row", "id", "n_words", "hits"]
            )

    read = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("id"), "text").mapInArrow(
        find, f"row bigint, id {id_type}, n_words bigint, hits array<struct<hash:bigint,at:bigint,before:int,near:array<string>>>"
    )
    hit = read.select("row", "id", "n_words", F.explode_outer("hits").alias("hit"))
    # Documents without a hit stay in the join; their row number spreads them over the tasks.
    joined = hit.withColumn("hash", F.coalesce("hit.hash", "row")).join(prefixes, "hash", "left")
    fits = (F.col("hit.before") >= F.col("offset")) & (
        F.slice("hit.near", F.greatest(F.col("hit.before") - F.col("offset"), F.lit(0)) + 1, F.size("body")) == F.col("body")
    )
    start = F.col("hit.at") - F.col("offset")
    span = F.struct(start.alias("start"), (start + F.size("body")).alias("end"))
    grouped = joined.groupBy("row", "id", "n_words").agg(
        F.sort_array(F.collect_set(F.when(fits, span))).alias("spans"),
        F.sort_array(F.collect_set(F.when(fits, F.col("item_id").cast("string")))).alias("items"),
    )
    zero = F.struct(F.lit(0).cast("bigint").alias("hit"), F.lit(0).cast("bigint").alias("reach"))
    covered = F.aggregate(
        "spans",
        zero,
        lambda so, x: F.struct(
            (so["hit"] + F.greatest(x["end"] - F.greatest(x["start"], so["reach"]), F.lit(0))).alias("hit"),
            F.greatest(x["end"], so["reach"]).alias("reach"),
        ),
        lambda so: so["hit"],
    )
    return grouped.select(
        F.col("id").alias(doc_id),
        "n_words",
        covered.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW, short_items: bool = True) -> DataFrame:
    """The documents in which no window of an item occurs, with all their columns."""
    own = Numbered(docs)
    text = F.col(own.name["text"])
    marked = own.table.withColumn("digest", F.sha2(F.coalesce(text, F.lit("")), 256))
    judged = mark_contaminated(marked.select("digest", text.alias("text")), items, "digest", window, short_items)
    found = judged.where("contaminated").select("digest").distinct()
    return marked.join(found, "digest", "left_anti").select(*own.columns())


def decontamination_query(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of a folder hold passages of its benchmark."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return mark_contaminated(docs, read_table(spark, folder, "benchmark").select("item_id", "text"))
