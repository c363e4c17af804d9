"""Near-duplicate texts with MinHash and banded locality-sensitive hashing.

Each text becomes its set of word shingles; ``bands * rows_per_band`` MinHash
values summarise the set, and texts sharing all values of one band become
candidate pairs.  With 20 bands of 5 rows a pair with Jaccard similarity 0.8 is
a candidate with probability 1 - (1 - 0.8^5)^20 > 0.999, while a pair at 0.5
is one with probability ~0.47 and at 0.3 with ~0.05, so buckets hold
genuinely similar texts rather than everything sharing one common shingle.
Candidates are checked with the exact Jaccard similarity of their shingle sets,
so every returned pair meets the threshold.

Each text's shingles are built within its own row.  Its MinHash values are projected
hash columns and per-text minima of a hash aggregation (generated code), and
candidates come from an equi-join on (band, signature).  Only texts in a candidate
pair have their shingle sets compared, for the exact check.  No Python runs per row.

A task holds the texts of its partition with all their MinHash values, so texts are
dealt over more partitions the more there are, and a task's memory does not grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.session import ensure_checkpoint_dir


#: Most texts that one task hashes, on average.
TEXTS_PER_TASK = 50_000


def words_of(text: Column) -> Column:
    """Lower-cased words of a text, split on (Unicode) white space."""
    return F.filter(F.split(F.lower(text), r"(?U)\s+"), lambda w: w != "")


def text_shingles(texts: DataFrame, size: int = 3) -> DataFrame:
    """``texts`` (with a column ``text``) of at least ``size`` words, and with ``shingles``:
    the distinct runs of ``size`` consecutive words of each."""
    words = texts.withColumn("_words", words_of(F.col("text"))).where(F.size("_words") >= size)
    starts = F.sequence(F.lit(1), F.size("_words") - (size - 1))
    runs = F.transform(starts, lambda i: F.concat_ws(" ", F.slice("_words", i, size)))
    return words.withColumn("shingles", F.array_distinct(runs)).drop("_words")


def minhash_columns(shingle: Column, count: int) -> list[Column]:
    """``count`` seeded 64-bit hashes of one shingle: the text is hashed once and
    each seeded hash re-hashes that 64-bit value, a few instructions in generated
    code."""
    base = F.xxhash64(shingle)
    return [F.xxhash64(F.lit(k), base).alias(f"_h{k}") for k in range(count)]


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def near_duplicate_pairs(
    texts: DataFrame,
    text_col: str,
    threshold: float = 0.8,
    bands: int = 20,
    rows_per_band: int = 5,
    shingle_size: int = 3,
) -> DataFrame:
    """Unordered pairs (text_a < text_b) of distinct texts whose shingle sets
    have Jaccard similarity >= ``threshold``: (text_a, text_b, similarity)."""
    ensure_checkpoint_dir(texts.sparkSession)
    given = texts.select(F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    # each distinct text gets a 128-bit content key, so joins and groupings move
    # two longs instead of whole texts
    key = F.struct(F.xxhash64("text"), F.xxhash64(F.lit("doc"), "text")).alias("doc")
    tasks = given.count() // TEXTS_PER_TASK + 1
    docs = given.distinct().select(key, "text").repartition(max(tasks, texts.sparkSession.sparkContext.defaultParallelism), "doc")
    sets = text_shingles(docs, shingle_size).checkpoint(eager=True)
    hashes = bands * rows_per_band
    # one row per (doc, shingle): the hashes are plain projected columns and the
    # per-doc minima a hash aggregation, both inside whole-stage code generation
    shingles = sets.select("doc", F.explode("shingles").alias("shingle"))
    per_shingle = shingles.select("doc", *minhash_columns(F.col("shingle"), hashes))
    signed = per_shingle.groupBy("doc").agg(*[F.min(f"_h{k}").alias(f"_m{k}") for k in range(hashes)])
    band_rows = F.array(
        *[
            F.struct(
                F.lit(b).alias("band"),
                F.xxhash64(*[F.col(f"_m{b * rows_per_band + r}") for r in range(rows_per_band)]).alias("sig"),
            )
            for b in range(bands)
        ]
    )
    banded = signed.select("doc", F.explode(band_rows).alias("_b")).select("doc", "_b.band", "_b.sig")
    a = banded.select(F.col("doc").alias("doc_a"), "band", "sig")
    b = banded.select(F.col("doc").alias("doc_b"), "band", "sig")
    candidates = a.join(b, on=["band", "sig"]).where(F.col("doc_a") < F.col("doc_b")).select("doc_a", "doc_b").distinct()
    sa = sets.select(F.col("doc").alias("doc_a"), F.col("text").alias("text_a"), F.col("shingles").alias("sh_a"))
    sb = sets.select(F.col("doc").alias("doc_b"), F.col("text").alias("text_b"), F.col("shingles").alias("sh_b"))
    pairs = candidates.join(sa, on="doc_a").join(sb, on="doc_b")
    ordered = F.when(F.col("text_a") < F.col("text_b"), F.struct("text_a", "text_b")).otherwise(
        F.struct(F.col("text_b").alias("text_a"), F.col("text_a").alias("text_b"))
    )
    scored = pairs.select(ordered.alias("_t"), jaccard(F.col("sh_a"), F.col("sh_b")).alias("similarity")).select(
        "_t.text_a", "_t.text_b", "similarity"
    )
    return scored.where(F.col("similarity") >= threshold)
