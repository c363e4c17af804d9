"""Link documents that share most of their word n-grams, by a grouped prefix join.

A document counts as the set of its different n-grams of ``ngram`` words (a shorter
text is one n-gram).  Two documents link where the Jaccard similarity of their sets
reaches ``percent``; linked documents form components.

1. Documents with equal sets become one member, and members with equal size and
   equal prefix one group.  Under a common order of n-grams, two sets can only link
   if their prefixes, the first ``100 - percent`` percent, share an n-gram.  Frequent
   n-grams come last in that order, so common passages rarely enter a prefix.
2. Groups that share a prefix n-gram are candidates, if their sizes and the number of
   shared prefix n-grams allow the similarity at all.  Candidate groups are expanded to
   members, whose whole sets are compared exactly.
3. Members first meet one hub of their group or n-gram only, which already joins
   clusters of thousands of near copies.  Then every candidate pair that still lies
   in different components is compared, so no link that matters is missed, while
   pairs inside a component are never listed.

Edge cases: a text that is NULL or has no words has no n-grams and links with
nothing; NULL ids come after all others; repeated rows are copies of each other; an
empty table gives an empty result; other columns are ignored by ``link_copies`` and
kept by ``drop_near_copies``.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.texts import NOT_SPACE, Block, Numbered, blocks, mix, ngrams, read_table, words
from mercato.operators.graph import component_labels, settled
from mercato.session import ensure_checkpoint_dir, new_run_dir

log = logging.getLogger(__name__)

#: Bytes of text for each counter of n-grams, so that usual ones share theirs with few
#: others in a corpus of any size; and the most counters (one byte each), as powers of two.
_COUNTER_TEXT = 64
_MOST_COUNTERS_LOG2 = 26

#: N-grams that a task holds before it hands their counters on.
_HELD = 1 << 20

#: Pairs for which the text that they have in common travels once.
_SHARE = 500

#: Up to this many keys (a few MB) are sent to all tasks instead of shuffling texts.
_BROADCAST_ROWS = 100_000


def _sets(block: Block, ngram: int) -> Iterator[np.ndarray]:
    """The sorted n-gram hashes of each text of a block."""
    found = words(block, NOT_SPACE)
    every = ngrams(found.hashes, ngram)
    for first, last in zip(found.first[:-1], found.first[1:]):
        if last - first >= ngram:
            yield np.unique(every[first : last - ngram + 1])
        elif last > first:
            yield ngrams(found.hashes[first:last], int(last - first))
        else:
            yield every[:0]


def _frequency_levels(docs: DataFrame, ngram: int) -> np.ndarray:
    """A level for each counter: 0 for usual n-grams, more for frequent ones.  An n-gram's
    counter is given by its first bits."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(17, (size // _COUNTER_TEXT).bit_length()), _MOST_COUNTERS_LOG2)

    def packed(found: list[np.ndarray]) -> pa.RecordBatch:
        """One row for each 65,536 counters: the steps between those that were hit, in order."""
        hit = np.concatenate(found)
        hit.sort()
        part = (hit >> np.uint32(16)).astype(np.uint16)
        first = np.flatnonzero(np.append(len(part) > 0, part[1:] != part[:-1])[: len(part)])
        parts = part[first]
        low = np.split(hit.astype(np.uint16), first[1:]) if len(parts) else []
        rows = [pa.Codec("zstd", 1).compress(np.diff(x, prepend=np.uint16(0)).tobytes(), asbytes=True) for x in low]
        sizes = [len(x) for x in low]
        return pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), pa.array(sizes, pa.int64()), pa.array(rows, pa.binary())], ["part", "hits", "steps"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            for block in blocks(batch.column(0)):
                every = ngrams(words(block, NOT_SPACE).hashes, ngram)
                found.append((every >> np.uint64(64 - bits)).astype(np.uint32))
                held += len(every)
                if held > _HELD:
                    yield packed(found)
                    found, held = [], 0
        if found:
            yield packed(found)

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(1 << 16, np.int64)
        for hits, steps in zip(table.column("hits").to_pylist(), table.column("steps").to_pylist()):
            hit = np.cumsum(np.frombuffer(pa.Codec("zstd").decompress(steps, 2 * hits, asbytes=True), np.uint16), dtype=np.uint16)
            total += np.bincount(hit, minlength=1 << 16)
        levels = (4 * np.log2(np.maximum(total, 1))).astype(np.uint8)
        return pa.table({"part": table.column("part")[:1], "levels": pa.array([levels.tobytes()], pa.binary())})

    levels = np.zeros(1 << bits, np.uint8)
    counted = docs.select("text").mapInArrow(count, "part bigint, hits bigint, steps binary")
    for row in counted.groupBy("part").applyInArrow(add, "part bigint, levels binary").collect():
        levels[row["part"] << 16 : row["part"] + 1 << 16] = np.frombuffer(row["levels"], np.uint8)
    return levels - np.minimum(levels, np.uint8(np.median(levels)))


def _needed(n: Column, percent: int) -> Column:
    """N-grams that a set of ``n`` must share with any set it links with."""
    return F.floor((n * percent + 99) / 100)


def _members(docs: DataFrame, ngram: int, percent: int, levels: np.ndarray) -> DataFrame:
    """Each document's set size, set digest and prefix."""
    shift = np.uint64(65 - len(levels).bit_length())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, folds, prefixes = [], [], [], []
            for block in blocks(batch.column(2)):
                for own in _sets(block, ngram):
                    sizes.append(len(own))
                    sums.append(int(own.sum().astype(np.int64)))
                    folds.append(int(np.bitwise_xor.reduce(mix(own + np.uint64(77))).astype(np.int64)) if len(own) else 0)
                    order = np.argsort(levels[own >> shift], kind="stable")
                    length = len(own) - (len(own) * percent + 99) // 100 + 1 if len(own) else 0
                    prefixes.append(own[order[:length]].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(folds, pa.int64()), pa.array(prefixes, pa.list_(pa.int64()))],
                ["id", "text_hash", "n", "sum", "fold", "prefix"],
            )

    return docs.mapInArrow(read, "id bigint, text_hash bigint, n bigint, sum bigint, fold bigint, prefix array<bigint>")


def _small(keys: DataFrame) -> DataFrame:
    """Keys to join texts with, sent to all tasks if they are few."""
    keys, rows = settled(keys)
    return F.broadcast(keys) if rows <= _BROADCAST_ROWS else keys


def _linked(pairs: DataFrame, members: DataFrame, docs: DataFrame, ngram: int, percent: int) -> DataFrame:
    """The pairs (a, b) of members whose whole sets are similar enough.  All partners of a
    ``b`` come to its text, in shares, so that no pair carries two texts."""
    pairs, _ = settled(pairs)
    shares = pairs.groupBy("b").agg((F.count(F.lit(1)) / _SHARE + 1).cast("int").alias("shares"))
    partners = pairs.join(shares, "b").select(F.col("a").alias("member"), "b", F.pmod(F.xxhash64("a"), "shares").cast("int").alias("share"), F.lit(1).alias("turn"))
    centres = shares.select(F.col("b").alias("member"), "b", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), F.lit(0).alias("turn"))
    asked = _small(partners.union(centres).join(members.select("member", F.coalesce("id", F.lit(-1)).alias("id"), "text_hash"), "member"))
    texts = docs.withColumn("id", F.coalesce("id", F.lit(-1))).join(asked, ["id", "text_hash"]).select("b", "share", "turn", "member", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre = np.zeros(0, np.uint64)
        for batch in batches:
            good = np.zeros(batch.num_rows, bool)
            turns = batch.column(2).to_pylist()
            for row, own in enumerate(s for block in blocks(batch.column(4)) for s in _sets(block, ngram)):
                if turns[row]:
                    both = len(np.intersect1d(own, centre, assume_unique=True))
                    good[row] = 100 * both >= percent * (len(own) + len(centre) - both)
                else:
                    centre = own
            yield pa.RecordBatch.from_arrays([batch.column(3), batch.column(0)], ["a", "b"]).filter(pa.array(good))

    return texts.repartition("b", "share").sortWithinPartitions("b", "share", "turn").mapInArrow(compare, "a bigint, b bigint")


def link_copies(docs: DataFrame, ngram: int = 4, percent: int = 85, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: (doc id, n_shingles, component_id, text_hash).  The component
    id is the smallest document id that links reach."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = new_run_dir(spark, "near-copies")
    docs = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    _members(docs, ngram, percent, _frequency_levels(docs, ngram)).write.parquet(f"{folder}/documents")
    every = spark.read.parquet(f"{folder}/documents")

    # Members are documents with different sets; groups are members with equal size and prefix.
    group = F.xxhash64("n", "prefix").alias("group")
    members = (
        every.where("n > 0")
        .groupBy("sum", "fold", "n")
        .agg(F.min(F.struct(F.col("id").isNull(), "id", "text_hash", "prefix")).alias("least"))
        .select("sum", "fold", "n", "least.id", "least.text_hash", "least.prefix")
    )
    members.select(F.monotonically_increasing_id().alias("member"), group, "*").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    # Prefix n-grams that several groups share.
    groups = members.groupBy("group", "n").agg(F.min("member").alias("first"), F.min_by("prefix", "member").alias("prefix"))
    postings = groups.select("group", "n", F.posexplode("prefix").alias("place", "token"))
    shared = postings.groupBy("token").agg(F.count(F.lit(1)).alias("_groups")).where("_groups > 1").select("token")
    postings.join(shared, "token").write.parquet(f"{folder}/postings")
    postings = spark.read.parquet(f"{folder}/postings")
    firsts = members.groupBy("group").agg(F.min("member").alias("first"), F.count(F.lit(1)).alias("size"))

    inside = members.join(firsts.where("size > 1"), "group").where("member != first")
    links, _ = settled(_linked(inside.select(F.col("member").alias("a"), F.col("first").alias("b")), members, docs, ngram, percent))

    possible = F.least("n", "m") * 100 >= F.greatest("n", "m") * percent
    # Sets of sizes n and m must share so many prefix n-grams for enough in all.
    in_all = F.ceil((F.col("n") + F.col("m")) * percent / (100 + percent))
    least_shared = in_all - _needed(F.greatest("n", "m"), percent) + 1

    step, found, last = 0, None, None
    while True:
        labels = members.select("member", "group").join(
            component_labels(links).withColumnRenamed("node", "member"), "member", "left"
        ).withColumn("component", F.coalesce("component", "member"))
        labels, _ = settled(labels)
        reach = labels.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        placed = postings.join(reach, "group")
        # The component that holds most groups of an n-gram; its groups need not meet each other.
        whole = F.when(F.col("low") == F.col("high"), F.col("low"))
        main = (
            placed.groupBy("token", whole.alias("main"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .groupBy("token")
            .agg(F.sum("rows").alias("all"), F.max(F.struct(F.col("main").isNotNull().alias("one"), "rows", "main")).alias("top"))
            .select("token", "all", "top.main", F.when(F.col("top.one"), F.col("top.rows")).otherwise(0).alias("rows"))
            .where("rows < all")
        )
        open_ = placed.join(main, "token").withColumn("inner", F.coalesce((F.col("low") == F.col("high")) & (F.col("low") == F.col("main")), F.lit(False)))
        open_, _ = settled(open_.select("token", "group", "n", "place", "inner", "all"))
        rows, work = open_.agg(F.count(F.lit(1)), F.sum(F.when(~F.col("inner"), F.col("all").cast("double")))).first()
        log.info("near copies, step %d: %d open postings, %s candidate rows", step, rows, work)
        if not rows or step and (work <= 50 * rows or not found or 2 * work > last):
            break
        # An n-gram's hub is the group whose own prefix is most common, as the original of
        # many edited copies is.  Each group meets the hub with which it shares most.
        length = F.col("n") - _needed(F.col("n"), percent) + 1
        central = open_.groupBy("group", "n").agg(F.sum("all").alias("_met")).select("group", (F.col("_met") / length).alias("_central"))
        hub = open_.join(central, "group").groupBy("token").agg(F.max(F.struct("_central", "group", "n")).alias("hub"))
        near = open_.join(hub, "token").select("group", "n", F.col("hub.group").alias("hub"), F.col("hub.n").alias("m"))
        near = near.where((F.col("group") != F.col("hub")) & possible).groupBy("group", "n", "hub", "m").agg(F.count(F.lit(1)).alias("common"))
        near = near.where(2 * F.col("common") >= least_shared).groupBy("group").agg(F.max(F.struct("common", "hub")).alias("best"))
        meet = near.select("group", F.col("best.hub").alias("hub")).join(labels, "group").join(
            firsts.select(F.col("group").alias("hub"), "first"), "hub"
        )
        other = labels.select(F.col("member").alias("first"), F.col("component").alias("_component"))
        meet = meet.join(other, "first").where("component != _component").select(F.col("member").alias("a"), F.col("first").alias("b"))
        new, found = settled(_linked(meet, members, docs, ngram, percent))
        links, step, last = links.union(new), step + 1, work

    # All remaining candidates: groups that share an n-gram and do not lie in one component.
    # The first n-gram they share must leave enough others behind it in both sets.
    right = open_.where("not inner").select("token", F.col("group").alias("other"), F.col("n").alias("m"), F.col("place").alias("_place"))
    once = F.col("inner") | (F.col("group") < F.col("other"))
    early = (F.col("place") + in_all <= F.col("n")) & (F.col("_place") + in_all <= F.col("m"))
    met = open_.join(right, "token").where(once & possible & early)
    met = met.select("n", "m", F.least("group", "other").alias("group"), F.greatest("group", "other").alias("other")).distinct()
    met, _ = settled(met)
    prefixes = groups.select("group", "prefix")
    others = groups.select(F.col("group").alias("other"), F.col("prefix").alias("_prefix"))
    common = F.size(F.array_intersect("prefix", "_prefix"))
    candidates = met.join(prefixes, "group").join(others, "other").where(common >= least_shared).select("group", "other")
    split = reach.where("low != high").select("group", F.col("group").alias("other"))
    two = labels.select(F.col("group").alias("other"), F.col("member").alias("b"), F.col("component").alias("_component"))
    pairs = candidates.union(split).join(labels, "group").join(two, "other").where("component != _component")
    pairs = pairs.select(F.greatest("member", "b").alias("a"), F.least("member", "b").alias("b")).distinct()
    links = links.union(_linked(pairs, members, docs, ngram, percent))

    labels = members.select("member", "id", "sum", "fold", "n").join(
        component_labels(links).withColumnRenamed("node", "member"), "member", "left"
    ).withColumn("component", F.coalesce("component", "member"))
    least = labels.groupBy("component").agg(F.min("id").alias("component_id"))
    known = labels.join(least, "component").select("sum", "fold", "n", "component_id")
    return every.join(known, ["sum", "fold", "n"], "left").select(
        F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"), "text_hash"
    )


def drop_near_copies(docs: DataFrame, ngram: int = 4, percent: int = 85, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each component, the one with the smallest id, with all columns.
    Documents without words all stay."""
    linked = link_copies(docs, ngram, percent, doc_id, text).where("n_shingles > 0")
    linked = linked.withColumn("id_text", F.coalesce(F.col(doc_id).cast("string"), F.lit(""))).checkpoint(eager=True)
    # Several texts can carry the smallest id, and rows can repeat; one of them stays.
    stays = linked.where(F.col(doc_id).eqNullSafe(F.col("component_id"))).groupBy("component_id")
    stays = stays.agg(F.min(F.struct("id_text", "text_hash")).alias("stays")).select("stays.*")
    keys = linked.groupBy("id_text", "text_hash").agg(F.count(F.lit(1)).alias("copies"))
    gone = keys.join(stays, ["id_text", "text_hash"], "left_anti").select("id_text", "text_hash")
    repeated = _small(keys.where("copies > 1").join(stays, ["id_text", "text_hash"], "left_semi").select("id_text", "text_hash"))
    gone = _small(gone.union(repeated))
    own = Numbered(docs)
    id_text = F.coalesce(F.col(own.name[doc_id]).cast("string"), F.lit(""))
    marked = own.table.withColumns({"id_text": id_text, "text_hash": F.xxhash64(own.name[text])})
    single = marked.join(gone, ["id_text", "text_hash"], "left_anti").select(*own.columns())
    same = Window.partitionBy("id_text", "text_hash").orderBy(F.xxhash64(*own.name.values()))
    one = marked.join(repeated, ["id_text", "text_hash"], "left_semi").withColumn("nth", F.row_number().over(same)).where("nth = 1")
    return single.union(one.select(*own.columns()))


def near_copies_query(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near copies among all documents of a folder."""
    return link_copies(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "n_shingles", "component_id")
