"""Mix document sources to target weights, with a limit on repetition.

Sources share a total number of words by weight.  No source may be repeated more
than ``max_epochs`` times; what a limited source cannot take is shared again
among the others by weight, until no source is above its limit.  A source whose
target is 1.4 times its size gives all its documents once and 40% of its words
once more: its documents are put in a seeded random order and taken up to the
exact word, so one document at most is taken in part.

Everything runs in DataFrame functions.  Sources of any size are spread over
``SLICES`` ranges of the random order; only the range that holds the cut is sorted.

Edge cases: a NULL text has no words; a NULL source is a source of its own, last
in order; repeated rows that meet the cut share what is left of it evenly;
columns named like the results are replaced; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.llm.texts import Numbered, read_table
from mercato.operators.ranking import with_position
from mercato.session import ensure_checkpoint_dir

SLICES_LOG2 = 12


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """Adds ``target`` to a table of (source, source_size).  Weights repeat over the
    sources in order of name, NULL last; the sum of all sizes is shared."""
    ordered = with_position(sources, [F.col("source").asc_nulls_last()], "_place")
    weighted = ordered.withColumn(
        "_weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("_place") - 1, F.lit(len(weights))).cast("int") + 1)
    ).checkpoint(eager=True)
    limit = F.col("source_size") * max_epochs
    level = 0.0
    while True:
        # One row of sums per step; each step puts at least one more source at its limit.
        above = F.col("_weight") * F.lit(level) > limit
        total, taken, weight = weighted.agg(
            F.sum("source_size"), F.sum(F.when(above, limit).otherwise(0)), F.sum(F.when(above, 0).otherwise(F.col("_weight")))
        ).first()
        new_level = (total - taken) / weight if weight else level
        if new_level <= level:
            break
        level = new_level
    return weighted.select("source", "source_size", F.least(F.col("_weight") * F.lit(level), limit).cast("double").alias("target"))


def mix(
    docs: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    max_epochs: int = 3,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """The documents with ``size`` (words), ``source_size``, ``target`` (words wanted
    from the source) and ``taken``: the words that the mix takes from the document.
    It holds the text ``taken / size`` times: whole, and its first words for the rest."""
    ensure_checkpoint_dir(docs.sparkSession)
    own = Numbered(docs)
    doc_id, text, origin = own.name[doc_id], own.name[text], F.col(own.name[source])
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id).cast("string"), F.xxhash64(F.col(text))), 1)
    drawn = own.table.withColumns({"_draw": draw, "size": word_count(text)})
    rows = drawn.select(origin.alias("source"), "_draw", "size").checkpoint(eager=True)
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("_epochs", epochs).withColumn(
        "_rest", (F.round("target") - F.col("_epochs") * F.col("source_size")).cast("bigint")
    )

    def cut(counted: DataFrame, key: str, rest: str) -> DataFrame:
        """The row of each source in which the running total passes the rest."""
        order = Window.partitionBy("source").orderBy(key)
        running = counted.withColumn("_after", F.sum("_words").over(order)).withColumn("_left", F.col(rest) - F.col("_after") + F.col("_words"))
        return running.where((F.col("_left") >= 0) & (F.col("_after") > F.col(rest)))

    part = F.shiftright("_draw", 63 - SLICES_LOG2).alias("_slice")
    slices = rows.groupBy("source", part).agg(F.sum("size").alias("_words"))
    rest = sources.select(F.col("source").alias("_source"), "_rest")
    same = F.col("source").eqNullSafe(F.col("_source"))
    slices = cut(slices.join(rest, same).drop("_source"), "_slice", "_rest").select(
        F.col("source").alias("_source"), F.col("_slice").alias("_in"), F.col("_left").alias("_slice_rest")
    )
    near = rows.withColumn("_slice", part).join(slices, same & (F.col("_slice") == F.col("_in")))
    near = near.groupBy("source", "_draw", "_slice_rest").agg(F.sum("size").alias("_words"), F.count(F.lit(1)).alias("_rows"))
    cuts = cut(near, "_draw", "_slice_rest").select(
        F.col("source").alias("_source"), F.col("_draw").alias("_cut"), F.floor(F.col("_left") / F.col("_rows")).alias("_part")
    )
    plan = sources.join(cuts, same, "left").select(
        F.col("source").alias("_source"), "source_size", "target", "_epochs", "_cut", "_part"
    ).checkpoint(eager=True)
    more = F.when(F.col("_draw") < F.col("_cut"), F.col("size")).when(F.col("_draw") == F.col("_cut"), F.col("_part")).otherwise(0)
    return drawn.join(plan, origin.eqNullSafe(F.col("_source"))).select(
        *own.columns(but=("size", "source_size", "target", "taken")),
        "size",
        "source_size",
        "target",
        (F.col("_epochs") * F.col("size") + more).cast("bigint").alias("taken"),
    )


def source_mix_query(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document of a folder."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return mix(docs).select("doc_id", "size", "source_size", "target", "taken")
