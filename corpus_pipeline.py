"""Prepare a folder of documents for training a language model.

The stages run in order; each reads what the one before it kept:

1. ``language`` drops documents without a recognisable language.
2. ``exact_copies`` keeps one of each group of texts equal up to white space.
3. ``near_copies`` keeps one of each component of texts that share most word n-grams.
4. ``benchmark`` drops documents that hold passages of the benchmark items.
5. ``mix`` takes sources by weight, and adds to each document how many words are
   taken from it (more than it has where it is repeated).

Every stage's result is written to the shared folder and read again, so the loss of
an executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.llm import decontamination, exact_copies, language_id, mixing, near_copies
from mercato.llm.texts import read_table
from mercato.session import new_run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language of the labelled ones.  Texts that are NULL or have no
    letter go; without labelled documents no language is known and all go."""
    return language_id.keep_identified(docs, language_id.train(docs.where(language_id.learnable())))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, the one with the smallest id."""
    return exact_copies.drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each component of near copies, the one with the smallest id.
    Texts are near copies where 80% of their runs of five words agree."""
    return near_copies.drop_near_copies(docs, ngram=5, percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the folder's benchmark.  Items shorter than a
    passage are left out, as their few words also occur in unrelated texts."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), short_items=False)


def take_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which the mix takes words, with ``size``, ``source_size``,
    ``target`` and ``taken``."""
    return mixing.mix(docs).where("taken > 0")


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", keep_one_exact_copy),
    ("near_copies", keep_one_near_copy),
    ("benchmark", keep_uncontaminated),
    ("mix", take_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder.

    Each document is one row with its whole text.  The texts only have the weights of the
    mix once readers apply ``taken``: a text of ``size`` words counts ``taken / size``
    times, whole as often as it fits, and with its first words for the rest."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
