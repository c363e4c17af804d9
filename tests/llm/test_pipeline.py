"""The document pipeline, stage by stage, on the smallest tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from mercato.llm.texts import read_table


def test_stages_keep_columns_and_drop_only_rows(spark, sf001, tmp_path):
    docs = read_table(spark, sf001, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sf001).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        after = docs.count()
        assert 0.3 * before < after <= before, name
        assert docs.columns[: len(columns)] == columns
        before = after
    assert docs.columns == [*columns, "size", "source_size", "target", "taken"]
    assert docs.select("doc_id").distinct().count() == before


def test_run_over_rows_with_nulls_and_repeats(spark, odd_dir):
    assert os.path.isdir(odd_dir)
    docs = corpus_pipeline.run(spark, odd_dir)
    assert docs.where("text is null").count() == 0 < docs.count()


def test_stages_leave_columns_of_any_name_alone(spark, sf001):
    names = ["_id", "_key", "_nth", "_digest", "_draw", "_part", "_text_hash", "id", "own_0", "size", "group"]
    docs = read_table(spark, sf001, "documents").withColumns({n: F.concat(F.lit(n), "doc_id") for n in names})
    docs = docs.withColumnRenamed("group", "a.b")
    before = {r["doc_id"]: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, sf001)
        added = ["size", "source_size", "target", "taken"] if name == "mix" else []
        own = [c for c in docs.columns if c not in added]
        assert kept.columns == own + added, name
        for row in kept.collect():
            assert all(row[c] == before[row["doc_id"]][c] for c in own), name


def test_near_copies_share_80_percent_of_five_word_runs(spark):
    # Made-up texts of 200 words; the second has four words changed, far apart.  They share
    # 176 of 216 runs of five words (81.5%), but only 181 of 213 runs of four (84.98%).
    text = [f"w{i}" for i in range(200)]
    edited = [f"x{i}" if i in (40, 80, 120, 160) else w for i, w in enumerate(text)]
    other = [f"y{i}" for i in range(200)]
    rows = [(i, " ".join(words)) for i, words in enumerate([text, edited, other])]
    kept = corpus_pipeline.keep_one_near_copy(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2]


def test_short_benchmark_items_drop_nothing(spark, tmp_path):
    # Made-up benchmark: one item of one word, one of ten.
    passage = " ".join(f"w{i}" for i in range(10))
    spark.createDataFrame([(1, "river"), (2, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, "the river is wide"), (2, f"see {passage} there")], "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.keep_uncontaminated(spark, docs, str(tmp_path)).collect()] == [1]
