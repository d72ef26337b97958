"""The corpus pipeline on the smallest table set, with copies and odd rows added."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from recaudo.session import run_folder


@pytest.fixture(scope="module")
def root(spark, data_dir):
    """The smallest table set with a copy of every document under another id, and odd rows."""
    folder = run_folder(spark, "test-corpus")
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    kinds = dict(docs.dtypes)
    odd = spark.createDataFrame([(None, "some words without an id"), (10_000_000, None), (10_000_001, "")],
                                "doc_id long, text string")
    odd = odd.select(*[F.col(c) if c in odd.columns else F.lit(None).cast(kinds[c]).alias(c) for c in docs.columns])
    copies = docs.withColumn("doc_id", F.col("doc_id") + 1_000_000)
    docs.union(copies).union(odd).write.parquet(f"{folder}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_each_stage_takes_effect(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    sizes = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        after = stage(spark, docs, root)
        assert after.columns == docs.columns and after.dtypes == docs.dtypes
        after.write.parquet(path := f"{run_folder(spark, 'test-stage')}/{number}")
        before, docs = docs, spark.read.parquet(path)
        assert docs.select("doc_id").exceptAll(before.select("doc_id")).isEmpty()
        sizes.append(docs.count())
    assert sizes[1] <= sizes[0] / 2 + 2
    assert sizes[3] == sizes[2] < sizes[1]
    assert docs.where("text rlike '[a-z]@[a-z]+[.]com'").isEmpty()
    assert not docs.where("n_chars <> length(text)").count()


def test_whole_run(spark, root):
    pieces = corpus_pipeline.run(spark, root)
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").isEmpty()
    assert pieces.select("doc_id").distinct().count() > 10


def test_empty_table(spark, root, data_dir):
    folder = run_folder(spark, "test-empty")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_rows_without_an_id_or_with_the_same_are_judged_apart(spark, table, prose):
    folder = run_folder(spark, "test-ids")
    item = prose("item", 30, 5_000)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    clean = [(key, prose(f"clean{i}", 200, 5_000)) for i, key in enumerate([None, None, 7, 7, 8])]
    leaks = [(key, f"{prose(f'leak{i}', 90, 5_000)} {item}") for i, key in enumerate([None, 7])]
    left = corpus_pipeline.drop_contaminated(spark, table(clean + leaks), folder)
    assert sorted(r.text for r in left.collect()) == sorted(text for _, text in clean)
    copies = [(None, clean[0][1]), (9, clean[1][1]), (7, clean[4][1])]
    left = corpus_pipeline.drop_near_duplicates(spark, table(clean + copies), folder)
    want = [clean[0], (9, clean[1][1]), clean[2], clean[3], (7, clean[4][1])]
    assert sorted((r.text, r.doc_id) for r in left.collect()) == sorted((text, key) for key, text in want)


def test_a_column_named_score_is_kept_and_common_words_drop_nothing(spark, table, prose):
    folder = run_folder(spark, "test-score")
    docs = table([(i, prose(i, 60)) for i in range(20)]).withColumn("score", F.lit("own"))
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    word = prose(3, 60).split()[5]
    spark.createDataFrame([(1, word)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    left = corpus_pipeline.drop_contaminated(spark, corpus_pipeline.drop_toxic(spark, docs, folder), folder)
    assert left.columns == docs.columns and left.where("score = 'own'").count() == 20
