"""Stages of the corpus pipeline, also on rows whose ids repeat or are missing; all rows are made up."""

from __future__ import annotations

import corpus_pipeline
from cinelens.llm.storage import stored
from cinelens.llm.mixing import word_count
from made_up import make_docs, words
from pyspark.sql import functions as F


def keyed(docs):
    return stored(docs.withColumn("row_key", F.monotonically_increasing_id()), "test-documents")


def test_one_document_of_each_group_stays(spark, make_docs):
    a, b, c, d = (words(60, seed) for seed in range(4))
    docs = make_docs([a, a, b, b + " end", c, c, d, d, d, ""], ids=[7, 7, None, None, None, 5, 9, 2, 2, None])
    found = corpus_pipeline.drop_near_duplicates(spark, keyed(docs), "").collect()
    assert sorted((r.doc_id or 0, r.text.removesuffix(" end")) for r in found) == sorted([(7, a), (0, b), (5, c), (2, d), (0, "")])


def test_benchmark_copies_go_whatever_their_id(spark, make_docs, scratch):
    a, b = words(30, 1), words(30, 2)
    spark.createDataFrame([(1, a)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = make_docs([a, b, f"x {a}", b], ids=[None, None, 4, 4])
    found = corpus_pipeline.drop_benchmark_copies(spark, keyed(docs), scratch)
    assert found.columns == [*docs.columns, "row_key"] and [(r.doc_id, r.text) for r in found.orderBy("doc_id").collect()] == [(None, b), (4, b)]


def test_mixing_without_ids_meets_its_targets_and_keeps_columns(spark, make_docs):
    docs = make_docs([words(20, i) for i in range(300)], sources=["a"] * 200 + ["b"] * 80 + [None] * 20, ids=[None] * 300)
    for name in ("target", "rank", "source_size", "copy", "Copies", "draw", "expected"):
        docs = docs.withColumn(name, F.lit("own"))
    mixed = corpus_pipeline.mix_by_weight(spark, keyed(docs.drop("copies")), "")
    assert mixed.columns == docs.drop("copies").columns and mixed.where("target != 'own' or size != -1 or rank != 'own'").count() == 0
    taken = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(word_count("text")).alias("n")).collect()}
    # All words are shared 1 : 2 : 3, but no source is taken more than three times.
    for source, target in {"a": 1600, "b": 3200, None: 1200}.items():
        assert abs(taken[source] - target) <= 20


def test_rejected_documents_go(spark, make_docs, scratch):
    good, bad = [words(80, i) for i in range(60)], ["$$$ 1 !! " * 40 + str(i) for i in range(60)]
    docs = make_docs(good + bad)
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(0, 120, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = corpus_pipeline.keep_good_text(spark, docs, scratch)
    assert {r.text for r in found.collect()} == set(good) and set(docs.columns) <= set(found.columns)


def test_all_stages(spark, make_docs, scratch):
    texts = [words(80, i) for i in range(80)]
    make_docs([*texts, *texts[:10], f"{texts[20]} more"], ids=[*range(90), None], sources=["a", "b"] * 45 + [None]).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, 80, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("x", texts[30])], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch).orderBy("start").collect()
    ids = {r.doc_id for r in found}
    assert 30 not in ids and ids <= set(range(80)) and len(ids) > 40
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(len(found))]
