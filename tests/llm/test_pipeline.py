"""The stages in a row, on the small tables and on odd made-up rows."""

from __future__ import annotations

import corpus_pipeline
from pyrolake.llm import decontaminate, simhash
from tests.conftest import data_dir


def test_each_stage_narrows_the_documents(spark, tmp_dir):
    base = data_dir("sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, base).write.parquet(f"{tmp_dir}/{name}")
        docs = spark.read.parquet(f"{tmp_dir}/{name}")
        assert docs.columns == columns
        now = docs.count()
        assert 0.5 * before < now <= before
        before = now
    pieces = corpus_pipeline.pack_sequences(spark, docs, base)
    assert pieces.select("doc_id").distinct().count() == before


def test_rows_without_text_or_id(spark):
    base = data_dir("sf0.001")
    rows = [(None, None, None), (None, "Plain words of a text.", "x"), (1, None, None), (2, "", ""),
            (3, "Plain words of a text.", "y"), (3, "Plain words of a text.", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep string")
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, docs, base).collect()
        stage(spark, docs.limit(0), base).collect()


def test_near_duplicates_are_joined_without_broadcast(spark, monkeypatch):
    plans, real = [], simhash.component_stars

    def stars(edges):
        plans.append(edges._jdf.queryExecution().executedPlan().toString())
        return real(edges)

    monkeypatch.setattr(simhash, "component_stars", stars)
    docs = spark.createDataFrame([(1, "one text"), (2, "one text"), (3, "another")], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == [1, 3]
    assert len(plans) == 1 and "Broadcast" not in plans[0]


def test_leak_search_counts_words_in_all_documents(spark, monkeypatch):
    counted, real = [], decontaminate.document_frequencies

    def frequencies(docs, groups):
        counted.append(docs.count())
        return real(docs, groups)

    monkeypatch.setattr(decontaminate, "document_frequencies", frequencies)
    docs = spark.range(500).selectExpr("id AS doc_id", "'some text' AS text")
    assert corpus_pipeline.drop_benchmark_leaks(spark, docs, data_dir("sf0.001")).count() == 500
    assert counted == [500]
