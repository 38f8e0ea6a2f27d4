"""The corpus pipeline from documents to token ids."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_drop_copies(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        docs = kept


def test_unlabelled_documents_stay(spark, sf0001):
    docs = spark.createDataFrame([(1, "Some text", None), (2, "été", None), (3, "12 - 3", None), (4, None, None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, sf0001).collect()} == {1, 2}


def test_run(spark, sf0001):
    coded = corpus_pipeline.run(spark, sf0001)
    assert coded.count() > 100 and coded.filter("n_tokens * 4 <> length(ids)").isEmpty()
