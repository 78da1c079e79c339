"""The corpus pipeline on the odd rows: every stage keeps the table's columns and works on what the one before kept."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, odd_docs, odd_rows):
    docs = odd_docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, docs, "").collect(), docs.schema)
        assert kept.columns == odd_docs.columns, name
        assert {r["doc_id"] for r in kept.collect()} <= {r["doc_id"] for r in docs.collect()}
        docs = kept
    assert 0 < docs.select("text").distinct().count() < len(odd_rows)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() >= docs.count()


def test_documents_without_language_labels_stay(spark, odd_docs, odd_rows):
    unlabelled = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, "")
    assert kept.columns == odd_docs.columns
    assert sorted(r["text"] for r in kept.collect()) == sorted(r[1] for r in odd_rows if any(c.isalpha() for c in r[1] or ""))
