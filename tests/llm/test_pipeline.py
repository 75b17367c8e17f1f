"""All stages of the corpus pipeline, on the odd tables and on empty ones."""

from __future__ import annotations

import tempfile

import corpus_pipeline
from eventlens.llm.jobs import read_table


def test_every_stage_narrows_the_documents(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    for name, stage in corpus_pipeline.STAGES:
        path = f"{tempfile.mkdtemp(prefix='stage-', dir='/tmp')}/{name}"
        stage(spark, docs, odd_dir).write.parquet(path)
        found = spark.read.parquet(path)
        before, after = ({r.doc_id for r in x.select("doc_id").collect()} for x in (docs, found))
        assert after <= before and found.count() == len(after) > 0
        if name == "tokens":
            assert after == before and found.where("not lossless or n_tokens = 0").isEmpty()
        else:
            assert found.columns == docs.columns and after < before
        if name == "exact_copies":
            assert found.select("text").distinct().count() == len(after)
        docs = found


def test_empty_tables(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="empty-", dir="/tmp")
    for name in ("documents", "benchmark"):
        read_table(spark, odd_dir, name).limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
