"""The pipeline on the small tables: what each stage decides takes effect in the next."""

from __future__ import annotations

import corpus_pipeline
from encore.llm import jobs, simhash


def test_stages_follow_each_other(spark, small_dir):
    docs = jobs.table(spark, small_dir, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == columns, name
    kept = docs.count()
    assert 0 < kept < before
    found = simhash.near_duplicates(docs)
    assert found.select("component_id").distinct().count() == kept


def test_run_packs_what_is_left(spark, small_dir):
    pieces = corpus_pipeline.run(spark, small_dir)
    assert {"doc_id", "sequence_id", "offset"} <= {*pieces.columns} and pieces.count() > 0
