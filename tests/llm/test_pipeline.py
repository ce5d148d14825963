"""The stages of the corpus pipeline on small documents."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, docs, odd, none):
    for rows in (docs, odd, none):
        for name, stage in corpus_pipeline.STAGES:
            after = stage(spark, rows, "")
            if name != "packing":
                assert after.schema.names == rows.schema.names, name
                assert after.count() <= rows.count()


def test_run(spark, docs, tmp_path):
    docs.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    kept = corpus_pipeline.near_dedup(spark, corpus_pipeline.exact_dedup(
        spark, corpus_pipeline.quality_rules(spark, docs, ""), ""), "")
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in kept.select("doc_id").collect()}
    assert packed.where("ids is null or length != length(ids) / 4").count() == 0
