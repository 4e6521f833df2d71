"""The whole corpus pipeline on the small tables."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_gives_token_ids_in_training_order(spark, small_dir, monkeypatch):
    order = []

    def watched(name, stage):
        def run(spark, docs, data_dir):
            done = stage(spark, docs, data_dir)
            assert name == "token ids" or done.columns == docs.columns
            if name == "source mixture":
                order.extend(r.doc_id for r in done.select("doc_id").collect())
            return done
        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*stage) for stage in corpus_pipeline.STAGES])
    encoded = corpus_pipeline.run(spark, small_dir).orderBy("position").collect()
    assert [r.doc_id for r in encoded] == order and all(r.n_tokens == len(r.ids) for r in encoded)
