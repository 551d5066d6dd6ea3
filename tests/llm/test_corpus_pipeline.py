import corpus_pipeline


def test_every_stage_keeps_the_columns(spark, tiny):
    from regstack.sources.tables import read_table

    docs = read_table(spark, tiny, "documents")
    last = corpus_pipeline.run(spark, tiny)
    assert {"doc_id", "source", "shard", "slot", "text"} <= set(last.columns)
    kept = {r.doc_id for r in last.select("doc_id").distinct().collect()}
    assert 0.3 * docs.count() < len(kept) < docs.count()
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality rules", "line dedup", "near duplicates", "decontamination", "mixing"]
    first = corpus_pipeline.STAGES[0][1](spark, docs, tiny)
    assert first.columns == docs.columns
