import os

import corpus_pipeline


def test_stages_keep_clean_documents(spark, medium):
    docs = spark.read.parquet(os.path.join(medium, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, medium)
        assert kept.columns == docs.columns
        assert 0.5 * docs.count() < kept.count() < 2 * docs.count()
        docs = kept.checkpoint()
    assert corpus_pipeline.run(spark, medium).count() > 0


def test_stages_with_odd_documents(spark, medium):
    text = "the house and the dog " * 20
    rows = [(i, f"{text}{i}", "en", f"s{i % 3}", 9, "x") for i in range(30)]
    rows += [(40, None, "en", None, None, ""), (41, "", None, "s1", 0, ""), (None, "the dog", None, None, 1, ""),
             (42, "the dog " * 50_000, "en", "s0", 9, "")] + rows[:5]
    schema = "doc_id long, text string, lang string, source string, n_chars int, fingerprint string"
    docs = spark.createDataFrame(rows, schema)
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            table = stage(spark, table, medium).checkpoint()
            assert table.columns == docs.columns
        tokens = corpus_pipeline.STAGES[-1][1](spark, table, medium)
        assert tokens.count() == table.count()
