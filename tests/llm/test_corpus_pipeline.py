import os

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns, name
        assert 0.5 * docs.count() < kept.count() <= docs.count(), name
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert packed.select("doc_id").distinct().count() == docs.count()
    assert packed.filter("size(ids) <> length").isEmpty()


def test_pipeline_runs_on_an_empty_table(spark, data_dir, tmp_path):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
