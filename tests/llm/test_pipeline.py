"""The corpus pipeline over the smallest tables and over odd ones."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_stage_keeps_columns_and_only_known_documents(spark, data_dir, folder, tmp_path):
    root = f"{data_dir}/{folder}"
    docs = source = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, root).write.parquet(f"{tmp_path}/{number}")
        after = spark.read.parquet(f"{tmp_path}/{number}")
        assert after.columns[: len(source.columns)] == source.columns
        assert after.join(docs, "doc_id", "left_anti").count() == 0 < after.count()
        docs = after


def test_no_documents_give_no_documents(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    assert [stage(spark, docs, root).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5
