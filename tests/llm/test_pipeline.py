import os

import pytest
from cases import ODD, documents, prose

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_columns_and_apply_decisions(spark, tmp_path):
    docs = documents(spark, [*ODD, *[prose(i, 80) + f" write to a{i}@b.org" for i in range(20, 60)]], None)
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, "")
        path = os.path.join(tmp_path, name)
        result.write.parquet(path)
        before, docs = docs, spark.read.parquet(path)
        if name != "packing":
            assert docs.columns == before.columns
    assert docs.where("doc_id < 8 and doc_id <> 6").count() == 0
    assert docs.where("doc_id >= 20 or doc_id = 6").count() > 40


def test_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
