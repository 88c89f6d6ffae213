import os

import corpus_pipeline


def test_stages_hand_on_documents_with_nulls_and_repeats(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    count = docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns, name
        assert 0 < out.count() < count, name
        count = out.count()
        docs = out
    encoded = corpus_pipeline.run(spark, folder)
    assert encoded.where("n_tokens != size(token_ids)").count() == 0
    assert encoded.select("doc_id").distinct().count() <= count
