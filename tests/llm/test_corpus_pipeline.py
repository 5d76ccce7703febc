import corpus_pipeline


def test_stages_keep_clean_documents_and_their_columns(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left, columns = docs, docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, left, folder).checkpoint()
        assert kept.columns == columns
        assert 0.7 * left.count() < kept.count() <= left.count()
        assert kept.exceptAll(docs).isEmpty()
        left = kept
    packed = corpus_pipeline.pack(spark, left, folder)
    assert packed.select("doc_id").distinct().count() == left.count()
