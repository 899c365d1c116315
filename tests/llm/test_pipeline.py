import corpus_pipeline
from paddock.session import save_rows


def test_stages_keep_the_columns_and_pack_everything(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = save_rows(stage(spark, docs, odd_dir))
        assert after.columns == docs.columns and 0.7 * before < after.count() <= docs.count(), name
        docs = after
    packed = corpus_pipeline.pack_documents(spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_without_labels_no_document_is_toxic(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    # "_spans" and "_toxicity" are the corpus's own columns
    docs = spark.createDataFrame([(1, "some text", 2, 0.9), (2, None, None, None)], "doc_id long, text string, _spans int, _toxicity double")
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 2
    assert sorted(map(tuple, corpus_pipeline.cut_repeated_passages(spark, docs, "").collect())) == [(1, "some text", 2, 0.9), (2, None, None, None)]


def test_toxic_documents_go_with_all_their_columns_kept(spark, tmp_path):
    # made-up insult in otherwise equal sentences
    rows = [(i, f"the day was long and {'zorkface' if i % 2 else 'sunny'} number{i}", i * 0.5) for i in range(60)]
    spark.createDataFrame([(i, 1, i % 2) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string, _toxicity double")
    assert sorted(map(tuple, corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect())) == rows[::2]
