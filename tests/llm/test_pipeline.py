import corpus_pipeline


def test_every_stage_takes_effect(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, small_dir), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        kept.append(docs.count())
    assert kept[0] > kept[1] > kept[2] == kept[3]
    assert not docs.where("text rlike 'token = \"[0-9a-f]{16}'").count()
    packed = corpus_pipeline.pack(spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
