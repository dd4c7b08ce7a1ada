"""The corpus pipeline keeps clean documents and applies every stage's decision."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, medium_dir, monkeypatch):
    monkeypatch.setenv("SURROGATE_KEY", "one key for both runs")
    docs = first = spark.read.parquet(f"{medium_dir}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        new = stage(spark, docs, medium_dir).checkpoint()
        assert new.columns == first.columns and new.schema.simpleString() == first.schema.simpleString()
        assert new.join(docs, "doc_id", "left_anti").count() == 0
        docs = new
        kept.append(docs.count())
    assert first.count() > kept[0] > kept[1] > kept[2] == kept[3] > 0.6 * first.count()
    assert docs.where(F.col("text").rlike(r"@mail\d")).count() == 0
    pieces = corpus_pipeline.pack(spark, docs, medium_dir)
    assert pieces.select("doc_id").distinct().count() == kept[3]
    result = corpus_pipeline.run(spark, medium_dir)
    assert result.count() == pieces.count()
    assert result.where(F.size("ids") != F.col("length")).count() == 0
