from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_hand_on_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    docs = docs.where("doc_id < 120").cache()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.dtypes == docs.dtypes, name
        assert kept.count() > 0
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert encoded.columns == ["place", "doc_id", "lang", "source", "ids"] and encoded.count() == docs.count()


def test_ids_keep_the_order_of_several_files(spark, tmp_path, monkeypatch):
    # Later files are larger, and Spark reads large files first.
    docs = spark.range(0, 400, 1, 4).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.lit("web").alias("source"),
                                            F.expr("array_join(transform(sequence(0, id), i -> hash(i, id)), ' ')").alias("text"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert [r.doc_id for r in spark.read.parquet(f"{tmp_path}/documents.parquet").collect()] != list(range(400))
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [r.doc_id for r in rows] == list(range(400))
    assert all(a.place < b.place for a, b in zip(rows, rows[1:]))


def test_report_of_what_each_stage_leaves(spark, odd, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{odd}/{table}.parquet").where("doc_id < 60").write.parquet(f"{tmp_path}/{table}.parquet")
    left = corpus_pipeline.cleaned_corpus_report(spark, str(tmp_path)).groupBy("step", "stage").agg(
        F.sum("documents").alias("documents"), F.sum("words").alias("words"), F.sum("tokens").alias("tokens")).orderBy("step").collect()
    assert [r.stage for r in left] == ["raw", "toxicity", "line dedup", "near copies", "source mix"]
    assert left[0].documents == spark.read.parquet(f"{tmp_path}/documents.parquet").count()
    assert all(a.documents >= b.documents and a.words >= b.words for a, b in zip(left[:3], left[1:4]))
    assert all(r.tokens >= r.words for r in left)
