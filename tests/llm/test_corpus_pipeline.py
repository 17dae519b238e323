"""The pipeline over the documents of the smallest input."""

import corpus_pipeline
from conftest import data_dir


def test_each_stage_works_on_what_the_one_before_kept(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        left = {r.doc_id for r in kept.select("doc_id").collect()}
        assert left < ids or name == "benchmark decontamination" and left <= ids
        docs, ids = kept.where(kept["doc_id"].isin(*left)), left
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == ids
