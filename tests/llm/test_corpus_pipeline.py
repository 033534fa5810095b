"""Stages of the corpus pipeline on documents with odd ids and columns."""

import corpus_pipeline
from tests.llm.helpers import documents

ITEM = " ".join(f"item{i}" for i in range(30))
CLEAN = " ".join(f"clean{i}" for i in range(30))


def test_only_texts_with_benchmark_items_go(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents(spark, [(None, "before " + ITEM), (None, CLEAN), (3, ITEM), (3, CLEAN), (4, None), (5, "")])
    left = corpus_pipeline.without_benchmark_items(spark, docs.selectExpr("*", "7 AS leaks", "8 AS size"), str(tmp_path))
    assert left.columns == [*docs.columns, "leaks", "size"]
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == [(0, CLEAN), (3, CLEAN), (4, ""), (5, "")]
    assert corpus_pipeline.without_benchmark_items(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_one_document_of_each_group_stays(spark, tmp_path):
    docs = documents(spark, [(2, ITEM), (1, ITEM), (1, ITEM), (3, CLEAN), (4, None)]).selectExpr("*", "7 AS least", "8 AS docs")
    left = corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 3, 4]
