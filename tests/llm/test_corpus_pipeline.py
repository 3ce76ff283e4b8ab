"""The corpus pipeline on small tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.conftest import tables_dir
from tests.llm.rows import documents, odd_texts
from tests.llm.test_packing import check_places


def test_stages_keep_columns_and_take_effect(spark):
    folder = tables_dir("sf0.01")
    docs = before = spark.read.parquet(folder + "/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, folder))
        assert docs.columns == before.columns, name
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] == sizes[2] > sizes[3] > sizes[4] > 0.5 * sizes[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert check_places(packed, 1024) and {r.doc_id for r in packed} == {r.doc_id for r in docs.select("doc_id").collect()}


@pytest.mark.parametrize("texts", [[None, "", "  ", *odd_texts()], []])
def test_run_on_null_texts_and_on_empty_tables(spark, tmp_path, texts):
    """Made-up documents; only some have labels."""
    table = documents(spark, texts)
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(r.doc_id, r.doc_id % 2, 0) for r in table.limit(20).collect()], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("a", None), ("b", texts[-1])] if texts else [], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} <= {r.doc_id for r in table.select("doc_id").collect()} and bool(packed) == bool(texts)
    assert not packed or check_places(packed, 1024)
