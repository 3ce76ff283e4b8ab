"""Quality and toxicity on documents held out from learning."""

from __future__ import annotations

from pyspark.sql import functions as F

from quoteflow.llm import queries
from quoteflow.llm.quality import drop_low_quality, fit_quality, quality_score
from quoteflow.llm.toxicity import fit_toxicity, toxicity
from tests.conftest import tables_dir
from tests.llm.rows import documents, odd_texts


def accuracy(rows) -> float:
    return sum(bool(a) == bool(b) for a, b in rows) / len(rows)


def test_held_out_accuracy(spark):
    folder = tables_dir("sf0.1")
    labels = spark.read.parquet(folder + "/labels.parquet")
    quality = queries.score_quality(spark, folder).filter("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert len(quality) > 1000 and accuracy(quality) > 0.97
    scored = queries.score_toxicity(spark, folder).filter("held_out").withColumnRenamed("toxic", "found").join(labels, "doc_id").select("found", "toxic").collect()
    assert accuracy(scored) > 0.98


def test_odd_texts_and_labels(spark):
    table = documents(spark, odd_texts())
    ids = [r[0] for r in table.select("doc_id").collect()]
    labels = spark.createDataFrame([(d, i % 2 if i % 5 else None, i % 3 // 2) for i, d in enumerate(ids)] + [(None, 1, 1), (-1, 0, 1)], "doc_id bigint, quality int, toxic int")
    for known in (labels, labels.filter("quality = 1"), labels.limit(0)):
        scores = [r[0] for r in table.select(quality_score(F.col("text"), fit_quality(table, known))).collect()]
        assert len(scores) == len(ids) and all(0 <= s <= 1 for s in scores)
        chain = fit_toxicity(table, known, ["quality", "toxic"])
        found = table.select(toxicity(F.col("text"), chain).alias("p")).select("p.*").collect()
        assert len(found) == len(ids) and all(0 <= p <= 1 for r in found for p in r)
    assert drop_low_quality(table, labels.filter("quality = 1")).count() == len(ids)
    assert drop_low_quality(table.limit(0), labels).columns == table.columns
