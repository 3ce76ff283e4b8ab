"""Cleaning a corpus and packing it for training, stage by stage.

Each stage takes the documents that the one before kept and returns those it keeps, with
the same columns; the last one returns the packed pieces. Between stages the documents
are written as Parquet to the shared folder, so a lost executor never takes the work of an
earlier stage with it. A run that stopped starts again from the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteflow.llm.decontamination import decontaminate
from quoteflow.llm.line_templates import drop_recurring_lines
from quoteflow.llm.near_duplicates import drop_near_duplicates
from quoteflow.llm.packing import pack_documents
from quoteflow.llm.quality import drop_low_quality
from quoteflow.llm.tables import read_corpus, saved


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_low_quality(docs, read_corpus(spark, sf_dir, "labels"))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents."""
    return drop_recurring_lines(docs).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents, and benchmark passages from the others."""
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed into training sequences."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality", keep_good_documents),
    ("lines", drop_boilerplate_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents of ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
