"""Made-up documents for the tests: odd texts, copies, near copies and shared passages."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tests.conftest import tables_dir

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(draw: random.Random, n: int) -> list[str]:
    return ["".join(draw.choice("aeioustrnlé") for _ in range(draw.randint(1, 6))) for _ in range(n)]


def odd_texts() -> list[str | None]:
    """Made-up texts: null, empty, white space of all kinds, very long, copies and shared parts."""
    draw = random.Random(5)
    passage, base = prose(draw, 120), prose(draw, 300)
    texts: list[str | None] = [None, "", " \n\t ", "Word", "two\x0bwords", "a\xa0b c\x1cd", "x " * 70, " ".join(prose(draw, 30_000))]
    for _ in range(12):
        texts.append(" ".join(prose(draw, 60) + passage[draw.randint(0, 40) :] + prose(draw, 20)))
        near = list(base)
        for _ in range(draw.choice([0, 1, 3, 6, 9, 15])):
            near[draw.randrange(len(near))] = "changed" + str(draw.random())
        texts.append("  ".join(near) if draw.random() < 0.5 else "\n".join(near).upper())
    texts += [texts[9], texts[9], texts[10], " ".join(base[:49]), " ".join(base[:50]), " ".join(base[100:151])]
    draw.shuffle(texts)
    return texts


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """A documents table in which ids don't follow the order of rows."""
    rows = [((i * 7) % 1009, t, "en", None, len(t) if t is not None else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5)


def corpus(spark: SparkSession) -> pd.DataFrame:
    """The smallest given documents."""
    return spark.read.parquet(tables_dir("sf0.001") + "/documents.parquet").toPandas()
