"""Recurring lines go, everything else stays."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from quoteflow.llm.line_templates import drop_recurring_lines
from tests.llm.rows import documents, odd_texts, prose


def test_templates_with_fields_are_dropped_but_copies_are_not(spark):
    draw = random.Random(8)
    names = prose(draw, 500)
    own = [[" ".join(prose(draw, 12)) for _ in range(4)] for _ in range(30)]
    texts = [
        "\n".join([*lines, f"Page {i} of {i * 3}", f"Written by the author {names[i]} for our readers", "", "All rights reserved."]) for i, lines in enumerate(own)
    ]
    copied = "\n".join(" ".join(prose(draw, 9)) for _ in range(5))
    table = documents(spark, texts + [copied] * 40 + [None, "", "\n\n"]).withColumn("line", F.lit(1)).withColumn("leaf", F.lit("x"))
    before = {r.doc_id: r.text for r in table.collect()}
    result = drop_recurring_lines(table)
    assert result.columns == [*table.columns, "n_dropped"]
    after = {r.doc_id: r for r in result.collect()}
    assert after.keys() == before.keys()
    assert after[0].text == before[0] and after[0].n_dropped == 0  # the first document keeps its lines
    for i, lines in enumerate(own[1:], 1):
        assert after[i * 7].text == "\n".join([*lines, ""]) and after[i * 7].n_dropped == 3
        assert after[i * 7].n_chars == len(after[i * 7].text)
    assert all(after[i * 7].text == before[i * 7] for i in range(30, 73))


def test_shared_blocks_are_dropped_but_edited_copies_are_not(spark):
    draw = random.Random(21)
    footer = [" ".join(prose(draw, 8)) for _ in range(10)]
    short = ["\n".join([*(" ".join(prose(draw, 10)) for _ in range(2)), *footer]) for _ in range(40)]
    base = [" ".join(prose(draw, 9)) for _ in range(30)]
    edited = []
    for i in range(60):
        lines = list(base)
        lines[draw.randrange(30)] = " ".join(prose(draw, 9))
        edited.append("\n".join(lines if i % 3 else base))
    after = {r.doc_id: r.n_dropped for r in drop_recurring_lines(documents(spark, short + edited)).collect()}
    assert [after[i * 7] for i in range(40)] == [0] + [10] * 39
    assert not any(after[i * 7] for i in range(40, 100))


def test_copies_do_not_shield_a_line_of_other_documents(spark):
    draw = random.Random(22)
    common = " ".join(prose(draw, 8))
    texts = ["\n".join([*(" ".join(prose(draw, 9)) for _ in range(4)), common]) for _ in range(31)]
    after = {r.doc_id: r for r in drop_recurring_lines(documents(spark, texts[:30] + texts[30:] * 70)).collect()}
    assert [after[i * 7].n_dropped for i in range(100)] == [0] + [1] * 99
    assert after[99 * 7].text == texts[30].removesuffix("\n" + common)


def test_lines_alike_only_at_the_start_and_rows_of_numbers_stay(spark):
    draw = random.Random(23)
    words = sorted(set(prose(draw, 400)))
    texts = [
        "\n".join([" ".join(prose(draw, 12)), f"There is a {words[2 * i]} {words[2 * i + 1]}", f"{i} | {i * 7 % 90} | {i * 11 % 90}", f"{i % 2}", f"Volume {i} of the series"])
        for i in range(40)
    ]
    after = {r.doc_id: r.text for r in drop_recurring_lines(documents(spark, texts)).collect()}
    assert [after[i * 7] for i in range(1, 40)] == [t.rpartition("\n")[0] for t in texts[1:]]


def test_odd_repeated_and_no_rows(spark):
    table = documents(spark, odd_texts())
    odd = table.union(table).union(table.withColumn("doc_id", F.lit(None).cast("bigint")))
    assert drop_recurring_lines(odd).count() == 3 * table.count()
    assert drop_recurring_lines(table.limit(0)).count() == 0
