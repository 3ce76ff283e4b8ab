"""Packing: exact tokens, no overlaps or gaps, and few sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from quoteflow.llm.packing import pack, pack_documents, plan_packing
from tests.llm.rows import corpus, documents, odd_texts


def check_places(rows, capacity: int) -> int:
    """Every sequence is filled from 0 without gaps; returns the number of sequences."""
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(places)


def test_documents_round_trip(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    texts = [*odd_texts(), "a  b   c \n\n d\n  e   ", "   x", "x    ", "it's 12,5   wide", "tab\t tab \t x", *corpus(spark)["text"]]
    table = documents(spark, texts)
    text_of = dict(table.select("doc_id", "text").collect())
    rows = pack_documents(table, with_ids=True).collect()
    pieces = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == sum(len(p) for p in pieces[r.doc_id]) and r.piece == len(pieces[r.doc_id])
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4").tobytes())
        pieces[r.doc_id].append(r.ids)
    assert pieces.keys() == text_of.keys()
    for doc_id, parts in pieces.items():
        assert sum(parts, []) == [*tokenizer.encode(text_of[doc_id] or "", add_special_tokens=False).ids, 2]
        assert all(len(p) == 1024 for p in parts[1:])
    total = sum(r.length for r in rows)
    assert check_places(rows, 1024) <= 1.02 * total / 1024 + 1


def test_plan_is_as_good_as_placing_pieces_one_by_one():
    draw = random.Random(1)
    for _ in range(200):
        capacity = draw.choice([10, 33, 64])
        counts = Counter(min(capacity, int(draw.expovariate(4 / capacity)) + 1) for _ in range(draw.randint(0, 300)))
        free: list[int] = []
        for length in sorted(counts.elements(), reverse=True):
            fits = [f for f in free if f >= length]
            if fits:
                free.remove(min(fits))
            free.append((min(fits) if fits else capacity) - length)
        used = {s + i // each for _, a, b, each, s, _ in plan_packing(counts, capacity) for i in range(b - a)}
        assert used == set(range(len(free)))


def test_repeated_and_no_rows(spark):
    rows = [(None, 0, 3), (1, 0, 3), (1, 0, 3), (2, 0, 8), (2, 1, 1)]
    table = spark.createDataFrame(rows, "doc_id bigint, piece int, length bigint").repartition(3)
    packed = pack(table, 10).collect()
    assert check_places(packed, 10) == 2 and len(packed) == 5
    assert pack(table.limit(0), 10).count() == 0
