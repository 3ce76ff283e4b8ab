"""Packing tokenised documents into training sequences of a fixed length.

The packing is planned on the histogram of piece lengths, which has at most as many
entries as a sequence has tokens, whatever the size of the corpus: best-fit places
whole counts of equal pieces at once, longest first. The plan says, for each length,
which ranks go to which sequence and offset. The pieces then get a rank among those of
their length and look up their place.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.llm.tables import saved
from quoteflow.llm.words import slices

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
#: Pieces ranked together; more pieces of one length are ranked in several groups.
RANKED_TOGETHER = 20_000
#: Known words that a task keeps with their tokens.
REMEMBERED_WORDS = 400_000

#: How the byte-level vocabulary splits text before merging byte pairs.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space inside a run of white space does not start a token of its own.
_INNER_SPACE = re.compile(r"\s \s|\s \Z")


class TextEncoder:
    """Byte-level BPE token ids, as little-endian unsigned 32-bit integers.

    A token never holds a space after another character, so words are encoded one by one
    and remembered: most words of a corpus are repetitions.
    """

    def __init__(self, ranks: str):
        import tiktoken

        with open(ranks, "rb") as file:
            merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self._encode = tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=merges, special_tokens={}).encode_ordinary
        self._known: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self._encode(text), dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if _INNER_SPACE.search(text):
            return self._ids(text)
        first, *words = text.split(" ")
        known = self._known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self._ids(" " + word)
        return b"".join(chain((self._ids(first),), map(known.__getitem__, words)))


def token_pieces(text: Column, ranks: str, most: int = SEQUENCE_TOKENS, with_ids: bool = False) -> Column:
    """The pieces of a document: its token ids, then the end token, cut only where they
    exceed ``most`` tokens; the first piece takes the remainder.

    An array of (piece, start, length, ids_crc32) and, if asked for, the ids. Null counts
    as empty: one piece that holds the end token.
    """
    fields = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())] + [("ids", pa.list_(pa.int32()))] * with_ids
    ddl = "piece: int, start: bigint, length: bigint, ids_crc32: bigint" + ", ids: array<int>" * with_ids
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    @F.arrow_udf(f"array<struct<{ddl}>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TextEncoder(ranks)
        for texts in (batch[a:b] for batch in batches for a, b in slices(batch)):  # token ids take more room than text
            documents = []
            for x in texts:
                ids = encoder.encode(x.as_py() or "") + end
                total = len(ids) // 4
                bounds = [0, *range((total - 1) % most + 1, total + 1, most)]
                documents.append([
                    dict(piece=i, start=a, length=b - a, ids_crc32=zlib.crc32(ids[4 * a : 4 * b])) | (dict(ids=np.frombuffer(ids[4 * a : 4 * b], dtype="<i4")) if with_ids else {})
                    for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))
                ])
            yield pa.array(documents, pa.list_(pa.struct(fields)))

    return cut(text)


def plan_packing(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit over counts, longest pieces first.

    Rows (length, from_rank, to_rank, per_sequence, sequence, offset): pieces of that length
    with these ranks fill sequences from ``sequence`` on, ``per_sequence`` to each, from
    ``offset``.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs (first sequence, number) of equally filled ones
    sequences, plan = 0, []

    def place(length: int, rank: int, free: int, first: int, number: int, each: int) -> int:
        plan.append((length, rank, rank + number * each, each, first, capacity - free))
        room.setdefault(free - each * length, []).append((first, number))
        return number * each

    for length in sorted(histogram, reverse=True):
        rank, total = 0, histogram[length]
        while rank < total:
            free = min((f for f, runs in room.items() if f >= length and runs), default=None)
            if free is None:
                free = capacity
                first, number = sequences, -(-(total - rank) // (capacity // length))
                sequences += number
            else:
                first, number = room[free].pop()
            each = free // length
            filled = min(number, (total - rank) // each)
            if filled:
                rank += place(length, rank, free, first, filled, each)
            if filled < number and rank < total:
                rank += place(length, rank, free, first + filled, 1, total - rank)
                filled += 1
            if filled < number:
                room.setdefault(free, []).append((first + filled, number - filled))
    return plan


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every row of ``pieces`` a ``sequence_id`` and an ``offset`` by its ``length``.

    Rows need ``length`` from 1 to ``capacity``, ``doc_id`` and ``piece``; other columns stay.
    Sequences are filled from 0 without gaps. Repeated rows are packed each; an empty table
    gives an empty one.
    """
    spark = pieces.sparkSession
    groups = max(1, pieces.count() // RANKED_TOGETHER)
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    counts = saved(grouped.groupBy("length", "_group").count())
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    histogram = {r["length"]: r["total"] for r in counts.groupBy("length").agg(F.sum("count").alias("total")).collect()}  # one row for each length
    plan = spark.createDataFrame(
        plan_packing(histogram, capacity),
        "length bigint, _from bigint, _to bigint, _each bigint, _sequence bigint, _offset bigint",
    )
    order = [c for c in ("doc_id", "piece", "start", "ids_crc32") if c in pieces.columns]
    within = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*order)) - 1
    ranked = grouped.withColumn("_within", within).join(offsets, ["length", "_group"]).withColumn("_rank", F.col("_before") + F.col("_within"))
    here = F.col("_rank") - F.col("_from")
    placed = ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"]) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
    return placed.select(
        *(ranked[c] for c in pieces.columns),
        (F.col("_sequence") + F.floor(here / F.col("_each"))).cast("bigint").alias("sequence_id"),
        (F.col("_offset") + here % F.col("_each") * ranked["length"]).cast("bigint").alias("offset"),
    )


def pack_documents(documents: DataFrame, ranks: str | None = None, with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts and pack them: a row per piece with its place.

    ``ranks`` is the path of the vocabulary's merge ranks, by default the one in the folder
    that ``TOKENIZER_DIR`` names.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    cut = documents.select("doc_id", F.explode(token_pieces(F.col("text"), ranks, with_ids=with_ids)).alias("p"))
    return pack(saved(cut.select("doc_id", "p.*")))
