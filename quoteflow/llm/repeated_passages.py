"""Removing passages that an earlier document already has.

Every window of ``WINDOW_WORDS`` consecutive words has a Rabin-Karp hash. A window that
also starts in a document with a smaller ``doc_id`` is removed; windows that follow each
other merge into one interval. Hashing is cheap but shuffling a hash for every word of a
corpus isn't, so only windows that can be repeated are counted: a window's *anchor* is
the smallest hash among the short runs inside it, equal windows have equal anchors, and
neighbouring windows mostly share theirs. Windows whose anchor occurs in one document
only are unique. Exact copies are settled beforehand by a hash of the whole document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.tables import saved
from quoteflow.llm.words import find_words, sequence_digests, slices, window_hashes, window_starts, word_hashes

WINDOW_WORDS = 50
ANCHOR_WORDS = 16


def _smallest_in(values: np.ndarray, span: int) -> np.ndarray:
    """Minimum of each ``span`` consecutive values."""
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _windows(texts: pa.Array, size: int):
    """Slices of ``texts`` with their words and the start, hash and anchor of each window."""
    run = min(ANCHOR_WORDS, size)
    for a, b in slices(texts):
        words = find_words(texts[a:b], fold_case=False)
        hashes = word_hashes(words)
        starts = window_starts(words, size)
        runs = window_hashes(hashes, np.arange(max(0, len(hashes) - run + 1)), run)
        anchors = _smallest_in(runs, size - run + 1)[starts] if len(starts) else runs[:0]
        yield words, hashes, starts, window_hashes(hashes, starts, size), anchors


def _lists(values: np.ndarray, counts: np.ndarray, kind=None) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), pa.array(values, kind))


def _marks(size: int):
    @F.arrow_udf("struct<n_words: bigint, whole: bigint, anchors: array<bigint>>")
    def marks(texts: pa.Array) -> pa.Array:
        parts = []
        for words, hashes, starts, _, anchors in _windows(texts, size):
            whole = sequence_digests(hashes, words.first)
            text_of = words.text_of()[starts]
            new = np.ones(len(anchors), dtype=bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (text_of[1:] != text_of[:-1])
            kept = np.bincount(text_of[new], minlength=len(whole))
            parts.append(pa.StructArray.from_arrays(
                [pa.array(words.counts(), pa.int64()), pa.array(whole.view(np.int64)), _lists(anchors[new].view(np.int64), kept)],
                ["n_words", "whole", "anchors"],
            ))
        return pa.concat_arrays(parts)

    return marks


def _windows_at(size: int):
    @F.arrow_udf("array<struct<start: int, window: bigint>>")
    def windows_at(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        parts, done = [], 0
        for words, _, starts, windows, anchors in _windows(texts, size):
            n = len(words.first) - 1
            lists = wanted[done : done + n]
            done += n
            of_text, first = words.text_of()[starts], words.first
            bounds = np.searchsorted(of_text, np.arange(n + 1))
            chosen = np.zeros(len(starts), dtype=bool)
            for t in range(n):
                a, b = bounds[t], bounds[t + 1]
                chosen[a:b] = np.isin(anchors[a:b], lists[t].values.to_numpy().view(np.uint64))
            rows = pa.StructArray.from_arrays(
                [pa.array((starts - first[:-1][of_text])[chosen], pa.int32()), pa.array(windows[chosen].view(np.int64))], ["start", "window"]
            )
            parts.append(_lists(rows, np.bincount(of_text[chosen], minlength=n)))
        return pa.concat_arrays(parts)

    return windows_at


def _keep(size: int):
    """Kept words of a text, without the words covered by windows at the given starts."""

    @F.arrow_udf("struct<n_removed: bigint, kept_text: string>")
    def keep(texts: pa.Array, starts: pa.Array, copies: pa.Array) -> pa.Array:
        removed, kept = [], []
        for text, at, copy in zip(texts, starts, copies, strict=True):
            words = (text.as_py() or "").encode().split()  # splits at ASCII white space only
            if copy.as_py():
                removed.append(len(words))
                words = []
            elif at.is_valid:
                change = np.zeros(len(words) + 1, dtype=np.int64)
                first = np.unique(at.values.to_numpy())
                change[first] += 1
                np.subtract.at(change, first + size, 1)
                stays = np.cumsum(change[:-1]) == 0
                removed.append(int(len(words) - stays.sum()))
                words = [words[i] for i in np.flatnonzero(stays)]
            else:
                removed.append(0)
            kept.append(b" ".join(words).decode())
        return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["n_removed", "kept_text"])

    return keep


def remove_repeated_passages(documents: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Per document ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the kept words
    joined by single spaces.

    ``doc_id`` should be unique; equal rows are judged alike. Null texts have no words, and
    texts shorter than a window or without ``doc_id`` keep all of theirs.
    """
    texts = documents.select("doc_id", "text")
    marks = saved(texts.filter("doc_id is not null").select("doc_id", _marks(size)("text").alias("m")).select("doc_id", "m.*"))
    long_enough = marks.filter(F.col("n_words") >= size)
    first_copies = long_enough.groupBy("whole", "n_words").agg(F.min("doc_id").alias("first"))
    judged = long_enough.join(first_copies, ["whole", "n_words"])
    anchors = saved(judged.filter("doc_id = first").select("doc_id", F.explode("anchors").alias("anchor")).distinct())
    repeated = anchors.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).filter("a < b").select("anchor")
    wanted = anchors.join(repeated, "anchor").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    windows = saved(texts.join(wanted, "doc_id").select("doc_id", F.explode(_windows_at(size)("text", "anchors")).alias("w")).select("doc_id", "w.*"))
    # Saved, so that Spark can split the join at a window that very many documents have.
    first_seen = saved(windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last"))
    covered = windows.join(first_seen, "window").filter("doc_id > first").groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.lit(False).alias("copy"))
    copies = judged.filter("doc_id > first").select("doc_id", F.lit(None).cast("array<int>").alias("starts"), F.lit(True).alias("copy")).distinct()
    result = texts.join(covered.union(copies), "doc_id", "left").withColumn("k", _keep(size)("text", "starts", "copy"))
    n_kept = F.when(F.col("k.kept_text") == "", 0).otherwise(F.length("k.kept_text") - F.length(F.replace("k.kept_text", F.lit(" "))) + 1)
    return result.select("doc_id", (n_kept + F.col("k.n_removed")).cast("bigint").alias("n_words"), "k.n_removed", "k.kept_text")
