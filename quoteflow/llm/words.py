"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Finding and hashing words byte by byte in Python costs more than everything that is
done with them. Here a batch of texts is one byte buffer: words are runs of word bytes,
and hashes of words and of runs of consecutive words are Rabin-Karp polynomials modulo
2**64, read off prefix sums. All separators are ASCII, so cutting at bytes never splits
a character. Empty and null texts have no words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; a longer text makes a slice of its own.
SLICE_BYTES = 1_000_000

#: Words of so many bytes get a digest: on long regular sequences, polynomials modulo a power of
#: two collide.
LONG_WORD = 64

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93


def _table(separators: list[range]) -> np.ndarray:
    inside = np.ones(256, dtype=bool)
    for r in separators:
        inside[r.start : r.stop] = False
    return inside


#: Word bytes when words are separated by white space: space and 0x09 to 0x0D.
SPACED = _table([range(0x20, 0x21), range(0x09, 0x0E)])
#: Word bytes when words are runs of letters and digits (upper case folded first) and
#: of characters beyond ASCII.
ALPHANUMERIC = _table([range(0x00, 0x30), range(0x3A, 0x61), range(0x7B, 0x80)])

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A") : ord("Z") + 1] += 32


class Words(NamedTuple):
    """Words of a batch: word ``i`` is ``data[start[i]:end[i]]``; text ``t`` has the words
    ``first[t]`` to ``first[t + 1] - 1`` and the bytes from ``offsets[t]``."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut ``texts`` into runs ``(from, to)`` of about ``max_bytes`` bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield at, to
        at = to


def find_words(texts: pa.Array, inside: np.ndarray = SPACED, fold_case: bool = True) -> Words:
    """Words of each text; with ``fold_case``, A to Z become lower case first."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if fold_case:
        data = _FOLD[data]
    word = inside[data]
    begins, stops = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    stops[:-1] &= ~word[1:]
    filled = offsets[1:] > offsets[:-1]  # a word never runs on into the next text
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[heads], stops[tails] = word[heads], word[tails]
    start = np.flatnonzero(begins)
    return Words(data, offsets, start, np.flatnonzero(stops) + 1, np.searchsorted(start, offsets))


def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base & 0xFFFFFFFFFFFFFFFF, dtype=np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of ``values`` over all 64 bits; equal values stay equal."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for each range, wherever it lies."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=sums[1:])
    inverse = pow(base, -1, 1 << 64)
    return mixed((sums[end] - sums[start]) * _powers(inverse, len(values) + 1)[start] + (end - start).astype(np.uint64))


def word_hashes(words: Words, most_bytes: int | None = None) -> np.ndarray:
    """A 64-bit hash of each word, or of its first bytes; equal words have equal hashes in
    every batch."""
    end = words.end if most_bytes is None else np.minimum(words.end, words.start + most_bytes)
    hashes = _range_hashes(words.data + np.uint64(1), words.start, end, _BYTE_BASE)
    for i in np.flatnonzero(end - words.start >= LONG_WORD):
        hashes[i] = _digest(words.data[words.start[i] : end[i]])
    return hashes


def _digest(values: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(values.tobytes(), digest_size=8).digest(), "little")


def sequence_digests(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit digest of all words of each text. Unlike a polynomial it is safe for sequences
    of any length."""
    return np.array([_digest(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)], dtype=np.uint64)


def window_hashes(hashes: np.ndarray, start: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Hash of the ``size`` consecutive words from each ``start``."""
    return _range_hashes(hashes, start, start + size, _WORD_BASE)


def window_starts(words: Words, size: int) -> np.ndarray:
    """Where a window of ``size`` words fits into its text."""
    at = np.arange(len(words.start))
    return at[at + size <= np.repeat(words.first[1:], words.counts())]
