"""Finding and removing benchmark passages in training texts.

The benchmark's items, as sequences of normalised words, go into one generalised suffix
automaton: it recognises every run of words that occurs in some item. A training text is
streamed through it word by word while it tracks the longest run that ends here. Runs of
``WINDOW_WORDS`` or more, and whole items that are shorter, are hits.

A large benchmark is divided into parts with an automaton each. The texts pass one after the
other, and every part adds its hits to those found before.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.tables import saved, with_text
from quoteflow.llm.words import ALPHANUMERIC, Words, find_words, slices, word_hashes

WINDOW_WORDS = 13
#: A document is contaminated if at least one word in so many is hit.
WORDS_PER_HIT = 20
#: Benchmark text of one automaton, which every Python worker holds: some 200 MB.
PART_CHARACTERS = 1_000_000

HITS = "struct<n_words: bigint, n_hit: bigint, items: array<string>, spans: array<array<bigint>>, cleaned: string>"
_HITS_ARROW = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(pa.list_(pa.int64()))), ("cleaned", pa.string())])


class ItemAutomaton:
    """Generalised suffix automaton of the items' words."""

    def __init__(self, items: list[tuple[str | None, np.ndarray]], window: int = WINDOW_WORDS):
        self.window = window
        self.vocabulary = np.unique(np.concatenate([words for _, words in items] or [np.zeros(0, np.uint64)]))
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences = [(item, np.searchsorted(self.vocabulary, words).tolist()) for item, words in items if len(words)]
        for _, words in sequences:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.shortest = min([window, *(len(words) for _, words in sequences)])
        self._name_states(sequences)

    def _state(self, length: int, link: int, moves: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(moves)
        return len(self.link) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of exactly the longest run of ``state`` followed by ``word``."""
        to = self.next[state][word]
        if self.length[to] == self.length[state] + 1:
            return to
        own = self._state(self.length[state] + 1, self.link[to], dict(self.next[to]))
        self.link[to] = own
        while state >= 0 and self.next[state].get(word) == to:
            self.next[state][word] = own
            state = self.link[state]
        return own

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, state = self._state(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word)
        return new

    def _name_states(self, sequences) -> None:
        """For each state the items that contain its runs, the state of its last ``window``
        words, and the short items that its runs end with."""
        items: list[set] = [set() for _ in self.link]
        ends: list[list[tuple[int, str | None]]] = [[] for _ in self.link]
        for number, (item, words) in enumerate(sequences):
            state, seen = 0, set()
            for word in words:
                up = state = self.next[state][word]
                while up > 0 and up not in seen:
                    seen.add(up)
                    items[up].add((number, item))
                    up = self.link[up]
            if len(words) < self.window:
                ends[state].append((len(words), item))
        self.items = [[item for _, item in sorted(found)] if found else [] for found in ({(n, i) for n, i in s} for s in items)]
        self.window_state = list(range(len(self.link)))
        self.short: list[list[tuple[int, str | None]]] = [[] for _ in self.link]
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            up = self.link[state]
            self.short[state] = ends[state] + self.short[up]
            if self.length[up] >= self.window:
                self.window_state[state] = self.window_state[up]

    def scan(self, words: list[int], found: set) -> list[tuple[int, int]]:
        """Hits ``(from, to)`` in a run of known words; adds the items' ids to ``found``."""
        moves, link, length, window = self.next, self.link, self.length, self.window
        state = run = 0
        hits = []
        for at, word in enumerate(words, 1):
            while state and word not in moves[state]:
                state = link[state]
                run = length[state]
            state = moves[state].get(word, 0)
            run = run + 1 if state else 0
            if run >= window:
                hits.append((at - run, at))
                found.update(self.items[self.window_state[state]])
            for size, item in self.short[state]:
                if size <= run:
                    hits.append((at - size, at))
                    found.add(item)
        return hits


def build_automaton(benchmark: DataFrame, window: int = WINDOW_WORDS) -> ItemAutomaton:
    """The automaton of all items; items without text have no words."""
    rows = benchmark.select(F.col("item_id").cast("string"), "text").distinct().collect()
    words = find_words(pa.array([r[1] for r in rows], pa.string()), ALPHANUMERIC)
    hashes = word_hashes(words)
    return ItemAutomaton([(r[0], hashes[words.first[i] : words.first[i + 1]]) for i, r in enumerate(rows)], window)


def benchmark_hits(text: Column, automaton: ItemAutomaton, earlier: Column | None = None) -> Column:
    """``n_words``, ``n_hit``, the sorted ids of ``items`` found, the ``spans`` of words hit and,
    where there are hits, the ``cleaned`` text without them. Hits found ``earlier`` with
    other automata are added."""

    def scan(texts: pa.Array, before: pa.Array | None = None) -> pa.Array:
        rows = []
        for a, b in slices(texts):
            words = find_words(texts[a:b], ALPHANUMERIC)
            hits = _hits_of_texts(words, automaton)
            for t, n_words in enumerate(words.counts().tolist()):
                spans, items = hits.get(t, ([], set()))
                if before is not None:
                    known = before[a + t].as_py()
                    spans, items = _merged([*spans, *known["spans"]]), items.union(known["items"])
                rows.append(dict(
                    n_words=n_words,
                    n_hit=sum(y - x for x, y in spans),
                    items=sorted(i for i in items if i is not None),
                    spans=spans,
                    cleaned=_without(texts[a + t].as_py(), [(words.start[words.first[t] + x] - words.offsets[t], words.end[words.first[t] + y - 1] - words.offsets[t]) for x, y in spans]) if spans else None,
                ))
        return pa.array(rows, _HITS_ARROW)

    if earlier is None:

        @F.arrow_udf(HITS)
        def first(texts: pa.Array) -> pa.Array:
            return scan(texts)

        return first(text)

    @F.arrow_udf(HITS)
    def more(texts: pa.Array, before: pa.Array) -> pa.Array:
        return scan(texts, before)

    return more(text, earlier)


def with_benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, part_characters: int = PART_CHARACTERS) -> DataFrame:
    """Each row of ``documents`` as the struct ``row``, with its ``hits`` in the whole benchmark.

    Items are spread over as many automata as keep each near ``part_characters``; an item
    is never divided. Between two of them the documents are saved.
    """
    parts = (benchmark.agg(F.sum(F.length("text"))).first()[0] or 0) // part_characters + 1
    found = documents.select(F.struct("*").alias("row"))
    for part in range(parts):
        items = benchmark.filter(F.pmod(F.xxhash64(F.col("item_id").cast("string"), "text"), F.lit(parts)) == part)
        hits = benchmark_hits(F.col("row.text"), build_automaton(items, window), F.col("hits") if part else None)
        # The output of a generator is computed once; a filter would otherwise scan all texts again.
        found = (saved(found) if part else found).select("row", F.explode(F.array(hits)).alias("hits"))
    return found


def _merged(spans: list) -> list[list[int]]:
    """Ranges in order, with those that meet or overlap as one."""
    result: list[list[int]] = []
    for x, y in sorted(map(tuple, spans)):
        if result and x <= result[-1][1]:
            result[-1][1] = max(result[-1][1], y)
        else:
            result.append([x, y])
    return result


def _hits_of_texts(words: Words, automaton: ItemAutomaton) -> dict[int, tuple[list[list[int]], set]]:
    """For texts with hits, the merged ranges of words hit, counted within the text, and the items found."""
    hashes, vocabulary, first = word_hashes(words), automaton.vocabulary, words.first
    if not len(vocabulary) or not len(hashes):
        return {}
    ids = np.searchsorted(vocabulary, hashes)
    known = vocabulary[np.minimum(ids, len(vocabulary) - 1)] == hashes
    # Runs of known words within a text; shorter ones than any hit need no scan.
    breaks = np.zeros(len(hashes) + 1, dtype=bool)
    breaks[first] = True
    begins = np.flatnonzero(known & (breaks[:-1] | ~np.r_[False, known[:-1]]))
    ends = np.flatnonzero(known & (breaks[1:] | ~np.r_[known[1:], False])) + 1
    long_enough = ends - begins >= automaton.shortest
    begins, ends = begins[long_enough], ends[long_enough]
    of_text = np.searchsorted(first, begins, side="right") - 1
    found: dict[int, tuple[list, set]] = {}
    for t, begin, end in zip(of_text.tolist(), begins.tolist(), ends.tolist(), strict=True):
        items: set = set()
        hits = automaton.scan(ids[begin:end].tolist(), items)
        if hits:
            spans, known = found.setdefault(t, ([], set()))
            at = begin - int(first[t])
            spans.extend(_merged([(at + x, at + y) for x, y in hits]))
            known.update(items)
    return {t: (_merged(spans), items) for t, (spans, items) in found.items()}


def _without(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without these ranges of its bytes."""
    data, at, kept = text.encode(), 0, []
    for start, end in spans:
        kept.append(data[at:start])
        at = end
    return b"".join([*kept, data[at:]]).decode()


def is_contaminated(hits: Column, words_per_hit: int = WORDS_PER_HIT) -> Column:
    """Whether the hits cover too much of a document for it to stay."""
    return (hits["n_hit"] > 0) & (words_per_hit * hits["n_hit"] >= hits["n_words"])


def decontaminate(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without contaminated ones, and without the passages hit in the others.

    All columns stay; null and empty texts have no words and stay as they are.
    """
    scanned = with_benchmark_hits(documents, benchmark).filter(~is_contaminated(F.col("hits")))
    texts = scanned.withColumn("row", F.col("row").withField("text", F.coalesce("hits.cleaned", "row.text")))
    kept = texts.select("row.*")
    return with_text(kept, F.col("text"))
