"""Log-likelihood of whole documents under a gated recurrent language model.

The output is factored into word classes: the chance of a word is that of its class, which
the network predicts from everything before, times that of the word within its class,
which comes from counts over the whole training text. Frequent words are classes of
their own; all others are classed by their ending, so unseen words have a class too.

The network is trained by truncated backpropagation: first on some documents, then from
there on every partition of the training text at once, and the results are averaged. In
scoring, the state is carried from a document's first word to its end.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.tables import saved
from quoteflow.llm.words import Words, find_words, slices, word_hashes

#: Classes: the end of a document, frequent words, endings.
FREQUENT_CLASSES, ENDING_CLASSES = 63, 32
CLASSES = 1 + FREQUENT_CLASSES + ENDING_CLASSES
END, START = 0, CLASSES  # START is only an input
UNITS = 24
#: Documents read side by side, and words after which gradients are cut off.
LANES, CUT_OFF = 256, 16
LEARNING_RATE = 0.01
#: Documents of the first round of training.
FIRST_DOCUMENTS = 500
#: Counts of the most frequent words are looked up where the text is, others are joined.
LOOKED_UP_WORDS = 100_000


# --- the network ------------------------------------------------------------------------


class Network(NamedTuple):
    """Inputs to the gates by class, state to the gates, and state to the classes."""

    inputs: np.ndarray
    state: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @staticmethod
    def start(class_counts: np.ndarray) -> Network:
        draw = np.random.default_rng(11)
        sizes = ((CLASSES + 1, 3 * UNITS), (UNITS, 3 * UNITS), (UNITS, CLASSES))
        weights = [draw.normal(0, 0.1, s).astype(np.float32) for s in sizes]
        return Network(*weights, np.log((class_counts + 1) / (class_counts + 1).sum()).astype(np.float32))

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in self])

    def like(self, values: np.ndarray) -> Network:
        ends = np.cumsum([x.size for x in self])
        return Network(*(values[e - x.size : e].reshape(x.shape).astype(np.float32) for x, e in zip(self, ends, strict=True)))

    def step(self, state: np.ndarray, given: np.ndarray):
        """The next state after inputs of these classes, and the gates."""
        x, s = self.inputs[given], state @ self.state
        gates = sigmoid32(x[:, : 2 * UNITS] + s[:, : 2 * UNITS])
        keep, reset = gates[:, :UNITS], gates[:, UNITS:]
        new = np.tanh(x[:, 2 * UNITS :] + reset * s[:, 2 * UNITS :])
        return new + keep * (state - new), keep, reset, new, s[:, 2 * UNITS :]

    def chances(self, states: np.ndarray) -> np.ndarray:
        odds = np.exp(states @ self.output + self.bias)
        odds /= odds.sum(axis=1, keepdims=True)
        return odds


def sigmoid32(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * np.tanh(np.float32(0.5) * x) + np.float32(0.5)


def lanes_of(classes: np.ndarray, first: np.ndarray, lanes: int = LANES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents, ``classes[first[i]:first[i + 1]]``, laid end to end in lanes of similar length.

    Matrices with a column per lane, longest lane first: the class of each token, what is
    given before it, and its position in ``classes``; -1 beyond a lane's end.
    """
    sizes = np.diff(first)
    lengths = [(0, lane) for lane in range(min(lanes, max(1, len(sizes))))]
    lane_of, at = np.zeros(len(sizes), int), np.zeros(len(sizes), int)
    for d in np.argsort(-sizes, kind="stable").tolist():
        at[d], lane_of[d] = lengths[0]
        heapq.heapreplace(lengths, (lengths[0][0] + int(sizes[d]), int(lane_of[d])))
    order = np.empty(len(lengths), int)
    order[[lane for _, lane in sorted(lengths, reverse=True)]] = np.arange(len(lengths))
    where = np.full((max(n for n, _ in lengths), len(lengths)), -1, dtype=np.int64)
    tokens = np.arange(len(classes))
    where[np.repeat(at - first[:-1], sizes) + tokens, np.repeat(order[lane_of], sizes)] = tokens
    before = np.r_[START, classes[:-1]]
    before[first[:-1]] = START
    return np.where(where < 0, 0, classes[where]), np.where(where < 0, START, before[where]), where


def log_chances(network: Network, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Natural log of the chance of each token's class, given its document up to there."""
    result = np.zeros(len(classes), dtype=np.float32)
    if not len(classes):
        return result
    target, given, where = lanes_of(classes, first)
    active = (where >= 0).sum(axis=1)
    state = np.zeros((target.shape[1], UNITS), dtype=np.float32)
    for top in range(0, len(target), 32):
        states = []
        for t in range(top, min(top + 32, len(target))):
            n = active[t]
            state = state[:n] * (given[t, :n] != START)[:, None]
            state = network.step(state, given[t, :n])[0]
            states.append(state)
        inside = where[top : top + 32] >= 0
        chance = network.chances(np.concatenate(states))
        result[where[top : top + 32][inside]] = np.log(chance[np.arange(len(chance)), target[top : top + 32][inside]])
    return result


def train(network: Network, classes: np.ndarray, first: np.ndarray, rate: float = LEARNING_RATE) -> Network:
    """One pass over the documents by truncated backpropagation, with Adam steps.

    Lanes that have ended are left out, so one long document doesn't make all lanes as long.
    """
    target, given, where = lanes_of(classes, first)
    active = (where >= 0).sum(axis=1)
    weights = network.flat()
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    state = np.zeros((target.shape[1], UNITS), dtype=np.float32)
    for turn, top in enumerate(range(0, len(target), CUT_OFF), 1):
        part = slice(top, top + CUT_OFF), slice(active[top])
        slope, state = _slope(network, state[part[1]], target[part], given[part], where[part] >= 0)
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        weights -= rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-6)
        network = network.like(weights)
    return network


def _slope(network: Network, state: np.ndarray, target: np.ndarray, given: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of the mean loss over some steps from ``state``, and the state after them."""
    steps = []
    for t in range(len(target)):
        goes_on = (given[t] != START).astype(np.float32)[:, None]
        before = state * goes_on
        state, *gates = network.step(before, given[t])
        steps.append((goes_on, before, state, *gates))
    n, lanes = target.shape
    states = np.concatenate([s[2] for s in steps])
    error = network.chances(states)
    error[np.arange(n * lanes), target.ravel()] -= 1
    error *= inside.reshape(-1, 1) / np.float32(max(1, inside.sum()))
    back = (error @ network.output.T).reshape(n, lanes, UNITS)
    to_inputs, to_state = (np.empty((n, lanes, 3 * UNITS), dtype=np.float32) for _ in range(2))
    later = np.zeros((lanes, UNITS), dtype=np.float32)
    for t in range(n - 1, -1, -1):
        goes_on, before, _, keep, reset, new, recalled = steps[t]
        d = back[t] + later
        d_new = d * (1 - keep) * (1 - new * new)
        to_inputs[t, :, :UNITS] = d * (before - new) * keep * (1 - keep)
        to_inputs[t, :, UNITS : 2 * UNITS] = d_new * recalled * reset * (1 - reset)
        to_inputs[t, :, 2 * UNITS :] = d_new
        to_state[t, :, : 2 * UNITS] = to_inputs[t, :, : 2 * UNITS]
        to_state[t, :, 2 * UNITS :] = d_new * reset
        later = (d * keep + to_state[t] @ network.state.T) * goes_on
    befores = np.concatenate([s[1] for s in steps])
    order = np.argsort(given.ravel(), kind="stable")
    seen, begins = np.unique(given.ravel()[order], return_index=True)
    inputs = np.zeros_like(network.inputs)
    inputs[seen] = np.add.reduceat(to_inputs.reshape(-1, 3 * UNITS)[order], begins)
    slope = Network(inputs, befores.T @ to_state.reshape(-1, 3 * UNITS), states.T @ error, error.sum(axis=0))
    return slope.flat(), state


# --- words and classes ------------------------------------------------------------------


def _endings(words: Words) -> np.ndarray:
    """Class of each word by its last two bytes, for words that aren't frequent."""
    last = words.data[words.end - 1].astype(np.int64)
    return 1 + FREQUENT_CLASSES + (last * 31 + words.data[np.maximum(words.end - 2, words.start)]) % ENDING_CLASSES


class Lexicon(NamedTuple):
    """Frequent words, sorted by hash, with their counts and the classes of the top ones."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Position of each word, or -1."""
        if not len(self.words):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, -1)

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Of all texts: the classes of their tokens, ends included, where each text begins
        among them, and each word's hash and position in this lexicon."""
        classes, hashes, positions, sizes = [], [], [], []
        for a, b in slices(texts):
            words = find_words(texts[a:b])
            hashes.append(word_hashes(words))
            positions.append(self.find(hashes[-1]))
            own = np.r_[self.classes, 0][positions[-1]]
            classes.append(np.insert(np.where(own > 0, own, _endings(words)), words.first[1:], END).astype(np.int16))
            sizes.append(words.counts() + 1)
        join = lambda parts, kind: np.concatenate([*parts, np.zeros(0, kind)]).astype(kind)
        return join(classes, np.int16), np.r_[0, np.cumsum(join(sizes, np.int64))], join(hashes, np.uint64), join(positions, np.int64)


def count_words(texts: DataFrame) -> DataFrame:
    """(word, ending, n): occurrences of every word, by hash, in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(word_hashes(w), _endings(w)) for a, b in slices(batch["text"]) for w in [find_words(batch["text"][a:b])]]
            hashes, endings = (np.concatenate([f[i] for f in found] + [np.zeros(0, np.uint64)]) for i in range(2))
            words, one_of, n = np.unique(hashes.astype(np.uint64), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(endings[one_of].astype(np.int32)), pa.array(n)], ["word", "ending", "n"])

    parts = texts.select("text").mapInArrow(count, "word bigint, ending int, n bigint")
    return parts.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def _average(training: DataFrame, lexicon: Lexicon, network: Network, rate: float) -> Network:
    """Train from ``network`` on every batch of documents at once; mean by tokens."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, tokens = network, 0
        for batch in batches:
            classes, first, *_ = lexicon.read(batch["text"])
            if len(classes):
                own, tokens = train(own, classes, first, rate), tokens + len(classes)
        if tokens:
            values = own.flat()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values.astype(np.float64) * tokens), pa.array(np.full(len(values), tokens))], ["at", "value", "tokens"])

    parts = training.select("text").mapInArrow(learn, "at int, value double, tokens bigint")
    mean = parts.groupBy("at").agg((F.sum("value") / F.sum("tokens")).alias("value")).orderBy("at").collect()  # one row per weight
    return network.like(np.array([r["value"] for r in mean])) if mean else network


def score_documents(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Per document ``doc_id``, ``n_tokens``, ``n_known`` tokens, ``train_tokens``, and the
    log10 probability of the whole text: ``base_score`` by smoothed word counts alone,
    ``score`` by the network.

    ``doc_id`` has to be unique; rows without it are left out. Null and empty texts consist
    of their end.
    """
    documents = documents.filter("doc_id is not null").select("doc_id", "text")
    counts = saved(count_words(training))
    n_documents = training.count()
    top = counts.orderBy(F.desc("n"), "word").limit(LOOKED_UP_WORDS).collect()
    frequent = [r["word"] for r in top[:FREQUENT_CLASSES]]
    top = sorted((int(np.uint64(r["word"] & 0xFFFFFFFFFFFFFFFF)), r["n"], i + 1 if i < FREQUENT_CLASSES else 0) for i, r in enumerate(top))
    lexicon = Lexicon(*(np.array([r[i] for r in top], dtype=kind) for i, kind in enumerate((np.uint64, np.int64, np.int64))))
    class_of = F.coalesce(F.array_position(F.lit(frequent), F.col("word")) if frequent else F.lit(0), F.lit(0))
    totals = counts.groupBy(F.when(class_of > 0, class_of).otherwise(F.col("ending")).alias("class")).agg(F.sum("n"), F.count("*")).collect()  # one row per class
    tokens, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    tokens[END], kinds[END] = n_documents, min(1, n_documents)
    for number, n, distinct in totals:
        tokens[number], kinds[number] = n, distinct
    all_tokens, all_kinds = int(tokens.sum()), int(kinds.sum())
    within = np.log10(tokens + kinds + 1)

    first_round = training.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIRST_DOCUMENTS)
    network = _average(first_round, lexicon, Network.start(tokens), LEARNING_RATE)
    network = _average(training, lexicon, network, LEARNING_RATE / 5)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_counts = np.r_[np.log10(lexicon.counts + 1), 0]
        for batch in batches:
            classes, first, hashes, positions = lexicon.read(batch["text"])
            if not len(classes):
                continue
            chances = log_chances(network, classes, first) / np.log(10) - within[classes]
            texts = np.repeat(np.arange(len(first) - 1), np.diff(first) - 1)
            n = len(first) - 1
            rare = positions < 0
            bounds = np.searchsorted(texts[rare], np.arange(n + 1))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(np.diff(first)),
                    pa.array(np.bincount(texts[~rare], minlength=n)),
                    pa.array(np.bincount(texts, log_counts[positions], minlength=n)),
                    pa.array(np.add.reduceat(chances, first[:-1])),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes[rare].view(np.int64))),
                ],
                ["doc_id", "n_tokens", "n_found", "found", "classes", "rare"],
            )

    schema = "doc_id bigint, n_tokens bigint, n_found bigint, found double, classes double, rare array<bigint>"
    scored = saved(documents.mapInArrow(score, schema))
    rare = scored.select("doc_id", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
    joined = rare.groupBy("doc_id").agg(F.count("*").alias("n_joined"), F.sum(F.log10(F.col("n") + 1)).alias("joined"))
    end = float(np.log10(n_documents + 1))
    word_counts = F.col("found") + F.coalesce("joined", F.lit(0.0)) + end
    return scored.join(joined, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_found") + F.coalesce("n_joined", F.lit(0)) + min(1, n_documents)).alias("n_known"),
        F.lit(all_tokens).cast("bigint").alias("train_tokens"),
        (word_counts - F.col("n_tokens") * float(np.log10(all_tokens + all_kinds + 1))).alias("base_score"),
        (word_counts + F.col("classes")).alias("score"),
    )
