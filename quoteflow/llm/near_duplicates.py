"""Groups of near-duplicate documents.

Documents are compared by their sets of word shingles. Each set has a SetSketch: registers
that hold, on an exponentially spaced scale, truncated minima over the set. Two registers
agree about as often as two sets share elements, so documents that agree in a whole band
of registers become candidates. The similarity of candidates is then estimated jointly
from all registers by maximum likelihood, and what may be similar is verified on the full
sets.

Documents with equal sets are one *class* from the start; only its smallest document is
compared. In a band that thousands of documents share, they are compared with a few leaders
first: those that share most bands with others, as the origin of edited copies does. Only
documents that no leader has linked with the rest of the band are compared with other
members, and only with those that they share more with than the band's common core, so a
large group never turns into all of its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.llm.tables import saved
from quoteflow.llm.words import Words, find_words, mixed, slices, window_hashes, window_starts, word_hashes

SHINGLE_WORDS = 5
#: Documents are linked from this many hundredths of common shingles.
SIMILAR_PERCENT = 80

#: With 24 bands of 4, a pair at 80 percent is missed three times in a million.
BANDS, BAND_REGISTERS = 24, 4
REGISTERS = BANDS * BAND_REGISTERS
#: Spacing of the register scale, and the rate of the values whose minima it holds.
SCALE_BASE, SCALE_RATE, SCALE_TOP = 1.001, 20.0, 65535
#: Candidates estimated further below the threshold than this aren't verified. The
#: standard error of an estimate is below 0.05.
ESTIMATE_MARGIN = 0.3

#: Rounds in which each band is compared with one leader.
LEADER_ROUNDS = 3

_MULTIPLIERS = mixed(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)


#: Pairs whose similarity is estimated at once, for each of 101 candidates.
PAIRS_AT_ONCE = 1000


def _shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, one text after the other, and their numbers.
    A text with fewer words has them all as its one shingle."""
    hashes, counts = word_hashes(words), words.counts()
    starts = window_starts(words, size)
    shingles = window_hashes(hashes, starts, size)
    bounds = np.searchsorted(starts, words.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = dict(zip(short.tolist(), window_hashes(hashes, words.first[short], counts[short]), strict=True))
    sets = [np.array([whole[t]]) if t in whole else np.unique(shingles[bounds[t] : bounds[t + 1]]) for t in range(len(counts))]
    return np.concatenate([*sets, shingles[:0]]), np.array([len(s) for s in sets], dtype=np.int64)


def _registers(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One row of registers for each set that isn't empty."""
    firsts = np.cumsum(sizes) - sizes
    firsts = firsts[sizes > 0]
    if not len(firsts):
        return np.zeros((0, REGISTERS), dtype=np.int32)
    minima = np.stack([np.minimum.reduceat(shingles * m, firsts) for m in _MULTIPLIERS], axis=1)
    uniform = np.clip(minima / 2.0**64, 1e-19, 1 - 1e-16)
    exponential = -np.log1p(-uniform) / SCALE_RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(SCALE_BASE)), 0, SCALE_TOP).astype(np.int32)


def _sketch(size: int):
    @F.arrow_udf("struct<n_shingles: bigint, low: bigint, high: bigint, registers: array<int>>")
    def sketch(texts: pa.Array) -> pa.Array:
        parts = []
        for a, b in slices(texts):
            shingles, sizes = _shingle_sets(find_words(texts[a:b]), size)
            ends = np.cumsum(sizes)
            low, high = (np.r_[np.uint64(0), np.cumsum(x)] for x in (shingles, mixed(shingles)))
            registers = _registers(shingles, sizes)
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum((sizes > 0) * REGISTERS)], pa.int32()), pa.array(registers.ravel()))
            sums = [pa.array((x[ends] - x[ends - sizes]).view(np.int64)) for x in (low, high)]
            parts.append(pa.StructArray.from_arrays([pa.array(sizes), *sums, lists], ["n_shingles", "low", "high", "registers"]))
        return pa.concat_arrays(parts)

    return sketch


def _sets(size: int):
    @F.arrow_udf("array<bigint>")
    def sets(texts: pa.Array) -> pa.Array:
        parts = []
        for a, b in slices(texts):
            shingles, sizes = _shingle_sets(find_words(texts[a:b]), size)
            parts.append(pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(shingles.view(np.int64))))
        return pa.concat_arrays(parts)

    return sets


@F.arrow_udf(T.DoubleType())
def estimated_similarity(left: pa.Array, right: pa.Array, n_left: pa.Array, n_right: pa.Array) -> pa.Array:
    """Jaccard similarity of two sets: the likeliest one, given how many of their registers
    are larger, smaller and equal, and the sizes of the sets."""
    columns = (left, right, n_left, n_right)
    parts = [_likeliest(*(c[at : at + PAIRS_AT_ONCE] for c in columns)) for at in range(0, len(left), PAIRS_AT_ONCE)]
    return pa.array(np.concatenate([np.zeros(0), *parts]))


def _likeliest(left: pa.Array, right: pa.Array, n_left: pa.Array, n_right: pa.Array) -> np.ndarray:
    a, b = (x.flatten().to_numpy().reshape(-1, REGISTERS) for x in (left, right))
    larger, smaller = ((x.sum(axis=1))[:, None] for x in (a > b, a < b))
    n_a, n_b = (x.to_numpy().astype(float)[:, None] for x in (n_left, n_right))
    u, v = n_a / (n_a + n_b), n_b / (n_a + n_b)
    similarity = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)
    chance = lambda x: -np.log1p(-np.clip(x, 1e-12, 1) * (SCALE_BASE - 1) / SCALE_BASE) / np.log(SCALE_BASE)
    up, down = chance(u - v * similarity), chance(v - u * similarity)
    likelihood = larger * np.log(up) + smaller * np.log(down) + (REGISTERS - larger - smaller) * np.log(np.clip(1 - up - down, 1e-12, 1))
    return np.take_along_axis(similarity, likelihood.argmax(axis=1)[:, None], axis=1)[:, 0]


def _linked(left: Column, right: Column, percent: int) -> Column:
    common = F.size(F.array_intersect(left, right))
    return 100 * common >= percent * (F.size(left) + F.size(right) - common)


def components(links: DataFrame) -> DataFrame:
    """``(id, root)`` for every id in ``links`` (a, b): the smallest id that it is connected
    with. Alternates between hanging larger neighbours and smaller neighbours on each id's
    smallest neighbour, until nothing changes."""
    hung = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    before = None
    while True:
        state = hung.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return hung.select(F.col("a").alias("id"), F.col("b").alias("root")).union(hung.select("b", "b").distinct())
        before = state
        both = hung.union(hung.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        hung = saved(small.union(least.select("a", "m")).distinct())


def _similar_size(a: Column, b: Column, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _with_roots(banded: DataFrame, roots: DataFrame | None) -> DataFrame:
    if roots is None:
        return banded.withColumn("root", F.col("doc_id"))
    return banded.join(roots.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))


def _pairs(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _with_leaders(rooted: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of each band's leader with the members that aren't connected with it. The
    leader is the most central document outside the band's largest component."""
    sizes = rooted.groupBy("band", "root").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("band").agg(F.max_by("root", F.struct("n", "root")).alias("root"), F.max("n").alias("n"), F.count("*").alias("parts"))
    largest = largest.filter("parts > 1").select("band", F.when(F.col("n") > 1, F.col("root")).alias("largest"))
    member = F.struct(F.col("doc_id").alias("id"), "root", F.col("n_shingles").alias("n"))
    rest = rooted.join(largest, "band").filter(~F.col("root").eqNullSafe(F.col("largest")))
    leaders = rest.groupBy("band").agg(F.max_by(member, F.struct("central", "doc_id")).alias("x"))
    pairs = rooted.join(leaders, "band").filter((F.col("root") != F.col("x.root")) & _similar_size(F.col("n_shingles"), F.col("x.n"), percent))
    return pairs.select(*_pairs(F.col("doc_id"), F.col("x.id"))).distinct()


def _among_the_rest(rooted: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of members that may be linked though no leader has connected them.

    The members of a band resemble its most central document, the *hub*, which has been
    compared with all of them. Two sets have at most as many shingles in common inside the
    hub's set as the poorer of them has there. If that can't suffice, they must share some
    outside it: enough of them to have one in common among the rarest of each.
    """
    hubs = rooted.groupBy("band").agg(F.max_by("doc_id", F.struct("central", "doc_id")).alias("hub"), F.min("root").alias("x"), F.max("root").alias("y"))
    members = saved(rooted.join(hubs.filter("x < y"), "band").filter("doc_id <> hub").select("hub", "doc_id", "root", "n_shingles").distinct())
    parts = members.groupBy("hub", "root").agg(F.count("*").alias("n")).groupBy("hub").agg(F.max_by("root", F.struct("n", "root")).alias("largest"))
    compared = members.join(sets, "doc_id").join(sets.select(F.col("doc_id").alias("hub"), F.col("shingles").alias("core")), "hub").join(parts, "hub")
    compared = saved(compared.select(
        "hub", "doc_id", "root", "n_shingles", (F.col("root") != F.col("largest")).alias("apart"),
        F.size(F.array_intersect("shingles", "core")).alias("inside"), F.array_except("shingles", "core").alias("outside"),
    ))

    enough = lambda inside, a, b: (100 + percent) * inside >= percent * (a + b)
    x = compared.filter("apart").select("hub", F.struct("doc_id", "root", "n_shingles", "inside").alias("x"))
    sizes = compared.select("hub", "n_shingles").distinct()
    possible = x.join(sizes, "hub").filter(enough(F.col("x.inside"), F.col("x.n_shingles"), F.col("n_shingles")) & _similar_size(F.col("x.n_shingles"), F.col("n_shingles"), percent))
    within = possible.join(compared.drop("outside"), ["hub", "n_shingles"]).filter((F.col("root") != F.col("x.root")) & enough(F.col("inside"), F.col("x.n_shingles"), F.col("n_shingles")))

    each = compared.select("hub", "doc_id", F.explode("outside").alias("shingle"))
    rarity = each.groupBy("hub", "shingle").agg(F.count("*").alias("n"))
    ordered = each.join(rarity, ["hub", "shingle"]).groupBy("hub", "doc_id").agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("outside"))
    needed = F.greatest(F.lit(1), F.ceil(percent * F.col("n_shingles") / 100) - F.col("inside"))
    rarest = F.slice("outside", F.lit(1), F.greatest(F.lit(0), F.size("outside") - needed + 1).cast("int"))
    keys = compared.drop("outside").join(ordered, ["hub", "doc_id"]).select("hub", "doc_id", "root", "n_shingles", "inside", "apart", F.posexplode(rarest).alias("at", "key"))
    keys = saved(keys.filter("key.n > 1").withColumn("key", F.col("key.shingle")).withColumn("left", F.expr("n_shingles - inside - at")).drop("at"))
    x = keys.filter("apart").select("hub", "key", F.struct("doc_id", "root", "n_shingles", "inside", "left").alias("x"))
    most = F.least("inside", "x.inside") + F.least("left", "x.left")  # in common, if this key is the rarest that is
    similar = _similar_size(F.col("n_shingles"), F.col("x.n_shingles"), percent) & enough(most, F.col("n_shingles"), F.col("x.n_shingles"))
    beyond = keys.join(x, ["hub", "key"]).filter((F.col("root") != F.col("x.root")) & similar)
    return within.select(*_pairs(F.col("doc_id"), F.col("x.doc_id"))).union(beyond.select(*_pairs(F.col("doc_id"), F.col("x.doc_id")))).distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id``
    that links lead to, its own included) and ``kept`` (whether it is that document).

    Two documents are linked if their sets of shingles have at least ``percent`` hundredths
    of all their shingles in common. Texts without words are linked with nothing, nor are
    rows without ``doc_id``. Rows that repeat a ``doc_id`` are each returned.
    """
    sketches = saved(documents.select("doc_id", _sketch(shingle_words)("text").alias("s")).select("doc_id", "s.*"))
    same = ["n_shingles", "low", "high"]
    filled = sketches.filter("n_shingles > 0 and doc_id is not null")
    classes = saved(filled.groupBy(*same).agg(F.min(F.struct("doc_id", "registers")).alias("first")).select(*same, "first.*"))

    bands = F.array(*(F.xxhash64(F.lit(i), F.slice("registers", 1 + i * BAND_REGISTERS, BAND_REGISTERS)) for i in range(BANDS)))
    banded = classes.select("doc_id", "n_shingles", F.explode(bands).alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    banded = saved(banded.join(shared, "band"))
    involved = saved(banded.groupBy("doc_id").agg(F.sum("n").alias("central")))
    banded = saved(banded.drop("n").join(involved, "doc_id"))
    sets = saved(documents.join(involved, "doc_id", "left_semi").select("doc_id", _sets(shingle_words)("text").alias("shingles")).dropDuplicates(["doc_id"]))

    def side(table: DataFrame, name: str, *columns: str) -> DataFrame:
        return table.select(F.col("doc_id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))

    links, roots = None, None
    for turn in range(LEADER_ROUNDS + 1):
        rooted = _with_roots(banded, roots)
        pairs = _with_leaders(rooted, percent) if turn < LEADER_ROUNDS else _among_the_rest(rooted, sets, percent)
        for name in ("a", "b"):
            pairs = pairs.join(side(classes, name, "registers", "n_shingles"), name)
        similarity = estimated_similarity("registers_a", "registers_b", "n_shingles_a", "n_shingles_b")
        likely = pairs.filter(similarity >= percent / 100 - ESTIMATE_MARGIN).select("a", "b")
        for name in ("a", "b"):
            likely = likely.join(side(sets, name, "shingles"), name)
        new = saved(likely.filter(_linked(F.col("shingles_a"), F.col("shingles_b"), percent)).select("a", "b"))
        if new.isEmpty():
            continue
        links = new if links is None else links.union(new)
        roots = components(links)

    known = classes.select(*same, F.col("doc_id").alias("component_id"))
    if roots is not None:
        known = known.join(roots.withColumnRenamed("id", "component_id"), "component_id", "left").select(*same, F.coalesce("root", "component_id").alias("component_id"))
    own = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    result = sketches.select("doc_id", *same).join(known, same, "left").withColumn("component_id", F.coalesce(F.when(F.col("doc_id").isNotNull(), own), "doc_id"))
    return result.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each group of near-duplicates, its smallest."""
    dropped = near_duplicates(documents).filter(~F.col("kept")).select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti")
