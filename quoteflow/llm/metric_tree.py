"""Exact search for the largest inner products, in metric trees.

Vectors get one more component that gives all of them the same length; the nearest vector is
then the one with the largest inner product, and distances obey the triangle inequality.

The index is a table of pages. A page holds the entries of one node of a tree: vectors, or
routing vectors with the page below them and the radius that covers all that lies there. Each
entry also stores its distance to the routing vector above. A search opens the page
that may hold the nearest vector first. The stored distances tell for many entries that
they are too far away, without looking at their vectors.

There is one tree per region of the data, built in a task of its own. A query is searched in the
nearest tree first; the result bounds how near others must be, and rules most of them out.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.llm.tables import saved

#: Entries of a page.
PAGE = 256
#: Vectors that the regions are drawn from, and vectors of a tree at most.
SAMPLE, TREE_VECTORS = 20_000, 65_536
#: Queries that a task searches in a tree.
QUERY_BLOCK = 4096

_PAGES = "tree int, page int, key bigint, below int, radius double, to_parent double, vector array<bigint>"


class Sphere(NamedTuple):
    """Distances between vectors that were given the same length, of which ``square`` is the
    square. ``slack`` is more than they can be off by rounding."""

    square: int

    @property
    def slack(self) -> float:
        return 1e-6 * max(1.0, self.square**0.5)

    def rest(self, vectors: np.ndarray) -> np.ndarray:
        """The component that makes up the length."""
        return np.sqrt(np.maximum(0, self.square - (vectors.astype(float) ** 2).sum(axis=-1)))

    def between(self, vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Distance of each of ``vectors`` to each of ``others``."""
        products = vectors.astype(float) @ others.astype(float).T + np.multiply.outer(self.rest(vectors), self.rest(others))
        return np.sqrt(np.maximum(0, 2.0 * self.square - 2 * products))

    def stretch(self, query: np.ndarray) -> float:
        """What makes a query as long as the vectors."""
        return (self.square / max(1.0, float((query.astype(float) ** 2).sum()))) ** 0.5

    def of_scores(self, scores: np.ndarray | int, stretch: float) -> np.ndarray:
        """Distances to a stretched query, from its inner products."""
        return np.sqrt(np.maximum(0, 2.0 * self.square - 2 * stretch * scores))


def build_pages(keys: np.ndarray, vectors: np.ndarray, sphere: Sphere) -> pd.DataFrame:
    """The pages of a tree over distinct vectors; page 0 is its root."""
    rows: list[tuple] = []
    work = [(0, np.arange(len(keys)), None)]  # page, the vectors under it, its routing vector
    pages = 1
    while work:
        page, under, above = work.pop()
        if len(under) <= PAGE:
            entries, below, radius = under, np.full(len(under), -1), np.zeros(len(under))
        else:
            # Each vector goes to the nearest of some that are spread over all; as many as fill the pages below.
            fan = min(PAGE, 3 * len(under) // (2 * PAGE) + 1)
            entries = under[np.linspace(0, len(under) - 1, fan).astype(int)]
            nearest = np.concatenate([sphere.between(vectors[under[i : i + 4096]], vectors[entries]).argmin(axis=1) for i in range(0, len(under), 4096)])
            nearest[np.searchsorted(under, entries)] = np.arange(fan)
            below, radius = np.arange(pages, pages + fan), np.zeros(fan)
            pages += fan
            for i in range(fan):
                members = under[nearest == i]
                radius[i] = sphere.between(vectors[members], vectors[entries[i]][None]).max()
                work.append((int(below[i]), members, entries[i]))
        to_parent = np.zeros(len(entries)) if above is None else sphere.between(vectors[entries], vectors[above][None])[:, 0]
        rows += zip([page] * len(entries), keys[entries], below, radius, to_parent, vectors[entries], strict=True)
    return pd.DataFrame(rows, columns=["page", "key", "below", "radius", "to_parent", "vector"])


class Tree:
    """A tree in memory, read from its pages."""

    def __init__(self, pages: pd.DataFrame, sphere: Sphere):
        pages = pages.sort_values(["page", "key"])
        self.sphere = sphere
        self.key, self.below, self.radius, self.to_parent = (pages[c].to_numpy() for c in ("key", "below", "radius", "to_parent"))
        self.vectors = np.stack(pages["vector"])
        if sphere.square < 1 << 53:  # then floating point holds all products exactly, and is faster
            self.vectors = self.vectors.astype(float)
        self.first = np.searchsorted(pages["page"], np.arange(pages["page"].max() + 2))

    def search(self, query: np.ndarray, k: int, bound: float) -> list[tuple[int, int]]:
        """The ``k`` vectors with the largest inner products that are at most ``bound`` away,
        as (score, key); equal scores by the smaller key."""
        slack, stretch, query = self.sphere.slack, self.sphere.stretch(query), query.astype(self.vectors.dtype)
        best: list[tuple[int, int]] = []
        opened = [(0.0, 0, None)]  # least distance, page, distance of its routing vector
        while opened and opened[0][0] <= bound + slack:
            _, page, above = heapq.heappop(opened)
            entries = slice(self.first[page], self.first[page + 1])
            if above is not None:  # what the stored distances rule out isn't compared
                possible = np.abs(above - self.to_parent[entries]) - self.radius[entries] <= bound + slack
                if not possible.all():
                    entries = np.flatnonzero(possible) + entries.start
            scores = self.vectors[entries] @ query
            if self.below[self.first[page]] >= 0:
                distance = self.sphere.of_scores(scores, stretch)
                least = np.maximum(0, distance - self.radius[entries])
                for i in np.flatnonzero(least <= bound + slack):
                    heapq.heappush(opened, (least[i], int(self.below[entries][i]), distance[i]))
                continue
            # The best of the page, with all that equal the last of them.
            enough = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
            enough = max(enough, best[-1][0]) if len(best) == k else enough
            near = np.flatnonzero(scores >= enough)
            near = near[self.sphere.of_scores(scores[near], stretch) <= bound + slack]
            if not len(near):
                continue
            keys = self.key[entries]
            best = heapq.nlargest(k, best + [(int(scores[i]), -int(keys[i])) for i in near])
            if len(best) == k:
                bound = min(bound, float(self.sphere.of_scores(best[-1][0], stretch)))
        return [(score, -key) for score, key in best]


def whole_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, vector): ``embedding`` times ``scale``, rounded down to whole numbers. Without
    null ids and vectors, and those that hold null or non-finite components."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("e")).dropna()
    finite = F.forall("e", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.filter(finite).select("vec_id", F.transform("e", lambda x: F.floor(x * scale)).alias("vector"))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return np.stack(vectors.to_numpy(zero_copy_only=False)).astype(np.int64) if len(vectors) else np.zeros((0, 1), np.int64)


def _merged(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best (score, key) of each query."""
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))
    return found.withColumn("place", place).filter(F.col("place") <= k).drop("place")


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest inner products with rows of ``vectors`` for each of ``queries`` (both
    vec_id, vector of whole numbers): ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    A row isn't found for its own id. Equal scores go by the smaller ``vec_id``. Repeated rows
    count once. Vectors whose length differs from that of most take no part; an empty table on
    either side gives no rows. Inner products have to fit a long.
    """
    spark = vectors.sparkSession
    size = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).select("n")

    def usable(rows: DataFrame) -> DataFrame:
        return rows.select("vec_id", "vector").dropna().join(F.broadcast(size), F.size("vector") == F.col("n")).drop("n")

    # Equal vectors are indexed once, with as many ids as a result can hold.
    rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    indexed = usable(vectors).withColumn("r", rank).filter(F.col("r") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
    indexed = saved(indexed.withColumn("key", F.col("ids")[0]))
    asked = saved(usable(queries).select(F.col("vec_id").alias("query_id"), "vector").distinct())
    norm = F.aggregate("vector", F.lit(0).cast("bigint"), lambda s, x: s + x * x)
    total, square = indexed.agg(F.count("*"), F.max(norm)).first()
    if not total or asked.isEmpty():
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    sphere = Sphere(int(square))

    # Regions: their number and their size both grow with the root of the table.
    sample = np.array([r[0] for r in indexed.orderBy(F.xxhash64("vector"), "key").select("vector").limit(SAMPLE).collect()], dtype=np.int64)
    centres = sample[: max(1, min(len(sample), int(total**0.5) // 8))]

    @F.arrow_udf("struct<region: int, distance: double>")
    def region_of(found: pa.Array) -> pa.Array:
        distance = sphere.between(_matrix(found), centres) if len(found) else np.zeros((0, 1))
        return pa.StructArray.from_arrays([pa.array(distance.argmin(axis=1), pa.int32()), pa.array(distance.min(axis=1), pa.float64())], ["region", "distance"])

    placed = saved(indexed.select("key", "vector", region_of("vector").alias("at")).select("key", "vector", "at.*"))
    regions = placed.groupBy("region").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).collect()  # one row per centre
    trees = [(r.region, r.radius, part, -(-r.n // TREE_VECTORS)) for r in regions for part in range(-(-r.n // TREE_VECTORS))]
    numbered = spark.createDataFrame([(i, r, part, parts) for i, (r, _, part, parts) in enumerate(trees)], "tree int, region int, part int, parts int")

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key")
        pages = build_pages(rows["key"].to_numpy(), np.stack(rows["vector"]), sphere)
        pages.insert(0, "tree", int(rows["tree"].iloc[0]))
        return pages

    part = F.pmod(F.xxhash64("key"), F.col("parts")) == F.col("part")
    index = placed.join(F.broadcast(numbered), "region").filter(part).select("tree", "key", "vector")
    index = saved(index.groupBy("tree").applyInPandas(build, _PAGES))

    # Equal queries are searched once.
    distinct = saved(asked.groupBy("vector").agg(F.min("query_id").alias("query")))
    tree_centres, radii = centres[[t[0] for t in trees]], np.array([t[1] for t in trees])

    def away(found: np.ndarray) -> np.ndarray:
        """Least distance of anything in each tree, for each query."""
        return np.stack([sphere.of_scores(tree_centres @ q, sphere.stretch(q)) - radii for q in found]) if len(found) else np.zeros((0, len(trees)))

    @F.arrow_udf("int")
    def nearest_tree(found: pa.Array) -> pa.Array:
        return pa.array(away(_matrix(found)).argmin(axis=1), pa.int32())

    @F.arrow_udf("array<int>")
    def other_trees(found: pa.Array, bound: pa.Array, done: pa.Array) -> pa.Array:
        rows = zip(away(_matrix(found)), bound.to_pylist(), done.to_pylist(), strict=True)
        return pa.array([[int(t) for t in np.flatnonzero(least <= b + sphere.slack) if t != d] for least, b, d in rows], pa.list_(pa.int32()))

    def search(queries: pd.DataFrame, pages: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(queries) and len(pages):
            tree = Tree(pages, sphere)
            for query, vector, bound in queries[["query", "vector", "bound"]].itertuples(index=False):
                rows += [(query, score, key) for score, key in tree.search(vector, k + 1, bound)]
        return pd.DataFrame(rows, columns=["query", "score", "key"]).astype("int64")

    def search_trees(reading: DataFrame) -> DataFrame:
        """``reading`` (query, vector, bound, tree) in blocks of queries."""
        blocks = saved(reading.groupBy("tree").agg(F.ceil(F.count("*") / QUERY_BLOCK).cast("int").alias("blocks")))  # a row per tree
        every = blocks.select("tree", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
        pages = index.join(F.broadcast(every), "tree")
        reading = reading.join(F.broadcast(blocks), "tree").select("tree", "query", "vector", "bound", F.pmod(F.xxhash64("query"), "blocks").cast("int").alias("block"))
        by = ["tree", "block"]
        return reading.groupBy(*by).cogroup(pages.groupBy(*by)).applyInPandas(search, "query bigint, score bigint, key bigint")

    start = saved(distinct.select("query", "vector", F.lit(float("inf")).alias("bound"), nearest_tree("vector").alias("tree")))
    near = saved(search_trees(start))

    @F.arrow_udf("double")
    def distance_of(found: pa.Array, score: pa.Array) -> pa.Array:
        """Distance at which a query has the score; infinite where there is none."""
        return pa.array([float(sphere.of_scores(s, sphere.stretch(q))) if s is not None else np.inf for q, s in zip(_matrix(found), score.to_pylist(), strict=True)], pa.float64())

    worst = near.groupBy("query").agg(F.when(F.count("*") > k, F.min("score")).alias("worst"))
    bounded = start.drop("bound").join(worst, "query", "left").withColumn("bound", distance_of("vector", "worst"))
    rest = saved(bounded.select("query", "vector", "bound", F.explode(other_trees("vector", "bound", "tree")).alias("tree")))
    best = _merged(near.unionByName(search_trees(rest)), k + 1)

    # From distinct vectors to rows: first for each distinct query, then for all that ask the same.
    rows = _merged(best.join(indexed.select("key", "ids"), "key").select("query", "score", F.explode("ids").alias("key")), k + 1)
    lists = saved(rows.groupBy("query").agg(F.sort_array(F.collect_list(F.struct(F.negative("score").alias("low"), "key"))).alias("found")).join(distinct, "query"))
    result = asked.join(lists.select("vector", "found"), "vector").select("query_id", F.filter("found", lambda f: f["key"] != F.col("query_id")).alias("found"))
    result = result.select("query_id", F.posexplode(F.slice("found", 1, k)).alias("at", "f"))
    return result.select("query_id", (F.col("at") + 1).alias("rank"), F.col("f.key").alias("vec_id"), F.negative("f.low").alias("score"))
