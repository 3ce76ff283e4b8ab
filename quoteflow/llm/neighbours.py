"""Approximate nearest neighbours by inner product, from balanced posting lists.

The vectors are divided into posting lists around centroids. The centroids come from a
sample that is halved again and again, so the lists are of similar size. A vector near a
boundary goes to several lists. Lists are found through a graph that links neighbouring
centroids, held in memory. A query reads the lists whose centroid is not much farther
away than the nearest one: few where the data has clusters, many where it has none. How much
farther is measured: some queries are compared with all vectors, and the ratio is the smallest
that finds ``RECALL`` of their neighbours.

The sampled vectors in the lists that a query reads also give it a score that its neighbours
have to reach, so that long lists return few candidates. Equal vectors are indexed once, with the smallest ids that a result can hold. Long lists are
divided into blocks, each searched on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.llm.tables import saved

#: Vectors that the centroids are made from: so many, or so many for each list if that is more.
SAMPLED, SAMPLED_PER_LIST = 20_000, 8
#: Vectors of a list. Beyond the square of it, lists and their number grow alike, with the
#: square root of the table, so what the driver and each task hold stays small.
LIST_VECTORS = 1000
#: A vector goes to each list whose centroid is at most so many times as far as the
#: nearest (squared distances), and to at most so many lists.
BOUNDARY_RATIO, MOST_COPIES = 1.05, 4
#: Queries that are compared with all vectors, and the share of their neighbours that has to
#: lie in the lists they read.
MEASURED, RECALL = 200, 0.95
#: Links of a centroid, and centroids followed at once in a search.
GRAPH_LINKS, GRAPH_ENTRIES = 24, 16
#: Vectors or queries of a list compared in one go.
BLOCK = 4096


class Centroids(NamedTuple):
    """Centroids with the graph that leads from each to its neighbours."""

    points: np.ndarray
    links: np.ndarray
    longest: float

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with one more component that gives all of them the same length, so that
        the nearest is the one with the largest inner product."""
        rest = np.maximum(0, self.longest**2 - (vectors**2).sum(axis=1))
        return np.column_stack([vectors, np.sqrt(rest)])

    def search(self, vectors: np.ndarray, ratio: float) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each vector the centroids within ``ratio`` of the nearest squared distance,
        nearest first, and their distances. Follows the graph from a few entries while
        it leads to centroids that near."""
        found = []
        entries = np.linspace(0, len(self.points) - 1, min(GRAPH_ENTRIES, len(self.points))).astype(int)
        for vector in vectors:
            distance = np.full(len(self.points), np.inf)
            front = np.unique(entries)
            while len(front):
                distance[front] = ((self.points[front] - vector) ** 2).sum(axis=1)
                near = front[distance[front] <= max(ratio, 1.2) * distance.min() + 1e-12]
                if not len(near):
                    near = front[[distance[front].argmin()]]
                front = np.unique(self.links[near])
                front = front[np.isinf(distance[front])]
            lists = np.flatnonzero(distance <= ratio * distance.min() + 1e-12)
            lists = lists[np.argsort(distance[lists], kind="stable")]
            found.append((lists, distance[lists]))
        return found


def _halve(points: np.ndarray, parts: int, draw: np.random.Generator) -> list[np.ndarray]:
    """Means of ``parts`` equal parts: cut at the median between two centres, again and again."""
    if parts < 2 or len(points) < 2:
        return [points.mean(axis=0)]
    centres = points[draw.choice(len(points), 2, replace=False)]
    for _ in range(6):
        side = points @ (centres[1] - centres[0])
        order = np.argsort(side, kind="stable")
        cut = len(points) * (parts // 2) // parts
        centres = np.stack([points[order[:cut]].mean(axis=0), points[order[cut:]].mean(axis=0)])
    return _halve(points[order[:cut]], parts // 2, draw) + _halve(points[order[cut:]], parts - parts // 2, draw)


def fit_centroids(sample: np.ndarray, lists: int, longest: float) -> Centroids:
    lifted = Centroids(sample, sample, longest).lifted(sample)
    points = np.array(_halve(lifted, max(1, min(lists, len(sample) // 2)), np.random.default_rng(3)))
    squares = (points**2).sum(axis=1)
    links = [np.argsort(squares - 2 * points[i : i + 256] @ points.T, axis=1, kind="stable")[:, : GRAPH_LINKS + 1] for i in range(0, len(points), 256)]
    return Centroids(points, np.concatenate(links), longest)


def _usable(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector) in double precision, without null, zero and non-finite vectors and
    those of another length than most have."""
    vectors = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).dropna()
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.filter(finite & F.exists("vector", lambda x: x != 0))
    length = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1)
    return vectors.join(F.broadcast(length.select("n")), F.size("vector") == F.col("n")).select("vec_id", "vector")


def _smallest_ids(vectors: DataFrame, most: int) -> DataFrame:
    """(vector, ids): each distinct vector with its smallest ids. Spark keeps only ``most``
    rows per vector on every task before the shuffle."""
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return vectors.withColumn("rank", rank).filter(F.col("rank") <= most).groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))


def _scaled(vectors: np.ndarray, centroids: Centroids) -> np.ndarray:
    """Queries at the length of the longest vector, so that distances order like inner products."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.column_stack([vectors / np.where(norms == 0, 1, norms) * centroids.longest, np.zeros(len(vectors))])


def measured_ratio(placed: DataFrame, asked: np.ndarray, centroids: Centroids, k: int) -> float:
    """The smallest search ratio at which the lists read hold ``RECALL`` of the ``k`` nearest of
    ``placed`` (vector, lists) for the queries ``asked``.

    Every task compares its vectors with the queries and hands on the ``k`` best for each.
    """

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top = pd.DataFrame({"query": [], "score": [], "lists": []})
        for batch in batches:
            scores = asked @ np.stack(batch["vector"]).T
            at = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            found = pd.DataFrame({
                "query": np.repeat(np.arange(len(asked)), at.shape[1]),
                "score": np.take_along_axis(scores, at, axis=1).ravel(),
                "lists": batch["lists"].to_numpy()[at.ravel()],
            })
            top = (pd.concat([top, found]) if len(top) else found).sort_values(["query", "score"], ascending=[True, False]).groupby("query").head(k)
        yield top

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    nearest = placed.select("vector", "lists").mapInPandas(best, "query int, score double, lists array<int>").withColumn("rank", rank)
    needed, scaled = [], _scaled(asked, centroids)
    for query, lists in nearest.filter(F.col("rank") <= k).select("query", "lists").collect():  # at most MEASURED * k rows
        away = ((centroids.points - scaled[query]) ** 2).sum(axis=1)
        needed.append(away[lists].min() / max(away.min(), 1e-12))
    return float(np.quantile(needed, RECALL, method="higher")) * (1 + 1e-9)


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, k: int = 20, list_vectors: int = LIST_VECTORS) -> DataFrame:
    """The ``k`` nearest of ``embeddings`` (vec_id, embedding) for each of ``queries``, by
    inner product: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    A row isn't its own neighbour. Equal scores go by ``vec_id``. Vectors that are null, zero
    or hold null or non-finite components take no part, nor do those whose length differs
    from that of most.
    """
    spark = embeddings.sparkSession
    indexed = saved(_smallest_ids(_usable(embeddings), k + 1).withColumn("key", F.col("ids")[0]))
    asked = saved(_usable(queries).select(F.col("vec_id").alias("query_id"), "vector"))
    total, longest = indexed.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()
    if not total or asked.isEmpty():
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    lists = int(min(total / list_vectors, total**0.5)) + 1
    sampled = max(SAMPLED, SAMPLED_PER_LIST * lists)
    sample = np.array([r[0] for r in indexed.orderBy(F.xxhash64("vector"), "key").select("vector").limit(sampled).collect()])
    centroids = fit_centroids(sample, lists, longest**0.5)

    @F.arrow_udf("array<int>")
    def lists_of(vectors: pa.Array) -> pa.Array:
        found = centroids.search(centroids.lifted(np.stack(vectors.to_numpy(zero_copy_only=False))), BOUNDARY_RATIO) if len(vectors) else []
        return pa.array([lists[:MOST_COPIES].astype(np.int32) for lists, _ in found], pa.list_(pa.int32()))

    placed = saved(indexed.withColumn("lists", lists_of("vector")))
    drawn = placed.orderBy(F.xxhash64("vector"), "key").select("lists").limit(sampled).collect()  # in the order of the sample
    sample_lists = np.array([r[0] + r[0][:1] * (MOST_COPIES - len(r[0])) for r in drawn])
    # One row per list, of which there are at most as many as the square root of the vectors.
    sizes = {r[0]: r[1] for r in placed.select(F.explode("lists").alias("list")).groupBy("list").count().collect()}
    own = {r[0]: r[1] for r in placed.groupBy(F.col("lists")[0]).agg(F.sum(F.size("ids"))).collect()}
    held = np.array([own.get(i, 0) for i in range(len(centroids.points))])
    blocks = {i: -(-n // BLOCK) for i, n in sizes.items()}
    # Equal queries are searched once.
    distinct = saved(asked.groupBy("vector").agg(F.min("query_id").alias("query")))
    measured = np.array([r[0] for r in distinct.orderBy(F.xxhash64("vector"), "query").select("vector").limit(MEASURED).collect()])
    ratio = measured_ratio(placed, measured, centroids, k + 1)

    @F.arrow_udf("array<struct<list: int, block: int, least: double>>")
    def blocks_to_read(vectors: pa.Array) -> pa.Array:
        points = np.stack(vectors.to_numpy(zero_copy_only=False)) if len(vectors) else np.zeros((0, 1))
        rows = []
        for vector, lifted in zip(points, _scaled(points, centroids), strict=True):
            ((lists, _),) = centroids.search(lifted[None], ratio)
            if held[lists].sum() <= k:  # too few vectors for a whole result: read on
                lists = np.argsort(((centroids.points - lifted) ** 2).sum(axis=1), kind="stable")
                lists = lists[: np.searchsorted(np.cumsum(held[lists]), k + 1) + 1]
            # No neighbour scores less than the last of as many sampled vectors as are wanted,
            # if these are in the lists too.
            read = np.zeros(len(centroids.points), dtype=bool)
            read[lists] = True
            scores = sample[read[sample_lists].any(axis=1)] @ vector
            least = np.partition(scores, -k - 1)[-k - 1] if len(scores) > k else -np.inf
            rows.append([dict(list=int(i), block=b, least=least - 1e-9 * np.linalg.norm(vector) * centroids.longest) for i in lists for b in range(blocks.get(int(i), 0))])
        return pa.array(rows, pa.list_(pa.struct([("list", pa.int32()), ("block", pa.int32()), ("least", pa.float64())])))

    reading = saved(distinct.select("query", "vector", F.explode(blocks_to_read("vector")).alias("b")).select("query", "vector", "b.*"))
    readers = {r[0]: r[1] for r in reading.filter("block = 0").groupBy("list").count().collect()}
    # A list that many queries read is compared in several parts. One row per list.
    cut = F.broadcast(spark.createDataFrame([(i, n, max(1, -(-readers.get(i, 0) // BLOCK))) for i, n in blocks.items()], "list int, blocks int, parts int"))

    def compare(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        vectors = vectors.sort_values("key")
        found = [pd.DataFrame({"query": [], "key": [], "score": []})]
        for at in range(0, len(queries) if len(vectors) else 0, 256):
            some = queries.iloc[at : at + 256]
            scores = np.einsum("qd,vd->qv", np.stack(some["vector"]), np.stack(vectors["vector"]))
            best = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
            scores = np.take_along_axis(scores, best, axis=1)
            query, rank = np.nonzero(scores >= some["least"].to_numpy()[:, None])
            found.append(pd.DataFrame({"query": some["query"].to_numpy()[query], "key": vectors["key"].to_numpy()[best[query, rank]], "score": scores[query, rank]}))
        return pd.concat(found[-1:] if len(found) == 2 else found)

    posting = placed.select("key", "vector", F.explode("lists").alias("list")).join(cut, "list").withColumn("block", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
    posting = posting.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select("key", "vector", "list", "block", "part")
    reading = reading.join(cut, "list").withColumn("part", F.pmod(F.xxhash64("query"), "parts").cast("int")).drop("blocks", "parts")
    by = ["list", "block", "part"]
    scored = reading.groupBy(*by).cogroup(posting.groupBy(*by)).applyInPandas(compare, "query bigint, key bigint, score double")
    ranked = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))
    best = scored.distinct().withColumn("r", ranked).filter(F.col("r") <= k + 1).join(indexed.select("key", "ids"), "key")
    found = best.groupBy("query").agg(F.collect_list(F.struct("score", "ids")).alias("found")).join(distinct, "query")
    results = asked.join(found.select("vector", "found"), "vector").select("query_id", F.explode("found").alias("f")).select("query_id", "f.score", F.explode("f.ids").alias("vec_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return results.filter("vec_id <> query_id").withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
