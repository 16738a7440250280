"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree splits the space at the middle between groups of a sample until its
leaves are small. A query walks all trees at once: one priority queue holds the
branches it has not taken, nearest boundary first, until enough leaves are
found. The vectors in those leaves are compared exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE = 50_000
TREES = 12
LEAF = 256
SEARCHED_LEAVES = 240


def _plant(sample: np.ndarray, depth: int, trees: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Normals and thresholds of complete binary trees; node ``i`` has children ``2 i + 1`` and ``2 i + 2``."""
    random = np.random.default_rng(seed)
    nodes = (1 << depth) - 1
    normals, middles = random.standard_normal((trees, nodes, sample.shape[1])), np.zeros((trees, nodes))
    for tree in range(trees):
        groups = {0: np.arange(len(sample))}
        for node in range(nodes):
            rows = groups.pop(node, np.zeros(0, int))
            if len(rows) > 1:
                a, b = sample[random.choice(rows, 2, replace=False)]
                if (a != b).any():
                    normals[tree, node] = a - b
            normals[tree, node] /= np.linalg.norm(normals[tree, node])
            if len(rows):
                side = sample[rows] @ normals[tree, node]
                middles[tree, node] = np.median(side)
                right = side > middles[tree, node]
                groups[2 * node + 1], groups[2 * node + 2] = rows[~right], rows[right]
    return normals, middles


def _with_length(vectors: np.ndarray, longest: float) -> np.ndarray:
    """One more dimension that makes all vectors equally long: largest inner product is then nearest."""
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    return np.column_stack((vectors, rest))


def _leaves(normals: np.ndarray, middles: np.ndarray, longest: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    trees, nodes = middles.shape

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            vectors = _with_length(np.stack(frame["vector"]).astype(float), longest) if len(frame) else np.zeros((0, normals.shape[2]))
            for tree in range(trees):
                node = np.zeros(len(frame), np.int64)
                while len(node) and node[0] < nodes:
                    node = 2 * node + 1 + (np.einsum("ij,ij->i", vectors, normals[tree, node]) > middles[tree, node])
                yield frame.assign(leaf=tree * (2 * nodes + 1) + node)

    return run


def _probes(normals: np.ndarray, middles: np.ndarray, longest: float, searched: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    trees, nodes = middles.shape

    def walk(margins: list[list[float]]) -> list[int]:
        queue, found = [(-np.inf, tree, 0) for tree in range(trees)], []
        while queue and len(found) < searched:
            cost, tree, node = heapq.heappop(queue)
            while node < nodes:
                margin = margins[tree][node]
                near = 2 * node + 1 + (margin > 0)
                heapq.heappush(queue, (max(cost, abs(margin)), tree, 4 * node + 3 - near))
                node = near
            found.append(tree * (2 * nodes + 1) + node)
        return found

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for low in range(0, len(frame), 200):
                part = frame.iloc[low : low + 200]
                vectors = np.stack(part["vector"]).astype(float)
                # As long as the filed vectors, whose scale the middles have.
                vectors *= longest / np.linalg.norm(vectors, axis=1, keepdims=True)
                margins = np.einsum("qd,tnd->qtn", vectors, normals[:, :, :-1], optimize=True) - middles
                yield part.assign(leaf=[walk(m) for m in margins.tolist()]).explode("leaf").astype({"leaf": "int64"})

    return run


def _compare(most: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The best ``most`` vectors of a leaf for each query that came to it."""

    def run(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(members):
            members = members.sort_values("first")
            ids, vectors = members["first"].to_numpy(), np.stack(members["vector"]).astype(float)
            for low in range(0, len(queries), 500):
                part = queries.iloc[low : low + 500]
                scores = np.stack(part["vector"]).astype(float) @ vectors.T
                best = np.argsort(-scores, axis=1, kind="stable")[:, :most]
                found.append(pd.DataFrame({"query": np.repeat(part["first"].to_numpy(), best.shape[1]), "first": ids[best].ravel(), "score": np.take_along_axis(scores, best, axis=1).ravel()}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "first": [], "score": []})

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``count`` vectors with the largest inner product.

    ``vectors`` and ``queries`` have ``vec_id, embedding``; a query is not its own neighbour.
    Scores are taken in double precision on the vectors as given; of equal ones the
    smaller ``vec_id`` comes first. Vectors that are null, zero, of another length than most,
    or hold a null or non-finite component take no part. Rows that share an id
    and a vector count once. Without vectors or queries there are no rows.

    The trees are grown on up to ``SAMPLE`` vectors; every vector is then filed in
    each tree. Equal vectors are filed once, with their ``count + 1`` smallest ids,
    which are all that any query can need, so copies never fill a leaf.
    """
    spark = vectors.sparkSession
    sizes = vectors.where("embedding is not null").groupBy(F.size("embedding").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), "size").first()
    kind = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return spark.createDataFrame([], kind)

    def usable(table: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        # Adding zero makes -0.0 and 0.0 one value.
        rows = table.select("vec_id", F.transform("embedding", lambda x: x + F.lit(0).cast("float")).alias("vector"))
        return rows.where(F.col("vec_id").isNotNull() & (F.size("vector") == common["size"]) & finite & F.exists("vector", lambda x: x != 0)).distinct()

    known = usable(vectors)
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    copies = known.withColumn("place", place).where(F.col("place") <= count + 1)
    classes = copies.groupBy("vector").agg(F.min("vec_id").alias("first"), F.collect_list("vec_id").alias("ids"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    total, longest = classes.agg(F.count("*"), F.max(length)).first()
    if not total:
        return spark.createDataFrame([], kind)
    sample = classes.orderBy(F.xxhash64("vector"), "first").limit(SAMPLE).select("vector").toPandas()["vector"]
    depth = max(0, int(np.ceil(np.log2(max(1, min(total / LEAF, len(sample) / 4))))))
    normals, middles = _plant(_with_length(np.stack(sample).astype(float), longest), depth, TREES)

    filed = classes.select("first", "vector").mapInPandas(_leaves(normals, middles, longest), "first long, vector array<float>, leaf long")
    asked = usable(queries)
    distinct = asked.groupBy("vector").agg(F.min("vec_id").alias("first"))
    probes = distinct.select("first", "vector").mapInPandas(_probes(normals, middles, longest, SEARCHED_LEAVES), "first long, vector array<float>, leaf long")
    near = probes.groupBy("leaf").cogroup(filed.groupBy("leaf")).applyInPandas(_compare(count + 1), "query long, first long, score double")
    near = near.groupBy("query", "first").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "first")
    near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count + 1)
    near = near.join(classes.select("first", F.explode("ids").alias("vec_id")), "first").select("query", "vec_id", "score")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count + 1)
    named = asked.join(distinct, "vector").select(F.col("vec_id").alias("query_id"), F.col("first").alias("query"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = named.join(near, "query").where("query_id <> vec_id").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
