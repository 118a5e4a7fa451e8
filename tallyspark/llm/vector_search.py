"""Exact top-k search by inner product with a KD-tree for each shard of vectors.

A query first searches the shard its own hash names. The k-th best score found
there goes with it to all other shards, which skip every box of vectors that
cannot reach it.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.corpus import read_corpus, stored

_LONG = np.iinfo(np.int64)


class KDTree:
    """Vectors of whole numbers split at medians, with the tight bounding box of each node."""

    def __init__(self, vectors: np.ndarray, leaf: int = 256):
        self.vectors = vectors
        self.rows: list[np.ndarray | None] = []
        self.children: list[tuple[int, int]] = []
        low, high = [], []
        todo = [np.arange(len(vectors))]
        while todo:  # breadth first: the next nodes to be named follow those that wait
            rows = todo.pop(0)
            inside = vectors[rows]
            low.append(inside.min(axis=0))
            high.append(inside.max(axis=0))
            if len(rows) > leaf:
                widest = int(np.argmax(high[-1] - low[-1]))
                order = rows[np.argsort(inside[:, widest], kind="stable")]
                first = len(self.rows) + 1 + len(todo)
                self.rows.append(None)
                self.children.append((first, first + 1))
                todo += [order[: len(order) // 2], order[len(order) // 2 :]]
            else:
                self.rows.append(rows)
                self.children.append((0, 0))
        self.low, self.high = np.array(low), np.array(high)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, a score that no vector in the node's box exceeds."""
        zero = queries * 0
        return np.maximum(queries, zero) @ self.high.T + np.minimum(queries, zero) @ self.low.T

    def search(self, query: np.ndarray, bounds: np.ndarray, k: int, ids: np.ndarray, floor: float, skip: int) -> list[tuple]:
        """The ``k`` best (score, -id, row) that reach ``floor``, without row ``skip``; boxes are visited best first."""
        best: list[tuple] = []
        heap = [(-bounds[0], 0)]
        while heap and -heap[0][0] >= floor:
            node = heapq.heappop(heap)[1]
            rows = self.rows[node]
            if rows is None:
                for child in self.children[node]:
                    heapq.heappush(heap, (-bounds[child], child))
                continue
            scores = self.vectors[rows] @ query
            reach = np.flatnonzero(scores >= floor)
            best += [(s, -i, r) for s, i, r in zip(scores[reach].tolist(), ids[rows[reach]].tolist(), rows[reach].tolist()) if r != skip]
            best = heapq.nlargest(k, best)
            if len(best) == k:
                floor = max(floor, best[-1][0])
        return best


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    """Vectors as exact numbers, shorter ones filled up with zeros."""
    out = np.zeros((len(column), width), dtype=np.int64)
    for i, v in enumerate(column):
        out[i, : len(v)] = v
    return out


def _search_shard(k: int):
    def search(key, vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(vectors) and len(queries):
            width = max(vectors["vector"].map(len).max(), queries["vector"].map(len).max())
            points, asked = _matrix(vectors["vector"], width), _matrix(queries["vector"], width)
            largest = lambda m: max(abs(int(m.min(initial=0))), int(m.max(initial=0)))
            # Doubles hold these sums exactly; larger numbers are left to Python.
            kind = np.float64 if largest(points) * largest(asked) * max(width, 1) < 2**52 else object
            tree, asked = KDTree(points.astype(kind)), asked.astype(kind)
            ids = vectors["vec_id"].to_numpy()
            row_of = {u: i for i, u in enumerate(vectors["row_id"])}
            for at in range(0, len(asked), 1024):
                bounds = tree.bounds(asked[at : at + 1024])
                for i, row in enumerate(queries.iloc[at : at + 1024].itertuples()):
                    floor = -math.inf if pd.isna(row.floor) else row.floor
                    for score, vec, r in tree.search(asked[at + i], bounds[i], k, ids, floor, row_of.get(row.row_id, -1)):
                        found.append((row.row_id, row.vec_id, -vec, min(max(int(score), _LONG.min), _LONG.max)))
        return pd.DataFrame(found, columns=["row_id", "query_id", "vec_id", "score"])

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, shard_rows: int = 8192, query_rows: int = 8192) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers.
    Equal scores go to the smaller ``vec_id``. A query never finds its own
    row, but does find a copy of it. Null ids or vectors, and vectors with
    null components, take no part; of two lengths, the shorter vector is
    filled up with zeros. Scores beyond a long are cut to its range. Queries
    meet the shards in blocks, so no task holds more than ``query_rows``
    queries and one shard, give or take what hashing leaves uneven.
    """
    usable = F.col("vec_id").isNotNull() & ~F.coalesce(F.exists("vector", lambda x: x.isNull()), F.lit(True))
    table = stored(vectors.where(usable).select(F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>"),
                                                is_query.alias("is_query"), F.monotonically_increasing_id().alias("row_id")), "vectors")
    rows, asked = table.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    shards, blocks = max(1, math.ceil(rows / shard_rows)), max(1, math.ceil(asked / query_rows))
    place = lambda seed, n: F.pmod(F.xxhash64(F.lit(seed), "row_id"), F.lit(n)).cast("int")
    table = table.withColumns({"shard": place(1, shards), "block": place(2, blocks)})
    points = table.select("vec_id", "vector", "row_id", "shard", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    # Aliases tell these columns from those of the other side of the cogroup.
    queries = table.where("is_query").select(*(F.col(c).alias(c) for c in ("vec_id", "vector", "row_id", "shard", "block")))
    schema = "row_id long, query_id long, vec_id long, score long"

    def search(queries: DataFrame) -> DataFrame:
        return (points.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block"))
                .applyInPandas(_search_shard(k), schema))

    home = stored(search(queries.withColumn("floor", F.lit(None).cast("double"))), "home")
    reached = home.groupBy("row_id").agg(F.when(F.count(F.lit(1)) == k, F.min("score").cast("double")).alias("floor"))
    away = (queries.join(reached, "row_id", "left").withColumn("home", F.col("shard"))
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard != home").drop("home"))
    order = Window.partitionBy("row_id").orderBy(F.desc("score"), "vec_id")
    return (home.unionByName(search(away)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all embeddings."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
    whole = F.when(finite, F.transform(x, lambda v: F.floor(v.cast("double") * 256)))
    return top_k(read_corpus(spark, sf_dir, "embeddings").select("vec_id", whole.alias("vector")), F.col("vec_id") % 50 == 0)
