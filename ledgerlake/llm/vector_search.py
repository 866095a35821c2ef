"""Exact top-k search by inner product with one KD-tree for each shard of the vectors."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class KDTree:
    """Median splits of the widest side, with tight bounding boxes.

    A node's box bounds the inner product of a query with every vector below
    it, so a best-first walk can stop at the first node that cannot reach the
    k-th score found so far.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf: int = 128):
        self.low, self.high, self.rows, self.children = [], [], [], []
        todo = [(np.argsort(ids, kind="stable"), -1)]
        while todo:
            rows, parent = todo.pop()
            node = len(self.rows)
            if parent >= 0:
                self.children[parent].append(node)
            here = points[rows]
            low, high = here.min(axis=0), here.max(axis=0)
            self.low.append(low)
            self.high.append(high)
            self.children.append([])
            widest = int(np.argmax(high - low))
            if len(rows) <= leaf or high[widest] == low[widest]:
                self.rows.append(rows)
                continue
            self.rows.append(None)
            order = np.argsort(here[:, widest], kind="stable")
            todo += [(rows[np.sort(half)], node) for half in np.array_split(order, 2)]
        self.ids, self.points = ids, points
        self.low, self.high = np.array(self.low), np.array(self.high)

    def search(self, own: int, query: np.ndarray, bounds: np.ndarray, k: int, floor: float) -> list[tuple[int, int]]:
        """The best ``(score, -id)`` of at most ``k`` vectors other than ``own`` scoring ``floor`` or more."""
        best: list[tuple[int, int]] = []
        queue = [(-bounds[0], 0)]
        while queue:
            bound, node = heapq.heappop(queue)
            if -bound < floor:
                break
            rows = self.rows[node]
            if rows is None:
                for child in self.children[node]:
                    heapq.heappush(queue, (-bounds[child], child))
                continue
            scores, ids = self.points[rows] @ query, self.ids[rows]
            good = (scores >= floor) & (ids != own)
            scores, ids = scores[good], ids[good]
            first = np.lexsort((ids, -scores))[:k]
            best = heapq.nlargest(k, best + [(int(s), -int(i)) for s, i in zip(scores[first], ids[first])])
            if len(best) == k:
                floor = max(floor, best[-1][0])
        return best


def _search_shard(k: int):
    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(vectors) and len(queries):
            tree = KDTree(vectors["vec_id"].to_numpy(), np.stack(vectors["vector"].to_numpy()).astype(float))
            wanted = np.stack(queries["query"].to_numpy()).astype(float)
            bounds = np.maximum(wanted, 0) @ tree.high.T + np.minimum(wanted, 0) @ tree.low.T
            floors = queries["floor"].fillna(-np.inf)
            for own, query, bound, floor in zip(queries["query_id"], wanted, bounds, floors):
                found += [(own, -i, s) for s, i in tree.search(own, query, bound, k, floor)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    return search


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 2048, block_rows: int = 2048) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, itself excluded.

    Both tables have ``vec_id long`` and ``vector array<long>``.  Vectors are
    dealt to shards by hash, queries to blocks.  Each query first searches one
    shard; the k-th score found there goes along to all other shards, where it
    prunes most of the trees.  Products are exact up to 2**53.  Rows with a NULL
    id or vector take no part, vectors of different length do not meet, and a
    repeated row counts once.  Returns ``query_id, rank, vec_id, score``, ties
    going to the smaller ``vec_id``.
    """
    key = ["size", "shard", "block"]
    clean = [t.where("vec_id IS NOT NULL AND vector IS NOT NULL").select("vec_id", "vector").distinct() for t in (vectors, queries)]
    n_vectors, n_queries = (t.count() for t in clean)
    shards, blocks = n_vectors // shard_rows + 1, n_queries // block_rows + 1
    hashed = F.xxhash64("vec_id", F.lit("shard"))
    size = F.size("vector").alias("size")
    shard, block = (F.pmod(hashed, F.lit(n)).cast("int") for n in (shards, blocks))
    vectors = clean[0].select("vec_id", "vector", size, shard.alias("shard"))
    queries = clean[1].select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), size, shard.alias("home"), block.alias("block"))
    result = "query_id long, vec_id long, score long"

    def search(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(_search_shard(k), result)

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    at_home = queries.withColumns({"shard": F.col("home"), "block": F.lit(0), "floor": F.lit(None).cast("double")})
    first = best(search(vectors.withColumn("block", F.lit(0)), at_home))
    floors = first.where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("floor"))
    asked = queries.join(floors, "query_id", "left")
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard != home")
    dealt = vectors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    others = search(dealt, asked.select(*key, "query_id", "query", "floor"))
    merged = best(first.select("query_id", "vec_id", "score").unionAll(others))
    return merged.select("query_id", "rank", "vec_id", "score")
