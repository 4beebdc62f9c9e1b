"""Nearest vectors by inner product, with vantage-point trees.

Vectors are dealt into shards of bounded size.  A shard's tree splits its vectors
again and again by their distance to a chosen one.  How far a query is from that one
bounds, by the triangle inequality, how near it can be to the vectors of either half, and
so their inner products with it; halves that cannot hold a better one are skipped.
``relax`` scales that bound: at 1 the search is exact, above 1 it also skips halves that
are unlikely to help.  Distances only rule halves out, with a margin that follows the
vectors' lengths; the ranking itself uses the inner products of the given vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors in a shard and queries in a block, about.
SHARD, BLOCK, LEAF = 16_384, 16_384, 256


class Tree:
    """A vantage-point tree over the rows of ``points``; searches many queries at once."""

    def __init__(self, points: np.ndarray, seed: int = 0):
        self.points, self.random = points, np.random.default_rng(seed)
        self.lengths = np.sqrt((points ** 2).sum(1))
        self.usual = float(np.median(self.lengths))
        self.root = self._build(np.arange(len(points)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        centre = self.points[rows[self.random.integers(len(rows))]]
        far = np.sqrt(((self.points[rows] - centre) ** 2).sum(1))
        radius = float(np.median(far))
        inside = far <= radius
        if inside.all():  # more than half of the rows are equally far
            inside = far < radius
            if not inside.any():
                return rows
        return centre, [(float(far[side].min()), float(far[side].max()), float(self.lengths[rows[side]].max()), self._build(rows[side]))
                        for side in (inside, ~inside)]

    def search(self, queries: np.ndarray, own: np.ndarray, names: np.ndarray, k: int, relax: float):
        """Inner products and rows (-1: none) of the ``k`` best points that are not named like the query."""
        best = np.full((len(queries), k), -np.inf)
        rows = np.full((len(queries), k), -1)
        lengths = np.sqrt((queries ** 2).sum(1))
        # Bounds are closest for queries as long as the points; the length doesn't change who is best.
        scale = self.usual / lengths
        sized = queries * scale[:, None]

        def leaf(part: np.ndarray, at: np.ndarray) -> None:
            points = self.points[part]
            rough = queries[at] @ points.T
            slack = 1e-12 * lengths[at][:, None] * self.lengths[part]
            q, p = np.nonzero(~(rough + slack < best[at, -1][:, None]) & (own[at][:, None] != names[part]))
            if not len(q):
                return
            # What may enter is measured again in a fixed order of summation, so that equal vectors tie.
            found = np.full(rough.shape, -np.inf)
            for i in range(0, len(q), 1 << 16):
                some = slice(i, i + (1 << 16))
                found[q[some], p[some]] = np.einsum("ij,ij->i", queries[at[q[some]]], points[p[some]])
            both = np.concatenate((best[at], found), 1)
            ids = np.concatenate((rows[at], np.where(found > -np.inf, part, -1)), 1)
            order = np.lexsort((np.where(ids < 0, np.iinfo(np.int64).max, names[ids]), -both))[:, :k]
            best[at], rows[at] = np.take_along_axis(both, order, 1), np.take_along_axis(ids, order, 1)

        def visit(node, at: np.ndarray) -> None:
            if not len(at):
                return
            if isinstance(node, np.ndarray):
                for start in range(0, len(node), 4 * LEAF):  # long only where many vectors are equal
                    leaf(node[start:start + 4 * LEAF], at)
                return
            centre, sides = node
            product, away = sized[at] @ centre, np.sqrt(((sized[at] - centre) ** 2).sum(1))
            most = []
            for low, high, longest, _ in sides:
                gap = relax * np.maximum(np.maximum(away - high, low - away), 0)
                size = (self.usual + longest + float(np.sqrt((centre ** 2).sum()))) ** 2
                most.append(np.minimum(product + self.usual * high / relax, (self.usual ** 2 + longest ** 2 - gap ** 2) / 2) + 1e-12 * size)
            first = most[0] >= most[1]
            for side, chosen in ((0, first), (1, ~first), (1, first), (0, ~first)):
                # A bound that can't be told rules nothing out.
                some = np.flatnonzero(chosen)
                visit(sides[side][3], at[some[~(most[side][some] < best[at[some], -1] * scale[at[some]])]])

        with np.errstate(all="ignore"):
            visit(self.root, np.arange(len(queries)))
        return best, rows


def _usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    return (F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))
            & F.exists(vector, lambda x: x != 0))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, relax: float = 1.0, id: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product to each query: ``query_id, rank, <id>, score``.

    Nearest first, ties to the smaller id; a query is not its own neighbour.
    Vectors that are NULL, empty, zero or hold NULL or non-finite components, and
    rows without an id, take no part.  Only vectors of equal length are compared.
    Repeated rows are each found and each answered: a repeated query has its whole answer as often.
    """
    rows = (vectors.withColumn("is_query", F.coalesce(is_query, F.lit(False)))
                   .select(F.col(id).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v"), "is_query")
                   .where(F.col("id").isNotNull() & _usable(F.col("v")))
                   .withColumn("size", F.size("v")))
    facts = rows.agg(F.count("*").alias("n"), F.sum(F.col("is_query").cast("int")).alias("q")).first()
    shards, blocks = math.ceil((facts["n"] or 1) / SHARD), math.ceil((facts["q"] or 1) / BLOCK)
    one = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    points = rows.select("id", "v", "size", one(shards, 1).alias("shard"), every(blocks).alias("block"))
    queries = rows.where("is_query").withColumn("row", F.monotonically_increasing_id()) \
        .select("id", "row", "v", "size", one(blocks, 2).alias("block"), every(shards).alias("shard"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"row": [], "query_id": [], "id": [], "score": []})
        names, own = left["id"].to_numpy(), right["id"].to_numpy()
        best, found = Tree(np.stack(left["v"].to_numpy())).search(np.stack(right["v"].to_numpy()), own, names, k, relax)
        at, place = np.nonzero(found >= 0)
        return pd.DataFrame({"row": right["row"].to_numpy()[at], "query_id": own[at], "id": names[found[at, place]], "score": best[at, place]})

    near = (points.groupBy("size", "shard", "block").cogroup(queries.groupBy("size", "shard", "block"))
                  .applyInPandas(search, "row bigint, query_id bigint, id bigint, score double"))
    order = Window.partitionBy("row").orderBy(F.desc("score"), "id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                .select("query_id", "rank", F.col("id").alias(id), "score"))


def nearest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every embedding whose id is divisible by 20."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
