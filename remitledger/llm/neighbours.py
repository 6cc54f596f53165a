"""Approximate nearest neighbours by a forest of sorted hash strings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class PrefixForest:
    """Trees over the same vectors, each a sorted array of hash strings.

    A string has a bit for the side of each random plane on which a vector lies.
    The subtree below a prefix is a range of the sorted array. One more component,
    0 for queries, brings all vectors to the length of the longest, so that the
    nearest direction is the largest inner product.
    """

    def __init__(self, vectors: np.ndarray, trees: int = 64, bits: int = 24, seed: int = 1) -> None:
        self.vectors, self.trees, self.bits = vectors, trees, bits
        planes = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, trees * bits)).astype("f4")
        self.planes, self.lift = planes[:-1], planes[-1]
        squares = np.einsum("ij,ij->i", vectors, vectors)
        strings = self.strings(vectors, np.sqrt(squares.max() - squares))
        self.order = np.argsort(strings, axis=0, kind="stable").astype("i4")
        self.sorted = np.take_along_axis(strings, self.order, axis=0)

    def strings(self, vectors: np.ndarray, short: np.ndarray | None = None) -> np.ndarray:
        """The hash strings of vectors; ``short`` is the component that brings them to one length."""
        weights, out = (1 << np.arange(self.bits)[::-1]).astype("i8"), []
        for at in range(0, len(vectors), 2048):
            sums = vectors[at:at + 2048].astype("f4") @ self.planes
            if short is not None:
                sums += np.outer(short[at:at + 2048].astype("f4"), self.lift)
            out.append((sums > 0).reshape(-1, self.trees, self.bits) @ weights)
        return np.concatenate(out)

    def search(self, queries: np.ndarray, wanted: int):
        """Yields the candidates of each query.

        All trees are descended to the longest prefix that a query shares with
        any vector, then ascended together, one bit at a time, until the
        subtrees hold ``wanted`` entries.
        """
        strings = self.strings(queries)
        low, high = (np.empty((self.bits + 1, len(queries), self.trees), "i4") for _ in range(2))
        for depth in range(self.bits + 1):
            prefix = strings >> (self.bits - depth) << (self.bits - depth)
            for t in range(self.trees):
                low[depth, :, t] = np.searchsorted(self.sorted[:, t], prefix[:, t])
                high[depth, :, t] = np.searchsorted(self.sorted[:, t], prefix[:, t] + (1 << (self.bits - depth)))
        enough = (high - low).sum(axis=2, dtype="i8") >= min(wanted, self.trees * len(self.vectors))
        deepest = self.bits - enough[::-1].argmax(axis=0)
        for q, depth in enumerate(deepest):
            found = np.zeros(len(self.vectors), bool)
            for t, (a, b) in enumerate(zip(low[depth, q].tolist(), high[depth, q].tolist(), strict=True)):
                found[self.order[a:b, t]] = True
            yield np.flatnonzero(found)


def by_length(vectors: np.ndarray) -> list[np.ndarray]:
    """Row numbers of vectors of similar length, which share a forest.

    Beside much longer ones, short vectors would all seem to point the same way.
    """
    scale = np.round(2 * np.log2(np.maximum(np.linalg.norm(vectors, axis=1), 1e-300)))
    return [np.flatnonzero(scale == step) for step in np.unique(scale)]


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: not NULL or all zero, each component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = 0.5, trees: int = 64,
            block_rows: int = 8192, query_rows: int = 8192) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, itself left out.

    Both tables have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``
    (from 1; ties go to the smaller ``vec_id``), ``vec_id`` and ``score``, the
    inner product in double precision. Vectors that are NULL, zero or hold a NULL
    or non-finite component take no part; vectors of different lengths don't meet.

    Every vector is indexed. Vectors are dealt into blocks of about
    ``block_rows``, each with a ``PrefixForest`` for every range of lengths; every group of queries searches
    every block, which bounds a task's memory whatever the number of alike
    vectors. In a block a query scores the candidates found in subtrees that
    together hold ``share`` times as many entries as the block has vectors, over
    all ``trees``. Directions without structure need a large share, clustered
    ones do with a small one.
    """
    vectors, queries = (t.where(_usable(F.col("embedding"))).select("vec_id", "embedding") for t in (vectors, queries))
    blocks, groups = (max(1, -(-t.count() // rows)) for t, rows in ((vectors, block_rows), (queries, query_rows)))

    def dealt(table: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return (table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "i8", "vec_id": "i8"})]
        for size, group in held.groupby(held["embedding"].map(len)):
            own = asked[asked["embedding"].map(len) == size]
            if not len(own):
                continue
            every, names = np.stack(group["embedding"]).astype("f8"), group["vec_id"].to_numpy()
            points = np.stack(own["embedding"]).astype("f8")
            for rows in by_length(every):
                table, ids = every[rows], names[rows]
                forest = PrefixForest(table, trees)
                for query_id, point, found in zip(own["vec_id"], points, forest.search(points, int(share * len(ids)) + trees * k), strict=True):
                    found = found[ids[found] != query_id]
                    rough = table[found] @ point
                    if len(found) > k:
                        found = found[rough >= np.partition(rough, -k)[-k] - 1e-9 * np.abs(rough).max()]
                    score = (table[found] * point).sum(axis=1)
                    best = np.lexsort((ids[found], -score))[:k]
                    out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[found][best], "score": score[best]}))
        return pd.concat(out)

    found = (dealt(queries, "group", groups, "block", blocks).groupBy("group", "block")
             .cogroup(dealt(vectors, "block", blocks, "group", groups).groupBy("group", "block"))
             .applyInPandas(search, "query_id bigint, vec_id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
