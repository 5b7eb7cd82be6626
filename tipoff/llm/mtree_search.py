"""Exact search for the vectors with the highest inner products, by M-trees.

One more coordinate gives all stored vectors the same length. The nearest ones to a
query, which has 0 there, then have the highest inner products. Every M-tree keeps
its vectors in pages. A page has a centre, a radius that covers its vectors, and each
vector's distance from the centre. A query visits pages best first and leaves out,
by the triangle inequality, pages and vectors that cannot be among the best.

The vectors are dealt at random over trees of a fixed size, so equal vectors never
gather in one task, and each tree answers the queries in blocks.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a tree, and of a page.
TREE_SIZE = 16_384
PAGE_SIZE = 512
#: Pages under one inner node.
FANOUT = 8
#: Queries that a task answers together.
BLOCK = 4_096
#: Distances are compared with this much room for rounding.
SLACK = 1e-6


def scaled(vector: Column | str, scale: float) -> Column:
    """floor(scale * x) of each component as a whole number; null for a vector that is null or holds null or non-finite components."""
    vector = F.transform(vector, lambda x: x.cast("double"))
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~F.coalesce(bad, F.lit(True)), F.transform(vector, lambda x: F.floor(x * scale).cast("int")))


@dataclass
class Page:
    """A metric node: a leaf with ``vectors`` by rising distance from the centre, or an inner node with ``children``."""

    centre: np.ndarray
    radius: float
    to_parent: float = 0.0
    ids: np.ndarray | None = None
    vectors: np.ndarray | None = None
    distances: np.ndarray | None = None
    children: list[Page] | None = None


class MTree:
    """M-tree over whole-number vectors, for inner products."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors.astype(np.float64)
        squares = (self.vectors**2).sum(1)
        self.square = float(squares.max(initial=0))
        self.points = np.column_stack([self.vectors, np.sqrt(np.maximum(self.square - squares, 0))])
        self.root = self._grow(np.arange(len(ids)))

    def _grow(self, rows: np.ndarray) -> Page:
        """Split rows in halves by the distance to two far points until they fit into pages."""
        points = self.points[rows]
        centre = points.mean(0)
        distances = np.sqrt(((points - centre) ** 2).sum(1))
        page = Page(centre, float(distances.max(initial=0)))
        if len(rows) <= PAGE_SIZE:
            by_distance = np.argsort(distances, kind="stable")
            rows = rows[by_distance]
            page.ids, page.vectors, page.distances = self.ids[rows], self.vectors[rows], distances[by_distance]
            return page
        groups = [rows]
        while len(groups) < FANOUT and len(groups[0]) > PAGE_SIZE:
            largest = groups.pop(0)
            own = self.points[largest]
            one = own[((own - own.mean(0)) ** 2).sum(1).argmax()]
            two = own[((own - one) ** 2).sum(1).argmax()]
            nearer = np.argsort(own @ (two - one), kind="stable")
            groups += [largest[nearer[: len(nearer) // 2]], largest[nearer[len(nearer) // 2 :]]]
            groups.sort(key=len, reverse=True)
        page.children = [self._grow(g) for g in groups]
        for child in page.children:
            child.to_parent = float(np.sqrt(((child.centre - centre) ** 2).sum()))
        return page

    def search(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the ``k`` best vectors but those with ``own_id``; ties go to the smaller id."""
        point = np.append(query.astype(np.float64), 0.0)
        constant = float(point @ point) + self.square
        distance = lambda page: float(np.sqrt(((page.centre - point) ** 2).sum()))
        first = distance(self.root)
        queue = [(max(0.0, first - self.root.radius), 0, first, self.root)]
        ids, scores, least, worst, count = np.zeros(0, np.int64), np.zeros(0), -np.inf, np.inf, 1
        while queue and queue[0][0] <= worst:
            _, _, to_centre, page = heapq.heappop(queue)
            if page.children:
                for child in page.children:
                    if abs(to_centre - child.to_parent) - child.radius <= worst:
                        to_child = distance(child)
                        if to_child - child.radius <= worst:
                            heapq.heappush(queue, (max(0.0, to_child - child.radius), count, to_child, child))
                            count += 1
                continue
            low = np.searchsorted(page.distances, to_centre - worst)
            high = np.searchsorted(page.distances, to_centre + worst, "right")
            found = page.vectors[low:high] @ point[:-1]
            good = np.flatnonzero((found >= least) & (page.ids[low:high] != own_id))
            if not len(good):
                continue
            ids = np.concatenate([ids, page.ids[low:high][good]])
            scores = np.concatenate([scores, found[good]])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(ids) == k:
                least = scores[-1]
                worst = np.sqrt(max(0.0, constant - 2 * least)) + SLACK * (1 + np.sqrt(constant))
        return ids, scores.astype(np.int64)


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width), np.int32)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def top_k(stored: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query with the stored vectors.

    Both have (id long, vector array<int>). Rows with nulls take no part, a shorter vector
    counts as if it ended in zeros, and of queries with one id, one counts. A stored vector
    with the query's id is not a candidate. Returns (query_id, rank, id, score); ties go to the smaller id.
    """
    stored, queries = stored.dropna(), queries.dropna().dropDuplicates(["id"])
    trees, blocks = max(1, -(-stored.count() // TREE_SIZE)), max(1, -(-queries.count() // BLOCK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = stored.withColumn("tree", F.pmod(F.monotonically_increasing_id(), F.lit(trees)).cast("int")).withColumn("block", every(blocks))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("tree", every(trees))

    def answer(vectors: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(vectors) and len(asked):
            width = max(vectors["vector"].map(len).max(), asked["vector"].map(len).max())
            tree = MTree(vectors["id"].to_numpy(), matrix(vectors["vector"], width))
            for query, point in zip(asked["id"], matrix(asked["vector"], width)):
                ids, scores = tree.search(point, query, k)
                out.append(pd.DataFrame({"query_id": query, "id": ids, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")

    found = dealt.groupBy("tree", "block").cogroup(asked.groupBy("tree", "block")).applyInPandas(answer, "query_id long, id long, score long")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
