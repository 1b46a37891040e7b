"""Vectors with the largest inner product, by search in vantage-point trees.

Vectors are dealt into shards, and each shard has a tree: a node splits its
vectors into those near to and far from a vantage point, down to small leaves.
By the triangle inequality, the distance between a query and a vantage point
bounds its distance to everything on either side, so leaves that cannot hold a
nearer vector than those found are skipped.

Distances stand for inner products: every vector gets one more component that
makes all of a shard equally long, after which the nearest vector is the one with
the largest inner product.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagelens.llm.stored import stored
from vintagelens.llm.vector_blocks import best_places, equal_rows, finite, matrix, paired_blocks, split_sides

#: Vectors that a leaf may hold, and queries that are searched for side by side.
LEAF = 256
QUERIES = 4096


class VantageTree:
    """Points split by their distance from vantage points."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        squares = (points**2).sum(axis=1)
        self.longest = squares.max()
        self.lift = np.sqrt(self.longest - squares)
        self.slack = 1e-7 * float(np.sqrt(self.longest))  # for distances that rounding makes too large
        self.leaves: list[np.ndarray] = []
        self.root = self._split(np.arange(len(points)))

    def _away(self, members: np.ndarray, point: int) -> np.ndarray:
        products = self.points[members] @ self.points[point] + self.lift[members] * self.lift[point]
        return np.sqrt(np.maximum(0, 2 * (self.longest - products)))

    def _split(self, members: np.ndarray) -> tuple | int:
        if len(members) > LEAF:
            vantage = members[np.argmax(self._away(members, members[0]))]
            away = self._away(members, vantage)
            near = away <= np.median(away)
            if not near.all():
                return vantage, away[near].max(), away[~near].min(), self._split(members[near]), self._split(members[~near])
        self.leaves.append(members)
        return len(self.leaves) - 1

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Per query and leaf, a distance that no point of the leaf is closer than."""
        found = np.zeros((len(queries), len(self.leaves)))
        squares = (queries**2).sum(axis=1) + self.longest
        todo = [(self.root, np.zeros(len(queries)))]
        while todo:
            node, bound = todo.pop()
            if isinstance(node, int):
                found[:, node] = bound
                continue
            vantage, inner, outer, near, far = node
            away = np.sqrt(np.maximum(0, squares - 2 * queries @ self.points[vantage]))
            todo += [(near, np.maximum(bound, away - inner)), (far, np.maximum(bound, outer - away))]
        return found

    def search(self, queries: np.ndarray, ids: np.ndarray, take: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Per query the products with, and numbers of, its nearest points (-1: none).

        A leaf is skipped if relax times its bound exceeds the distance of the
        last point kept. The leaf with the smallest bound comes first.
        """
        value, place = np.full((len(queries), take), -np.inf), np.full((len(queries), take), -1)
        bounds, squares = self.bounds(queries) * relax, (queries**2).sum(axis=1) + self.longest
        home = np.argmin(bounds, axis=1)

        def visit(leaf: int, asked: np.ndarray) -> None:
            members = self.leaves[leaf]
            products = queries[asked] @ self.points[members].T
            better = products.max(axis=1) >= value[asked, -1]
            asked, products = asked[better], products[better]
            if not len(asked):
                return
            products = np.concatenate((value[asked], products), axis=1)
            places = np.concatenate((place[asked], np.broadcast_to(members, (len(asked), len(members)))), axis=1)
            row, column = best_places(products, np.where(places < 0, np.iinfo(np.int64).max, ids[places]), take)
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            value[asked[row], rank], place[asked[row], rank] = products[row, column], places[row, column]

        for leaf in range(len(self.leaves)):
            visit(leaf, np.flatnonzero(home == leaf))
        for leaf in range(len(self.leaves)):
            last = np.sqrt(np.maximum(0, squares - 2 * value[:, -1]))
            visit(leaf, np.flatnonzero((home != leaf) & (bounds[:, leaf] <= last + self.slack)))
        return value, place


def _search_shard(take: int, relax: float) -> Callable[[pa.Table], pa.Table]:
    def search(table: pa.Table) -> pa.Table:
        """The nearest vectors of one shard for one block of queries."""
        vectors, queries = split_sides(table)
        found = []
        if len(vectors) and len(queries):
            ids, points = vectors.column("id").to_numpy(), matrix(vectors)
            # Of equal vectors only the first few by id can be among the nearest.
            number, copy = equal_rows(points)
            copies = np.full((number.max() + 1, min(copy.max(), take) + 1), -1)
            kept = copy <= take
            copies[number[kept], copy[kept]] = np.flatnonzero(kept)
            points = points[copies[:, 0]]
            tree = VantageTree(points)
            for start in range(0, len(queries), QUERIES):
                part = queries.slice(start, QUERIES)
                asked, vecs = part.column("id").to_numpy(), matrix(part)
                places = tree.search(vecs, ids[copies[:, 0]], take + 1, relax)[1]
                # The same sum for equal vectors wherever they lie, so that ties stay ties.
                exact = np.stack([(vecs * points[column]).sum(axis=1) for column in places.T], axis=1)
                rows = np.where(places[:, :, None] < 0, -1, copies[places]).reshape(len(asked), -1)
                exact = np.repeat(exact, copies.shape[1], axis=1)
                exact[(rows < 0) | (ids[rows] == asked[:, None])] = -np.inf
                row, column = best_places(exact, ids[rows], take)
                found.append(pa.table({"query_id": asked[row], "vec_id": ids[rows[row, column]], "score": exact[row, column]}))
        empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return pa.concat_tables([empty, *found])

    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, take: int = 20, relax: float = 1.5, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per query its nearest vectors: query_id, rank (from 1), vec_id, score.

    Nearest means the largest inner product, in double precision; equal scores
    come by the smaller id. A query's own id is not among its neighbours, and a
    query with fewer than take candidates gets them all. relax is the factor by
    which bounds are stretched before a leaf is compared with what is found: 1
    searches exactly, more skips leaves that are unlikely to hold a neighbour.

    Vectors that are null, hold null or non-finite components or only zeros take
    no part, on either side; nor do null ids. Only vectors of equal length are
    compared. Of rows that repeat an id, one counts.
    """
    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vec"))
        return rows.filter(F.col("id").isNotNull() & finite(F.col("vec")) & F.exists("vec", lambda x: x != 0))

    blocks = paired_blocks(usable(vectors), usable(queries))
    found = blocks.groupBy("length", "i", "j").applyInArrow(_search_shard(take, relax), "query_id long, vec_id long, score double").transform(stored)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= take).select("query_id", "rank", "vec_id", "score")
