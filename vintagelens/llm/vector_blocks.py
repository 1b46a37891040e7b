"""Comparing a set of query vectors with all vectors, block against block.

Both sides are dealt into blocks by id, and each pair of blocks is one group of
bounded size: however often a vector is repeated, its copies are spread evenly,
and a lost task repeats one pair of blocks only.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most vectors and queries in a block.
VECTORS = 131_072
QUERIES = 32_768


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))), F.lit(False))


def paired_blocks(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """Both sides with the keys (length, i, j) of all pairs of blocks they are in.

    Both have id, vec and the same further columns; is_query tells them apart.
    Vectors of different length never meet. Tables that fit one block have a few
    smaller ones, growing with the square root of the table, so that tasks can
    share the work.
    """
    held, asked = vectors.count(), queries.count()
    rows = max(1, math.ceil(held / VECTORS), math.ceil(math.sqrt(held) / 12))
    columns = max(1, math.ceil(asked / QUERIES))
    deal = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    length = F.size("vec").alias("length")
    left = vectors.select(length, deal(rows).alias("i"), every(columns).alias("j"), F.lit(False).alias("is_query"), "*")
    right = queries.select(length, every(rows).alias("i"), deal(columns).alias("j"), F.lit(True).alias("is_query"), "*")
    return left.unionByName(right)


def split_sides(table: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Vectors and queries of a pair of blocks, each by ascending id and each id once."""
    asked = table.column("is_query").to_numpy()
    sides = []
    for wanted in (False, True):
        side = table.filter(pa.array(asked == wanted)).drop_columns(["is_query", "length", "i", "j"])
        sides.append(side.take(pa.array(np.unique(side.column("id").to_numpy(), return_index=True)[1])))
    return sides[0], sides[1]


def matrix(table: pa.Table) -> np.ndarray:
    """The vectors of a table of equal lengths, in double precision."""
    flat = table.column("vec").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(table), -1)


def ranks_within(groups: np.ndarray) -> np.ndarray:
    """For sorted groups, the place of each row within its own, from 0."""
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if len(groups) else np.zeros(0, int)
    return np.arange(len(groups)) - np.repeat(starts, np.diff(np.r_[starts, len(groups)]))


def equal_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for the content of each row, and the place of each row among its equals."""
    keys = np.ascontiguousarray(rows + 0.0).view(np.dtype((np.void, rows.dtype.itemsize * rows.shape[1]))).ravel()
    number = np.unique(keys, return_inverse=True)[1]
    order = np.argsort(number, kind="stable")
    place = np.empty(len(rows), int)
    place[order] = ranks_within(number[order])
    return number, place


def best_places(scores: np.ndarray, ids: np.ndarray, take: int, least: float | np.ndarray = -np.inf) -> tuple[np.ndarray, np.ndarray]:
    """Places (row, column) of the highest scores above least, up to take a row.

    They come by row and falling score; equal scores by the smaller id. ids has
    one id a column, or one a place.
    """
    if scores.shape[1] > take:
        least_kept = np.partition(scores, -take, axis=1)[:, -take, None]
        row, column = np.nonzero((scores >= least_kept) & (scores > least))
    else:
        row, column = np.nonzero(scores > least)
    order = np.lexsort((ids[row, column] if ids.ndim == 2 else ids[column], -scores[row, column], row))
    order = order[ranks_within(row[order]) < take]
    return row[order], column[order]
